"""Check-in analytics that need no ordering: counts, local-time rollups, data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopulse.functions.clock import local_time, weekday_name


def checkin_counts(checkins: DataFrame) -> DataFrame:
    """Distinct non-NULL users, all rows, distinct non-NULL sessions, in one scan."""
    return checkins.agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count(F.lit(1)).alias("n_checkins"),
        F.count_distinct("session_id").alias("n_sessions"),
    )


def approx_checkin_counts(checkins: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count with HyperLogLog++ estimates of distinct users and sessions."""
    return checkins.agg(
        F.count(F.lit(1)).alias("n_checkins"),
        F.approx_count_distinct("user_id", rsd).alias("approx_users"),
        F.approx_count_distinct("session_id", rsd).alias("approx_sessions"),
    )


def with_local_time(checkins: DataFrame) -> DataFrame:
    """Adds local_time = utc_time + tz_offset_min minutes (zone-free; NULL if either is NULL)."""
    return checkins.withColumn("local_time", local_time("utc_time", "tz_offset_min"))


def by_local_hour(checkins: DataFrame) -> DataFrame:
    lt = local_time("utc_time", "tz_offset_min")
    return (
        checkins.where(lt.isNotNull())
        .groupBy(F.hour(lt).cast("int").alias("local_hour"))
        .agg(F.count(F.lit(1)).alias("n_checkins"), F.count_distinct("user_id").alias("n_users"))
    )


def by_local_weekday(checkins: DataFrame) -> DataFrame:
    lt = local_time("utc_time", "tz_offset_min")
    return (
        checkins.where(lt.isNotNull())
        .groupBy(weekday_name(F.to_date(lt)).alias("weekday"))
        .agg(F.count(F.lit(1)).alias("n_checkins"), F.count_distinct("user_id").alias("n_users"))
    )


def daily_active_users(checkins: DataFrame) -> DataFrame:
    lt = local_time("utc_time", "tz_offset_min")
    return (
        checkins.where(lt.isNotNull())
        .groupBy(F.to_date(lt).alias("local_date"))
        .agg(F.count_distinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n_checkins"))
    )


def user_activity_span(checkins: DataFrame) -> DataFrame:
    lt = local_time("utc_time", "tz_offset_min")
    return checkins.groupBy("user_id").agg(
        F.min("utc_time").alias("first_utc"),
        F.max("utc_time").alias("last_utc"),
        F.count_distinct(F.to_date(lt)).alias("active_days"),
        F.count_distinct("session_id").alias("n_sessions"),
        F.count(F.lit(1)).alias("n_checkins"),
    )


def density_grid(checkins: DataFrame, cell_deg: float = 0.1) -> DataFrame:
    """Check-ins and distinct users per grid cell of ``cell_deg`` degrees (in-range points)."""
    lat, lon = F.col("lat"), F.col("lon")
    pts = checkins.where(
        lat.isNotNull() & lon.isNotNull() & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    )
    scale = round(1 / cell_deg)
    digits = len(str(cell_deg).partition(".")[2])
    cell_lat = F.round(F.floor(lat * scale) / scale, digits)
    cell_lon = F.round(F.floor(lon * scale) / scale, digits)
    return pts.groupBy(cell_lat.alias("cell_lat"), cell_lon.alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("n_checkins"), F.count_distinct("user_id").alias("n_users")
    )


def _version_counts(checkins: DataFrame) -> DataFrame:
    """One row per distinct row (a version) with its number of copies."""
    return checkins.groupBy(*checkins.columns).agg(F.count(F.lit(1)).alias("_copies"))


def conflicting_checkin_ids(checkins: DataFrame) -> DataFrame:
    """IDs carried by two or more distinct rows: n_versions and all rows with the ID."""
    return (
        _version_counts(checkins)
        .groupBy("checkin_id")
        .agg(F.count(F.lit(1)).alias("n_versions"), F.sum("_copies").cast("long").alias("n_rows"))
        .where(F.col("n_versions") >= 2)
    )


# Defect kinds of the quality report, in report order.
DEFECTS = [
    "null_session",
    "null_time",
    "null_offset",
    "odd_offset",
    "null_coordinates",
    "zero_point",
    "out_of_range",
    "repeated_row",
    "conflicting_id",
]


def quality_report(checkins: DataFrame) -> DataFrame:
    """Rows with each defect kind; all nine kinds always present.

    Row-level defects are counted on distinct rows weighted by their copies.
    Conflicting IDs come from a second aggregation of the versions per ID, so
    the report needs no join on checkin_id (whose values may be hot).
    """
    versions = _version_counts(checkins)
    off, lat, lon, k = F.col("tz_offset_min"), F.col("lat"), F.col("lon"), F.col("_copies")

    def weighted(cond):
        return F.sum(F.when(cond, k).otherwise(F.lit(0))).cast("long")

    row_level = versions.agg(
        weighted(F.col("session_id").isNull()).alias("null_session"),
        weighted(F.col("utc_time").isNull()).alias("null_time"),
        weighted(off.isNull()).alias("null_offset"),
        weighted(~off.between(-720, 840) | (off % 15 != 0)).alias("odd_offset"),
        weighted(lat.isNull() | lon.isNull()).alias("null_coordinates"),
        weighted((lat == 0) & (lon == 0)).alias("zero_point"),
        weighted(~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0)).alias("out_of_range"),
        F.sum(k - 1).cast("long").alias("repeated_row"),
    )
    per_id = versions.groupBy("checkin_id").agg(F.count(F.lit(1)).alias("_nv"), F.sum(k).alias("_rows"))
    conflicts = per_id.agg(
        F.sum(F.when(F.col("_nv") >= 2, F.col("_rows")).otherwise(F.lit(0))).cast("long").alias("conflicting_id")
    )
    sums = row_level.crossJoin(conflicts)
    stack = ", ".join(f"'{d}', coalesce({d}, 0L)" for d in DEFECTS)
    return sums.selectExpr(f"stack({len(DEFECTS)}, {stack}) as (defect, n_rows)")


def user_retention(checkins: DataFrame) -> DataFrame:
    """For the users who began in each local month, how many had a check-in in each month since, up to the latest.

    Users are reduced to their distinct months first, so neither busy users nor repeated rows weigh.
    """
    lt = local_time("utc_time", "tz_offset_min")
    months = checkins.where(lt.isNotNull()).select("user_id", (F.year(lt) * 12 + F.month(lt) - 1).alias("month")).distinct()
    began = months.withColumn("began", F.min("month").over(Window.partitionBy("user_id")))
    counts = began.groupBy("began", "month").agg(F.count("*").alias("n"))
    cohorts = counts.groupBy("began").agg(F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("users"), F.max("month").alias("last"))
    # One row for each month that occurs, so a single window holds them all.
    cohorts = cohorts.withColumn("last", F.max("last").over(Window.partitionBy(F.lit(0))))
    return cohorts.select("began", "users", F.explode(F.sequence("began", "last")).alias("month")).select(
        F.make_date(F.floor(F.col("began") / 12).cast("int"), (F.pmod("began", F.lit(12)) + 1).cast("int"), F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("began")).cast("int").alias("months_later"),
        F.coalesce(F.try_element_at("users", "month"), F.lit(0)).cast("long").alias("n_users"),
        F.element_at("users", F.col("began")).alias("cohort_users"),
    )
