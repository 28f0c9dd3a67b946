"""Named check-in jobs. Each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the tables as ``<name>.parquet``: checkins, cities and, for
the merge job, checkin_lines.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopulse.functions.clock import local_time
from geopulse.functions.geo import haversine_km
from geopulse.operators import checkins as ck
from geopulse.operators import journeys
from geopulse.operators import sessions as ss
from geopulse.operators.legs import ordered_legs
from geopulse.operators.skew import salted_join
from geopulse.plans.context import checkins_with_city, city_index, fresh_dir
from geopulse.sinks.versioned import PartitionedTable, VersionedTable
from geopulse.sources import tables
from geopulse.sources.checkin_lines import valid_checkin_records


def _checkins(spark, folder):
    return tables.checkins(spark, folder)


# --- counts and local time ---------------------------------------------------


def checkin_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users, all check-ins and distinct sessions."""
    return ck.checkin_counts(_checkins(spark, folder))


def approx_checkin_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact row count with sketch estimates of distinct users and sessions."""
    return ck.approx_checkin_counts(_checkins(spark, folder))


def checkin_local_times(spark: SparkSession, folder: str) -> DataFrame:
    """Every check-in with local_time = utc_time + offset minutes."""
    cols = ["checkin_id", "user_id", "session_id", "utc_time", "tz_offset_min", "lat", "lon"]
    return ck.with_local_time(_checkins(spark, folder).select(*cols))


def earliest_local_times(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """The ``k`` earliest local times over all rows, duplicates kept (a top-k)."""
    lt = local_time("utc_time", "tz_offset_min")
    top = _checkins(spark, folder).select(lt.alias("local_time")).where(
        F.col("local_time").isNotNull()
    ).orderBy("local_time").limit(k)
    return top.select(
        F.row_number().over(Window.orderBy("local_time")).cast("int").alias("rank"), "local_time"
    )


def checkins_by_local_hour(spark: SparkSession, folder: str) -> DataFrame:
    return ck.by_local_hour(_checkins(spark, folder))


def checkins_by_local_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return ck.by_local_weekday(_checkins(spark, folder))


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return ck.daily_active_users(_checkins(spark, folder))


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the users who began in each month came back in each later month."""
    return ck.user_retention(_checkins(spark, folder))


def user_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    return ck.user_activity_span(_checkins(spark, folder))


def sessions_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return ss.sessions_per_user(_checkins(spark, folder))


def checkin_density_grid(spark: SparkSession, folder: str) -> DataFrame:
    return ck.density_grid(_checkins(spark, folder))


def checkin_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return ck.quality_report(_checkins(spark, folder))


def conflicting_checkin_ids(spark: SparkSession, folder: str) -> DataFrame:
    return ck.conflicting_checkin_ids(_checkins(spark, folder))


# --- nearest city ------------------------------------------------------------

NEAREST_COLUMNS = ["checkin_id", "user_id", "session_id", "utc_time", "lat", "lon"]


def nearest_city(spark: SparkSession, folder: str) -> DataFrame:
    """Every check-in with its nearest city, country and distance (exact)."""
    rows = _checkins(spark, folder).select(*NEAREST_COLUMNS)
    return checkins_with_city(spark, folder, rows)


def approx_nearest_city(spark: SparkSession, folder: str, slack_km: float = 1.0) -> DataFrame:
    """Nearest city allowed to be up to ``slack_km`` farther than the true nearest."""
    rows = _checkins(spark, folder).select("checkin_id", "lat", "lon")
    return city_index(spark, folder, slack_km=slack_km).assign(rows)


def _located_with_city(spark, folder, cols):
    rows = _checkins(spark, folder).select(*cols).where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull()
    )
    return checkins_with_city(spark, folder, rows)


def distinct_countries_and_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Countries and (country, city) name pairs that are nearest to some check-in."""
    used = _located_with_city(spark, folder, ["lat", "lon"]).select("city_ord", "city", "country").distinct()
    return used.agg(
        F.count_distinct("country").alias("n_countries"),
        F.count_distinct("country", "city").alias("n_cities"),
    )


def checkins_per_country(spark: SparkSession, folder: str) -> DataFrame:
    rows = _located_with_city(spark, folder, ["user_id", "session_id", "lat", "lon"])
    return rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_checkins"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("session_id").alias("n_sessions"),
    )


def approx_users_per_country(spark: SparkSession, folder: str) -> DataFrame:
    rows = _located_with_city(spark, folder, ["user_id", "lat", "lon"])
    return rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_checkins"),
        F.approx_count_distinct("user_id", 0.01).alias("approx_users"),
    )


def checkins_per_city(spark: SparkSession, folder: str) -> DataFrame:
    rows = _located_with_city(spark, folder, ["user_id", "lat", "lon"])
    return rows.groupBy("city_ord", "city", "country").agg(
        F.count(F.lit(1)).alias("n_checkins"), F.count_distinct("user_id").alias("n_users")
    )


def top_cities_by_checkins(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` cities with most check-ins; ties to the smaller city_ord."""
    per_city = _located_with_city(spark, folder, ["lat", "lon"]).groupBy("city_ord", "city", "country").agg(
        F.count(F.lit(1)).alias("n_checkins")
    )
    order = [F.col("n_checkins").desc(), F.col("city_ord").asc()]
    top = per_city.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "city_ord",
        "city",
        "country",
        "n_checkins",
    )


def cities_without_checkins(spark: SparkSession, folder: str) -> DataFrame:
    used = _located_with_city(spark, folder, ["lat", "lon"]).select("city_ord").distinct()
    return tables.cities(spark, folder).join(used, "city_ord", "left_anti").select(
        "city_ord", "city", "country"
    )


def checkin_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` check-ins in time order, enriched after the cut (only ``n`` lookups)."""
    order = [F.col(c).asc_nulls_last() for c in ["utc_time", "checkin_id", "lat", "lon"]]
    first = (
        _checkins(spark, folder)
        .where(F.col("utc_time").isNotNull())
        .select("checkin_id", "user_id", "session_id", "utc_time", "tz_offset_min", "lat", "lon")
        .orderBy(*order)
        .limit(n)
    )
    enriched = checkins_with_city(spark, folder, first)
    return enriched.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "checkin_id",
        "user_id",
        "session_id",
        "utc_time",
        local_time("utc_time", "tz_offset_min").alias("local_time"),
        "city",
        "country",
    )


def multi_country_sessions(spark: SparkSession, folder: str) -> DataFrame:
    rows = _located_with_city(spark, folder, ["session_id", "lat", "lon"]).where(
        F.col("session_id").isNotNull()
    )
    return (
        rows.groupBy("session_id")
        .agg(
            F.count_distinct("country").alias("n_countries"),
            F.count_distinct("city_ord").alias("n_cities"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .where(F.col("n_countries") >= 2)
    )


def _home_rows(spark, folder):
    """Distinct located rows with their nearest city: the basis of home-city jobs."""
    rows = _checkins(spark, folder).where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).distinct()
    return checkins_with_city(spark, folder, rows)


def _home_of(rows: DataFrame) -> DataFrame:
    per_city = rows.groupBy("user_id", "city_ord", "city", "country").agg(F.count(F.lit(1)).alias("n"))
    best = F.max(F.struct(F.col("n"), (-F.col("city_ord")).alias("neg"), "city_ord", "city", "country"))
    return per_city.groupBy("user_id").agg(best.alias("_b"), F.sum("n").cast("long").alias("n_total")).select(
        "user_id",
        F.col("_b.city_ord").alias("city_ord"),
        F.col("_b.city").alias("city"),
        F.col("_b.country").alias("country"),
        F.col("_b.n").alias("n_home"),
        "n_total",
    )


def user_home_city(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's most frequent nearest city over their distinct located rows."""
    return _home_of(_home_rows(spark, folder))


def _with_home(spark, folder, rows: DataFrame) -> DataFrame:
    """Rows plus their user's home city and its centre (home_city_ord, h_lat, h_lon).

    Rows meet their user's home city through a salted join, so a user holding
    a large share of the rows is spread over several tasks.
    """
    home = _home_of(rows)
    centres = F.broadcast(
        city_index(spark, folder).cities.select(
            F.col("city_ord").alias("home_city_ord"), F.col("city_lat").alias("h_lat"), F.col("city_lon").alias("h_lon")
        )
    )
    per_user = home.select("user_id", F.col("city_ord").alias("home_city_ord")).join(centres, "home_city_ord")
    columns = ["user_id", "checkin_id", "lat", "lon", "utc_time", "session_id", "city_ord"]
    return salted_join(
        rows.select(*columns), per_user, "user_id", counts=home.select("user_id", "n_total"), count_col="n_total"
    )


def user_mobility_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Radius of gyration around the home city centre, and the farthest distance."""
    d = haversine_km("lat", "lon", "h_lat", "h_lon")
    return (
        _with_home(spark, folder, _home_rows(spark, folder))
        .withColumn("_d", d)
        .groupBy("user_id", "home_city_ord")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sqrt(F.avg(F.col("_d") * F.col("_d"))).alias("radius_km"),
            F.max("_d").alias("max_km"),
        )
    )


def user_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's trips away from their home city: time, check-ins, cities, farthest point.

    Ordering reads the rows several times, so they are stored with their cities first.
    """
    stored = fresh_dir(spark, "user_trips")
    _with_home(spark, folder, _home_rows(spark, folder)).where(F.col("utc_time").isNotNull()).write.parquet(stored)
    return journeys.trips(spark.read.parquet(stored))


def checkin_activity_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Check-ins, users and sessions by country, category and local month, with all subtotals.

    The counts of each user and each session are brought together first. So the eight
    combinations are made and rid of repeats where they are, and only totals are shuffled after that.
    """
    dimensions = {"country": "by_country", "category": "by_category", "local_month": "by_month"}
    seen = F.array(
        F.struct(F.lit(True).alias("is_user"), F.col("user_id").alias("id"), F.lit(1).alias("n")),
        F.struct(F.lit(False).alias("is_user"), F.col("session_id").alias("id"), F.lit(0).alias("n")),
    )
    rows = checkins_with_city(spark, folder).select(
        "country",
        F.trim("category").alias("category"),
        F.trunc(F.to_date(local_time("utc_time", "tz_offset_min")), "month").alias("local_month"),
        F.inline(seen),
    )
    # Someone with a large share of the rows has few groups, so that these can meet in one task.
    counted = rows.groupBy("is_user", "id", *dimensions).agg(F.sum("n").alias("n")).repartition("is_user", "id")
    splits = [F.struct(*[F.lit(on).alias(by) for on, by in zip(split, dimensions.values())]) for split in itertools.product([True, False], repeat=3)]
    split = counted.select("*", F.inline(F.array(*splits)))
    split = split.select("is_user", "id", "n", *dimensions.values(), *[F.when(F.col(by), F.col(name)).alias(name) for name, by in dimensions.items()])
    keys = [*dimensions.values(), *dimensions]
    distinct = split.groupBy("is_user", "id", *keys).agg(F.sum("n").alias("n"))
    return distinct.groupBy(*keys).agg(
        F.sum("n").alias("n_checkins"),
        F.count_if(F.col("is_user") & F.col("id").isNotNull()).alias("n_users"),
        F.count_if(~F.col("is_user") & F.col("id").isNotNull()).alias("n_sessions"),
    )


def approx_nearest_city_error(spark: SparkSession, folder: str, slack_km: float = 1.0) -> DataFrame:
    """How much farther the city found with ``slack_km`` is than the nearest one, per check-in."""
    exact = checkins_with_city(spark, folder, _checkins(spark, folder).select("checkin_id", "lat", "lon"))
    both = city_index(spark, folder, slack_km=slack_km).assign(exact, prefix="approx_")
    return both.select(
        "checkin_id",
        "lat",
        "lon",
        F.col("city_ord").alias("exact_city_ord"),
        F.col("dist_km").alias("exact_km"),
        "approx_city_ord",
        F.col("approx_dist_km").alias("approx_km"),
        (F.col("approx_dist_km") - F.col("dist_km")).alias("excess_km"),
    )


# --- sessions ----------------------------------------------------------------


def session_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return ss.session_lengths(_checkins(spark, folder))


def session_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return ss.session_length_histogram(_checkins(spark, folder))


def approx_session_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    lengths = ss.session_lengths(_checkins(spark, folder))
    q = F.percentile_approx("session_length", [0.5, 0.9, 0.99], 10000)
    return lengths.agg(
        F.count(F.lit(1)).alias("n_sessions"), q.alias("_q"), F.max("session_length").alias("max_length")
    ).select(
        "n_sessions",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
        F.col("max_length").cast("long").alias("max_length"),
    )


def session_distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ss.session_distinct_rows(_checkins(spark, folder))


def session_duration(spark: SparkSession, folder: str) -> DataFrame:
    return ss.session_duration(_checkins(spark, folder))


def session_legs(spark: SparkSession, folder: str) -> DataFrame:
    legs = ss.session_legs(_checkins(spark, folder))
    return legs.select(
        "session_id", "seq", "checkin_id", "utc_time", "lat", "lon", "prev_lat", "prev_lon", "leg_km"
    )


def session_distance(spark: SparkSession, folder: str) -> DataFrame:
    return ss.session_distance(_checkins(spark, folder))


def session_paths(spark: SparkSession, folder: str) -> DataFrame:
    return ss.session_paths(_checkins(spark, folder))


def session_path_points(spark: SparkSession, folder: str) -> DataFrame:
    """Every qualifying session's ordered points with the distance so far and in total."""
    return journeys.path_points(_checkins(spark, folder))


def session_city_dwell(spark: SparkSession, folder: str) -> DataFrame:
    """How long each session stays in each nearest city before it moves on.

    Ordering reads the rows several times, so they are stored with their cities first.
    """
    stored = fresh_dir(spark, "session_cities")
    rows = checkins_with_city(spark, folder, ss.located_distinct_rows(_checkins(spark, folder)))
    rows.select("session_id", "utc_time", "checkin_id", "lat", "lon", "city_ord", "city").write.parquet(stored)
    return journeys.city_stays(spark.read.parquet(stored))


def longest_sessions(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return ss.longest_sessions(ss.session_distance(_checkins(spark, folder)), k)


def user_total_distance(spark: SparkSession, folder: str) -> DataFrame:
    return ss.user_total_distance(_checkins(spark, folder))


def impossible_travel_legs(spark: SparkSession, folder: str, max_kmh: float = 1000.0) -> DataFrame:
    return ss.impossible_travel_legs(_checkins(spark, folder), max_kmh)


def city_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between different nearest cities on consecutive distinct rows of a session.

    Cities are assigned once per distinct row; the legs carry the previous
    row's city along with its point.
    """
    checkins = _checkins(spark, folder)
    rows = checkins_with_city(spark, folder, ss.located_distinct_rows(checkins)).select(
        "session_id", "utc_time", "checkin_id", "lat", "lon", "city_ord"
    )
    legs = ordered_legs(rows, sample_from=checkins, carry=["city_ord"])
    moves = legs.where(F.col("prev_city_ord") != F.col("city_ord"))
    return moves.groupBy(
        F.col("prev_city_ord").alias("from_city_ord"), F.col("city_ord").alias("to_city_ord")
    ).agg(F.count(F.lit(1)).alias("n_moves"), F.count_distinct("session_id").alias("n_sessions"))


# --- writes ------------------------------------------------------------------

ENRICHED_COLUMNS = tables.CHECKIN_COLUMNS + ["local_time", "city_ord", "city", "country", "dist_km"]


def enrich_checkins(spark: SparkSession, folder: str) -> DataFrame:
    """All check-in columns plus local time and nearest city."""
    rows = ck.with_local_time(_checkins(spark, folder))
    return checkins_with_city(spark, folder, rows).select(*ENRICHED_COLUMNS)


def write_enriched(enriched: DataFrame, path: str) -> DataFrame:
    """Writes enriched check-ins, partitioned by country, as the newest version of the table at ``path``; returns its rows."""
    table = VersionedTable(enriched.sparkSession, path)
    table.commit(enriched.hint("rebalance", "country"), "country")
    return table.read().select(*enriched.columns)


def write_enriched_checkins(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes the enriched table and returns its rows. Another run into the same ``out`` replaces them."""
    return write_enriched(enrich_checkins(spark, folder), out or fresh_dir(spark, "enriched_checkins"))


#: Check-ins of a day that one task merges; larger days are split.
ROWS_PER_TASK = 1_000_000


def latest_updates(records: DataFrame) -> DataFrame:
    """One row per checkin_id: the record from the greatest (source_file, line_no)."""
    cols = tables.CHECKIN_COLUMNS
    latest = F.max_by(F.struct(*cols), F.struct("source_file", "line_no"))
    return records.groupBy("checkin_id").agg(latest.alias("_r")).select("_r.*")


def _with_utc_day(checkins: DataFrame) -> DataFrame:
    """Adds ``utc_day``, the day that a check-in is stored under, as text."""
    day = F.coalesce(F.date_format("utc_time", "yyyy-MM-dd"), F.lit("unknown"))
    return checkins.select(*tables.CHECKIN_COLUMNS, day.alias("utc_day"))


def _day_sizes(*parts: DataFrame) -> Counter[str]:
    """Rows of each day in all the parts; there are no more days than the calendar has."""
    return sum((Counter(dict(rows.groupBy("utc_day").count().collect())) for rows in parts), Counter())


def _by_day(rows: DataFrame, sizes: Counter[str]) -> DataFrame:
    """``rows`` with those of the same day and ID in one task; ``_part`` splits large days by ID."""
    large = [F.lit(x) for day, n in sizes.items() if n > ROWS_PER_TASK for x in (day, math.ceil(n / ROWS_PER_TASK))]
    parts = F.coalesce(F.create_map(*large)[F.col("utc_day")], F.lit(1)) if large else F.lit(1)
    return rows.withColumn("_part", F.pmod(F.xxhash64("checkin_id"), parts)).repartition("utc_day", "_part")


def _distinct_by_day(rows: DataFrame, sizes: Counter[str]) -> DataFrame:
    return _by_day(rows, sizes).distinct().drop("_part")


def _merged_by_day(rows: DataFrame, sizes: Counter[str]) -> DataFrame:
    """Distinct rows without the replaced ones.

    ``_stored`` is true for stored rows, false for the day and ID of replaced ones and null for new rows.
    """
    same_id = Window.partitionBy("utc_day", "_part", "checkin_id")
    judged = _by_day(rows, sizes).withColumn("_stays", F.col("_stored").isNull() | F.min("_stored").over(same_id))
    return judged.where("_stays").drop("_stored", "_stays").distinct().drop("_part")


def upsert_into(spark: SparkSession, table_path: str, updates: DataFrame) -> DataFrame:
    """Merges ``updates`` into the check-in table at ``table_path``; returns the new content.

    Only days that the updates touch are written again: those of the delivered
    rows, and those of the rows they replace, found by their IDs alone. Whole rows
    are shuffled once, to their day. A missing ID counts as an ID here, so that
    merging the same rows again changes nothing.
    """
    table = PartitionedTable(spark, table_path, by="utc_day")
    latest = _with_utc_day(latest_updates(updates)).persist()
    stored = table.read().select("checkin_id", "utc_day")
    replaced = stored.join(latest, stored["checkin_id"].eqNullSafe(latest["checkin_id"]), "left_semi").distinct().persist()
    days = sorted(_day_sizes(replaced, latest))
    old = table.read(days)
    rows = old.withColumn("_stored", F.lit(True)).unionByName(replaced.withColumn("_stored", F.lit(False)), allowMissingColumns=True)
    sizes = _day_sizes(old, latest)
    table.replace(rows.unionByName(latest, allowMissingColumns=True), days, lambda rows: _merged_by_day(rows, sizes))
    replaced.unpersist()
    latest.unpersist()
    return table.read().select(*tables.CHECKIN_COLUMNS)


def upsert_checkins(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Seeds a check-in table from ``checkins`` and merges the delivered lines into it."""
    table_path = table_path or fresh_dir(spark, "checkin_table")
    table = PartitionedTable(spark, table_path, by="utc_day")
    if table.current_version() is None:
        base = _with_utc_day(_checkins(spark, folder))
        sizes = _day_sizes(base)
        table.replace(base, sorted(sizes), lambda rows: _distinct_by_day(rows, sizes))
    updates = valid_checkin_records(tables.checkin_lines(spark, folder))
    return upsert_into(spark, table_path, updates)
