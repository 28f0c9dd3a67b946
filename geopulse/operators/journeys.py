"""Paths, stays and trips: what ordered check-ins of a session or a user add up to.

All three number runs of consecutive rows with running totals over range
buckets, so a session or user of any size is spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.functions.clock import seconds_between
from geopulse.functions.geo import haversine_km
from geopulse.operators.legs import ordered_legs, running_totals
from geopulse.operators.sessions import MIN_DISTANCE_CHECKINS, located_distinct_rows


def path_points(checkins: DataFrame, min_checkins: int = MIN_DISTANCE_CHECKINS) -> DataFrame:
    """Ordered points of every session with at least ``min_checkins`` distinct rows.

    ``km_so_far`` is the way from the session's first point to this one,
    ``session_km`` its whole way.
    """
    legs = ordered_legs(located_distinct_rows(checkins), sample_from=checkins, then_by=("user_id",), keep_bucket=True)
    km = F.coalesce("leg_km", F.lit(0.0))
    points = running_totals(legs, {"km": km, "rows": F.lit(1)}).where(F.col("rows_total") >= min_checkins)
    return points.select(
        "session_id", "seq", "user_id", "checkin_id", "utc_time", "lat", "lon", "km_so_far", F.col("km_total").alias("session_km")
    )


def city_stays(rows: DataFrame, sample_from: DataFrame | None = None) -> DataFrame:
    """Runs of consecutive session rows in one city; a stay ends when the next one begins.

    ``rows`` are distinct located session rows with ``city_ord`` and ``city``;
    ``sample_from`` is a cheaper source of their keys, as in :func:`ordered_legs`.
    """
    legs = ordered_legs(rows, sample_from=sample_from, carry=["city_ord"], keep_bucket=True)
    begins = F.col("prev_city_ord").isNull() | (F.col("prev_city_ord") != F.col("city_ord"))
    numbered = running_totals(legs.withColumn("_begins", begins), {"stay": F.col("_begins").cast("long")})
    # The first row of a stay also tells the stay before it when it ended.
    here = F.struct(F.col("stay_so_far").alias("stay_no"), "city_ord", "city", F.col("utc_time").alias("at"), F.lit(None).cast("timestamp_ntz").alias("left"))
    ends = F.struct(
        (F.col("stay_so_far") - 1).alias("stay_no"),
        F.lit(None).cast("long").alias("city_ord"),
        F.lit(None).cast("string").alias("city"),
        F.lit(None).cast("timestamp_ntz").alias("at"),
        F.col("utc_time").alias("left"),
    )
    marks = F.when(F.col("_begins") & (F.col("stay_so_far") > 1), F.array(here, ends)).otherwise(F.array(here))
    stays = numbered.select("session_id", F.inline(marks)).groupBy("session_id", "stay_no").agg(
        F.max("city_ord").alias("city_ord"),
        F.max("city").alias("city"),
        F.min("at").alias("arrived_utc"),
        F.coalesce(F.max("left"), F.max("at")).alias("left_utc"),
        F.count("at").alias("n_checkins"),
    )
    return stays.select(
        "session_id", "stay_no", "city_ord", "city", "arrived_utc", "left_utc",
        seconds_between("arrived_utc", "left_utc").alias("dwell_s"), "n_checkins",
    )


def trips(rows: DataFrame, sample_from: DataFrame | None = None) -> DataFrame:
    """Runs of consecutive rows of a user outside their home city.

    ``rows`` are distinct located rows with ``city_ord``, the user's
    ``home_city_ord`` and that city's centre (``h_lat``, ``h_lon``).
    """
    away = rows.withColumn("away", F.col("city_ord") != F.col("home_city_ord"))
    legs = ordered_legs(away, session_col="user_id", sample_from=sample_from, carry=["away"], keep_bucket=True)
    begins = F.col("away") & ~F.coalesce("prev_away", F.lit(False))
    numbered = running_totals(legs, {"trip": begins.cast("long")}, session_col="user_id").where("away")
    return numbered.groupBy("user_id", F.col("trip_so_far").alias("trip_no")).agg(
        F.min("utc_time").alias("started_utc"),
        F.max("utc_time").alias("ended_utc"),
        F.count(F.lit(1)).alias("n_checkins"),
        F.count_distinct("city_ord").alias("n_cities"),
        F.max(haversine_km("lat", "lon", "h_lat", "h_lon")).alias("farthest_km"),
    )
