"""Session analytics over check-ins with supplied session IDs.

Sessions are the rows sharing a session_id (by the ID alone, across users);
they are never derived from time gaps. Aggregations are plain ``groupBy``
with map-side partial aggregation, so a hot session costs one partial row per
task. Anything that needs a session's rows in order goes through
:func:`geopulse.operators.legs.ordered_legs`, which splits big sessions over
balanced range partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.functions.clock import seconds_between
from geopulse.operators.legs import ordered_legs

MIN_DISTANCE_CHECKINS = 4


def with_session(checkins: DataFrame, session_col: str = "session_id") -> DataFrame:
    return checkins.where(F.col(session_col).isNotNull())


def session_lengths(checkins: DataFrame, session_col: str = "session_id") -> DataFrame:
    """Rows per session, repeated rows included: session_id, session_length."""
    return with_session(checkins, session_col).groupBy(session_col).agg(
        F.count(F.lit(1)).alias("session_length")
    )


def session_length_histogram(checkins: DataFrame, session_col: str = "session_id") -> DataFrame:
    """How many sessions have each exact length, ordered by length."""
    return (
        session_lengths(checkins, session_col)
        .groupBy("session_length")
        .agg(F.count(F.lit(1)).alias("n_sessions"))
        .orderBy("session_length")
    )


def session_distinct_rows(checkins: DataFrame, session_col: str = "session_id") -> DataFrame:
    """Distinct rows (all columns equal, NULLs equal) and all rows per session."""
    cols = checkins.columns
    per_row = with_session(checkins, session_col).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.groupBy(session_col).agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.sum("_copies").cast("long").alias("n_rows"),
    )


def session_duration(checkins: DataFrame, session_col: str = "session_id") -> DataFrame:
    """First and last UTC time, span in seconds and row count per session."""
    timed = with_session(checkins, session_col).where(F.col("utc_time").isNotNull())
    agg = timed.groupBy(session_col).agg(
        F.min("utc_time").alias("first_utc"),
        F.max("utc_time").alias("last_utc"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return agg.select(
        session_col,
        "first_utc",
        "last_utc",
        seconds_between("first_utc", "last_utc").alias("duration_s"),
        "n_rows",
    )


def sessions_per_user(checkins: DataFrame, user_col: str = "user_id", session_col: str = "session_id") -> DataFrame:
    """Distinct non-NULL sessions and all rows per user."""
    return checkins.groupBy(user_col).agg(
        F.count_distinct(session_col).alias("n_sessions"),
        F.count(F.lit(1)).alias("n_checkins"),
    )


def located_rows(checkins: DataFrame, session_col: str = "session_id") -> DataFrame:
    """Rows with non-NULL session, time and coordinates."""
    return checkins.where(
        F.col(session_col).isNotNull()
        & F.col("utc_time").isNotNull()
        & F.col("lat").isNotNull()
        & F.col("lon").isNotNull()
    )


def located_distinct_rows(checkins: DataFrame, session_col: str = "session_id") -> DataFrame:
    """Distinct located rows (all columns equal count once): the input of every leg."""
    return located_rows(checkins, session_col).distinct()


def _legs(checkins: DataFrame, session_col: str, buckets: int | None = None):
    rows = located_distinct_rows(checkins, session_col)
    # Bucket boundaries are sampled from the raw rows: counting them needs no
    # column reads, and a superset of the keys balances buckets just as well.
    legs = ordered_legs(rows, session_col, buckets, sample_from=checkins)
    return rows, legs


def session_legs(checkins: DataFrame, session_col: str = "session_id", buckets: int | None = None) -> DataFrame:
    """Every distinct located row with its session position and previous point.

    Columns: all input columns, seq, prev_utc, prev_lat, prev_lon, leg_km.
    """
    return _legs(checkins, session_col, buckets)[1]


def session_distance(
    checkins: DataFrame,
    min_checkins: int = MIN_DISTANCE_CHECKINS,
    session_col: str = "session_id",
    legs: DataFrame | None = None,
) -> DataFrame:
    """Kilometres travelled per session of at least ``min_checkins`` distinct rows.

    Legs join consecutive distinct rows in time order (ties by checkin_id,
    lat, lon) with no return leg. Columns: session_id, n_checkins, distance_km.
    """
    legs = legs if legs is not None else session_legs(checkins, session_col)
    return (
        legs.groupBy(session_col)
        .agg(
            F.count(F.lit(1)).alias("n_checkins"),
            F.coalesce(F.sum("leg_km"), F.lit(0.0)).alias("distance_km"),
        )
        .where(F.col("n_checkins") >= min_checkins)
    )


def session_paths(checkins: DataFrame, min_checkins: int = MIN_DISTANCE_CHECKINS, session_col: str = "session_id") -> DataFrame:
    """Each qualifying session as one record: sorted user IDs, ordered points, distance.

    The point list of a session is one value, so its size is bounded by the
    largest session; this is an export format for sessions of ordinary size.
    """
    _, legs = _legs(checkins, session_col)
    dist = session_distance(checkins, min_checkins, session_col, legs=legs)
    point = F.struct(
        F.col("seq"),
        F.col("utc_time"),
        F.col("lat"),
        F.col("lon"),
        F.col("checkin_id"),
    )
    paths = legs.join(dist.select(session_col), session_col, "left_semi").groupBy(session_col).agg(
        F.array_sort(F.collect_set("user_id")).alias("user_ids"),
        F.array_sort(F.collect_list(point)).alias("_pts"),
    )
    points = F.transform(
        "_pts",
        lambda p: F.struct(
            p["utc_time"].alias("utc_time"),
            p["lat"].alias("lat"),
            p["lon"].alias("lon"),
            p["checkin_id"].alias("checkin_id"),
        ),
    )
    return paths.join(dist, session_col).select(
        session_col, "user_ids", points.alias("points"), "distance_km"
    )


def longest_sessions(distances: DataFrame, k: int = 10, session_col: str = "session_id") -> DataFrame:
    """Top ``k`` sessions by distance_km, ties to the smaller session_id; adds rank."""
    from pyspark.sql import Window

    top = distances.orderBy(F.col("distance_km").desc(), F.col(session_col).asc()).limit(k)
    w = Window.orderBy(F.col("distance_km").desc(), F.col(session_col).asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        session_col,
        "n_checkins",
        "distance_km",
    )


def user_total_distance(checkins: DataFrame, session_col: str = "session_id") -> DataFrame:
    """Distance of qualifying sessions summed per user appearing in them."""
    rows, legs = _legs(checkins, session_col)
    dist = session_distance(checkins, session_col=session_col, legs=legs)
    users = rows.select(session_col, "user_id").distinct()
    return (
        users.join(dist, session_col)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_sessions"), F.sum("distance_km").alias("total_km"))
    )


def impossible_travel_legs(checkins: DataFrame, max_kmh: float = 1000.0, session_col: str = "session_id") -> DataFrame:
    """Legs whose implied speed exceeds ``max_kmh`` (or positive distance in zero time)."""
    legs = session_legs(checkins, session_col).where(F.col("prev_utc").isNotNull())
    gap = seconds_between("prev_utc", "utc_time")
    legs = legs.withColumn("gap_s", gap)
    kmh = F.when(F.col("gap_s") != 0, F.col("leg_km") / (F.col("gap_s") / F.lit(3600.0)))
    flagged = legs.withColumn("kmh", kmh).where(
        (F.col("leg_km") > 0) & ((F.col("gap_s") == 0) | (F.col("kmh") > F.lit(float(max_kmh))))
    )
    return flagged.select(session_col, "seq", "gap_s", "leg_km", "kmh")
