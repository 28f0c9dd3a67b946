"""Consecutive points of each session, in time order, without one task per session.

A session's legs need its rows in order. Windowing by session would put each
session into one task, and one hot session can hold a large share of all
rows. Instead every row gets a *range bucket* of the full order key
``(session_id, utc_time, checkin_id, lat, lon)``:

* split points are the quantiles of a bounded random sample of the keys
  (a few dozen keys per bucket, collected to the driver), so buckets are
  balanced however large a session is, and a big session simply spans
  several consecutive buckets;
* the bucket is a pure function of the row (a binary search over the split
  points, held as one constant array), so recomputing any part of the plan,
  for instance after losing an executor, puts every row in the same bucket.

A window over the bucket gives each row its predecessor and its position in
its session. What a bucket cannot see is the row just before its first row
and how many rows of its first session earlier buckets hold. Both come from a
summary with one row per bucket (first session, last session with its row
count and last point), stitched with a window over bucket ids and broadcast
back; its size is the number of buckets.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopulse.functions.clock import wall_clock_micros
from geopulse.functions.geo import haversine_km

ORDER_COLUMNS = ["utc_time", "checkin_id", "lat", "lon"]
SAMPLE_PER_BUCKET = 20
SAMPLE_SEED = 7
# About 1 GB of check-ins, which a task sorts with little spilling.
ROWS_PER_BUCKET = 10_000_000


def _point(s: Column, carry: tuple[str, ...] = ()) -> Column:
    return F.struct(
        s.alias("s"),
        F.col("utc_time").alias("t"),
        F.col("lat").alias("lat"),
        F.col("lon").alias("lon"),
        *[F.col(c).alias(f"x_{c}") for c in carry],
    )


def _bucket_key(session_col: str) -> Column:
    """Order key with the time as zone-free microseconds, in the order of the time."""
    return F.struct(
        F.col(session_col).cast("string").alias("s"),
        wall_clock_micros("utc_time").alias("t"),
        F.col("checkin_id").cast("string").alias("c"),
        F.col("lat").cast("double").alias("y"),
        F.col("lon").cast("double").alias("x"),
    )


def split_points(keys: DataFrame, buckets: int | None) -> list:
    """Sorted, distinct bucket boundaries from a sample of ``keys`` (column ``k``).

    Without ``buckets`` there is one for each shuffle partition, and more where
    those would hold over ``ROWS_PER_BUCKET`` rows.
    """
    total = keys.count()
    if buckets is None:
        partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        buckets = max(partitions, total // ROWS_PER_BUCKET)
    if buckets <= 1:
        return []
    if total == 0:
        return []
    fraction = min(1.0, buckets * SAMPLE_PER_BUCKET / total)
    sample = keys.sample(False, fraction, SAMPLE_SEED).orderBy("k").collect()
    if not sample:
        return []
    picks = [sample[(i * len(sample)) // buckets]["k"] for i in range(1, buckets)]
    points = []
    for p in picks:
        if not points or tuple(p) != tuple(points[-1]):
            points.append(p)
    return points


KEY_SCHEMA = "array<struct<s:string,t:bigint,c:string,y:double,x:double>>"


def _boundary_array(points: list) -> Column:
    """The sorted boundaries as one constant array (a single literal after constant folding)."""
    doc = json.dumps([{f: p[f] for f in ("s", "t", "c", "y", "x")} for p in points], allow_nan=True)
    return F.from_json(F.lit(doc), KEY_SCHEMA)


def with_bucket(df: DataFrame, key: Column, points: list, name: str = "_pid") -> DataFrame:
    """Adds ``name`` = number of boundaries <= key, by binary search over the constant array.

    Each of the log2(len(points)) steps is one small projection, so the plan
    stays small however many buckets there are.
    """
    m = len(points)
    if m == 0:
        return df.withColumn(name, F.lit(0))
    bounds = _boundary_array(points)
    out = df.withColumn("_bk", key).withColumn(name, F.lit(0))
    step = 1 << (m.bit_length() - 1)
    while step >= 1:
        nxt = F.col(name) + F.lit(step)
        hit = (nxt <= F.lit(m)) & (F.get(bounds, nxt - 1) <= F.col("_bk"))
        out = out.withColumn(name, F.when(hit, nxt).otherwise(F.col(name)))
        step //= 2
    return out.drop("_bk")


def ordered_legs(
    rows: DataFrame,
    session_col: str = "session_id",
    buckets: int | None = None,
    sample_from: DataFrame | None = None,
    carry: tuple[str, ...] | list[str] = (),
    then_by: tuple[str, ...] = (),
    keep_bucket: bool = False,
) -> DataFrame:
    """Rows of ``rows`` plus ``seq``, ``prev_utc``, ``prev_lat``, ``prev_lon`` and ``leg_km``.

    ``rows`` must hold non-NULL session, utc_time, lat and lon; it is used as
    given (apply ``distinct()`` first for distinct-row semantics). ``seq`` is
    the 1-based position in the session ordered by utc_time, checkin_id, lat,
    lon; the previous-point columns and ``leg_km`` are NULL for ``seq`` 1.
    ``sample_from`` (default ``rows``) supplies the keys sampled for the
    bucket boundaries; a cheaper superset such as the rows before
    de-duplication works as well. Each column named in ``carry`` also gets a
    ``prev_<name>`` column with the previous row's value. ``then_by`` names
    columns that order rows equal in all four ordering columns. ``keep_bucket``
    leaves the row's range bucket in ``_pid``, for :func:`running_totals`.
    """
    carry = tuple(carry)
    s = F.col(session_col)
    order = [F.col(c) for c in (*ORDER_COLUMNS, *then_by)]
    key = [s, *order]
    key_struct = F.struct(*key)

    source = sample_from if sample_from is not None else rows
    points = split_points(source.select(_bucket_key(session_col).alias("k")), buckets)
    bucketed = with_bucket(rows, _bucket_key(session_col), points)

    # One row per (bucket, session), then one row per bucket.
    per_session = bucketed.groupBy("_pid", session_col).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(_point(s, carry), key_struct).alias("_last"),
    )
    summary = per_session.groupBy("_pid").agg(
        F.min(s).alias("_first_s"),
        F.max_by(F.struct(F.col("_n").alias("n"), F.col("_last").alias("p")), s).alias("_tail"),
    )
    # Rows of a bucket's first session held by earlier buckets: that session
    # is the last one of each earlier bucket it spans.
    so_far = F.sum("_tail.n").over(Window.partitionBy("_tail.p.s").orderBy("_pid"))
    before = Window.orderBy("_pid")
    offsets = summary.withColumn("_so_far", so_far).select(
        "_pid",
        "_first_s",
        F.lag("_tail.p").over(before).alias("_prev_last"),
        F.when(F.lag("_tail.p.s").over(before) == F.col("_first_s"), F.lag("_so_far").over(before))
        .otherwise(F.lit(0))
        .alias("_carry"),
    )

    # Each bucket goes straight to the partition of its number and is one window partition.
    ranged = bucketed.repartitionById(len(points) + 1, F.col("_pid").cast("int"))
    w = Window.partitionBy("_pid").orderBy(*key)
    w_session = Window.partitionBy("_pid", session_col).orderBy(*order)  # the same sort as w
    local = ranged.withColumn("_prev", F.lag(_point(s, carry)).over(w)).withColumn(
        "_seq", F.row_number().over(w_session)
    )

    stitched = local.join(F.broadcast(offsets), "_pid", "left")
    prev_any = F.coalesce(F.col("_prev"), F.col("_prev_last"))
    same = prev_any["s"] == s
    seq = F.col("_seq") + F.when(s == F.col("_first_s"), F.col("_carry")).otherwise(F.lit(0))
    out = stitched.select(
        *rows.columns,
        *(["_pid"] if keep_bucket else []),
        seq.cast("long").alias("seq"),
        F.when(same, prev_any["t"]).alias("prev_utc"),
        F.when(same, prev_any["lat"]).alias("prev_lat"),
        F.when(same, prev_any["lon"]).alias("prev_lon"),
        *[F.when(same, prev_any[f"x_{c}"]).alias(f"prev_{c}") for c in carry],
    )
    return out.withColumn("leg_km", haversine_km("prev_lat", "prev_lon", "lat", "lon"))


def running_totals(legs: DataFrame, values: dict[str, Column], session_col: str = "session_id") -> DataFrame:
    """``legs`` plus ``<name>_so_far`` and ``<name>_total`` of each non-negative value, per session.

    ``legs`` comes from :func:`ordered_legs` with ``keep_bucket``. Totals are
    summed inside each bucket; only a bucket's first and last session can go on
    in another one, so what other buckets add has at most two rows per bucket.
    """
    part = Window.partitionBy("_pid", session_col).orderBy("seq")
    whole = part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = legs
    for name, value in values.items():
        so_far = F.sum(value).over(part.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        local = local.withColumn(f"{name}_so_far", so_far).withColumn(f"{name}_total", F.sum(value).over(whole))

    sums = F.struct(F.col(session_col).alias("s"), *[F.col(f"{name}_total").alias(name) for name in values])
    edges = local.groupBy("_pid").agg(F.min_by(sums, session_col).alias("first"), F.max_by(sums, session_col).alias("last"))
    edges = edges.select("_pid", F.explode(F.array_distinct(F.array("first", "last"))).alias("e"))
    across = Window.partitionBy("e.s").orderBy("_pid")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = across.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    others = edges.select(
        "_pid",
        F.col("e.s").alias(session_col),
        *[F.sum(f"e.{name}").over(before).alias(f"_{name}_before") for name in values],
        *[F.sum(f"e.{name}").over(everywhere).alias(f"_{name}_all") for name in values],
    )
    joined = local.join(F.broadcast(others), ["_pid", session_col], "left")
    for name in values:
        joined = joined.withColumn(
            f"{name}_so_far", F.coalesce(F.col(f"_{name}_before") + F.col(f"{name}_so_far"), F.col(f"{name}_so_far"))
        ).withColumn(f"{name}_total", F.coalesce(f"_{name}_all", f"{name}_total"))
    return joined.select(*legs.columns, *[f"{name}_{end}" for name in values for end in ("so_far", "total")])
