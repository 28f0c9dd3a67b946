"""As-of join: every row with the latest event of its key that isn't after it.

Rows and events are merged in the order of key and time, and each row takes the
last event before it. The order is cut into range buckets, as for session
legs, so that one busy key spans several tasks; what the last event before a
bucket was comes from a summary with one row for each bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopulse.operators.legs import split_points, with_bucket


def with_latest_event(rows: DataFrame, events: DataFrame, key: str, at: str, name: str = "event", buckets: int | None = None) -> DataFrame:
    """``rows`` plus a struct ``name``: the columns of the latest event with the same ``key`` and a time up to the row's.

    Both inputs have ``key`` and the whole number ``at``. Among events of one key
    and time, the greatest by the remaining columns, in their order, counts. The
    struct is NULL if there is no such event, or the row has no key or time. Both
    inputs are read several times, so they should be stored.
    """
    same = F.col(key).cast("string")
    others = [c for c in events.columns if c not in (key, at)]
    latest = events.where(F.col(key).isNotNull() & F.col(at).isNotNull()).groupBy(key, at).agg(F.max(F.struct(*others)).alias("e"))
    latest = latest.select(same.alias("s"), F.col(at).alias("t"), F.lit(0).alias("side"), F.struct(F.col(at), "e.*").alias("e"))
    # Rows without key or time come before every event of their key; no event has the key ''.
    asked = rows.select(F.coalesce(same, F.lit("")).alias("s"), F.coalesce(F.col(at), F.lit(-(2**63))).alias("t"), F.lit(1).alias("side"), F.struct("*").alias("r"))
    both = latest.unionByName(asked, allowMissingColumns=True)

    # Rows of one key and time share a bucket.
    place = F.struct("s", "t", F.lit("").alias("c"), F.lit(0.0).alias("y"), F.lit(0.0).alias("x"))
    sampled = rows.select(F.coalesce(same, F.lit("")).alias("s"), F.coalesce(F.col(at), F.lit(-(2**63))).alias("t")).unionByName(latest.select("s", "t"))
    points = split_points(sampled.select(place.alias("k")), buckets)
    placed = with_bucket(both, place, points)
    lasts = placed.where("side = 0").groupBy("_pid").agg(F.max_by(F.struct("s", "e"), F.struct("s", "t")).alias("last"))
    numbers = rows.sparkSession.range(len(points) + 1).select(F.col("id").cast("int").alias("_pid"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    before = numbers.join(lasts, "_pid", "left").select("_pid", F.last("last", ignorenulls=True).over(earlier).alias("before"))

    merged = placed.repartitionById(len(points) + 1, F.col("_pid").cast("int"))
    order = Window.partitionBy("_pid").orderBy("s", "t", "side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    event = F.when(F.col("side") == 0, F.struct("s", "e"))
    found = merged.withColumn("found", F.last(event, ignorenulls=True).over(order)).where("side = 1").join(F.broadcast(before), "_pid")
    found = found.withColumn("found", F.coalesce("found", "before"))
    return found.select("r.*", F.when(F.col("found.s") == F.col("s"), F.col("found.e")).alias(name))
