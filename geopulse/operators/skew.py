"""Joining a large table to one row per key when a few keys hold a large share of rows.

A plain shuffle join sends every row of a key to one task, so a key holding
a third of the rows becomes one task holding a third of the work. Here a key
is *hot* when it holds more than ``total / tasks`` rows; there are at most
``tasks`` such keys, so the hot-key table has a proven size bound and is
broadcast. A hot key with ``n`` rows gets ``ceil(n / (total / tasks))`` salts:
its rows take a salt from a hash of their own columns, and its single row on
the other side is repeated once per salt. Every hot key then spreads over
tasks of ordinary size; other keys join as usual. Nothing is collected to the
driver: the hot keys are computed inside the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_key_salts(counts: DataFrame, key: str, count_col: str, tasks: int) -> DataFrame:
    """(key, _salts) for keys holding more than total / tasks rows; at most ``tasks`` rows."""
    total = counts.agg(F.sum(count_col).alias("_total"))
    target = F.greatest(F.lit(1.0), F.col("_total") / F.lit(float(tasks)))
    return (
        counts.select(key, count_col)
        .crossJoin(total)
        .where(F.col(count_col) > target)
        .select(key, F.ceil(F.col(count_col) / target).cast("int").alias("_salts"))
    )


def salted_join(
    big: DataFrame,
    per_key: DataFrame,
    key: str,
    counts: DataFrame,
    count_col: str,
    tasks: int | None = None,
    how: str = "inner",
) -> DataFrame:
    """``big`` joined to ``per_key`` (one row per key), hot keys spread over several tasks.

    ``counts`` holds the number of ``big`` rows per key in ``count_col``.
    """
    tasks = tasks or int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = F.broadcast(hot_key_salts(counts, key, count_col, tasks))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.col("_salts"))
    left = (
        big.join(hot, key, "left")
        .withColumn("_salt", F.when(F.col("_salts").isNotNull(), salt).otherwise(F.lit(0)).cast("int"))
        .drop("_salts")
    )
    copies = F.when(F.col("_salts").isNotNull(), F.sequence(F.lit(0), F.col("_salts") - 1)).otherwise(F.array(F.lit(0)))
    right = per_key.join(hot, key, "left").withColumn("_salt", F.explode(copies)).drop("_salts")
    return left.join(right, [key, "_salt"], how).drop("_salt")
