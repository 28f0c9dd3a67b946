"""Gapless numbers for the rows of each group, without one task for each group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(rows: DataFrame, group: Column, order: list[Column], name: str) -> DataFrame:
    """`rows` with `name`: 0, 1, 2, ... inside each group.

    A group is dealt over buckets by a hash of `order`; rows are numbered inside their bucket and
    moved up by the rows in the group's earlier buckets. So a group that holds a third of all rows
    is still numbered by many tasks. Rows equal in `order` are numbered in any order. Columns
    beginning with `_number_` are the function's own.
    """
    buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["_number_group", "_number_bucket"]
    dealt = rows.withColumns({keys[0]: F.struct(group), keys[1]: F.pmod(F.xxhash64(*order), F.lit(buckets))})
    earlier = Window.partitionBy(keys[0]).orderBy(keys[1]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy(*keys)
        .count()
        .select(*keys, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_number_offset"))
    )
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        dealt.withColumn("_number_within", within)
        .join(offsets, keys)
        .withColumn(name, F.col("_number_within") - 1 + F.col("_number_offset"))
        .drop(*keys, "_number_within", "_number_offset")
    )
