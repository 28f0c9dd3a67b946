"""Dealing documents to shards by weighted hash draws down a tree of regions, racks and shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.llm.numbering import number_rows

#: Shards of a rack and racks of a region; the last ones may hold fewer.
RACK_SHARDS, REGION_RACKS = 5, 4


def tree(weights: Sequence[float], planned: int = 0) -> list[list[list[tuple[int, float]]]]:
    """Shards 0, 1, 2, ... with their weights, by region and rack.

    The first `planned` shards fill racks and regions. Each one after them opens a region of its
    own, so that no older region or rack changes.
    """
    shards = list(enumerate(weights))
    first, later = shards[:planned], shards[planned:]
    racks = [first[i : i + RACK_SHARDS] for i in range(0, len(first), RACK_SHARDS)]
    return [racks[i : i + REGION_RACKS] for i in range(0, len(racks), REGION_RACKS)] + [[[shard]] for shard in later]


def draw(key: Column, weight: Column, *node: Column) -> Column:
    """An exponential draw whose rate is the weight, fixed by the key and the node's place in the tree."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, *node), 11) + F.lit(0.5)) / F.lit(2.0**53)
    return -F.ln(uniform) / weight


def _descend(key: Column, weights: Column, *above: Column) -> Column:
    """The place of the child with the least draw, among children of these weights below the nodes `above`."""
    drawn = F.transform(weights, lambda weight, i: F.struct(draw(key, weight, *above, i).alias("draw"), i.alias("i")))
    return F.array_min(drawn)["i"]


def with_shard(rows: DataFrame, key: Column, weights: Sequence[float], name: str, planned: int = 0) -> DataFrame:
    """`rows` with the shard of `key` in column `name`. A weight must be above 0.

    The descent takes the region with the least draw, then its rack, then its shard. Each node has a
    draw of its own, with the summed weight of its shards as rate, so each subtree gets its share. A
    changed weight changes only the draws of the nodes above it: rows move into or out of its region,
    or inside it, and never between two others. A shard added after the planned ones is a region by
    itself and so only takes rows into itself.
    """
    regions = tree(weights, planned)
    numbers = lambda values: F.array(*[F.lit(float(v)) for v in values])
    total = lambda racks: sum(weight for rack in racks for _, weight in rack)
    by_region = numbers(map(total, regions))
    by_rack = F.array(*[numbers(total([rack]) for rack in racks) for racks in regions])
    by_shard = F.array(*[F.array(*[numbers(weight for _, weight in rack) for rack in racks]) for racks in regions])
    first = F.array(*[F.array(*[F.lit(rack[0][0]) for rack in racks]) for racks in regions])
    region, rack = F.col("_region"), F.col("_rack")
    return (
        rows.withColumn("_region", _descend(key, by_region))
        .withColumn("_rack", _descend(key, by_rack[region], region))
        .withColumn(name, first[region][rack] + _descend(key, by_shard[region][rack], region, rack))
        .drop("_region", "_rack")
    )


def shard_documents(docs: DataFrame, shards: int, weights: Sequence[float] | None = None, planned: int = 0) -> DataFrame:
    """(row, shard, slot, grown_shard) for each document; `row` holds its columns.

    `slot` numbers the rows of a shard from 0. `grown_shard` is the shard under one more shard of
    weight 1. The first `planned` shards stand in racks and regions. Equal doc_ids share a shard; a row without doc_id is dealt by its text, and one without
    either falls to one fixed shard. An empty table gives an empty result.
    """
    weights = list(weights or [1.0] * shards)
    rows = docs.select(
        F.struct("*").alias("row"),
        F.when(docs["doc_id"].isNull(), F.xxhash64(docs["text"])).otherwise(F.xxhash64(docs["doc_id"])).alias("key"),
    )
    dealt = with_shard(rows, F.col("key"), weights, "shard", planned)
    dealt = with_shard(dealt, F.col("key"), [*weights, 1.0], "grown_shard", planned)
    return number_rows(dealt, F.col("shard"), [F.col("key"), F.xxhash64("row")], "slot").drop("key")
