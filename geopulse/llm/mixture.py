"""Mixing sources to target weights: exact word budgets met by subset sums over document lengths."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopulse.llm.numbering import number_rows

#: Words of a source's budget that dynamic programming fits; the rest is taken evenly from all lengths.
FIT_WORDS = 50_000


def word_count(text: str):
    return F.coalesce(F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")), F.lit(0))


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """(source, source_size, target) for `sizes` of (source, size).

    Sources in code point order, null last, take the weights in turn. Together the targets make
    `share` of all words. No target exceeds `most` times its source: what is above goes to the others
    by weight. With sources ordered by cap over weight, the capped ones come first; a source's level
    is the target for one unit of weight if exactly those before it are capped. The windows run over
    one row for each source.
    """
    ranked = Window.orderBy(F.col("source").isNull(), "source")
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "rank")
    before, onward = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("rank", F.row_number().over(ranked) - 1)
        .withColumn("weight", F.get(F.lit(list(weights)), F.col("rank") % len(weights)))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(share))
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
        .withColumn("open", F.col("cap") > F.col("weight") * F.col("level"))
        .withColumn("level", F.max(F.when(F.col("open"), F.col("level"))).over(everything))
        .select("source", "source_size", F.coalesce(F.least("cap", F.col("weight") * F.col("level")), "cap").alias("target"))
    )


def nearest_sum(lengths: list[int], counts: list[int], budget: int) -> list[int]:
    """How many of each length to take so that the sum comes nearest to `budget` from below.

    Bounded knapsack over a bit set of reachable sums; counts are split into powers of two.
    """
    mask, reach, steps = (1 << (budget + 1)) - 1, 1, []
    for i, (length, count) in enumerate(zip(lengths, counts, strict=True)):
        part, count = 1, min(count, budget // length)
        while count and not reach >> budget & 1:
            part = min(part, count)
            steps.append((i, part, reach))
            reach |= reach << part * length & mask
            count, part = count - part, part * 2
    taken, at = [0] * len(lengths), reach.bit_length() - 1
    for i, part, earlier in reversed(steps):
        if not earlier >> at & 1:
            taken[i] += part
            at -= part * lengths[i]
    return taken


def fit_budget(lengths: pd.DataFrame) -> pd.DataFrame:
    """Copies of every document of each length in one source, and how many get one more."""
    lengths = lengths.sort_values("size", ascending=False, ignore_index=True)
    target, total = float(lengths["target"].iloc[0]), int(lengths["source_size"].iloc[0])
    copies = int(target // total)
    budget = round(target - copies * total)
    size, count = lengths["size"].tolist(), lengths["n"].tolist()
    more = [n * budget // total for n in count]
    rest = budget - sum(s * m for s, m in zip(size, more, strict=True))
    for i, s in enumerate(size):
        step = min(count[i] - more[i], max(0, rest - FIT_WORDS) // s)
        more[i] += step
        rest -= step * s
    left = [n - m for n, m in zip(count, more, strict=True)]
    fitted = nearest_sum(size, left, max(0, min(rest, FIT_WORDS + max(size))))
    lengths["copies"] = copies
    lengths["more"] = [m + f for m, f in zip(more, fitted, strict=True)]
    return lengths[["source", "size", "copies", "more"]]


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 1
) -> DataFrame:
    """(row, size, source_size, target, copies) for each document; `row` holds its columns.

    The mix takes a document `copies` times. Documents of each exact length are counted for every
    source, the counts are fitted to the source's budget, and a seeded hash of doc_id picks the
    documents that get one copy more than the others of their length. Texts without words are never
    taken. A null source is a source of its own. Only length counts are gathered for a source, and a
    source of w words has fewer than the square root of 2w lengths.
    """
    rows = docs.select(F.struct("*").alias("row"), docs["source"].alias("source"), word_count(docs["text"]).cast("long").alias("size"))
    targets = source_targets(rows.select("source", "size"), weights, share, most)
    same = targets["source"].eqNullSafe
    counts = rows.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n"))
    plan = (
        counts.join(targets, same(counts["source"]))
        .select(counts["source"], "size", "n", "source_size", "target")
        .groupBy("source")
        .applyInPandas(fit_budget, "source string, size long, copies long, more long")
        .select(F.struct("source", "size").alias("length"), "copies", "more")
    )
    order = [F.xxhash64(F.col("row")["doc_id"], F.lit(seed)), F.xxhash64("row")]
    rows = number_rows(rows.withColumn("length", F.struct("source", "size")), F.col("length"), order, "place")
    picked = rows.join(plan, "length", "left").select(
        "row", "source", "size", F.coalesce(F.col("copies") + (F.col("place") < F.col("more")).cast("long"), F.lit(0)).alias("copies")
    )
    return picked.join(targets, same(picked["source"])).select("row", "size", "source_size", "target", "copies")
