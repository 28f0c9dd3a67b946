"""How far the word use of each source is from that of the other sources of its language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopulse.llm.chunk_terms import count_terms
from geopulse.plans.context import fresh_dir

#: Documents of a language that must hold a term for it to be kept.
LEAST_DOCS = 30
#: Occurrences that every kept term has in advance, so that rare ones don't weigh too much.
EXTRA = 5
#: Shares are whole numbers, in parts of this.
WHOLE = 1_000_000_000
TOP_TERMS = 50


def share(n: Column | str, total: Column | str, terms: Column | str) -> Column:
    """The smoothed share of a term with `n` of `total` occurrences among `terms` kept terms, rounded down, plus 1."""
    n, total, terms = (F.col(x) if isinstance(x, str) else x for x in (n, total, terms))
    parts = F.lit(WHOLE).cast("decimal(18,0)") * (n + EXTRA).cast("decimal(19,0)")
    return F.lit(1) + F.call_function("div", parts, total + F.lit(EXTRA) * terms)


def _distances(rows: DataFrame) -> DataFrame:
    """(lang, a, b, value): summed differences of the shares in `shares`, an array for each term, at places a and b."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                lists = batch.column(1).filter(pa.array(langs.indices.to_numpy() == code))
                shares = lists.flatten().to_numpy().reshape(len(lists), -1)
                sources = shares.shape[1]
                for a in range(sources):
                    found = np.abs(shares - shares[:, a : a + 1]).sum(axis=0)
                    yield pa.RecordBatch.from_pydict(
                        {"lang": [lang] * sources, "a": np.full(sources, a, np.int32), "b": np.arange(sources, dtype=np.int32), "value": found}
                    )

    parts = rows.select("lang", "shares").mapInArrow(run, "lang string, a int, b int, value long")
    return parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, least: int = LEAST_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part `pair` ranks the other sources by the summed difference of the shares of all kept terms,
    farthest first. Part `term` ranks the `top` terms that the source uses more than its language does.
    Null texts, languages and sources count as empty strings, and a source without terms is compared
    like any other. Ties go by the item's bytes. An empty table gives an empty result.
    """
    docs = docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source")])
    groups, kept = count_terms(docs, "lang", "source", least)
    kept = kept.withColumn("lang_n", F.aggregate(F.map_values("n"), F.lit(0).cast("long"), lambda total, n: total + n))

    sizes = kept.select(F.explode("n").alias("group", "n")).groupBy("group").agg(F.sum("n").alias("total"))
    sizes = groups.join(sizes, "group", "left").fillna(0, ["total"])
    sources = F.array_sort(F.collect_list(F.struct("source", "group", "total")))
    langs = sizes.groupBy("set", "lang").agg(sources.alias("sources"), F.sum("total").alias("lang_total"))
    langs = langs.join(kept.groupBy("set").agg(F.count("*").alias("terms")), "set", "left").fillna(0, ["terms"])
    # Stored, its size is known, and a small table goes to all workers instead of shuffling the terms.
    stored = fresh_dir(docs.sparkSession, "source-divergence")
    langs.write.parquet(stored)
    langs = docs.sparkSession.read.parquet(stored)
    sizes = langs.select("set", "lang", "lang_total", "terms", F.inline("sources"))

    dense = F.transform("sources", lambda s: share(F.coalesce(F.try_element_at("n", s["group"]), F.lit(0)), s["total"], F.col("terms")))
    distances = _distances(kept.join(langs, "set").select("lang", dense.alias("shares")))

    def places(name: str) -> DataFrame:
        """Every source of every language with its place in the arrays of shares."""
        found = langs.select("lang", F.posexplode("sources").alias(name, "_source"))
        return found.select("lang", name, F.col("_source.source").alias(f"{name}_source"))

    pairs = places("a").join(places("b"), "lang").where("a != b").join(distances, ["lang", "a", "b"], "left")
    pairs = pairs.select("lang", F.col("a_source").alias("source"), F.lit("pair").alias("part"), F.col("b_source").alias("item"), F.coalesce("value", F.lit(0)).alias("value"))

    own = kept.select("set", "term", "lang_n", F.explode("n").alias("group", "n")).join(sizes, ["set", "group"])
    more = share("n", "total", "terms") - share("lang_n", "lang_total", "terms")
    terms = own.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), more.alias("value")).where("value > 0")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top))
