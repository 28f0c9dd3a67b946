"""A training corpus from raw documents: good ones, once each, clear of benchmarks, mixed and sharded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm import benchmark_overlap, line_quality, mixture, near_copies, queries, shards
from geopulse.plans.context import fresh_dir
from geopulse.sources.tables import read_table

#: Documents that share at least this part of their five-word runs are copies of each other.
SAME_PERCENT = 80


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose lines are good; null and empty texts are judged as one empty line."""
    model = queries.quality_model(docs, read_table(spark, folder, "labels"))
    return line_quality.score_documents(docs, model).where(F.col("score") >= queries.GOOD).select("row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, and one row of those equal in doc_id and text.

    Documents without words are no copies of each other. Different texts under one doc_id are different documents.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("_id"), F.struct(*docs.columns).alias("_row"))
    named = keyed.select(F.col("_id").alias("doc_id"), "_row.text")
    copies = near_copies.near_copy_components(named, SAME_PERCENT).where("not kept").select(F.col("doc_id").alias("_id")).distinct()
    return keyed.join(copies, "_id", "left_anti").dropDuplicates(["_id"]).select("_row.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    found = benchmark_overlap.find_passages(docs, read_table(spark, folder, "benchmark"))
    return found.where(F.size("hit_words") == 0).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each source at its target size; a document taken twice is there twice."""
    taken = mixture.mix_sources(docs).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document with its shard and its place there; these replace columns of the same names."""
    kept = [f"row.`{name}`" for name in docs.columns if name not in ("shard", "slot")]
    return shards.shard_documents(docs, queries.SHARDS, planned=queries.SHARDS).select(*kept, "shard", "slot")


STAGES = [
    ("quality", keep_good),
    ("near_copies", keep_one_copy),
    ("benchmark", drop_benchmark_text),
    ("mix", mix),
    ("shard", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of `folder`; each one's result is stored before the next begins."""
    docs, work = read_table(spark, folder, "documents"), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
