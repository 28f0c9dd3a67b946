"""Corpus jobs over the tables of a folder, each a function of (spark, folder)."""

from __future__ import annotations

import os
import pathlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm import benchmark_overlap, byte_tokens, count_filter, host_trust, language, line_quality, mixture, near_copies, repeated_lines, secrets, shards, whitening
from geopulse.llm.source_divergence import audit_sources
from geopulse.sources.tables import read_table

#: What `source_divergence` returns, in DuckDB's SQL over the same tables.
SOURCE_DIVERGENCE_SQL = pathlib.Path(__file__).with_name("source_divergence.sql").read_text()
SHARDS = 40
GOOD = 0.7
ALLOWED = ("com/", "www.example.com/en/")
BLOCKED = ("example.com/en/", "net/es/", "net/fr/")


def fold(parts: int) -> Column:
    """One of `parts` folds, fixed by doc_id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def _held_out(parts: int, part: int) -> Column:
    return F.coalesce(fold(parts) == part, F.lit(False)).alias("held_out")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard, its place there, and the shard it would have with one more."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", "text", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shards.shard_documents(sized, SHARDS, planned=SHARDS).select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), "grown_shard"
    )


def quality_model(docs: DataFrame, labels: DataFrame) -> line_quality.LineModel:
    """Learned from all folds of the labels but the held-out one."""
    return line_quality.train(docs, labels.where(fold(4) != 2))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality from its lines; `predicted` is 1 for documents worth keeping."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = line_quality.score_documents(docs, quality_model(docs, read_table(spark, folder, "labels"))).select("row.doc_id", "score")
    return scored.select("doc_id", _held_out(4, 2), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the languages of two thirds of the documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = language.predict_languages(docs, language.train(docs.where(fold(3) != 1)))
    return found.select("doc_id", _held_out(3, 1), "lang_pred", "score")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a bigram model of six sevenths of the documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = count_filter.score_documents(docs, docs.where(fold(7) != 2))
    return scored.select("doc_id", _held_out(7, 2), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's repetition counts and whether enough of it is its own."""
    return repeated_lines.judge_documents(read_table(spark, folder, "documents").select("doc_id", "text", "source"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies, named by its smallest doc_id."""
    return near_copies.near_copy_components(read_table(spark, folder, "documents").select("doc_id", "text"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials."""
    return secrets.scan_documents(read_table(spark, folder, "documents"))


def document_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in a benchmark, and in which of its items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = benchmark_overlap.find_passages(docs, read_table(spark, folder, "benchmark"))
    return found.select(
        "row.doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.array_distinct("items")), ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix with set weights for the sources."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return mixture.mix_sources(docs).select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl every page, by URL rules and by the company its host keeps."""
    return host_trust.judge_urls(read_table(spark, folder, "pages"), ALLOWED, BLOCKED)


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's byte-level BPE tokens, and what they decode to, as digests.

    `tokenizers` is the folder that holds the rank file, by default the one named in TOKENIZER_DIR.
    """
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    vocabulary = byte_tokens.ByteVocabulary(byte_tokens.read_ranks(ranks))
    tokens = byte_tokens.encode_texts(read_table(spark, folder, "documents"), vocabulary).select("doc_id", "n_tokens", "ids")
    decoded = byte_tokens.decode_ids(tokens, vocabulary)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding along the four leading components of the distinct ones, in standard deviations."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(vectors)
    if model is None:
        empty = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], empty)
    explained = F.element_at(F.array(*map(F.lit, model.explained.tolist())), F.col("component"))
    return whitening.whiten(vectors, model).select(
        "vec_id",
        "component",
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained.alias("explained"),
        F.lit(model.identity_error).cast("double").alias("identity_error"),
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's word use is from other sources of its language, and its most typical terms."""
    return audit_sources(read_table(spark, folder, "documents"))
