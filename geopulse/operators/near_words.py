"""Tokens that are one character away from a listed word, found through what both leave when a character is dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _shortened(word: Column) -> Column:
    """Hashes of the word itself and of the word without each one of its characters."""
    dropped = F.transform(
        F.sequence(F.lit(1), F.length(word)), lambda i: F.xxhash64(F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))
    )
    return F.array_distinct(F.concat(F.array(F.xxhash64(word)), dropped))


def near_words(tokens: DataFrame, words: DataFrame, least: int = 5) -> DataFrame:
    """Each of ``tokens`` (column token, distinct) with every one of ``words`` (column word) exactly one edit away.

    An edit inserts, deletes or replaces one character. Two strings that are one edit
    apart share a form with at most one character dropped, so only those that share one
    are compared, never all pairs. Strings shorter than ``least`` are left out; so are
    tokens longer than any word by more than one character.
    """
    longest = words.agg(F.max(F.length("word")).alias("longest"))
    fitting = tokens.where(F.length("token") >= least).join(F.broadcast(longest), F.length("token") <= F.col("longest") + 1).drop("longest")
    left = fitting.withColumn("form", F.explode(_shortened(F.col("token"))))
    right = words.where(F.length("word") >= least).withColumn("form", F.explode(_shortened(F.col("word"))))
    return left.join(right, "form").where(F.levenshtein("token", "word") == 1).drop("form").distinct()
