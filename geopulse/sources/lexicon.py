"""Tone word lists merged into one word -> polarity table.

Every stored line is an entry exactly as stored: comment lines, the empty
line, upper case and trailing spaces all stay. Negative entries get -1,
positive entries +1, and positive wins where a word is on both lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merged_lexicon(positive: DataFrame, negative: DataFrame, word_col: str = "word") -> DataFrame:
    """One row per distinct entry: ``word``, ``polarity`` (1 or -1, INT)."""
    tagged = negative.select(F.col(word_col).alias("word"), F.lit(-1).alias("polarity")).unionByName(
        positive.select(F.col(word_col).alias("word"), F.lit(1).alias("polarity"))
    )
    return (
        tagged.where(F.col("word").isNotNull())
        .groupBy("word")
        .agg(F.max("polarity").cast("int").alias("polarity"))
    )
