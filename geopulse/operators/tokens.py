"""Token and character statistics over raw text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopulse.functions.text import space_tokens, tab_fields_drop_trailing


def smallest_tokens(lines: DataFrame, k: int = 50, line_col: str = "line") -> DataFrame:
    """The ``k`` smallest space-separated tokens in code-point order, duplicates kept.

    Planned as a top-k: each task keeps its own ``k`` smallest, so only
    ``k x tasks`` tokens reach the final merge.
    """
    toks = lines.select(F.explode(space_tokens(F.col(line_col))).alias("token"))
    order = F.col("token").cast("binary")
    top = toks.orderBy(order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("token").cast("binary"))).cast("int").alias("rank"),
        "token",
    )


def field_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences of every tab-separated field value (trailing empty fields dropped)."""
    return (
        lines.select(F.explode(tab_fields_drop_trailing(F.col(line_col))).alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def char_total(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Total characters (code points) and number of lines."""
    return lines.agg(
        F.coalesce(F.sum(F.length(line_col)), F.lit(0)).cast("long").alias("total_chars"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def marked_tokens(posts: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """One row per token: ``token``, and ``first``, true for one of the equal tokens of a post.

    So one grouping by token gives both its occurrences and the posts that contain it.
    """
    ordered = posts.select(F.sort_array(tokens_col).alias("_t"))
    marked = F.transform("_t", lambda t, i: F.struct(t.alias("token"), ((i == 0) | (F.get("_t", i - 1) != t)).alias("first")))
    return ordered.select(F.inline(marked))


def token_frequency(posts: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Per non-empty token: all occurrences and posts containing it."""
    return marked_tokens(posts, tokens_col).where(F.col("token") != "").groupBy("token").agg(
        F.count("*").alias("n_occurrences"), F.count_if("first").alias("n_posts")
    )
