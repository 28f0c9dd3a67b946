"""Word-list sentiment of geotagged posts.

Per post: fold the text (canonical decomposition, non-ASCII removed,
lower-cased), split it on single spaces, add up the polarity of every token
that equals a lexicon entry exactly (repeats count, other tokens add 0), and
keep the sign. Aggregates then sum the signs, so each post counts -1, 0 or +1.

There are two ways to score, with the same result, and the caller picks one.
:func:`score_tokens` compiles the words into two hash-set lookups inside each
task: no shuffle, also on streams, for word lists that fit into a query plan.
:func:`score_tokens_by_join` joins tokens to the lexicon, of whatever size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopulse.functions.clock import (
    epoch_date,
    following_weekday_name,
    local_epoch_seconds,
    weekday_name,
)
from geopulse.functions.text import fold_lower_ascii, space_tokens
from geopulse.operators.near_words import near_words
from geopulse.operators.tokens import marked_tokens, token_frequency

# The post filter of the sentiment report: English posts tagged with a US city.
REPORT_LANG = "en"
REPORT_PLACE_TYPE = "city"
REPORT_COUNTRY = "US"


def report_filter(lang: str = REPORT_LANG, place_type: str = REPORT_PLACE_TYPE, country: str | None = REPORT_COUNTRY) -> Column:
    """Exact, case-sensitive post filter; ``country=None`` keeps every country."""
    cond = (F.col("lang") == lang) & (F.col("place_type") == place_type)
    if country is not None:
        cond = cond & (F.col("country_code") == country)
    return cond


def folded_tokens(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``folded`` (lower-case ASCII text) and ``tokens`` (single-space split)."""
    return df.withColumn("folded", fold_lower_ascii(F.col(text_col))).withColumn(
        "tokens", space_tokens(F.col("folded"))
    )


def _lexicon_sets(lexicon: DataFrame) -> tuple[list[str], list[str]]:
    rows = lexicon.select("word", "polarity").collect()
    pos = sorted(r["word"] for r in rows if r["polarity"] > 0)
    neg = sorted(r["word"] for r in rows if r["polarity"] < 0)
    return pos, neg


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def polarity_lookup_sql(pos: list[str], neg: list[str], token: str = "t") -> str:
    """SQL CASE giving +1 / -1 / 0 for a token; Catalyst turns each IN list into a hash set."""
    parts = ["CASE"]
    if pos:
        parts.append(f"WHEN {token} IN ({', '.join(map(_sql_string, pos))}) THEN 1")
    if neg:
        parts.append(f"WHEN {token} IN ({', '.join(map(_sql_string, neg))}) THEN -1")
    parts.append("ELSE 0 END")
    return " ".join(parts)


def score_tokens(df: DataFrame, lexicon: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Adds ``score`` (INT): the sum of lexicon polarities over the token array.

    NULL token arrays score 0.
    """
    lookup = polarity_lookup_sql(*_lexicon_sets(lexicon), "t")
    total = F.expr(f"aggregate(`{tokens_col}`, 0, (acc, t) -> acc + {lookup})")
    return df.withColumn("score", F.coalesce(total, F.lit(0)).cast("int"))


def without_list_words(df: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``tokens`` without lexicon entries and empty tokens, and ``has_list_word``; NULL tokens become none."""
    lookup = polarity_lookup_sql(*_lexicon_sets(lexicon), "t")
    tokens = F.coalesce("tokens", F.array().cast("array<string>"))
    return (
        df.withColumn("tokens", tokens)
        .withColumn("has_list_word", F.expr(f"exists(tokens, t -> {lookup} != 0)"))
        .withColumn("tokens", F.expr(f"filter(tokens, t -> t != '' AND {lookup} = 0)"))
    )


def score_tokens_by_join(df: DataFrame, lexicon: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """As :func:`score_tokens`, by a join on the words; equal token arrays are scored once."""
    hits = (
        df.select(F.col(tokens_col).alias("_tokens"))
        .distinct()
        .select("_tokens", F.explode("_tokens").alias("word"))
        .join(lexicon.select("word", "polarity"), "word")
        .groupBy("_tokens")
        .agg(F.sum("polarity").alias("_s"))
    )
    return (
        df.join(hits, F.col(tokens_col) == F.col("_tokens"), "left")
        .withColumn("score", F.coalesce(F.col("_s"), F.lit(0)).cast("int"))
        .drop("_tokens", "_s")
    )


def kept_posts(posts: DataFrame, country: str | None = REPORT_COUNTRY) -> DataFrame:
    """Posts passing :func:`report_filter` with a non-NULL offset, plus their ``local_date``."""
    kept = posts.where(report_filter(country=country) & F.col("tz_offset_min").isNotNull())
    return kept.withColumn("local_date", epoch_date(local_epoch_seconds("epoch_s", "tz_offset_min")))


def post_polarity(
    posts: DataFrame,
    lexicon: DataFrame,
    country: str | None = REPORT_COUNTRY,
    legacy_labels: bool = False,
    score: Callable[[DataFrame, DataFrame], DataFrame] = score_tokens,
) -> DataFrame:
    """Kept posts with weekday, local_date, score and polarity (sign of score).

    Keeps posts passing :func:`report_filter` with a non-NULL offset. The
    weekday is that of the calendar day containing ``epoch_s + 60 * offset``;
    ``legacy_labels`` names each day one day late, as old reports did.
    """
    day_name = following_weekday_name("local_date") if legacy_labels else weekday_name("local_date")
    scored = score(folded_tokens(kept_posts(posts, country)), lexicon)
    return scored.withColumn("weekday", day_name).withColumn(
        "polarity", F.signum("score").cast("int")
    )


def sentiment_by_place_weekday(polarity: DataFrame, by_country: bool = False) -> DataFrame:
    """Sum of post signs per (place_name, weekday), in report order."""
    keys = (["country_code"] if by_country else []) + ["place_name", "weekday"]
    return (
        polarity.groupBy(*keys)
        .agg(F.sum("polarity").cast("long").alias("polarity_sum"))
        .orderBy(*keys)
    )


def sentiment_by_weekday(polarity: DataFrame) -> DataFrame:
    return polarity.groupBy("weekday").agg(
        F.sum("polarity").cast("long").alias("polarity_sum"),
        F.count(F.lit(1)).alias("n_posts"),
    )


def daily_sentiment_by_place(polarity: DataFrame) -> DataFrame:
    return polarity.groupBy("place_name", "local_date").agg(
        F.sum("polarity").cast("long").alias("polarity_sum"),
        F.count(F.lit(1)).alias("n_posts"),
    )


def place_sentiment_mix(polarity: DataFrame) -> DataFrame:
    p = F.col("polarity")
    return polarity.groupBy("place_name").agg(
        F.count_if(p == 1).alias("n_positive"),
        F.count_if(p == 0).alias("n_neutral"),
        F.count_if(p == -1).alias("n_negative"),
        F.count(F.lit(1)).alias("n_posts"),
        F.sum(p).cast("long").alias("polarity_sum"),
    )


def lexicon_hit_counts(polarity: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per lexicon word matching some token: occurrences and posts with a hit."""
    hits = marked_tokens(polarity).withColumnRenamed("token", "word").join(lexicon.select("word", "polarity"), "word")
    return hits.groupBy("word", "polarity").agg(F.count("*").alias("n_hits"), F.count_if("first").alias("n_posts"))


def misspelt_lexicon_hits(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Tokens outside the lexicon that are one character away from one of its words, with how often they occur.

    ``posts`` has the column tokens. Each distinct token is compared once, whatever its number of occurrences.
    """
    words = lexicon.select("word", "polarity")
    found = token_frequency(posts).join(words.select(F.col("word").alias("token")), "token", "left_anti")
    return near_words(found, words).select("token", "word", "polarity", F.col("n_occurrences").alias("n_hits"), "n_posts")


def token_tone_association(polarity: DataFrame, lexicon: DataFrame) -> DataFrame:
    """For non-empty tokens outside the lexicon: kept posts of each sign containing them."""
    per_post = polarity.select("polarity", F.explode(F.array_distinct("tokens")).alias("token")).where(F.col("token") != "")
    outside = per_post.join(lexicon.select(F.col("word").alias("token")), "token", "left_anti")
    p = F.col("polarity")
    return outside.groupBy("token").agg(
        F.count_if(p == 1).alias("n_positive"),
        F.count_if(p == 0).alias("n_neutral"),
        F.count_if(p == -1).alias("n_negative"),
    )


def rising_tokens(posts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` tokens of each week (from Monday) whose posts rose most over the week before.

    ``posts`` has text and local_date. The earliest week has none before it and
    is left out. Columns: week_start, rank, token, n_posts, n_posts_before, rise.
    """
    weekly = posts.withColumn("week", F.to_date(F.date_trunc("week", F.col("local_date").cast("timestamp_ntz"))))
    earliest = weekly.agg(F.min("week").alias("_earliest"))
    counts = (
        folded_tokens(weekly)
        .select("week", F.explode(F.array_distinct("tokens")).alias("token"))
        .where(F.col("token") != "")
        .groupBy("week", "token")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Each count is this week's and the next week's "before".
    none = F.lit(0).cast("long")
    both = F.array(
        F.struct(F.col("week").alias("week_start"), F.col("n").alias("now"), none.alias("before")),
        F.struct(F.date_add("week", 7).alias("week_start"), none.alias("now"), F.col("n").alias("before")),
    )
    changes = (
        counts.select("token", F.inline(both))
        .groupBy("week_start", "token")
        .agg(F.sum("now").alias("n_posts"), F.sum("before").alias("n_posts_before"))
        .withColumn("rise", F.col("n_posts") - F.col("n_posts_before"))
        .where("rise > 0")
        .join(F.broadcast(earliest), F.col("week_start") > F.col("_earliest"))
    )
    order = Window.partitionBy("week_start").orderBy(F.desc("rise"), "token")
    ranked = changes.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("week_start", "rank", "token", "n_posts", "n_posts_before", "rise")
