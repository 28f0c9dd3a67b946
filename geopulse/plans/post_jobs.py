"""Named post and sentiment jobs. Each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds tweets, positive_words, negative_words and, for the combined
city job, checkins and cities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.operators import sentiment as st
from geopulse.operators.tokens import token_frequency
from geopulse.plans.context import checkins_with_city
from geopulse.sources import tables
from geopulse.sources.lexicon import merged_lexicon as merge_word_lists


def lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return merge_word_lists(tables.positive_words(spark, folder), tables.negative_words(spark, folder))


def merged_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct word-list entry with polarity 1 or -1 (positive wins)."""
    return lexicon(spark, folder)


def _polarity(spark, folder, country=st.REPORT_COUNTRY, legacy=False):
    return st.post_polarity(tables.tweets(spark, folder), lexicon(spark, folder), country, legacy)


def tweet_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Per kept post: epoch_s, place_name, weekday, score and its sign."""
    return _polarity(spark, folder).select("epoch_s", "place_name", "weekday", "score", "polarity")


def sentiment_by_place_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return st.sentiment_by_place_weekday(_polarity(spark, folder))


def sentiment_by_place_weekday_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """The same sums labelled one day late, as historical reports were."""
    return st.sentiment_by_place_weekday(_polarity(spark, folder, legacy=True))


def sentiment_by_country_place_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return st.sentiment_by_place_weekday(_polarity(spark, folder, country=None), by_country=True)


def sentiment_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return st.sentiment_by_weekday(_polarity(spark, folder))


def daily_sentiment_by_place(spark: SparkSession, folder: str) -> DataFrame:
    return st.daily_sentiment_by_place(_polarity(spark, folder))


def place_sentiment_mix(spark: SparkSession, folder: str) -> DataFrame:
    return st.place_sentiment_mix(_polarity(spark, folder))


def lexicon_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    return st.lexicon_hit_counts(_polarity(spark, folder), lexicon(spark, folder))


def token_tone_association(spark: SparkSession, folder: str) -> DataFrame:
    return st.token_tone_association(_polarity(spark, folder), lexicon(spark, folder))


def folded_post_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every post (no filter) with folded text and its single-space tokens."""
    posts = tables.tweets(spark, folder).select("epoch_s", "place_name", "lang", "text")
    return st.folded_tokens(posts).select("epoch_s", "place_name", "lang", "folded", "tokens")


def post_token_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Token occurrences over English US city posts (posts without an offset included)."""
    posts = tables.tweets(spark, folder).where(st.report_filter())
    return token_frequency(st.folded_tokens(posts.select("text")))


def trending_tokens(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Per local week, the ``k`` tokens that gained most posts over the week before."""
    return st.rising_tokens(st.kept_posts(tables.tweets(spark, folder)), k)


def post_filter_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    posts = tables.tweets(spark, folder)
    return posts.groupBy("lang", "place_type", "country_code").agg(
        F.count(F.lit(1)).alias("n_posts")
    ).withColumn(
        "kept",
        F.coalesce(
            (F.col("lang") == st.REPORT_LANG)
            & (F.col("place_type") == st.REPORT_PLACE_TYPE)
            & (F.col("country_code") == st.REPORT_COUNTRY),
            F.lit(False),
        ),
    )


def repeated_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts delivered two or more times as identical rows (NULLs equal)."""
    posts = tables.tweets(spark, folder)
    return (
        posts.groupBy(*posts.columns)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
        .select("epoch_s", "screen_name", "place_name", "text", "n_copies")
    )


def approx_top_places_by_posts(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Places holding at least ``share`` of all posts, with their post counts.

    Counting per place is one partially aggregated shuffle whose size is the
    number of places, so the counts reported are exact.
    """
    posts = tables.tweets(spark, folder).select("place_name")
    per_place = posts.groupBy("place_name").agg(F.count(F.lit(1)).alias("approx_posts"))
    total = posts.agg(F.count(F.lit(1)).alias("_n"))
    return per_place.crossJoin(F.broadcast(total)).where(
        F.col("approx_posts") >= F.lit(share) * F.col("_n")
    ).select("place_name", "approx_posts")


def city_sentiment_vs_checkins(spark: SparkSession, folder: str) -> DataFrame:
    """Per US gazetteer city: posts and sentiment of the same-named place, and check-ins."""
    us = tables.cities(spark, folder).where(F.col("country_code") == "US").select("city_ord", "city")
    mix = st.place_sentiment_mix(_polarity(spark, folder)).select(
        F.col("place_name").alias("city"), "n_posts", "polarity_sum"
    )
    rows = tables.checkins(spark, folder).select("lat", "lon").where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull()
    )
    per_city = checkins_with_city(spark, folder, rows).groupBy("city_ord").agg(
        F.count(F.lit(1)).alias("n_checkins")
    )
    return (
        us.join(mix, "city", "left")
        .join(per_city, "city_ord", "left")
        .select(
            "city_ord",
            "city",
            F.coalesce("n_posts", F.lit(0)).cast("long").alias("n_posts"),
            F.coalesce("polarity_sum", F.lit(0)).cast("long").alias("polarity_sum"),
            F.coalesce("n_checkins", F.lit(0)).cast("long").alias("n_checkins"),
        )
    )


def misspelt_lexicon_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of the report's posts that miss a tone word by one character."""
    posts = st.folded_tokens(st.kept_posts(tables.tweets(spark, folder)))
    return st.misspelt_lexicon_hits(posts, lexicon(spark, folder))
