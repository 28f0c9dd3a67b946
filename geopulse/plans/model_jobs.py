"""Named model jobs. Each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.operators import models
from geopulse.operators import sentiment as st
from geopulse.operators import sessions as ss
from geopulse.operators.legs import ordered_legs
from geopulse.plans.checkin_jobs import session_city_dwell
from geopulse.plans.context import checkins_with_city
from geopulse.plans.post_jobs import lexicon
from geopulse.sources import tables


def checkin_hotspot_clusters(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """k hotspots of check-in points by k-means: centre, check-ins, users, mean distance."""
    return models.hotspot_clusters(tables.checkins(spark, folder), k=k)


def session_city_moves(spark: SparkSession, folder: str) -> DataFrame:
    """(session_id, from_city_ord, to_city_ord) for consecutive distinct rows of every session."""
    checkins = tables.checkins(spark, folder)
    rows = checkins_with_city(spark, folder, ss.located_distinct_rows(checkins)).select(
        "session_id", "utc_time", "checkin_id", "lat", "lon", "city_ord"
    )
    legs = ordered_legs(rows, sample_from=checkins, carry=["city_ord"])
    return models.city_moves(legs)


def next_city_model(spark: SparkSession, folder: str) -> DataFrame:
    """The different city a session most likely moves to next, given its last one or two cities."""
    return models.next_city_model(session_city_dwell(spark, folder))


def _scored_posts(spark: SparkSession, folder: str, words: DataFrame) -> DataFrame:
    """All English posts with tokens, score and polarity; a word's tone doesn't depend on the place."""
    posts = tables.tweets(spark, folder).where(F.col("lang") == st.REPORT_LANG)
    return st.score_tokens(st.folded_tokens(posts), words).withColumn("polarity", F.signum("score").cast("int"))


def learned_word_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Polarity weights for tokens outside the word lists, learned from all English posts."""
    words = lexicon(spark, folder)
    return models.learned_word_polarity(st.token_tone_association(_scored_posts(spark, folder, words), words))


def post_sentiment_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predicts a sign for English posts without a list word, after training on those the lists score.

    List words gave the labels, so they are left out of what the model sees.
    Columns: epoch_s, place_name, text, predicted_polarity, p_positive.
    """
    words = lexicon(spark, folder)
    scored = st.without_list_words(_scored_posts(spark, folder, words), words)
    model = models.train_post_classifier(scored)
    unscored = scored.where(~F.col("has_list_word")).select("epoch_s", "place_name", "text", "tokens")
    return models.predict_post_polarity(model, unscored).drop("tokens")
