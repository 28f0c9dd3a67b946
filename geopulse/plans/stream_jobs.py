"""Named streaming jobs. Each takes ``(spark, folder)``, streams the table files of
``folder`` through the query until everything available is processed, and
returns the maintained result. Checkpoints and sinks go to a fresh folder
under the shared work root, so a job can be restarted on the same target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geopulse.plans.context import city_index, fresh_dir
from geopulse.plans.post_jobs import lexicon
from geopulse.sources.ingest_columns import INGEST_COLUMNS
from geopulse.sources.tweet_lines import RECORD_COLUMNS as POST_RECORD_COLUMNS
from geopulse.streaming import jobs as sj


def table_stream(folder: str, name: str) -> sj.StreamSource:
    """Table ``name`` of ``folder`` as a stream, whether it is one file or a folder of part files."""
    return sj.StreamSource(f"{folder}/{name}*.parquet")


def streaming_checkin_counts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    target = target or fresh_dir(spark, "stream_checkin_counts")
    sj.run_checkin_counts(spark, table_stream(folder, "checkins"), target)
    return sj.read_checkin_counts(spark, target)


def streaming_session_lengths(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    target = target or fresh_dir(spark, "stream_session_lengths")
    sj.run_session_lengths(spark, table_stream(folder, "checkins"), target)
    return sj.read_session_lengths(spark, target)


def streaming_nearest_city(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    target = target or fresh_dir(spark, "stream_nearest_city")
    sj.run_nearest_city(spark, table_stream(folder, "checkins"), city_index(spark, folder), target)
    return sj.read_nearest_city(spark, target)


def streaming_hourly_checkins_watermarked(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    target = target or fresh_dir(spark, "stream_hourly_checkins")
    sj.run_hourly_checkins(spark, table_stream(folder, "checkins"), target)
    return sj.read_hourly_checkins(spark, target)


def streaming_checkin_file_ingest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    target = target or fresh_dir(spark, "stream_checkin_ingest")
    sj.run_checkin_file_ingest(spark, table_stream(folder, "checkin_lines"), target)
    return sj.read_table(spark, target, INGEST_COLUMNS)


def streaming_post_ingest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    target = target or fresh_dir(spark, "stream_post_ingest")
    sj.run_post_ingest(spark, table_stream(folder, "tweet_lines"), target)
    return sj.read_table(spark, target, POST_RECORD_COLUMNS)


def streaming_sentiment_by_place_weekday(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    target = target or fresh_dir(spark, "stream_sentiment")
    sj.run_sentiment(spark, table_stream(folder, "tweets"), lexicon(spark, folder), target)
    return sj.read_sentiment(spark, target)
