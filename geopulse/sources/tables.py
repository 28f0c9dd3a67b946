"""Readers for the Parquet tables a job starts from.

Each table lives at ``<folder>/<name>.parquet``. Readers only name the
columns; Catalyst prunes unread columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Columns of the check-in table, in table order.
CHECKIN_COLUMNS = [
    "checkin_id",
    "user_id",
    "session_id",
    "utc_time",
    "tz_offset_min",
    "lat",
    "lon",
    "category",
    "subcategory",
]

# Columns of the gazetteer.
CITY_COLUMNS = ["city_ord", "city", "city_lat", "city_lon", "country_code", "country", "city_type"]

# Columns of the geotagged post table.
TWEET_COLUMNS = [
    "epoch_s",
    "country_name",
    "country_code",
    "place_type",
    "place_name",
    "lang",
    "user_name",
    "screen_name",
    "tz_offset_min",
    "n_friends",
    "text",
    "lat",
    "lon",
]


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def checkins(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "checkins").select(*CHECKIN_COLUMNS)


def cities(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cities").select(*CITY_COLUMNS)


def tweets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tweets").select(*TWEET_COLUMNS)


def positive_words(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "positive_words").select("word")


def negative_words(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "negative_words").select("word")


def checkin_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "checkin_lines").select("source_file", "line_no", "line")


def tweet_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tweet_lines").select("source_file", "line_no", "line")
