"""Daily activity and sentiment per city, kept current as check-in and post files arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.operators import sentiment as st
from geopulse.operators.nearest import CityIndex
from geopulse.plans.context import city_index, fresh_dir
from geopulse.plans.post_jobs import lexicon
from geopulse.sinks.ingest import FileIngest, read_if_there, valid_checkins
from geopulse.sinks.versioned import PartitionedTable
from geopulse.sources import tables
from geopulse.sources.tweet_lines import classify_tweet_lines

CHECKIN_SCHEMA = "source_file string, user_id string, city_ord bigint, local_date date"
POST_SCHEMA = "source_file string, polarity int, city_ord bigint, local_date date"
REPORT_SCHEMA = (
    "city_ord bigint, local_date date, city string, country string, "
    "n_checkins bigint, n_users bigint, n_posts bigint, polarity_sum bigint"
)
REPORT_COLUMNS = ["city_ord", "local_date", "city", "country", "n_checkins", "n_users", "n_posts", "polarity_sum"]


class CityDays:
    """The report under ``out``, with what it was made from.

    ``checkins/`` and ``posts/`` hold each file's records once, with rejected
    lines beside them; ``report/`` is partitioned by local_date. Days that new
    files touch are counted again from their records and get a new version.
    ``counted/`` names the loads in the report: after a stopped run the next one
    finds those missing.
    """

    def __init__(self, index: CityIndex, words: DataFrame, out: str):
        spark = words.sparkSession
        self.spark, self.index, self.words = spark, index, words
        self.report = PartitionedTable(spark, os.path.join(out, "report"), by="local_date")
        self.counted_path = os.path.join(out, "counted")
        self.checkins = FileIngest(
            spark, os.path.join(out, "checkins"), records=lambda rows: index.assign(valid_checkins(rows)), schema=CHECKIN_SCHEMA
        )
        self.posts = FileIngest(
            spark, os.path.join(out, "posts"), classify=classify_tweet_lines, records=self._scored, schema=POST_SCHEMA
        )

    def _scored(self, rows: DataFrame) -> DataFrame:
        located = rows.where("reason is null and lat is not null and lon is not null")
        return self.index.assign(st.post_polarity(located, self.words, country=None))

    def add(self, checkin_lines: DataFrame, post_lines: DataFrame) -> None:
        """Counts every file that isn't in the report yet."""
        self.checkins.run(checkin_lines)
        self.posts.run(post_lines)
        checkins, posts = self.checkins.read_loads(), self.posts.read_loads()
        counted = read_if_there(self.spark, self.counted_path)
        loads = checkins.select("load_id", "local_date").union(posts.select("load_id", "local_date")).distinct()
        if counted is not None:
            loads = loads.join(counted, "load_id", "left_anti")
        pairs = loads.collect()  # one for each calendar day of each new load
        new, days = {row.load_id for row in pairs}, sorted({row.local_date for row in pairs} - {None})
        if not new:
            return
        touched = F.col("local_date").isin(days)
        report = self._count(checkins.where(touched), posts.where(touched))
        self.report.replace(report.withColumn("local_date", F.col("local_date").cast("string")), list(map(str, days)))
        self.spark.createDataFrame([(load,) for load in new], "load_id string").write.mode("append").parquet(self.counted_path)

    def _count(self, checkins: DataFrame, posts: DataFrame) -> DataFrame:
        key = ["city_ord", "local_date"]
        activity = checkins.groupBy(*key).agg(F.count("*").alias("n_checkins"), F.count_distinct("user_id").alias("n_users"))
        tone = posts.groupBy(*key).agg(F.count("*").alias("n_posts"), F.sum("polarity").alias("polarity_sum"))
        both = activity.join(tone, key, "full").fillna(0, ["n_checkins", "n_users", "n_posts", "polarity_sum"])
        return both.join(self.index.cities.select("city_ord", "city", "country"), "city_ord")

    def read(self) -> DataFrame:
        if self.report.current_version() is None:
            return self.spark.createDataFrame([], REPORT_SCHEMA)
        return self.report.read().withColumn("local_date", F.col("local_date").cast("date")).select(*REPORT_COLUMNS)


def city_day_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Adds the delivered lines of ``folder`` to the report under ``out`` and returns the report."""
    days = CityDays(city_index(spark, folder), lexicon(spark, folder), out or fresh_dir(spark, "city_days"))
    days.add(tables.checkin_lines(spark, folder), tables.tweet_lines(spark, folder))
    return days.read()
