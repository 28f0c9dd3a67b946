"""Named jobs over delivered file lines: parsing, quarantine, delivery monitoring, reports.

Inputs are tables of (source_file, line_no, line), one row per delivered
line, as produced from raw files by :func:`geopulse.sources.lines.read_delivered_lines`
or delivered that way. Each job takes ``(spark, folder)``; jobs that write
take an output folder too and default to a fresh folder under the shared
work root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.functions.clock import format_wall_clock, local_time
from geopulse.operators import sentiment as st
from geopulse.operators import sessions as ss
from geopulse.operators import tokens as tk
from geopulse.operators.nearest import CityIndex
from geopulse.plans.context import city_index, fresh_dir
from geopulse.plans.post_jobs import lexicon
from geopulse.sinks.text import write_lines, write_sorted_report
from geopulse.sinks.versioned import VersionedTable
from geopulse.sources import tables
from geopulse.sources.checkin_lines import (
    classify_checkin_lines,
    rejected_checkin_lines,
    valid_checkin_records,
)
from geopulse.sources.tweet_lines import (
    classify_tweet_lines,
    rejected_tweet_lines,
    valid_tweet_records,
)


def parse_checkin_lines(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Typed check-in records of every valid non-header line; the other lines go to ``quarantine`` with a reason."""
    lines = tables.checkin_lines(spark, folder)
    rejected_checkin_lines(lines).write.parquet(quarantine or fresh_dir(spark, "checkin_quarantine"))
    return valid_checkin_records(lines)


def checkin_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Non-header check-in lines failing validation, with the first failing rule."""
    return rejected_checkin_lines(tables.checkin_lines(spark, folder))


def parse_tweet_lines(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Typed posts of every valid line; the other lines go to ``quarantine`` with file, line and reason."""
    lines = tables.tweet_lines(spark, folder)
    rejected_tweet_lines(lines).write.parquet(quarantine or fresh_dir(spark, "post_quarantine"))
    return valid_tweet_records(lines)


def tweet_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return rejected_tweet_lines(tables.tweet_lines(spark, folder))


def checkin_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: lines, valid records, rejects by reason, UTC range of valid records."""
    c = classify_checkin_lines(tables.checkin_lines(spark, folder), include_header=True)
    valid = ~F.col("is_header") & F.col("reason").isNull()
    r = F.col("reason")
    return c.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(valid).alias("n_valid"),
        F.count_if(r == "short_row").alias("n_short"),
        F.count_if(r == "bad_time").alias("n_bad_time"),
        F.count_if(r == "bad_offset").alias("n_bad_offset"),
        F.count_if(r == "bad_coordinate").alias("n_bad_coordinate"),
        F.min(F.when(valid, F.col("utc_time"))).alias("min_utc"),
        F.max(F.when(valid, F.col("utc_time"))).alias("max_utc"),
    )


def post_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    c = classify_tweet_lines(tables.tweet_lines(spark, folder))
    r = F.col("reason")
    return c.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(r.isNull()).alias("n_valid"),
        F.count_if(r == "short_row").alias("n_short"),
        F.count_if(r == "bad_epoch").alias("n_bad_epoch"),
        F.count_if(r == "bad_offset").alias("n_bad_offset"),
    )


DELIVERED_NAME = r"^checkins_([0-9]{8})_(.+)_[0-9]{3}\.tsv$"


def late_checkin_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file, its check-ins that were due in an earlier file of the same feed.

    A file is named after the day that follows its newest check-in. So a
    check-in is due in the feed's first file dated two days or more after it.
    """
    day = F.to_date(F.try_to_timestamp(F.regexp_extract("source_file", DELIVERED_NAME, 1), F.lit("yyyyMMdd")))
    lines = classify_checkin_lines(tables.checkin_lines(spark, folder), include_header=True)
    valid = ~F.col("is_header") & F.col("reason").isNull()
    per_day = (
        lines.groupBy("source_file", F.when(valid, F.to_date("utc_time")).alias("utc_date"))
        .agg(F.count_if(valid).alias("n"))
        .withColumn("file_date", day)
        .withColumn("feed", F.when(day.isNotNull(), F.regexp_extract("source_file", DELIVERED_NAME, 2)))
    )
    dates = per_day.where("feed is not null").groupBy("feed").agg(F.collect_set("file_date").alias("feed_dates"))
    due = F.array_min(F.filter("feed_dates", lambda d: d >= F.date_add("utc_date", 2)))
    late_by = F.greatest(F.date_diff("file_date", due), F.lit(0))
    return (
        per_day.join(dates, "feed", "left")
        .withColumn("late_by", F.coalesce(late_by, F.lit(0)))
        .groupBy("source_file", "feed", "file_date")
        .agg(
            F.sum("n").alias("n_checkins"),
            F.sum(F.when(F.col("late_by") > 0, F.col("n")).otherwise(0)).alias("n_late"),
            F.max("late_by").alias("max_days_late"),
        )
    )


def report_sessions(lines: DataFrame, out: str) -> DataFrame:
    """Length and distance of every session in delivered check-in lines.

    The report under ``out`` gets a new version, which replaces the one before it. It holds
    ``sessions`` (the rows returned), ``length_histogram``, ``local_times`` (text) and ``rejected``.

    Ordering reads the records several times and compares their times and coordinates in many steps.
    So they are parsed and stored first: else every step would hold the parsing of the line again.
    """
    spark = lines.sparkSession
    stored = fresh_dir(spark, "session_records")

    def write(path: str) -> None:
        rejected_checkin_lines(lines).write.parquet(f"{path}/rejected")
        write_lines(local_time_lines(lines).select(F.col("line").alias("value")), f"{path}/local_times")
        valid_checkin_records(lines).drop("source_file", "line_no").write.parquet(stored)
        records = spark.read.parquet(stored)
        lengths = ss.session_distinct_rows(records).select("session_id", F.col("n_rows").alias("session_length"), "n_distinct")
        distances = ss.session_distance(records).select("session_id", "distance_km")
        lengths.join(distances, "session_id", "left").write.parquet(f"{path}/sessions")
        sessions = spark.read.parquet(f"{path}/sessions")
        histogram = sessions.groupBy("session_length").agg(F.count(F.lit(1)).alias("n_sessions"))
        histogram.orderBy("session_length").write.parquet(f"{path}/length_histogram")

    path = VersionedTable(spark, out).commit_files(write)
    return spark.read.parquet(f"{path}/sessions")


def delivered_session_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Session lengths and distances from delivered lines; see :func:`report_sessions` for what it writes."""
    return report_sessions(tables.checkin_lines(spark, folder), out or fresh_dir(spark, "session_report"))


def summarize_checkin_lines(lines: DataFrame) -> DataFrame:
    """Distinct users, valid records, distinct sessions and rejects, in one pass."""
    c = classify_checkin_lines(lines)
    valid = F.col("reason").isNull()
    return c.agg(
        F.count_distinct(F.when(valid, F.col("user_id"))).alias("n_users"),
        F.count_if(valid).alias("n_checkins"),
        F.count_distinct(F.when(valid, F.col("session_id"))).alias("n_sessions"),
        F.count_if(~valid).alias("n_rejected"),
    )


def checkin_summary_report(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Counts over valid delivered check-ins; rejected lines are set aside in ``quarantine``."""
    lines = tables.checkin_lines(spark, folder)
    quarantine = quarantine or fresh_dir(spark, "checkin_quarantine")
    rejected_checkin_lines(lines).write.parquet(quarantine)
    return summarize_checkin_lines(lines)


def smallest_line_tokens(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """The ``k`` smallest space-separated tokens over every raw check-in line."""
    return tk.smallest_tokens(tables.checkin_lines(spark, folder), k)


def report_visits(lines: DataFrame, index: CityIndex, out: str, k: int = 50) -> DataFrame:
    """The countries visited in delivered check-in lines, with their cities, check-ins and users.

    The report under ``out`` gets a new version, which replaces the one before it. It holds
    ``countries`` (the rows returned), ``earliest_local_times`` and ``smallest_tokens`` (text, the
    first ``k`` of each in order) and ``rejected``.
    """

    def write(path: str) -> None:
        rejected_checkin_lines(lines).write.parquet(f"{path}/rejected")
        records = valid_checkin_records(lines)
        local = records.select(format_wall_clock(local_time("utc_time", "tz_offset_min")).alias("value"))
        write_lines(local.where("value is not null").orderBy("value").limit(k), f"{path}/earliest_local_times")
        write_lines(tk.smallest_tokens(lines, k).orderBy("rank").select(F.col("token").alias("value")), f"{path}/smallest_tokens")
        visits = index.assign(records.select("user_id", "lat", "lon")).groupBy("country").agg(
            F.count_distinct("city").alias("n_cities"), F.count("*").alias("n_checkins"), F.count_distinct("user_id").alias("n_users")
        )
        visits.write.parquet(f"{path}/countries")

    path = VersionedTable(lines.sparkSession, out).commit_files(write)
    return lines.sparkSession.read.parquet(f"{path}/countries")


def delivered_visit_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Countries and cities visited, from delivered lines; see :func:`report_visits` for what it writes."""
    return report_visits(tables.checkin_lines(spark, folder), city_index(spark, folder), out or fresh_dir(spark, "visit_report"))


def line_char_total(spark: SparkSession, folder: str) -> DataFrame:
    return tk.char_total(tables.checkin_lines(spark, folder))


def line_field_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Counts every tab-separated field value and writes ``(token,count)`` text lines.

    Returns the counts read back from the written text.
    """
    out = out or fresh_dir(spark, "line_field_counts")
    counts = tk.field_counts(tables.checkin_lines(spark, folder))
    write_lines(counts.select(F.format_string("(%s,%d)", "token", "count").alias("value")), out)
    back = spark.read.option("lineSep", "\n").text(out)
    pattern = r"(?s)\A\((.*),([0-9]+)\)\z"
    return back.select(
        F.regexp_extract("value", pattern, 1).alias("token"),
        F.regexp_extract("value", pattern, 2).cast("long").alias("count"),
    )


def local_time_lines(lines: DataFrame) -> DataFrame:
    """Valid check-ins as tab-separated text with local time beside UTC time."""
    c = classify_checkin_lines(lines).where(F.col("reason").isNull())
    f = F.col("fields")
    lt = local_time("utc_time", "tz_offset_min")
    text = F.concat_ws(
        "\t",
        F.coalesce(F.col("checkin_id"), F.lit("")),
        F.coalesce(F.col("user_id"), F.lit("")),
        F.coalesce(F.col("session_id"), F.lit("")),
        format_wall_clock("utc_time"),
        format_wall_clock(lt),
        F.get(f, 4),
        F.get(f, 5),
        F.get(f, 6),
    )
    return c.select("source_file", "line_no", text.alias("line"))


def local_time_report_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """:func:`local_time_lines` of the delivered lines, written as text parts."""
    report = local_time_lines(tables.checkin_lines(spark, folder))
    out = out or fresh_dir(spark, "local_time_report")
    write_lines(report.select(F.col("line").alias("value")), out)
    return report


def score_post_records(records: DataFrame, words: DataFrame) -> DataFrame:
    """Per-(place_name, weekday) sums of post signs for parsed post records."""
    return st.sentiment_by_place_weekday(st.post_polarity(records, words))


def tweet_sentiment_report(
    spark: SparkSession, folder: str, out: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Parses delivered post lines, scores them, writes the sorted TSV report, returns its rows.

    Malformed lines go to ``quarantine``. Another run into the same ``out`` replaces the report. Its rows,
    one per place and weekday, are kept, so that returning them doesn't score the posts again.
    """
    out = out or fresh_dir(spark, "sentiment_report")
    records = parse_tweet_lines(spark, folder, quarantine)
    report = score_post_records(records, lexicon(spark, folder)).persist()
    VersionedTable(spark, out).commit_files(lambda path: write_sorted_report(report, path))
    return report


def ingest_checkin_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Loads every delivered check-in file exactly once; returns the loaded table."""
    from geopulse.sinks.ingest import FileIngest

    target = target or fresh_dir(spark, "checkin_ingest")
    job = FileIngest(spark, target)
    job.run(tables.checkin_lines(spark, folder))
    return job.read_table()
