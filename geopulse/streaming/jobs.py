"""Structured Streaming versions of the check-in and post jobs.

Every job reads its input folder as a file stream (new Parquet files are new
data), keeps its progress and state in a checkpoint folder, and writes to
sinks that make a restarted query neither lose nor repeat rows:

* append-only results (enriched rows, parsed records, quarantines, first
  sightings of a user or session) go to Parquet file sinks, whose commit log
  makes each micro-batch land exactly once;
* results that change over time (counts per session, sums per place and
  weekday) come from stateful aggregations in update mode. Each micro-batch's
  changed rows are written to ``<sink>/batch=<id>``, and the maintained table
  is the latest value per key (:func:`read_update_log`). A batch replayed after
  a restart has the same input and state, so it only repeats rows there.

``run(..., available_now=True)`` processes everything available and stops,
which is how a scheduled job or a test drives these queries; with
``available_now=False`` the same query keeps running on a processing-time
trigger.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geopulse.functions.clock import wall_clock_seconds
from geopulse.operators import sentiment as st
from geopulse.operators.nearest import CityIndex
from geopulse.sinks.versioned import VersionedTable
from geopulse.sources.checkin_lines import classify_checkin_lines, with_local_date
from geopulse.sources.ingest_columns import INGEST_COLUMNS
from geopulse.sources.tweet_lines import RECORD_COLUMNS as POST_RECORD_COLUMNS
from geopulse.sources.tweet_lines import classify_tweet_lines

DEFAULT_TRIGGER = "30 seconds"


@dataclass
class StreamSource:
    """A folder of Parquet files read as a stream; ``glob`` picks the files (e.g. ``checkins*.parquet``)."""

    path: str
    glob: str | None = None
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        static = spark.read
        stream = spark.readStream
        if self.glob:
            static = static.option("pathGlobFilter", self.glob)
            stream = stream.option("pathGlobFilter", self.glob)
        if self.max_files_per_trigger:
            stream = stream.option("maxFilesPerTrigger", self.max_files_per_trigger)
        schema = static.parquet(self.path).schema
        return stream.schema(schema).parquet(self.path)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=DEFAULT_TRIGGER)
    return writer.start()


def _finish(queries: list[StreamingQuery], available_now: bool) -> list[StreamingQuery]:
    if available_now:
        for q in queries:
            q.awaitTermination()
    return queries


def append_to_parquet(
    df: DataFrame, path: str, checkpoint: str, available_now: bool, partition_by: list[str] | None = None
) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _start(writer, checkpoint, available_now)


COMPACT_EVERY = 50


def _snapshots(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path.rstrip("/") + "_snapshots")


def update_log_writer(path: str, keys: list[str] | None = None, values: list[str] | None = None, compact_every: int = COMPACT_EVERY):
    """foreachBatch function writing each batch's changed rows to ``path/batch=<id>`` (replay-safe).

    With ``keys`` and ``values``, every ``compact_every`` batches the
    maintained table is also written as a snapshot, so readers need only the
    snapshot and the batches after it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(os.path.join(path, f"batch={batch_id}"))
        if keys and compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact_update_log(batch.sparkSession, path, keys, values)

    return write


def update_to_log(
    df: DataFrame, path: str, checkpoint: str, available_now: bool, keys: list[str] | None = None, values: list[str] | None = None
) -> StreamingQuery:
    writer = df.writeStream.outputMode("update").foreachBatch(update_log_writer(path, keys, values))
    return _start(writer, checkpoint, available_now)


def _latest(log: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    latest = F.max_by(F.struct(*values), F.col("batch"))
    return log.groupBy(*keys).agg(latest.alias("_v"), F.max("batch").alias("batch")).select(
        *keys, *[F.col(f"_v.{v}").alias(v) for v in values], "batch"
    )


def _maintained(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame:
    log = spark.read.parquet(path).select(*keys, *values, "batch")
    snaps = _snapshots(spark, path)
    if snaps.current_version() is not None:
        snap = snaps.read()
        upto = snap.agg(F.max("batch")).first()[0]
        if upto is not None:
            log = log.where(F.col("batch") > upto).unionByName(snap.select(*keys, *values, "batch"))
    return _latest(log, keys, values)


def compact_update_log(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> None:
    """Writes the maintained table as the next snapshot; older batches stay but are no longer read."""
    _snapshots(spark, path).commit(_maintained(spark, path, keys, values))


def read_update_log(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame:
    """The maintained table: for each key, the values written by the latest batch."""
    return _maintained(spark, path, keys, values).drop("batch")


def _dirs(target: str, *names: str) -> list[str]:
    return [os.path.join(target, n) for n in names]


# --- check-in streams ----------------------------------------------------------


def run_checkin_counts(spark: SparkSession, source: StreamSource, target: str, available_now: bool = True):
    """Running distinct users, check-ins and distinct sessions.

    Distinct counts are kept as first sightings: ``dropDuplicates`` holds each
    user and session ID in its state once and emits it once. The row count is
    a global streaming count in update mode.
    """
    users_out, sessions_out, rows_out, ck = _dirs(target, "users", "sessions", "rows", "_checkpoints")
    rows = source.read(spark)
    q1 = append_to_parquet(
        rows.select("user_id").where(F.col("user_id").isNotNull()).dropDuplicates(["user_id"]),
        users_out, os.path.join(ck, "users"), available_now,
    )
    q2 = append_to_parquet(
        rows.select("session_id").where(F.col("session_id").isNotNull()).dropDuplicates(["session_id"]),
        sessions_out, os.path.join(ck, "sessions"), available_now,
    )
    q3 = update_to_log(
        rows.groupBy(F.lit(1).alias("k")).agg(F.count(F.lit(1)).alias("n_checkins")),
        rows_out, os.path.join(ck, "rows"), available_now,
    )
    return _finish([q1, q2, q3], available_now)


def read_checkin_counts(spark: SparkSession, target: str) -> DataFrame:
    users_out, sessions_out, rows_out = _dirs(target, "users", "sessions", "rows")
    n_users = spark.read.parquet(users_out).agg(F.count_distinct("user_id").alias("n_users"))
    n_sessions = spark.read.parquet(sessions_out).agg(F.count_distinct("session_id").alias("n_sessions"))
    n_rows = read_update_log(spark, rows_out, ["k"], ["n_checkins"]).select(
        F.col("n_checkins").cast("long").alias("n_checkins")
    )
    return n_users.crossJoin(n_rows).crossJoin(n_sessions).select("n_users", "n_checkins", "n_sessions")


def run_session_lengths(spark: SparkSession, source: StreamSource, target: str, available_now: bool = True):
    """Per-session row counts kept in streaming state; sessions are never closed by time."""
    rows = source.read(spark).where(F.col("session_id").isNotNull())
    counts = rows.groupBy("session_id").agg(F.count(F.lit(1)).alias("session_length"))
    log, ck = _dirs(target, "lengths", "_checkpoints")
    return _finish([update_to_log(counts, log, ck, available_now, ["session_id"], ["session_length"])], available_now)


def read_session_lengths(spark: SparkSession, target: str) -> DataFrame:
    return read_update_log(spark, os.path.join(target, "lengths"), ["session_id"], ["session_length"])


def run_nearest_city(
    spark: SparkSession, source: StreamSource, index: CityIndex, target: str, available_now: bool = True
):
    """Each streamed check-in enriched with its nearest city (a stream-static join on the index)."""
    rows = source.read(spark).select("checkin_id", "user_id", "session_id", "utc_time", "lat", "lon")
    out, ck = _dirs(target, "enriched", "_checkpoints")
    return _finish([append_to_parquet(index.assign(rows), out, ck, available_now)], available_now)


def read_nearest_city(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(os.path.join(target, "enriched"))


# How far an event may lie behind the newest one and still count in its hour.
LATENESS_S = 7200


def event_instant(utc_wall_clock) -> Column:
    """A UTC wall-clock ``timestamp_ntz`` as an instant, as event time for watermarks."""
    return F.timestamp_seconds(wall_clock_seconds(utc_wall_clock))


def run_hourly_checkins(
    spark: SparkSession,
    source: StreamSource,
    target: str,
    lateness_s: int = LATENESS_S,
    available_now: bool = True,
):
    """Check-ins per UTC hour with a watermark: rows later than ``lateness_s`` seconds behind the
    newest event time are dropped and their hour's state is released."""
    rows = source.read(spark).where(F.col("utc_time").isNotNull()).withColumn("_et", event_instant("utc_time"))
    hourly = (
        rows.withWatermark("_et", f"{lateness_s} seconds")
        .groupBy(F.window("_et", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("n_checkins"))
        .select(F.unix_seconds(F.col("w.start")).alias("hour_epoch_s"), "n_checkins")
    )
    log, ck = _dirs(target, "hourly", "_checkpoints")
    return _finish([update_to_log(hourly, log, ck, available_now, ["hour_epoch_s"], ["n_checkins"])], available_now)


def read_hourly_checkins(spark: SparkSession, target: str, lateness_s: int = LATENESS_S) -> DataFrame:
    """Counts per UTC hour; ``final`` marks hours that no row can change any more.

    They ended at least ``lateness_s`` seconds before the newest hour seen began, so they are
    behind the watermark, wherever in that hour its newest row lies.
    """
    log = read_update_log(spark, os.path.join(target, "hourly"), ["hour_epoch_s"], ["n_checkins"])
    newest = log.agg(F.max("hour_epoch_s").alias("_newest"))
    hour = F.timestamp_add("SECOND", F.col("hour_epoch_s"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    final = F.col("hour_epoch_s") + F.lit(3600 + lateness_s) <= F.col("_newest")
    return log.crossJoin(F.broadcast(newest)).select(hour.alias("hour_utc"), "n_checkins", final.alias("final"))


# --- delivered lines -------------------------------------------------------------


def run_checkin_file_ingest(spark: SparkSession, source: StreamSource, target: str, available_now: bool = True):
    """Valid check-in lines appended to a table partitioned by local_date; rejects to a quarantine."""
    classified = classify_checkin_lines(source.read(spark))
    valid = with_local_date(classified.where(F.col("reason").isNull())).select(*INGEST_COLUMNS)
    rejects = classified.where(F.col("reason").isNotNull()).select("source_file", "line_no", "line", "reason")
    table, quarantine, ck = _dirs(target, "table", "quarantine", "_checkpoints")
    q1 = append_to_parquet(valid, table, os.path.join(ck, "table"), available_now, ["local_date"])
    q2 = append_to_parquet(rejects, quarantine, os.path.join(ck, "quarantine"), available_now)
    return _finish([q1, q2], available_now)


def run_post_ingest(spark: SparkSession, source: StreamSource, target: str, available_now: bool = True):
    """Valid post lines appended to a table; rejects to a quarantine."""
    classified = classify_tweet_lines(source.read(spark))
    valid = classified.where(F.col("reason").isNull()).select(*POST_RECORD_COLUMNS)
    rejects = classified.where(F.col("reason").isNotNull()).select("source_file", "line_no", "line", "reason")
    table, quarantine, ck = _dirs(target, "table", "quarantine", "_checkpoints")
    q1 = append_to_parquet(valid, table, os.path.join(ck, "table"), available_now)
    q2 = append_to_parquet(rejects, quarantine, os.path.join(ck, "quarantine"), available_now)
    return _finish([q1, q2], available_now)


def read_table(spark: SparkSession, target: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(os.path.join(target, "table")).select(*columns)


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(os.path.join(target, "quarantine")).select("source_file", "line_no", "line", "reason")


# --- sentiment ---------------------------------------------------------------------


def run_sentiment(
    spark: SparkSession, source: StreamSource, lexicon: DataFrame, target: str, available_now: bool = True
):
    """Sums of per-post signs per (place_name, weekday), kept up to date as posts arrive.

    No watermark: a post counts whenever it arrives.
    """
    polarity = st.post_polarity(source.read(spark), lexicon)
    sums = polarity.groupBy("place_name", "weekday").agg(F.sum("polarity").cast("long").alias("polarity_sum"))
    log, ck = _dirs(target, "sums", "_checkpoints")
    return _finish(
        [update_to_log(sums, log, ck, available_now, ["place_name", "weekday"], ["polarity_sum"])], available_now
    )


def read_sentiment(spark: SparkSession, target: str) -> DataFrame:
    return read_update_log(
        spark, os.path.join(target, "sums"), ["place_name", "weekday"], ["polarity_sum"]
    ).orderBy("place_name", "weekday")
