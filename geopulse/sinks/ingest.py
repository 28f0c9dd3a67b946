"""Exactly-once loading of delivered check-in files into a partitioned table.

Layout under the target folder::

    table/        valid records, partitioned by local_date, tagged with load_id
    quarantine/   rejected lines with reason, tagged with load_id
    loaded/       the manifest: one row per loaded source_file with its load_id

A run loads the files not yet in the manifest, in batches of whole files.
For each batch it appends the records and the rejects, and only then appends
the batch's file names to the manifest. The manifest is the commit: readers
keep only rows whose (source_file, load_id) is in it. A run stopped before a
manifest append leaves rows no reader sees; the next run loads those files
again under a new load_id. Nothing is lost and nothing is seen twice.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.sources.checkin_lines import classify_checkin_lines, with_local_date
from geopulse.sources.ingest_columns import INGEST_COLUMNS

TABLE_COLUMNS = INGEST_COLUMNS
TABLE_SCHEMA = (
    "source_file string, line_no bigint, checkin_id string, user_id string, session_id string, "
    "utc_time timestamp_ntz, tz_offset_min int, lat double, lon double, category string, "
    "subcategory string, local_date date"
)


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``; None before its first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def valid_checkins(classified: DataFrame) -> DataFrame:
    return with_local_date(classified.where(F.col("reason").isNull()))


class FileIngest:
    """Loads one feed into ``target``.

    ``classify`` parses lines and gives rejected ones a ``reason``; ``records``
    turns the result into rows of ``schema``, which holds source_file and local_date.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        classify: Callable[[DataFrame], DataFrame] = classify_checkin_lines,
        records: Callable[[DataFrame], DataFrame] = valid_checkins,
        schema: str = TABLE_SCHEMA,
    ):
        self.spark = spark
        self.classify, self.records, self.schema = classify, records, schema
        self.target = target.rstrip("/")
        self.table_path = os.path.join(self.target, "table")
        self.quarantine_path = os.path.join(self.target, "quarantine")
        self.manifest_path = os.path.join(self.target, "loaded")

    def manifest(self) -> DataFrame | None:
        return read_if_there(self.spark, self.manifest_path)

    def pending_files(self, lines: DataFrame) -> DataFrame:
        files = lines.select("source_file").distinct()
        done = self.manifest()
        if done is None:
            return files
        return files.join(done.select("source_file"), "source_file", "left_anti")

    def load_batch(self, lines: DataFrame, files: DataFrame) -> str:
        """Loads the lines of ``files`` under a new load_id and commits them."""
        load_id = uuid.uuid4().hex
        batch = lines.join(files, "source_file", "left_semi")
        classified = self.classify(batch)
        valid = self.records(classified).select(*self._empty().columns, F.lit(load_id).alias("load_id"))
        # A day's rows meet in files of the usual size, however many tasks parsed them.
        valid.hint("rebalance", "local_date").write.mode("append").partitionBy("local_date").parquet(
            self.table_path
        )
        classified.where(F.col("reason").isNotNull()).select(
            "source_file", "line_no", "line", "reason", F.lit(load_id).alias("load_id")
        ).write.mode("append").parquet(self.quarantine_path)
        files.withColumn("load_id", F.lit(load_id)).write.mode("append").parquet(self.manifest_path)
        return load_id

    def run(self, lines: DataFrame, files_per_batch: int | None = None) -> int:
        """Loads every pending file; returns the number of batches committed.

        With ``files_per_batch`` the pending files are committed in batches of
        that many files (by name order), so a long backlog commits as it goes.
        """
        pending = self.pending_files(lines)
        if files_per_batch is None:
            if pending.isEmpty():
                return 0
            self.load_batch(lines, pending)
            return 1
        names = sorted(r["source_file"] for r in pending.collect())
        batches = 0
        for i in range(0, len(names), files_per_batch):
            chunk = self.spark.createDataFrame([(n,) for n in names[i : i + files_per_batch]], "source_file string")
            self.load_batch(lines, chunk)
            batches += 1
        return batches

    def _committed(self, path: str) -> DataFrame | None:
        data = read_if_there(self.spark, path)
        done = self.manifest()
        if data is None or done is None:
            return None
        return data.join(done.select("source_file", "load_id"), ["source_file", "load_id"], "left_semi")

    def _empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    def read_loads(self) -> DataFrame:
        """Committed records with their load_id."""
        empty = self._empty().withColumn("load_id", F.lit(""))
        data = self._committed(self.table_path)
        return empty if data is None else data.select(*empty.columns)

    def read_table(self) -> DataFrame:
        """Committed records (the loaded table)."""
        return self.read_loads().drop("load_id")

    def read_quarantine(self) -> DataFrame | None:
        q = self._committed(self.quarantine_path)
        return None if q is None else q.select("source_file", "line_no", "line", "reason")

