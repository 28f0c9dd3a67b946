"""Delivered text files as rows of (source_file, line_no, line).

Spark's text source gives lines but no line numbers. Line numbers matter:
line 1 of every check-in file is a header, and rejected lines are reported
by file and line. They are rebuilt without funnelling a file through one task:

* every row remembers the split (``_metadata.file_block_start``) it was read
  from and a ``monotonically_increasing_id``, which is consecutive within a
  split because a split is read sequentially by one task;
* a small per-split table (one row per split, not per line) gives each split
  its first id and the number of lines in earlier splits of the same file;
* line_no = lines in earlier splits + position within the split + 1.

The lines themselves stay where they were read: the per-split table goes to
every task, unless there are so many splits that it would weigh on them.

Only ``\\n`` ends a line, so a carriage return before it stays in the line,
exactly as the files were delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopulse.functions.text import strip_one_cr, tab_fields
from geopulse.functions.validate import parse_decimal


#: Splits whose table is sent to every task: some 20 MB of file names and numbers.
BROADCAST_SPLITS = 100_000


def read_delivered_lines(
    spark: SparkSession, path: str, path_glob: str | None = None
) -> DataFrame:
    """Lines of every text file under ``path`` with file name and 1-based line number."""
    reader = spark.read.option("lineSep", "\n")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    raw = reader.text(path).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first_id")
    )
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).persist()
    if blocks.count() <= BROADCAST_SPLITS:
        blocks = F.broadcast(blocks)
    return raw.join(blocks, ["_file", "_block"]).select(
        F.element_at(F.split("_file", "/"), -1).alias("source_file"),
        (F.col("_before") + F.col("_id") - F.col("_first_id") + 1).cast("long").alias("line_no"),
        "line",
    )


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """A word-list file: every line is one entry, unmodified (column ``word``)."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("word"))


def parse_city_lines(lines: DataFrame) -> DataFrame:
    """Gazetteer rows from a header-less tab-separated city file.

    Fields: 0 city, 1 latitude, 2 longitude, 3 (not used), 4 country.
    ``city_ord`` is the 0-based line position over the files in name order,
    the order that breaks distance ties. Lines with fewer than five fields or
    non-numeric coordinates are dropped.
    """
    f = tab_fields(strip_one_cr(F.col("line")))
    per_file = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_file.select(
        "source_file",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
    )
    typed = lines.join(F.broadcast(offsets), "source_file").select(
        (F.col("_before") + F.col("line_no") - 1).cast("long").alias("city_ord"),
        F.get(f, 0).alias("city"),
        parse_decimal(F.get(f, 1)).alias("city_lat"),
        parse_decimal(F.get(f, 2)).alias("city_lon"),
        F.get(f, 4).alias("country"),
        F.size(f).alias("_n"),
    )
    return typed.where(
        (F.col("_n") >= 5) & F.col("city_lat").isNotNull() & F.col("city_lon").isNotNull()
    ).drop("_n")


def read_city_file(spark: SparkSession, path: str) -> DataFrame:
    """The gazetteer from raw city files (see :func:`parse_city_lines`)."""
    return parse_city_lines(read_delivered_lines(spark, path))
