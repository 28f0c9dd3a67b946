"""Validation and typing of delivered post file lines.

Post files have no header and no quoting. Fields are taken by position:
0 epoch_s, 1 country_name, 2 country_code, 3 place_type, 4 place_name,
5 lang, 6 user_name, 7 screen_name, 8 tz offset (minutes), 9 n_friends,
10 text, 11 lat, 12 lon. A stray tab inside a text shifts later fields, but
fields are still read by position. Rules, first failure wins:

* ``short_row``  fewer than 11 fields (a blank line has one);
* ``bad_epoch``  field 0 is not an optionally signed integer;
* ``bad_offset`` field 8 is neither empty nor an optionally signed integer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.functions.text import strip_one_cr, tab_fields
from geopulse.functions.validate import is_integer_text, parse_decimal, parse_long

MIN_FIELDS = 11

REJECT_REASONS = ["short_row", "bad_epoch", "bad_offset"]

RECORD_COLUMNS = [
    "source_file",
    "line_no",
    "epoch_s",
    "country_code",
    "place_type",
    "place_name",
    "lang",
    "tz_offset_min",
    "text",
]


def classify_tweet_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and ``reason`` (NULL when valid)."""
    body = lines.withColumn("_f", tab_fields(F.col("line")))
    f = F.col("_f")
    n = F.size(f)
    epoch = parse_long(F.get(f, 0))
    off_text = F.get(f, 8)
    offset = parse_long(off_text)
    offset_ok = (off_text == "") | is_integer_text(off_text) & offset.isNotNull()
    reason = (
        F.when(n < MIN_FIELDS, F.lit("short_row"))
        .when(epoch.isNull(), F.lit("bad_epoch"))
        .when(~offset_ok, F.lit("bad_offset"))
    )
    return body.select(
        "source_file",
        "line_no",
        "line",
        epoch.alias("epoch_s"),
        F.get(f, 2).alias("country_code"),
        F.get(f, 3).alias("place_type"),
        F.get(f, 4).alias("place_name"),
        F.get(f, 5).alias("lang"),
        offset.alias("tz_offset_min"),
        F.get(f, 10).alias("text"),
        parse_decimal(strip_one_cr(F.get(f, 11))).alias("lat"),
        parse_decimal(strip_one_cr(F.get(f, 12))).alias("lon"),
        reason.alias("reason"),
    )


def valid_tweet_records(lines: DataFrame) -> DataFrame:
    """Typed post records of every valid line, with lineage."""
    return classify_tweet_lines(lines).where(F.col("reason").isNull()).select(*RECORD_COLUMNS)


def rejected_tweet_lines(lines: DataFrame) -> DataFrame:
    """Quarantine rows: source_file, line_no, the stored line and the first failing rule."""
    return (
        classify_tweet_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("source_file", "line_no", "line", "reason")
    )
