"""Validation and typing of delivered check-in file lines.

A check-in file starts with one header line. Every other line is
tab-separated: checkin_id, user_id, session_id, utc_time, tz offset (minutes),
lat, lon, category, subcategory, then any extra fields. The rules, applied
after removing one trailing carriage return:

* ``short_row``      fewer than 7 fields (a blank line has one);
* ``bad_time``       field 3 is not a real ``yyyy-MM-dd HH:mm:ss`` time;
* ``bad_offset``     field 4 is not an optionally signed integer;
* ``bad_coordinate`` field 5 or 6 is not an optionally signed decimal.

The first failing rule is the reject reason. Each non-header line is either a
valid record or a reject, never both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.functions.clock import local_time
from geopulse.functions.text import strip_one_cr, tab_fields
from geopulse.functions.validate import (
    empty_to_null,
    parse_decimal,
    parse_int,
    parse_wall_clock,
)

MIN_FIELDS = 7

# Reject reasons in the order they are checked.
REJECT_REASONS = ["short_row", "bad_time", "bad_offset", "bad_coordinate"]

RECORD_COLUMNS = [
    "source_file",
    "line_no",
    "checkin_id",
    "user_id",
    "session_id",
    "utc_time",
    "tz_offset_min",
    "lat",
    "lon",
    "category",
    "subcategory",
    "extra",
]


def _reason(n_fields: Column, utc: Column, offset: Column, lat: Column, lon: Column) -> Column:
    return (
        F.when(n_fields < MIN_FIELDS, F.lit("short_row"))
        .when(utc.isNull(), F.lit("bad_time"))
        .when(offset.isNull(), F.lit("bad_offset"))
        .when(lat.isNull() | lon.isNull(), F.lit("bad_coordinate"))
    )


def classify_checkin_lines(lines: DataFrame, include_header: bool = False) -> DataFrame:
    """Non-header lines with their parsed fields and ``reason`` (NULL when valid).

    Input columns: source_file, line_no, line. Output: the record columns,
    plus ``line`` (as stored), ``fields`` (the raw field texts) and ``reason``.
    With ``include_header`` the header lines stay, flagged by ``is_header``
    and with a NULL reason.
    """
    if not include_header:
        lines = lines.where(F.col("line_no") != 1)
    body = lines.withColumn("_f", tab_fields(strip_one_cr(F.col("line"))))
    f = F.col("_f")
    n = F.size(f)
    utc = parse_wall_clock(F.get(f, 3))
    offset = parse_int(F.get(f, 4))
    lat = parse_decimal(F.get(f, 5))
    lon = parse_decimal(F.get(f, 6))
    return body.select(
        "source_file",
        "line_no",
        "line",
        empty_to_null(F.get(f, 0)).alias("checkin_id"),
        empty_to_null(F.get(f, 1)).alias("user_id"),
        empty_to_null(F.get(f, 2)).alias("session_id"),
        utc.alias("utc_time"),
        offset.alias("tz_offset_min"),
        lat.alias("lat"),
        lon.alias("lon"),
        empty_to_null(F.get(f, 7)).alias("category"),
        empty_to_null(F.get(f, 8)).alias("subcategory"),
        F.slice(f, 10, F.greatest(n - 9, F.lit(0))).alias("extra"),
        f.alias("fields"),
        (F.col("line_no") == 1).alias("is_header"),
        F.when(F.col("line_no") != 1, _reason(n, utc, offset, lat, lon)).alias("reason"),
    )


def valid_checkin_records(lines: DataFrame) -> DataFrame:
    """Typed check-in records of every valid non-header line, with lineage."""
    return classify_checkin_lines(lines).where(F.col("reason").isNull()).select(*RECORD_COLUMNS)


def rejected_checkin_lines(lines: DataFrame) -> DataFrame:
    """Quarantine rows: source_file, line_no, the stored line and the first failing rule."""
    return (
        classify_checkin_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("source_file", "line_no", "line", "reason")
    )


def with_local_date(records: DataFrame) -> DataFrame:
    """Adds local_date: calendar date of utc_time plus the offset in minutes."""
    return records.withColumn(
        "local_date", F.to_date(local_time("utc_time", "tz_offset_min"))
    )
