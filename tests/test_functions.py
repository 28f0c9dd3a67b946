"""Scalar column functions: distance, local time, weekday, folding, splitting, validation."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from geopulse.functions import (
    fold_lower_ascii,
    haversine_km,
    local_time,
    parse_decimal,
    parse_int,
    parse_wall_clock,
    seconds_between,
    space_tokens,
    tab_fields_drop_trailing,
    weekday_name,
    following_weekday_name,
)


def one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("x")).first()["x"]


def test_haversine_documented_example(spark):
    d = one(spark, haversine_km("a", "b", "c", "d"), "a double, b double, c double, d double",
            (47.6788206, -122.3271205, 47.6788206, -122.5271205))
    assert abs(d - 14.973190481586224) < 1e-9


def test_haversine_antipodes_not_nan(spark):
    d = one(spark, haversine_km("a", "b", "c", "d"), "a double, b double, c double, d double", (8.0, 0.0, -8.0, 180.0))
    assert abs(d - 20015.087) < 1e-3


def test_haversine_null(spark):
    assert one(spark, haversine_km("a", "b", "c", "d"), "a double, b double, c double, d double", (None, 0.0, 1.0, 1.0)) is None


@pytest.mark.parametrize(
    "utc, off, expected",
    [
        ("2024-01-01 23:30:00", 60, "2024-01-02 00:30:00"),
        ("2024-03-01 02:00:00", -300, "2024-02-29 21:00:00"),
        ("2024-03-01 03:00:00", 345, "2024-03-01 08:45:00"),
        # inside the US daylight-saving gap: the zone-free clock does not skip it
        ("2024-03-10 01:30:00", 60, "2024-03-10 02:30:00"),
    ],
)
def test_local_time_zone_free(spark, utc, off, expected):
    df = spark.createDataFrame([(utc, off)], "u string, o int").select(
        local_time(F.col("u").cast("timestamp_ntz"), "o").cast("string").alias("x")
    )
    assert df.first()["x"] == expected


def test_local_time_null(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:00", None)], "u string, o int")
    assert df.select(local_time(F.col("u").cast("timestamp_ntz"), "o").alias("x")).first()["x"] is None


def test_seconds_between_across_dst(spark):
    df = spark.createDataFrame([("2014-03-09 01:00:00", "2014-03-09 04:00:00")], "a string, b string")
    got = df.select(seconds_between(F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz")).alias("x"))
    assert got.first()["x"] == 3 * 3600


def test_weekday_names(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 7),)], "d date")
    rows = df.select(weekday_name("d").alias("w"), following_weekday_name("d").alias("l")).collect()
    assert [(r.w, r.l) for r in rows] == [("Monday", "Tuesday"), ("Sunday", "Monday")]


def test_fold(spark):
    got = one(spark, fold_lower_ascii("t"), "t string", ("Café Straße blåbær Łódź ﬁne øl 😀!",))
    assert got == "cafe strae blabr odz ne l !"


@pytest.mark.parametrize(
    "text, tokens",
    [(" a  b  ", ["", "a", "", "b"]), ("", [""]), ("  ", []), ("a", ["a"]), (None, None), ("x \n", ["x", "\n"])],
)
def test_space_tokens(spark, text, tokens):
    assert one(spark, space_tokens("t"), "t string", (text,)) == tokens


@pytest.mark.parametrize(
    "line, fields", [("a\tb\t\t", ["a", "b"]), ("", [""]), ("\t\t", []), ("\ta\r", ["", "a\r"])]
)
def test_tab_fields(spark, line, fields):
    assert one(spark, tab_fields_drop_trailing("t"), "t string", (line,)) == fields


@pytest.mark.parametrize(
    "text, ok",
    [("2014-03-01 10:00:00", True), ("2014-02-30 10:00:00", False), ("2014", False),
     ("2014-03-01", False), ('"2014-03-01 10:00:00', False), ("2014-03-01 10:00:00\r", False)],
)
def test_parse_wall_clock(spark, text, ok):
    assert (one(spark, parse_wall_clock("t"), "t string", (text,)) is not None) == ok


@pytest.mark.parametrize("text, ok", [("12", True), ("-7", True), ("+3", True), ("1.0", False), ("", False), ("12\r", False)])
def test_parse_int(spark, text, ok):
    assert (one(spark, parse_int("t"), "t string", (text,)) is not None) == ok


@pytest.mark.parametrize(
    "text, ok", [("40.12", True), ("-0.5", True), (".5", True), ("40.", True), ("40,12", False), ("40.1.5", False), ("", False), ("-", False)]
)
def test_parse_decimal(spark, text, ok):
    assert (one(spark, parse_decimal("t"), "t string", (text,)) is not None) == ok
