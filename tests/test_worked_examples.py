"""Jobs over one small folder of tables, with results worked out by hand.

All rows are made up for the test. Everything lies on the equator, where a degree is a fixed distance.
"""

import datetime as dt
import math
import tempfile

import pytest

from geopulse.plans import checkin_jobs, post_jobs
from geopulse.sources.tables import CHECKIN_COLUMNS

DEGREE_KM = 6371 * math.pi / 180
CHECKINS = (
    "checkin_id string, user_id string, session_id string, utc_time timestamp_ntz, tz_offset_min int, "
    "lat double, lon double, category string, subcategory string"
)
POSTS = (
    "epoch_s long, country_name string, country_code string, place_type string, place_name string, lang string, user_name string, "
    "screen_name string, tz_offset_min long, n_friends int, text string, lat double, lon double"
)


def checkin(number, user, session, hour, lon, day=1):
    return (f"c{number}", user, session, dt.datetime(2024, 1, day, hour), 0, None if lon is None else 0.0, lon, "Food", None)


def post(place, text, lang="en"):
    noon_on_monday = 1704110400
    return (noon_on_monday, "United States", "US", "city", place, lang, "A", "a", 0, 1, text, 0.0, 0.0)


def line(file, number, *fields):
    return file, number, "\t".join(fields)


@pytest.fixture(scope="module")
def folder(spark):
    tables = {
        "cities": (
            [(0, "Alpha", 0.0, 0.0, "US", "A-land", "city"), (1, "Beta", 0.0, 10.0, "US", "A-land", "city"), (2, "Alpha", 0.0, 20.0, "CA", "B-land", "city")],
            "city_ord long, city string, city_lat double, city_lon double, country_code string, country string, city_type string",
        ),
        "checkins": (
            [
                checkin(1, "u1", "s1", 10, 1.0), checkin(2, "u1", "s1", 11, 9.0), checkin(3, "u1", "s1", 12, 11.0), checkin(3, "u1", "s1", 12, 11.0),
                checkin(4, "u1", "s1", 13, 2.0), checkin(5, "u1", "s2", 14, 1.0),
                checkin(6, "u2", "s3", 10, 8.0), checkin(7, "u2", "s3", 11, 19.0), checkin(8, "u2", None, 12, None),
            ],
            CHECKINS,
        ),
        "checkin_lines": (
            [
                line("a.tsv", 1, "header"), line("a.tsv", 2, "c1", "u1", "s1", "2024-01-01 10:00:00", "0", "0", "3", "Food"),
                line("a.tsv", 3, "c9", "u3", "s4", "2024-01-03 10:00:00", "0", "0", "4", "Food"),
                line("b.tsv", 1, "header"), line("b.tsv", 2, "c1", "u1", "s1", "2024-01-02 10:00:00", "0", "0", "5", "Food"),
            ],
            "source_file string, line_no long, line string",
        ),
        "tweets": (
            [post("Alpha", "Good day good"), post("Alpha", "bad  bad good"), post("Alpha", "both"), post("Beta", "nothing"), post("Gamma", "BÁD"), post("Alpha", "good", "es")],
            POSTS,
        ),
        "positive_words": ([("good",), ("both",), ("unused",)], "word string"),
        "negative_words": ([("bad",), ("both",)], "word string"),
    }
    path = tempfile.mkdtemp(prefix="geopulse-tables-")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    [
        # u2 was once each near Beta and near the second Alpha: the earlier city wins.
        (checkin_jobs.user_home_city, "user_id city_ord city n_home n_total", [("u1", 0, "Alpha", 3, 5), ("u2", 1, "Beta", 1, 2)]),
        # The repeated row is no move, and neither is the second check-in near Beta.
        (checkin_jobs.city_transitions, "from_city_ord to_city_ord n_moves n_sessions", [(0, 1, 1, 1), (1, 0, 1, 1), (1, 2, 1, 1)]),
        (checkin_jobs.multi_country_sessions, "session_id n_countries n_cities n_rows", [("s3", 2, 2, 2)]),
        (checkin_jobs.checkins_per_city, "city_ord n_checkins n_users", [(0, 3, 1), (1, 4, 2), (2, 1, 1)]),
        (checkin_jobs.distinct_countries_and_cities, "n_countries n_cities", [(2, 3)]),
        # A word on both lists is positive; one without a hit is left out.
        (post_jobs.lexicon_hit_counts, "word polarity n_hits n_posts", [("bad", -1, 3, 2), ("both", 1, 1, 1), ("good", 1, 3, 2)]),
        (post_jobs.sentiment_by_place_weekday, "place_name weekday polarity_sum", [("Alpha", "Monday", 1), ("Beta", "Monday", 0), ("Gamma", "Monday", -1)]),
        # Gamma is no city of the gazetteer, and the second Alpha lies in another country.
        (post_jobs.city_sentiment_vs_checkins, "city_ord city n_posts polarity_sum n_checkins", [(0, "Alpha", 3, 1, 3), (1, "Beta", 1, 0, 4)]),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_job(spark, folder, job, columns, expected):
    assert sorted(map(tuple, job(spark, folder).select(*columns.split()).collect())) == expected


def test_mobility_radius(spark, folder):
    got = {r.user_id: (r.home_city_ord, r.n_rows, r.radius_km / DEGREE_KM, r.max_km / DEGREE_KM) for r in checkin_jobs.user_mobility_radius(spark, folder).collect()}
    # u1 lies 1, 9, 11, 2 and 1 degrees from home, u2 lies 2 and 9.
    assert got["u1"] == pytest.approx((0, 5, math.sqrt(208 / 5), 11))
    assert got["u2"] == pytest.approx((1, 2, math.sqrt(85 / 2), 9))


def test_merge(spark, folder, scratch):
    kept = [checkin(2, "u1", "s1", 11, 9.0), checkin(3, "u1", "s1", 12, 11.0), checkin(4, "u1", "s1", 13, 2.0), checkin(5, "u1", "s2", 14, 1.0),
            checkin(6, "u2", "s3", 10, 8.0), checkin(7, "u2", "s3", 11, 19.0), checkin(8, "u2", None, 12, None)]
    # The later file's c1 counts; it moves the check-in to another day.
    delivered = [checkin(1, "u1", "s1", 10, 5.0, day=2), checkin(9, "u3", "s4", 10, 4.0, day=3)]
    for _ in range(2):
        merged = checkin_jobs.upsert_checkins(spark, folder, f"{scratch}/table")
        assert merged.columns == CHECKIN_COLUMNS
        assert sorted(map(tuple, merged.collect()), key=str) == sorted(kept + delivered, key=str)
