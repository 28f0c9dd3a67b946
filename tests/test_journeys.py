"""Paths, stays and trips of one large session spread over many range buckets, beside plain Python."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from geopulse.operators import journeys
from geopulse.plans import checkin_jobs as cj

from .conftest import data_dir

START = dt.datetime(2015, 3, 1)
SCHEMA = (
    "session_id string, user_id string, checkin_id string, utc_time timestamp_ntz, lat double, lon double, "
    "city_ord long, city string, home_city_ord long, h_lat double, h_lon double"
)


@pytest.fixture(scope="module")
def visits():
    """One session of 300 rows that changes city now and then, and two short ones, in time order."""
    rnd = random.Random(5)
    rows, city = [], 0
    for i in range(300):
        city = rnd.randrange(3) if rnd.random() < 0.2 else city
        rows.append(("big", "u", f"{i:04d}", START + dt.timedelta(minutes=i), float(city), i / 100, city, f"c{city}", 0, 0.0, 0.0))
    rows.append(("one", "v", "1", START, 1.0, 1.0, 1, "c1", 1, 1.0, 1.0))
    rows += [("two", "w", str(i), START + dt.timedelta(hours=i), 2.0, 2.0, 2, "c2", 0, 0.0, 0.0) for i in range(2)]
    return rows


def runs(rows, key):
    return [(k, list(g)) for k, g in itertools.groupby(rows, key)]


def test_stays(spark, visits):
    expected = []
    for session, rows in runs(visits, lambda r: r[0]):
        stays = runs(rows, lambda r: r[6])
        for n, (city, stay) in enumerate(stays):
            left = stays[n + 1][1][0][3] if n + 1 < len(stays) else stay[-1][3]
            expected.append((session, n + 1, city, f"c{city}", stay[0][3], left, int((left - stay[0][3]).total_seconds()), len(stay)))
    got = journeys.city_stays(spark.createDataFrame(visits, SCHEMA)).orderBy("session_id", "stay_no").collect()
    assert [tuple(r) for r in got] == expected


def test_trips(spark, visits):
    expected = []
    for user, rows in runs(visits, lambda r: r[1]):
        away = [trip for is_away, trip in runs(rows, lambda r: r[6] != r[8]) if is_away]
        expected += [(user, n + 1, t[0][3], t[-1][3], len(t), len({r[6] for r in t})) for n, t in enumerate(away)]
    got = journeys.trips(spark.createDataFrame(visits, SCHEMA)).orderBy("user_id", "trip_no").collect()
    assert [tuple(r)[:6] for r in got] == expected


def test_path_ends_at_the_session_distance(spark, visits):
    points = journeys.path_points(spark.createDataFrame(visits, SCHEMA)).orderBy("seq").collect()
    assert [(r.session_id, r.seq) for r in points] == [("big", i) for i in range(1, 301)]
    so_far = [r.km_so_far for r in points]
    assert so_far[0] == 0 and so_far == sorted(so_far)
    assert {r.session_km for r in points} == {so_far[-1]} and so_far[-1] > 300


def test_approximate_city_is_within_the_slack(spark):
    got = cj.approx_nearest_city_error(spark, data_dir("odd"), slack_km=50.0)
    row = got.agg(
        F.count("*").alias("n"),
        F.count_if(~F.col("excess_km").between(0, 50)).alias("wrong"),
        F.count_if((F.col("lat").isNull() | F.col("lon").isNull()) != F.col("excess_km").isNull()).alias("misplaced"),
    ).first()
    assert row.n == spark.read.parquet(data_dir("odd") + "/checkins.parquet").count()
    assert (row.wrong, row.misplaced) == (0, 0)
