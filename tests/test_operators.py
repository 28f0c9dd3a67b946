"""Operators on small hand-built rows, checked against hand-computed values and brute force."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from geopulse.functions import haversine_km
from geopulse.operators import checkins as ck
from geopulse.operators import sessions as ss
from geopulse.operators.legs import ordered_legs
from geopulse.operators.nearest import CityIndex
from geopulse.sources.tables import CHECKIN_COLUMNS

from .brute_force import nearest_city_brute_force

CITY_SCHEMA = "city_ord bigint, city string, city_lat double, city_lon double, country string"
CHECKIN_SCHEMA = (
    "checkin_id string, user_id string, session_id string, utc_time timestamp_ntz, tz_offset_min int, "
    "lat double, lon double, category string, subcategory string"
)


def ts(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


@pytest.fixture()
def golden_cities(spark):
    rows = [
        (0, "Alpha", 0.0, 0.0, "A-land"),
        (1, "Beta", 0.0, 10.0, "A-land"),
        (2, "Alpha", 0.0, 20.0, "B-land"),
        (3, "Dateline", 0.0, -179.0, "C-land"),
        (4, "Unvisited", 60.0, 60.0, "D-land"),
    ]
    return spark.createDataFrame(rows, CITY_SCHEMA)


@pytest.fixture()
def golden_checkins(spark):
    rows = [
        ("c1", "u1", "s1", "2024-01-01 10:00:00", 60, 0.0, 0.0),
        ("c3", "u1", "s1", "2024-01-01 12:00:00", 60, 0.0, 2.0),
        ("c2", "u1", "s1", "2024-01-01 11:00:00", 60, 0.0, 1.0),
        ("c4", "u1", "s1", "2024-01-01 23:30:00", 60, 0.0, 5.0),
        ("c5", "u2", "s2", "2024-03-01 02:00:00", -300, 0.0, 9.0),
        ("c6", "u2", "s2", "2024-03-01 03:00:00", 345, 0.0, 11.0),
        ("c7", "u2", "s2", "2024-03-01 04:00:00", 0, 0.0, 19.0),
        ("c7", "u2", "s2", "2024-03-01 04:00:00", 0, 0.0, 19.0),
        ("c8", "u2", "s3", "2024-03-10 01:30:00", 60, 0.0, 179.5),
    ]
    return spark.createDataFrame(
        [(a, b, c, ts(d), e, f, g, None, None) for a, b, c, d, e, f, g in rows], CHECKIN_SCHEMA
    )


def test_golden_nearest_city(spark, golden_cities, golden_checkins):
    got = CityIndex(golden_cities).assign(golden_checkins).select("checkin_id", "city", "country").collect()
    got = sorted((r.checkin_id, r.city, r.country) for r in got)
    assert got == [
        ("c1", "Alpha", "A-land"), ("c2", "Alpha", "A-land"), ("c3", "Alpha", "A-land"),
        # c4 lies exactly between Alpha (0) and Beta (10): the earlier line wins
        ("c4", "Alpha", "A-land"),
        ("c5", "Beta", "A-land"), ("c6", "Beta", "A-land"),
        ("c7", "Alpha", "B-land"), ("c7", "Alpha", "B-land"),
        # across the antimeridian
        ("c8", "Dateline", "C-land"),
    ]


def test_golden_counts(spark, golden_checkins):
    r = ck.checkin_counts(golden_checkins).first()
    assert (r.n_users, r.n_checkins, r.n_sessions) == (2, 9, 3)


def test_golden_lengths_and_distance(spark, golden_checkins):
    hist = [(r.session_length, r.n_sessions) for r in ss.session_length_histogram(golden_checkins).collect()]
    assert hist == [(1, 1), (4, 2)]
    dist = ss.session_distance(golden_checkins).collect()
    assert [r.session_id for r in dist] == ["s1"]
    assert abs(dist[0].distance_km - 555.975) < 1e-3
    assert dist[0].n_checkins == 4


def test_nearest_matches_brute_force(spark):
    rnd = random.Random(3)
    cities = [(i, f"C{i}", rnd.uniform(-60, 70), rnd.uniform(-180, 180), f"K{i % 7}") for i in range(150)]
    # exact duplicates of earlier coordinates, and a city on the antimeridian
    cities += [(150, "Dup", cities[5][2], cities[5][3], "K9"), (151, "Edge", 10.0, 180.0, "K9")]
    pts = [(f"p{i}", rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for i in range(3000)]
    pts += [("city", c[2], c[3]) for c in cities[:20]]
    pts += [("pole", 90.0, 0.0), ("south", -90.0, 45.0), ("edge", 10.0, -180.0), ("far", 95.0, 200.0),
            ("nul", None, 1.0), ("zero", 0.0, 0.0)]
    pts += [(f"out{i}", rnd.uniform(-400, 400), rnd.uniform(-900, 900)) for i in range(500)]
    cdf = spark.createDataFrame(cities, CITY_SCHEMA)
    pdf = spark.createDataFrame(pts, "pid string, lat double, lon double")
    for deg in (1.0, 5.0):
        fast = CityIndex(cdf, cell_deg=deg).assign(pdf).select("pid", "lat", "lon", "city_ord", "dist_km")
        slow = nearest_city_brute_force(pdf, cdf).select("pid", "lat", "lon", "city_ord", "dist_km")
        a = sorted(fast.collect(), key=repr)
        b = sorted(slow.collect(), key=repr)
        assert len(a) == len(b) == len(pts)
        for x, y in zip(a, b):
            assert x.city_ord == y.city_ord, (x, y)
            assert (x.dist_km is None and y.dist_km is None) or abs(x.dist_km - y.dist_km) < 1e-6


def test_approximate_index_within_slack(spark):
    rnd = random.Random(5)
    cities = [(i, f"C{i}", rnd.uniform(30, 50), rnd.uniform(-10, 30), "K") for i in range(300)]
    pts = [(f"p{i}", rnd.uniform(25, 55), rnd.uniform(-15, 35)) for i in range(2000)]
    cdf = spark.createDataFrame(cities, CITY_SCHEMA)
    pdf = spark.createDataFrame(pts, "pid string, lat double, lon double")
    approx = CityIndex(cdf, slack_km=1.0).assign(pdf).select("pid", F.col("dist_km").alias("a"))
    exact = nearest_city_brute_force(pdf, cdf).select("pid", F.col("dist_km").alias("e"))
    worst = approx.join(exact, "pid").agg(F.max(F.col("a") - F.col("e"))).first()[0]
    assert worst <= 1.0 + 1e-9


def _naive_legs(rows):
    w = Window.partitionBy("session_id").orderBy("utc_time", "checkin_id", "lat", "lon")
    return rows.select(
        "session_id", "checkin_id", "utc_time", "lat", "lon",
        F.row_number().over(w).alias("seq"),
        F.lag("lat").over(w).alias("prev_lat"),
        F.lag("lon").over(w).alias("prev_lon"),
    ).withColumn("leg_km", haversine_km("prev_lat", "prev_lon", "lat", "lon"))


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_legs_split_sessions_match_naive_window(spark, buckets):
    # one hot session holding most rows, many small ones, ties in time
    rnd = random.Random(11)
    rows = []
    base = dt.datetime(2014, 3, 1)
    for i in range(600):
        rows.append(("hot", f"{i:05d}", base + dt.timedelta(minutes=rnd.randint(0, 300)), rnd.uniform(0, 1), rnd.uniform(0, 1)))
    for s in range(60):
        for i in range(rnd.randint(1, 6)):
            rows.append((f"s{s:03d}", f"{s}-{i}", base + dt.timedelta(minutes=rnd.randint(0, 50)), rnd.uniform(0, 1), 1.0))
    df = spark.createDataFrame(rows, "session_id string, checkin_id string, utc_time timestamp_ntz, lat double, lon double")
    got = ordered_legs(df, buckets=buckets).select("session_id", "checkin_id", "utc_time", "lat", "lon", "seq", "prev_lat", "prev_lon", "leg_km")
    want = _naive_legs(df)
    a = sorted(got.collect(), key=repr)
    b = sorted(want.collect(), key=repr)
    assert a == b


def test_session_distinct_rows_and_duration(spark, golden_checkins):
    d = {r.session_id: (r.n_distinct, r.n_rows) for r in ss.session_distinct_rows(golden_checkins).collect()}
    assert d == {"s1": (4, 4), "s2": (3, 4), "s3": (1, 1)}
    dur = {r.session_id: r.duration_s for r in ss.session_duration(golden_checkins).collect()}
    assert dur == {"s1": 13.5 * 3600, "s2": 2 * 3600, "s3": 0}


def test_quality_report_has_all_kinds(spark, golden_checkins):
    rows = {r.defect: r.n_rows for r in ck.quality_report(golden_checkins).collect()}
    assert set(rows) == set(ck.DEFECTS)
    assert rows["repeated_row"] == 1 and rows["zero_point"] == 1 and rows["odd_offset"] == 0
    assert rows["conflicting_id"] == 0


def test_conflicting_ids(spark):
    rows = [("a", "u", "s", None, 1, 1.0, 1.0, None, None), ("a", "u", "s", None, 1, 1.0, 2.0, None, None),
            ("a", "u", "s", None, 1, 1.0, 2.0, None, None), ("b", "u", "s", None, 1, 1.0, 1.0, None, None)]
    df = spark.createDataFrame(rows, CHECKIN_SCHEMA)
    got = [(r.checkin_id, r.n_versions, r.n_rows) for r in ck.conflicting_checkin_ids(df).collect()]
    assert got == [("a", 2, 3)]


def test_bucket_search_matches_linear_count(spark):
    from geopulse.operators.legs import with_bucket

    rnd = random.Random(9)
    keys = sorted({(f"s{rnd.randint(0, 30):02d}", rnd.randint(0, 50), f"c{rnd.randint(0, 9)}", rnd.random(), rnd.random()) for _ in range(300)})
    points = [dict(zip("stcyx", k)) for k in keys[::7]]
    rows = [(f"s{rnd.randint(0, 31):02d}", rnd.randint(-1, 51), f"c{rnd.randint(0, 9)}", rnd.random(), rnd.random()) for _ in range(500)]
    df = spark.createDataFrame(rows, "s string, t long, c string, y double, x double")
    key = F.struct(*[F.col(c) for c in "stcyx"])
    got = {tuple(r[:5]): r["_pid"] for r in with_bucket(df, key, points).collect()}
    for r in rows:
        want = sum(1 for p in points if tuple(p[f] for f in "stcyx") <= r)
        assert got[r] == want


def test_salted_join_keeps_rows_and_spreads_hot_key(spark):
    from geopulse.operators.skew import hot_key_salts, salted_join

    big = spark.createDataFrame(
        [("hot", i) for i in range(3000)] + [(f"k{i}", i) for i in range(300)] + [("lonely", 1)],
        "k string, v long",
    )
    per_key = spark.createDataFrame([("hot", 10)] + [(f"k{i}", i) for i in range(300)], "k string, w long")
    counts = big.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    salts = {r.k: r._salts for r in hot_key_salts(counts, "k", "n", 8).collect()}
    assert set(salts) == {"hot"} and salts["hot"] >= 7
    got = salted_join(big, per_key, "k", counts, "n", tasks=8)
    want = big.join(per_key, "k")
    assert sorted(got.select("k", "v", "w").collect()) == sorted(want.select("k", "v", "w").collect())
    left = salted_join(big, per_key, "k", counts, "n", tasks=8, how="left")
    assert left.count() == big.count()
