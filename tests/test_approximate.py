"""Approximate jobs against exact values, within the error each one promises."""

import pytest
from pyspark.sql import functions as F

from geopulse.plans import checkin_jobs as cj
from geopulse.plans import post_jobs as pj
from geopulse.sources import tables

from .brute_force import nearest_city_brute_force
from .conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_approx_counts(spark, folder):
    a = cj.approx_checkin_counts(spark, folder).first()
    e = cj.checkin_counts(spark, folder).first()
    assert a.n_checkins == e.n_checkins
    assert abs(a.approx_users - e.n_users) <= 0.05 * e.n_users
    assert abs(a.approx_sessions - e.n_sessions) <= 0.05 * e.n_sessions


def test_approx_users_per_country(spark, folder):
    a = {r.country: r for r in cj.approx_users_per_country(spark, folder).collect()}
    e = {r.country: r for r in cj.checkins_per_country(spark, folder).collect()}
    assert set(a) == set(e)
    for c, r in e.items():
        assert a[c].n_checkins == r.n_checkins
        tol = 5 if r.n_users < 100 else 0.05 * r.n_users
        assert abs(a[c].approx_users - r.n_users) <= tol


def test_approx_quantiles(spark, folder):
    lengths = sorted(r.session_length for r in cj.session_lengths(spark, folder).collect())
    n = len(lengths)
    q = cj.approx_session_length_quantiles(spark, folder).first()
    assert q.n_sessions == n and q.max_length == lengths[-1]
    for p, v in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
        lo = sum(1 for x in lengths if x < v)
        hi = sum(1 for x in lengths if x <= v)
        target = p * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_top_places(spark, folder):
    posts = tables.tweets(spark, folder)
    n = posts.count()
    exact = {r.place_name: r["count"] for r in posts.groupBy("place_name").count().collect()}
    got = {r.place_name: r.approx_posts for r in pj.approx_top_places_by_posts(spark, folder).collect()}
    for place, c in exact.items():
        if c >= 0.01 * n:
            assert place in got
        if c < 0.005 * n:
            assert place not in got
    for place, c in got.items():
        assert abs(c - exact[place]) <= 0.001 * n


def test_approx_nearest_within_one_km(spark, folder):
    got = cj.approx_nearest_city(spark, folder)
    pts = tables.checkins(spark, folder).select("checkin_id", "lat", "lon")
    exact = nearest_city_brute_force(pts.select("lat", "lon").distinct(), tables.cities(spark, folder)).select(
        F.col("lat").alias("e_lat"), F.col("lon").alias("e_lon"), F.col("dist_km").alias("best")
    )
    j = got.join(exact, (F.col("lat") == F.col("e_lat")) & (F.col("lon") == F.col("e_lon")), "left")
    assert got.count() == pts.count()
    assert j.where(F.col("dist_km") > F.col("best") + 1.0 + 1e-9).count() == 0
    cities = tables.cities(spark, folder).select("city_ord", F.col("city").alias("c2"), "city_lat", "city_lon")
    chk = got.where(F.col("city_ord").isNotNull()).join(cities, "city_ord")
    assert chk.where(F.col("city") != F.col("c2")).count() == 0
