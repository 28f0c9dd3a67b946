"""Plan properties (pushdown, no Python evaluation, bounded broadcasts) and cross-job invariants."""

import contextlib
import datetime as dt
import io
from itertools import product

import pytest
from pyspark.sql import functions as F
from geopulse.plans import checkin_jobs as cj
from geopulse.plans import line_jobs as lj
from geopulse.plans import post_jobs as pj

from .conftest import data_dir


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize(
    "job",
    [pj.sentiment_by_place_weekday, cj.nearest_city, cj.session_distance, lj.parse_checkin_lines, cj.checkin_quality_report],
)
def test_no_python_evaluation(spark, folder, job):
    text = plan_text(job(spark, folder))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_post_filter_reaches_scan(spark, folder):
    text = plan_text(pj.sentiment_by_place_weekday(spark, folder))
    assert "EqualTo(lang,en)" in text and "EqualTo(place_type,city)" in text and "EqualTo(country_code,US)" in text


def test_nearest_city_reads_only_needed_columns_and_broadcasts_index(spark, folder):
    text = plan_text(cj.checkins_per_city(spark, folder))
    assert "BroadcastHashJoin" in text
    assert "ReadSchema: struct<user_id:string,lat:double,lon:double>" in text
    main = text.split("InMemoryRelation")[0]
    assert "BroadcastNestedLoopJoin" not in main and "CartesianProduct" not in main


def test_histogram_sums(spark, folder):
    hist = cj.session_length_histogram(spark, folder)
    counts = cj.checkin_counts(spark, folder).first()
    with_session = spark.read.parquet(f"{folder}/checkins.parquet").where(F.col("session_id").isNotNull()).count()
    r = hist.agg(F.sum("n_sessions").alias("s"), F.sum(F.col("session_length") * F.col("n_sessions")).alias("w")).first()
    assert r.s == counts.n_sessions and r.w == with_session
    lengths = [x.session_length for x in hist.collect()]
    assert lengths == sorted(lengths)


def test_sentiment_views_agree(spark, folder):
    by_pw = pj.sentiment_by_place_weekday(spark, folder)
    legacy = pj.sentiment_by_place_weekday_legacy(spark, folder)
    mix = pj.place_sentiment_mix(spark, folder)
    by_w = pj.sentiment_by_weekday(spark, folder)
    per_place = {r.place_name: r.s for r in by_pw.groupBy("place_name").agg(F.sum("polarity_sum").alias("s")).collect()}
    assert per_place == {r.place_name: r.polarity_sum for r in mix.collect()}
    per_day = {r.weekday: r.s for r in by_pw.groupBy("weekday").agg(F.sum("polarity_sum").alias("s")).collect()}
    assert per_day == {r.weekday: r.polarity_sum for r in by_w.collect()}

    def multiset(df):
        return sorted((r.place_name, r.polarity_sum) for r in df.collect())

    assert multiset(by_pw) == multiset(legacy)
    rows = [(r.place_name, r.weekday) for r in by_pw.collect()]
    assert rows == sorted(rows)


def test_line_accounting(spark, folder):
    lines = spark.read.parquet(f"{folder}/checkin_lines.parquet")
    valid, rejects = lj.parse_checkin_lines(spark, folder), lj.checkin_line_rejects(spark, folder)
    assert valid.count() + rejects.count() == lines.where(F.col("line_no") != 1).count()
    assert valid.join(rejects, ["source_file", "line_no"]).count() == 0
    s = lj.checkin_file_summary(spark, folder)
    bad = s.where(
        F.col("n_lines") != 1 + F.col("n_valid") + F.col("n_short") + F.col("n_bad_time")
        + F.col("n_bad_offset") + F.col("n_bad_coordinate")
    ).count()
    assert bad == 0
    tv, tr = lj.parse_tweet_lines(spark, folder), lj.tweet_line_rejects(spark, folder)
    assert tv.count() + tr.count() == spark.read.parquet(f"{folder}/tweet_lines.parquet").count()


def test_nearest_keeps_every_row(spark, folder):
    n = spark.read.parquet(f"{folder}/checkins.parquet").count()
    got = cj.nearest_city(spark, folder)
    assert got.count() == n
    assert got.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("city_ord").isNull()).count() == 0


def made_up_folder(spark, path):
    """Two cities and made-up check-ins of three users, one of whom moves between them."""
    cities = [(0, "A", 0.0, 0.0, "a", "A-land", "city"), (1, "B", 0.0, 10.0, "b", "B-land", "city")]
    spark.createDataFrame(cities, "city_ord long, city string, city_lat double, city_lon double, country_code string, country string, city_type string").write.parquet(f"{path}/cities.parquet")
    rows = [
        (str(i), f"u{i % 3}", None if i == 5 else f"s{i % 4}", dt.datetime(2015, 1 + i % 2, 1, i), 0, 0.1, 9.0 * (i % 3 == 0 and i > 9), [" bar", "bar", None][i % 3], None)
        for i in range(20)
    ]
    names = "checkin_id string, user_id string, session_id string, utc_time timestamp_ntz, tz_offset_min int, lat double, lon double, category string, subcategory string"
    spark.createDataFrame(rows, names).write.parquet(f"{path}/checkins.parquet")
    return rows


def test_activity_cube_repeats_no_rows_before_they_are_shuffled(spark, scratch):
    rows = made_up_folder(spark, scratch)
    expected = {}
    for by, (_, user, session, at, _, _, lon, category, _) in product(product([True, False], repeat=3), rows):
        values = ("B-land" if lon else "A-land", category and category.strip(), at.date().replace(day=1))
        group = expected.setdefault((*by, *[v if on else None for on, v in zip(by, values, strict=True)]), [0, set(), set()])
        group[0] += 1
        group[1].add(user)
        group[2].update({session} - {None})
    cube = cj.checkin_activity_cube(spark, scratch)
    assert {tuple(r)[:6]: tuple(r)[6:] for r in cube.collect()} == {k: (n, len(u), len(s)) for k, (n, u, s) in expected.items()}
    assert "Expand" not in plan_text(cube)


def test_stays_read_stored_cities(spark, scratch):
    made_up_folder(spark, scratch)
    stays = cj.session_city_dwell(spark, scratch)
    assert stays.agg(F.sum("n_checkins")).first()[0] == 19
    assert not [file for file in stays.inputFiles() if "checkins.parquet" in file]
