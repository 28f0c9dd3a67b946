"""Streaming jobs: results equal the batch jobs, across a stop and restart on the same checkpoint."""

import os

import pytest
from pyspark.sql import functions as F

from geopulse.plans import checkin_jobs, line_jobs, post_jobs, stream_jobs
from geopulse.plans.context import city_index
from geopulse.streaming import jobs as sj

from .compare import normalized
from .conftest import data_dir


def split_table(spark, folder, name, out, parts=3):
    """Writes table ``name`` as ``parts`` separate files ``name-<i>.parquet`` (delivered one by one)."""
    df = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    pieces = df.randomSplit([1.0] * parts, seed=3)
    paths = []
    for i, piece in enumerate(pieces):
        tmp = os.path.join(out, f"_stage_{i}")
        piece.coalesce(1).write.parquet(tmp)
        part = [p for p in os.listdir(tmp) if p.endswith(".parquet")][0]
        paths.append((os.path.join(tmp, part), os.path.join(out, f"{name}-{i}.parquet")))
    return paths


def deliver(paths, upto):
    for src, dst in paths[:upto]:
        if not os.path.exists(dst):
            os.link(src, dst)


def same(a, b):
    return normalized([tuple(r) for r in a.collect()]) == normalized([tuple(r) for r in b.collect()])


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def run_in_two_deliveries(spark, scratch, folder, table, run, read):
    src_dir = os.path.join(scratch, "in")
    os.makedirs(src_dir)
    paths = split_table(spark, folder, table, src_dir)
    target = os.path.join(scratch, "out")
    source = sj.StreamSource(src_dir, glob=f"{table}-*.parquet")
    deliver(paths, 1)
    run(source, target)
    deliver(paths, len(paths))
    run(source, target)  # restarted query on the same checkpoint
    run(source, target)  # nothing new: no change
    return read(target)


def test_counts(spark, scratch, folder):
    got = run_in_two_deliveries(
        spark, scratch, folder, "checkins",
        lambda s, t: sj.run_checkin_counts(spark, s, t), lambda t: sj.read_checkin_counts(spark, t),
    )
    assert same(got, checkin_jobs.checkin_counts(spark, folder))


def test_session_lengths(spark, scratch, folder):
    got = run_in_two_deliveries(
        spark, scratch, folder, "checkins",
        lambda s, t: sj.run_session_lengths(spark, s, t), lambda t: sj.read_session_lengths(spark, t),
    )
    assert same(got, checkin_jobs.session_lengths(spark, folder))


def test_nearest_city(spark, scratch, folder):
    idx = city_index(spark, folder)
    got = run_in_two_deliveries(
        spark, scratch, folder, "checkins",
        lambda s, t: sj.run_nearest_city(spark, s, idx, t), lambda t: sj.read_nearest_city(spark, t),
    )
    assert same(got, checkin_jobs.nearest_city(spark, folder))


def test_sentiment(spark, scratch, folder):
    lex = post_jobs.lexicon(spark, folder)
    got = run_in_two_deliveries(
        spark, scratch, folder, "tweets",
        lambda s, t: sj.run_sentiment(spark, s, lex, t), lambda t: sj.read_sentiment(spark, t),
    )
    assert same(got, post_jobs.sentiment_by_place_weekday(spark, folder))


def test_checkin_file_ingest(spark, scratch, folder):
    got = run_in_two_deliveries(
        spark, scratch, folder, "checkin_lines",
        lambda s, t: sj.run_checkin_file_ingest(spark, s, t),
        lambda t: sj.read_table(spark, t, sj.INGEST_COLUMNS),
    )
    want = line_jobs.parse_checkin_lines(spark, folder).drop("extra")
    assert same(got.drop("local_date"), want)
    q = sj.read_quarantine(spark, os.path.join(scratch, "out"))
    assert same(q, line_jobs.checkin_line_rejects(spark, folder))


def test_post_ingest(spark, scratch, folder):
    got = run_in_two_deliveries(
        spark, scratch, folder, "tweet_lines",
        lambda s, t: sj.run_post_ingest(spark, s, t),
        lambda t: sj.read_table(spark, t, sj.POST_RECORD_COLUMNS),
    )
    assert same(got, line_jobs.parse_tweet_lines(spark, folder))


def test_hourly_counts_cover_all_rows_in_one_delivery(spark, scratch, folder):
    target = os.path.join(scratch, "hourly")
    sj.run_hourly_checkins(spark, sj.StreamSource(folder, glob="checkins.parquet"), target)
    got = sj.read_hourly_checkins(spark, target)
    total = spark.read.parquet(os.path.join(folder, "checkins.parquet")).where(F.col("utc_time").isNotNull()).count()
    assert got.agg(F.sum("n_checkins")).first()[0] == total
    assert got.where(F.minute("hour_utc") != 0).count() == 0


def test_a_final_hour_stays_as_it_is(spark, scratch):
    source, target = os.path.join(scratch, "in"), os.path.join(scratch, "hourly")
    seen = {}
    for times in (["08:10", "10:05"], ["08:30", "11:59"], ["08:40", "12:30"], ["08:50", "13:00"]):
        rows = spark.createDataFrame([(f"2015-01-01 {t}:00",) for t in times], "t string")
        rows.select(F.col("t").cast("timestamp_ntz").alias("utc_time")).coalesce(1).write.mode("append").parquet(source)
        sj.run_hourly_checkins(spark, sj.StreamSource(source), target)
        now = {str(r.hour_utc)[11:13]: (r.n_checkins, r.final) for r in sj.read_hourly_checkins(spark, target).collect()}
        assert all(now[hour] == found for hour, found in seen.items() if found[1])
        seen = now
    # 08:40 and 08:50 came when 08 was behind the watermark, so they were dropped.
    assert seen["08"] == (2, True) and not seen["13"][1]


def test_streams_read_tables_of_several_part_files(spark, scratch, folder):
    rows = spark.read.parquet(os.path.join(folder, "checkins.parquet"))
    rows.repartition(3).write.parquet(os.path.join(scratch, "checkins.parquet"))
    assert same(stream_jobs.streaming_session_lengths(spark, scratch), checkin_jobs.session_lengths(spark, folder))


def test_update_log_snapshot(spark, scratch):
    path = os.path.join(scratch, "log")
    write = sj.update_log_writer(path, ["k"], ["v"], compact_every=2)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 5)], [("b", 7)]]
    for i, rows in enumerate(batches):
        write(spark.createDataFrame(rows, "k string, v long"), i)
    # batch 2 wrote a snapshot; batch 3 came after it
    assert sj._snapshots(spark, path).current_version() == 0
    got = sorted(tuple(r) for r in sj.read_update_log(spark, path, ["k"], ["v"]).collect())
    assert got == [("a", 2), ("b", 7), ("c", 5)]
    write(spark.createDataFrame([("c", 5)], "k string, v long"), 2)  # a batch replayed after a restart
    write(spark.createDataFrame([("a", 9)], "k string, v long"), 4)
    got = sorted(tuple(r) for r in sj.read_update_log(spark, path, ["k"], ["v"]).collect())
    assert got == [("a", 9), ("b", 7), ("c", 5)]
