"""Delivered files: reading raw lines, reports, exactly-once ingest and the versioned merge."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from geopulse import cli
from geopulse.plans import checkin_jobs, line_jobs, post_jobs
from geopulse.plans.city_days import CityDays
from geopulse.plans.context import city_index
from geopulse.sinks.ingest import FileIngest
from geopulse.sinks.text import write_sorted_report
from geopulse.sinks.versioned import PartitionedTable, VersionedTable
from geopulse.sources import tables
from geopulse.sources.checkin_lines import rejected_checkin_lines, valid_checkin_records
from geopulse.sources.lines import read_delivered_lines, read_word_list
from geopulse.sources.tweet_lines import rejected_tweet_lines

from .conftest import data_dir

HEADER = "checkin_id\tuser_id\tsession_id\tutc_time\ttimezone_offset\tlat\tlon\tcategory\tsubcategory"


def write_file(folder, name, lines, newline="\n"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(newline.join(lines) + newline)


def read_parts(folder):
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    return "".join(open(os.path.join(folder, p), encoding="utf-8").read() for p in parts)


def test_read_delivered_lines_numbers_and_headers(spark, scratch):
    # Made-up check-in rows for the test; the second file uses CRLF endings.
    a = [HEADER, "1\tu1\ts1\t2014-03-01 10:00:00\t60\t1.5\t2.5\tFood\tCafe", "", "2\tu1\ts1\t2014-02-30 10:00:00\t60\t1\t2"]
    b = [HEADER, "3\tu2\ts2\t2014-03-02 10:00:00\t-60\t40,12\t2", "4\tu2\t\t2014-03-02 11:00:00\t-60\t+1.\t-.5\t\t\textra1\textra2"]
    write_file(scratch, "checkins_a.tsv", a)
    write_file(scratch, "checkins_b.tsv", b, newline="\r\n")
    lines = read_delivered_lines(spark, scratch)
    got = sorted((r.source_file, r.line_no, r.line) for r in lines.collect())
    assert [(f, n) for f, n, _ in got] == [("checkins_a.tsv", i) for i in range(1, 5)] + [("checkins_b.tsv", i) for i in range(1, 4)]
    assert got[4][2].endswith("\r")
    valid = {r.line_no: r for r in valid_checkin_records(lines).collect()}
    rejects = {(r.source_file, r.line_no): r.reason for r in rejected_checkin_lines(lines).collect()}
    assert rejects == {("checkins_a.tsv", 3): "short_row", ("checkins_a.tsv", 4): "bad_time", ("checkins_b.tsv", 2): "bad_coordinate"}
    assert set(valid) == {2, 3}
    r = valid[3]
    assert (r.session_id, r.lat, r.lon, r.category, r.subcategory, r.extra) == (None, 1.0, -0.5, None, None, ["extra1", "extra2"])


def test_read_lines_split_file(spark, scratch):
    lines = [f"line {i}" for i in range(20000)]
    write_file(scratch, "big.tsv", lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = read_delivered_lines(spark, scratch)
        assert got.rdd.getNumPartitions() > 1
        bad = got.where(F.col("line") != F.concat(F.lit("line "), (F.col("line_no") - 1).cast("string"))).count()
        assert bad == 0 and got.count() == 20000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_word_list_lines_kept_as_is(spark, scratch):
    write_file(scratch, "pos.txt", [";; comment", "", "Good ", "good"])
    assert [r.word for r in read_word_list(spark, os.path.join(scratch, "pos.txt")).collect()] == [";; comment", "", "Good ", "good"]


def test_sorted_report_file(spark, scratch):
    report = spark.createDataFrame(
        [("b", "Monday", 1), ("a", "Monday", -2), ("a", "Friday", 0), ("a ", "Sunday", 3)],
        "place_name string, weekday string, polarity_sum bigint",
    )
    out = os.path.join(scratch, "report")
    write_sorted_report(report, out)
    assert read_parts(out) == "a\tFriday\t0\na\tMonday\t-2\na \tSunday\t3\nb\tMonday\t1\n"


def test_reports_replace_their_earlier_output(spark, scratch):
    folder, less = data_dir("sf0.001"), os.path.join(scratch, "less")
    for name in ("checkins", "cities", "tweet_lines", "checkin_lines", "positive_words", "negative_words"):
        table = tables.read_table(spark, folder, name)
        (table.limit(300) if "checkin" in name or "tweet" in name else table).write.parquet(f"{less}/{name}.parquet")
    kept = os.path.join(scratch, "note.txt")
    write_file(scratch, "note.txt", ["not the report's"])
    for job, part in (
        (line_jobs.tweet_sentiment_report, ""),
        (line_jobs.delivered_session_report, "/sessions"),
        (line_jobs.delivered_visit_report, "/countries"),
        (checkin_jobs.write_enriched_checkins, ""),
    ):
        out = os.path.join(scratch, job.__name__)
        job(spark, folder, out).collect()
        again = sorted(job(spark, less, out).collect(), key=repr)
        current = VersionedTable(spark, out)
        assert current.current_version() == 1 and again == sorted(job(spark, less).collect(), key=repr)
        if job is line_jobs.tweet_sentiment_report:
            keys = [tuple(line.split("\t")[:2]) for line in read_parts(current.version_path(1)).splitlines()]
            assert len(keys) == len(again) and keys == sorted(keys)
        else:
            assert spark.read.parquet(current.version_path(1) + part).count() == len(again)
    assert os.path.exists(kept)


def test_visit_report_files(spark, scratch):
    # Made-up gazetteer lines and check-in rows.
    write_file(scratch, "cities.txt", ["Alpha\t0.0\t0.0\tcity\tA-land", "Beta\t0.0\t10.0\tcity\tA-land", "Alpha\t0.0\t20.0\ttown\tB-land"])
    rows = ["1\tu1\ts1\t2014-03-01 10:00:00\t60\t0.1\t0.5", "2\tu1\t\t2014-03-01 09:00:00\t0\t0.1\t9", "3\tu2\ts2\t2014-03-02 10:00:00\t0\t0\t19", "x"]
    write_file(os.path.join(scratch, "in"), "c1.tsv", [HEADER, *rows])
    got = cli.visit_report(spark, os.path.join(scratch, "in"), os.path.join(scratch, "cities.txt"), os.path.join(scratch, "out"))
    assert sorted(map(tuple, got.collect())) == [("A-land", 2, 2, 1), ("B-land", 1, 1, 1)]
    path = VersionedTable(spark, os.path.join(scratch, "out")).version_path(0)
    assert read_parts(f"{path}/earliest_local_times") == "2014-03-01 09:00:00\n2014-03-01 11:00:00\n2014-03-02 10:00:00\n"
    tokens = [token for line in [HEADER, *rows] for token in line.split(" ")]
    assert read_parts(f"{path}/smallest_tokens").splitlines() == sorted(tokens)
    assert spark.read.parquet(f"{path}/rejected").count() == 1


def test_ingest_exactly_once_and_resume(spark, scratch):
    folder = data_dir("sf0.01")
    lines = tables.checkin_lines(spark, folder)
    expected = valid_checkin_records(lines).count()
    target = os.path.join(scratch, "ingest")
    job = FileIngest(spark, target)
    # Simulate a run stopped after writing data but before its manifest entry.
    files = lines.select("source_file").distinct().orderBy("source_file").limit(1)
    from geopulse.sources.checkin_lines import classify_checkin_lines, with_local_date

    part = classify_checkin_lines(lines.join(files, "source_file", "left_semi")).where(F.col("reason").isNull())
    with_local_date(part).withColumn("load_id", F.lit("stopped")).select(
        *[c for c in job.read_table().columns], "load_id"
    ).write.mode("append").partitionBy("local_date").parquet(job.table_path)
    assert job.read_table().count() == 0
    assert job.run(lines, files_per_batch=1) >= 1
    assert job.read_table().count() == expected
    assert job.run(lines) == 0
    assert job.read_table().count() == expected
    assert job.read_table().select("source_file", "line_no").distinct().count() == expected
    assert job.read_quarantine().count() == rejected_checkin_lines(lines).count()


def test_upsert_idempotent(spark, scratch):
    folder = data_dir("sf0.001")
    path = os.path.join(scratch, "table")
    once = checkin_jobs.upsert_checkins(spark, folder, path)
    a = sorted(once.collect(), key=repr)
    twice = checkin_jobs.upsert_checkins(spark, folder, path)
    assert VersionedTable(spark, path).current_version() == 2
    assert sorted(twice.collect(), key=repr) == a


@pytest.mark.parametrize("rows_per_task", [1_000_000, 2])
def test_merge_shuffles_whole_rows_once(spark, scratch, monkeypatch, rows_per_task):
    # Made-up check-ins: a repeated row, an ID with two contents, and updates that stay on their day or leave it.
    row = lambda i, day, lat: (i, "u", "s", datetime(2024, 1, day), 0, lat, 0.0, "bar", "bar")
    stored = [row("1", 1, 1.0), row("1", 1, 1.0), row("2", 1, 1.0), row("2", 2, 2.0), row("3", 1, 3.0), row("4", 3, 4.0), row("5", 1, 5.0)]
    line = lambda i, day: f"{i}\tu\ts\t2024-01-0{day} 00:00:00\t0\t9.0\t0.0\tbar\tbar"
    lines = [("c.tsv", 1, HEADER), ("c.tsv", 2, line("2", 1)), ("c.tsv", 3, line("3", 2)), ("c.tsv", 4, line("", 2))]
    kinds = tables.checkins(spark, data_dir("sf0.001")).schema
    spark.createDataFrame(stored, kinds).write.parquet(f"{scratch}/checkins.parquet")
    spark.createDataFrame(lines, "source_file string, line_no long, line string").write.parquet(f"{scratch}/checkin_lines.parquet")
    plans, commit = [], PartitionedTable.commit

    def note_plan(table, rows, *by):
        plans.append(rows._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0])
        return commit(table, rows, *by)

    monkeypatch.setattr(checkin_jobs, "ROWS_PER_TASK", rows_per_task, raising=False)
    monkeypatch.setattr(PartitionedTable, "commit", note_plan)
    for _ in range(2):
        merged = checkin_jobs.upsert_checkins(spark, scratch, f"{scratch}/table")
        got = sorted((r.checkin_id or "", r.utc_time.day, r.lat) for r in merged.collect())
        assert got == [("", 2, 9.0), ("1", 1, 1.0), ("2", 1, 9.0), ("3", 2, 9.0), ("4", 3, 4.0), ("5", 1, 5.0)]
    assert [plan.count("Exchange ") for plan in plans] == [1, 1, 1]


def test_only_replaced_partitions_change(spark, scratch):
    table = PartitionedTable(spark, os.path.join(scratch, "table"), by="day")
    rows = lambda *values: spark.createDataFrame(list(values), "day string, n int")
    content = lambda *days: sorted((r.day, r.n) for r in table.read(*days).collect())
    table.replace(rows(), [])
    assert content() == []
    table.replace(rows(("2024-01-01", 1), ("2024-01-02", 2), ("unknown", 3)), ["2024-01-01", "2024-01-02", "unknown"])
    # The second day loses its only row; the others are not written again.
    table.replace(rows(("2024-01-03", 2)), ["2024-01-02", "2024-01-03"])
    assert content() == [("2024-01-01", 1), ("2024-01-03", 2), ("unknown", 3)]
    assert content(["2024-01-01"]) == [("2024-01-01", 1)]
    assert "day=2024-01-01" not in os.listdir(table.version_path(2))
    os.remove(os.path.join(table.version_path(2), "_SUCCESS"))  # as if the last run had stopped
    assert content() == [("2024-01-01", 1), ("2024-01-02", 2), ("unknown", 3)]


def test_city_file_line_order(spark, scratch):
    # Made-up gazetteer lines; the second file continues the line order of the first.
    write_file(scratch, "cities_1.txt", ["Alpha\t0.0\t0.0\tcity\tA-land", "Beta\t0.0\t10.0\tcity\tA-land"])
    write_file(scratch, "cities_2.txt", ["Alpha\t0.0\t20.0\ttown\tB-land", "short\t1.0", "Dateline\t0.0\t-179\tcity\tC-land"])
    from geopulse.sources.lines import read_city_file

    got = sorted(tuple(r) for r in read_city_file(spark, scratch).collect())
    assert got == [
        (0, "Alpha", 0.0, 0.0, "A-land"),
        (1, "Beta", 0.0, 10.0, "A-land"),
        (2, "Alpha", 0.0, 20.0, "B-land"),
        (4, "Dateline", 0.0, -179.0, "C-land"),
    ]


def test_cli_reports_from_files(spark, scratch):
    posts = os.path.join(scratch, "posts")
    # Made-up post lines in the delivered layout (13 tab-separated fields, no header).
    row = "1704110400\tUnited States\tUS\tcity\tAlpha\ten\tA\ta\t0\t1\t{}\t0.0\t0.0"
    write_file(posts, "geoposts_1.tsv", [row.format("good day"), row.format("bad bad"), "short\tline", row.format("Café")])
    write_file(scratch, "pos.txt", [";; positive", "", "good", "cafe"])
    write_file(scratch, "neg.txt", [";; negative", "", "bad"])
    out = os.path.join(scratch, "report")
    cli.sentiment_report(spark, posts, os.path.join(scratch, "pos.txt"), os.path.join(scratch, "neg.txt"), out,
                         os.path.join(scratch, "q"))
    assert read_parts(VersionedTable(spark, out).version_path(0)) == "Alpha\tMonday\t1\n"
    assert spark.read.parquet(os.path.join(scratch, "q")).count() == 1
    checkins = os.path.join(scratch, "checkins")
    write_file(checkins, "c1.tsv", [HEADER, "1\tu1\ts1\t2014-03-01 10:00:00\t60\t1.5\t2.5", "x"])
    r = cli.checkin_summary(spark, checkins, os.path.join(scratch, "cq")).first()
    assert (r.n_users, r.n_checkins, r.n_sessions, r.n_rejected) == (1, 1, 1, 1)


def test_parsing_sets_rejected_lines_aside(spark, scratch):
    folder = data_dir("sf0.001")
    for parse, rejects in (
        (line_jobs.parse_checkin_lines, line_jobs.checkin_line_rejects),
        (line_jobs.parse_tweet_lines, line_jobs.tweet_line_rejects),
        (line_jobs.tweet_sentiment_report, line_jobs.tweet_line_rejects),
    ):
        out = os.path.join(scratch, parse.__name__)
        parse(spark, folder, quarantine=out)
        aside, expected = spark.read.parquet(out), rejects(spark, folder)
        assert {"source_file", "line_no", "reason"} <= set(aside.columns)
        assert sorted(aside.collect()) == sorted(expected.collect())


def test_city_days_count_each_file_once_in_any_order(spark, scratch):
    folder = data_dir("odd")
    index, words = city_index(spark, folder), post_jobs.lexicon(spark, folder)
    checkins, posts = tables.checkin_lines(spark, folder), tables.tweet_lines(spark, folder)
    once = CityDays(index, words, os.path.join(scratch, "once"))
    once.add(checkins, posts)
    later = CityDays(index, words, os.path.join(scratch, "later"))
    last = checkins.agg(F.max("source_file")).first()[0]
    later.add(checkins.where(F.col("source_file") == last), posts.limit(0))
    later.checkins.run(checkins)  # a run that stops before it reports the new files
    later.add(checkins, posts)
    later.add(checkins, posts)
    rows = sorted(once.read().collect())
    assert rows and rows == sorted(later.read().collect())
    assert sum(r.n_checkins for r in rows) == valid_checkin_records(checkins).count()
    assert later.posts.read_quarantine().count() == rejected_tweet_lines(posts).count()


def test_session_report_files(spark, scratch):
    lines = tables.checkin_lines(spark, data_dir("odd"))
    sessions = line_jobs.report_sessions(lines, scratch)
    scratch = VersionedTable(spark, scratch).version_path(0)
    histogram = [tuple(r) for r in spark.read.parquet(f"{scratch}/length_histogram").collect()]
    assert histogram == sorted(histogram) and sum(n for _, n in histogram) == sessions.count()
    assert spark.read.text(f"{scratch}/local_times").count() == valid_checkin_records(lines).count()
    assert spark.read.parquet(f"{scratch}/rejected").count() == rejected_checkin_lines(lines).count()


def test_sessions_are_ordered_from_stored_records(spark, scratch, monkeypatch):
    # Made-up lines; the columns that order them must not be parsed again at every step.
    rows = [("c.tsv", i, f"{i}\tu\t{i % 3}\t2015-01-01 00:00:0{i % 7}\t0\t{i}.5\t0\tbar\tbar") for i in range(1, 20)]
    ordered, measure = [], line_jobs.ss.session_distance
    monkeypatch.setattr(line_jobs.ss, "session_distance", lambda records: ordered.append(records) or measure(records))
    report = line_jobs.report_sessions(spark.createDataFrame(rows, "source_file string, line_no long, line string"), scratch)
    assert {r.session_id: (r.session_length, r.n_distinct) for r in report.collect()} == {"0": (6, 6), "1": (6, 6), "2": (6, 6)}
    assert ordered[0].inputFiles()
