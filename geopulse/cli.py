"""Command-line jobs over delivered files.

    python -m geopulse.cli sentiment-report --posts DIR --positive FILE --negative FILE --out DIR
    python -m geopulse.cli checkin-summary --checkins DIR --quarantine DIR
    python -m geopulse.cli nearest-city --checkins DIR --cities DIR --out DIR
    python -m geopulse.cli session-report --checkins DIR --out DIR
    python -m geopulse.cli visit-report --checkins DIR --cities FILE --out DIR
    python -m geopulse.cli city-days --checkins DIR --posts DIR --cities FILE --positive FILE --negative FILE --out DIR

Delivered files are read as lines with file name and line number; the
session's settings (master, memory, ``spark.checkpoint.dir``) come from Spark's
configuration folder or from PYSPARK_SUBMIT_ARGS. A report that runs again into the
same folder replaces its earlier output with a new version there, ``version=<n>``;
folders for rejected lines must be new.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from geopulse.operators import sentiment as st
from geopulse.operators.nearest import CityIndex
from geopulse.plans.checkin_jobs import write_enriched
from geopulse.plans.city_days import CityDays
from geopulse.plans.line_jobs import report_sessions, report_visits, summarize_checkin_lines
from geopulse.sinks.text import write_sorted_report
from geopulse.sinks.versioned import VersionedTable
from geopulse.sources.checkin_lines import rejected_checkin_lines, valid_checkin_records
from geopulse.sources.lexicon import merged_lexicon
from geopulse.sources.lines import read_city_file, read_delivered_lines, read_word_list
from geopulse.sources.tweet_lines import rejected_tweet_lines, valid_tweet_records


def sentiment_report(spark: SparkSession, posts: str, positive: str, negative: str, out: str, quarantine: str | None = None):
    """Scores delivered post files and writes the sorted place/weekday report to ``out``."""
    lines = read_delivered_lines(spark, posts)
    if quarantine:
        rejected_tweet_lines(lines).write.parquet(quarantine)
    lex = merged_lexicon(read_word_list(spark, positive), read_word_list(spark, negative))
    report = st.sentiment_by_place_weekday(st.post_polarity(valid_tweet_records(lines), lex))
    VersionedTable(spark, out).commit_files(lambda path: write_sorted_report(report, path))
    return report


def checkin_summary(spark: SparkSession, checkins: str, quarantine: str):
    """Counts over delivered check-in files; rejected lines go to ``quarantine``."""
    lines = read_delivered_lines(spark, checkins)
    rejected_checkin_lines(lines).write.parquet(quarantine)
    return summarize_checkin_lines(lines)


def nearest_city(spark: SparkSession, checkins: str, cities: str, out: str):
    """Valid delivered check-ins with their nearest city, written as Parquet partitioned by country."""
    records = valid_checkin_records(read_delivered_lines(spark, checkins))
    enriched = CityIndex(read_city_file(spark, cities)).assign(records)
    write_enriched(enriched, out)


def visit_report(spark: SparkSession, checkins: str, cities: str, out: str):
    """Countries and cities visited in delivered check-in files, with the earliest local times and smallest tokens."""
    return report_visits(read_delivered_lines(spark, checkins), CityIndex(read_city_file(spark, cities)), out)


def city_days(spark: SparkSession, checkins: str, posts: str, cities: str, positive: str, negative: str, out: str):
    """Adds the files not yet counted in ``out`` to its daily activity and sentiment per city."""
    words = merged_lexicon(read_word_list(spark, positive), read_word_list(spark, negative))
    days = CityDays(CityIndex(read_city_file(spark, cities)).persist(), words, out)
    days.add(read_delivered_lines(spark, checkins), read_delivered_lines(spark, posts))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="geopulse")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("sentiment-report")
    p.add_argument("--posts", required=True)
    p.add_argument("--positive", required=True)
    p.add_argument("--negative", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--quarantine")
    c = sub.add_parser("checkin-summary")
    c.add_argument("--checkins", required=True)
    c.add_argument("--quarantine", required=True)
    n = sub.add_parser("nearest-city")
    n.add_argument("--checkins", required=True)
    n.add_argument("--cities", required=True)
    n.add_argument("--out", required=True)
    r = sub.add_parser("session-report")
    v = sub.add_parser("visit-report")
    d = sub.add_parser("city-days")
    for option in ("--checkins", "--out"):
        r.add_argument(option, required=True)
    for option in ("--checkins", "--cities", "--out"):
        v.add_argument(option, required=True)
    for option in ("--checkins", "--posts", "--cities", "--positive", "--negative", "--out"):
        d.add_argument(option, required=True)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"geopulse {args.job}").getOrCreate()
    if args.job == "sentiment-report":
        sentiment_report(spark, args.posts, args.positive, args.negative, args.out, args.quarantine)
    elif args.job == "checkin-summary":
        print(json.dumps(checkin_summary(spark, args.checkins, args.quarantine).first().asDict()))
    elif args.job == "session-report":
        report_sessions(read_delivered_lines(spark, args.checkins), args.out)
    elif args.job == "visit-report":
        visit_report(spark, args.checkins, args.cities, args.out)
    elif args.job == "city-days":
        city_days(spark, args.checkins, args.posts, args.cities, args.positive, args.negative, args.out)
    else:
        nearest_city(spark, args.checkins, args.cities, args.out)


if __name__ == "__main__":
    main()
