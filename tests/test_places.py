"""As-of joins, occupancy and density clusters beside plain versions, on small made-up data."""

import datetime as dt
import math
import random
from itertools import product

import pytest

from geopulse.operators.asof import with_latest_event
from geopulse.operators.occupancy import peak_occupancy


@pytest.mark.parametrize("buckets", [1, 9])
def test_latest_event(spark, buckets):
    rnd = random.Random(2)
    key = lambda: rnd.choice([1, 1, 1, 2, 10, None])
    at = lambda: rnd.choice([None, *range(40)])
    rows = [(i, key(), at()) for i in range(300)]
    events = [(key(), at(), rnd.choice(["a", "b", "c"])) for _ in range(120)]
    got = with_latest_event(
        spark.createDataFrame(rows, "id int, k int, at long"), spark.createDataFrame(events, "k int, at long, name string"), "k", "at", buckets=buckets
    )
    for row in got.collect():
        fitting = [(t, name) for k, t, name in events if k == row.k and None not in (k, t, row.at) and t <= row.at]
        assert (tuple(row.event) if row.event else None) == max(fitting, default=None)
    assert sorted(row.id for row in got.collect()) == list(range(300))


def test_no_events(spark):
    rows = spark.createDataFrame([(1, 5)], "k int, at long")
    assert with_latest_event(rows, rows.selectExpr("k", "at", "'x' AS name").limit(0), "k", "at").first().event is None


def test_peak_occupancy_equals_counting_at_every_instant(spark):
    rnd, stays, start = random.Random(6), [], dt.datetime(2015, 3, 1, 22)
    for session in range(60):
        at = rnd.randrange(0, 300, 20)
        for _ in range(rnd.randint(1, 8)):  # stays follow each other; some are of no length
            left = at + rnd.choice([0, 0, 20, 60])
            stays.append((str(session), rnd.choice([1, 1, 2]), at, left))
            at = left
    # Two stays in a row are never in the same city.
    stays = [s for i, s in enumerate(stays) if not i or stays[i - 1][:2] != s[:2]]
    time = lambda minute: start + dt.timedelta(minutes=minute)
    frame = spark.createDataFrame(
        [(s, c, f"c{c}", time(a), time(b)) for s, c, a, b in stays],
        "session_id string, city_ord long, city string, arrived_utc timestamp_ntz, left_utc timestamp_ntz",
    )
    expected = set()
    for city in (1, 2):
        sizes = [(len({s for s, c, a, b in stays if c == city and a <= t <= b}), -t) for t in {a for _, c, a, _ in stays if c == city}]
        n, t = max(sizes)
        expected.add((city, f"c{city}", n, time(-t)))
    assert set(map(tuple, peak_occupancy(frame).collect())) == expected


def km(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def plain_clusters(points, near, least):
    counts = {p: points.count(p) for p in points}
    beside = {p: [q for q in counts if km(p, q) <= near] for p in counts}
    core = {p for p in counts if sum(counts[q] for q in beside[p]) >= least}
    name = {p: p for p in core}
    while any(name[q] < name[p] for p in core for q in beside[p] if q in core):
        for p in core:
            name[p] = min(name[q] for q in beside[p] if q in core)
    found = {p: min((name[q] for q in beside[p] if q in core), default=None) for p in counts}
    return {(*p, counts[p], p in core, *found[p]) for p in counts if found[p]}
