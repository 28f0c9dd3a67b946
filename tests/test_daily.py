"""Daily city activity, user summaries, and near misses of listed words, beside plain versions on made-up data."""

import datetime as dt
import random

from geopulse.operators.daily import daily_user_summaries, trailing_users, unusual_days, users_of
from geopulse.operators.near_words import near_words

START = dt.date(2015, 1, 1)
SCHEMA = "city_ord long, local_date date, user_id string"


def day(n):
    return START + dt.timedelta(days=n)


def test_planted_odd_days_are_found(spark):
    rnd = random.Random(5)
    counts = {n: (40 if day(n).weekday() >= 5 else 15) + rnd.randint(-2, 2) for n in range(140)}
    counts |= {33: 90, 60: 0, 101: 3}
    rows = [(1, day(n), str(i)) for n, c in counts.items() for i in range(c)] + [(2, day(0), "a"), (2, day(9), "a")]
    got = unusual_days(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.city_ord, r.local_date, r.n_checkins) for r in got} == {(1, day(33), 90), (1, day(60), 0), (1, day(101), 3)}


def test_trailing_users_from_summaries(spark):
    rnd = random.Random(7)
    # Few users in one city and many in the other; some days have none.
    rows = [(1, day(rnd.choice([n for n in range(150) if n % 9])), str(rnd.randrange(40))) for _ in range(400)]
    rows += [(2, day(rnd.randrange(90)), str(rnd.randrange(30_000))) for _ in range(60_000)]
    summaries = daily_user_summaries(spark.createDataFrame(rows, SCHEMA))
    seen = {}
    for city, at, user in rows:
        seen.setdefault((city, at), []).append(user)
    close = lambda estimate, exact: abs(estimate - exact) <= max(1, 0.05 * exact)
    got = trailing_users(summaries).collect()
    assert {(r.city_ord, r.local_date): r.n_checkins for r in got} == {k: len(v) for k, v in seen.items()}
    for r in got:
        period = [r.local_date - dt.timedelta(days=n) for n in range(28)]
        assert close(r.approx_users, len({u for d in period for u in seen.get((r.city_ord, d), [])})), r
    asked = users_of(summaries.where(f"local_date BETWEEN '{day(20)}' AND '{day(70)}'")).first()
    assert close(asked.approx_users, len({u for _, at, u in rows if day(20) <= at <= day(70)}))


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_near_words_equal_comparing_all_pairs(spark):
    rnd = random.Random(3)
    made = lambda: "".join(rnd.choice("abé𝄞") for _ in range(rnd.randint(3, 7)))
    tokens, words = {made() for _ in range(300)} | {"", "x" * 50_000}, {made() for _ in range(150)} | {"good ", "happy"}
    tokens |= {"happy", "hapy", "happyy", "hpapy", "happy!", "good"}
    got = near_words(spark.createDataFrame([(t,) for t in tokens], "token string"), spark.createDataFrame([(w,) for w in words], "word string"))
    assert sorted(map(tuple, got.collect())) == sorted((t, w) for t in tokens for w in words if min(len(t), len(w)) >= 5 and one_edit(t, w))
