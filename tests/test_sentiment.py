"""Word-list sentiment on hand-built posts."""

import pytest

from geopulse.operators import sentiment as st
from geopulse.sources.lexicon import merged_lexicon

POST_SCHEMA = "epoch_s bigint, country_code string, place_type string, place_name string, lang string, tz_offset_min bigint, text string"


@pytest.fixture()
def lexicon(spark):
    pos = spark.createDataFrame([("good",), ("good",), ("cafe",), ("envy",)], "word string")
    neg = spark.createDataFrame([("bad",), ("envy",)], "word string")
    return merged_lexicon(pos, neg)


@pytest.fixture()
def posts(spark):
    rows = [
        (1704110400, "US", "city", "Alpha", "en", 0, "GOOD good bad"),
        (1704110400, "US", "city", "Alpha", "en", 0, "Café  envy"),
        (1704110400, "US", "city", "Alpha", "en", 0, "envy"),
        (1704067200, "US", "city", "Alpha", "en", -300, "bad bad bad"),
        (1704456000, "US", "city", "Alpha", "en", 0, "good!"),
        (1704110400, "US", "city", "Beta", "en", 0, "café"),
        (1704110400, "US", "city", "Beta", "en", 0, "café"),
        (1704110400, "CA", "city", "Beta", "en", 0, "bad"),
        (1704110400, "US", "admin", "Beta", "en", 0, "bad"),
        (1704110400, "US", "city", "Beta", "EN", 0, "bad"),
        (1704110400, "US", "city", "Gamma", "en", None, "good"),
        (1704110400, "US", "city", "Gamma", "en", 0, None),
    ]
    return spark.createDataFrame(rows, POST_SCHEMA)


def test_lexicon_positive_wins(lexicon):
    assert sorted((r.word, r.polarity) for r in lexicon.collect()) == [("bad", -1), ("cafe", 1), ("envy", 1), ("good", 1)]


def test_report(posts, lexicon):
    got = [tuple(r) for r in st.sentiment_by_place_weekday(st.post_polarity(posts, lexicon)).collect()]
    assert got == [
        ("Alpha", "Friday", 0),
        ("Alpha", "Monday", 3),
        ("Alpha", "Sunday", -1),
        ("Beta", "Monday", 2),
        ("Gamma", "Monday", 0),
    ]


def test_legacy_labels(posts, lexicon):
    got = [tuple(r) for r in st.sentiment_by_place_weekday(st.post_polarity(posts, lexicon, legacy_labels=True)).collect()]
    assert ("Alpha", "Saturday", 0) in got and ("Alpha", "Tuesday", 3) in got and ("Alpha", "Monday", -1) in got


def test_join_scoring_matches_inline(posts, lexicon):
    inline = st.post_polarity(posts, lexicon).select("epoch_s", "place_name", "text", "score").collect()
    joined = st.post_polarity(posts, lexicon, score=st.score_tokens_by_join).select("epoch_s", "place_name", "text", "score").collect()
    assert sorted(inline, key=repr) == sorted(joined, key=repr)


def test_quotes_and_backslashes_in_words(spark):
    pos = spark.createDataFrame([("it's",), ("a\\b",)], "word string")
    neg = spark.createDataFrame([(";; comment",)], "word string")
    lex = merged_lexicon(pos, neg)
    df = spark.createDataFrame([(["it's", "a\\b", "x"],), ([";;", "comment"],)], "tokens array<string>")
    assert [r.score for r in st.score_tokens(df, lex).collect()] == [2, 0]
