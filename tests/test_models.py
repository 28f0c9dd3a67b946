"""Models on made-up data with a known answer."""

import random

from pyspark.sql import functions as F

from geopulse.operators import models
from geopulse.operators.sentiment import without_list_words
from geopulse.plans import model_jobs


def test_hotspots_recover_separated_blobs(spark):
    rnd = random.Random(2)
    centres = [(10.0, 20.0), (-30.0, 150.0), (55.0, -3.0), (0.0, 179.9)]
    rows = []
    for i, (la, lo) in enumerate(centres):
        for j in range(200):
            lon = lo + rnd.gauss(0, 0.2)
            lon = lon - 360 if lon > 180 else lon
            rows.append((f"u{i}-{j % 7}", la + rnd.gauss(0, 0.2), lon))
    df = spark.createDataFrame(rows, "user_id string, lat double, lon double")
    got = models.hotspot_clusters(df, k=4, seed=3).collect()
    assert sorted(r.n_checkins for r in got) == [200, 200, 200, 200]
    for la, lo in centres:
        assert any(abs(r.center_lat - la) < 0.5 and min(abs(r.center_lon - lo), 360 - abs(r.center_lon - lo)) < 0.5 for r in got)


def test_next_city_depends_on_the_last_two_cities(spark):
    # Made-up sessions: after city 2, those from city 1 go on to 3 and those from city 5 to 4.
    ways = {f"a{i}": [1, 2, 3] for i in range(3)} | {f"b{i}": [5, 2, 4] for i in range(2)} | {"c": [7]}
    rows = [(session, n + 1, city) for session, way in ways.items() for n, city in enumerate(way)]
    stays = spark.createDataFrame(rows, "session_id string, stay_no long, city_ord long")
    model = models.next_city_model(stays)
    known = {(r.previous_city_ord, r.from_city_ord): (r.next_city_ord, r.probability, r.n_moves) for r in model.collect()}
    assert known == {(None, 1): (2, 1.0, 3), (None, 5): (2, 1.0, 2), (None, 2): (3, 0.6, 5), (1, 2): (3, 1.0, 3), (5, 2): (4, 1.0, 2)}
    asked = spark.createDataFrame([(5, 2), (9, 2), (None, 1), (1, 8)], "previous_city_ord long, from_city_ord long")
    got = {(r.previous_city_ord, r.from_city_ord): r.predicted_city_ord for r in models.predict_next_city(model, asked).collect()}
    assert got == {(5, 2): 4, (9, 2): 3, (None, 1): 2, (1, 8): None}


def test_classifier_sees_no_list_words(spark):
    posts = spark.createDataFrame([(["good", "", "sun"],), (["rain"],), (None,)], "tokens array<string>")
    words = spark.createDataFrame([("good", 1), ("", 1), ("bad", -1)], "word string, polarity int")
    got = [(r.tokens, r.has_list_word) for r in without_list_words(posts, words).collect()]
    assert got == [(["sun"], True), (["rain"], False), ([], False)]


def test_learned_polarity_signs(spark):
    assoc = spark.createDataFrame(
        [("sunny", 40, 0, 1), ("rainy", 1, 0, 40), ("plain", 20, 10, 20), ("rare", 1, 0, 0)],
        "token string, n_positive long, n_neutral long, n_negative long",
    )
    got = {r.token: r.polarity for r in models.learned_word_polarity(assoc).collect()}
    assert got == {"sunny": 1, "rainy": -1, "plain": 0, "rare": 0}


def test_polarity_is_learned_from_posts_of_all_places(spark, monkeypatch):
    # Made-up posts: only the first is from a US city and has an offset.
    rows = [("en", "city", "US", 0, "good alpha"), ("en", "city", "GB", 0, "good beta"), ("en", "admin", "US", None, "bad alpha"), ("es", "city", "US", 0, "good gamma")]
    posts = spark.createDataFrame([(0, "x", *row) for row in rows], "epoch_s long, place_name string, lang string, place_type string, country_code string, tz_offset_min int, text string")
    words = spark.createDataFrame([("good", 1), ("bad", -1)], "word string, polarity int")
    monkeypatch.setattr(model_jobs.tables, "tweets", lambda *_: posts)
    monkeypatch.setattr(model_jobs, "lexicon", lambda *_: words)
    got = {r.token: (r.n_positive, r.n_negative) for r in model_jobs.learned_word_polarity(spark, "").collect()}
    assert got == {"alpha": (1, 1), "beta": (1, 0)}


def test_classifier_held_out_accuracy(spark):
    # Made-up posts: tokens "x<i>" lean positive, "y<i>" lean negative.
    rnd = random.Random(4)
    rows = []
    for i in range(1200):
        pos = i % 2 == 0
        toks = [f"{'x' if pos else 'y'}{rnd.randint(0, 20)}" for _ in range(4)] + [f"n{rnd.randint(0, 50)}"]
        rows.append((i, toks, 1 if pos else -1))
    df = spark.createDataFrame(rows, "id int, tokens array<string>, polarity int")
    train, test = df.where(F.col("id") % 5 != 0), df.where(F.col("id") % 5 == 0)
    model = models.train_post_classifier(train)
    pred = models.predict_post_polarity(model, test)
    acc = pred.agg(F.avg((F.col("predicted_polarity") == F.col("polarity")).cast("double"))).first()[0]
    assert acc > 0.9
