"""Models learned from check-ins and scored posts, trained with Spark's distributed ML.

* :func:`hotspot_clusters`: k-means over check-in points as 3-D unit vectors,
  so clusters straddling the antimeridian or near a pole are not split.
* :func:`next_city_model`: the different city a session moves to next, from its
  last two cities, or from the last one where those two were never seen.
* :func:`learned_word_polarity`: smoothed log-odds of tokens outside the word
  lists appearing in positive rather than negative posts.
* :func:`train_post_classifier` / :func:`predict_post_polarity`: logistic
  regression on hashed counts of tokens outside the word lists, trained on posts
  the lists score and applied to posts without any list word.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.functions.geo import haversine_km


def _unit_vector(lat: str, lon: str):
    la, lo = F.radians(F.col(lat)), F.radians(F.col(lon))
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def hotspot_clusters(checkins: DataFrame, k: int = 20, seed: int = 1, max_iter: int = 30) -> DataFrame:
    """k geographic hotspots of in-range check-in points.

    Columns: cluster, center_lat, center_lon, n_checkins, n_users, mean_km
    (mean great-circle distance of the cluster's check-ins to its centre).
    """
    pts = checkins.where(
        F.col("lat").between(-90.0, 90.0) & F.col("lon").between(-180.0, 180.0)
    ).select("user_id", "lat", "lon")
    x, y, z = _unit_vector("lat", "lon")
    vec = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(
        pts.select("user_id", "lat", "lon", x.alias("x"), y.alias("y"), z.alias("z"))
    )
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(vec)
    centres = model.clusterCenters()
    rows = []
    for i, c in enumerate(centres):
        norm = math.sqrt(sum(v * v for v in c)) or 1.0
        cx, cy, cz = (v / norm for v in c)
        rows.append((i, math.degrees(math.asin(max(-1.0, min(1.0, cz)))), math.degrees(math.atan2(cy, cx))))
    spark = checkins.sparkSession
    centre_df = F.broadcast(spark.createDataFrame(rows, "cluster int, center_lat double, center_lon double"))
    assigned = model.transform(vec).select("user_id", "lat", "lon", F.col("cluster").cast("int"))
    return (
        assigned.join(centre_df, "cluster")
        .withColumn("_d", haversine_km("lat", "lon", "center_lat", "center_lon"))
        .groupBy("cluster", "center_lat", "center_lon")
        .agg(
            F.count(F.lit(1)).alias("n_checkins"),
            F.count_distinct("user_id").alias("n_users"),
            F.avg("_d").alias("mean_km"),
        )
    )


def city_moves(legs_with_cities: DataFrame) -> DataFrame:
    """Consecutive (from, to) nearest cities of session rows; input has city_ord and prev_city_ord."""
    return legs_with_cities.where(F.col("prev_city_ord").isNotNull()).select(
        "session_id", F.col("prev_city_ord").alias("from_city_ord"), F.col("city_ord").alias("to_city_ord")
    )


def next_city_model(stays: DataFrame) -> DataFrame:
    """Most likely next city after a city, and after a city reached from another one.

    ``stays`` holds each session's cities in order (session_id, stay_no,
    city_ord), neighbours being different cities. Columns: previous_city_ord
    (NULL: whatever the city before), from_city_ord, next_city_ord, probability
    (its share of the moves) and n_moves. Ties go to the smaller city_ord.
    """
    moves = city_changes(stays)
    known = F.when(F.col("previous_city_ord").isNotNull(), F.array(F.lit(None).cast("long"), "previous_city_ord"))
    contexts = moves.withColumn("previous_city_ord", F.explode(F.coalesce(known, F.array("previous_city_ord"))))
    key = ["previous_city_ord", "from_city_ord"]
    pairs = contexts.groupBy(*key, "next_city_ord").agg(F.count(F.lit(1)).alias("n"))
    best = F.max_by("next_city_ord", F.struct("n", -F.col("next_city_ord")))
    return pairs.groupBy(*key).agg(
        best.alias("next_city_ord"), (F.max("n") / F.sum("n")).alias("probability"), F.sum("n").alias("n_moves")
    )


def city_changes(stays: DataFrame) -> DataFrame:
    """Moves (session_id, previous_city_ord, from_city_ord, next_city_ord) of ordered stays.

    Each stay tells the moves it takes part in about itself, so that no session has to fit in one task.
    """

    def part(back: int, name: str) -> Column:
        return F.struct((F.col("stay_no") - back).alias("move"), F.lit(name).alias("part"), F.col("city_ord").alias("c"))

    def city(name: str) -> Column:
        return F.max(F.when(F.col("part") == name, F.col("c"))).alias(f"{name}_city_ord")

    parts = stays.select("session_id", F.inline(F.array(part(1, "next"), part(0, "from"), part(-1, "previous"))))
    return (
        parts.groupBy("session_id", "move")
        .agg(city("previous"), city("from"), city("next"))
        .where("from_city_ord is not null and next_city_ord is not null")
        .drop("move")
    )


def predict_next_city(model: DataFrame, moves: DataFrame) -> DataFrame:
    """``moves`` plus ``predicted_city_ord``, from two cities if the model knows them, else from one."""
    two = model.where("previous_city_ord is not null").select(
        "previous_city_ord", "from_city_ord", F.col("next_city_ord").alias("_two")
    )
    one = model.where("previous_city_ord is null").select("from_city_ord", F.col("next_city_ord").alias("_one"))
    joined = moves.join(two, ["previous_city_ord", "from_city_ord"], "left").join(one, "from_city_ord", "left")
    return joined.select(*moves.columns, F.coalesce("_two", "_one").alias("predicted_city_ord"))


def learned_word_polarity(association: DataFrame, min_posts: int = 5, smoothing: float = 1.0, threshold: float = 1.0) -> DataFrame:
    """Polarity weights for tokens outside the word lists.

    ``association`` has token, n_positive, n_neutral, n_negative (posts
    containing the token). weight = ln((n_positive + s) / (n_negative + s))
    minus the same log-odds over all posts, so a token only gets a weight away
    from 0 when it leans more than the posts overall. polarity is the sign of the
    weight where its magnitude reaches ``threshold`` and at least ``min_posts``
    signed posts support it, else 0; every token keeps its row and its counts.
    """
    totals = association.agg(F.sum("n_positive").alias("_tp"), F.sum("n_negative").alias("_tn"))
    s = F.lit(float(smoothing))
    base = F.log((F.col("_tp") + s) / (F.col("_tn") + s))
    weight = F.log((F.col("n_positive") + s) / (F.col("n_negative") + s)) - base
    supported = F.col("n_positive") + F.col("n_negative") >= min_posts
    return association.crossJoin(F.broadcast(totals)).select(
        "token",
        "n_positive",
        "n_negative",
        weight.alias("weight"),
        F.when(supported & (F.abs(weight) >= threshold), F.signum(weight)).otherwise(F.lit(0.0)).cast("int").alias("polarity"),
    )


FEATURE_DIM = 1 << 18


def train_post_classifier(scored_posts: DataFrame, seed: int = 1) -> PipelineModel:
    """Logistic regression on hashed, IDF-weighted token counts of posts with polarity != 0.

    ``scored_posts`` needs ``tokens`` and ``polarity``; the label is polarity > 0.
    """
    train = scored_posts.where(F.col("polarity") != 0).select(
        "tokens", (F.col("polarity") > 0).cast("double").alias("label")
    )
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=FEATURE_DIM),
            IDF(inputCol="tf", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    return pipeline.fit(train)


def predict_post_polarity(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """Adds predicted_polarity (+1 / -1) and p_positive for each post."""
    out = model.transform(posts.withColumn("tokens", F.coalesce("tokens", F.array().cast("array<string>"))))
    p_pos = F.get(vector_to_array("probability"), 1)
    return out.select(
        *posts.columns,
        F.when(p_pos >= 0.5, F.lit(1)).otherwise(F.lit(-1)).alias("predicted_polarity"),
        p_pos.alias("p_positive"),
    )
