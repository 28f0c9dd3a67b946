"""Plain versions of operators, for comparison on small data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.functions.geo import haversine_km


def nearest_city_brute_force(points: DataFrame, cities: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Every city evaluated for every distinct point."""
    c = cities.select("city_ord", "city", "city_lat", "city_lon", "country")
    pts = points.select(F.col(lat).alias("_lat"), F.col(lon).alias("_lon")).where(
        F.col("_lat").isNotNull() & F.col("_lon").isNotNull()
    ).distinct()
    best = (
        pts.crossJoin(F.broadcast(c))
        .withColumn("_d", haversine_km("_lat", "_lon", "city_lat", "city_lon"))
        .groupBy("_lat", "_lon")
        .agg(F.min(F.struct("_d", "city_ord", "city", "country")).alias("_b"))
    )
    joined = points.join(
        best,
        (F.col(lat).eqNullSafe(F.col("_lat"))) & (F.col(lon).eqNullSafe(F.col("_lon"))),
        "left",
    )
    return joined.select(
        *points.columns,
        F.col("_b.city_ord").alias("city_ord"),
        F.col("_b.city").alias("city"),
        F.col("_b.country").alias("country"),
        F.col("_b._d").alias("dist_km"),
    )
