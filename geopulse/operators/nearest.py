"""Nearest gazetteer city for every point, exact, without a check-ins x cities product.

A brute-force assignment evaluates every city for every check-in. Here the
gazetteer is first turned into a *candidate index* over a fixed lat/lon grid:
for every grid cell, the cities that can be nearest to some point inside the
cell. Great-circle distance is a metric, and every point of a cell of ``h``
degrees lies within ``r = h * 111.19 km`` of the cell centre (half a degree
step along a meridian plus half along a parallel, each at most ``h/2`` degrees
of arc). So for a point ``p`` in the cell and any city ``c``::

    d(p, c) >= d(centre, c) - r        and      d(p, c0) <= d(centre, c0) + r

where ``c0`` is the city nearest the centre. A city with
``d(centre, c) > d(centre, c0) + 2r`` can never be nearest (or tied) for a
point of the cell and is dropped. What is left is usually a handful of
cities, evaluated per row with the exact haversine formula; ties go to the
smallest ``city_ord``.

The index has at most ``cells x cities`` entries whatever the number of
check-ins, and it is built from the gazetteer alone. It is joined to the
points by cell id: broadcast when its measured size is below a limit,
otherwise a shuffle join (where adaptive execution splits hot cells). The
haversine formula holds for any angles: a latitude past a pole is a place on
the other side of it. So a point outside the degree ranges is looked up in the
cell of the place it stands for, and still measured from its own coordinates.
Points that are no numbers are equally far from all cities and get the first.

Every input row yields exactly one output row; rows with a NULL coordinate get
NULL city columns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.functions.geo import KM_PER_DEGREE, arc_km, half_chord_squared, haversine_km

DEFAULT_CELL_DEG = 1.0
# Cells of the first, coarse pass of the index build.
COARSE_CELL_DEG = 10.0
# Cell id of points whose coordinates are NaN or infinite.
OUTSIDE_CELL = -1
# Candidate entries (cells x kept cities) or cities above which they are not broadcast.
MAX_BROADCAST_ENTRIES = 2_000_000


def _grid_shape(cell_deg: float) -> tuple[int, int]:
    n_lat = int(math.ceil(180.0 / cell_deg))
    n_lon = int(math.ceil(360.0 / cell_deg))
    return n_lat, n_lon


def cell_of(lat, lon, cell_deg: float = DEFAULT_CELL_DEG) -> Column:
    """Grid cell id of the place a point stands for; ``OUTSIDE_CELL`` if it is no place."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    n_lat, n_lon = _grid_shape(cell_deg)
    inside = lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    turned = lon + F.when(F.cos(F.radians(lat)) < 0, 180.0).otherwise(0.0)
    lat = F.when(inside, lat).otherwise(F.degrees(F.asin(F.sin(F.radians(lat)))))
    lon = F.when(inside, lon).otherwise(turned - 360.0 * F.floor((turned + 180.0) / 360.0))
    row = F.least(F.floor((lat + 90.0) / cell_deg), F.lit(n_lat - 1))
    col = F.greatest(F.least(F.floor((lon + 180.0) / cell_deg), F.lit(n_lon - 1)), F.lit(0))
    is_place = lat.between(-90.0, 90.0) & lon.between(-181.0, 181.0)
    return F.when(is_place, row * n_lon + col).otherwise(F.lit(OUTSIDE_CELL)).cast("long")


class CityIndex:
    """Candidate cities per grid cell for one gazetteer.

    ``cities`` needs columns city_ord, city, city_lat, city_lon, country.
    ``slack_km`` > 0 prunes more aggressively and allows the chosen city to
    be up to ``slack_km`` farther than the true nearest one.
    """

    def __init__(self, cities: DataFrame, cell_deg: float = DEFAULT_CELL_DEG, slack_km: float = 0.0):
        self.cell_deg = float(cell_deg)
        self.slack_km = float(slack_km)
        self.cities = cities.select(
            F.col("city_ord").cast("long").alias("city_ord"),
            "city",
            F.col("city_lat").cast("double").alias("city_lat"),
            F.col("city_lon").cast("double").alias("city_lon"),
            "country",
        )
        self._candidates: DataFrame | None = None
        self._broadcastable: bool | None = None

    def _cells(self, cell_deg: float) -> DataFrame:
        """Every grid cell of ``cell_deg`` degrees: cell id and centre."""
        spark = self.cities.sparkSession
        n_lat, n_lon = _grid_shape(cell_deg)
        return spark.range(n_lat * n_lon).select(
            F.col("id").alias("cell"),
            F.least(F.lit(-90.0) + (F.floor(F.col("id") / n_lon) + 0.5) * cell_deg, F.lit(90.0)).alias("c_lat"),
            F.least(F.lit(-180.0) + (F.col("id") % n_lon + 0.5) * cell_deg, F.lit(180.0)).alias("c_lon"),
        )

    def _tasks(self) -> int:
        """Tasks that share the cities; a gazetteer is often one small file and would be one task."""
        return int(self.cities.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    @staticmethod
    def _prune(pairs: DataFrame, keep_within: float) -> DataFrame:
        """Pairs (cell, city, d) whose d is within ``keep_within`` km of the cell's smallest d.

        The per-cell minima have one row per grid cell, so they are broadcast.
        """
        nearest = pairs.groupBy("cell").agg(F.min("d").alias("min_d"))
        return pairs.join(F.broadcast(nearest), "cell").where(F.col("d") <= F.col("min_d") + F.lit(keep_within))

    def candidates(self) -> DataFrame:
        """One row per cell: ``cell`` and ``cands`` (array of city structs, nearest-centre first).

        Built coarse to fine: first the candidates of 10-degree cells from all
        cities, then each fine cell's candidates from its coarse cell's only.
        A fine cell lies inside its coarse cell, so every city that can be
        nearest to one of its points is a coarse candidate: the result equals
        the single-level index, while large gazetteers cost coarse cells x
        cities plus fine cells x coarse candidates instead of fine cells x cities.
        """
        if self._candidates is not None:
            return self._candidates
        h = self.cell_deg
        # Keep a city when d(centre, c) <= min_d + 2r - slack (never below min_d itself).
        keep_within = max(0.0, 2 * h * KM_PER_DEGREE - self.slack_km) + 1e-6
        coarse_deg = COARSE_CELL_DEG
        two_level = coarse_deg > h and abs(coarse_deg / h - round(coarse_deg / h)) < 1e-9
        if two_level:
            coarse_pairs = self.cities.repartition(self._tasks()).crossJoin(F.broadcast(self._cells(coarse_deg))).withColumn(
                "d", haversine_km("c_lat", "c_lon", "city_lat", "city_lon")
            )
            coarse = self._prune(coarse_pairs, 2 * coarse_deg * KM_PER_DEGREE + 1e-6).select(
                F.col("cell").alias("coarse"), "city_ord", "city_lat", "city_lon", "city", "country"
            )
            fine = self._cells(h).withColumn("coarse", cell_of("c_lat", "c_lon", coarse_deg))
            pairs = fine.join(coarse, "coarse")
        else:
            pairs = self.cities.repartition(self._tasks()).crossJoin(F.broadcast(self._cells(h)))
        pairs = pairs.withColumn("d", haversine_km("c_lat", "c_lon", "city_lat", "city_lon"))
        kept = self._prune(pairs, keep_within)
        city_struct = F.struct("city_ord", "city_lat", "city_lon", "city", "country")
        grid = kept.groupBy("cell").agg(
            F.array_sort(F.collect_list(F.struct("d", "city_ord", city_struct.alias("c")))).alias("all")
        ).select("cell", F.transform("all", lambda x: x["c"]).alias("cands"))
        outside = self.cities.agg(F.min(city_struct).alias("first")).where("first is not null").select(
            F.lit(OUTSIDE_CELL).cast("long").alias("cell"), F.array("first").alias("cands")
        )
        self._candidates = grid.unionByName(outside)
        return self._candidates

    def persist(self) -> "CityIndex":
        """Materialise the index once, for reuse by several queries."""
        self._candidates = self.candidates().persist()
        self._broadcastable = self._measure()
        return self

    def _measure(self) -> bool:
        entries = self.candidates().agg(F.sum(F.size("cands"))).first()[0] or 0
        return max(entries, self.cities.count()) <= MAX_BROADCAST_ENTRIES

    def broadcastable(self) -> bool:
        if self._broadcastable is None:
            self._broadcastable = self._measure()
        return self._broadcastable

    def assign(
        self,
        df: DataFrame,
        lat: str = "lat",
        lon: str = "lon",
        prefix: str = "",
    ) -> DataFrame:
        """``df`` plus city_ord, city, country, dist_km of the nearest city (NULL without coordinates).

        The added column names get ``prefix`` in front.
        """
        cand = self.candidates().withColumnRenamed("cell", "_cell")
        if self.broadcastable():
            cand = F.broadcast(cand)
        lat_c, lon_c = F.col(lat), F.col(lon)
        has_point = lat_c.isNotNull() & lon_c.isNotNull()
        keyed = df.withColumn("_cell", F.when(has_point, cell_of(lat_c, lon_c, self.cell_deg)))
        joined = keyed.join(cand, "_cell", "left")
        best = _with_nearest(joined, lat_c, lon_c)
        names = self.cities.select(
            F.col("city_ord").alias("_best_o"),
            F.col("city").alias(prefix + "city"),
            F.col("country").alias(prefix + "country"),
        )
        if self.broadcastable():
            names = F.broadcast(names)
        return best.join(names, "_best_o", "left").select(
            *[c for c in df.columns],
            F.col("_best_o").alias(prefix + "city_ord"),
            prefix + "city",
            prefix + "country",
            F.col("_best_d").alias(prefix + "dist_km"),
        )


def _with_nearest(joined: DataFrame, lat: Column, lon: Column) -> DataFrame:
    """Adds ``_best_d`` (smallest distance) and ``_best_o`` (smallest city_ord at it).

    The best candidate is one expression that holds the distance once. A later
    filter on the city is pushed below this step as a copy of that expression,
    which therefore has to stay small.
    """
    chords = F.transform(
        "cands",
        lambda c: F.struct(half_chord_squared(lat, lon, c["city_lat"], c["city_lon"]).alias("a"), c["city_ord"].alias("o")),
    )
    best = F.array_min(F.transform(chords, lambda c: F.struct(arc_km(c["a"]).alias("d"), c["o"].alias("o"))))
    return joined.withColumn("_best", F.when(lat.isNotNull() & lon.isNotNull(), best)).select(
        *[c for c in joined.columns if c not in ("cands", "_cell")],
        F.col("_best.d").alias("_best_d"),
        F.col("_best.o").alias("_best_o"),
    )


def nearest_city(
    points: DataFrame,
    cities: DataFrame,
    lat: str = "lat",
    lon: str = "lon",
    cell_deg: float = DEFAULT_CELL_DEG,
    index: CityIndex | None = None,
) -> DataFrame:
    """Every row of ``points`` with the exact nearest city (see module doc)."""
    index = index or CityIndex(cities, cell_deg=cell_deg)
    return index.assign(points, lat=lat, lon=lon)
