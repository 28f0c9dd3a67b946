"""A table stored along a space-filling curve, so that a map window can skip most of its files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.sinks.versioned import VersionedTable

ROWS_PER_FILE = 2_000_000
#: Degrees of the cells by which rows meet windows, and files meet windows.
ROW_CELL, FILE_CELL = 1, 10


def _spaced_bits(number: Column) -> Column:
    """The 16 low bits of a number with a zero before each one."""
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        number = number.bitwiseOR(F.shiftleft(number, shift)).bitwiseAND(F.lit(mask))
    return number


def place_on_curve(lat: Column, lon: Column) -> Column:
    """A number that is near for most places near each other; NULL without usable coordinates."""
    step = lambda value, least, span: F.least(F.floor((value - least) / span * 65536), F.lit(65535)).cast("long")
    code = _spaced_bits(step(lat, -90, 180)).bitwiseOR(F.shiftleft(_spaced_bits(step(lon, -180, 360)), 1))
    return F.when(lat.between(-90, 90) & lon.between(-180, 180), code)


def write_by_place(rows: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> VersionedTable:
    """Writes all ``rows``, which have lat and lon, with rows near each other in the same files.

    A busy place is spread over as many files as it fills. Another run into the same path
    replaces the rows.
    """
    files = max(1, -(-rows.count() // rows_per_file))
    curve = place_on_curve(F.col("lat"), F.col("lon"))
    placed = rows.repartitionByRange(files, curve, F.xxhash64(*rows.columns)).sortWithinPartitions(curve)
    table = VersionedTable(rows.sparkSession, path)
    table.commit(placed)
    return table


def in_window(lat: Column, lon: Column, south: float, north: float, west: float, east: float) -> Column:
    """Filter for one map window, which reaches the file statistics. ``west`` or ``east`` may lie beyond 180 degrees."""
    across = lon.between(west, east)
    if east >= 180:
        across |= lon <= east - 360
    if west <= -180:
        across |= lon >= west + 360
    return lat.between(south, north) & across


def windows_around(places: DataFrame, key: str, lat: str, lon: str, reach: float) -> DataFrame:
    """(key, south, north, west, east) of the window around each place, in two parts where it crosses 180 degrees."""
    west, east = F.col(lon) - reach, F.col(lon) + reach
    part = lambda a, b: F.struct(a.alias("west"), b.alias("east"))
    parts = F.array(
        part(west, east),
        F.when(east >= 180, part(F.lit(-180.0), east - 360)),
        F.when(west <= -180, part(west + 360, F.lit(180.0))),
    )
    return places.select(key, (F.col(lat) - reach).alias("south"), (F.col(lat) + reach).alias("north"), F.inline(F.array_compact(parts)))


def _with_cells(boxes: DataFrame, size: int) -> DataFrame:
    """``boxes``, once for each cell of ``size`` degrees that they touch, as y and x."""
    steps = lambda a, b: F.explode(F.sequence(F.floor(F.col(a) / size), F.floor(F.col(b) / size)))
    return boxes.withColumn("y", steps("south", "north")).withColumn("x", steps("west", "east"))


def window_counts(table: DataFrame, windows: DataFrame, key: str) -> DataFrame:
    """(key, n_rows, n_users) of windows that hold rows; a row meets only windows that touch its cell."""
    points = table.select("lat", "lon", "user_id", F.floor(F.col("lat") / ROW_CELL).alias("y"), F.floor(F.col("lon") / ROW_CELL).alias("x"))
    inside = F.col("lat").between(F.col("south"), F.col("north")) & F.col("lon").between(F.col("west"), F.col("east"))
    met = points.join(_with_cells(windows, ROW_CELL), ["y", "x"]).where(inside)
    # One row for each user first, so that a busy window doesn't meet in one task.
    users = met.groupBy(key, "user_id").agg(F.count("*").alias("n"))
    return users.groupBy(key).agg(F.sum("n").alias("n_rows"), F.count("user_id").alias("n_users"))


def file_bounds(table: DataFrame) -> DataFrame:
    """(file, south, north, west, east) of every file; NULL bounds if no row has usable coordinates."""
    usable = F.when(~F.isnan("lat") & ~F.isnan("lon") & F.col("lon").isNotNull() & F.col("lat").isNotNull(), F.struct("lat", "lon"))
    least, most = (lambda c: F.min(usable[c])), (lambda c: F.max(usable[c]))
    return table.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        least("lat").alias("south"), most("lat").alias("north"), least("lon").alias("west"), most("lon").alias("east")
    )


def files_met(files: DataFrame, windows: DataFrame, key: str) -> DataFrame:
    """(key, files_read): the files that a read of the window can't skip by their bounds."""
    theirs = _with_cells(files.where("south IS NOT NULL"), FILE_CELL).select("file", "y", "x", F.struct("south", "north", "west", "east").alias("f"))
    overlap = "f.south <= north AND f.north >= south AND f.west <= east AND f.east >= west"
    return theirs.join(_with_cells(windows, FILE_CELL), ["y", "x"]).where(overlap).groupBy(key).agg(F.count_distinct("file").alias("files_read"))
