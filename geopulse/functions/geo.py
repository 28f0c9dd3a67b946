"""Great-circle geometry as Spark column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Length of one degree of arc on the sphere used everywhere in this library.
KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180.0


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def half_chord_squared(lat1, lon1, lat2, lon2) -> Column:
    """``sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2)`` of two points in degrees."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dlat = p2 - p1
    dlon = F.radians(_c(lon2)) - F.radians(_c(lon1))
    return F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)


def arc_km(a: Column, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance for a value of :func:`half_chord_squared`.

    ``2 R atan2(sqrt(a), sqrt(max(0, 1 - a)))``; the ``max(0, .)`` guard keeps
    antipodal pairs from turning into NaN when rounding pushes ``a`` a hair above 1.
    """
    # greatest() skips NULLs, so guard the NULL case explicitly.
    one_minus = F.when(a.isNotNull(), F.greatest(F.lit(0.0), 1 - a))
    return F.lit(2 * radius_km) * F.atan2(F.sqrt(a), F.sqrt(one_minus))


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in kilometres between two points given in degrees; any NULL gives NULL."""
    return arc_km(half_chord_squared(lat1, lon1, lat2, lon2), radius_km)


def in_range(lat, lon) -> Column:
    """True when a point has finite coordinates within the usual degree ranges."""
    lat, lon = _c(lat), _c(lon)
    return lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
