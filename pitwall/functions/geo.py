"""Great-circle distance on a sphere, as a Column expression."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.functions.text import col_of

# Sphere radius in metres used for every distance in the model.
EARTH_RADIUS_M = 6378168.0


def sphere_distance_m(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_M) -> Column:
    """2R asin(min(1, sqrt(sin^2(dlat/2) + cos lat1 cos lat2 sin^2(dlon/2)))), degrees in.

    asin of a value above one is NaN in Spark, hence the clamp.
    """
    p1, p2 = F.radians(col_of(lat1)), F.radians(col_of(lat2))
    dlat = p2 - p1
    dlon = F.radians(col_of(lon2)) - F.radians(col_of(lon1))
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2.0 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def angular_radius_deg(metres: float, radius: float = EARTH_RADIUS_M) -> float:
    """Central angle, in degrees, of an arc of the given length."""
    return math.degrees(metres / radius)
