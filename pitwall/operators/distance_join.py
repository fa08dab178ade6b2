"""All pairs of points lying within a great-circle distance: an equi-join on cells.

A distance predicate is a theta join, which Spark can only run as a nested
loop over every pair.  Here both sides are mapped to cells of a latitude /
longitude grid instead and joined on the cell key, then the exact distance
is checked on the few candidates:

* latitude bands are `delta` degrees high, delta being the search radius as
  a central angle, so any partner lies in the probe's band or a neighbour;
* each band is cut into equal longitude cells at least `delta / cos(lat)`
  wide at the band's pole-most edge, so a probe touches about three cells
  per band however far north it is; cells wrap at +-180 degrees, and a band
  touching a pole is a single cell;
* the *probe* side (the one expected to be smaller) is exploded into the
  cells its search cap can reach (the sphere's exact longitude bound
  asin(sin delta / cos lat), padded slightly); the *point* side is assigned to
  one cell per row and never replicated.

The join is a plain shuffle (or, when adaptive execution measures one side
as small, broadcast) hash join on (band, cell): no cross product, no
collection on the driver, work proportional to the pairs that are close.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.geo import EARTH_RADIUS_M, angular_radius_deg, sphere_distance_m
from pitwall.operators.lineage import cut_lineage

# Relative padding of the cell search so float rounding never loses a pair.
_PAD = 1e-9


def _band_cells(band: Column, height: float) -> Column:
    """Number of longitude cells in a band of the given index."""
    lo = F.abs(band * height)
    hi = F.abs((band + 1) * height)
    edge = F.least(F.lit(90.0), F.greatest(lo, hi))
    n = F.floor(F.lit(360.0) * F.cos(F.radians(edge)) / F.lit(height))
    return F.when(edge >= 90.0 - 1e-12, F.lit(1)).otherwise(F.greatest(F.lit(1), n)).cast("int")


def _band(lat: Column, height: float) -> Column:
    return F.floor(F.least(F.greatest(lat, F.lit(-90.0)), F.lit(90.0)) / F.lit(height)).cast("int")


def _cell(lon: Column, ncells: Column) -> Column:
    width = F.lit(360.0) / ncells
    return F.pmod(F.floor((lon + F.lit(180.0)) / width).cast("int"), ncells)


def point_cells(df: DataFrame, lat: str, lon: str, radius_m: float,
                radius: float = EARTH_RADIUS_M) -> DataFrame:
    """Each point with its (band, cell) key; rows without coordinates are dropped."""
    height = angular_radius_deg(radius_m, radius)
    b = _band(F.col(lat), height)
    return (df.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull())
            .withColumn("__band", b)
            .withColumn("__cell", _cell(F.col(lon), _band_cells(F.col("__band"), height))))


def probe_cells(df: DataFrame, lat: str, lon: str, radius_m: float,
                radius: float = EARTH_RADIUS_M) -> DataFrame:
    """Each probe exploded to every (band, cell) its search cap can reach."""
    height = angular_radius_deg(radius_m, radius)
    delta = height * (1 + _PAD) + 1e-12
    la, lo = F.col(lat), F.col(lon)
    first = _band(la - F.lit(delta), height)
    last = _band(la + F.lit(delta), height)
    polar = F.abs(la) + F.lit(delta) >= F.lit(90.0)
    # Largest longitude offset of any point of the cap (exact on the sphere).
    half = F.degrees(F.asin(F.least(F.lit(1.0), F.lit(math.sin(math.radians(delta))) / F.cos(F.radians(la)))))
    half = half * F.lit(1 + _PAD) + F.lit(1e-12)
    with_bands = (df.filter(la.isNotNull() & lo.isNotNull())
                  .withColumn("__band", F.explode(F.sequence(first, last))))
    n = _band_cells(F.col("__band"), height)
    width = F.lit(360.0) / n
    start = F.floor((lo - half + F.lit(180.0)) / width).cast("int")
    stop = F.floor((lo + half + F.lit(180.0)) / width).cast("int")
    every = polar | (stop - start + 1 >= n)
    cells = F.when(every, F.sequence(F.lit(0), n - 1)).otherwise(
        F.transform(F.sequence(start, stop), lambda x: F.pmod(x, n)))
    return with_bands.withColumn("__cell", F.explode(F.array_distinct(cells)))


def within_distance(probes: DataFrame, points: DataFrame, radius_m: float, *,
                    probe_lat: str, probe_lon: str, point_lat: str, point_lon: str,
                    distance_col: str = "distance_m", extra_keys: tuple[tuple[str, str], ...] = (),
                    radius: float = EARTH_RADIUS_M) -> DataFrame:
    """Pairs (probe, point) with sphere distance <= radius_m, with the distance in metres.

    Column names of the two sides must not collide (apart from none); pass
    `extra_keys` as (probe column, point column) pairs for additional
    equality conditions such as a shared country.
    """
    p = probe_cells(probes, probe_lat, probe_lon, radius_m, radius)
    q = point_cells(points, point_lat, point_lon, radius_m, radius)
    q = q.withColumnRenamed("__band", "__qband").withColumnRenamed("__cell", "__qcell")
    cond = (p["__band"] == q["__qband"]) & (p["__cell"] == q["__qcell"])
    for a, b in extra_keys:
        cond = cond & (p[a] == q[b])
    d = sphere_distance_m(p[probe_lat], p[probe_lon], q[point_lat], q[point_lon], radius)
    return (p.join(q, cond, "inner")
            .withColumn(distance_col, d)
            .filter(F.col(distance_col) <= F.lit(float(radius_m)))
            .drop("__band", "__cell", "__qband", "__qcell"))


def nearest_point(probes: DataFrame, points: DataFrame, *, probe_id: str, point_id: str, probe_lat: str,
                  probe_lon: str, point_lat: str, point_lon: str, first_radius_m: float = 100_000.0) -> DataFrame:
    """(probe_id, point_id, distance_m) of the nearest point to each probe, ties by smaller point id.

    Probes look within a radius that grows fourfold until each has found a
    point; the last one spans the globe.  Only rows without coordinates, or
    probes when there is no point at all, are absent.
    """
    todo = cut_lineage(probes.filter(F.col(probe_lat).isNotNull() & F.col(probe_lon).isNotNull())
                       .select(probe_id, probe_lat, probe_lon), "nearest-probes")
    points = cut_lineage(points.select(point_id, point_lat, point_lon), "nearest-points")
    found, reach = [], first_radius_m
    while not todo.isEmpty():
        pairs = within_distance(todo, points, reach, probe_lat=probe_lat, probe_lon=probe_lon, point_lat=point_lat,
                                point_lon=point_lon, distance_col="__m")
        best = pairs.groupBy(probe_id).agg(F.min(F.struct("__m", point_id)).alias("__b"))
        found.append(cut_lineage(best.select(probe_id, F.col(f"__b.{point_id}").alias(point_id),
                                             F.col("__b.__m").alias("distance_m")), "nearest-found"))
        if reach >= math.pi * EARTH_RADIUS_M:
            break
        todo = cut_lineage(todo.join(found[-1], probe_id, "left_anti"), "nearest-probes")
        reach = min(4 * reach, math.pi * EARTH_RADIUS_M * (1 + _PAD))
    if not found:
        return todo.select(probe_id).crossJoin(points.select(point_id, F.lit(0.0).alias("distance_m"))).limit(0)
    return reduce(DataFrame.unionByName, found)
