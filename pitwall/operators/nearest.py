"""Nearest point of the same group for each probe, without pairing whole groups.

"Nearest city of the circuit's country" compared naively pairs every probe
with every point of its group, which is quadratic in a large country.  This
operator searches rings of growing size instead:

every group has a square grid whose cells hold a few of its points; every
unresolved probe looks at the 3 x 3 cells around it, keeps points of its group
no farther than one cell's size and, if any, takes the best of them.  Any
point farther away is farther than all of those, so the choice is exact;
probes without a hit move on to the next round with larger cells.  Each round
is one equi-join on (group keys, cell) plus a min-aggregate (partial
aggregation, so a hot probe or group never lands whole in one task), and
the unresolved set is written between rounds to keep the plan short.
Distances are planar squared degree differences, as the ranking rule asks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.lineage import cut_lineage

# Largest planar distance between two latitude/longitude points, in degrees.
_MAX_SPAN = 403.0


def nearest_in_group(probes: DataFrame, points: DataFrame, *, keys: list[tuple[str, str]],
                     probe_id: str, probe_x: str, probe_y: str,
                     point_id: str, point_x: str, point_y: str, point_rank: list[str],
                     per_cell: int = 4, growth: float = 4.0) -> DataFrame:
    """(probe_id, point_id, distance2) of the nearest point sharing the group keys.

    Ties on distance are broken by `point_rank` (ascending columns of the
    points frame), then by the point id.  Probes or points with a null
    coordinate take no part; probes whose group has no located point are
    absent from the output.  First cells hold about `per_cell` points.
    """
    gk = [f"__g{i}" for i in range(len(keys))]
    located_probes = (probes.filter(F.col(probe_x).isNotNull() & F.col(probe_y).isNotNull())
                      .select(F.col(probe_id).alias("__pid"), *[F.col(a).alias(g) for g, (a, _) in zip(gk, keys, strict=True)],
                              F.col(probe_x).cast("double").alias("__px"), F.col(probe_y).cast("double").alias("__py")))
    # Points of groups without probes leave first.  Of points at one place only the best can be chosen.
    located = (points.filter(F.col(point_x).isNotNull() & F.col(point_y).isNotNull())
               .withColumns({g: F.col(b) for g, (_, b) in zip(gk, keys, strict=True)})
               .join(located_probes.select(*gk), gk, "left_semi")
               .groupBy(*gk, F.col(point_x).cast("double").alias("__qx"), F.col(point_y).cast("double").alias("__qy"))
               .agg(F.min(F.struct(*[F.col(c) for c in point_rank], F.col(point_id).alias("__qid"))).alias("__rank")))
    # A group with no more points than 3 x 3 cells hold is a single cell.
    extent = F.greatest(F.max("__qx") - F.min("__qx"), F.max("__qy") - F.min("__qy"))
    cell = F.when((F.count("*") > 9 * per_cell) & (extent > 0), extent * F.sqrt(per_cell / F.count("*"))).otherwise(_MAX_SPAN)
    grids = located.groupBy(*gk).agg(cell.alias("__size"))
    points = cut_lineage(located.join(grids, gk), "nearest-points")
    todo = cut_lineage(located_probes.join(grids, gk), "nearest-probes")
    found, scale = [], 1.0
    while not found or not todo.isEmpty():
        size = F.least(F.col("__size") * scale, F.lit(_MAX_SPAN))
        at = lambda x: F.floor(F.col(x) / size).cast("long")
        around = lambda x: F.explode(F.sequence(at(x) - 1, at(x) + 1))
        d2 = F.pow(F.col("__qx") - F.col("__px"), 2) + F.pow(F.col("__qy") - F.col("__py"), 2)
        best = (todo.withColumn("__cx", around("__px")).withColumn("__cy", around("__py"))
                .join(points.withColumn("__cx", at("__qx")).withColumn("__cy", at("__qy")).drop("__size"), [*gk, "__cx", "__cy"])
                .withColumn("__d2", d2).filter(F.col("__d2") <= size * size)
                .groupBy("__pid", *gk).agg(F.min(F.struct("__d2", "__rank")).alias("__best")))
        # One table per round: every unresolved probe with its best hit, if any.
        step = cut_lineage(todo.join(best, ["__pid", *gk], "left"), "nearest-round")
        found.append(step.filter("__best is not null").select("__pid", "__best"))
        todo = step.filter(F.col("__best").isNull() & (F.col("__size") * scale < _MAX_SPAN)).drop("__best")
        scale *= growth
    # A probe may stand in several groups: the best over all of them.
    return (reduce(DataFrame.unionByName, found).groupBy("__pid").agg(F.min("__best").alias("__best"))
            .select(F.col("__pid").alias(probe_id), F.col("__best.__rank.__qid").alias(point_id),
                    F.col("__best.__d2").alias("distance2")))


def best_in_group(probes: DataFrame, points: DataFrame, *, keys: list[tuple[str, str]], probe_id: str,
                  point_id: str, point_rank: list[str]) -> DataFrame:
    """(probe_id, point_id) of the first point of the probe's groups by `point_rank`, then id.

    A probe may appear in several rows (several groups); it gets the best
    point over all of them.  The ranking does not depend on the probe, so it
    is computed once per group with a partial-aggregating min and joined to
    the probes: one row per group crosses the shuffle, not one per pair.
    """
    gk = [f"__g{i}" for i in range(len(keys))]
    grouped = probes.select(F.col(probe_id).alias("__pid"), *[F.col(a).alias(g) for g, (a, _) in zip(gk, keys, strict=True)])
    best = (points.withColumns({g: F.col(b) for g, (_, b) in zip(gk, keys, strict=True)})
            .join(grouped.select(*gk), gk, "left_semi").groupBy(*gk)
            .agg(F.min(F.struct(*[F.col(c) for c in point_rank], F.col(point_id).alias("__qid"))).alias("__b")))
    return (grouped.join(best, gk, "inner")
            .groupBy("__pid").agg(F.min("__b").alias("__b"))
            .select(F.col("__pid").alias(probe_id), F.col("__b.__qid").alias(point_id)))
