"""Operators checked against brute force on small frames the tests build."""

from __future__ import annotations

import math
import random
import time

import pytest
from pyspark.sql import functions as F

from pitwall.functions.geo import EARTH_RADIUS_M
from pitwall.operators.distance_join import within_distance
from pitwall.operators.nearest import best_in_group, nearest_in_group
from pitwall.operators.packing import distinct_rows


def hav(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dl = math.radians(lon2) - math.radians(lon1)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(h)))


def random_points(n, seed, extremes=True):
    rnd = random.Random(seed)
    pts = []
    for i in range(n):
        r = rnd.random()
        if extremes and r < 0.1:
            lat, lon = rnd.choice([90.0, -90.0, 89.99, -89.95]), rnd.uniform(-180, 180)
        elif extremes and r < 0.25:
            lat, lon = rnd.uniform(-80, 80), rnd.choice([180.0, -180.0, 179.999, -179.998])
        elif r < 0.6:
            # clustered, so that pairs exist
            lat, lon = 45 + rnd.gauss(0, 0.5), 7 + rnd.gauss(0, 0.5)
        else:
            lat, lon = rnd.uniform(-90, 90), rnd.uniform(-180, 180)
        pts.append((i, lat, lon))
    return pts


@pytest.mark.parametrize("radius", [10_000.0, 100_000.0, 2_000_000.0])
def test_distance_join_equals_brute_force(spark, radius):
    probes = random_points(150, 1)
    points = random_points(600, 2)
    pdf = spark.createDataFrame(probes, "pid long, plat double, plon double")
    qdf = spark.createDataFrame(points, "qid long, qlat double, qlon double")
    got = {(r.pid, r.qid) for r in within_distance(pdf, qdf, radius, probe_lat="plat", probe_lon="plon",
                                                    point_lat="qlat", point_lon="qlon").collect()}
    want, border = set(), set()
    for pid, a, b in probes:
        for qid, c, d in points:
            m = hav(a, b, c, d)
            if abs(m - radius) <= 1e-6 * radius:
                border.add((pid, qid))
            elif m <= radius:
                want.add((pid, qid))
    assert want - got == set()
    assert got - want - border == set()


def test_distance_join_plan_has_no_nested_loop(spark):
    pdf = spark.createDataFrame(random_points(10, 3), "pid long, plat double, plon double")
    qdf = spark.createDataFrame(random_points(10, 4), "qid long, qlat double, qlon double")
    plan = within_distance(pdf, qdf, 1000.0, probe_lat="plat", probe_lon="plon", point_lat="qlat",
                           point_lon="qlon")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize("per_cell", [1, 4, 1000])
def test_nearest_in_group_equals_brute_force(spark, per_cell):
    rnd = random.Random(5)
    pts = [(i, rnd.choice("ABC"), rnd.uniform(-170, 170), rnd.uniform(-80, 80), rnd.choice([None, 5, 10]))
           for i in range(400)]
    pts += [(1000 + i, "A", 10.0, 10.0, 7) for i in range(3)]   # exact ties on distance
    probes = [(i, rnd.choice("ABCD"), rnd.uniform(-175, 175), rnd.uniform(-85, 85)) for i in range(60)]
    probes.append((99, "A", 10.0, 10.0))
    q = (spark.createDataFrame(pts, "id long, g string, x double, y double, pop long")
         .withColumn("pn", F.col("pop").isNull()).withColumn("pneg", -F.col("pop")))
    p = spark.createDataFrame(probes, "pid long, g string, px double, py double")
    got = {r.pid: r.id for r in nearest_in_group(p, q, keys=[("g", "g")], probe_id="pid", probe_x="px",
                                                 probe_y="py", point_id="id", point_x="x", point_y="y",
                                                 point_rank=["pn", "pneg"], per_cell=per_cell).collect()}
    want = {}
    for pid, g, px, py in probes:
        cand = [((x - px) ** 2 + (y - py) ** 2, pop is None, -(pop or 0), i) for i, gg, x, y, pop in pts if gg == g]
        if cand:
            want[pid] = min(cand)[3]
    assert got == want
    best = {r.pid: r.id for r in best_in_group(p, q, keys=[("g", "g")], probe_id="pid", point_id="id",
                                               point_rank=["pn", "pneg"]).collect()}
    for pid, g, _, _ in probes:
        cand = [(pop is None, -(pop or 0), i) for i, gg, _, _, pop in pts if gg == g]
        assert best.get(pid) == (min(cand)[2] if cand else None)


def sequential(rows):
    taken = {k: set() for k in ("a", "b")}
    out = set()
    for order, a, b in sorted(rows):
        if (a is not None and a in taken["a"]) or (b is not None and b in taken["b"]):
            continue
        out.add(order)
        if a is not None:
            taken["a"].add(a)
        if b is not None:
            taken["b"].add(b)
    return out


def test_number_rows_is_dense_and_ordered(spark):
    from pitwall.operators.numbering import number_rows

    rnd = random.Random(9)
    rows = [(i, rnd.choice(["b", "a", None, "c"])) for i in range(500)]
    df = spark.createDataFrame(rows, "k long, name string").repartition(7)
    got = number_rows(df, [F.col("name").asc_nulls_last(), F.col("k")], "n").collect()
    want = sorted(rows, key=lambda r: (r[1] is None, r[1] or "", r[0]))
    assert sorted((r.n, r.k) for r in got) == [(i + 1, k) for i, (k, _) in enumerate(want)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_next_rows_cross_partitions(spark, partitions):
    from pitwall.operators.following import with_next

    rows = [("hot" if n % 3 else f"k{n % 11}", n // 2, n) for n in range(200)] + [(None, None, -1)]
    df = spark.createDataFrame(rows, "key string, at int, id int").repartition(partitions)
    found = with_next(df, [F.col("key"), F.col("at"), F.col("id")]).collect()
    order = sorted(rows, key=lambda r: (r[0] is not None, r))
    assert {r.id: r.next and tuple(r.next) for r in found} == {a[2]: b for a, b in zip(order, [*order[1:], None], strict=True)}
    assert with_next(df.limit(0), [F.col("id")]).count() == 0


def test_written_rounds_leave_no_shuffle_files(spark):
    from pitwall.operators.lineage import DROP_SHUFFLES, cut_lineage

    def shuffle_files() -> set[str]:
        disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {f for f in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}

    before, setting = shuffle_files(), spark.conf.get(DROP_SHUFFLES)
    cut_lineage(spark.range(100_000).groupBy((F.col("id") % 5000).alias("k")).count())
    deadline = time.monotonic() + 10
    while (left := shuffle_files() - before) and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not left
    assert spark.conf.get(DROP_SHUFFLES) == setting


def test_distinct_rows_keep_every_text_apart(spark):
    rows = [(1, None, "a"), (1, "", "a"), (1, 'say "x", \\', "é\r\n\t"), (1, "null", "a"), (1, " ", None), (2, None, "a"), (None, None, None)]
    df = spark.createDataFrame(rows * 2, "id int, first string, second string")
    assert sorted(map(tuple, distinct_rows(df).collect()), key=repr) == sorted(rows, key=repr)
    assert distinct_rows(df, ("second",), lambda packed: packed.repartition(3, "second")).count() == len(rows)
