"""Streaming jobs on small hand-made feeds: redeliveries, pre-1970 arrivals, a stop and a restart.

All rows below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from pitwall.plans import reports
from pitwall.plans.loads import load_results
from pitwall.plans.model import Model
from pitwall.sources.tables import RAW_SCHEMAS, FrameSource
from pitwall.streaming.access_log import start_access_log
from pitwall.streaming.results_feed import read_fact, read_season_points, start_results_ingest, start_season_points

T = dt.datetime


def feed_rows():
    # (race_id, driver, constructor, grid, position, position_order, points, laps, status, received_at)
    return [
        [(1, "d1", "c1", "1", "1", "1", "9", "50", "Finished", T(1955, 6, 1, 12)),
         (1, "d2", "c2", "2", "2", "2", "6", "50", "Finished", T(1955, 6, 1, 13)),
         (1, "d2", "c2", "2", "2", "2", "6", "50", "Finished", T(1955, 6, 1, 13))],       # redelivered copy
        [(2, "d1", "c1", "3", "R", "9", "0", "10", "Engine", T(1990, 3, 1, 8)),
         (2, "D2 ", "c2", "1", "1", "1", "10,5", "70", "Finished", T(1990, 3, 1, 9)),
         (9, "d1", "c1", "1", "1", "1", "25", "70", "Finished", T(1990, 3, 2, 9))],        # unknown race
        [(1, "d3", "c1", "5", "5", "5", "2", "49", "Finished", T(2001, 1, 1, 0)),         # years late
         (2, "d1", "c2", "4", "4", "4", "3", "70", " ", T(2001, 1, 2, 0)),                # blank status
         (1, "d1", "c1", "1", "1", "1", "9", "50", "Finished", T(1955, 6, 1, 12)),        # redelivered in a later batch
         (9, "d1", "c1", "1", "1", "1", "25", "70", "Finished", T(1990, 3, 2, 9))],
        [(2, "d3", "c1", "6", "6", "6", "1", "69", "Finished", T(1990, 3, 1, 7))],        # arrives long behind newer rows
    ]


@pytest.fixture(scope="module")
def model(spark):
    races = spark.createDataFrame([(1, 1955, 1, "GP A", "1955-05-30", "14:00:00", "r1"),
                                   (2, 1990, 1, "GP B", "1990-02-25", "", "r1")], RAW_SCHEMAS["races"])
    circuits = spark.createDataFrame([("r1", "Ring", "1", "2", "Town", "Land", "w")], RAW_SCHEMAS["circuits"])
    drivers = spark.createDataFrame([("d1", "A", "One", "x", ""), ("d2", "B", "Two", "x", ""), ("d3", "C", "Three", "x", "")],
                                    RAW_SCHEMAS["drivers"])
    constructors = spark.createDataFrame([("c1", "Team 1", "x", "w"), ("c2", "Team 2", "x", "w")],
                                         RAW_SCHEMAS["constructors"])
    nat = spark.createDataFrame([], RAW_SCHEMAS["nationality_map"])
    countries = spark.createDataFrame([], RAW_SCHEMAS["countries"])
    everything = spark.createDataFrame([r for f in feed_rows() for r in f], RAW_SCHEMAS["results"])
    standings = spark.createDataFrame([], RAW_SCHEMAS["standings"])
    return Model(spark, FrameSource({"races": races, "circuits": circuits, "drivers": drivers,
                                     "constructors": constructors, "nationality_map": nat, "countries": countries,
                                     "results": everything, "standings": standings}))


def deliver(spark, landing, rows, n):
    """Append one file to the landing folder, older files first by modification time."""
    before = set(os.listdir(landing))
    spark.createDataFrame(rows, RAW_SCHEMAS["results"]).coalesce(1).write.mode("append").parquet(landing)
    for f in set(os.listdir(landing)) - before:
        if f.endswith(".parquet"):
            t = 1_000_000_000 + 10_000 * n
            os.utime(os.path.join(landing, f), (t, t))


def run_legs(spark, start):
    landing = tempfile.mkdtemp(prefix="pitwall-feed-")
    for n, rows in enumerate(feed_rows(), start=1):
        deliver(spark, landing, rows, n)
        q = start(spark.readStream.schema(RAW_SCHEMAS["results"]).option("maxFilesPerTrigger", 1).parquet(landing))
        q.awaitTermination()
        assert q.exception() is None


def test_season_points_stream_equals_batch(spark, model):
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    table = os.path.join(out, "board")
    run_legs(spark, lambda s: start_season_points(model, s, table, ckpt))
    got = sorted(map(tuple, read_season_points(model, table).collect()))
    want = sorted(map(tuple, reports.constructor_points_by_season.build(model).collect()))
    assert got == want and len(want) == 4


def test_results_ingest_equals_full_load(spark, model):
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    fact, quarantine = os.path.join(out, "fact"), os.path.join(out, "quarantine")
    run_legs(spark, lambda s: start_results_ingest(model, s, fact, quarantine, ckpt))
    got = sorted(map(tuple, read_fact(spark, fact).collect()), key=repr)
    want = sorted(map(tuple, load_results.build(model).collect()), key=repr)
    assert got == want and len(want) == 6
    reasons = sorted(r.failed_reference for r in spark.read.parquet(quarantine).collect())
    assert reasons == ["race", "status"]


def test_access_log_stream(spark, model):
    from pitwall.plans.accounts import derived_accounts

    folder = os.path.join(tempfile.mkdtemp(prefix="pitwall-events-"), "events")
    events = spark.createDataFrame([("d1_d", " login ", None), ("d2_d", "LOGOUT", T(2026, 1, 1)),
                                    ("d3_d", "logon", None), ("nobody", "LOGIN", None)],
                                   "login string, action string, action_timestamp timestamp_ntz")
    events.write.parquet(folder)
    out = tempfile.mkdtemp()
    log, rejected, ckpt = os.path.join(out, "log"), os.path.join(out, "rejected"), os.path.join(out, "ckpt")
    stream = spark.readStream.schema(events.schema).parquet(folder)
    q = start_access_log(stream, derived_accounts.build(model), log, rejected, ckpt)
    q.awaitTermination()
    assert sorted((r.login, r.action_type) for r in spark.read.parquet(log).collect()) == [
        ("d1_d", "LOGIN"), ("d2_d", "LOGOUT")]
    assert sorted((r.login, r.reason) for r in spark.read.parquet(rejected).collect()) == [
        ("d3_d", "invalid_action"), ("nobody", "unknown_login")]
