"""Sessions, qualifying and travel plans on small hand-made tables."""

from __future__ import annotations

from datetime import datetime

import pytest

from pitwall.plans import accounts, qualifying, views
from pitwall.plans.model import Model
from pitwall.sources.tables import RAW_SCHEMAS, FrameSource


@pytest.fixture(scope="module")
def model(spark):
    """Made up: one race, two drivers, two circuits and the places around one of them."""
    rows = {
        "countries": [(1, "GB", "Great Britain", "EU", None, None)], "nationality_map": [("british", "GB")],
        "time_zones": [], "races": [(1, 2020, 1, "One", "2020-05-01", None, "ring"), (2, 2020, 2, "Two", "2020-06-01", None, "nowhere")],
        "circuits": [("ring", "Ring", "50.0", "0.0", None, "Great Britain", None), ("nowhere", "Lost", "", "", None, "Great Britain", None)],
        "constructors": [("red", "Red", "british", None)],
        "drivers": [("ann", "Ann", "A", "british", "1990-01-01"), ("bob", "Bob", "B", "british", "1990-01-01")],
        "results": [(1, "ann", "red", "2", "1", "1", "25", "50", "Finished", datetime(2020, 5, 1))],
        "standings": [], "driver_uploads": [],
        "cities": [(7, "Near", "Near", None, 50.1, 0.0, "P", "PPL", "GB", None, 200_000, None, None),
                   (8, "Small", "Small", None, 50.1, 0.1, "P", "PPL", "GB", None, 99_999, None, None)],
        "airports": [(5, "E5", "large_airport", "Far", -50.0, 179.0, None, "EU", "GB", None, None, "yes", *[None] * 7)],
    }
    frames = {name: spark.createDataFrame(data, RAW_SCHEMAS[name]) for name, data in rows.items()}
    at = lambda minute: datetime(2026, 1, 1, 8, minute)
    frames["access_events"] = spark.createDataFrame(
        [(1, " ANN_d ", "login", at(0)), (1, " ANN_d ", "login", at(0)), (2, "ann_d", "LOGOUT", at(5)),
         (3, "ann_d", "LOGOUT", at(6)), (4, "ann_d", "LOGIN", at(7)), (5, "ann_d", "LOGIN", at(8)),
         (6, "ann_d", "logon", at(9)), (7, "eve_d", "LOGIN", at(9))],
        "event_id bigint, login string, action string, occurred_at timestamp_ntz")
    frames["qualifying"] = spark.createDataFrame(
        [(1, "ann", "red", "1", "1:26,572", "58.310", None), (1, " BOB ", "red", "2.0", "0:59.000", "DNF", "1:60.000"),
         (9, "ann", "red", "1", None, None, None)],
        "race_id bigint, driver_id string, constructor_id string, position string, q1 string, q2 string, q3 string")
    return Model(spark, FrameSource(frames))


def test_sessions(model):
    rows = accounts.account_sessions.build(model).orderBy("event_id").collect()
    assert [(r.event_id, r.login, r.seconds) for r in rows] == [(1, "ann_d", 300), (4, "ann_d", None), (5, "ann_d", None)]


def test_rejected_events_are_added_once(model, tmp_path):
    table = str(tmp_path / "rejected")
    for _ in range(2):
        rows = accounts.rejected_access_events.build(model, table).orderBy("event_id").collect()
        assert [(r.event_id, r.login, r.action, r.reason) for r in rows] == [(6, "ann_d", "LOGON", "action"), (7, "eve_d", "LOGIN", "login")]
    assert accounts.account_sessions.build(model, table).count() == 3 and model.spark.read.parquet(table).count() == 2


def test_access_log_gives_reasons(model):
    rows = accounts.access_log.build(model).collect()
    assert sorted(r.reason for r in rows if r.reason) == ["invalid_action", "unknown_login"]
    assert len(rows) == 7


def test_qualifying_to_finish(model):
    rows = qualifying.qualifying_to_finish.build(model).orderBy("driver_ref").collect()
    assert [tuple(r) for r in rows] == [(1, 2020, "ann", "red", 1, 58_310, 0, 2, 1, 1),
                                        (1, 2020, "bob", "red", 2, 59_000, 690, None, None, None)]


def test_travel_plan_reaches_any_airport(model):
    ring, lost = views.circuit_travel_plan.build(model).orderBy("race_id").collect()
    assert (ring.airport_id, [c.geoname_id for c in ring.cities]) == (5, [7])
    assert ring.airport_km > 19_000 and ring.cities[0].distance_km == pytest.approx(11.132, abs=0.01)
    assert (lost.airport_id, lost.cities) == (None, [])
