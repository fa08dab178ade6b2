"""Nested reports hold the same values as their flat forms, in order, and read the results once."""

from __future__ import annotations

import os

import pytest

from pitwall.plans import reports
from tests.compare import rows_of_spark
from tests.conftest import data_root


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_nested_reports_equal_flat_ones(spark, name):
    folder = os.path.join(data_root(), name)
    last = lambda *values: tuple((v is None, v) if v is not None else (True, 0) for v in values)
    flat = {}
    for r in reports.driver_points_by_year_race(spark, folder).collect():
        races = flat.setdefault((r.driver_ref, r.season, r.season_points), [])
        if r.race_id is not None:
            races.append((r["round"], r.race_name, r.circuit_name, r.race_points))
    nested = reports.driver_points_by_year_nested(spark, folder).collect()
    assert {(r.driver_ref, r.season, r.season_points): sorted(map(tuple, r.races), key=repr) for r in nested} == {
        k: sorted(v, key=repr) for k, v in flat.items()}
    assert all([last(x["round"], x.race_name) for x in r.races] == sorted(last(x["round"], x.race_name) for x in r.races) for r in nested)

    details = [tuple(r[c] for c in ("circuit_name", "race_id", "race_name", "season", "max_laps", "drivers"))
               for r in reports.race_details(spark, folder).collect()]
    nested = reports.races_by_circuit_nested(spark, folder)
    rows = nested.collect()
    assert sorted([(r.circuit_name, *x) for r in rows for x in r.races], key=repr) == sorted(details, key=repr)
    assert {r.total_races for r in rows} == {len(details)}
    assert rows_of_spark(nested.select("circuit_name", "races_count", "min_laps", "avg_laps", "max_laps")) == rows_of_spark(
        reports.races_by_circuit(spark, folder))


@pytest.mark.parametrize("job", [reports.latest_driver_points, reports.driver_points_by_year_race, reports.races_by_circuit_nested,
                                 reports.approx_constructor_driver_count])
def test_reports_read_the_results_once(spark, job):
    plan = job(spark, os.path.join(data_root(), "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in line and "position_order" in line for line in plan.splitlines()) == 1
