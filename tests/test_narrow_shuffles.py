"""Reports over the results shuffle only the columns they use, and no more often than they need."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from pitwall.plans import conform, loads, places, ratings, reports, views
from pitwall.plans.model import Model
from pitwall.sources.tables import RAW_SCHEMAS, FrameSource

ROW = (1, "a", "x", "3", "1", "1", "25", "50", "Finished", datetime(2020, 5, 1))
TABLES = {
    "races": [(1, 2020, 1, "First", "2020-05-01", None, "ring")],
    "circuits": [("ring", "Ring", "1", "2", "Town", "Land", "")],
    "drivers": [("a", "Ann", "Abel", "", "1990-01-01"), ("b", "Ben", "Bold", "", "1991-01-01")],
    "constructors": [("x", "X", "", "")],
    "standings": [("driver", 2020, 1, "a", "1", "25", "1")],
    "countries": [(1, "LA", "Land", "EU", "", "")],
    "nationality_map": [("Landish", "LA")],
}


def changed(**values) -> tuple:
    names = [column.split()[0] for column in RAW_SCHEMAS["results"].split(", ")]
    return tuple(values.get(name, value) for name, value in zip(names, ROW, strict=True))


@pytest.fixture
def model(spark):
    def of(*results: tuple) -> Model:
        return Model(spark, FrameSource({name: spark.createDataFrame(rows, RAW_SCHEMAS[name])
                                         for name, rows in {**TABLES, "results": list(results)}.items()}))
    return of


def shuffled_by(df) -> list[list[str]]:
    """The columns that rows are dealt out by, for every shuffle by keys."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.findall(r"(\w+)#\d+", keys) for keys in re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)]


def test_only_identical_rows_count_once(model):
    rows = [ROW, ROW, changed(driver_id=" A"), changed(grid=None, position="3"), changed(grid="3", position=None),
            changed(grid=None, position=None), changed(points="25.0"), changed(received_at=datetime(2021, 1, 1)), changed(status=" ")]
    found = model(*rows).results.collect()
    assert len(found) == 7
    assert sorted(str((r.grid, r.position)) for r in found) == sorted(map(str, [(3, "1")] * 4 + [(None, "3"), (3, None), (None, None)]))
    assert {(r.driver_ref, r.constructor_ref, str(r.points), r.laps, r.status) for r in found} == {("a", "x", "25.00", 50, "Finished")}


def test_unused_columns_leave_before_copies_are_dropped(model):
    plan = model(ROW).results.select("driver_ref", "constructor_ref")._jdf.queryExecution().optimizedPlan().toString()
    steps = [line for line in plan.split("\n") if "Aggregate [" in line]
    assert steps and not any(column in line for line in steps for column in ("laps", "received_at", "status", "grid"))


def test_driver_cells_are_dealt_out_by_season(model):
    cells = reports.driver_performance.build(model(ROW, ROW))
    keys = shuffled_by(cells)
    assert ["driver_ref", "season"] in keys and ["driver_ref", "season", "circuit_ref", "constructor_ref"] not in keys
    assert [(r.driver_ref, r.circuit_name, r.points, r.wins, r.races) for r in cells.collect()] == [("a", "Ring", 25, 1, 1)]


@pytest.mark.parametrize("report", [
    reports.constructor_driver_count, views.constructor_driver_history, views.driver_latest_constructor, reports.race_details,
    ratings.driver_strength])
def test_copies_are_looked_for_only_where_they_count(model, report):
    m = model(ROW, ROW, changed(driver_id="b", position_order="2"))
    assert report.build(m).count() > 0
    assert not {"entries", "results"} & m.__dict__.keys()  # those without copies


@pytest.mark.parametrize(("report", "wins"), [(reports.constructor_dashboard, 1), (reports.constructor_driver_wins, 1)])
def test_copies_are_looked_for_among_winners(model, report, wins):
    found = report.build(model(ROW, ROW, changed(driver_id="b", position_order="2")))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("xxhash64") == 1 and re.search(r"Filter .*position_order", plan[plan.index("xxhash64"):])
    assert max(r.wins for r in found.collect()) == wins


@pytest.mark.parametrize("report", [reports.latest_season_races, reports.latest_constructor_points, reports.latest_driver_points])
def test_copies_are_looked_for_in_the_latest_season(model, report):
    found = report.build(model(ROW, ROW, changed(race_id=2)))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi, (race_id" in plan[plan.index("xxhash64"):]
    assert found.count() == 1


@pytest.mark.parametrize("report", [loads.load_results, reports.constructor_points_by_season, reports.constructor_status_count,
                                    reports.driver_status_count])
def test_rows_are_dealt_out_before_copies_are_grouped(model, report):
    found = report.build(model(ROW, ROW, changed(driver_id="b", position_order="2")))
    by_copy = [keys for keys in shuffled_by(found) if "__copy" in keys]
    assert by_copy == [["__copy"]]  # grouping first would shuffle by all keys of the groups
    assert sum(getattr(r, "entries", 1) for r in found.collect()) == 2


def test_one_shuffle_drops_copies_and_gathers_seasons(model):
    m = model(ROW, ROW, changed(race_id=None), changed(race_id=None), changed(race_id=2), changed(points="18"))
    found = conform.distinct_by_season(m.raw("results"), m.races)
    assert not any("driver_id" in keys for keys in shuffled_by(found))
    assert found.columns == m.raw("results").columns
    assert sorted((str(r.race_id), r.points) for r in found.collect()) == [("1", "18"), ("1", "25"), ("2", "25"), ("None", "25")]


def test_names_of_cities_need_no_shuffle(spark):
    cities = spark.createDataFrame([(1, "LA", "Tówn", "Town"), (2, "LA", "Town", "Town"), (3, "LA", None, "Lake"), (4, None, "Hill", "Hill")],
                                   "geoname_id long, country_code string, name string, ascii_name string")
    found = places.city_name_keys(cities)
    assert shuffled_by(found) == []
    assert sorted((r.geoname_id, r.name_key) for r in found.collect()) == [(1, "Town"), (1, "Tówn"), (2, "Town"), (3, "Lake")]
