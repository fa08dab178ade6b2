"""Reports over a written base equal the same reports over the raw tables."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from pitwall.plans import loads, reports, views
from pitwall.plans.base import build_all
from pitwall.plans.model import Model
from pitwall.session import checkpoint_root
from tests.compare import rows_of_spark
from tests.conftest import data_root


@pytest.fixture(scope="module")
def base(spark):
    folder = os.path.join(data_root(), "sf0.01")
    out = tempfile.mkdtemp(prefix="pitwall-base-")
    written = {r.table: r.rows for r in build_all(Model.from_folder(spark, folder), out).collect()}
    return folder, out, written


def test_base_tables_written(base):
    _, _, written = base
    assert written["cities"] == written["cities_conformed"] - written["city_dedup_map"]
    assert written["results"] > 0 and written["metrics_after"] == 1


def test_dropped_results_are_counted_while_the_kept_are_written(spark, base):
    folder, out, _ = base
    dropped = rows_of_spark(spark.read.parquet(os.path.join(out, "results_dropped")))
    assert dropped and dropped == rows_of_spark(loads.results_dropped_references(spark, folder))
    assert not glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/results-marked-*")  # no table between


@pytest.mark.parametrize("job", [reports.latest_driver_points, reports.constructor_points_by_season,
                                 reports.races_by_circuit, reports.driver_points_last_round,
                                 views.results_full, views.circuit_full, views.country_airports_snapshot])
def test_reports_over_base_equal_raw(spark, base, job):
    folder, out, _ = base
    from_raw = rows_of_spark(job.build(Model.from_folder(spark, folder)))
    from_base = rows_of_spark(job.build(Model.from_folder(spark, folder).use_base(out)))
    assert from_base == from_raw


def test_materialized_fact_gives_the_same_reports(spark, base):
    folder, _, _ = base
    plain = rows_of_spark(reports.constructor_dashboard.build(Model.from_folder(spark, folder)))
    m = Model.from_folder(spark, folder).materialize("entries")
    assert rows_of_spark(reports.constructor_dashboard.build(m)) == plain
    assert rows_of_spark(views.results_full.build(m)) == rows_of_spark(views.results_full(spark, folder))


def test_approximate_counts_over_a_base_read_no_results(spark, base):
    folder, out, _ = base
    job = reports.approx_constructor_driver_count
    counts = job.build(Model.from_folder(spark, folder).use_base(out))
    files = counts.inputFiles()
    assert files and all("/driver_sketches/" in f for f in files)
    assert rows_of_spark(counts) == rows_of_spark(job(spark, folder))
