"""The command-line runner lists jobs and runs one."""

from __future__ import annotations

import os

from pitwall.__main__ import jobs, main, parameters
from tests.conftest import data_root


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "results_full" in out and "build_base" in out and len(jobs()) >= 75


def test_run_one_job_to_parquet(spark, tmp_path):
    out = str(tmp_path / "races_total")
    assert main(["races_total", os.path.join(data_root(), "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).first()["races"] > 0


def test_a_report_as_a_nested_document(spark, tmp_path):
    out, folder = str(tmp_path / "document"), os.path.join(data_root(), "sf0.001")
    for _ in range(2):  # the second run replaces the first
        assert main(["races_by_circuit_nested", folder, "--out", out, "--json"]) == 0
    rows = spark.read.json(out).collect()
    assert sum(len(r.races) for r in rows) == rows[0].total_races


def test_numbers_reach_a_job_as_numbers():
    assert parameters(jobs()["airports_near_city"], ["radius_m=5000", "pattern=A%"]) == {"radius_m": 5000.0, "pattern": "A%"}
