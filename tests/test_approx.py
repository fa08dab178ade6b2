"""Approximate distinct drivers per constructor: within 5%, exact up to 100."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pitwall.plans.reports import approx_constructor_driver_count, constructor_driver_count
from tests.conftest import data_root


def test_within_five_percent_and_exact_when_small(spark):
    folder = os.path.join(data_root(), "sf0.1")
    approx = {r.constructor_ref: r.approx_drivers for r in approx_constructor_driver_count(spark, folder).collect()}
    exact = {r.constructor_ref: r.drivers
             for r in constructor_driver_count(spark, folder).filter(F.col("drivers") > 0).collect()}
    assert set(approx) == set(exact)
    for ref, n in exact.items():
        if n <= 100:
            assert approx[ref] == n
        else:
            assert abs(approx[ref] - n) <= 0.05 * n
