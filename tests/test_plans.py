"""Plan shape: JVM-only expressions, no nested-loop or Cartesian joins in place matching."""

from __future__ import annotations

import os

import pytest

from pitwall.plans import loads, views
from tests.conftest import data_root
PLACES = {"airports_near_city", "unlinked_airports_near_large_cities", "load_circuits_matched",
          "load_airports_matched", "city_dedup_map"}


def test_country_filter_reaches_the_scan(spark):
    df = views.country_cities_with_coordinates(spark, os.path.join(data_root(), "sf0.001"), country_code="AB")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(country_code,AB)" in plan
