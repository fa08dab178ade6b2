"""Loads, counts and decisions on small tables, each compared with hand-written rows.

All names, refs and codes are made up for the test.
"""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pitwall.functions.numbers import safe_minutes, safe_smallint
from pitwall.plans import loads, qualifying
from pitwall.plans.model import Model
from pitwall.sources.tables import RAW_SCHEMAS, FrameSource


def frame(spark, name, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


@pytest.fixture(scope="module")
def model(spark):
    at = datetime(2020, 5, 1)
    result = lambda race, driver, team, status: (race, driver, team, "1", "1", "1", "5", "9", status, at)
    return Model(spark, FrameSource({
        "countries": frame(spark, "countries", [(1, "GB", "Great Britain", "EU", None, None)]),
        "nationality_map": frame(spark, "nationality_map", [("british", "GB")]),
        "circuits": frame(spark, "circuits", [("ring", "Ring", "", "", None, None, None)]),
        "races": frame(spark, "races", [(1, 2020, 1, "One", "", None, "Ring"), (2, 2020, 2, "Two", "", None, "gone")]),
        "drivers": frame(spark, "drivers", [("ann", "Ann", "A", "british", ""), ("ANN ", "Ann", "A", "british", "")]),
        "constructors": frame(spark, "constructors", [("red", "Red", "british", None)]),
        "results": frame(spark, "results", [
            result(1, "ann", "red", "Finished"), result(1, "ann", "red", " "), result(2, "ann", "red", "Engine"),
            result(1, "eve", "red", "Engine"), result(1, "eve", "red", "Engine"), result(1, "eve", "blue", None),
            result(1, "Ann", "blue", "Engine")]),
        "qualifying": spark.createDataFrame(
            [(1, " ANN", "red", "7.0", "1:26.572", "", " 59.1 "), (1, "eve", "red", "1", None, None, None),
             (2, "ann", "red", "1", None, None, None), (1, "ann", "blue", "1", None, None, None)],
            "race_id bigint, driver_id string, constructor_id string, position string, q1 string, q2 string, q3 string"),
        "languages": spark.createDataFrame(
            [("nan", "chi", "", " Min "), ("aaa", "", "aa", "Ghot"), ("bbb", "", "", "Ghot"), ("ccc", "", "", " ")],
            "iso_639_3 string, iso_639_2 string, iso_639_1 string, language_name string"),
        "feature_codes": spark.createDataFrame(
            [("P.PPL", " town ", ""), ("A.ADM1", "region", "first level"), ("null", "none", ""), ("", "x", "y")],
            "feature_full string, name string, description string")}))


def test_small_integers_and_minutes(spark):
    texts = spark.createDataFrame([("12,5",), ("32768",), ("-3.0",), ("x",), (" ",), (None,)], "t string")
    rows = texts.select(safe_smallint("t"), safe_minutes("t")).collect()
    assert [tuple(r) for r in rows] == [(13, 750), (None, 1_966_080), (-3, -180), (None, None), (None, None), (None, None)]


def test_languages_are_numbered_by_name(model):
    rows = loads.load_languages.build(model).select("iso_639_3", "iso_639_2", "iso_639_1", "name", "language_id").collect()
    assert sorted(map(tuple, rows)) == [("aaa", None, "aa", "Ghot", 1), ("bbb", None, None, "Ghot", 1), ("nan", "chi", None, "Min", 2)]


def test_feature_codes_are_split(model):
    rows = loads.load_feature_codes.build(model).collect()
    assert sorted(map(tuple, rows)) == [("A", "ADM1", "region", "first level"), ("P", "PPL", "town", None), ("null", "", "none", None)]


def test_qualifying_keeps_what_resolves(model):
    assert [tuple(r) for r in qualifying.load_qualifying.build(model).collect()] == [(1, "ann", "red", 7, "1:26.572", None, "59.1")]


def test_dropped_results_are_counted_at_their_first_failure(model):
    rows = {r.reference: r.dropped_rows for r in loads.results_dropped_references.build(model).collect()}
    assert rows == {"race": 1, "driver": 2, "constructor": 1, "status": 1}


def test_a_snapshot_is_read_while_the_next_is_written(spark, tmp_path):
    from pitwall.plans.views import read_snapshot, refresh_snapshot

    path = str(tmp_path / "snapshot")
    refresh_snapshot(spark.range(3), path)
    reader = read_snapshot(spark, path)
    refresh_snapshot(reader.filter("id > 0"), path)  # made from the version that it follows
    assert (reader.count(), read_snapshot(spark, path).count()) == (3, 2)
    with pytest.raises(Exception, match="zero"):
        refresh_snapshot(spark.range(1).select(F.raise_error(F.lit("zero")).cast("int").alias("id")), path)
    assert read_snapshot(spark, path).count() == 2  # a refresh that failed changes nothing
