"""Lenient cleaning rules on odd text values."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pitwall.functions.dates import safe_date, safe_time, strict_iso_date
from pitwall.functions.numbers import positive_integer_text, safe_decimal, safe_int
from pitwall.functions.text import capitalize_words, full_name, safe_text
from pitwall.plans.places import name_variants


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,want", [
    ("25.0", Decimal("25")), (" 10,5 ", Decimal("10.5")), ("-3", Decimal("-3")), ("+4.25", Decimal("4.25")),
    (".5", None), ("1e3", None), ("1,234.5", None), ("nan", None), ("NULL", None), ("", None), ("  ", None),
    (None, None), ("5\n", None), ("R", None),
])
def test_safe_decimal(spark, text, want):
    got = one(spark, safe_decimal, text)
    assert (got is None and want is None) or got == want


@pytest.mark.parametrize("text,want", [
    ("1.0", 1), ("2.5", 3), ("-2.5", -3), ("3.0", 3), ("99999999999", None), ("x", None), ("", None),
])
def test_safe_int_rounds_half_away_from_zero(spark, text, want):
    assert one(spark, safe_int, text) == want


@pytest.mark.parametrize("text,want", [
    ("null", None), (" nan ", None), ("\\\\n", None), ("\\N", "\\N"), ("  x  ", "x"), ("", None),
])
def test_safe_text_null_markers(spark, text, want):
    assert one(spark, safe_text, text) == want


@pytest.mark.parametrize("text,want", [
    ("1990-1-5", date(1990, 1, 5)), ("2001-02-30", None), ("31/12/2000", None), ("1990", None), ("", None),
    (" 2000-02-29 ", date(2000, 2, 29)),
])
def test_safe_date(spark, text, want):
    assert one(spark, safe_date, text) == want


def test_strict_iso_date_needs_two_digits(spark):
    assert one(spark, strict_iso_date, "1990-1-5") is None
    assert one(spark, strict_iso_date, "1990-01-05") == date(1990, 1, 5)


@pytest.mark.parametrize("text,want", [
    ("14:00:00Z", "14:00:00"), ("12:00:00z", "12:00:00"), ("15:10:00", "15:10:00"), ("25:00:00", None),
    ("", None), (None, None), ("14:00:00ZZ", None),
])
def test_safe_time(spark, text, want):
    assert one(spark, safe_time, text) == want


@pytest.mark.parametrize("text,want", [
    ("30", 30), ("30.0", 30), ("3e1", 30), ("1e1", 10), ("0", None), ("-1", None), ("BR", None), ("", None),
    ("2.5", None), (" 7 ", 7),
])
def test_positive_integer_text(spark, text, want):
    assert one(spark, positive_integer_text, text) == want


def test_names_and_words(spark):
    df = spark.createDataFrame([(" Ana ", " Silva "), ("", "X"), ("Bo", None)], "g string, f string")
    assert [r.n for r in df.select(full_name("g", "f").alias("n")).collect()] == ["Ana Silva", None, None]
    assert one(spark, capitalize_words, "BRAZILIAN  new-zealander") == "Brazilian  New-zealander"


def test_name_variants(spark):
    got = one(spark, name_variants, "  São Paulo (Guarulhos), SP/BR ")
    assert got == ["São Paulo (Guarulhos), SP/BR", "São Paulo, SP/BR", "São Paulo (Guarulhos)",
                   "São Paulo (Guarulhos), SP"]
    assert one(spark, name_variants, "X/Y") == ["X/Y", "X"]
    assert one(spark, name_variants, None) == []
