"""Numbers are read from all their digits: rounding happens once, and size is no obstacle."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from pitwall.functions.numbers import positive_integer_text, safe_decimal, safe_int


def values(spark, texts, column):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r.v for r in rows.select("i", column(F.col("t")).alias("v")).orderBy("i").collect()]


def test_rounding_looks_at_the_text(spark):
    assert values(spark, ["2.49999999999", "2.5", "-2.5", "-2.49999999999"], safe_int) == [2, 3, -3, -2]
    assert values(spark, ["0.00499999999999", "0.005"], lambda c: safe_decimal(c, "decimal(10,2)")) == [
        Decimal("0.00"), Decimal("0.01")]


def test_positive_integers_of_any_size(spark):
    texts = ["30", "30.0", "3e1", "0.3E+2", "300e-1", "007", "1e30", "99999999999999999999", "1e999999999999"]
    top = 2 ** 63 - 1
    assert values(spark, texts, positive_integer_text) == [30, 30, 30, 30, 30, 7, top, top, top]
    texts = ["30.00000000000000001", "0", "0e5", "-3", "3e-1", "1e-999999999999", "x", "", None, ".", "1,0"]
    assert values(spark, texts, positive_integer_text) == [None] * len(texts)
