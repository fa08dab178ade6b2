"""Distinct rows of tables that are mostly short texts.

A shuffled row spends more room on the place and length of a short text than
on the text.  So the texts of a row travel as one, as a JSON list, which keeps
nulls apart from empty texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, apart: tuple[str, ...] = (), deal: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """What `df.distinct()` returns.  `deal` may partition the rows before, by columns that are no text or named in `apart`."""
    texts = [name for name, kind in df.dtypes if kind == "string" and name not in apart]
    packed = df.select(*(c for c in df.columns if c not in texts), F.to_json(F.array(*texts)).alias("__texts"))
    rows = deal(packed).distinct().withColumn("__texts", F.from_json("__texts", "array<string>"))
    return rows.select(*(F.col("__texts")[texts.index(c)].alias(c) if c in texts else c for c in df.columns))
