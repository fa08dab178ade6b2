"""Small helpers shared by the corpus operations."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` under `folder`."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], Iterable[list] | list], schema: str,
                rows: int = 2000) -> DataFrame:
    """Apply `fn` to Arrow batches of `df`, in slices of at most `rows` rows.

    `fn` returns one list or Arrow array per column of `schema`.  Slicing
    bounds what a Python worker holds at a time, whatever the batch size.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    fields = list(to_arrow_schema(StructType.fromDDL(schema)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                columns = fn(batch.slice(at, rows))
                yield pa.RecordBatch.from_arrays(
                    [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type)
                     for c, f in zip(columns, fields, strict=True)], names=[f.name for f in fields])
            pa.default_memory_pool().release_unused()  # workers live on between stages

    return df.mapInArrow(run, schema)


def text_function(fn: Callable[[list[str | None]], list], kind: str, rows: int = 500) -> Callable[[str], Column]:
    """A function of a text column that gives `fn` at most `rows` texts at a time.

    Only the texts go to Python; the other columns of a row stay where they are.
    """
    def values(texts: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        found = [fn(texts.slice(at, rows).to_pylist()) for at in range(0, len(texts), rows)]
        return pa.array([value for part in found for value in part], of_kind)

    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import DataType

    of_kind = to_arrow_type(DataType.fromDDL(kind))
    return F.arrow_udf(values, kind)
