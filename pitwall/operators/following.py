"""The row that follows each row in a global order, however many rows share a key.

`lead()` over a window by key puts all rows of one key into one task.  Here
rows are range-partitioned by the whole order, so that a key with a third of
all rows spreads over many partitions.  Each partition finds the next rows of
its own, and its last row gets the first one of the partition behind it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.lineage import cut_lineage

_POSITION_BITS = 33


def with_next(df: DataFrame, order: list[Column], name: str = "next") -> DataFrame:
    """`df` with the struct `name` of the row after each in `order` (which should be unique); null after the last."""
    row = F.struct(*df.columns)
    in_order = cut_lineage(df.orderBy(*order).withColumn("__id", F.monotonically_increasing_id()), "in-order")
    in_order = in_order.withColumn("__part", F.shiftright("__id", _POSITION_BITS))
    first = in_order.groupBy("__part").agg(F.min_by(row, "__id").alias("__first"))
    behind = first.select("__part", F.lead("__first").over(Window.orderBy("__part")).alias("__behind"))  # one row each
    within = F.lead(row).over(Window.partitionBy("__part").orderBy("__id"))
    return (in_order.withColumn(name, within).join(F.broadcast(behind), "__part")
            .withColumn(name, F.coalesce(name, "__behind")).drop("__id", "__part", "__behind"))
