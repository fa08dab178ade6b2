"""Dense 1..n numbering of rows in a global order, without a single-task window.

`row_number()` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted by the order (a unique order,
so equal leading values still spread over partitions), each row gets its
position inside its sorted partition, the per-partition row counts (one row
per partition) are turned into starting offsets, and the number is offset +
position.  Two jobs (the sort, written once as a table, and the offsets);
the offsets table is bounded by the number of partitions, so broadcasting it
is safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.lineage import cut_lineage

_POSITION_BITS = 33


def number_rows(df: DataFrame, order: list[Column], name: str = "rank", kind: str = "int") -> DataFrame:
    """`df` with column `name` = 1..n following `order` (which should be unique); `kind` bigint for tables of over 2^31 rows."""
    sorted_ = df.orderBy(*order).withColumn("__id", F.monotonically_increasing_id())
    t = cut_lineage(sorted_, "numbering")
    t = (t.withColumn("__part", F.shiftright("__id", _POSITION_BITS))
         .withColumn("__pos", F.col("__id").bitwiseAND((1 << _POSITION_BITS) - 1)))
    counts = t.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        F.coalesce(F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__offset"))
    return (t.join(F.broadcast(offsets), "__part", "inner")
            .withColumn(name, (F.col("__offset") + F.col("__pos") + 1).cast(kind))
            .drop("__id", "__part", "__pos", "__offset"))
