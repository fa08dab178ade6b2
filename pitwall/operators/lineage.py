"""Cutting lineage of iterative jobs.

Loops that derive each round's input from the previous round would grow
their plans (and the recomputation a lost executor triggers) without bound.
Each round's state is therefore written as a Parquet table under the shared
folder named by `spark.checkpoint.dir` and read back: one job per round,
columnar and compressed, and a lost executor costs a re-read of that table,
not a replay of every earlier round.  (`DataFrame.checkpoint` would do the
same but computes its input twice.)

Once the table is written, nothing reads the shuffle files it came from.  They
are dropped then; Spark would otherwise keep them until the driver program
collects its garbage, so that a long job holds those of all its rounds on disk.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pitwall.session import work_dir

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Queries that start in here drop their shuffle files when they end."""
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(DROP_SHUFFLES, before)


def cut_lineage(df: DataFrame, name: str = "round") -> DataFrame:
    """Write `df` to a new table in the checkpoint folder and return it read back."""
    path = work_dir(df.sparkSession, name)
    with shuffles_dropped(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
