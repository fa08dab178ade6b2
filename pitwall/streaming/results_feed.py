"""Structured Streaming jobs over the results feed.

The feed delivers raw results rows; a row can arrive years after its race and
in any order, and a redelivered row is identical to the first copy.  Both jobs
therefore:

* drop a row that was delivered before.  The digests of all rows so far are
  keyed state of the stream, kept in Spark's state store: a batch looks up its
  own rows there and reads nothing of the fact, and no row is ever too late.
  The state has 16 bytes and a key for each row; sessions made by
  `pitwall.session` keep it in RocksDB, on disk;
* conform each row exactly as the batch load does, against dimension tables
  read whole (stream-static), so the final state equals a full load;
* write one part per micro-batch (`epoch=<batch id>`, overwrite), so a batch
  replayed after a crash replaces its earlier attempt.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.plans import conform
from pitwall.plans.model import Model

POINTS = "decimal(12,2)"


def first_deliveries(stream: DataFrame) -> DataFrame:
    """The rows of a stream that no earlier row, in this batch or before, equals in every column."""
    digest = F.unhex(F.md5(F.to_json(F.struct(*stream.columns))))
    return stream.withColumn("__digest", digest).dropDuplicates(["__digest"]).drop("__digest")


def start_results_ingest(m: Model, stream: DataFrame, fact_path: str, quarantine_path: str, checkpoint: str,
                         available_now: bool = True, points_path: str | None = None) -> StreamingQuery:
    """Append conformed results to the fact table as they arrive; quarantine unresolved rows with the reason.

    With `points_path`, each batch also adds there what its new rows bring to
    every season and constructor.
    """
    races = m.races.select("race_id", "season")
    drivers, constructors = m.written("known_drivers"), m.written("known_constructors")

    def land(batch: DataFrame, epoch: int) -> None:
        marked = conform.with_failed_reference(conform.typed_results(batch), races, drivers, constructors).persist()
        good = marked.filter("failed_reference is null")

        def write(df: DataFrame, path: str) -> None:
            df.write.mode("overwrite").parquet(os.path.join(path, f"epoch={epoch}"))

        write(good.select(*conform.RESULT_COLUMNS), fact_path)
        write(marked.filter("failed_reference is not null").select(*conform.RESULT_COLUMNS, "failed_reference"), quarantine_path)
        if points_path:
            write(good.groupBy("season", "constructor_ref").agg(
                F.sum("points").alias("points"), F.count_if(F.col("position_order") == 1).alias("wins"),
                F.count("*").alias("entries")), points_path)
        marked.unpersist()

    w = first_deliveries(stream).writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The ingested fact table (all epochs)."""
    return spark.read.parquet(fact_path).select(*conform.RESULT_COLUMNS)


def start_season_points(m: Model, stream: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain constructor points per season while results arrive; `read_season_points` returns them at any time."""
    fact, quarantine, points = (os.path.join(folder, name) for name in ("results", "quarantine", "points"))
    return start_results_ingest(m, stream, fact, quarantine, checkpoint, available_now, points)


def read_season_points(m: Model, folder: str) -> DataFrame:
    """Points, wins and entries per season and constructor: the sum of what every batch so far brought."""
    total = (m.spark.read.parquet(os.path.join(folder, "points")).groupBy("season", "constructor_ref")
             .agg(F.sum("points").cast(POINTS).alias("total_points"), F.sum("wins").alias("wins"), F.sum("entries").alias("entries")))
    return (total.join(m.constructor_names, "constructor_ref", "left")
            .select("season", "constructor_ref", "constructor_name", "total_points", "wins", "entries"))
