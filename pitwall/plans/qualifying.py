"""Qualifying sessions: conformed rows, and each qualifier's way into the race."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.numbers import safe_int
from pitwall.functions.text import norm_key
from pitwall.operators.packing import distinct_rows
from pitwall.plans import conform
from pitwall.plans.query import query

LAP_TIME = r"^(?:([0-9]+):)?([0-5]?[0-9])\.([0-9]{3})\z"


def lap_ms(text: str) -> Column:
    """A lap time such as 1:26.572 or 58,310 in milliseconds; any other text is null."""
    t = F.translate(F.trim(text), ",", ".")
    part = [F.regexp_extract(t, LAP_TIME, i).try_cast("bigint") for i in range(4)]
    return F.when(t.rlike(LAP_TIME), (F.coalesce(part[1], F.lit(0)) * 60 + part[2]) * 1000 + part[3])


@query
def load_qualifying(m) -> DataFrame:
    """Qualifying rows whose race, driver and constructor are known; lap times kept as text."""
    return conform.load_qualifying(distinct_rows(m.raw("qualifying")), m.races, m.driver_refs, m.constructor_refs)


def known_laps(m) -> DataFrame:
    """Distinct qualifying rows of known races, drivers and constructors, with the best lap in milliseconds."""
    return (distinct_rows(m.raw("qualifying"))
            .select("race_id", norm_key("driver_id").alias("driver_ref"), norm_key("constructor_id").alias("constructor_ref"),
                    safe_int("position").alias("qualifying_position"),
                    F.least(lap_ms("q1"), lap_ms("q2"), lap_ms("q3")).alias("best_ms"))
            .join(m.races.select("race_id", "season", "round", "circuit_ref"), "race_id")
            .join(m.driver_refs, "driver_ref", "left_semi").join(m.constructor_refs, "constructor_ref", "left_semi"))


@query
def qualifying_to_finish(m) -> DataFrame:
    """Every known qualifier's best lap, gap to the race's fastest, grid slot, finish and places gained.

    Identical rows count once; qualifiers without a result stay, with nulls.
    """
    keys = ["race_id", "driver_ref", "constructor_ref"]
    rows = known_laps(m)
    fastest = rows.groupBy("race_id").agg(F.min("best_ms").alias("__fastest"))
    # Nulls come last in the choice of an entry, so each value stands behind its null flag.
    first = F.min(F.struct(F.isnull("position_order"), F.col("position_order").alias("finish"), F.isnull("grid"), "grid"))
    entries = m.results.groupBy(*keys).agg(first.alias("__entry"))
    return (rows.join(fastest, "race_id").join(entries, keys, "left")
            .select("race_id", "season", "driver_ref", "constructor_ref", "qualifying_position", "best_ms",
                    (F.col("best_ms") - F.col("__fastest")).alias("gap_ms"), F.col("__entry.grid").alias("grid"),
                    F.col("__entry.finish").alias("finish"),
                    (F.col("__entry.grid") - F.col("__entry.finish")).alias("places_gained")))


@query
def circuit_lap_records(m) -> DataFrame:
    """Every qualifying lap that was faster than all before it at its circuit, with the gain on the record it broke.

    Laps of one season and round count as simultaneous, also from different
    races.  They are reduced to the fastest first, so a circuit's history is a
    row for each of its rounds.
    """
    laps = known_laps(m).filter("best_ms is not null").groupBy("circuit_ref", "race_id", "season", "round", "driver_ref").agg(
        F.min("best_ms").alias("best_ms"))
    in_time = Window.partitionBy("circuit_ref").orderBy("season", "round")
    records = (laps.groupBy("circuit_ref", "season", "round").agg(F.min("best_ms").alias("best_ms"))
               .withColumn("before", F.min("best_ms").over(in_time.rowsBetween(Window.unboundedPreceding, -1)))
               .withColumn("after", F.min("best_ms").over(in_time.rowsBetween(1, Window.unboundedFollowing)))
               .filter("before is null or best_ms < before"))
    return (laps.join(records, ["circuit_ref", "season", "round", "best_ms"])
            .select("circuit_ref", "race_id", "season", "round", "driver_ref", "best_ms",
                    (F.col("before") - F.col("best_ms")).alias("gain_ms"),
                    F.coalesce(F.col("after") >= F.col("best_ms"), F.lit(True)).alias("is_current")))
