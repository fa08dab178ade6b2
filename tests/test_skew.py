"""A constructor with a large share of the results doesn't end up in one task."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitwall.operators.lineage import cut_lineage
from pitwall.plans.conform import ref_keys, with_failed_reference


@pytest.fixture
def no_broadcasts(spark):
    """Joins shuffle both sides, and partitions count as skewed from a few kilobytes on."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def hot_fact(spark):
    hot = F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id") % 500)
    return spark.range(0, 200_000, 1, 8).select(F.concat(F.lit("c"), hot).alias("constructor_ref"), "id")


def is_split(joined) -> bool:
    assert len(joined.collect()) == 200_000
    return "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_hot_constructor_join_is_split(spark, no_broadcasts):
    refs = ref_keys(spark.range(500).select(F.concat(F.lit(" C"), "id").alias("ref")), "ref", "constructor_ref")
    assert is_split(hot_fact(spark).join(refs, "constructor_ref", "left_semi"))


def test_lookup_of_failed_references_is_split(spark, no_broadcasts):
    fact = hot_fact(spark).withColumns({"race_id": F.col("id") % 1000, "driver_ref": F.concat(F.lit("d"), F.col("id") % 900),
                                        "status": F.lit("Finished")})
    known = lambda name, letter: cut_lineage(spark.range(900).select(F.concat(F.lit(letter), "id").alias(name)).distinct())
    marked = with_failed_reference(fact, spark.range(1000).select(F.col("id").alias("race_id")),
                                   known("driver_ref", "d"), known("constructor_ref", "c"))
    assert is_split(marked)
