"""Mixing sources to target weights by repeating and thinning out their documents.

Sizes, in words, are summed per source.  Each source gets a share of the mix by its
weight, but never more than `most` times what it has; what it can't use goes to
the others by their weights.  Target over size is a source's repetition rate:
each of its documents is taken floor(rate) times, and once more with the
fraction as its chance.

The chances are drawn over the documents in order of size, equal sizes being
shuffled by a hash: a document gets its further copy when the running sum of
fractions passes a whole number.  So a source misses its target by no more than
its largest document, and a repeated run takes the same ones.

Null and empty texts have size 0.  A source without words has target 0 and is
taken 0 times.  Rows that occur several times are documents of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.frames import read_table
from pitwall.operators.lineage import cut_lineage
from pitwall.operators.numbering import number_rows

#: Weights of the sources in order of their names; they repeat.
WEIGHTS = (3, 1, 2)


def word_count(text: str = "text") -> Column:
    """Number of words between blanks and ASCII line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """`sources` (weight, source_size) with `target`: `share` of all sizes by weight, at most `most` times the source's size.

    Sources above their limit stop there, and the rest is shared again, until
    none is above.  Only the level, words per unit of weight, goes through the driver.
    """
    limit = F.col("source_size") * F.lit(float(most))
    level, last = 0.0, None
    while level != last:
        last = level
        full = limit <= F.col("weight") * F.lit(level)
        left = sources.agg(F.sum("source_size").alias("all"), F.sum(F.when(full, limit)).alias("given"),
                           F.sum(F.when(~full, F.col("weight"))).alias("weights")).first()
        if left.weights:
            level = max(level, (share * left["all"] - (left.given or 0.0)) / left.weights)
    return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))


def with_copies(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                seed: int = 0) -> DataFrame:
    """Rows of doc_id, source and size, with source_size, target and `copies`, the times that the mix takes each.

    `share` is the size of the mix over that of all documents.  Sources are
    matched with `weights` in order of their names by code point, null last.
    """
    if share > most:
        raise ValueError("no mix can be larger than all sources at their limit")
    order = [F.col("source"), F.col("size"), F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id")]
    placed = cut_lineage(number_rows(sized, order, "place", "bigint"), "documents-placed")

    sources = number_rows(placed.groupBy("source").agg(F.sum("size").alias("source_size")), [F.asc_nulls_last("source")], "number")
    weight = F.get(F.array(*map(F.lit, map(float, weights))), (F.col("number") - 1) % len(weights))
    shared = targets(cut_lineage(sources.select("source", "source_size", weight.alias("weight")), "sources"), share, most)
    rate = F.least(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)), F.lit(float(most)))
    rated = shared.select(F.col("source").alias("of"), "source_size", "target", rate.alias("rate"))

    fraction, whole = F.col("rate") - F.floor("rate"), F.floor("rate")
    start = (F.xxhash64("source", F.lit(seed)) % 1000 + 1000) / 2000
    further = F.floor(F.col("place") * fraction + start) - F.floor((F.col("place") - 1) * fraction + start)
    return placed.join(rated, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "copies", (whole + further).cast("int")).drop("place", "of", "rate")


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as `with_copies`, which takes the options, says."""
    packed = docs.select("doc_id", "source", word_count().alias("size"), F.struct(*docs.columns).alias("given"))
    return with_copies(packed, **options).select(F.explode(F.array_repeat("given", F.col("copies"))).alias("given")).select("given.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document."""
    sized = read_table(spark, folder, "documents").select("doc_id", "source", word_count().alias("size"))
    return with_copies(sized).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
