"""Preparing a text corpus for training, stage by stage.

Each stage reads what the one before wrote.  Toxic documents go, one document
of each group of near copies stays, documents that hold benchmark passages go,
secrets are masked, and what remains is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import byte_bpe, decontamination, ngram_join, secrets, toxicity
from pitwall.llm.frames import read_table
from pitwall.operators.lineage import cut_lineage


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the lexicon, learnt from the labels, doesn't reject."""
    return toxicity.without_toxic(docs, read_table(spark, folder, "labels"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares most of its word 5-grams."""
    return ngram_join.one_of_each(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that benchmark passages don't cover."""
    return decontamination.without_contaminated(docs, read_table(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked."""
    return secrets.masked(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives its text again."""
    path = byte_bpe.default_rank_path()
    return byte_bpe.round_trip(docs, path).select("doc_id", "ids", "restored", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [("toxicity", remove_toxic), ("ngram_jaccard_join", remove_near_copies),
          ("benchmark_decontamination", remove_contaminated), ("secret_scans", mask_secrets), ("byte_bpe", encode)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of all stages over the documents under `folder`."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
