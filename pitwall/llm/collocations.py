"""Phrases whose words stand together more often than apart.

Only the longest windows are counted: every word with the ones that follow it
in its piece of text, padded at the end.  ROLLUP then sums the windows' ever
shorter beginnings, which gives the counts of all shorter phrases, of single
words and of all words, without a row for each n-gram length.

Most windows are met once.  A phrase can't be frequent if a part of it is rare,
so rare words stay empty and windows end where they would become rare.  Words and
pairs, and then longer runs whose parts are frequent, are counted by hash first;
a bitmap of fixed size for each such count tells tasks which may be frequent.  It never misses a frequent run, and
rare ones that it lets pass only cost work.

A phrase is scored at its weakest cut: how often it occurs, squared, against how
often its two parts do.  Phrases that mostly occur within a longer one are left out.

Everything is counted within a language, null being `und`.  Null and empty texts
have no words; repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.frames import map_batches, read_table
from pitwall.llm.hashing import MIX, inverse_powers, mixed, prefix_sums
from pitwall.operators.lineage import cut_lineage
from pitwall.operators.numbering import number_rows

#: Phrases don't reach across punctuation and line breaks; blanks and tabs part words.
BREAKS, BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
IS_BREAK, IS_BLANK = (np.isin(np.arange(256), list(chars)) for chars in (BREAKS, BLANKS))
#: Bits of a map of frequent runs: 16 MB.
BITS = 2 ** 27
SLICE = 200  # texts handled at a time
SCALE = 1_000_000


def may_be_in(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether a map of frequent runs has the hashes' bits."""
    place = (hashes & np.uint64(BITS - 1)).astype(np.int64)
    return (bits[place >> 6] >> (place & 63)) & 1 > 0


@dataclass(frozen=True)
class Words:
    """All words of some texts, the text of each, its hash within the language, and whether its piece goes on after it."""

    words: pa.StringArray
    text: np.ndarray
    hashes: np.ndarray
    goes_on: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Words:
        """The words of a batch of languages and texts."""
        langs, texts = (column.to_pylist() for column in batch.columns)
        pieces = [(t or "").encode().lower() + b"\n" for t in texts]  # bytes: lower-cases A-Z alone
        data = np.frombuffer(b"".join(pieces), np.uint8)
        breaks = IS_BREAK[data]
        apart = breaks | IS_BLANK[data]
        edges = np.flatnonzero(np.diff(apart.view(np.int8), prepend=1))
        start, end = edges[::2], edges[1::2]
        words = pa.StringArray.from_buffers(len(start), pa.py_buffer(np.append(0, np.cumsum(end - start)).astype(np.int32)),
                                            pa.py_buffer(data[~apart]))
        text = np.searchsorted(np.cumsum([0, *map(len, pieces)]), start, "right") - 1
        sums = prefix_sums(data)
        hashes = (sums[end] - sums[start]) * inverse_powers(len(sums))[start] + (end - start).astype(np.uint64)
        salts = {lang: prefix_sums(np.frombuffer(lang.encode() + b"\n", np.uint8))[-1] for lang in set(langs)}
        piece = np.cumsum(breaks)[start]
        return cls(words, text, mixed(hashes + np.array([salts[lang] for lang in langs], np.uint64)[text]),
                   np.append(piece[1:] == piece[:-1], np.zeros(min(1, len(piece)), bool)))

    def runs(self, known: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For runs of 2, 3, ... words from each word on: whether they may be frequent by the maps known, and their hashes.

        The last runs are one word longer than those of the last map, so only their parts are known.
        """
        open_, hashes = self.goes_on, self.hashes
        for more, bits in enumerate([*known, None], 1):
            if more > 1:
                open_ = open_ & np.append(open_[1:], np.zeros(min(1, len(open_)), bool))
            hashes = mixed(hashes * MIX[0] + np.append(self.hashes[more:], np.zeros(min(more, len(hashes)), np.uint64)))
            if bits is not None:
                open_ = open_ & may_be_in(bits, hashes)
            yield open_, hashes


def with_lang(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")


def frequent_runs(docs: DataFrame, least: int, known: list) -> np.ndarray:
    """A map with a bit for every run, one word longer than the last one known, that occurs `least` times in a language.

    The first map is of pairs, and has the single words too.
    """
    def runs(batch: pa.RecordBatch) -> list:
        found = Words.of(batch)
        *_, (open_, hashes) = found.runs([k.value for k in known])
        return [pa.array(np.concatenate([hashes[open_], found.hashes[:0] if known else found.hashes]).view(np.int64))]

    frequent = map_batches(with_lang(docs), runs, "run bigint", rows=SLICE).groupBy("run").agg(
        F.count(F.lit(1)).alias("f")).filter(F.col("f") >= least)
    at = F.shiftright(F.col("run").bitwiseAND(BITS - 1), 6).alias("at")
    bits = cut_lineage(frequent.groupBy(at).agg(F.expr("bit_or(shiftleft(1L, cast(run & 63 as int)))").alias("bits")),
                       "frequent-runs").toArrow()  # written, so that no count keeps its shuffle files during the next one
    found = np.zeros(BITS // 64, np.int64)  # what arrives is no larger
    found[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    return found


def windows(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """lang and the columns w0, w1, ...: each word and those after it, empty where the piece ends or the window gets rare.

    A rare word leaves a row of empty columns, so that all words are counted.  Windows have two words at least.
    """
    known = []
    for _ in range(1, longest):
        known.append(docs.sparkSession.sparkContext.broadcast(frequent_runs(docs, least, known)))  # BITS / 8 bytes each

    def rows(batch: pa.RecordBatch) -> list:
        found = Words.of(batch)
        first, size = pc.if_else(pa.array(may_be_in(known[0].value, found.hashes)), found.words, ""), len(found.words)
        columns = [batch.column(0).take(pa.array(found.text)), first]
        for more, (open_, _) in zip(range(1, longest), found.runs([k.value for k in known]), strict=False):
            after = found.words.take(pa.array(np.minimum(np.arange(more, size + more), max(0, size - 1))))
            columns.append(pc.if_else(pa.array(open_), after, ""))
        return columns

    return map_batches(with_lang(docs), rows, "lang string, " + ", ".join(f"w{i} string" for i in range(longest)), rows=SLICE)


def phrase_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """lang, words and f of every phrase of up to `longest` words that occurs `least` times; no words: the count of all words."""
    lead = [f"w{i}" for i in range(longest)]
    counted = windows(docs, longest, least).groupBy("lang", *lead).agg(F.count(F.lit(1)).alias("f"))
    summed = counted.rollup("lang", *lead).agg(F.sum("f").alias("f"))
    whole = summed.filter(F.col("lang").isNotNull() & ~F.exists(F.array(*lead), lambda w: w.eqNullSafe(""))
                          & ((F.col("f") >= least) | F.col("w0").isNull()))
    return whole.select("lang", F.array_compact(F.array(*lead)).alias("words"), "f")


def score(a: Column, left: Column, right: Column) -> Column:
    """floor(SCALE * a * a / (left * right)), in decimals, as the products may pass 64 bits."""
    a, left, right = (c.cast("decimal(18,0)") for c in (a, left, right))
    return F.call_function("div", (a * a).cast("decimal(38,0)") * F.lit(SCALE).cast("decimal(7,0)"), left * right)


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, within: int = 50) -> DataFrame:
    """Phrases of two to `longest` words that occur `least` times: lang, words, a, l, r, n and score.

    `a` counts the phrase, `l` and `r` the parts of its weakest cut (the first
    of equally weak ones) and `n` all words of the language.  A phrase goes if a
    longer one that contains it has at least `within` percent of its occurrences.
    """
    counts = cut_lineage(phrase_counts(docs, longest, least), "phrase-counts")
    phrases = counts.filter(F.size("words") >= 2).withColumnRenamed("f", "a")
    parts = counts.filter(F.size("words").between(1, longest - 1))

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.slice("words", F.lit(1), F.col("k")), "right": F.slice("words", F.col("k") + 1, F.size("words"))})
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("words").alias(side), F.col("f").alias(count)), ["lang", side])
    weakest = cuts.withColumn("score", score(F.col("a"), F.col("l"), F.col("r"))).groupBy("lang", "words", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    lengths = F.sequence(F.lit(2), F.size("words") - 1)
    inner = F.flatten(F.transform(lengths, lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda at: F.slice("words", at, size))))
    contained = phrases.filter(F.size("words") > 2).select("lang", F.explode(inner).alias("words"), "a").groupBy(
        "lang", "words").agg(F.max("a").alias("longer"))
    kept = weakest.join(contained, ["lang", "words"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < within * F.col("a")))
    total = counts.filter(F.size("words") == 0).select("lang", F.col("f").alias("n"))
    return kept.join(total, "lang").select("lang", "words", "a", "cut.l", "cut.r", "n", "cut.score")


def top_collocations(spark: SparkSession, folder: str, top: int = 2000) -> DataFrame:
    """The `top` best phrases of every language among all documents.

    All phrases are sorted together, so that many tasks share a language with most of them.
    """
    found = collocations(read_table(spark, folder, "documents")).withColumn("phrase", F.array_join("words", " "))
    placed = number_rows(found, [F.col("lang"), F.desc("score"), F.desc("a"), F.col("phrase")], "place", "bigint")
    first = placed.groupBy("lang").agg(F.min("place").alias("first"))
    return placed.join(first, "lang").withColumn("rank", F.col("place") - F.col("first") + 1).filter(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
