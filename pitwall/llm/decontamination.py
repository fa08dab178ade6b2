"""Finding benchmark passages in documents with an FM-index.

Documents are indexed shard by shard, a shard being a slice of a task's rows.
A word that no benchmark text has can't be part of a match, so only runs of
benchmark words long enough for a match enter the index.  It consists of the
Burrows-Wheeler transform of the words in a wavelet matrix and of sampled
suffix positions.  All test phrases are searched backwards at once; their
places are located, and the words they cover are merged into spans.

A phrase is a window of successive words of a benchmark text, or a whole text
that is shorter.  Null and empty texts, and texts without words, are neither
phrases nor contaminated.  Benchmark rows without an id count as phrases but
aren't listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.frames import map_batches, read_table, text_function

WINDOW = 13
#: A document is contaminated if phrases cover a twentieth of its words.
ONE_IN = 20
#: Benchmark texts are searched in blocks of so many bytes; each block is one pass over the documents.
BLOCK_BYTES = 32 * 1024 * 1024
SAMPLED = 8  # every eighth suffix position is kept

#: Bytes that aren't part of words (ASCII other than digits and lower-case letters) become blanks.
NOT_WORDS = bytes(32 if b < 0x30 or 0x3A <= b < 0x61 or 0x7B <= b < 0x80 else b for b in range(256))


def words(text: str | None) -> list[bytes]:
    """The words of a text, with A-Z in lower case."""
    return (text or "").encode().lower().translate(NOT_WORDS).split()


class WaveletMatrix:
    """Ranks of any symbol in a sequence."""

    def __init__(self, sequence: np.ndarray, top: int):
        self.bits = max(1, int(top).bit_length())
        self.levels = []
        for bit in range(self.bits - 1, -1, -1):
            ones = (sequence >> bit & 1).astype(bool)
            self.levels.append((np.concatenate([[0], np.cumsum(ones)]), len(ones) - int(ones.sum())))
            sequence = np.concatenate([sequence[~ones], sequence[ones]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each end."""
        begin = np.zeros_like(end)
        for level, (ones, zeros) in enumerate(self.levels):
            up = (symbol >> (self.bits - 1 - level) & 1).astype(bool)
            begin = np.where(up, zeros + ones[begin], begin - ones[begin])
            end = np.where(up, zeros + ones[end], end - ones[end])
        return end - begin


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in lexical order, by doubling the compared length."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    width = 1
    while True:
        after = np.full(len(rank), -1)
        after[:-width or None] = rank[width:]
        key = rank * (len(rank) + 1) + after + 1
        order = np.argsort(key, kind="stable")
        steps = np.concatenate([[0], np.diff(key[order]) > 0]).cumsum()
        if steps[-1] == len(rank) - 1:
            return order
        rank = np.empty_like(steps)
        rank[order] = steps
        width *= 2


class FMIndex:
    """Counts and places of phrases in a sequence of symbols from 1 on; 0 separates."""

    def __init__(self, text: np.ndarray, top: int):
        text, top = np.append(text + 1, 0), top + 1  # a symbol of its own ends the text
        order = suffix_order(text)
        self.last = text[order - 1]
        self.ranks = WaveletMatrix(self.last, top)
        self.first = np.concatenate([[0], np.bincount(text, minlength=top + 1).cumsum()])
        self.sampled = order % SAMPLED == 0
        self.position = order[self.sampled]
        self.row = np.cumsum(self.sampled) - 1

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that begin with each phrase, all phrases being equally long."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for symbol in phrases.T[::-1] + 1:
            low = self.first[symbol] + self.ranks.rank(symbol, low)
            high = self.first[symbol] + self.ranks.rank(symbol, high)
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: back from each to the next sampled one."""
        out, steps = np.zeros(len(rows), np.int64), 0
        waiting = np.arange(len(rows))
        while len(waiting):
            there = self.sampled[rows]
            out[waiting[there]] = self.position[self.row[rows[there]]] + steps
            waiting, rows = waiting[~there], rows[~there]
            symbol = self.last[rows]
            rows = self.first[symbol] + self.ranks.rank(symbol, rows)
            steps += 1
        return out


@dataclass
class Phrases:
    """Distinct phrases of a block of benchmark texts, by length, and the ids of the texts that have each."""

    number: dict[bytes, int]
    by_length: list[tuple[int, np.ndarray, list[tuple[int, ...]]]]

    @classmethod
    def of(cls, items: list[tuple[int | None, str | None]], window: int = WINDOW) -> Phrases:
        number: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[int]] = {}
        for item, text in items:
            coded = [number.setdefault(w, len(number) + 1) for w in words(text)]
            for at in range(max(1, len(coded) - window + 1) if coded else 0):
                owners.setdefault(tuple(coded[at:at + window]), set()).update([] if item is None else [item])
        lengths = sorted({len(p) for p in owners})
        groups = [[p for p in owners if len(p) == n] for n in lengths]
        return cls(number, [(n, np.array(g), [tuple(owners[p]) for p in g]) for n, g in zip(lengths, groups, strict=True)])

    def find(self, texts: list[list[bytes]]) -> tuple[list[list[tuple[int, int]]], list[set[int]]]:
        """Merged spans of covered words, and ids of the benchmark texts met, for each document of a shard."""
        spans, met = [[] for _ in texts], [set() for _ in texts]
        if not self.by_length:
            return spans, met
        sizes = np.array([len(t) for t in texts])
        begin = np.cumsum(sizes + 1) - sizes  # a 0 stands before each document
        coded = np.zeros(int((sizes + 1).sum()) + 1, np.int64)
        known = self.number.get
        for at, text in zip(begin, texts, strict=True):
            coded[at:at + len(text)] = [known(w, 0) for w in text]
        edges = np.flatnonzero(np.diff((coded > 0).astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
        edges = edges[edges[:, 1] - edges[:, 0] >= self.by_length[0][0]]
        if not len(edges):
            return spans, met
        lengths = edges[:, 1] - edges[:, 0] + 1  # each run with the 0 behind it
        offset = np.cumsum(lengths) - lengths
        source = np.arange(lengths.sum()) + np.repeat(edges[:, 0] - offset, lengths)
        index = FMIndex(coded[source], len(self.number))
        change = np.zeros(len(coded) + 1, np.int64)
        for length, phrases, owners in self.by_length:
            low, high = index.search(phrases)
            counts = np.maximum(high - low, 0)
            rows = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
            at = source[index.locate(rows)]
            np.add.at(change, at, 1)
            np.add.at(change, at + length, -1)
            pairs = np.unique(np.stack([np.searchsorted(begin, at, "right") - 1, np.repeat(np.arange(len(counts)), counts)], 1),
                              axis=0)
            for doc, phrase in pairs.tolist():
                met[doc].update(owners[phrase])
        covered = np.flatnonzero(np.diff((change.cumsum() > 0).astype(np.int8), prepend=0)).reshape(-1, 2)
        for doc, (start, end) in zip(np.searchsorted(begin, covered[:, 0], "right") - 1, covered, strict=True):
            spans[doc].append((int(start - begin[doc]), int(end - begin[doc])))
        return spans, met


def blocks(benchmark: DataFrame) -> Iterator[list[tuple[int | None, str | None]]]:
    """The benchmark's rows in blocks of bounded size."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        if size and size + len(row.text or "") > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((row.item_id, row.text))
        size += len(row.text or "")
    yield block


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans, those that touch or overlap as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def search(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents with n_words, `spans` of covered words and `items` met; own columns of these names are replaced."""
    keep = [c for c in docs.columns if c not in ("n_words", "spans", "items")]
    docs = docs.select(*keep, F.lit(0).cast("long").alias("n_words"), F.expr("cast(array() as array<array<int>>)").alias("spans"),
                       F.expr("cast(array() as array<bigint>)").alias("items"))
    at = keep.index("text")
    for block in blocks(benchmark):
        phrases = docs.sparkSession.sparkContext.broadcast(Phrases.of(block, window))

        def rows(batch: pa.RecordBatch, phrases=phrases) -> list:
            texts = [words(t) for t in batch.column(at).to_pylist()]
            spans, met = phrases.value.find(texts)
            before, items = (batch.column(i).to_pylist() for i in (-2, -1))
            return [*batch.columns[:-3], [len(t) for t in texts],
                    [merged([*map(tuple, a), *b]) for a, b in zip(before, spans, strict=True)],
                    [sorted({*a, *b}) for a, b in zip(items, met, strict=True)]]

        docs = map_batches(docs, rows, ", ".join(f"`{c}` {kind}" for c, kind in docs.dtypes))
    return docs


def is_contaminated(n_hit: str = "n_hit", n_words: str = "n_words"):
    return (F.col(n_hit) > 0) & (F.col(n_hit) * ONE_IN >= F.col(n_words))


def with_hits(found: DataFrame) -> DataFrame:
    """What `search` returns, with n_hit, the number of covered words."""
    return found.withColumn("n_hit", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0]))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How far benchmark texts cover every document."""
    found = with_hits(search(read_table(spark, folder, "documents").select("doc_id", "text"),
                             read_table(spark, folder, "benchmark")))
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids.cast("binary"), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that aren't contaminated, with all their columns."""
    known = [docs.sparkSession.sparkContext.broadcast(Phrases.of(block, window)) for block in blocks(benchmark)]

    def clean(texts: list[str | None]) -> list[bool]:
        texts = [words(t) for t in texts]
        spans = [[] for _ in texts]
        for phrases in known:
            spans = [merged([*a, *b]) for a, b in zip(spans, phrases.value.find(texts)[0], strict=True)]
        hits = [sum(end - start for start, end in found) for found in spans]
        return [not hit or hit * ONE_IN < len(text) for hit, text in zip(hits, texts, strict=True)]

    return docs.filter(text_function(clean, "boolean")("text"))
