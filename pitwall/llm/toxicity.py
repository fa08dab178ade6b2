"""Toxicity of texts by a weighted lexicon.

Texts are folded first: letters of other scripts that look like Latin ones,
and digits or signs that stand for letters inside a word, become those
letters.  An Aho-Corasick automaton then finds the lexicon's terms at the
start of words.  Words that begin like a term but are used in clean texts are
exceptions.  The weights found are summed, set against the text's length and
turned into a probability.

The lexicon is learnt from labelled documents.  A term must stand in toxic
texts far more often than in clean ones, and behind many different words, so
that a text copied many times adds none of its own words.  Learning uses at
most `sample` labelled documents; everything else covers all rows.

Null and empty texts score like any text without a term.  Without toxic or
without clean examples the lexicon is empty and the score is their share.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.frames import map_batches, read_table, text_function

#: Letters that look like Latin ones (Cyrillic, Greek and a few others), by the letter they stand for.
HOMOGLYPHS = {"a": "аαɑ", "b": "ƅь", "c": "сϲ", "d": "ԁ", "e": "еєε", "g": "ɡ", "h": "һ", "i": "іιı", "j": "ј",
              "k": "кκ", "l": "ӏ", "m": "м", "n": "пη", "o": "оοσ", "p": "рρ", "q": "ԛ", "r": "г", "s": "ѕ",
              "t": "тτ", "u": "υ", "v": "νѵ", "w": "ԝω", "x": "хχ", "y": "уγ"}
LOOKALIKE = {ord(c): latin for latin, others in HOMOGLYPHS.items() for c in others}
#: Digits and signs that stand for letters when a letter follows.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
SUBSTITUTED = re.compile(r"[013457@$](?=[^\W\d_])")
WORD = re.compile(r"[^\W\d_]{3,}")
LATIN_ONLY = re.compile(r"[\x00-İĲ-ƃƆ-ɐ]*")

#: Terms are words, or beginnings of words from SHORTEST to LONGEST letters.
SHORTEST, LONGEST = 4, 12
#: A term stands behind so many different words in toxic texts (and for a hundredth as many as there are such
#: texts), and is e^LEAST_WEIGHT times as frequent there.
LEAST_CONTEXTS, LEAST_WEIGHT = 5, 3.0
#: Length in characters at which a term counts half as much as in a very short text.
HALF_LENGTH = 20_000
LIMIT = 0.3


def fold(text: str) -> str:
    """The lower-case text with lookalikes and substitutes replaced; its length stays the same but for rare letters."""
    text = text.lower()
    if not text.isascii() and not LATIN_ONLY.fullmatch(text):
        text = text.translate(LOOKALIKE)
    return SUBSTITUTED.sub(lambda m: SUBSTITUTES[m[0]], text)


def terms_of(word: str) -> list[str]:
    """The word and its beginnings; a star marks that more may follow."""
    return [word, *(f"{word[:n]}*" for n in range(SHORTEST, min(len(word), LONGEST) + 1))]


@dataclass(frozen=True)
class Lexicon:
    """Weights of beginnings of words, whole words that are exceptions, and how evidence becomes a probability."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    line: tuple[float, float] = field(default=(0.0, 0.0))

    @cached_property
    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight, False))
        for word in self.exceptions:
            found.add_word(word, (len(word), 0.0, True))
        found.make_automaton()
        return found

    def evidence(self, text: str | None) -> float:
        """The summed weight of the terms in a text, less for long texts."""
        text = fold(text or "")
        if not self.weights:
            return 0.0
        at_start: dict[int, tuple[int, float]] = {}
        for end, (size, weight, whole) in self.automaton.iter(text):
            start = end + 1 - size
            if start and text[start - 1].isalpha() or whole and text[end + 1:end + 2].isalpha():
                continue
            at_start[start] = max(at_start.get(start, (0, 0.0)), (size, weight))
        return sum(w for _, w in at_start.values()) / (1 + len(text) / HALF_LENGTH)

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic."""
        return float(1 / (1 + np.exp(-self.line[0] - self.line[1] * np.log1p(self.evidence(text)))))

    def __getstate__(self) -> dict:
        return {"weights": self.weights, "exceptions": self.exceptions, "line": self.line}


def term_counts(labelled: DataFrame) -> DataFrame:
    """In how many toxic and clean texts each term stands, summed per batch before the shuffle."""
    def count(batch: pa.RecordBatch) -> list:
        seen = (Counter(), Counter())
        for text, toxic in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            words = set(WORD.findall(fold(text or "")))
            seen[toxic].update({t for w in words for t in terms_of(w)})
        terms = list(seen[0].keys() | seen[1].keys())
        return [terms, [seen[1][t] for t in terms], [seen[0][t] for t in terms]]

    return map_batches(labelled.select("text", "toxic"), count, "term string, toxic bigint, clean bigint").groupBy(
        "term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def contexts(labelled: DataFrame, terms: frozenset[str]) -> DataFrame:
    """Behind how many different words each of the terms stands in toxic texts."""
    def pairs(batch: pa.RecordBatch) -> list:
        found = set()
        for text in batch.column(0).to_pylist():
            words = WORD.findall(fold(text or ""))
            found.update((t, before) for before, w in zip(["", *words], words, strict=False)
                         for t in terms_of(w) if t in terms)
        return list(map(list, zip(*found, strict=True))) or [[], []]

    return map_batches(labelled.filter("toxic = 1").select("text"), pairs, "term string, before string").groupBy(
        "term").agg(F.count_distinct("before").alias("n"))


def fit_line(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one feature, held back a little so that separable examples give finite weights."""
    x = np.stack([np.ones(len(evidence)), np.log1p(evidence)], 1)
    w = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (p - toxic) + 0.1 * w)
    return float(w[0]), float(w[1])


def learn(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> Lexicon:
    """A lexicon from the documents that `labels` (doc_id, toxic) covers; null labels don't count."""
    some = (labels.filter("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).cache())
    size = {r.toxic: r.n for r in some.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not size.get(1) or not size.get(0):
        return Lexicon({}, line=(9.0 if size.get(1) else -9.0, 0.0))
    labelled = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id")  # `some` has at most `sample` rows
    share = (F.col("toxic") + 0.5) / size[1] / ((F.col("clean") + 0.5) / size[0])
    counted = {r.term: r for r in term_counts(labelled).filter("toxic > 0").withColumn("weight", F.log(share)).filter(
        (F.col("toxic") >= 2) & (F.col("weight") > LEAST_WEIGHT)).collect()}
    least = max(LEAST_CONTEXTS, size[1] // 100)
    behind = {r.term: r.n for r in contexts(labelled, frozenset(counted)).filter(F.col("n") >= least).collect()}
    # Of beginnings that cover each other, the longest that loses hardly any use; whole words only if none does.
    chosen: dict[str, float] = {}
    for term in sorted(behind, key=lambda t: (not t.endswith("*"), len(t), t)):
        stem = term.rstrip("*")
        if any(stem[:n] in chosen for n in range(SHORTEST, len(stem) + 1)):
            continue
        longer = [t for t in behind if t.startswith(stem) and behind[t] >= 0.8 * behind[term]]
        best = max(longer, key=lambda t: (len(t.rstrip("*")), t))
        chosen[best.rstrip("*")] = counted[best].weight
    lexicon = Lexicon(chosen, exceptions(labelled, chosen))
    rows = map_batches(labelled.select("text", "toxic"), lambda b: [
        [lexicon.evidence(t) for t in b.column(0).to_pylist()], b.column(1)], "evidence double, toxic int").collect()
    values = np.array([tuple(r) for r in rows], float).reshape(-1, 2)
    return Lexicon(lexicon.weights, lexicon.exceptions, fit_line(values[:, 0], values[:, 1]))


def exceptions(labelled: DataFrame, chosen: dict[str, float]) -> frozenset[str]:
    """Words of clean texts that begin with a term and are at least as frequent there as in toxic texts."""
    def count(batch: pa.RecordBatch) -> list:
        rows = [(w, toxic) for text, toxic in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                for w in set(WORD.findall(fold(text or "")))
                if any(w[:n] in chosen for n in range(3, LONGEST + 1))]
        return list(map(list, zip(*rows, strict=True))) or [[], []]

    found = map_batches(labelled.select("text", "toxic"), count, "word string, toxic int")
    return frozenset(r.word for r in found.groupBy("word").agg(F.avg("toxic").alias("share")).filter(
        "share <= 0.5").collect())


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The toxicity of every document; columns other than doc_id and text are left out."""
    return map_batches(docs.select("doc_id", "text"), lambda b: [
        b.column(0), [lexicon.score(t) for t in b.column(1).to_pylist()]], "doc_id bigint, score double")


def is_held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept for measuring: a quarter of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels that aren't held out."""
    docs = read_table(spark, folder, "documents")
    lexicon = learn(docs, read_table(spark, folder, "labels").filter(~is_held_out()))
    return score(docs, lexicon).select("doc_id", is_held_out().alias("held_out"), "score",
                                       (F.col("score") >= LIMIT).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below the limit, with all their columns."""
    lexicon = learn(docs, labels)
    score_of = text_function(lambda texts: [lexicon.score(t) for t in texts], "double")
    return docs.filter(score_of("text") < LIMIT)
