"""Collocations, mixtures of sources and whitened embeddings against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import collocations, mixture, whitening
from pitwall.operators.lineage import cut_lineage

#: Made up: repeated, nested and punctuated phrases, odd blanks, nulls, empty and long texts.
TEXTS = [("New York is big. new york, New\tYork!", "en"), ("the new york times " * 9, "en"), ("a a a a a a", "en"), (None, "en"),
         ("", "en"), (" \t\n", None), ("new york", None), ("x y\x0bz x y", None), ("É é É é", "fr"), ("word", "fr"),
         (" ".join(f"w{i % 7} v{i % 3}" for i in range(5000)), "de"), ("New York is big. new york, New\tYork!", "en")]


def plain_collocations(rows: list, longest: int, least: int, within: int) -> set:
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words)) for n in range(longest + 1)
                                         if i + n <= len(words))
    out = set()
    for lang, f in counts.items():
        found = {p for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + n] for p in found for n in range(2, len(p)) for i in range(len(p) - n + 1)
                  if 100 * f[p] >= within * f[p[i:i + n]]}
        for p in found - inside:
            score, k = min((10 ** 6 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            out.add((lang, p, f[p], f[p[:k]], f[p[k:]], f[()], score))
    return out


@pytest.mark.parametrize(("longest", "least", "within"), [(3, 2, 50), (4, 3, 80), (2, 1, 50)])
def test_collocations_equal_brute_force(spark, longest, least, within):
    docs = spark.createDataFrame([(*row, 1, "x") for row in TEXTS], "text string, lang string, f int, words string")
    found = collocations.collocations(docs, longest, least, within).collect()
    assert len(found) == len(set(map(repr, found)))
    assert {(r.lang, tuple(r.words), *r[2:]) for r in found} == plain_collocations(TEXTS, longest, least, within)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_counts_of_runs_leave_no_shuffle_files(spark, monkeypatch):
    written = []
    monkeypatch.setattr(collocations, "cut_lineage", lambda df, name: written.append(name) or cut_lineage(df, name))
    docs = spark.createDataFrame(TEXTS, "text string, lang string")
    assert collocations.frequent_runs(docs, 2, []).any()
    assert written == ["frequent-runs"]


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_000_001, 3_000_000_000_017, 3_000_000_000_019
    numbers = spark.range(1).select(F.lit(a).alias("a"), F.lit(left).alias("l"), F.lit(right).alias("r"))
    assert numbers.select(collocations.score(F.col("a"), F.col("l"), F.col("r"))).first()[0] == 10 ** 6 * a * a // (left * right)


def test_mixture_reaches_its_targets(spark):
    random = np.random.default_rng(3)
    sizes = {"a": 400, "b": 3000, "B": 300, "é": 500, None: 200, "empty": 3}
    rows = [(i, None if s == "empty" else "w " * int(random.geometric(0.02)), s, 7)
            for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [(5, "same id", "a", 7), (5, "same id", "a", 7), (None, "no id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, place int").repartition(5)
    sized = docs.select("doc_id", "source", mixture.word_count().alias("size"))
    found = mixture.with_copies(sized).collect()
    assert Counter(map(tuple, found)) == Counter(map(tuple, mixture.with_copies(sized.repartition(2)).collect()))

    total, target, largest, taken = Counter(), {}, Counter(), Counter()
    for r in found:
        total[r.source] += r.size
        taken[r.source] += r.copies * r.size
        target[r.source], largest[r.source] = r.target, max(r.size, largest[r.source])
        assert 0 <= r.copies <= 2
    assert len(found) == len(rows) and all(r.source_size == total[r.source] for r in found)
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in total)
    # By code point: B, a, b, empty, é and null weigh 3, 1, 2, 3, 1, 2.
    weight = dict(zip(["B", "a", "b", "empty", "é", None], [3, 1, 2, 3, 1, 2], strict=True))
    free = {s for s in total if target[s] < 2 * total[s]}
    assert sum(target.values()) == pytest.approx(1.5 * sum(total.values()))
    level = {target[s] / weight[s] for s in free}
    assert max(level) == pytest.approx(min(level)) and all(2 * total[s] <= weight[s] * max(level) * (1 + 1e-9) for s in set(total) - free)

    mixed = mixture.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in found)
    assert mixture.with_copies(sized.limit(0)).count() == mixture.mix(docs.filter("size(split(text, ' ')) < 0")).count() == 0


def covariance(vectors: list) -> np.ndarray:
    x = np.floor(64 * np.array(vectors, float))
    return np.cov(x.T, bias=True)


def test_whitening_equals_a_full_decomposition(spark):
    random = np.random.default_rng(5)
    base = random.normal(size=(300, 9)) @ random.normal(size=(9, 9))
    good = [list(map(float, v)) for v in np.vstack([base, base[:40], np.repeat(base[:1], 60, 0)])]
    odd = [None, [], [None] * 9, [float("nan"), *[0.0] * 8], [float("inf"), *[0.0] * 8]]
    rows = [(i, v, 1) for i, v in enumerate(good + odd)] + [(None, good[0], None)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, whitened int").repartition(4)
    learnt = whitening.fit(vectors, 5)
    used = [*good, good[0]]
    values, directions = np.linalg.eigh(covariance(used))
    np.testing.assert_allclose(learnt.values, values[::-1][:5], rtol=1e-10)
    x = np.floor(64 * np.array(used))
    want = np.abs((x - x.mean(0)) @ directions[:, ::-1][:, :5] / np.sqrt(values[::-1][:5]))
    sums = [int(s) for s in x.sum(0)]
    found = {r.vec_id: r for r in whitening.apply(vectors, learnt).collect()}
    assert len(found) == len(used)
    for i, v in enumerate(x[:-1]):
        np.testing.assert_allclose(np.abs(found[i].whitened), want[i], atol=1e-9)
        assert found[i].deviation == sum((len(used) * int(a) - s) ** 2 for a, s in zip(v, sums, strict=True))
    assert whitening.identity_error(vectors, learnt) < 1e-10


def test_whitening_without_variance(spark):
    schema = "vec_id bigint, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        learnt = whitening.fit(spark.createDataFrame(rows, schema))
        assert len(learnt.values) == 0 and whitening.identity_error(spark.createDataFrame(rows, schema), learnt) == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0]) for i in range(9)], schema)
    learnt = whitening.fit(line)  # all points on one line: one component
    assert len(learnt.values) == 1 and whitening.identity_error(line, learnt) < 1e-10


@pytest.mark.parametrize("values", [[5.0, 5.0, 5.0, 1.0, 1.0], [3.0, 3.0 + 1e-13, 2.0, 0.0, 0.0], [1e-9, 1.0, 1e6, 2.0, 1e3], [4.0]])
def test_eigenvalues_that_are_equal_close_or_far_apart(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading(matrix, 4)
    want = [v for v in sorted(values, reverse=True)[:4] if v > 0]
    np.testing.assert_allclose(found, want, atol=1e-14 * max(values) * 10)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    np.testing.assert_allclose(matrix @ vectors, vectors * found, atol=1e-13 * max(values) * 10)


def test_best_phrases_of_each_language(spark, tmp_path):
    texts = [("en", "a b. c d. c d. x c", 10), ("de", "u v. v w. v", 10), (None, "k l", 10), ("fr", "m n", 9)]  # made up for the test
    rows = [(lang, text) for lang, text, times in texts for _ in range(times)]
    spark.createDataFrame(rows, "lang string, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = collocations.top_collocations(spark, str(tmp_path), top=2)
    assert sorted((r.lang, r.rank, r.phrase) for r in found.collect()) == [
        ("de", 1, "u v"), ("de", 2, "v w"), ("en", 1, "a b"), ("en", 2, "c d"), ("und", 1, "k l")]
    assert dict(found.dtypes)["rank"] == "bigint"
