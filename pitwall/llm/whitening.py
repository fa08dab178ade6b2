"""Whitening of embeddings: uncorrelated components of variance 1, in falling order of the variance they explain.

Entries are put on a grid of 1/64 first.  On it sums and products are whole
numbers, so the covariance doesn't depend on how rows are spread over tasks.
Spark adds it up; what reaches the driver is one number per pair of dimensions.

The eigenvalues wanted are isolated by slicing the spectrum: the signs in the
LDL' factors of the covariance minus a shift count the eigenvalues above that
shift.  (The covariance is made tridiagonal before, so that factors without
pivoting are safe.)  Rayleigh quotient iteration then converges within each
slice, and counts on both sides of every eigenvalue certify its number.

Vectors that are null or empty, or hold null, NaN or infinite entries, are left
out; repeated ones count as often as they occur.  Components without variance
are left out too, so a table of equal vectors, or none, gives no rows.  Vectors
of different lengths are an error.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.frames import map_batches, read_table

#: Steps of the grid per unit.
STEPS = 64
BLOCK = 4096  # vectors handled at a time
EPSILON = np.finfo(float).eps


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the vectors that have entries, all of them finite."""
    return vectors.select("vec_id", "embedding").filter(F.size("embedding") > 0).filter(F.forall(
        "embedding", lambda v: v.isNotNull() & (F.abs(v) < float("inf"))))  # NaN is larger than infinity


def on_grid(column: pa.ListArray) -> np.ndarray:
    """A block of vectors as whole numbers of grid steps."""
    sizes = np.diff(column.offsets.to_numpy())
    if len(set(sizes.tolist())) > 1:
        raise ValueError("the vectors have different lengths")
    return np.floor(STEPS * column.flatten().to_numpy().astype(float)).reshape(len(column), -1)


def total(vectors: DataFrame, of_block: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of an array that `of_block` gives for each block of vectors; every task adds up its own first."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = None
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = of_block(on_grid(batch.column(0).slice(at, BLOCK))).ravel()
                if cells is not None and len(cells) != len(part):
                    raise ValueError("the vectors have different lengths")
                cells = part if cells is None else cells + part
        if cells is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], names=["cell", "value"])

    cells = vectors.select("embedding").mapInArrow(add, "cell bigint, value double").groupBy("cell").agg(
        F.sum("value").alias("value"))
    return np.array([r.value for r in sorted(cells.collect())])  # one row for each dimension, or pair of them


def with_count(y: np.ndarray) -> np.ndarray:
    return np.append(len(y), y.sum(0))


def products(y: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return (y - centre).T @ (y - centre)


def tridiagonal(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and subdiagonal of a tridiagonal matrix with the eigenvalues of `v`, by reflections."""
    v = v.copy()
    for i in range(len(v) - 2):
        x = v[i + 1:, i].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        if size := np.linalg.norm(x):
            x /= size
            v[i + 1:, i:] -= 2 * np.outer(x, x @ v[i + 1:, i:])
            v[i:, i + 1:] -= 2 * np.outer(v[i:, i + 1:] @ x, x)
    return v.diagonal().copy(), v.diagonal(-1).copy()


def count_above(diagonal: np.ndarray, below: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie above each shift: the positive entries of D in T - shift = LDL'."""
    least = EPSILON * (np.abs(diagonal).max() + np.abs(below).max(initial=0)) + np.finfo(float).tiny
    counts, pivot = np.zeros(len(shifts), int), np.ones(len(shifts))
    for entry, square in zip(diagonal, np.append(0, below ** 2), strict=True):
        pivot = entry - shifts - square / pivot
        pivot = np.where(np.abs(pivot) < least * EPSILON, -least * EPSILON, pivot)
        counts += pivot > 0
    return counts


def leading(v: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns; none without variance."""
    above = partial(count_above, *tridiagonal(v))
    reach = float(np.abs(v).sum(1).max())
    noise = 4 * len(v) * EPSILON * reach
    count = min(most, int(above(np.array([noise]))[0])) if reach else 0
    values, vectors = np.zeros(count), np.zeros((len(v), count))
    for i in range(count):
        values[i], vectors[:, i] = numbered(v, i + 1, above, vectors[:, :i], noise, reach)
    return values, vectors


def numbered(v: np.ndarray, number: int, above: Callable, found: np.ndarray, noise: float, reach: float) -> tuple[float, np.ndarray]:
    """The eigenvalue of the given number, counted from the largest, and its vector.

    Rayleigh quotients that leave the slice, or converge to another eigenvalue
    by the counts on both sides, start again from the middle of a smaller slice.
    Directions found before are taken out, which parts equal eigenvalues.
    """
    low, high, alone = noise, reach + noise, False
    x = np.random.default_rng(0).standard_normal(len(v))
    for _ in range(100):
        while not alone or not low - noise <= shift <= high + noise:  # halve until the slice has this eigenvalue alone
            shift = (low + high) / 2
            low, high = (shift, high) if above(np.array([shift]))[0] >= number else (low, shift)
            alone = high - low <= noise or (above(np.array([low, high])) == [number, number - 1]).all()
            shift = (low + high) / 2
        close = False
        while low - noise <= shift <= high + noise:
            try:
                x = np.linalg.solve(v - shift * np.eye(len(v)), x)
            except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
                x = np.linalg.solve(v - (shift + noise) * np.eye(len(v)), x)
            for _ in range(2):
                x = x / np.linalg.norm(x)
                x = x - found @ (found.T @ x)
            x /= np.linalg.norm(x)
            shift = float(x @ v @ x)
            if close:  # one more step after convergence takes the vector to full precision
                below, beyond = above(np.array([shift - noise, shift + noise]))
                if beyond < number <= below:
                    return shift, x
                break
            close = bool(np.linalg.norm(v @ x - shift * x) <= noise)
        alone = False
    raise ArithmeticError("an eigenvector wasn't found")


@dataclass(frozen=True)
class Whitening:
    """What `fit` learns: the number of vectors, their sums, and variances and directions of the components."""

    count: int
    sums: tuple[int, ...]
    variance: float
    values: np.ndarray
    directions: np.ndarray

    def centred(self, y: np.ndarray) -> np.ndarray:
        return y - np.array(self.sums) / max(1, self.count)

    def components(self, y: np.ndarray) -> np.ndarray:
        return self.centred(y) @ (self.directions / np.sqrt(self.values))

    def explained(self) -> list[float]:
        """The share of all variance that each component has."""
        return (self.values / (self.variance or 1)).tolist()

    def deviations(self, y: np.ndarray) -> list[int | None]:
        """Squared distances from the mean, times the squared count, exactly; None beyond 64 bits."""
        centre = np.array([round(s / self.count) for s in self.sums], np.int64)
        rest = np.array([s - self.count * int(c) for s, c in zip(self.sums, centre, strict=True)], np.int64)
        y = y.astype(np.int64) - centre
        constant = sum(int(r) ** 2 for r in rest)
        exact = (self.count ** 2 * square - 2 * self.count * cross + constant
                 for square, cross in zip((y * y).sum(1).tolist(), (y @ rest).tolist(), strict=True))
        return [d if d < 2 ** 63 else None for d in exact]


def fit(vectors: DataFrame, components: int = 32) -> Whitening:
    """Learn the whitening of the vectors' first components from all of them."""
    sums = total(usable(vectors), with_count)
    if not len(sums):
        return Whitening(0, (), 0.0, np.zeros(0), np.zeros((0, 0)))
    count, sums = int(sums[0]), sums[1:]
    centre = np.rint(sums / count)
    rest = sums / count - centre
    covariance = total(usable(vectors), partial(products, centre=centre)).reshape(len(sums), -1) / count - np.outer(rest, rest)
    return Whitening(count, tuple(map(int, sums)), float(np.trace(covariance)), *leading(covariance, components))


def apply(vectors: DataFrame, whitening: Whitening) -> DataFrame:
    """vec_id, deviation and the array `whitened` of every usable vector."""
    def rows(batch: pa.RecordBatch) -> list:
        y = on_grid(batch.column(1))
        return [batch.column(0), whitening.deviations(y), list(whitening.components(y))]

    return map_batches(usable(vectors), rows, "vec_id bigint, deviation bigint, whitened array<double>", rows=BLOCK)


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    size = len(whitening.values)
    if not size:
        return 0.0

    def squares(y: np.ndarray) -> np.ndarray:
        z = whitening.components(y)
        return z.T @ z

    return float(np.abs(total(usable(vectors), squares).reshape(size, size) / whitening.count - np.eye(size)).max())


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """The leading components of every embedding, one row each."""
    vectors = read_table(spark, folder, "embeddings")
    whitening = fit(vectors)
    explained = F.lit(whitening.explained()).cast("array<double>")
    return apply(vectors, whitening).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(whitening.count).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("at")).alias("explained"),
        F.lit(identity_error(vectors, whitening)).alias("identity_error"))
