"""Document fingerprints from closed syncmers.

Of all k-mers of a text, those are chosen whose least inner substring lies at
their start or end.  The choice depends on the k-mer alone, not on what stands
around it, so two texts that share a passage share its anchors.  A fingerprint
lists the anchors' hashes with their distances; two are alike as far as their
anchors match at one displacement.

Texts too short for a k-mer, empty and null ones have one anchor for the whole
text.  Equal texts have equal fingerprints.
"""

from __future__ import annotations

import base64
import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitwall.llm.frames import map_batches
from pitwall.llm.hashing import MIX, inverse_powers, mixed, prefix_sums

#: Length of k-mers and of their inner substrings, the same for all texts, so that any two can be compared.
KMER, INNER = 12, 4
ANCHOR = np.dtype([("hash", "<u4"), ("gap", "<u2")])


def least_of(x: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every window of `size` values, by doubling."""
    width = 1
    while width < size:
        step = min(width, size - width)
        x = np.minimum(x[:-step], x[step:])
        width += step
    return x


def anchors(sums: np.ndarray, k: int = KMER, s: int = INNER) -> np.ndarray:
    """Positions and hashes of the closed syncmers among the k-mers."""
    if len(sums) <= k:
        return np.zeros(0, ANCHOR)
    inner = (sums[s:] - sums[:-s]) * inverse_powers(len(sums) - s)
    inner ^= inner >> np.uint64(32)
    inner *= MIX[1]
    inner ^= inner >> np.uint64(32)
    window = k - s + 1
    least = least_of(inner, window)
    at = np.flatnonzero((inner[:len(least)] == least) | (inner[window - 1:] == least))
    return packed(at, (sums[at + k] - sums[at]) * inverse_powers(len(sums))[at])


def packed(at: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Anchors with the distance of each from the one before."""
    out = np.zeros(len(at), ANCHOR)
    out["hash"], out["gap"] = mixed(hashes) >> np.uint64(32), np.minimum(np.diff(at, prepend=0), 65535)
    return out


@lru_cache(maxsize=4)
def fingerprint(text: str | None) -> str:
    """The text's anchors in base64; one for the whole text where it is too short for any."""
    sums = prefix_sums(np.frombuffer((text or "").encode("utf-32-le"), np.uint32))
    found = anchors(sums)
    return base64.b64encode((found if len(found) else packed(np.zeros(1, np.int64), sums[-1:])).tobytes()).decode()


def numbered(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each anchor's hash with how often it came before, in order, and its position."""
    order = np.argsort(anchors["hash"], kind="stable")
    hashes = anchors["hash"][order].astype(np.uint64)
    first = np.searchsorted(hashes, hashes)
    return (hashes << np.uint64(32)) + (np.arange(len(hashes)) - first).astype(np.uint64), \
        np.cumsum(anchors["gap"], dtype=np.int64)[order]


def likeness(a: str, b: str) -> float:
    """The share of anchors that match at the commonest displacement."""
    if a == b:
        return 1.0
    (keys, at), (others, there) = (numbered(np.frombuffer(base64.b64decode(f), ANCHOR)) for f in (a, b))
    _, i, j = np.intersect1d(keys, others, assume_unique=True, return_indices=True)
    shifts = np.unique(at[i] - there[j], return_counts=True)[1]
    return float(shifts.max(initial=0) / max(len(keys), len(others)))


def compare(texts: DataFrame) -> DataFrame:
    """Fingerprints of each row's `text` and `edited` text, and the likeness of the first to that and to `next_text`."""
    def rows(batch: pa.RecordBatch) -> list:
        out = [[], [], [], []]
        for text, edited, following in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
            own, changed = fingerprint(text or ""), fingerprint(edited or "")
            for column, value in zip(out, (own, changed, likeness(own, changed),
                                           likeness(own, fingerprint(following or ""))), strict=True):
                column.append(value)
        texts, edited = batch.column(1).to_pylist(), batch.column(2).to_pylist()
        return [batch.column(0), [len(t or "") for t in texts],
                [hashlib.sha256((t or "").encode()).hexdigest() for t in edited], *out]

    return map_batches(texts.select("doc_id", "text", "edited", "next_text"), rows,
                       "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                       "edited_fingerprint string, near_edited double, near_next double", rows=500)


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """The fingerprint of every document; other columns than doc_id and text are left out."""
    return map_batches(docs.select("doc_id", "text"),
                       lambda batch: [batch.column(0), [fingerprint(t or "") for t in batch.column(1).to_pylist()]],
                       "doc_id bigint, fingerprint string")
