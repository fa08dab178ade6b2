"""Vectorised hashes of substrings and token sequences, modulo 2^64."""

from __future__ import annotations

import numpy as np

FACTOR = 0x9E3779B97F4A7C15
MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

#: Longer tables of powers are made for one call only, so that workers don't keep them.
KEPT = 2 ** 20

_known = {FACTOR: np.ones(1, np.uint64), pow(FACTOR, -1, 2 ** 64): np.ones(1, np.uint64)}


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers scattered over the whole range."""
    x = (x ^ (x >> np.uint64(30))) * MIX[0]
    x = (x ^ (x >> np.uint64(27))) * MIX[1]
    return x ^ (x >> np.uint64(31))


def powers(size: int, factor: int = FACTOR) -> np.ndarray:
    """The first powers of an odd factor; those of short texts are kept for the next call."""
    known = _known[factor]
    while len(known) < size:
        known = np.concatenate([known, known * np.uint64(pow(factor, len(known), 2 ** 64))])
    if len(known) <= KEPT:
        _known[factor] = known
    return known[:size]


def inverse_powers(size: int) -> np.ndarray:
    """What undoes `powers`."""
    return powers(size, pow(FACTOR, -1, 2 ** 64))


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Running sums P of a text's codes: (P[end] - P[start]) * inverse_powers[start] is a hash of that substring."""
    x = codes.astype(np.uint64) * MIX[0] + np.uint64(1)
    x ^= x >> np.uint64(29)
    x *= powers(len(x))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(x, dtype=np.uint64)])
