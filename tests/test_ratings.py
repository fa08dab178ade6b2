"""Driver ratings against a direct solution of the same equations; all pairs are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from pitwall.plans import ratings

KIND = "driver_a string, driver_b string, a_ahead bigint, b_ahead bigint"


def solved(rows: list) -> dict[str, float]:
    """Newton's method on the whole system."""
    names = sorted({n for r in rows for n in r[:2]})
    a, b = (np.array([names.index(r[i]) for r in rows]) for i in (0, 1))
    wins = np.zeros((len(names), len(names)))
    np.add.at(wins, (a, b), [r[2] for r in rows])
    np.add.at(wins, (b, a), [r[3] for r in rows])
    met, x = wins + wins.T, np.zeros(len(names))
    for _ in range(100):
        p, q = 1 / (1 + np.exp(x[None, :] - x[:, None])), 1 / (1 + np.exp(-x))
        slope = met * p * (1 - p)
        x = x + np.linalg.solve(np.diag(slope.sum(1) + 2 * q * (1 - q)) - slope, wins.sum(1) + 1 - 2 * q - (met * p).sum(1))
    return dict(zip(names, np.exp(x), strict=True))


def made_up() -> list[tuple]:
    """Groups of drivers that never meet drivers of another group."""
    random = np.random.default_rng(2)
    pick = lambda n, most: [tuple(map(int, random.integers(0, most, 2))) for _ in range(n)]
    pair = [("a", "b", 3, 1), ("b", "a", 2, 2), ("c", "d", 0, 9), ("e", "f", 0, 0)]  # a repeated pair, and one without comparison
    star = [("hub", f"star{i}", *w) for i, w in enumerate(pick(12, 30))]
    many = [(f"d{i}", f"d{j}", *w) for (i, j), w in zip(pick(60, 20), pick(60, 20), strict=True) if i != j]
    return pair + star + many


def test_strengths_equal_a_direct_solution(spark):
    rows = made_up()
    found = {r.driver_ref: r for r in ratings.strengths(spark.createDataFrame(rows, KIND), 0.01).collect()}
    want = solved(rows)
    assert found.keys() == want.keys()
    for driver, strength in want.items():
        assert found[driver].strength == pytest.approx(strength, rel=0.0101)
        assert found[driver].won == sum(r[2] * (r[0] == driver) + r[3] * (r[1] == driver) for r in rows)
        assert found[driver].comparisons == sum((r[2] + r[3]) * (driver in r[:2]) for r in rows)


def test_no_pairs(spark):
    assert ratings.strengths(spark.createDataFrame([], KIND)).count() == 0
