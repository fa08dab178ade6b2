"""Driver ratings from finishes against teammates, over all seasons at once.

Teammates drive the same car, so who of them finishes ahead tells about the
drivers alone.  The Bradley-Terry model gives every driver a strength such
that a beats b with chance a / (a + b).  One win and one loss against an
imaginary driver of strength 1 make the solution unique, and tie drivers who
never met, not even through others, to one scale.

The equations of all drivers are solved together, in rounds.  A round is one
pass over the pairs of drivers; the logarithms of the strengths and their last
few steps stay in a table, and only sums over it reach the driver program.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.operators.lineage import cut_lineage
from pitwall.plans.comparisons import TEAM, paired
from pitwall.plans.query import query

#: Steps that a round combines, and the rounds after which a solution must be there.
MEMORY, ROUNDS = 6, 500


def chance(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def error_bound(level: Column, surplus: Column) -> Column:
    """How far the logarithm of a strength can be off, if no other is off by more.

    Moving every strength to the solution changes the wins expected of the
    driver that moves furthest by at least the change against the imaginary
    driver, so `surplus`, the wins it lacks, limits that move.
    """
    expected = chance(level) + surplus / 2
    safe = F.greatest(F.least(expected, F.lit(1 - 1e-12)), F.lit(1e-12))
    return F.abs(F.log(safe / (1 - safe)) - level)


def strengths(pairs: DataFrame, precision: float = 0.002) -> DataFrame:
    """driver_ref, comparisons, won and strength from rows of driver_a, driver_b, a_ahead and b_ahead (both refs differ).

    Every strength lies within the share `precision` of the exact solution.
    Repeated pairs add up; drivers without a comparison have strength 1.
    """
    pairs = cut_lineage(pairs.groupBy("driver_a", "driver_b").agg(F.sum("a_ahead").alias("a_ahead"), F.sum("b_ahead").alias("b_ahead")),
                        "rating-pairs")
    sides = F.explode(F.array(F.struct(F.col("driver_a").alias("driver_ref"), F.col("a_ahead").alias("won")),
                              F.struct(F.col("driver_b").alias("driver_ref"), F.col("b_ahead").alias("won")))).alias("side")
    level, step = F.lit(0.0).alias("level"), F.struct(F.lit(0.0).alias("level"), F.lit(0.0).alias("step"))
    state = pairs.select(sides, (F.col("a_ahead") + F.col("b_ahead")).alias("met")).groupBy("side.driver_ref").agg(
        F.sum("met").alias("comparisons"), F.sum("side.won").alias("won")).select(
            "*", level, F.filter(F.array(step), lambda s: F.lit(False)).alias("past"))
    met = pairs.filter("a_ahead + b_ahead > 0").select("driver_a", "driver_b", (F.col("a_ahead") + F.col("b_ahead")).alias("met"))
    kept = 0
    for _ in range(ROUNDS):
        state = cut_lineage(with_step(state, met), "rating-round")
        sums = state.agg(F.max("error").alias("error"), *products(kept)).first()
        if sums.error is None or math.expm1(sums.error) <= precision:
            return state.select("driver_ref", "comparisons", "won", F.exp("level").alias("strength"))
        state, kept = moved(state, mixture(sums, kept)), min(MEMORY, kept + 1)
    raise ArithmeticError(f"no solution after {ROUNDS} rounds")


def with_step(state: DataFrame, met: DataFrame) -> DataFrame:
    """The state with each driver's next `step`, its `weight` in sums over all, and the `error` left."""
    levels = state.select("driver_ref", "level")
    odds = (met.join(levels.select(F.col("driver_ref").alias("driver_a"), F.col("level").alias("of_a")), "driver_a")
            .join(levels.select(F.col("driver_ref").alias("driver_b"), F.col("level").alias("of_b")), "driver_b")
            .select("driver_a", "driver_b", "met", chance(F.col("of_a") - F.col("of_b")).alias("p")))
    both = F.explode(F.array(F.struct(F.col("driver_a").alias("driver_ref"), F.col("p")),
                             F.struct(F.col("driver_b").alias("driver_ref"), (1 - F.col("p")).alias("p")))).alias("side")
    expected = odds.select(both, "met").groupBy("side.driver_ref").agg(
        F.sum(F.col("met") * F.col("side.p")).alias("expected"),
        F.sum(F.col("met") * F.col("side.p") * (1 - F.col("side.p"))).alias("slope"))
    alone = chance(F.col("level"))
    surplus = F.col("won") + 1 - 2 * alone - F.coalesce("expected", F.lit(0.0))
    weight = 2 * alone * (1 - alone) + F.coalesce("slope", F.lit(0.0))
    return state.join(expected, "driver_ref", "left").select(
        "driver_ref", "comparisons", "won", "level", "past", weight.alias("weight"), (surplus / weight).alias("step"),
        error_bound(F.col("level"), surplus).alias("error"))


def products(kept: int) -> list[Column]:
    """Weighted sums over all drivers of products of the latest step and its changes since the rounds kept."""
    change = [F.col("step"), *(F.col("step") - F.col("past")[i]["step"] for i in range(kept))]
    return [F.sum(F.col("weight") * change[i] * change[j]).alias(f"p{i}_{j}")
            for i, j in combinations_with_replacement(range(kept + 1), 2) if j]


def mixture(sums, kept: int) -> list[float]:
    """How much of the way back to each kept round shortens the latest step most."""
    if not kept:
        return []
    among = np.array([[sums[f"p{min(i, j)}_{max(i, j)}"] for j in range(1, kept + 1)] for i in range(1, kept + 1)])
    return np.linalg.lstsq(among, np.array([sums[f"p0_{i}"] for i in range(1, kept + 1)]), rcond=1e-12)[0].tolist()


def moved(state: DataFrame, back: list[float]) -> DataFrame:
    """The state after the step; the first one is halved, as neighbours step towards each other."""
    here = F.col("level") + F.col("step")
    level = here if back else F.col("level") + F.col("step") / 2
    for i, share in enumerate(back):
        level = level - F.lit(share) * (here - F.col("past")[i]["level"] - F.col("past")[i]["step"])
    past = F.slice(F.concat(F.array(F.struct("level", "step")), "past"), 1, MEMORY)
    return state.select("driver_ref", "comparisons", "won", level.alias("level"), past.alias("past"))


@query
def driver_strength(m, precision: float = 0.002) -> DataFrame:
    """Strength of every driver who had a teammate, with the number of comparisons and how many were won.

    Only finishes count, and copies don't change a driver's best one, so no copies are looked for.
    """
    finishes = m.delivered_entries.groupBy(*TEAM, "driver_ref").agg(F.min("position_order").alias("finish"))
    ahead = lambda x, y: F.when(F.col(f"{x}.finish") < F.col(f"{y}.finish"), 1).otherwise(0).cast("bigint")
    pairs = paired(finishes, "finish").select(F.col("a.driver_ref").alias("driver_a"), F.col("b.driver_ref").alias("driver_b"),
                                              ahead("a", "b").alias("a_ahead"), ahead("b", "a").alias("b_ahead"))
    return strengths(pairs, precision).join(m.driver_names, "driver_ref", "left").select(
        "driver_ref", "driver_name", "comparisons", "won", "strength")
