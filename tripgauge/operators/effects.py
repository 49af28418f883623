"""Additive decomposition of a value into an overall mean, a group effect and a level effect."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    get,
    inline,
    lit,
    map_from_arrays,
    struct,
    zeroifnull,
)

from tripgauge.session import materialize


@dataclass(frozen=True, eq=False)
class TwoWayEffects:
    """Fitted model of ``value = overall + group effect + level effect + residual``.

    ``groups`` contains the group column, ``weight`` and ``effect``. The lists are indexed by
    level.
    """

    group: str
    level: str
    overall: float
    groups: DataFrame
    level_weights: list[int]
    level_effects: list[float]

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``. Unseen groups and levels have an effect of 0."""
        level_effect = get(lit(self.level_effects), col(self.level))
        prediction = self.overall + zeroifnull("_effect") + level_effect
        group_effects = self.groups.select(self.group, col("effect").alias("_effect"))
        joined = df.join(group_effects, self.group, "left")
        return joined.select(*df.columns, prediction.alias(output_col))


def fit_two_way_effects(
    df: DataFrame,
    group_col: str,
    level_col: str,
    num_levels: int,
    value: Column,
    weight: Column,
    *,
    iterations: int,
    prior_weight: float = 0.0,
) -> TwoWayEffects:
    """Fit the effects by backfitting. All effects start at 0, and each iteration updates the group
    effects, then the level effects, to the weighted mean of their partial residuals.

    The number of groups is unbounded, but ``level_col`` must hold integers below ``num_levels``,
    which must be small. ``prior_weight`` shrinks effects with few observations toward 0.

    Each iteration is a linear map of the level effects. Spark aggregates that ``num_levels`` x
    ``num_levels`` matrix over all groups once, so additional iterations do not rescan the data.
    """
    cells = df.groupBy(group_col, level_col).agg(
        F.sum(weight).alias("weight"), F.sum(value * weight).alias("total")
    )
    groups = materialize(
        cells.groupBy(group_col).agg(
            F.sum("weight").alias("group_weight"),
            F.sum("total").alias("group_total"),
            collect_list(
                struct(col(level_col).alias("level"), "weight", "total")
            ).alias("cells"),
        )
    )
    divisor = col("group_weight") + prior_weight
    sums = _LevelSums.collect(groups, num_levels, divisor)
    overall = float(sums.totals.sum() / max(sums.weights.sum(), 1))

    residuals = (
        sums.totals
        - sums.through_totals
        - overall * (sums.weights - sums.overlap.sum(1))
    )
    level_divisors = np.where(sums.weights > 0, sums.weights + prior_weight, 1)
    previous = current = np.zeros(num_levels)
    for _ in range(iterations):
        previous = current
        current = (residuals + sums.overlap @ current) / level_divisors

    previous_level_effects = lit(previous.tolist())
    level_contribution = aggregate(
        "cells",
        lit(0.0),
        lambda acc, cell: acc + cell.weight * get(previous_level_effects, cell.level),
    )
    effect = (
        col("group_total") - overall * col("group_weight") - level_contribution
    ) / divisor
    return TwoWayEffects(
        group=group_col,
        level=level_col,
        overall=overall,
        groups=groups.select(
            group_col, col("group_weight").alias("weight"), effect.alias("effect")
        ),
        level_weights=sums.weights.tolist(),
        level_effects=current.tolist(),
    )


@dataclass(frozen=True, eq=False)
class _LevelSums:
    """Sufficient statistics for the level effects, summed over all groups.

    ``through_totals[a]`` is the part of level a's total explained by its group means, and
    ``overlap[a, b]`` weights the contribution of level b's effect to level a via shared groups.
    """

    weights: np.ndarray
    totals: np.ndarray
    through_totals: np.ndarray
    overlap: np.ndarray

    @classmethod
    def collect(cls, groups: DataFrame, num_levels: int, divisor: Column) -> _LevelSums:
        weight_by_level = map_from_arrays("cells.level", "cells.weight")
        cells = groups.select("*", weight_by_level.alias("by_level")).select(
            "*", inline("cells")
        )
        share = col("weight") / divisor
        overlap = [
            F.sum(share * zeroifnull(col("by_level")[other_level]))
            for other_level in range(num_levels)
        ]
        level_stats = cells.groupBy("level").agg(
            F.sum("weight"),
            F.sum("total"),
            F.sum(share * col("group_total")),
            array(*overlap),
        )
        sums = cls(
            weights=np.zeros(num_levels, np.int64),
            totals=np.zeros(num_levels),
            through_totals=np.zeros(num_levels),
            overlap=np.zeros((num_levels, num_levels)),
        )
        for level, weight, total, explained_total, overlaps in level_stats.collect():
            sums.weights[level], sums.totals[level] = weight, total
            sums.through_totals[level], sums.overlap[level] = explained_total, overlaps
        return sums
