"""Tiers of players: groups of similar market value at each position.

Drafts and trades turn on where value drops. Players of one tier are nearly
interchangeable, and the step to the next tier is what an upgrade should cost.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

#: Tiers per position, fewer where a position has fewer different values.
TIERS = 8


def tier_floors(values: np.ndarray, counts: np.ndarray, tiers: int) -> list[float]:
    """Lowest value of each tier, ascending, for the best split of ``values``.

    ``values`` ascend and occur ``counts`` times. The best split into ``tiers``
    runs has the smallest sum of squared distances to the tiers' averages.
    Dynamic programming adds one tier after the other.
    """
    size = len(values)
    centred = values - np.average(values, weights=counts)
    sums = [np.concatenate([[0.0], np.cumsum(counts * centred**power)]) for power in range(3)]
    cost = np.full(size + 1, np.inf)
    cost[0] = 0.0
    starts = []
    for _ in range(min(tiers, size)):
        start, longer = np.zeros(size + 1, int), np.full(size + 1, np.inf)
        for end in range(1, size + 1):
            n, total, squares = (s[end] - s[:end] for s in sums)
            split = cost[:end] + squares - total**2 / n
            start[end] = split.argmin()
            longer[end] = split[start[end]]
        cost = longer
        starts.append(start)
    floors, end = [], size
    for start in reversed(starts):
        end = start[end]
        floors.append(float(values[end]))
    return floors[::-1]


def value_tiers(market_values: DataFrame, tiers: int = TIERS) -> DataFrame:
    """Every valued player's tier at their position, 1 for the most valuable.

    Players of equal value share a tier. Players without a value or position
    have no row. ``next_tier_gap`` is the value a player has above the best of the
    next tier; NULL in the last one.
    Columns: pos, tier, fp_id, player, value_2qb, tier_size, next_tier_gap.
    """

    @F.pandas_udf(ArrayType(DoubleType()))
    def floors(values: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([tier_floors(v, n, tiers) for v, n in zip(values, counts)], dtype=object)

    value = F.col("value_2qb")
    players = (
        market_values.where(F.col("pos").isNotNull() & value.isNotNull() & ~F.isnan(value))
        .select("pos", "fp_id", "player", "value_2qb")
        .distinct()
    )
    # One row per position; its list is bounded by the players of the value sheet.
    positions = (
        players.groupBy("pos", "value_2qb")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("pos")
        .agg(F.sort_array(F.collect_list(F.struct("value_2qb", "n"))).alias("sheet"))
        .select("pos", floors("sheet.value_2qb", "sheet.n").alias("floors"))
    )
    placed = players.join(positions, "pos").withColumn("tier", F.size(F.filter("floors", lambda f: f > value)) + 1)
    next_best = F.lead("best").over(Window.partitionBy("pos").orderBy("tier"))
    sizes = (
        placed.groupBy("pos", "tier")
        .agg(F.count(F.lit(1)).alias("tier_size"), F.max(value).alias("best"))
        .withColumn("next_best", next_best)
    )
    return placed.join(sizes, ["pos", "tier"]).select(
        "pos", "tier", "fp_id", "player", "value_2qb", "tier_size", (value - F.col("next_best")).alias("next_tier_gap")
    )
