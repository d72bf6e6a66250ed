"""Positional strength: how much value each franchise holds at each position.

The strength report sets each franchise's total at a position beside the
worst and best total at that position in its league. The range is a window
over ``(league_id, pos)``, so selecting one franchise afterwards does not
change it. All groupings lead with ``league_id``, the same key as the depth
chart's windows, so no further shuffle is needed after the depth chart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlab.functions.columns import sum_or_zero
from rosterlab.operators.depth import DEPTH_CTES_SQL, starters


def position_values(depth: DataFrame, starters_only: bool = False) -> DataFrame:
    """Total value per franchise and position, NULL values skipped.

    With ``starters_only`` only starters count, so positions without slots
    drop out. No row is made where a franchise has nobody.
    Columns: league_id, franchise_name, pos, pos_value.
    """
    players = starters(depth) if starters_only else depth
    return players.groupBy("league_id", "franchise_name", "pos").agg(
        sum_or_zero("value_2qb").alias("pos_value")
    )


def positional_strength(
    depth: DataFrame, starters_only: bool = False, franchise: str | None = None
) -> DataFrame:
    """Each franchise's positional total beside its league's worst and best.

    The range covers the franchises that have someone at the position, the
    franchise's own row included. ``franchise`` selects one franchise after
    the range is computed.
    Columns: league_id, franchise_name, pos, pos_value, worst_value, best_value.
    """
    totals = position_values(depth, starters_only)
    league_pos = Window.partitionBy("league_id", "pos")
    report = totals.withColumns(
        {
            "worst_value": F.min("pos_value").over(league_pos),
            "best_value": F.max("pos_value").over(league_pos),
        }
    )
    if franchise is not None:
        report = report.where(F.col("franchise_name") == F.lit(franchise))
    return report


def weakest_positions(depth: DataFrame) -> DataFrame:
    """Positions where a franchise's starters are the league's least valuable.

    Several franchises can tie for a position.
    Columns: league_id, franchise_name, pos, pos_value, best_value, gap_to_best.
    """
    return (
        positional_strength(depth, starters_only=True)
        .where(F.col("pos_value") == F.col("worst_value"))
        .select(
            "league_id",
            "franchise_name",
            "pos",
            "pos_value",
            "best_value",
            (F.col("best_value") - F.col("pos_value")).alias("gap_to_best"),
        )
    )


def franchise_value_ranking(depth: DataFrame) -> DataFrame:
    """League power ranking by starter value.

    ``value_rank`` is 1 + the number of franchises of the league with a
    strictly larger starter value.
    Columns: league_id, franchise_name, n_rows, total_value, starter_value,
    value_rank.
    """
    is_starter = F.col("roster_pos_rank") <= F.col("pos_starters_team")
    totals = depth.groupBy("league_id", "franchise_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        sum_or_zero("value_2qb").alias("total_value"),
        sum_or_zero(F.when(is_starter, F.col("value_2qb"))).alias("starter_value"),
    )
    by_value = Window.partitionBy("league_id").orderBy(F.desc("starter_value"))
    return totals.withColumn("value_rank", F.rank().over(by_value))


def league_parity(depth: DataFrame) -> DataFrame:
    """How evenly starter value is spread across each league's franchises.

    From ``franchise_value_ranking``: the lowest, highest and mean starter
    value of the league's franchises, and the gap between the strongest and
    the weakest. A small gap is a balanced league.
    Columns: league_id, n_franchises, min_starter_value, max_starter_value,
    mean_starter_value, value_gap.
    """
    ranking = franchise_value_ranking(depth)
    return ranking.groupBy("league_id").agg(
        F.count(F.lit(1)).alias("n_franchises"),
        F.min("starter_value").alias("min_starter_value"),
        F.max("starter_value").alias("max_starter_value"),
        (F.sum("starter_value") / F.count(F.lit(1))).alias("mean_starter_value"),
        (F.max("starter_value") - F.min("starter_value")).alias("value_gap"),
    )


def roster_age_profile(depth: DataFrame) -> DataFrame:
    """How old each franchise's value is, per position.

    Dynasty values age: a position held by old players loses value soon.
    ``avg_age`` is the plain mean age of the franchise's players there;
    ``value_age`` weights each player's age by his value (players with both
    an age and a positive value), NULL when no such player exists.
    Columns: league_id, franchise_name, pos, n_players, pos_value, avg_age,
    value_age.
    """
    # Ages and values are summed as exact decimals, so the averages do not
    # depend on the order in which partitions are combined.
    age = F.col("age").cast("decimal(9,4)")
    value = F.col("value_2qb").cast("decimal(18,4)")
    weighted = age.isNotNull() & (value > 0)
    return depth.groupBy("league_id", "franchise_name", "pos").agg(
        F.count(F.lit(1)).alias("n_players"),
        sum_or_zero("value_2qb").alias("pos_value"),
        F.round(F.avg(age), 4).cast("double").alias("avg_age"),
        F.round(
            F.try_divide(F.sum(F.when(weighted, value * age)), F.sum(F.when(weighted, value))), 4
        )
        .cast("double")
        .alias("value_age"),
    )


def approx_strength_percentiles(depth: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of starter value per position.

    Computed over every franchise of every league, to place a team beyond its
    own league. ``n_franchises`` is exact; the percentiles come from Spark's
    mergeable quantile sketch, whose rank error is at most ``1/accuracy`` of
    the group size.
    Columns: pos, n_franchises, p50, p90.
    """
    totals = position_values(depth, starters_only=True)
    quantiles = F.percentile_approx("pos_value", [0.5, 0.9], accuracy)
    return (
        totals.groupBy("pos")
        .agg(F.count(F.lit(1)).alias("n_franchises"), quantiles.alias("q"))
        .select("pos", "n_franchises", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


_POSITION_VALUES_CTE = """,
pv AS (SELECT league_id, franchise_name, pos, COALESCE(SUM(value_2qb), 0.0) AS pos_value
       FROM depth GROUP BY league_id, franchise_name, pos),
pvs AS (SELECT league_id, franchise_name, pos, COALESCE(SUM(value_2qb), 0.0) AS pos_value
        FROM depth WHERE roster_pos_rank <= pos_starters_team
        GROUP BY league_id, franchise_name, pos)
"""

_STRENGTH_CTES_SQL = DEPTH_CTES_SQL + _POSITION_VALUES_CTE

#: Reference SQL (DuckDB) for ``position_values``.
POSITION_VALUES_SQL = "WITH " + _STRENGTH_CTES_SQL + "SELECT * FROM pv"
#: Reference SQL (DuckDB) for ``position_values`` with starters only.
POSITION_VALUES_STARTERS_SQL = "WITH " + _STRENGTH_CTES_SQL + "SELECT * FROM pvs"

_RANGE = """
SELECT league_id, franchise_name, pos, pos_value,
       MIN(pos_value) OVER (PARTITION BY league_id, pos) AS worst_value,
       MAX(pos_value) OVER (PARTITION BY league_id, pos) AS best_value
FROM {src}
"""

#: Reference SQL (DuckDB) for ``positional_strength``.
POSITIONAL_STRENGTH_SQL = "WITH " + _STRENGTH_CTES_SQL + _RANGE.format(src="pv")
#: Reference SQL (DuckDB) for ``positional_strength`` with starters only.
POSITIONAL_STRENGTH_STARTERS_SQL = "WITH " + _STRENGTH_CTES_SQL + _RANGE.format(src="pvs")

#: Reference SQL (DuckDB) for ``weakest_positions``.
WEAKEST_POSITIONS_SQL = (
    "WITH "
    + _STRENGTH_CTES_SQL
    + ", st AS ("
    + _RANGE.format(src="pvs")
    + """)
SELECT league_id, franchise_name, pos, pos_value, best_value, best_value - pos_value AS gap_to_best
FROM st WHERE pos_value = worst_value
"""
)

#: Reference SQL (DuckDB) for ``franchise_value_ranking``.
FRANCHISE_VALUE_RANKING_SQL = (
    "WITH "
    + DEPTH_CTES_SQL
    + """,
t AS (SELECT league_id, franchise_name, COUNT(*) AS n_rows,
             COALESCE(SUM(value_2qb), 0.0) AS total_value,
             COALESCE(SUM(CASE WHEN roster_pos_rank <= pos_starters_team THEN value_2qb END), 0.0)
               AS starter_value
      FROM depth GROUP BY league_id, franchise_name)
SELECT *, CAST(RANK() OVER (PARTITION BY league_id ORDER BY starter_value DESC) AS INTEGER)
          AS value_rank
FROM t
"""
)

#: Reference SQL (DuckDB) for ``roster_age_profile``.
ROSTER_AGE_PROFILE_SQL = (
    "WITH "
    + DEPTH_CTES_SQL
    + """
SELECT league_id, franchise_name, pos, COUNT(*) AS n_players,
       COALESCE(SUM(value_2qb), 0.0) AS pos_value,
       CAST(ROUND(AVG(CAST(age AS DECIMAL(9, 4))), 4) AS DOUBLE) AS avg_age,
       CAST(ROUND(
         SUM(CASE WHEN age IS NOT NULL AND value_2qb > 0
                  THEN CAST(value_2qb AS DECIMAL(18, 4)) * CAST(age AS DECIMAL(9, 4)) END)
         / NULLIF(SUM(CASE WHEN age IS NOT NULL AND value_2qb > 0
                           THEN CAST(value_2qb AS DECIMAL(18, 4)) END), 0), 4) AS DOUBLE)
         AS value_age
FROM depth GROUP BY league_id, franchise_name, pos
"""
)

#: Reference SQL (DuckDB) for ``league_parity``.
LEAGUE_PARITY_SQL = (
    "WITH "
    + DEPTH_CTES_SQL
    + """,
t AS (SELECT league_id, franchise_name,
             COALESCE(SUM(CASE WHEN roster_pos_rank <= pos_starters_team THEN value_2qb END), 0.0)
               AS starter_value
      FROM depth GROUP BY league_id, franchise_name)
SELECT league_id, COUNT(*) AS n_franchises, MIN(starter_value) AS min_starter_value,
       MAX(starter_value) AS max_starter_value, SUM(starter_value) / COUNT(*) AS mean_starter_value,
       MAX(starter_value) - MIN(starter_value) AS value_gap
FROM t GROUP BY league_id
"""
)
