"""Franchises, depth charts, starters and bench.

A depth chart ranks every rostered player by market value within its league
and within its franchise, per position, and attaches the starter thresholds
of the position. Starters are decided by value rank, not by a real lineup.

Partitioning: every window here is keyed by ``league_id`` first, and a league
is bounded in size (at most a few hundred roster rows), so the franchise
count, the league-wide rank, the franchise rank and the strength reports
downstream all share one shuffle by ``league_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlab.functions.columns import value_rank
from rosterlab.operators.values import ENRICHED_COLUMNS, ENRICHED_CTES_SQL, enrich_rosters


def franchises(rosters: DataFrame) -> DataFrame:
    """Distinct franchises of every league and the number of them per league.

    Franchise names are compared verbatim; two franchises sharing a display
    name count once. A franchise without roster rows is not counted.
    Columns: league_id, franchise_name, n_franchises.
    """
    teams = rosters.select("league_id", "franchise_name").distinct()
    counts = teams.groupBy("league_id").agg(F.count(F.lit(1)).alias("n_franchises"))
    return teams.join(counts, "league_id")


DEPTH_COLUMNS_EXTRA = [
    "n_slots",
    "pos_starters_team",
    "pos_starters_league",
    "league_pos_rank",
    "roster_pos_rank",
]


def depth_chart(enriched: DataFrame, slots: DataFrame) -> DataFrame:
    """Value ranks within league and franchise per position, with thresholds.

    ``pos_starters_team`` is the position's slot count and
    ``pos_starters_league`` that times the number of franchises in the league;
    both are NULL at positions without slots. Ranks follow ``value_rank``:
    ties share a rank and unvalued players come last, one by one in roster
    order, then ``fp_id``.
    """
    slot_counts = slots.select("pos", "n_slots")
    unvalued_order = [F.col("roster_ord"), F.col("fp_id")]
    league = Window.partitionBy("league_id")
    return (
        enriched.join(slot_counts, "pos", "left")
        # The league-wide window comes first, so its shuffle by league also
        # serves the position and franchise windows and the reports after.
        .withColumn("n_franchises", F.size(F.collect_set("franchise_name").over(league)))
        .withColumns(
            {
                "pos_starters_team": F.col("n_slots"),
                "pos_starters_league": F.col("n_slots").cast("bigint")
                * F.col("n_franchises").cast("bigint"),
                "league_pos_rank": value_rank(
                    "value_2qb", ["league_id", "pos"], unvalued_order
                ),
                "roster_pos_rank": value_rank(
                    "value_2qb", ["league_id", "pos", "franchise_name"], unvalued_order
                ),
            }
        )
        .select(*[c for c in ENRICHED_COLUMNS if c in enriched.columns], *DEPTH_COLUMNS_EXTRA)
    )


def starters(depth: DataFrame) -> DataFrame:
    """Players ranked within their position's slots on their franchise.

    Tied values share a rank, so a position can have more starters than
    slots. Positions without slots have no starters.
    """
    return depth.where(F.col("roster_pos_rank") <= F.col("pos_starters_team"))


def bench_players(depth: DataFrame) -> DataFrame:
    """Players at slotted positions ranked outside their position's slots.

    Players at positions without slots are neither starters nor bench.
    """
    return depth.where(F.col("roster_pos_rank") > F.col("pos_starters_team"))


def roster_depth(
    rosters: DataFrame,
    player_ids: DataFrame,
    market_values: DataFrame,
    rankings: DataFrame,
    slots: DataFrame,
    player_details: bool = True,
) -> DataFrame:
    """Rosters to depth chart in one call: enrichment followed by ranking.

    Reports of totals need no ``player_details`` (name, club and age).
    """
    enriched = enrich_rosters(
        rosters,
        player_ids,
        market_values,
        rankings,
        player_details=player_details,
    )
    return depth_chart(enriched, slots)


#: Reference SQL (DuckDB) for ``franchises``.
FRANCHISES_SQL = """
WITH t AS (SELECT DISTINCT league_id, franchise_name FROM rosters WHERE season = 2021)
SELECT league_id, franchise_name, COUNT(*) OVER (PARTITION BY league_id) AS n_franchises
FROM t
"""

#: Reference SQL (DuckDB) CTEs adding ``depth`` (the depth chart) after
#: ``ENRICHED_CTES_SQL``.
DEPTH_CTES_SQL = (
    ENRICHED_CTES_SQL
    + """,
nf AS (SELECT league_id, COUNT(DISTINCT franchise_name) AS n_franchises
       FROM enriched GROUP BY league_id),
depth AS (
  SELECT e.league_id, e.franchise_name, e.player_id, e.player_name, e.team, e.age, e.pos,
         e.fp_id, e.value_2qb, e.pos_ecr, e.dyn_pos_ecr, e.roster_ord,
         s.n_slots, s.n_slots AS pos_starters_team,
         CAST(s.n_slots AS BIGINT) * nf.n_franchises AS pos_starters_league,
         CAST(CASE WHEN e.value_2qb IS NULL THEN ROW_NUMBER() OVER lw ELSE RANK() OVER lw END
              AS INTEGER) AS league_pos_rank,
         CAST(CASE WHEN e.value_2qb IS NULL THEN ROW_NUMBER() OVER fw ELSE RANK() OVER fw END
              AS INTEGER) AS roster_pos_rank
  FROM enriched e
  LEFT JOIN slots s ON e.pos = s.pos
  JOIN nf ON e.league_id = nf.league_id
  WINDOW lw AS (PARTITION BY e.league_id, e.pos
                ORDER BY e.value_2qb DESC NULLS LAST,
                         CASE WHEN e.value_2qb IS NULL THEN e.roster_ord END ASC NULLS FIRST,
                         CASE WHEN e.value_2qb IS NULL THEN e.fp_id END ASC NULLS FIRST),
         fw AS (PARTITION BY e.league_id, e.pos, e.franchise_name
                ORDER BY e.value_2qb DESC NULLS LAST,
                         CASE WHEN e.value_2qb IS NULL THEN e.roster_ord END ASC NULLS FIRST,
                         CASE WHEN e.value_2qb IS NULL THEN e.fp_id END ASC NULLS FIRST))
"""
)

#: Reference SQL (DuckDB) for ``depth_chart``.
DEPTH_CHART_SQL = "WITH " + DEPTH_CTES_SQL + "SELECT * FROM depth"
#: Reference SQL (DuckDB) for ``starters``.
STARTERS_SQL = (
    "WITH " + DEPTH_CTES_SQL + "SELECT * FROM depth WHERE roster_pos_rank <= pos_starters_team"
)
#: Reference SQL (DuckDB) for ``bench_players``.
BENCH_PLAYERS_SQL = (
    "WITH " + DEPTH_CTES_SQL + "SELECT * FROM depth WHERE roster_pos_rank > pos_starters_team"
)
