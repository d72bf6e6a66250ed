"""Ownership tables, data-quality checks and approximate distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlab.operators.season import distinct_scores
from rosterlab.operators.values import ENRICHED_CTES_SQL, clean_crosswalk


def _rostered_pairs(rosters: DataFrame) -> DataFrame:
    return (
        rosters.where(F.col("player_id").isNotNull())
        .select("player_id", "league_id")
        .distinct()
    )


def player_ownership(rosters: DataFrame) -> DataFrame:
    """In how many leagues, and what share of all leagues, each player is rostered.

    The distinct (player, league) pairs are counted per player with a
    pre-aggregation on each side of the shuffle, so a player rostered
    everywhere costs no more than one rostered once per league. The league
    total is a scalar subquery, computed once and inlined.
    Columns: player_id, n_leagues, league_share.
    """
    n_all = rosters.select(F.count_distinct("league_id")).scalar()
    return (
        _rostered_pairs(rosters)
        .groupBy("player_id")
        .agg(F.count(F.lit(1)).alias("n_leagues"))
        .withColumn("league_share", F.col("n_leagues") / n_all)
    )


def approx_player_ownership(rosters: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of leagues rostering each player.

    A HyperLogLog++ sketch per player with relative standard deviation
    ``rsd``; sketches merge map-side, so no (player, league) pair list is
    shuffled. The set of players is exact.
    Columns: player_id, n_leagues_est.
    """
    return (
        rosters.where(F.col("player_id").isNotNull())
        .groupBy("player_id")
        .agg(F.approx_count_distinct("league_id", rsd).alias("n_leagues_est"))
    )


def crosswalk_pairs(player_ids: DataFrame) -> DataFrame:
    """Distinct crosswalk pairs with both ids present."""
    return (
        clean_crosswalk(player_ids)
        .where(F.col("fantasypros_id").isNotNull() & F.col("sleeper_id").isNotNull())
        .select("fantasypros_id", "sleeper_id")
        .distinct()
    )


def crosswalk_conflicts(player_ids: DataFrame) -> DataFrame:
    """Ids the crosswalk maps to more than one id on the other side.

    Such ids multiply the rows of every join through the crosswalk.
    Columns: id_kind (``sleeper`` or ``fantasypros``), id, n_matches.
    """
    pairs = crosswalk_pairs(player_ids)

    def side(key: str, other: str, kind: str) -> DataFrame:
        return (
            pairs.groupBy(key)
            .agg(F.count_distinct(other).alias("n_matches"))
            .where(F.col("n_matches") > 1)
            .select(F.lit(kind).alias("id_kind"), F.col(key).alias("id"), "n_matches")
        )

    return side("sleeper_id", "fantasypros_id", "sleeper").unionByName(
        side("fantasypros_id", "sleeper_id", "fantasypros")
    )


def roster_match_quality(enriched: DataFrame) -> DataFrame:
    """Per league: roster rows lacking an id, a value or a rank after enrichment.

    ``n_multi_match`` counts roster rows that the crosswalk multiplied.
    Columns: league_id, n_rows, n_no_id, n_unvalued, n_no_season_rank,
    n_no_dynasty_rank, n_multi_match.
    """

    def n_null(c: str) -> F.Column:
        return F.count(F.when(F.col(c).isNull(), F.lit(1)))

    per_row = enriched.groupBy("league_id", "roster_ord").agg(
        F.count(F.lit(1)).alias("rows"),
        n_null("player_id").alias("no_id"),
        n_null("value_2qb").alias("unvalued"),
        n_null("pos_ecr").alias("no_season"),
        n_null("dyn_pos_ecr").alias("no_dynasty"),
    )
    return per_row.groupBy("league_id").agg(
        F.sum("rows").cast("bigint").alias("n_rows"),
        F.sum("no_id").cast("bigint").alias("n_no_id"),
        F.sum("unvalued").cast("bigint").alias("n_unvalued"),
        F.sum("no_season").cast("bigint").alias("n_no_season_rank"),
        F.sum("no_dynasty").cast("bigint").alias("n_no_dynasty_rank"),
        F.count(F.when(F.col("rows") > 1, F.lit(1))).alias("n_multi_match"),
    )


def approx_score_quantiles(roster_scores: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of weekly scores by position.

    Grouped by position only, so each group is huge; the quantile sketch is
    built per partition and merged, and ``n_scores`` is an exact count. The
    rank error is at most ``1/accuracy`` of the group size.
    Columns: pos, n_scores, p25, p50, p75, p90.
    """
    q = F.percentile_approx("projected_score", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (
        distinct_scores(roster_scores, ["pos", "projected_score"])
        .where(F.col("projected_score").isNotNull())
        .groupBy("pos")
        .agg(F.count(F.lit(1)).alias("n_scores"), q.alias("q"))
        .select(
            "pos",
            "n_scores",
            *[F.col("q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
        )
    )


#: Reference SQL (DuckDB) for ``player_ownership``.
PLAYER_OWNERSHIP_SQL = """
WITH r AS (SELECT * FROM rosters WHERE season = 2021),
pairs AS (SELECT DISTINCT player_id, league_id FROM r WHERE player_id IS NOT NULL)
SELECT player_id, COUNT(*) AS n_leagues,
       COUNT(*) / (SELECT COUNT(DISTINCT league_id) FROM r) AS league_share
FROM pairs GROUP BY player_id
"""

#: Reference SQL (DuckDB) for ``crosswalk_conflicts``.
CROSSWALK_CONFLICTS_SQL = """
WITH p AS (SELECT DISTINCT fantasypros_id, sleeper_id FROM player_ids
           WHERE fantasypros_id IS NOT NULL AND sleeper_id IS NOT NULL)
SELECT 'sleeper' AS id_kind, sleeper_id AS id, COUNT(*) AS n_matches
FROM p GROUP BY sleeper_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'fantasypros', fantasypros_id, COUNT(*) FROM p GROUP BY fantasypros_id HAVING COUNT(*) > 1
"""

#: Reference SQL (DuckDB) for ``roster_match_quality``.
ROSTER_MATCH_QUALITY_SQL = (
    "WITH "
    + ENRICHED_CTES_SQL
    + """,
per_row AS (SELECT league_id, roster_ord, COUNT(*) AS n FROM enriched GROUP BY 1, 2)
SELECT e.league_id, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE player_id IS NULL) AS n_no_id,
       COUNT(*) FILTER (WHERE value_2qb IS NULL) AS n_unvalued,
       COUNT(*) FILTER (WHERE pos_ecr IS NULL) AS n_no_season_rank,
       COUNT(*) FILTER (WHERE dyn_pos_ecr IS NULL) AS n_no_dynasty_rank,
       (SELECT COUNT(*) FROM per_row p WHERE p.league_id = e.league_id AND p.n > 1)
         AS n_multi_match
FROM enriched e GROUP BY e.league_id
"""
)
