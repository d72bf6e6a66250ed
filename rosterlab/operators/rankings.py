"""Expert consensus rankings: positional rank labels to numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlab.functions.columns import first_int

#: Ranking page of this season's consensus ranks.
SEASON_PAGE = "consensus-cheatsheets"
#: Ranking page of the long-term (dynasty) ranks.
DYNASTY_PAGE = "dynasty-overall"


def _usable(rankings: DataFrame) -> DataFrame:
    return rankings.where(
        F.col("page").isin(SEASON_PAGE, DYNASTY_PAGE) & F.col("player_id").isNotNull()
    )


def positional_ecr(rankings: DataFrame) -> DataFrame:
    """Numeric positional rank per page and provider player id.

    ``pos_ecr`` is the first run of digits in the label (``WR12`` gives 12).
    When one player has several labels on a page, the smallest rank wins.
    Columns: page, player_id, pos_ecr.
    """
    return (
        _usable(rankings)
        .groupBy("page", "player_id")
        .agg(F.min(first_int("pos_rank")).alias("pos_ecr"))
    )


def ecr_lookup(rankings: DataFrame) -> DataFrame:
    """Season and dynasty rank side by side, one row per provider player id.

    Equal to ``positional_ecr`` pivoted on the page, computed in one
    aggregation so that enrichment needs one lookup join instead of two.
    Columns: player_id, pos_ecr, dyn_pos_ecr.
    """
    rank = first_int("pos_rank")
    page = F.col("page")
    return (
        _usable(rankings)
        .groupBy("player_id")
        .agg(
            F.min(F.when(page == SEASON_PAGE, rank)).alias("pos_ecr"),
            F.min(F.when(page == DYNASTY_PAGE, rank)).alias("dyn_pos_ecr"),
        )
    )


#: Reference SQL (DuckDB) for ``positional_ecr`` over the raw rankings table.
POSITIONAL_ECR_SQL = """
SELECT page, player_id,
       MIN(TRY_CAST(regexp_extract(pos_rank, '([0-9]+)', 1) AS INTEGER)) AS pos_ecr
FROM rankings
WHERE page IN ('consensus-cheatsheets', 'dynasty-overall') AND player_id IS NOT NULL
GROUP BY page, player_id
"""
