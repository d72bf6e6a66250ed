"""Loaders that clean a raw feed and set unusable rows aside.

Each loader returns the cleaned table and a quarantine table of the rows it
refused, so that nothing is dropped silently; ``write_loaded`` stores both.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from rosterlab.functions.columns import first_int, lenient_bigint, nan_to_null
from rosterlab.operators.quality import crosswalk_pairs
from rosterlab.operators.rankings import DYNASTY_PAGE, SEASON_PAGE


class Loaded(NamedTuple):
    """A cleaned table and the raw rows set aside while cleaning it."""

    clean: DataFrame
    quarantine: DataFrame


def load_market_values(market_values: DataFrame) -> Loaded:
    """The value sheet: exact repeats once, NaN as NULL, numeric provider id.

    Rows without a provider id cannot be joined to anything and go to the
    quarantine.
    Clean columns: fp_id, fp_num, player, pos, team, age, value_2qb, ecr_2qb,
    ecr_pos, scrape_date.
    """
    rows = market_values.distinct()
    doubles = [f.name for f in rows.schema.fields if isinstance(f.dataType, DoubleType)]
    rows = rows.withColumns({c: nan_to_null(c) for c in doubles})
    clean = rows.where(F.col("fp_id").isNotNull()).select(
        "fp_id",
        lenient_bigint("fp_id").alias("fp_num"),
        "player",
        "pos",
        "team",
        "age",
        "value_2qb",
        "ecr_2qb",
        "ecr_pos",
        "scrape_date",
    )
    return Loaded(clean, rows.where(F.col("fp_id").isNull()))


def load_rankings(rankings: DataFrame) -> Loaded:
    """Both ranking pages with parsed positional ranks.

    Rows without an id or without a usable rank in the label go to the
    quarantine. The others give one row per page and provider id, with their
    smallest rank and their smallest position (by code points).
    Clean columns: page, player_id, pos, pos_ecr.
    """
    parsed = (
        rankings.where(F.col("page").isin(SEASON_PAGE, DYNASTY_PAGE))
        .distinct()
        .withColumn("rank_num", first_int("pos_rank"))
    )
    clean = (
        parsed.where(F.col("player_id").isNotNull() & F.col("rank_num").isNotNull())
        .groupBy("page", "player_id")
        .agg(F.min("pos").alias("pos"), F.min("rank_num").alias("pos_ecr"))
    )
    quarantine = parsed.where(
        F.col("player_id").isNull() | F.col("rank_num").isNull()
    ).drop("rank_num")
    return Loaded(clean, quarantine)


def load_player_crosswalk(player_ids: DataFrame) -> Loaded:
    """Distinct id pairs, each with the number of ids on the other side.

    ``n_for_sleeper`` counts the provider ids paired with the platform id and
    ``n_for_provider`` the platform ids paired with the provider id; a count
    above 1 flags a crosswalk conflict. Rows with a NULL id are set aside.
    Clean columns: fantasypros_id, sleeper_id, n_for_sleeper, n_for_provider.
    """
    pairs = crosswalk_pairs(player_ids)
    clean = pairs.withColumns(
        {
            "n_for_sleeper": F.count(F.lit(1)).over(Window.partitionBy("sleeper_id")),
            "n_for_provider": F.count(F.lit(1)).over(Window.partitionBy("fantasypros_id")),
        }
    )
    quarantine = player_ids.where(
        F.col("fantasypros_id").isNull() | F.col("sleeper_id").isNull()
    )
    return Loaded(clean, quarantine)


def write_loaded(
    loaded: Loaded,
    out_dir: str,
    partition_by: list[str] | None = None,
    mode: str = "errorifexists",
) -> str:
    """Write the clean table to ``<out_dir>/clean`` and the rest to ``quarantine``."""
    writer = loaded.clean.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{out_dir}/clean")
    loaded.quarantine.write.mode(mode).parquet(f"{out_dir}/quarantine")
    return f"{out_dir}/clean"


#: Reference SQL (DuckDB) for the clean table of ``load_market_values``.
LOAD_MARKET_VALUES_SQL = """
WITH mv AS (SELECT DISTINCT * FROM market_values)
SELECT fp_id, TRY_CAST(trunc(TRY_CAST(fp_id AS DOUBLE)) AS BIGINT) AS fp_num, player, pos, team,
       CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
       CASE WHEN isnan(value_2qb) THEN NULL ELSE value_2qb END AS value_2qb,
       CASE WHEN isnan(ecr_2qb) THEN NULL ELSE ecr_2qb END AS ecr_2qb,
       CASE WHEN isnan(ecr_pos) THEN NULL ELSE ecr_pos END AS ecr_pos,
       scrape_date
FROM mv WHERE fp_id IS NOT NULL
"""

#: Reference SQL (DuckDB) for the clean table of ``load_rankings``.
LOAD_RANKINGS_SQL = """
SELECT page, player_id, MIN(pos) AS pos, MIN(e) AS pos_ecr
FROM (SELECT *, TRY_CAST(regexp_extract(pos_rank, '([0-9]+)', 1) AS INTEGER) AS e FROM rankings)
WHERE page IN ('consensus-cheatsheets', 'dynasty-overall') AND player_id IS NOT NULL
  AND e IS NOT NULL
GROUP BY page, player_id
"""

#: Reference SQL (DuckDB) for the clean table of ``load_player_crosswalk``.
LOAD_PLAYER_CROSSWALK_SQL = """
WITH p AS (SELECT DISTINCT fantasypros_id, sleeper_id FROM player_ids
           WHERE fantasypros_id IS NOT NULL AND sleeper_id IS NOT NULL)
SELECT fantasypros_id, sleeper_id,
       COUNT(*) OVER (PARTITION BY sleeper_id) AS n_for_sleeper,
       COUNT(*) OVER (PARTITION BY fantasypros_id) AS n_for_provider
FROM p
"""
