"""The trade calculator as one batch job over all proposed trades.

For every league that appears in the proposed trades, the job writes each
franchise's asset list (most valuable first) and the summed value of every
trade side's selection. Enriched rosters are stored once and both reports
read the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlab.operators import trades as trade_ops
from rosterlab.operators import values as value_ops
from rosterlab.plans.workspace import materialize, run_folder, write_table
from rosterlab.sources.tables import DEFAULT_SEASON, Snapshot


def write_trade_calculator(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    season: int = DEFAULT_SEASON,
    mode: str = "errorifexists",
) -> dict[str, str]:
    """Write team asset lists and package values under ``out_dir``.

    Existing outputs there are an error unless ``mode`` is ``"overwrite"``.
    """
    snap = Snapshot(spark, tables_dir, season)
    paths = {name: f"{out_dir}/{name}" for name in ["rosters", "team_assets", "package_values"]}
    sides = snap.trade_sides()
    leagues = sides.select("league_id").distinct()
    rosters = snap.rosters().join(leagues, "league_id", "left_semi")
    enriched = value_ops.enrich_rosters(
        rosters, snap.player_ids(), snap.market_values(), snap.rankings()
    )
    stored = materialize(spark, enriched, paths["rosters"], cluster_by=["league_id"], mode=mode)
    write_table(
        trade_ops.team_assets(stored),
        paths["team_assets"],
        cluster_by=["league_id", "franchise_name", "list_rank"],
        mode=mode,
    )
    write_table(
        trade_ops.trade_package_value(sides, snap.trade_items(), stored),
        paths["package_values"],
        cluster_by=["league_id", "trade_id"],
        mode=mode,
    )
    return paths


def trade_calculator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the calculator for a new run; return the package values."""
    paths = write_trade_calculator(spark, tables_dir, run_folder(spark, "trade_calculator"))
    return spark.read.parquet(paths["package_values"]).select(
        "league_id", "trade_id", "side", "franchise_name", F.col("package_value")
    )
