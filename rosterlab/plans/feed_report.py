"""The roster analyser straight from feed files, for one manager's question.

Value sheet and id crosswalk come as CSV with a header, rosters and ranking
pages as JSON lines. Columns are found by name, so their order and any further
columns don't matter; a needed column that a feed lacks is named in the error.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlab.operators import depth as depth_ops
from rosterlab.operators import strength as strength_ops
from rosterlab.operators import trades as trade_ops
from rosterlab.plans.workspace import materialize, run_folder, write_table
from rosterlab.sources.tables import (
    DEFAULT_SEASON,
    default_slots,
    read_csv_table,
    read_json_table,
    scope_leagues,
)

ROSTER_FIELDS = ["league_id", "season", "franchise_name", "player_id", "pos", "roster_ord"]
RANKING_FIELDS = ["page", "player_id", "pos_rank"]


@dataclass(frozen=True)
class Feeds:
    """Paths of the feed files, and how the CSV feeds mark a missing value."""

    market_values: str
    player_ids: str
    rosters: str
    rankings: str
    null_value: str = "NA"


def feed_report(
    spark: SparkSession,
    feeds: Feeds,
    season: int = DEFAULT_SEASON,
    league_ids: list[str] | None = None,
    franchise_name: str | None = None,
    slots: DataFrame | None = None,
) -> DataFrame:
    """Positional strength, worst starter and number of trade targets.

    One row per franchise and position. A choice of leagues or of a franchise
    returns exactly its rows of the full report. Without ``slots`` the built-in
    ones apply.
    Columns: league_id, franchise_name, pos, pos_value, worst_value, best_value,
    worst_starter_ecr, n_targets.
    """
    rosters = read_json_table(spark, feeds.rosters, "rosters", ROSTER_FIELDS)
    ranked = depth_ops.roster_depth(
        scope_leagues(rosters.where(F.col("season") == F.lit(season)), league_ids),
        read_csv_table(spark, feeds.player_ids, "player_ids", feeds.null_value),
        read_csv_table(spark, feeds.market_values, "market_values", feeds.null_value),
        read_json_table(spark, feeds.rankings, "rankings", RANKING_FIELDS),
        default_slots(spark) if slots is None else slots,
    )
    # Stored once: three reports read it.
    ranked = materialize(spark, ranked, f"{run_folder(spark, 'feed_report')}/depth_chart")
    key = ["league_id", "franchise_name", "pos"]
    targets = (
        trade_ops.trade_targets(ranked, franchise=franchise_name)
        .groupBy("league_id", F.col("for_franchise").alias("franchise_name"), "pos")
        .agg(F.count(F.lit(1)).alias("n_targets"))
    )
    return (
        strength_ops.positional_strength(ranked, franchise=franchise_name)
        .join(trade_ops.worst_starter(ranked), key, "left")
        .join(targets, key, "left")
        .select(
            *key,
            "pos_value",
            "worst_value",
            "best_value",
            "worst_starter_ecr",
            F.coalesce("n_targets", F.lit(0)).cast("bigint").alias("n_targets"),
        )
    )


def publish_report(report: DataFrame, out_dir: str) -> None:
    """Write ``report`` under ``out_dir`` as the current one.

    It takes the place of an earlier report in one step, once it is complete;
    the earlier files stay until their owner removes them.
    """
    write_table(report, f"{out_dir}/run={time.time_ns()}")


def current_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The report published last under ``out_dir``."""
    runs = spark.read.parquet(out_dir)
    return runs.where(F.col("run") == runs.agg(F.max("run")).first()[0]).drop("run")
