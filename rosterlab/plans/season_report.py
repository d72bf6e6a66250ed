"""The season report as one batch job over every league and simulated season.

The job drops redelivered score rows once and stores the distinct scores,
computes weekly lineup points from them and stores those, and derives the
standings and the positional MVPs from the stored tables. With display labels on,
the standings file carries the reader-facing headers; values are unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlab.operators import season as season_ops
from rosterlab.plans.workspace import materialize, run_folder, write_table
from rosterlab.sources.reports import relabel
from rosterlab.sources.tables import Snapshot

#: Score columns the season report uses.
SCORE_COLUMNS = [
    "franchise_id",
    "franchise_name",
    "player_name",
    "pos",
    "projected_score",
    "is_starter",
]

#: Reader-facing headers of the standings file, by column.
STANDINGS_LABELS = {
    "franchise_name": "Franchise Name",
    "h2h_wins": "Wins",
    "points_for": "Points For",
    "potential_points": "Potential Points For",
    "missed_potential": "Missed Potential pct",
}


def write_season_report(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    display_labels: bool = False,
    mode: str = "errorifexists",
) -> tuple[dict[str, str], DataFrame]:
    """Write weekly lineup points, standings and MVPs; return paths and standings.

    Existing outputs under ``out_dir`` are an error unless ``mode`` is
    ``"overwrite"``.
    """
    snap = Snapshot(spark, tables_dir)
    paths = {name: f"{out_dir}/{name}" for name in ["scores", "weekly", "standings", "mvps"]}
    # Copies are dropped and lineups chosen once, where a season's rows lie
    # together. Both the lineups and the season totals then add up the stored
    # scores, mostly before these are shuffled again.
    distinct = season_ops.distinct_scores(snap.roster_scores(), SCORE_COLUMNS)
    scores = materialize(
        spark,
        season_ops.lineup_scores(distinct, snap.slots()),
        paths["scores"],
        mode=mode,
    )
    weekly = materialize(
        spark,
        season_ops.lineup_totals(scores),
        paths["weekly"],
        cluster_by=["league_id", "sim"],
        mode=mode,
    )
    standing = season_ops.standings(season_ops.season_summary(weekly, snap.matchups()))
    stored = materialize(
        spark, standing, paths["standings"], cluster_by=["league_id", "sim"], mode=mode
    )
    if display_labels:
        paths["standings_display"] = f"{out_dir}/standings_display"
        write_table(relabel(stored, STANDINGS_LABELS), paths["standings_display"], mode=mode)
    totals = season_ops.player_season_totals(scores, deduplicated=True)
    write_table(
        season_ops.positional_mvps(totals),
        paths["mvps"],
        cluster_by=["league_id", "sim"],
        mode=mode,
    )
    return paths, stored


def season_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the season report for a new run, display labels on; return standings."""
    _, standing = write_season_report(
        spark, tables_dir, run_folder(spark, "season_report"), display_labels=True
    )
    return standing
