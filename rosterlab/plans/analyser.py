"""The roster analyser as one batch job over every franchise of every league.

One run loads and ranks all rosters once, stores the depth chart, and writes
every report from the stored depth chart:

* ``depth_chart``: ranked rosters, in season folders, clustered by league;
* ``strength`` and ``strength_starters``: positional strength reports;
* ``trade_targets``: targets for every franchise (strict rule optional);
* ``trade_away``: five players per franchise (bench or consensus rule);
* ``top_free_agents``: ten per league;
* ``draft_picks``: each league's future picks (standard variant only).

The depth chart is written once and read back, so the reports do not rerun
the enrichment joins and a lost executor only re-reads stored files. A
league's reports depend on that league's rows and the player-level feeds
only, so adding or removing other leagues leaves them unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlab import schemas
from rosterlab.functions.columns import require_not_null
from rosterlab.operators import depth as depth_ops
from rosterlab.operators import picks as pick_ops
from rosterlab.operators import strength as strength_ops
from rosterlab.operators import trades as trade_ops
from rosterlab.operators import values as value_ops
from rosterlab.operators import waivers as waiver_ops
from rosterlab.plans.workspace import materialize, run_folder, write_table
from rosterlab.sources.tables import DEFAULT_SEASON, Snapshot, scope_leagues


@dataclass(frozen=True)
class AnalyserOptions:
    """Which rules the analyser applies.

    ``strict_targets`` drops all targets at a position where one starter is
    unranked; ``consensus_trade_away`` lists players outside both starting
    ranges (starters included) instead of bench players outside the dynasty
    range; ``with_draft_picks`` also writes each league's picks.
    """

    strict_targets: bool = False
    consensus_trade_away: bool = False
    with_draft_picks: bool = True


STANDARD = AnalyserOptions()
STRICT = AnalyserOptions(strict_targets=True, consensus_trade_away=True, with_draft_picks=False)


def load_ranked_rosters(
    snap: Snapshot, league_ids: list[str] | None = None
) -> DataFrame:
    """Checked rosters of the chosen leagues, enriched and ranked."""
    # Checked first: a row without a league would pass a choice of leagues unseen.
    rosters = scope_leagues(
        require_not_null(snap.rosters(), "rosters", ["league_id", "franchise_name"]), league_ids
    )
    enriched = value_ops.enrich_rosters(
        rosters, snap.player_ids(), snap.market_values(), snap.rankings()
    )
    return depth_ops.depth_chart(enriched, snap.slots())


def write_analyser_reports(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    season: int = DEFAULT_SEASON,
    league_ids: list[str] | None = None,
    options: AnalyserOptions = STANDARD,
    mode: str = "errorifexists",
) -> dict[str, str]:
    """Run the analyser and write its reports under ``out_dir``.

    Reports that already exist there are an error unless ``mode`` is
    ``"overwrite"``, which replaces them (a rerun on the same inputs writes
    identical reports). Returns the path of each written report.
    """
    snap = Snapshot(spark, tables_dir, season)
    paths = {name: f"{out_dir}/{name}" for name in _report_names(options)}

    ranked = load_ranked_rosters(snap, league_ids).withColumn(
        "season", F.lit(season).cast("int")
    )
    stored = materialize(
        spark,
        ranked,
        paths["depth_chart"],
        partition_by=["season"],
        cluster_by=["league_id"],
        mode=mode,
    ).drop("season")

    write_table(
        strength_ops.positional_strength(stored),
        paths["strength"],
        cluster_by=["league_id"],
        mode=mode,
    )
    write_table(
        strength_ops.positional_strength(stored, starters_only=True),
        paths["strength_starters"],
        cluster_by=["league_id"],
        mode=mode,
    )
    write_table(
        trade_ops.trade_targets(stored, skip_nulls=not options.strict_targets),
        paths["trade_targets"],
        cluster_by=["league_id"],
        mode=mode,
    )
    away = (
        trade_ops.trade_away_consensus(stored)
        if options.consensus_trade_away
        else trade_ops.trade_away_bench(stored)
    )
    write_table(away, paths["trade_away"], cluster_by=["league_id"], mode=mode)

    rosters = scope_leagues(snap.rosters(), league_ids)
    pool = waiver_ops.free_agent_pool(
        snap.players(), snap.player_ids(), snap.market_values(), snap.slots()
    )
    write_table(
        waiver_ops.top_free_agents(pool, rosters),
        paths["top_free_agents"],
        cluster_by=["league_id"],
        mode=mode,
    )
    if options.with_draft_picks:
        write_table(
            pick_ops.league_draft_picks(snap.draft_picks(), league_ids),
            paths["draft_picks"],
            cluster_by=["league_id"],
            mode=mode,
        )
    return paths


def _report_names(options: AnalyserOptions) -> list[str]:
    names = [
        "depth_chart",
        "strength",
        "strength_starters",
        "trade_targets",
        "trade_away",
        "top_free_agents",
    ]
    return names + (["draft_picks"] if options.with_draft_picks else [])


def read_strength_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a written strength report back with its declared schema."""
    return spark.read.schema(schemas.STRENGTH_REPORT).parquet(path)


def roster_analyser_reports(
    spark: SparkSession,
    tables_dir: str,
    season: int = DEFAULT_SEASON,
    league_ids: list[str] | None = None,
) -> DataFrame:
    """Write all analyser reports for a new run; return the strength report."""
    out = run_folder(spark, "roster_analyser")
    paths = write_analyser_reports(spark, tables_dir, out, season, league_ids, STANDARD)
    return read_strength_report(spark, paths["strength"])


def strict_roster_analyser_reports(
    spark: SparkSession,
    tables_dir: str,
    season: int = DEFAULT_SEASON,
    league_ids: list[str] | None = None,
) -> DataFrame:
    """The strict variant: strict targets and the consensus trade-away list."""
    out = run_folder(spark, "strict_roster_analyser")
    paths = write_analyser_reports(spark, tables_dir, out, season, league_ids, STRICT)
    return read_strength_report(spark, paths["strength"])
