"""Keep current roster and draft-pick tables up to date from snapshots.

Both tables are split by season and league. An update replaces whole leagues in
one step (:mod:`rosterlab.plans.versions`): readers see each league either as it
was before or as it is after. Applying the same snapshot again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlab import schemas
from rosterlab.operators.picks import PICK_KEY
from rosterlab.plans.versions import create_table, read_current, replace_leagues
from rosterlab.plans.workspace import run_folder
from rosterlab.sources.tables import Snapshot


def apply_roster_snapshot(snapshot: DataFrame, path: str) -> None:
    """Replace each snapshot league's rows in the current roster table.

    Feed copies (one ``roster_ord``) are written once. Every league of the
    snapshot is replaced as a whole, rows of earlier seasons included; other
    leagues keep their rows.
    """
    replace_leagues(snapshot.sparkSession, snapshot.dropDuplicates(["roster_ord"]), path)


def apply_draft_pick_batch(batch: DataFrame, path: str) -> None:
    """Update picks already in the table and insert new ones, by pick key.

    A pick stays the same pick when a later season's snapshot lists it. Stored
    picks that the batch doesn't mention stay.
    """
    spark = batch.sparkSession
    picks = batch.dropDuplicates(PICK_KEY)
    stored = read_current(spark, path, schemas.DRAFT_PICKS)
    kept = stored.join(picks.select("league_id").distinct(), "league_id", "left_semi").join(
        picks, PICK_KEY, "left_anti"
    )
    replace_leagues(spark, kept.unionByName(picks.select(*schemas.DRAFT_PICKS.fieldNames())), path)


def upsert_roster_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stored roster snapshot to a new, empty current-roster table."""
    path = f"{run_folder(spark, 'current_rosters')}/rosters"
    create_table(spark, path, schemas.ROSTERS)
    apply_roster_snapshot(Snapshot(spark, tables_dir).table("rosters"), path)
    return read_current(spark, path, schemas.ROSTERS)


def upsert_draft_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stored draft picks as one batch to a new, empty pick table."""
    path = f"{run_folder(spark, 'current_draft_picks')}/draft_picks"
    create_table(spark, path, schemas.DRAFT_PICKS)
    apply_draft_pick_batch(Snapshot(spark, tables_dir).table("draft_picks"), path)
    return read_current(spark, path, schemas.DRAFT_PICKS)


#: Reference SQL (DuckDB) for the current roster table after one snapshot.
CURRENT_ROSTERS_SQL = """
SELECT league_id, season, franchise_id, franchise_name, player_id, player_name, pos, team,
       age, roster_ord, pulled_at
FROM (SELECT DISTINCT ON (roster_ord) * FROM rosters)
"""

#: Reference SQL (DuckDB) for the pick table after one batch.
CURRENT_DRAFT_PICKS_SQL = """
SELECT league_id, season, pick_season, pick_round, original_franchise_id, franchise_id,
       franchise_name
FROM (SELECT DISTINCT ON (league_id, pick_season, pick_round, original_franchise_id) *
      FROM draft_picks)
"""
