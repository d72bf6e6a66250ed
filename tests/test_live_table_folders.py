"""Live tables take few folders, however many leagues and seasons they hold."""

from __future__ import annotations

import os
import tempfile

import pytest
from compare import assert_same_rows, data_dir
from pyspark.sql import functions as F

from rosterlab.plans import jobs
from rosterlab.sources.tables import Snapshot
from rosterlab.streaming.scores import ScoreTables

#: Live table and the batch report that it equals.
LIVE = {
    "standings": jobs.standings,
    "results": jobs.weekly_matchup_results,
    "mvps": jobs.positional_mvps,
    "weekly": jobs.weekly_lineup_points,
}


@pytest.mark.parametrize("name", LIVE)
def test_groups_of_seasons_share_a_folder(spark, name):
    tables_dir = data_dir("sf0.001")
    snap = Snapshot(spark, tables_dir)
    root = tempfile.mkdtemp(prefix="rosterlab-groups-")
    tables = ScoreTables(spark, root, snap.slots(), snap.matchups(), (name,), season_folders=False)
    tables.create()
    late = F.col("week") > 6
    tables.apply_batch(snap.roster_scores().where(~late))
    tables.apply_batch(snap.roster_scores().where(late))
    assert_same_rows(tables.read(name), LIVE[name](spark, tables_dir).toPandas())
    for path in tables.paths.values():
        folders = [f for f in os.listdir(path) if "=" in f]
        assert folders and all(f.startswith("season_group=") for f in folders)


@pytest.mark.parametrize("name", LIVE)
def test_several_tasks_write_a_small_table(spark, name):
    snap = Snapshot(spark, data_dir("sf0.001"))
    root = tempfile.mkdtemp(prefix="rosterlab-writers-")
    tables = ScoreTables(spark, root, snap.slots(), snap.matchups(), (name,), season_folders=False)
    tables.create()
    tables.apply_batch(snap.roster_scores())
    for path in tables.paths.values():
        files = [f for _, _, found in os.walk(path) for f in found if f.startswith("part-")]
        # The empty table's one file is written by the first task.
        assert len({f.split("-")[1] for f in files} - {"00000"}) > 1
