"""Current roster and pick tables: replace by league, update and insert by pick."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from compare import assert_same_rows

from rosterlab import schemas
from rosterlab.plans import upserts, versions

WHEN = dt.datetime(2021, 9, 1, 12, 0)


def _rosters(spark, rows):
    # Made-up leagues, franchises and players.
    return spark.createDataFrame(
        [(lg, 2021, 1, "Team", pid, pid.upper(), "QB", "CLB", 25.0, ordinal, WHEN)
         for lg, pid, ordinal in rows],
        schemas.ROSTERS,
    )


def test_roster_snapshot_replaces_whole_leagues(spark):
    path = f"{tempfile.mkdtemp(prefix='rosterlab-current-')}/rosters"
    upserts.create_table(spark, path, schemas.ROSTERS)
    first = _rosters(spark, [("L1", "a", 1), ("L1", "b", 2), ("L1", "b", 2), ("L2", "c", 3)])
    upserts.apply_roster_snapshot(first, path)
    upserts.apply_roster_snapshot(first, path)
    current = upserts.read_current(spark, path, schemas.ROSTERS)
    assert sorted(r.roster_ord for r in current.collect()) == [1, 2, 3]

    upserts.apply_roster_snapshot(_rosters(spark, [("L1", "d", 4)]), path)
    current = upserts.read_current(spark, path, schemas.ROSTERS)
    assert sorted((r.league_id, r.player_id) for r in current.collect()) == [
        ("L1", "d"), ("L2", "c"),
    ]


def _picks(spark, rows):
    return spark.createDataFrame(
        [("L1", 2021, season, rnd, orig, owner, f"Team {owner}")
         for season, rnd, orig, owner in rows],
        schemas.DRAFT_PICKS,
    )


def test_pick_batches_update_and_insert_by_pick(spark):
    root = tempfile.mkdtemp(prefix="rosterlab-picks-")
    path = f"{root}/picks"
    upserts.create_table(spark, path, schemas.DRAFT_PICKS)
    upserts.apply_draft_pick_batch(_picks(spark, [(2022, 1, 1, 1), (2022, 1, 2, 2)]), path)
    # Pick (2022, 1, 2) changes owner; pick (2023, 1, 1) is new.
    batch = _picks(spark, [(2022, 1, 2, 1), (2023, 1, 1, 1)])
    upserts.apply_draft_pick_batch(batch, path)
    upserts.apply_draft_pick_batch(batch, path)
    expected = _picks(spark, [(2022, 1, 1, 1), (2022, 1, 2, 1), (2023, 1, 1, 1)])
    assert_same_rows(upserts.read_current(spark, path, schemas.DRAFT_PICKS), expected.toPandas())


def test_a_pick_stays_one_pick_in_the_next_season(spark):
    root = tempfile.mkdtemp(prefix="rosterlab-picks-")
    path = f"{root}/picks"
    upserts.create_table(spark, path, schemas.DRAFT_PICKS)
    first = _picks(spark, [(2023, 1, 1, 1), (2023, 1, 2, 2)])
    upserts.apply_draft_pick_batch(first, path)
    later = _picks(spark, [(2023, 1, 1, 2)]).replace(2021, 2022, ["season"])
    upserts.apply_draft_pick_batch(later, path)
    current = upserts.read_current(spark, path, schemas.DRAFT_PICKS).collect()
    assert sorted((r.original_franchise_id, r.franchise_id) for r in current) == [(1, 2), (2, 2)]


def test_next_season_replaces_a_leagues_earlier_roster(spark):
    path = f"{tempfile.mkdtemp(prefix='rosterlab-current-')}/rosters"
    upserts.create_table(spark, path, schemas.ROSTERS)
    upserts.apply_roster_snapshot(_rosters(spark, [("L1", "a", 1), ("L2", "c", 3)]), path)
    upserts.apply_roster_snapshot(_rosters(spark, [("L1", "d", 4)]).replace(2021, 2022, ["season"]), path)
    current = upserts.read_current(spark, path, schemas.ROSTERS).collect()
    assert sorted((r.league_id, r.season, r.player_id) for r in current) == [("L1", 2022, "d"), ("L2", 2021, "c")]


@pytest.mark.parametrize("stop", ["write_table", "publish"])
def test_a_stopped_update_leaves_every_league_as_it_was(spark, monkeypatch, stop):
    path = f"{tempfile.mkdtemp(prefix='rosterlab-current-')}/rosters"
    versions.create_table(spark, path, schemas.ROSTERS)
    upserts.apply_roster_snapshot(_rosters(spark, [("L1", "a", 1), ("L2", "b", 2), ("L3", "c", 3)]), path)
    update = _rosters(spark, [("L1", "d", 4), ("L2", "e", 5)])
    write = versions.write_table

    def stopped(rows, target, *args, **kwargs):
        if stop == "write_table":  # the rows of one league are there, those of the other aren't
            write(rows.where("league_id = 'L1'"), target, *args, **kwargs)
        raise RuntimeError("stopped")

    def players():
        current = upserts.read_current(spark, path, schemas.ROSTERS).collect()
        return sorted((r.league_id, r.player_id) for r in current)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(versions, stop, stopped)
        upserts.apply_roster_snapshot(update, path)
    assert players() == [("L1", "a"), ("L2", "b"), ("L3", "c")]
    upserts.apply_roster_snapshot(update, path)
    assert players() == [("L1", "d"), ("L2", "e"), ("L3", "c")]


def test_rows_lie_in_folders_by_season_and_league(spark):
    path = f"{tempfile.mkdtemp(prefix='rosterlab-current-')}/rosters"
    versions.create_table(spark, path, schemas.ROSTERS)
    upserts.apply_roster_snapshot(_rosters(spark, [("L1", "a", 1)]), path)
    (file,) = spark.read.parquet(f"{path}/rows").inputFiles()
    assert "/season=2021/league_id=L1/" in file
