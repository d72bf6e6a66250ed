"""Live season tables: replayed batches, late rows and redelivered rows."""

from __future__ import annotations

import tempfile

from compare import assert_same_rows, data_dir
from pyspark.sql import functions as F

from rosterlab.operators import season as season_ops
from rosterlab.sources.tables import Snapshot
from rosterlab.streaming.scores import ScoreTables, run_until_caught_up


def _tables(spark, snap):
    root = tempfile.mkdtemp(prefix="rosterlab-live-")
    tables = ScoreTables(spark, root, snap.slots(), snap.matchups())
    tables.create()
    return tables


def test_batches_in_any_split_and_replays_give_the_batch_report(spark):
    snap = Snapshot(spark, data_dir("sf0.001"))
    scores = snap.roster_scores()
    tables = _tables(spark, snap)
    cut = scores.agg(F.percentile_approx("loaded_at", 0.3)).first()[0]
    early = scores.where(F.col("loaded_at") <= cut)
    late = scores.where(F.col("loaded_at") > cut)
    tables.apply_batch(early, 0)
    tables.apply_batch(late, 1)
    tables.apply_batch(late, 1)  # the same batch replayed after a stop
    weekly = season_ops.weekly_lineup_points(scores, snap.slots())
    summary = season_ops.season_summary(weekly, snap.matchups())
    assert_same_rows(
        tables.read("scores"), scores.dropDuplicates(season_ops.SCORE_KEY).toPandas()
    )
    assert_same_rows(tables.read("weekly"), weekly.toPandas())
    assert_same_rows(tables.read("standings"), season_ops.standings(summary).toPandas())
    assert_same_rows(
        tables.read("results"),
        season_ops.weekly_matchup_results(weekly, snap.matchups()).toPandas(),
    )
    totals = season_ops.player_season_totals(scores)
    assert_same_rows(tables.read("mvps"), season_ops.positional_mvps(totals).toPandas())


def test_file_stream_resumes_from_its_checkpoint(spark):
    snap = Snapshot(spark, data_dir("sf0.001"))
    scores = snap.roster_scores()
    root = tempfile.mkdtemp(prefix="rosterlab-stream-")
    tables = ScoreTables(spark, f"{root}/tables", snap.slots(), snap.matchups(), ("weekly",))
    tables.create()
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    cut = scores.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    scores.where(F.col("loaded_at") <= cut).coalesce(2).write.parquet(landing)
    run_until_caught_up(tables, landing, checkpoint, max_files_per_trigger=1)
    scores.where(F.col("loaded_at") > cut).coalesce(2).write.mode("append").parquet(landing)
    run_until_caught_up(tables, landing, checkpoint, max_files_per_trigger=1)
    run_until_caught_up(tables, landing, checkpoint, max_files_per_trigger=1)
    weekly = season_ops.weekly_lineup_points(scores, snap.slots())
    assert_same_rows(tables.read("weekly"), weekly.toPandas())


def test_batch_replayed_after_a_stop_between_append_and_refresh(spark):
    snap = Snapshot(spark, data_dir("sf0.001"))
    scores = snap.roster_scores()
    tables = _tables(spark, snap)
    # A stop after the batch's rows were stored but before the tables were refreshed.
    scores.dropDuplicates(season_ops.SCORE_KEY).write.mode("append").partitionBy(
        "league_id", "sim"
    ).parquet(tables.paths["scores"])
    tables.apply_batch(scores, 0)
    weekly = season_ops.weekly_lineup_points(scores, snap.slots())
    assert_same_rows(tables.read("weekly"), weekly.toPandas())
    assert tables.read("scores").count() == scores.dropDuplicates(season_ops.SCORE_KEY).count()
