"""Report files round-trip exactly, and plans stay on the JVM and prune scans."""

from __future__ import annotations

import tempfile

from compare import assert_same_rows, data_dir

from rosterlab import schemas
from rosterlab.plans import jobs
from rosterlab.sources.reports import read_csv, read_json, relabel, write_csv, write_json
from rosterlab.sources.tables import MissingColumnsError, Snapshot, conform


def test_csv_and_json_round_trip_awkward_text(spark):
    # Franchise names made up for the test, covering what CSV mangles.
    rows = [
        ("600000000000000000001", "  Leading and trailing  ", "QB", 1.0, 0.5, 2.25),
        ("600000000000000000002", 'Comma, "quotes"', "RB", None, None, None),
        ("600000000000000000003", "", "WR", 0.1, 0.1, 1e20),
        ("600000000000000000004", None, None, -0.0, 3.0, 4.0),
        ("600000000000000000005", "Zürich 東京 🏈", "TE", 1 / 3, 0.0, 7.0),
    ]
    df = spark.createDataFrame(rows, schemas.STRENGTH_REPORT)
    out = tempfile.mkdtemp(prefix="rosterlab-files-")
    write_csv(df, f"{out}/csv")
    write_json(df, f"{out}/json")
    expected = df.toPandas()
    assert_same_rows(read_csv(spark, f"{out}/csv", schemas.STRENGTH_REPORT), expected)
    assert_same_rows(read_json(spark, f"{out}/json", schemas.STRENGTH_REPORT), expected)


def test_csv_binds_columns_by_header_name(spark):
    df = spark.createDataFrame(
        [("L1", "A", "QB", 1.0, 0.5, 2.0)], schemas.STRENGTH_REPORT
    ).select("best_value", "pos", "league_id", "franchise_name", "worst_value", "pos_value")
    out = tempfile.mkdtemp(prefix="rosterlab-files-")
    write_csv(df, f"{out}/csv")
    (row,) = read_csv(spark, f"{out}/csv", schemas.STRENGTH_REPORT).collect()
    assert (row.league_id, row.pos_value, row.best_value) == ("L1", 1.0, 2.0)


def test_display_labels(spark):
    df = spark.createDataFrame([("A", 3)], "franchise_name string, h2h_wins bigint")
    labelled = relabel(df, {"franchise_name": "Franchise Name"})
    assert labelled.columns == ["Franchise Name", "h2h_wins"]


def test_missing_column_is_named(spark):
    df = spark.createDataFrame([("QB",)], "pos string")
    try:
        conform(df, "slots")
    except MissingColumnsError as err:
        assert "n_slots" in str(err)
    else:
        raise AssertionError("missing column not reported")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_has_no_python_and_prunes_the_roster_scan(spark):
    plan = _plan(jobs.positional_strength(spark, data_dir("sf0.001")))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "BatchEvalPython" not in plan
    roster_scans = [line for line in plan.splitlines() if "rosters.parquet" in line]
    assert roster_scans
    for line in roster_scans:
        for unused in ["pulled_at", "franchise_id", "player_name", "team", "age"]:
            assert f"{unused}:" not in line and f"{unused}#" not in line
        assert "EqualTo(season,2021)" in line


def test_season_plans_have_no_python(spark):
    for name in ["standings", "positional_mvps", "top_free_agents", "trade_targets"]:
        plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
        assert "Python" not in plan, name


def test_snapshot_scopes_the_season(spark):
    snap = Snapshot(spark, data_dir("sf0.001"), season=1999)
    assert snap.rosters().count() == 0


def test_no_product_joins_outside_the_full_free_agent_list(spark):
    tables = data_dir("sf0.001")
    for name in ["positional_strength", "trade_targets", "top_free_agents",
                 "free_agent_upgrades", "trade_package_value", "standings",
                 "draft_pick_values", "player_ownership"]:
        df = getattr(jobs, name)(spark, tables)
        df.collect()
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, name


def test_player_lookup_is_broadcast_not_shuffled_with_rosters(spark):
    df = jobs.depth_chart(spark, data_dir("sf0.001"))
    df.collect()
    plan = _plan(df)
    # The roster rows meet the player-level lookup in a broadcast join.
    assert "BroadcastHashJoin [player_id" in plan
    assert "SortMergeJoin [player_id" not in plan
