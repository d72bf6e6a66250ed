"""Reports written by the batch jobs equal the queries they stand for."""

from __future__ import annotations

import tempfile

import pytest
from compare import assert_same_rows, data_dir
from pyspark.sql import functions as F

from rosterlab.plans import analyser, calculator, jobs, season_report


def _read(spark, path, like):
    return spark.read.parquet(path).select(*like.columns)


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.001")


def test_analyser_reports_equal_their_queries(spark, tables):
    out = tempfile.mkdtemp(prefix="rosterlab-analyser-")
    paths = analyser.write_analyser_reports(spark, tables, f"{out}/run")
    expected = {
        "depth_chart": jobs.depth_chart(spark, tables),
        "strength": jobs.positional_strength(spark, tables),
        "strength_starters": jobs.positional_strength_starters(spark, tables),
        "trade_targets": jobs.trade_targets(spark, tables),
        "trade_away": jobs.trade_away_bench(spark, tables),
        "top_free_agents": jobs.top_free_agents(spark, tables),
        "draft_picks": jobs.league_draft_picks(spark, tables),
    }
    for name, query in expected.items():
        assert_same_rows(_read(spark, paths[name], query), query.toPandas())


def test_strict_analyser_reports(spark, tables):
    out = tempfile.mkdtemp(prefix="rosterlab-strict-")
    paths = analyser.write_analyser_reports(spark, tables, f"{out}/run", options=analyser.STRICT)
    assert "draft_picks" not in paths
    targets = jobs.trade_targets_strict(spark, tables)
    away = jobs.trade_away_consensus(spark, tables)
    assert_same_rows(_read(spark, paths["trade_targets"], targets), targets.toPandas())
    assert_same_rows(_read(spark, paths["trade_away"], away), away.toPandas())


def test_chosen_leagues_only(spark, tables):
    full = jobs.positional_strength(spark, tables)
    first_two = full.select("league_id").distinct().orderBy("league_id").limit(2)
    leagues = [r[0] for r in first_two.collect()]
    scoped = analyser.roster_analyser_reports(spark, tables, league_ids=leagues)
    assert_same_rows(scoped, full.where(F.col("league_id").isin(leagues)).toPandas())


def test_rerun_with_overwrite_replaces_reports(spark, tables):
    out = tempfile.mkdtemp(prefix="rosterlab-rerun-")
    first = analyser.write_analyser_reports(spark, tables, f"{out}/run")
    with pytest.raises(Exception):
        analyser.write_analyser_reports(spark, tables, f"{out}/run")
    again = analyser.write_analyser_reports(spark, tables, f"{out}/run", mode="overwrite")
    strength = jobs.positional_strength(spark, tables)
    assert_same_rows(_read(spark, again["strength"], strength), strength.toPandas())
    assert first == again


def test_calculator_and_season_outputs(spark, tables):
    out = tempfile.mkdtemp(prefix="rosterlab-calc-")
    paths = calculator.write_trade_calculator(spark, tables, f"{out}/calc")
    leagues = jobs.trade_package_value(spark, tables).select("league_id").distinct()
    assets = jobs.team_assets(spark, tables).join(leagues, "league_id", "left_semi")
    assert_same_rows(_read(spark, paths["team_assets"], assets), assets.toPandas())

    season_paths, standing = season_report.write_season_report(
        spark, tables, f"{out}/season", display_labels=True
    )
    weekly = jobs.weekly_lineup_points(spark, tables)
    mvps = jobs.positional_mvps(spark, tables)
    assert_same_rows(_read(spark, season_paths["weekly"], weekly), weekly.toPandas())
    assert_same_rows(_read(spark, season_paths["mvps"], mvps), mvps.toPandas())
    assert_same_rows(standing, jobs.standings(spark, tables).toPandas())
    labels = spark.read.parquet(season_paths["standings_display"]).columns
    assert "Missed Potential pct" in labels and "Franchise Name" in labels


def test_season_report_stores_scores_with_their_lineups(spark, tables):
    out = tempfile.mkdtemp(prefix="rosterlab-season-")
    paths, _ = season_report.write_season_report(spark, tables, f"{out}/run")
    scores = spark.read.parquet(paths["scores"])
    best = scores.groupBy("league_id", "sim", "week", "franchise_id").agg(
        F.coalesce(F.sum("best_points"), F.lit(0.0)).alias("potential_points")
    )
    weekly = jobs.weekly_lineup_points(spark, tables).select(*best.columns)
    assert_same_rows(best, weekly.toPandas())
