"""Season reports give a large score table more tasks, each small enough to sort in memory."""

from __future__ import annotations

import pytest
from compare import data_dir

from rosterlab.operators import season
from rosterlab.plans import jobs

REPORTS = [
    "positional_mvps",
    "weekly_matchup_results",
    "schedule_adjusted_ratings",
    "season_summary",
    "sim_season_outlook",
    "standings",
    "all_play_records",
    "missed_points_weekly",
]


@pytest.mark.parametrize("name", REPORTS)
def test_more_rows_get_more_tasks(spark, name, monkeypatch):
    monkeypatch.setattr(season, "ROWS_PER_TASK", 200)
    tables_dir = data_dir("sf0.001")
    tasks = jobs.snapshot(spark, tables_dir).roster_scores().count() // 200
    plan = getattr(jobs, name)(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert tasks > 8 and f", {tasks}), REPARTITION_BY_NUM" in plan


#: Reports that are built on weekly lineups.
LINEUP_REPORTS = [
    "schedule_adjusted_ratings",
    "season_summary",
    "sim_season_outlook",
    "standings",
    "all_play_records",
    "missed_points_weekly",
]


@pytest.mark.parametrize("name", LINEUP_REPORTS)
def test_very_many_rows_are_not_sorted_before_the_shuffle(spark, name, monkeypatch):
    monkeypatch.setattr(season, "ROWS_PER_TASK", 10)
    tables_dir = data_dir("sf0.001")
    assert jobs.snapshot(spark, tables_dir).roster_scores().count() // 10 > 200
    plan = getattr(jobs, name)(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert ", 200), REPARTITION_BY_NUM" in plan
