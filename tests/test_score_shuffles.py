"""Season reports move the score table, their largest input, only once."""

from __future__ import annotations

import pytest
from compare import data_dir

from rosterlab.operators import season
from rosterlab.plans import jobs

#: Shuffles of each report's plan when its small tables are broadcast.
SHUFFLES = {
    "weekly_lineup_points": 1,
    "player_season_totals": 1,
    "positional_mvps": 1,
    "best_flex_lineups": 1,
    "weekly_matchup_results": 2,
    "schedule_adjusted_ratings": 3,
    "season_summary": 2,
    "sim_season_outlook": 3,
    "standings": 2,
    "all_play_records": 2,
    "missed_points_weekly": 1,
}


@pytest.mark.parametrize("name", SHUFFLES)
def test_rows_are_shuffled_once(spark, name):
    plan = getattr(jobs, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == SHUFFLES[name]


def test_stored_scores_are_added_up_without_a_sort(spark):
    scores = jobs.snapshot(spark, data_dir("sf0.001")).roster_scores()
    totals = season.player_season_totals(scores, deduplicated=True)
    plan = totals._jdf.queryExecution().executedPlan().toString()
    # Plans show the first steps last.
    before_shuffle = plan.rsplit("Exchange hashpartitioning", 1)[1]
    assert "HashAggregate" in before_shuffle and "Sort" not in before_shuffle
