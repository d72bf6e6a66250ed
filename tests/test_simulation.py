"""Simulated seasons: certain outcomes by hand, and laws over stored tables."""

from __future__ import annotations

import pytest
from compare import data_dir

from rosterlab.operators.simulation import simulate_league_seasons
from rosterlab.plans import jobs


def test_players_with_one_score_give_a_certain_season(spark):
    # Made-up league: A starts its better quarterback (20 beats 5), B has 10 points, C nobody with scores.
    rosters = spark.createDataFrame(
        [("L", 1, "a1", "QB"), ("L", 1, "a2", "QB"), ("L", 2, "b1", "QB"), ("L", 2, "b2", "K"), ("L", 3, "c1", "QB")],
        "league_id string, franchise_id int, player_id string, pos string",
    )
    nan = float("nan")
    scores = spark.createDataFrame(
        [("X", 1, 1, "a1", 20.0), ("X", 1, 1, "a1", 20.0), ("X", 1, 2, "a1", None), ("X", 1, 3, "a1", nan),
         ("X", 1, 1, "a2", 5.0), ("X", 1, 1, "b1", 10.0), ("X", 1, 1, "b2", 99.0)],
        "league_id string, sim int, week int, player_id string, projected_score double",
    )
    games = [(1, 1, 2), (1, 2, 1), (2, 1, 3), (2, 3, 1), (3, 2, 3), (3, 3, 2)]
    # The second simulation's schedule must not count.
    matchups = spark.createDataFrame(
        [("L", sim, week, me, f"F{me}", other, f"F{other}") for sim in (4, 5) for week, me, other in games],
        "league_id string, sim int, week int, franchise_id int, franchise_name string, opponent_id int, opponent_name string",
    )
    slots = spark.createDataFrame([("QB", 1)], "pos string, n_slots int")
    got = simulate_league_seasons(rosters, scores, matchups, slots, n_seasons=5).collect()
    assert sorted(tuple(r) for r in got) == [
        ("L", 1, "F1", 2.0, 40.0, 1.0), ("L", 2, "F2", 1.0, 20.0, 0.0), ("L", 3, "F3", 0.0, 0.0, 0.0),
    ]


def test_title_shares_sum_to_one_and_the_seed_decides(spark):
    tables = data_dir("sf0.001")
    first = jobs.simulate_league_seasons(spark, tables, n_seasons=20).toPandas()
    again = jobs.simulate_league_seasons(spark, tables, n_seasons=20).toPandas()
    for total in first.groupby("league_id").title_share.sum():
        assert total == pytest.approx(1.0)
    key = ["league_id", "franchise_id"]
    assert first.sort_values(key).avg_wins.tolist() == again.sort_values(key).avg_wins.tolist()


def test_lineups_are_not_copied_for_each_season(spark):
    plan = jobs.simulate_league_seasons(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan
