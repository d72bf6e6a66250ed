"""Every problem of a schedule is found in one pass over its rows."""

from __future__ import annotations

from rosterlab.operators.season import schedule_consistency


def test_problems_by_hand_in_one_pass(spark):
    # Made-up week: 1 and 2 mirror each other, 3 plays itself, 4 names 1, and 5 is booked twice.
    games = [(1, 2), (2, 1), (3, 3), (4, 1), (5, 6), (6, 5), (5, 7)]
    matchups = spark.createDataFrame(
        [("L", 1, 1, me, other) for me, other in games],
        "league_id string, sim int, week int, franchise_id int, opponent_id int",
    )
    found = schedule_consistency(matchups)
    assert sorted((r.franchise_id, r.opponent_id, r.problem) for r in found.collect()) == [
        (3, 3, "self_play"),
        (4, 1, "no_mirror"),
        (5, 6, "double_booked"),
        (5, 7, "double_booked"),
        (5, 7, "no_mirror"),
    ]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Union" not in plan
