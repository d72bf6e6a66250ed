"""Schedule-adjusted ratings and value tiers, by hand and against all splits.

All leagues, players and values are made up for the tests.
"""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from compare import data_dir

from rosterlab import schemas
from rosterlab.operators.ratings import schedule_adjusted_ratings
from rosterlab.operators.tiers import tier_floors, value_tiers
from rosterlab.plans import jobs

WEEKLY = (
    "league_id string, sim int, week int, franchise_id int, franchise_name string, points_for double, potential_points double"
)


def season(league, points, games):
    """Rows of weekly points and of both sides of every game."""
    weekly = [(league, 1, week, team, f"T{team}", p, p) for (week, team), p in points.items()]
    sides = [
        (league, 1, week, a, f"T{a}", b, f"T{b}") for week, x, y in games for a, b in ((x, y), (y, x))
    ]
    return weekly, sides


def test_a_hard_schedule_raises_the_rating(spark):
    # 1 and 2 are equal, 3 is 20 points worse. 1 meets 2 twice, 2 also meets 3.
    points = {(1, 1): 50.0, (1, 2): 50.0, (2, 1): 60.0, (2, 2): 60.0, (3, 2): 70.0, (3, 3): 50.0, (3, 1): 0.0}
    weekly, sides = season("L", points, [(1, 1, 2), (2, 1, 2), (3, 2, 3)])
    sides.append(("L", 1, 3, 1, "T1", None, None))
    found = schedule_adjusted_ratings(
        spark.createDataFrame(weekly, WEEKLY), spark.createDataFrame(sides, schemas.MATCHUPS)
    ).collect()
    got = {r.franchise_id: (r.n_games, r.avg_margin, r.rating, r.schedule_strength) for r in found}
    assert got[1] == pytest.approx((2, 0.0, 20 / 3, 20 / 3))
    assert got[2] == pytest.approx((3, 20 / 3, 20 / 3, 0.0), abs=1e-9)
    assert got[3] == pytest.approx((1, -20.0, -40 / 3, 20 / 3))
    assert sorted(r.list_rank for r in found) == [1, 2, 3]


def test_ratings_satisfy_their_equations(spark):
    rng = random.Random(6)
    weekly, sides = [], []
    for league in "ABC":
        games = [(week, *pair) for week in range(1, 12) for pair in zip(*[iter(rng.sample(range(1, 11), 10))] * 2)]
        points = {(week, team): rng.uniform(50, 150) for week in range(1, 12) for team in range(1, 11)}
        rows = season(league, points, games)
        weekly, sides = weekly + rows[0], sides + rows[1]
    found = schedule_adjusted_ratings(
        spark.createDataFrame(weekly, WEEKLY), spark.createDataFrame(sides, schemas.MATCHUPS)
    ).collect()
    assert len(found) == 30
    rating = {(r.league_id, r.franchise_id): r.rating for r in found}
    scored = {(league, week, team): p for league, _, week, team, _, p, _ in weekly}
    for (league, team), value in rating.items():
        played = [(week, b) for lg, _, week, a, _, b, _ in sides if (lg, a) == (league, team)]
        terms = [scored[league, w, team] - scored[league, w, b] + rating[league, b] for w, b in played]
        assert value == pytest.approx(np.mean(terms), abs=1e-8)
    assert sum(rating.values()) == pytest.approx(0, abs=1e-8)


def test_tiers_are_the_best_of_all_splits():
    rng = random.Random(7)
    for _ in range(60):
        values = np.array(sorted(rng.sample(range(1000), rng.randint(1, 9))), float)
        counts = np.array([rng.randint(1, 3) for _ in values])
        tiers = rng.randint(1, 5)

        def spread(starts):
            parts = zip(starts, [*starts[1:], len(values)])
            return sum(np.var(np.repeat(values[a:b], counts[a:b])) * counts[a:b].sum() for a, b in parts)

        splits = [(0, *cut) for cut in combinations(range(1, len(values)), min(tiers, len(values)) - 1)]
        floors = tier_floors(values, counts, tiers)
        assert len(floors) == min(tiers, len(values))
        assert spread(np.searchsorted(values, floors).tolist()) == pytest.approx(min(map(spread, splits)), abs=1e-6)


def test_players_of_similar_value_share_a_tier(spark):
    sheet = [("a", "QB", 900.0), ("b", "QB", 880.0), ("c", "QB", 400.0), ("d", "QB", 400.0), ("e", "QB", 390.0), ("f", "QB", 10.0),
             ("g", "RB", 5.0), ("h", "RB", None), ("i", "RB", float("nan")), ("j", None, 7.0)]
    sheet = spark.createDataFrame(sheet + sheet[:3], "player string, pos string, value_2qb double").selectExpr("*", "player AS fp_id")
    got = {r.player: (r.tier, r.tier_size, r.next_tier_gap) for r in value_tiers(sheet, tiers=3).collect()}
    assert got == {
        "a": (1, 2, 500.0), "b": (1, 2, 480.0), "c": (2, 3, 390.0), "d": (2, 3, 390.0), "e": (2, 3, 380.0), "f": (3, 1, None), "g": (1, 1, None),
    }


@pytest.mark.parametrize("job", [jobs.schedule_adjusted_ratings, jobs.value_tiers])
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_stored_tables(spark, job, folder):
    assert job(spark, data_dir(folder)).count() > 0
