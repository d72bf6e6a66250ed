"""Trade ideas and all-play records of small leagues, worked out by hand.

All franchises and players are made up for the tests.
"""

from __future__ import annotations

import pytest

from rosterlab import schemas
from rosterlab.operators import deals, depth, season, trades

ENRICHED = (
    "league_id string, franchise_name string, player_id string, player_name string, team string, age double, pos string, "
    "fp_id string, value_2qb double, pos_ecr int, dyn_pos_ecr int, roster_ord long"
)

# Franchise, player, position, value, rank this season, dynasty rank. One QB and
# one RB start per franchise, so the league starts three of each.
PLAYERS = [
    ("X", "x1", "QB", 900.0, 1, 1),
    ("X", "x2", "QB", 600.0, 2, 4),
    ("X", "x3", "RB", 100.0, 9, 9),
    ("Y", "y1", "QB", 200.0, 5, 5),
    ("Y", "y2", "RB", 800.0, 1, 1),
    ("Y", "y3", "RB", 450.0, 3, 5),
    ("Y", "y4", "RB", 440.0, 8, 6),
    ("Z", "z1", "QB", 300.0, 4, 3),
    ("Z", "z2", "RB", 300.0, 2, 2),
]


@pytest.fixture(scope="module")
def slots(spark):
    return spark.createDataFrame([("QB", 1), ("RB", 1)], schemas.SLOTS)


@pytest.fixture(scope="module")
def enriched(spark):
    rows = [("L", f, p, p.upper(), "CLB", 25.0, pos, p, v, e, d, i) for i, (f, p, pos, v, e, d) in enumerate(PLAYERS)]
    return spark.createDataFrame(rows, ENRICHED)


@pytest.fixture(scope="module")
def chart(enriched, slots):
    return depth.depth_chart(enriched, slots).cache()


def test_offers_are_the_spare_players_closest_in_value(chart):
    # X's second quarterback helps Y and Z, Y's second running back helps X
    # alone: Z starts a better one. Y can spare both its benched backs, X the
    # quarterback, Z nobody.
    got = {(r.for_franchise, r.player_id): (r.offer_player_id, r.value_gap) for r in deals.trade_offers(chart).collect()}
    assert got == {("Y", "x2"): ("y3", 150.0), ("Z", "x2"): (None, None), ("X", "y3"): ("x2", -150.0)}


def test_partners_have_targets_on_each_other(chart):
    (pair,) = trades.mutual_trade_partners(chart).collect()
    assert tuple(pair) == ("L", "X", "Y", 1, 450.0, 1, 600.0)


def test_partners_mend_each_others_weakest_position(chart, slots):
    # X lacks 700 at running back, Y 700 and Z 600 at quarterback. Z would gain
    # from X, too, but has no bench to give.
    (pair,) = deals.trade_partner_fit(chart, slots).collect()
    assert tuple(pair) == ("L", "X", "Y", "RB", 350.0, "QB", 400.0, 750.0, 1)


def test_lineups_before_and_after_a_trade(spark, enriched, slots):
    sides = [("L", 1, 1, "X"), ("L", 1, 2, "Y"), ("L", 2, 1, "X"), ("L", 2, 2, "Z"), ("L", 3, 1, "Z")]
    items = [("L", 1, 1, "x2"), ("L", 1, 2, "y3"), ("L", 2, 1, "y1"), ("L", 2, 2, "z1"), ("L", 3, 1, "z1")]
    found = deals.trade_lineup_impact(
        spark.createDataFrame(sides, "league_id string, trade_id long, side int, franchise_name string"),
        spark.createDataFrame(items, "league_id string, trade_id long, side int, player_id string"),
        enriched,
        slots,
    ).collect()
    got = {(r.trade_id, r.franchise_name): (r.lineup_value, r.lineup_value_after, r.lineup_change) for r in found}
    assert got == {
        (1, "X"): (1000.0, 1350.0, 350.0),
        (1, "Y"): (1000.0, 1400.0, 400.0),
        # X doesn't have the player it offers, and nobody answers the last offer.
        (2, "X"): (1000.0, None, None),
        (2, "Z"): (600.0, None, None),
        (3, "Z"): (600.0, None, None),
    }


def test_luck_is_wins_beyond_the_all_play_record(spark):
    # Week 1: A beats D, B and C tie. Week 2: D's 5 points beat C's 4.
    points = {(1, "A"): 10.0, (1, "B"): 8.0, (1, "C"): 8.0, (1, "D"): 1.0, (2, "A"): 9.0, (2, "B"): 8.0, (2, "C"): 4.0, (2, "D"): 5.0}
    number = {name: i for i, name in enumerate("ABCD", 1)}
    weekly = [("L", 1, week, number[t], t, p, p) for (week, t), p in points.items()]
    games = [(1, "A", "D"), (1, "B", "C"), (2, "A", "B"), (2, "C", "D")]
    sides = [("L", 1, week, number[a], a, number[b], b) for week, x, y in games for a, b in ((x, y), (y, x))]
    found = season.all_play_records(
        spark.createDataFrame(
            weekly,
            "league_id string, sim int, week int, franchise_id int, franchise_name string, points_for double, potential_points double",
        ),
        spark.createDataFrame(sides, schemas.MATCHUPS),
    ).collect()
    got = {r.franchise_name: (r.h2h_wins, r.all_play_wins, r.all_play_losses, r.all_play_ties, r.luck) for r in found}
    assert got["A"] == (2, 6, 0, 0, 0.0)
    assert got["B"] == pytest.approx((0, 3, 2, 1, -1.0))
    assert got["C"] == pytest.approx((0, 1, 4, 1, -1 / 3))
    assert got["D"] == pytest.approx((1, 1, 5, 0, 2 / 3))
