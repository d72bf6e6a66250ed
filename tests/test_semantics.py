"""Hand-worked cases for the rules that a literal translation gets wrong.

The expected answers are worked out by hand, independently of the SQL used
elsewhere, so a misreading shared by the code and its SQL still shows up.
All names and ids below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from rosterlab import schemas
from rosterlab.functions.columns import first_int, lenient_bigint, require_not_null
from rosterlab.operators import depth as depth_ops
from rosterlab.operators import season as season_ops
from rosterlab.operators import strength as strength_ops
from rosterlab.operators import trades as trade_ops
from rosterlab.operators import values as value_ops
from rosterlab.operators import waivers as waiver_ops

ENRICHED = StructType(
    [
        StructField("league_id", StringType()),
        StructField("franchise_name", StringType()),
        StructField("player_id", StringType()),
        StructField("player_name", StringType()),
        StructField("team", StringType()),
        StructField("age", DoubleType()),
        StructField("pos", StringType()),
        StructField("fp_id", StringType()),
        StructField("value_2qb", DoubleType()),
        StructField("pos_ecr", IntegerType()),
        StructField("dyn_pos_ecr", IntegerType()),
        StructField("roster_ord", LongType()),
    ]
)

# One league of three franchises: (roster_ord, franchise, player, pos, value,
# season rank, dynasty rank, expected league rank, expected franchise rank).
LEAGUE = [
    (1, "A", "a1", "QB", 900.0, 1, 1, 1, 1),
    (2, "A", "a2", "QB", 500.0, 6, 4, 4, 2),
    (3, "A", "a3", "QB", 500.0, None, 7, 4, 2),
    (4, "A", "a4", "QB", 100.0, 5, 9, 7, 4),
    (5, "A", "a5", "K", None, None, None, 1, 1),
    (6, "B", "b1", "QB", 800.0, 2, 2, 2, 1),
    (7, "B", "b2", "QB", 700.0, 8, 8, 3, 2),
    (8, "B", "b3", "QB", 300.0, 3, 5, 6, 3),
    (9, "C", "c1", "QB", None, None, None, 8, 1),
    (10, "C", "c2", "QB", None, None, None, 9, 2),
    (11, "C", "c3", "QB", None, None, None, 10, 3),
]


@pytest.fixture(scope="module")
def slots(spark):
    return spark.createDataFrame(
        [("QB", 2), ("RB", 3), ("WR", 3), ("TE", 2)], schemas.SLOTS
    )


@pytest.fixture(scope="module")
def enriched(spark):
    rows = [
        ("L1", f, p, p.upper(), "CLB", 25.0, pos, None if v is None else f"9{o}", v, e, d, o)
        for o, f, p, pos, v, e, d, _, _ in LEAGUE
    ]
    return spark.createDataFrame(rows, ENRICHED)


@pytest.fixture(scope="module")
def depth(enriched, slots):
    return depth_ops.depth_chart(enriched, slots).cache()


def by(df, key, *cols):
    return {r[key]: tuple(r[c] for c in cols) for r in df.collect()}


def test_ranks_give_each_unvalued_player_its_own_rank(depth):
    got = by(depth, "player_id", "league_pos_rank", "roster_pos_rank")
    expected = {p: (lr, fr) for _, _, p, _, _, _, _, lr, fr in LEAGUE}
    assert got == expected


def test_starters_follow_ties_and_unvalued_fill(depth):
    got = sorted(r.player_id for r in depth_ops.starters(depth).collect())
    assert got == ["a1", "a2", "a3", "b1", "b2", "c1", "c2"]


def test_bench_excludes_positions_without_slots(depth):
    got = sorted(r.player_id for r in depth_ops.bench_players(depth).collect())
    assert got == ["a4", "b3", "c3"]


def test_strength_skips_nulls_and_ranges_existing_rows(depth):
    got = {
        (r.franchise_name, r.pos): (r.pos_value, r.worst_value, r.best_value)
        for r in strength_ops.positional_strength(depth).collect()
    }
    assert got == {
        ("A", "QB"): (2000.0, 0.0, 2000.0),
        ("B", "QB"): (1800.0, 0.0, 2000.0),
        ("C", "QB"): (0.0, 0.0, 2000.0),
        ("A", "K"): (0.0, 0.0, 0.0),
    }


def test_strength_of_starters_only(depth):
    got = {
        (r.franchise_name, r.pos): (r.pos_value, r.worst_value, r.best_value)
        for r in strength_ops.positional_strength(depth, starters_only=True).collect()
    }
    assert got == {
        ("A", "QB"): (1900.0, 0.0, 1900.0),
        ("B", "QB"): (1500.0, 0.0, 1900.0),
        ("C", "QB"): (0.0, 0.0, 1900.0),
    }


def test_selecting_a_franchise_keeps_its_range(depth):
    (row,) = strength_ops.positional_strength(depth, franchise="B").collect()
    assert (row.pos_value, row.worst_value, row.best_value) == (1800.0, 0.0, 2000.0)


def test_worst_starter_with_and_without_skipping_nulls(depth):
    skip = by(trade_ops.worst_starter(depth), "franchise_name", "worst_starter_ecr")
    strict_rows = trade_ops.worst_starter(depth, skip_nulls=False)
    strict = by(strict_rows, "franchise_name", "worst_starter_ecr")
    assert skip == {"A": (6,), "B": (8,), "C": (None,)}
    assert strict == {"A": (None,), "B": (8,), "C": (None,)}


def test_trade_targets_both_rules(depth):
    loose = sorted((r.for_franchise, r.player_id) for r in trade_ops.trade_targets(depth).collect())
    strict = sorted(
        (r.for_franchise, r.player_id)
        for r in trade_ops.trade_targets(depth, skip_nulls=False).collect()
    )
    assert loose == [("A", "b3"), ("B", "a4")]
    assert strict == [("B", "a4")]


def test_trade_away_lists(depth):
    bench = [
        (r.franchise_name, r.player_id, r.list_rank)
        for r in trade_ops.trade_away_bench(depth).collect()
    ]
    consensus = [
        (r.franchise_name, r.player_id, r.list_rank)
        for r in trade_ops.trade_away_consensus(depth).collect()
    ]
    assert bench == [("A", "a4", 1)]
    assert consensus == [("B", "b2", 1)]


def test_team_assets_order_unvalued_last(enriched):
    rows = trade_ops.team_assets(enriched, franchise="A").orderBy("list_rank").collect()
    assert [r.player_id for r in rows] == ["a1", "a2", "a3", "a4", "a5"]
    assert [r.list_rank for r in rows] == [1, 2, 3, 4, 5]


def test_trade_package_values(spark, enriched):
    sides = spark.createDataFrame(
        [("L1", 1, 1, "A", None), ("L1", 2, 1, "A", None), ("L1", 3, 1, "A", None),
         ("L1", 4, 1, "B", None)],
        schemas.TRADE_SIDES,
    )
    items = spark.createDataFrame(
        [("L1", 1, 1, "a1", None), ("L1", 1, 1, "a2", None), ("L1", 1, 1, "a2", None),
         ("L1", 2, 1, "a1", None), ("L1", 2, 1, "a5", None), ("L1", 4, 1, "a1", None)],
        schemas.TRADE_ITEMS,
    )
    got = by(trade_ops.trade_package_value(sides, items, enriched), "trade_id", "package_value")
    # Trade 4 offers a player that franchise B does not own.
    assert got == {1: (1400.0,), 2: (None,), 3: (0.0,), 4: (None,)}


def test_first_int_and_lenient_bigint(spark):
    labels = ["WR12", "RB007", "T3-14", " te 4", "WR31-T", "QB", "", None, "WR99999999999", "NR"]
    got = [
        r[0]
        for r in spark.createDataFrame([(x,) for x in labels], "s string")
        .select(first_int("s"))
        .collect()
    ]
    assert got == [12, 7, 3, 4, 31, None, None, None, None, None]
    ids = ["12.7", "NaN", "35162.0", "abc", None, "-3.9"]
    got = [
        r[0]
        for r in spark.createDataFrame([(x,) for x in ids], "s string")
        .select(lenient_bigint("s"))
        .collect()
    ]
    assert got == [12, None, 35162, None, None, -3]


def test_null_ids_never_match(spark):
    values = spark.createDataFrame(
        [(None, "X", "QB", None, None, None, None, 100.0, None, None, None, None)],
        schemas.MARKET_VALUES,
    )
    ids = spark.createDataFrame(
        [(None, "s1", None, None, None), (None, "s2", "m", None, None)], schemas.PLAYER_IDS
    )
    rows = value_ops.player_values(values, ids).collect()
    assert len(rows) == 1 and rows[0].sleeper_id is None
    matched = value_ops.player_values(values, ids, na_matches=True).collect()
    assert sorted(r.sleeper_id for r in matched) == ["s1", "s2"]


def test_null_franchise_name_fails_naming_the_column(spark):
    df = spark.createDataFrame([("L1", None)], "league_id string, franchise_name string")
    checked = require_not_null(df, "rosters", ["league_id", "franchise_name"])
    with pytest.raises(Exception, match="franchise_name"):
        checked.collect()


def test_free_agents_ignore_null_roster_ids(spark, slots):
    players = spark.createDataFrame(
        [("a1", "A One", "QB", None, 25.0, None, None, None, None, None),
         ("f1", "F One", "QB", None, 24.0, None, None, None, None, None),
         ("f2", "F Two", "QB", None, 24.0, None, None, None, None, None),
         ("f3", "F Three", "K", None, 30.0, None, None, None, None, None)],
        schemas.PLAYERS,
    )
    ids = spark.createDataFrame(
        [(f"1{p}", p, None, None, None) for p in ["a1", "f1", "f2", "f3"]], schemas.PLAYER_IDS
    )
    values = spark.createDataFrame(
        [(f"1{p}", p, "QB", None, None, None, None, v, None, None, None, None)
         for p, v in [("a1", 900.0), ("f1", 400.0), ("f2", None), ("f3", 50.0)]],
        schemas.MARKET_VALUES,
    )
    rosters = spark.createDataFrame(
        [Row(league_id="L1", player_id="a1"), Row(league_id="L1", player_id=None)]
    )
    pool = waiver_ops.free_agent_pool(players, ids, values, slots)
    assert [r.player_id for r in waiver_ops.free_agents(pool, rosters).collect()] == ["f1"]
    top = waiver_ops.top_free_agents(pool, rosters).collect()
    assert [(r.player_id, r.list_rank) for r in top] == [("f1", 1)]


SCORES = StructType(
    [
        StructField("league_id", StringType()),
        StructField("sim", IntegerType()),
        StructField("week", IntegerType()),
        StructField("franchise_id", IntegerType()),
        StructField("franchise_name", StringType()),
        StructField("player_id", StringType()),
        StructField("player_name", StringType()),
        StructField("pos", StringType()),
        StructField("team", StringType()),
        StructField("projected_score", DoubleType()),
        StructField("is_starter", StringType()),
    ]
)


def scores_frame(spark, rows):
    df = spark.createDataFrame(rows, SCORES)
    return df.withColumn("is_starter", F.col("is_starter") == "y").withColumn(
        "loaded_at", F.lit(None).cast("timestamp")
    )


def test_lineup_points_and_potential(spark, slots):
    rows = [
        ("L1", 1, 1, 1, "A", "q1", "Q1", "QB", None, 10.0, "y"),
        ("L1", 1, 1, 1, "A", "q2", "Q2", "QB", None, 5.0, "y"),
        ("L1", 1, 1, 1, "A", "q3", "Q3", "QB", None, 20.0, "n"),
        ("L1", 1, 1, 1, "A", "k1", "K1", "K", None, 9.0, "y"),
    ]
    (row,) = season_ops.weekly_lineup_points(scores_frame(spark, rows), slots).collect()
    assert (row.points_for, row.potential_points) == (15.0, 30.0)


def test_head_to_head_win_needs_more_points(spark, slots):
    rows = [
        ("L1", 1, 1, 1, "A", "a", "A", "QB", None, 15.0, "y"),
        ("L1", 1, 1, 2, "B", "b", "B", "QB", None, 10.0, "y"),
        ("L1", 1, 2, 1, "A", "a", "A", "QB", None, 12.0, "y"),
        ("L1", 1, 2, 2, "B", "b", "B", "QB", None, 12.0, "y"),
    ]
    matchups = spark.createDataFrame(
        [
            ("L1", 1, w, f, n, o, m)
            for w in (1, 2)
            for f, n, o, m in [(1, "A", 2, "B"), (2, "B", 1, "A")]
        ],
        schemas.MATCHUPS,
    )
    weekly = season_ops.weekly_lineup_points(scores_frame(spark, rows), slots)
    got = by(season_ops.season_summary(weekly, matchups), "franchise_name", "h2h_wins")
    assert got == {"A": (1,), "B": (0,)}


def test_missed_potential_is_null_without_potential(spark):
    summary = spark.createDataFrame(
        [("L1", 1, 1, "A", 3, 75.0, 100.0), ("L1", 1, 2, "B", 0, 0.0, 0.0)],
        "league_id string, sim int, franchise_id int, franchise_name string, h2h_wins bigint, "
        "points_for double, potential_points double",
    )
    got = by(season_ops.standings(summary), "franchise_name", "missed_potential", "list_rank")
    assert got == {"A": (25.0, 1), "B": (None, 2)}


def test_season_totals_and_mvp_tie_break(spark):
    rows = [
        ("L1", 1, 1, 1, "A", "9", "Nine", "QB", None, 10.0, "y"),
        ("L1", 1, 2, 1, "A", "9", "Nine", "QB", None, 20.0, "y"),
        ("L1", 1, 1, 1, "A", "10", "Ten", "QB", None, 15.0, "y"),
        ("L1", 1, 2, 1, "A", "10", "Ten", "QB", None, 15.0, "y"),
        ("L1", 1, 2, 1, "A", "10", "Ten", "QB", None, 15.0, "y"),
        ("L1", 1, 1, 1, "A", "2", "Two", "QB", None, 50.0, "y"),
        ("L1", 1, 2, 1, "A", "2", "Two", "QB", None, None, "y"),
    ]
    totals = season_ops.player_season_totals(scores_frame(spark, rows))
    assert by(totals, "player_id", "points") == {"9": (30.0,), "10": (30.0,), "2": (None,)}
    (mvp,) = season_ops.positional_mvps(totals).collect()
    assert (mvp.player_id, mvp.points, mvp.team) == ("10", 30.0, "A")


def test_season_totals_of_players_who_move(spark):
    rows = [
        ("L1", 1, 3, 2, "B", "1", "One", "WR", None, 4.0, "y"),
        ("L1", 1, 2, 1, "A", "1", "One", "RB", None, 2.0, "y"),
        ("L1", 1, 4, 1, "A", "1", "One", "RB", None, 8.0, "y"),
        ("L1", 1, 1, 1, "A", "2", "Two", "QB", None, 5.0, "y"),
        ("L1", 1, 2, 2, "B", "2", "Two", "QB", None, None, "y"),
    ]
    for deduplicated in (False, True):
        totals = season_ops.player_season_totals(scores_frame(spark, rows), deduplicated)
        got = by(totals, "player_id", "player", "pos", "team", "points")
        assert got == {"1": ("One", "RB", "A", 14.0), "2": ("Two", "QB", "A", None)}


def test_schedule_problems_are_found(spark):
    # A made-up schedule with one clean game and one of each problem.
    rows = [
        ("L1", 1, 1, 1, "A", 2, "B"),
        ("L1", 1, 1, 2, "B", 1, "A"),
        ("L1", 1, 2, 1, "A", 3, "C"),
        ("L1", 1, 2, 3, "C", 3, "C"),
        ("L1", 1, 3, 4, "D", 5, "E"),
        ("L1", 1, 3, 4, "D", 6, "F"),
    ]
    got = sorted(
        (r.week, r.franchise_id, r.opponent_id, r.problem)
        for r in season_ops.schedule_consistency(
            spark.createDataFrame(rows, schemas.MATCHUPS)
        ).collect()
    )
    # A self-played row is its own mirror, so it is only reported as self_play.
    assert got == [
        (2, 1, 3, "no_mirror"),
        (2, 3, 3, "self_play"),
        (3, 4, 5, "double_booked"),
        (3, 4, 5, "no_mirror"),
        (3, 4, 6, "double_booked"),
        (3, 4, 6, "no_mirror"),
    ]
