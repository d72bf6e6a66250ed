"""Laws the reports must satisfy, checked on the stored snapshots."""

from __future__ import annotations

from collections import Counter

import pytest
from compare import assert_same_rows, data_dir, rows_of
from pyspark.sql import Window
from pyspark.sql import functions as F

from rosterlab.operators import depth as depth_ops
from rosterlab.operators import quality as quality_ops
from rosterlab.operators import season as season_ops
from rosterlab.operators import strength as strength_ops
from rosterlab.operators import trades as trade_ops
from rosterlab.operators import waivers as waiver_ops
from rosterlab.plans import jobs
from rosterlab.sources.tables import Snapshot


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def snap(spark, request):
    return Snapshot(spark, data_dir(request.param))


def _depth(snap, rosters=None):
    return depth_ops.roster_depth(
        snap.rosters() if rosters is None else rosters,
        snap.player_ids(),
        snap.market_values(),
        snap.rankings(),
        snap.slots(),
    )


def test_strength_lies_within_its_range(snap):
    for starters_only in (False, True):
        report = strength_ops.positional_strength(_depth(snap), starters_only=starters_only)
        bad = report.where(
            (F.col("worst_value") > F.col("pos_value")) | (F.col("pos_value") > F.col("best_value"))
        )
        assert bad.count() == 0


def test_strict_targets_are_a_subset(snap):
    depth = _depth(snap)
    loose = Counter(tuple(r) for r in trade_ops.trade_targets(depth).collect())
    strict = Counter(tuple(r) for r in trade_ops.trade_targets(depth, skip_nulls=False).collect())
    assert not strict - loose


def test_strict_worst_starter_agrees_where_known(snap):
    depth = _depth(snap)
    key = ["league_id", "franchise_name", "pos"]
    both = trade_ops.worst_starter(depth).alias("a").join(
        trade_ops.worst_starter(depth, skip_nulls=False).alias("b"), key
    )
    differ = both.where(
        F.col("b.worst_starter_ecr").isNotNull()
        & (F.col("a.worst_starter_ecr") != F.col("b.worst_starter_ecr"))
    )
    assert differ.count() == 0


def test_pruned_top_free_agents_equal_the_full_ranking(snap):
    pool = waiver_ops.free_agent_pool(
        snap.players(), snap.player_ids(), snap.market_values(), snap.slots()
    )
    order = Window.partitionBy("league_id").orderBy(
        F.desc("value_2qb"), "player_id", "fp_id", F.asc_nulls_first("ecr_2qb"),
        F.asc_nulls_first("ecr_pos"),
    )
    brute = (
        waiver_ops.free_agents(pool, snap.rosters())
        .withColumn("list_rank", F.row_number().over(order))
        .where("list_rank <= 10")
        .select("league_id", "list_rank", "player_id", "player_name", "pos", "age",
                "value_2qb", "ecr_2qb", "ecr_pos")
    )
    assert_same_rows(waiver_ops.top_free_agents(pool, snap.rosters()), brute.toPandas())


def test_no_free_agent_is_rostered(snap):
    pool = waiver_ops.free_agent_pool(
        snap.players(), snap.player_ids(), snap.market_values(), snap.slots()
    )
    rostered = snap.rosters().select("league_id", "player_id")
    assert waiver_ops.free_agents(pool, snap.rosters()).join(
        rostered, ["league_id", "player_id"]
    ).count() == 0


def test_results_do_not_depend_on_input_order(snap):
    shuffled = snap.rosters().repartition(7).orderBy(F.rand(seed=3))
    a = strength_ops.positional_strength(_depth(snap))
    b = strength_ops.positional_strength(_depth(snap, shuffled))
    assert_same_rows(a, b.toPandas())


def test_other_leagues_do_not_change_a_league(snap):
    rosters = snap.rosters()
    first = rosters.agg(F.min("league_id")).first()[0]
    alone = rosters.where(F.col("league_id") == first)
    full = trade_ops.trade_targets(_depth(snap)).where(F.col("league_id") == first)
    assert_same_rows(trade_ops.trade_targets(_depth(snap, alone)), full.toPandas())


def test_approximate_ownership_is_close(snap):
    exact = quality_ops.player_ownership(snap.rosters())
    est = quality_ops.approx_player_ownership(snap.rosters())
    joined = exact.join(est, "player_id", "full")
    assert joined.where(F.col("n_leagues").isNull() | F.col("n_leagues_est").isNull()).count() == 0
    rel = F.abs(F.col("n_leagues_est") - F.col("n_leagues")) / F.col("n_leagues")
    stats = joined.agg(
        F.avg((rel <= 0.05).cast("double")).alias("share_close"),
        F.max(F.col("n_leagues_est") / F.col("n_leagues")).alias("max_ratio"),
    ).first()
    assert stats.share_close >= 0.95 and stats.max_ratio <= 2.0


def test_approximate_quantiles_are_within_one_percent_of_rank(spark):
    snap = Snapshot(spark, data_dir("sf0.001"))
    approx = {r.pos: r for r in quality_ops.approx_score_quantiles(snap.roster_scores()).collect()}
    scores = (
        snap.roster_scores()
        .dropDuplicates(["league_id", "sim", "week", "player_id"])
        .where(F.col("projected_score").isNotNull())
    )
    for pos, row in approx.items():
        group = scores.where(F.col("pos").eqNullSafe(F.lit(pos)))
        n = row.n_scores
        assert group.count() == n
        for q, value in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.9, row.p90)]:
            below = group.where(F.col("projected_score") < value).count()
            at_or_below = group.where(F.col("projected_score") <= value).count()
            target = q * n
            # The value's rank range must come within 1% of n of the exact rank.
            assert below - 0.01 * n <= target <= at_or_below + 0.01 * n
        assert row.p25 <= row.p50 <= row.p75 <= row.p90


def test_inventory_balances(spark):
    snap = Snapshot(spark, data_dir("sf0.001"))
    inv = jobs.draft_pick_inventory(snap.spark, snap.tables_dir)
    own = (
        snap.draft_picks()
        .groupBy("league_id", F.col("original_franchise_id").alias("franchise_id"), "pick_season")
        .agg(F.count(F.lit(1)).alias("n_own"))
    )
    check = inv.join(own, ["league_id", "franchise_id", "pick_season"], "left").where(
        (F.col("n_owned") - F.col("n_acquired") + F.col("n_traded_away"))
        != F.coalesce("n_own", F.lit(0))
    )
    assert check.count() == 0


def test_pick_values_add_up(spark):
    df = jobs.draft_pick_values(spark, data_dir("sf0.001"))
    rows = df.collect()
    assert rows
    for r in rows:
        assert r.total_value == pytest.approx(r.picks_value + r.roster_value)
        assert r.picks_value >= 0 and r.n_picks >= 0


def test_rows_helper_treats_nan_and_null_alike():
    import pandas as pd

    df = pd.DataFrame({"a": [None, float("nan")]})
    assert rows_of(df, ["a"]) == [((0, ""),), ((0, ""),)]


def test_heavy_copies_count_once(spark):
    """One row repeated until copies are about a third of the input."""
    snap = Snapshot(spark, data_dir("sf0.001"))
    scores = snap.roster_scores()
    n = scores.count()
    one = scores.where(F.col("projected_score").isNotNull()).limit(1)
    copies = one.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(n // 2)))).drop("k")
    heavy = scores.unionByName(copies).repartition(5)
    base = season_ops.weekly_lineup_points(scores, snap.slots())
    assert_same_rows(season_ops.weekly_lineup_points(heavy, snap.slots()), base.toPandas())
    totals = season_ops.player_season_totals(scores)
    assert_same_rows(season_ops.player_season_totals(heavy), totals.toPandas())

    rosters = snap.rosters()
    row = rosters.limit(1)
    repeat = F.explode(F.sequence(F.lit(1), F.lit(rosters.count() // 2)))
    heavy_rosters = rosters.unionByName(row.withColumn("k", repeat).drop("k"))
    assert_same_rows(
        strength_ops.positional_strength(_depth(snap, heavy_rosters)),
        strength_ops.positional_strength(_depth(snap)).toPandas(),
    )


def test_pick_values_match_a_direct_computation(spark):
    """The pick valuation rule, recomputed in pandas from the raw tables."""
    import math

    import pandas as pd

    tables = data_dir("sf0.001")
    got = {
        (r.league_id, r.franchise_id): r
        for r in jobs.draft_pick_values(spark, tables).collect()
    }
    values = pd.read_parquet(f"{tables}/market_values.parquet").drop_duplicates()
    values = values[values["value_2qb"].notna()]
    latest = values[values["draft_year"] == values["draft_year"].max()]
    rookie_values = list(latest.sort_values(["value_2qb", "fp_id"], ascending=[False, True])[
        "value_2qb"
    ])
    picks = pd.read_parquet(f"{tables}/draft_picks.parquet")
    picks = picks[picks["season"] == 2021].drop_duplicates(
        ["league_id", "pick_season", "pick_round", "original_franchise_id"]
    )
    sizes = picks.groupby("league_id")["original_franchise_id"].nunique()

    def round_value(n: int, r: int) -> float:
        chunk = rookie_values[(r - 1) * n : r * n]
        return sum(chunk) / len(chunk) if chunk else 0.0

    prices = pd.read_parquet(f"{tables}/pick_values.parquet").dropna(subset=["value_2qb"])
    prices = {(p.pick_season, p.pick_round): p.value_2qb for p in prices.itertuples()}
    assert prices

    expected: dict = {}
    for pick in picks.itertuples():
        key = (pick.league_id, pick.franchise_id)
        n_picks, total = expected.get(key, (0, 0.0))
        by_rookies = round_value(sizes[pick.league_id], pick.pick_round)
        price = prices.get((pick.pick_season, pick.pick_round), by_rookies)
        expected[key] = (n_picks + 1, total + price)
    for key, (n_picks, total) in expected.items():
        assert got[key].n_picks == n_picks
        assert math.isclose(got[key].picks_value, total, rel_tol=1e-9)


def test_approximate_strength_percentiles_are_within_one_percent_of_rank(snap):
    depth = _depth(snap)
    approx = {r.pos: r for r in strength_ops.approx_strength_percentiles(depth).collect()}
    totals = strength_ops.position_values(depth, starters_only=True).toPandas()
    assert set(approx) == set(totals["pos"])
    for pos, row in approx.items():
        values = totals[totals["pos"] == pos]["pos_value"]
        n = len(values)
        assert row.n_franchises == n
        for q, value in [(0.5, row.p50), (0.9, row.p90)]:
            below, at_or_below = (values < value).sum(), (values <= value).sum()
            assert below - 0.01 * n <= q * n <= at_or_below + 0.01 * n
        assert row.p50 <= row.p90


def test_other_leagues_do_not_change_standings(snap):
    scores, games = snap.roster_scores(), snap.matchups()
    busiest = (
        scores.groupBy("league_id").count().orderBy(F.desc("count"), "league_id").first()[0]
    )
    one = F.col("league_id") == busiest

    def standings(score_rows, game_rows):
        weekly = season_ops.weekly_lineup_points(score_rows, snap.slots())
        return season_ops.standings(season_ops.season_summary(weekly, game_rows))

    alone = standings(scores.where(one), games.where(one))
    assert_same_rows(alone, standings(scores, games).where(one).toPandas())


def test_game_sides_have_opposite_results(snap):
    weekly = season_ops.weekly_lineup_points(snap.roster_scores(), snap.slots())
    results = season_ops.weekly_matchup_results(weekly, snap.matchups())
    a, b = results.alias("a"), results.alias("b")
    key = ["league_id", "sim", "week"]
    pairs = a.join(
        b,
        [F.col(f"a.{k}") == F.col(f"b.{k}") for k in key]
        + [F.col("a.opponent_id") == F.col("b.franchise_id"),
           F.col("a.franchise_id") == F.col("b.opponent_id")],
    )
    flipped = {"W": "L", "L": "W", "T": "T"}
    for r in pairs.select("a.result", "b.result").collect():
        assert flipped[r[0]] == r[1]
