"""Simulated seasons for today's rosters, drawn from stored player scores."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlab.functions.columns import nan_to_null, top_per_group
from rosterlab.operators.season import distinct_scores

#: Evenly spaced quantiles that stand for a player's scores. They bound what is
#: kept of a player, however many leagues and seasons hold scores of them.
POOL_SIZE = 200


def score_pools(roster_scores: DataFrame) -> DataFrame:
    """Mean score and ``POOL_SIZE`` quantiles of every player with scores.

    Columns: player_id, mean_score, pool.
    """
    shares = F.array(*[F.lit((i + 0.5) / POOL_SIZE) for i in range(POOL_SIZE)])
    return (
        distinct_scores(roster_scores, ["projected_score"])
        .withColumn("score", nan_to_null("projected_score"))
        .where(F.col("score").isNotNull())
        .groupBy("player_id")
        .agg(F.avg("score").alias("mean_score"), F.percentile_approx("score", shares, 10_000).alias("pool"))
    )


def _league_record(games: pd.DataFrame) -> pd.DataFrame:
    """Average record of each franchise of one league over all drawn seasons.

    ``games`` has a row per game side, whose ``points`` hold one total per
    season, or nothing for a franchise without starters.
    """
    n_seasons = int(games["n_seasons"].iloc[0])
    nothing = np.zeros(n_seasons)
    points = [nothing if p is None else np.asarray(p, dtype=float) for p in games["points"]]
    by_side = dict(zip(zip(games["week"], games["franchise_id"]), points))
    against = [by_side.get(side, nothing) for side in zip(games["week"], games["opponent_id"])]
    records = []
    most_wins, most_points, leader = np.full(n_seasons, -1), nothing, np.full(n_seasons, -1)
    # In order of their ids, so that a later franchise has to be better to lead.
    for place, (franchise, rows) in enumerate(sorted(games.groupby("franchise_id").indices.items())):
        won = sum((points[i] > against[i]).astype(int) for i in rows)
        scored = sum(points[i] for i in rows)
        ahead = (won > most_wins) | ((won == most_wins) & (scored > most_points))
        most_wins, most_points = np.where(ahead, won, most_wins), np.where(ahead, scored, most_points)
        leader = np.where(ahead, place, leader)
        name = games["franchise_name"].iloc[rows].min()
        records.append((games["league_id"].iloc[0], franchise, name, won.mean(), scored.mean()))
    found = pd.DataFrame(records, columns=["league_id", "franchise_id", "franchise_name", "avg_wins", "avg_points_for"])
    return found.assign(title_share=np.bincount(leader, minlength=len(found)) / n_seasons)


def simulate_league_seasons(
    rosters: DataFrame,
    roster_scores: DataFrame,
    matchups: DataFrame,
    slots: DataFrame,
    n_seasons: int = 200,
    seed: int = 1,
) -> DataFrame:
    """Expected wins, points and title chance over each league's schedule.

    Every franchise starts its players of highest mean score at each slotted
    position. Each week every starter draws one of their stored scores. The draw
    is a hash of the seed, season, week, league and player's place, so a task
    that runs again draws the same. The schedule is that of the league's first
    stored simulation. A franchise without starters scores 0.
    Columns: league_id, franchise_id, franchise_name, avg_wins, avg_points_for,
    title_share.
    """
    players = (
        rosters.select("league_id", "franchise_id", "player_id", "pos")
        .distinct()
        .join(slots.select("pos", "n_slots"), "pos")
        .join(score_pools(roster_scores), "player_id")
    )
    lineups = (
        top_per_group(
            players, ["league_id", "franchise_id", "pos"], [F.desc("mean_score"), F.asc("player_id")], None
        )
        .where(F.col("list_rank") <= F.col("n_slots"))
        .groupBy("league_id", "franchise_id")
        .agg(F.sort_array(F.collect_list(F.struct("pos", "list_rank", "pool"))).alias("lineup"))
    )
    first = matchups.groupBy("league_id").agg(F.min("sim").alias("sim"))
    schedule = matchups.join(first, ["league_id", "sim"], "left_semi")

    def total(season: F.Column) -> F.Column:
        draw = F.xxhash64(F.lit(seed), season, "week", "league_id", "franchise_id")
        return F.aggregate(
            "lineup",
            F.lit(0.0),
            lambda total, s: total
            + F.get(s["pool"], F.pmod(F.xxhash64(draw, s["pos"], s["list_rank"]), F.size(s["pool"])).cast("int")),
        )

    # A lineup with its scores is large, so all seasons of a game side are drawn in its one row.
    return (
        schedule.select("league_id", "week", "franchise_id", "franchise_name", "opponent_id")
        .join(lineups, ["league_id", "franchise_id"], "left")
        .select(
            "league_id",
            "week",
            "franchise_id",
            "franchise_name",
            "opponent_id",
            F.lit(n_seasons).alias("n_seasons"),
            F.when(
                F.col("lineup").isNotNull(), F.transform(F.sequence(F.lit(1), F.lit(n_seasons)), total)
            ).alias("points"),
        )
        .groupBy("league_id")
        .applyInPandas(
            _league_record,
            "league_id string, franchise_id int, franchise_name string, "
            "avg_wins double, avg_points_for double, title_share double",
        )
    )
