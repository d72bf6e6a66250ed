"""Ratings of franchises that take the strength of their schedule into account.

A franchise that only met weak opponents has a better record than it deserves.
Its rating is its average margin of points plus the average rating of those it
played, so every rating depends on all others of the season. These equations
are solved by least squares, one small system per league and simulated season.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from rosterlab.operators.season import SEASON_KEY, weekly_matchup_results


def least_squares_ratings(teams: np.ndarray, own: np.ndarray, opponents: np.ndarray, margins: np.ndarray) -> np.ndarray:
    """Ratings of ``teams`` whose differences come closest to the ``margins``.

    Game ``i`` was won by ``own[i]`` against ``opponents[i]`` by ``margins[i]``
    points. Ratings average zero over franchises linked by games.
    """
    nodes, places = np.unique(np.concatenate([own, opponents]), return_inverse=True)
    a, b = places[: len(own)], places[len(own) :]
    games = np.zeros((len(nodes), len(nodes)))
    np.add.at(games, (a, b), 1.0)
    games += games.T
    gaps = np.bincount(a, margins, len(nodes)) - np.bincount(b, margins, len(nodes))
    ratings = np.linalg.lstsq(np.diag(games.sum(axis=0)) - games, gaps, rcond=None)[0]
    return ratings[np.searchsorted(nodes, teams)]


@F.pandas_udf(ArrayType(DoubleType()))
def _season_ratings(teams: pd.Series, own: pd.Series, opponents: pd.Series, margins: pd.Series) -> pd.Series:
    return pd.Series([least_squares_ratings(*season) for season in zip(teams, own, opponents, margins)], dtype=object)


def schedule_adjusted_ratings(weekly: DataFrame, matchups: DataFrame) -> DataFrame:
    """Points by which each franchise is better than its league's average.

    ``schedule_strength`` is the part of ``rating`` that comes from the
    opponents: above zero for a schedule harder than average. Weeks without an
    opponent and games without a known score don't count, and a franchise with
    no other game has no row.
    Columns: league_id, sim, list_rank, franchise_id, franchise_name, n_games,
    avg_margin, schedule_strength, rating.
    """
    margin = F.col("points_for") - F.col("opponent_points")
    game = F.struct("franchise_id", "opponent_id", margin.alias("margin"))
    teams = (
        weekly_matchup_results(weekly, matchups)
        .where((F.col("opponent_id") != F.col("franchise_id")) & ~F.isnan(margin))
        .groupBy(*SEASON_KEY, "franchise_id")
        .agg(
            F.min("franchise_name").alias("franchise_name"),
            F.count(F.lit(1)).alias("n_games"),
            F.avg(margin).alias("avg_margin"),
            F.collect_list(game).alias("games"),
        )
    )
    # One row per season holds its franchises and games, both bounded by the league.
    team = F.struct("franchise_id", "franchise_name", "n_games", "avg_margin")
    seasons = teams.groupBy(*SEASON_KEY).agg(
        F.sort_array(F.collect_list(team)).alias("teams"), F.sort_array(F.flatten(F.collect_list("games"))).alias("games")
    )
    ratings = _season_ratings("teams.franchise_id", "games.franchise_id", "games.opponent_id", "games.margin")
    order = Window.partitionBy(*SEASON_KEY).orderBy(F.desc("rating"), "franchise_id")
    return (
        seasons.select(*SEASON_KEY, "teams", ratings.alias("ratings"))
        .select(*SEASON_KEY, F.explode(F.arrays_zip("teams", "ratings")).alias("rated"))
        .select(*SEASON_KEY, "rated.teams.*", F.col("rated.ratings").alias("rating"))
        .select(
            *SEASON_KEY,
            F.row_number().over(order).cast("int").alias("list_rank"),
            "franchise_id",
            "franchise_name",
            "n_games",
            "avg_margin",
            (F.col("rating") - F.col("avg_margin")).alias("schedule_strength"),
            "rating",
        )
    )
