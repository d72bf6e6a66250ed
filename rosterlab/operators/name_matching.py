"""Market values for rostered players whom the id crosswalk doesn't know.

Names of players without a value are compared with names on the value sheet
that have no platform id. Two names can only be close if they share a pair of
letters that is rare among all names, so each name is compared with few others.
"""

from __future__ import annotations

import unicodedata
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rosterlab.operators.values import clean_crosswalk, clean_values, player_values
from rosterlab.plans.workspace import materialize, run_folder


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Lower-case letters and digits of a name, without accents."""

    def plain(name: str | None) -> str | None:
        if name is None:
            return None
        return "".join(c for c in unicodedata.normalize("NFD", name.lower()) if c.isalnum())

    return names.map(plain, na_action="ignore")


def unvalued_players(
    rosters: DataFrame, players: DataFrame, player_ids: DataFrame, market_values: DataFrame
) -> DataFrame:
    """Rostered players without a row on the value sheet: player_id, player_name, pos."""
    valued = (
        clean_crosswalk(player_ids)
        .join(clean_values(market_values), F.col("fantasypros_id") == F.col("fp_id"), "left_semi")
        .select(F.col("sleeper_id").alias("player_id"))
    )
    return (
        rosters.select("player_id")
        .distinct()
        .join(valued, "player_id", "left_anti")
        .join(players.select("player_id", "player_name", "pos"), "player_id")
    )


def _rare_pairs(names: DataFrame) -> DataFrame:
    """The letter pairs by which each name finds all names close to it.

    A name of ``n`` letters, with a mark at both ends, has ``n + 1`` pairs. One
    edit changes two of them, and a match allows at most a quarter of ``n``
    edits, so of any ``2 * (n / 4) + 1`` pairs one is in the other name, too.
    Choosing the rarest pairs, in one order for all names, keeps the property
    for the pairs chosen on both sides. A pair that a name repeats counts as
    different pairs.
    """
    padded = F.concat(F.lit("^"), "name", F.lit("$"))
    pairs = names.select(
        "side", "row", "pos", F.length("name").alias("n"),
        F.explode(F.transform(F.sequence(F.lit(1), F.length("name") + 1), lambda i: padded.substr(i, F.lit(2)))).alias("pair"),
    )
    repeat = F.row_number().over(Window.partitionBy("side", "row", "pair").orderBy(F.lit(1)))
    pairs = pairs.withColumn("repeat", repeat)
    often = pairs.groupBy("pair", "repeat").agg(F.count(F.lit(1)).alias("often"))
    rarest = F.row_number().over(Window.partitionBy("side", "row").orderBy("often", "pair", "repeat"))
    return pairs.join(often, ["pair", "repeat"]).withColumn("place", rarest).where("place <= 2 * (n div 4) + 1")


def close_names(players: DataFrame, sheet: DataFrame) -> DataFrame:
    """Pairs of a player and a sheet row whose names differ in at most a fifth.

    Both sides have ``row``, ``pos`` and ``name``. Returns ``player``, ``value``
    (rows) and ``name_score``.
    """
    sides = [t.select(F.lit(s).alias("side"), "row", "pos", "name") for s, t in (("player", players), ("value", sheet))]
    names = sides[0].unionByName(sides[1]).where("name != '' and pos is not null")
    pairs = _rare_pairs(names).select("side", "row", "pos", "pair", "repeat")
    a, b = (
        pairs.where(F.col("side") == side).select(F.col("row").alias(side), "pos", "pair", "repeat")
        for side in ("player", "value")
    )
    found = a.join(b, ["pos", "pair", "repeat"]).select("player", "value").distinct()
    edits, longer = F.levenshtein("a", "b"), F.greatest(F.length("a"), F.length("b"))
    return (
        found.join(players.select(F.col("row").alias("player"), F.col("name").alias("a")), "player")
        .join(sheet.select(F.col("row").alias("value"), F.col("name").alias("b")), "value")
        .where(5 * edits <= longer)
        .select("player", "value", (1 - edits / longer).alias("name_score"))
    )


def one_to_one(spark: SparkSession, pairs: DataFrame, folder: str) -> DataFrame:
    """Pairs that are better than every other pair of either side, round by round.

    Matched rows leave, which may make further pairs the best of theirs. Rows
    that stay tied are not matched. Every round but the last matches a row, and
    names rarely need more than two or three.
    """
    best = F.lit(True)
    for side in ("player", "value"):
        top = F.max("name_score").over(Window.partitionBy(side))
        ties = F.count(F.lit(1)).over(Window.partitionBy(side, "name_score"))
        best = best & (F.col("name_score") == top) & (ties == 1)
    left = materialize(spark, pairs, f"{folder}/pairs-0")
    matched = left.limit(0)
    for step in count(1):
        found = left.withColumn("best", best).where("best").drop("best")
        found = materialize(spark, found, f"{folder}/matched-{step}")
        if found.isEmpty():
            return matched
        matched = matched.unionByName(found)
        for side in ("player", "value"):
            left = left.join(found.select(side), side, "left_anti")
        left = materialize(spark, left, f"{folder}/pairs-{step}")


def match_players_by_name(
    rosters: DataFrame, players: DataFrame, player_ids: DataFrame, market_values: DataFrame
) -> DataFrame:
    """Value sheet rows for rostered players that the crosswalk leaves without one.

    A player and a sheet row without a platform id match if they have the same
    position, their names differ in at most a fifth of the longer one's letters
    and digits, and no other possible pair of either is as close. Nobody is
    matched twice; namesakes that can't be told apart stay unmatched.
    Columns: player_id, player_name, pos, fp_id, value_name, name_score, value_2qb.
    """
    spark = rosters.sparkSession
    folder = run_folder(spark, "name_matching")
    row = F.monotonically_increasing_id().alias("row")
    asked = unvalued_players(rosters, players, player_ids, market_values)
    asked = materialize(spark, asked.select("*", plain_name("player_name").alias("name"), row), f"{folder}/players")
    sheet = player_values(market_values, player_ids).where("sleeper_id is null")
    sheet = sheet.select("fp_id", "pos", F.col("player").alias("value_name"), "value_2qb", plain_name("player").alias("name"), row)
    sheet = materialize(spark, sheet, f"{folder}/sheet")
    matched = one_to_one(spark, close_names(asked, sheet), folder)
    return (
        matched.join(asked.select(F.col("row").alias("player"), "player_id", "player_name", "pos"), "player")
        .join(sheet.select(F.col("row").alias("value"), "fp_id", "value_name", "value_2qb"), "value")
        .select("player_id", "player_name", "pos", "fp_id", "value_name", "name_score", "value_2qb")
    )
