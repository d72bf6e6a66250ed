"""Packages of players: evening out a trade, and trades in a circle of three.

Both look through choices within one league, whose rosters are small, with
arrays that hold one roster or one list of targets. The work is linear in the
number of trades and leagues.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def player_worth(enriched: DataFrame) -> DataFrame:
    """What each rostered player adds to a package, by franchise name.

    A player matched twice through the crosswalk counts twice; one with an
    unknown value has no row.
    Columns: league_id, franchise_name, player_id, worth.
    """
    unknown = F.count(F.lit(1)) > F.count("value_2qb")
    return (
        enriched.where(F.col("player_id").isNotNull())
        .groupBy("league_id", "franchise_name", "player_id")
        .agg(F.when(~unknown, F.sum("value_2qb")).alias("worth"))
        .where(F.col("worth").isNotNull())
    )


#: Two players of the array ``worths``, each pair once: their sum and indexes.
_PAIRS = """
flatten(transform(worths, (x, i) ->
  transform(slice(worths, i + 2, size(worths)), (y, d) -> struct(x + y AS total, i AS i, i + 1 + d AS j))))
"""

#: The choice of up to three players whose sum is closest to ``gap``: distance
#: left, number and indexes. Fewer players win among equally close choices. Each
#: pair is completed by the players after it.
_CLOSEST = """
array_min(filter(array(
  struct(gap AS remaining, 0 AS n, cast(array() AS array<int>) AS at),
  array_min(transform(worths, (x, i) -> struct(abs(gap - x) AS remaining, 1 AS n, array(i) AS at))),
  array_min(transform(pairs, p -> struct(abs(gap - p.total) AS remaining, 2 AS n, array(p.i, p.j) AS at))),
  array_min(flatten(transform(pairs, p ->
    transform(slice(worths, p.j + 2, size(worths)), (z, d) ->
      struct(abs(gap - p.total - z) AS remaining, 3 AS n, array(p.i, p.j, p.j + 1 + d) AS at)))))
), c -> c IS NOT NULL))
"""


def even_out_trades(package_values: DataFrame, trade_items: DataFrame, enriched: DataFrame) -> DataFrame:
    """What the side offering less could add to make an uneven trade fair.

    One row per trade whose sides differ in value (``package_values``, from
    ``trade_package_value``). The side worth less may add up to three players of
    its roster that neither side has selected and whose value is known. The
    choice leaves the smallest difference, adds as few players as reach it, and
    may be empty.
    Columns: league_id, trade_id, side, franchise_name, gap_before, gap_after,
    n_added, added_player_ids.
    """
    sides = package_values.groupBy("league_id", "trade_id").agg(
        *[
            F.max(F.when(F.col("side") == side, F.struct("package_value", "side", "franchise_name"))).alias(name)
            for side, name in ((1, "one"), (2, "two"))
        ]
    )
    # Comparing a NULL value keeps no row.
    uneven = sides.where("one.package_value != two.package_value").select(
        "league_id",
        "trade_id",
        F.abs(F.col("one.package_value") - F.col("two.package_value")).alias("gap"),
        F.expr("if(one.package_value < two.package_value, one, two)").alias("less"),
    )
    selected = trade_items.groupBy("league_id", "trade_id").agg(F.collect_set("player_id").alias("selected"))
    rosters = player_worth(enriched).groupBy("league_id", "franchise_name").agg(
        F.collect_list(F.struct("player_id", "worth")).alias("roster")
    )
    free = F.filter("roster", lambda p: ~F.array_contains("selected", p["player_id"]))
    # A player worth nothing never helps.
    free = F.coalesce(F.filter(free, lambda p: p["worth"] != 0), F.array().cast("array<struct<player_id:string,worth:double>>"))
    return (
        uneven.withColumn("franchise_name", F.col("less.franchise_name"))
        .join(selected, ["league_id", "trade_id"], "left")
        .withColumn("selected", F.coalesce("selected", F.array().cast("array<string>")))
        .join(rosters, ["league_id", "franchise_name"], "left")
        .withColumn("free", free)
        .withColumn("worths", F.col("free.worth"))
        .withColumn("pairs", F.expr(_PAIRS))
        .withColumn("best", F.expr(_CLOSEST))
        .select(
            "league_id",
            "trade_id",
            F.col("less.side").alias("side"),
            "franchise_name",
            F.col("gap").alias("gap_before"),
            F.col("best.remaining").alias("gap_after"),
            F.col("best.n").alias("n_added"),
            F.expr("transform(best.at, i -> free[i].player_id)").alias("added_player_ids"),
        )
    )


#: The choice of one target from each list with the smallest spread of values.
#: One of the three has the lowest value: each target is tried as that one,
#: together with the cheapest targets of the other lists that are not below it.
_SMALLEST_SPREAD = """
array_min(transform(
  filter(
    transform(concat(list_1, list_2, list_3), low -> struct(
      low.value_2qb AS low,
      array_min(filter(list_1, t -> t.value_2qb >= low.value_2qb)) AS one,
      array_min(filter(list_2, t -> t.value_2qb >= low.value_2qb)) AS two,
      array_min(filter(list_3, t -> t.value_2qb >= low.value_2qb)) AS three)),
    c -> c.one IS NOT NULL AND c.two IS NOT NULL AND c.three IS NOT NULL),
  c -> struct(greatest(c.one.value_2qb, c.two.value_2qb, c.three.value_2qb) - c.low AS spread, c.one, c.two, c.three)))
"""


def three_team_trades(targets: DataFrame) -> DataFrame:
    """Circles of three franchises in which each gets a target from the next.

    ``targets`` come from ``trade_targets``. Of all ways to take one target for
    each franchise, the one with the closest values is chosen. Both directions
    of a circle count; each appears once, from its smallest name.
    Columns: league_id, franchise_1, franchise_2, franchise_3, gets_1, gets_2,
    gets_3, value_spread.
    """
    gives = (
        targets.where(F.col("value_2qb").isNotNull())
        .groupBy("league_id", "for_franchise", "franchise_name")
        .agg(F.collect_list(F.struct("value_2qb", "player_id")).alias("targets"))
    )

    def step(number: int, after: int) -> DataFrame:
        return gives.select(
            "league_id",
            F.col("for_franchise").alias(f"franchise_{number}"),
            F.col("franchise_name").alias(f"franchise_{after}"),
            F.col("targets").alias(f"list_{number}"),
        )

    return (
        step(1, 2).where("franchise_1 < franchise_2")
        .join(step(2, 3).where("franchise_2 != franchise_3"), ["league_id", "franchise_2"])
        .where("franchise_1 < franchise_3")
        .join(step(3, 1), ["league_id", "franchise_3", "franchise_1"])
        .withColumn("best", F.expr(_SMALLEST_SPREAD))
        .select(
            "league_id",
            "franchise_1",
            "franchise_2",
            "franchise_3",
            F.col("best.one.player_id").alias("gets_1"),
            F.col("best.two.player_id").alias("gets_2"),
            F.col("best.three.player_id").alias("gets_3"),
            F.col("best.spread").alias("value_spread"),
        )
    )
