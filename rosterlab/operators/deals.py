"""Trade ideas: what to offer, whom to deal with, and what a deal does to lineups.

Everything here compares franchises of one league, and a league is bounded in
size, so the work is linear in the number of leagues and proposed trades. The
lists that rows carry hold at most one roster or one entry per franchise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlab.operators.depth import DEPTH_CTES_SQL
from rosterlab.operators.trades import TRADE_TARGETS_CTES_SQL, spare_players, trade_targets


def trade_offers(depth: DataFrame) -> DataFrame:
    """For every trade target, the spare player closest to it in value.

    A franchise can spare its valued bench players outside the dynasty starting
    range. Ties go to the lower value, then to feed order. The offer is NULL
    when the target has no value or the franchise has nobody to spare; one
    player may be offered for several targets.
    Columns: league_id, for_franchise, franchise_name, player_id, player_name,
    pos, value_2qb, offer_player_id, offer_player_name, offer_pos, offer_value,
    value_gap.
    """
    spare = (
        spare_players(depth)
        .where(F.col("value_2qb").isNotNull())
        .groupBy("league_id", F.col("franchise_name").alias("for_franchise"))
        .agg(
            F.collect_list(
                F.struct("value_2qb", "roster_ord", "fp_id", "player_id", "player_name", "pos")
            ).alias("spare")
        )
    )
    by_distance = F.transform(
        "spare",
        lambda s: F.struct(F.abs(s["value_2qb"] - F.col("value_2qb")).alias("distance"), s.alias("player")),
    )
    offer = F.when(F.col("value_2qb").isNotNull(), F.array_min(by_distance)["player"])
    return (
        trade_targets(depth)
        .join(spare, ["league_id", "for_franchise"], "left")
        .withColumn("offer", offer)
        .select(
            "league_id",
            "for_franchise",
            "franchise_name",
            "player_id",
            "player_name",
            "pos",
            "value_2qb",
            F.col("offer.player_id").alias("offer_player_id"),
            F.col("offer.player_name").alias("offer_player_name"),
            F.col("offer.pos").alias("offer_pos"),
            F.col("offer.value_2qb").alias("offer_value"),
            (F.col("value_2qb") - F.col("offer.value_2qb")).alias("value_gap"),
        )
    )


def trade_partner_fit(depth: DataFrame, slots: DataFrame) -> DataFrame:
    """Pairs of franchises that can each strengthen the other's weakest position.

    A franchise is weakest where its starters' total value lies furthest below
    the league's best. It gains what a partner's best bench player there is
    worth above its own least valuable starter, or above nothing while it has
    a slot to fill. Both gains must be positive. Missing values count as 0.
    Columns: league_id, franchise_a, franchise_b, a_pos, a_gain, b_pos, b_gain,
    total_gain, list_rank.
    """
    value = F.coalesce("value_2qb", F.lit(0.0))
    starts = F.col("roster_pos_rank") <= F.col("pos_starters_team")
    benched = F.col("roster_pos_rank") > F.col("pos_starters_team")
    held = (
        depth.groupBy("league_id", "franchise_name", "pos")
        .agg(
            F.coalesce(F.sum(F.when(starts, value)), F.lit(0.0)).alias("total"),
            F.count(F.when(starts, F.lit(1))).alias("n_starters"),
            F.min(F.when(starts, value)).alias("lowest"),
            F.max(F.when(benched, value)).alias("bench"),
        )
        .groupBy("league_id", "franchise_name")
        .agg(F.collect_list(F.struct("pos", "total", "n_starters", "lowest", "bench")).alias("held"))
    )
    # One row per franchise and slotted position, also where it holds nobody.
    own = F.get(F.filter("held", lambda h: h["pos"] == F.col("pos")), F.lit(0))
    league_pos = Window.partitionBy("league_id", "pos")
    team = Window.partitionBy("league_id", "franchise_name")
    total = F.coalesce("own.total", F.lit(0.0))
    full = F.coalesce("own.n_starters", F.lit(0)) >= F.col("n_slots")
    positions = (
        held.crossJoin(slots.select("pos", "n_slots"))
        .withColumn("own", own)
        .withColumns(
            {
                "behind": F.max(total).over(league_pos) - total,
                "floor": F.when(full, F.coalesce("own.lowest", F.lit(0.0))).otherwise(0.0),
                "offers": F.collect_list(
                    F.when(
                        F.col("own.bench").isNotNull(),
                        F.struct(F.col("franchise_name").alias("partner"), F.col("own.bench").alias("bench")),
                    )
                ).over(league_pos),
            }
        )
        .withColumn("furthest", F.max("behind").over(team))
    )
    gains = (
        positions.where(F.col("behind") == F.col("furthest"))
        .select("league_id", "franchise_name", "pos", "floor", F.inline("offers"))
        .where((F.col("partner") != F.col("franchise_name")) & (F.col("bench") > F.col("floor")))
        .select(
            "league_id",
            "franchise_name",
            F.least("franchise_name", "partner").alias("franchise_a"),
            F.greatest("franchise_name", "partner").alias("franchise_b"),
            # The smallest of these is the largest gain, then the smaller position.
            F.struct((F.col("floor") - F.col("bench")).alias("loss"), "pos").alias("deal"),
        )
    )

    def best(side: str) -> Column:
        return F.min(F.when(F.col("franchise_name") == F.col(side), F.col("deal")))

    order = Window.partitionBy("league_id").orderBy(F.desc("total_gain"), "franchise_a", "franchise_b")
    return (
        gains.groupBy("league_id", "franchise_a", "franchise_b")
        .agg(best("franchise_a").alias("a"), best("franchise_b").alias("b"))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull())
        .select(
            "league_id",
            "franchise_a",
            "franchise_b",
            F.col("a.pos").alias("a_pos"),
            (-F.col("a.loss")).alias("a_gain"),
            F.col("b.pos").alias("b_pos"),
            (-F.col("b.loss")).alias("b_gain"),
            (-F.col("a.loss") - F.col("b.loss")).alias("total_gain"),
        )
        .withColumn("list_rank", F.row_number().over(order).cast("int"))
    )


def _lineup_value(roster: str) -> Column:
    """Total of the ``n_slots`` largest values at each position in ``slots``."""

    def at(slot: Column) -> Column:
        values = F.transform(F.filter(roster, lambda p: p["pos"] == slot["pos"]), lambda p: p["value"])
        best = F.slice(F.sort_array(values, asc=False), F.lit(1), slot["n_slots"])
        return F.aggregate(best, F.lit(0.0), lambda total, v: total + v)

    return F.aggregate("slots", F.lit(0.0), lambda total, slot: total + at(slot))


def trade_lineup_impact(
    trade_sides: DataFrame, trade_items: DataFrame, enriched: DataFrame, slots: DataFrame
) -> DataFrame:
    """Value of each side's best lineup before and after a proposed trade.

    Every trade is judged alone, against the rosters as given. The value after
    it is NULL if the other side is missing, if both sides name one franchise,
    or if a side offers a player who is not on its roster.
    Columns: league_id, trade_id, side, franchise_name, lineup_value,
    lineup_value_after, lineup_change.
    """
    rosters = (
        enriched.groupBy("league_id", "franchise_name", "roster_ord", "player_id", "pos")
        .agg(F.coalesce(F.max("value_2qb"), F.lit(0.0)).alias("value"))
        .groupBy("league_id", "franchise_name")
        .agg(F.collect_list(F.struct("player_id", "pos", "value")).alias("roster"))
    )
    items = trade_items.groupBy("league_id", "trade_id", "side").agg(F.collect_set("player_id").alias("items"))
    slot_list = slots.agg(F.sort_array(F.collect_list(F.struct("pos", "n_slots"))).alias("slots"))
    nobody = F.array().cast("array<struct<player_id:string,pos:string,value:double>>")
    sides = (
        trade_sides.select("league_id", "trade_id", "side", "franchise_name")
        .join(items, ["league_id", "trade_id", "side"], "left")
        .join(rosters, ["league_id", "franchise_name"], "left")
        .withColumns(
            {
                "items": F.coalesce("items", F.array().cast("array<string>")),
                "roster": F.coalesce("roster", nobody),
            }
        )
    )

    def offered(player: Column) -> Column:
        return F.coalesce(F.array_contains("items", player["player_id"]), F.lit(False))

    owns_all = F.size(F.array_except("items", F.transform("roster", lambda p: p["player_id"]))) == 0
    sides = sides.select(
        "league_id",
        "trade_id",
        "side",
        "franchise_name",
        "roster",
        F.filter("roster", lambda p: ~offered(p)).alias("stay"),
        F.struct("side", "franchise_name", owns_all.alias("owns_all"), F.filter("roster", offered).alias("gives")).alias("offer"),
    )
    both = F.collect_list("offer").over(Window.partitionBy("trade_id"))
    other = F.get(F.filter("offers", lambda o: o["side"] != F.col("side")), F.lit(0))
    valid = (
        F.col("offer.owns_all")
        & F.col("other.owns_all")
        & (F.col("other.franchise_name") != F.col("franchise_name"))
    )
    return (
        sides.withColumn("offers", both)
        .withColumn("other", other)
        .withColumn("after", F.concat("stay", "other.gives"))
        .crossJoin(slot_list)
        .select(
            "league_id",
            "trade_id",
            "side",
            "franchise_name",
            _lineup_value("roster").alias("lineup_value"),
            F.when(valid, _lineup_value("after")).alias("lineup_value_after"),
        )
        .withColumn("lineup_change", F.col("lineup_value_after") - F.col("lineup_value"))
    )


#: Reference SQL (DuckDB) for ``trade_offers``.
TRADE_OFFERS_SQL = (
    TRADE_TARGETS_CTES_SQL
    + """,
t AS (SELECT ROW_NUMBER() OVER () AS n, * FROM tt),
spare AS (SELECT * FROM depth
          WHERE dyn_pos_ecr > pos_starters_league AND roster_pos_rank > pos_starters_team
            AND value_2qb IS NOT NULL)
SELECT t.league_id, t.for_franchise, t.franchise_name, t.player_id, t.player_name, t.pos,
       t.value_2qb, s.player_id AS offer_player_id, s.player_name AS offer_player_name,
       s.pos AS offer_pos, s.value_2qb AS offer_value, t.value_2qb - s.value_2qb AS value_gap
FROM t LEFT JOIN spare s ON t.league_id = s.league_id AND t.for_franchise = s.franchise_name
                        AND t.value_2qb IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY t.n ORDER BY abs(t.value_2qb - s.value_2qb), s.value_2qb,
                                                     s.roster_ord, s.fp_id) = 1
"""
)

#: Reference SQL (DuckDB) for ``trade_partner_fit``.
TRADE_PARTNER_FIT_SQL = (
    "WITH "
    + DEPTH_CTES_SQL
    + """,
grid AS (SELECT d.league_id, d.franchise_name, s.pos, s.n_slots
         FROM (SELECT DISTINCT league_id, franchise_name FROM depth) d CROSS JOIN slots s),
st AS (SELECT g.league_id, g.franchise_name, g.pos, COALESCE(SUM(COALESCE(d.value_2qb, 0)) FILTER (d.pos IS NOT NULL), 0) AS total,
              CASE WHEN COUNT(d.pos) < MAX(g.n_slots) THEN 0 ELSE MIN(COALESCE(d.value_2qb, 0)) END AS floor
       FROM grid g LEFT JOIN depth d ON g.league_id = d.league_id AND g.franchise_name = d.franchise_name
                                    AND g.pos = d.pos AND d.roster_pos_rank <= d.pos_starters_team
       GROUP BY g.league_id, g.franchise_name, g.pos),
gap AS (SELECT *, MAX(total) OVER (PARTITION BY league_id, pos) - total AS behind FROM st),
weak AS (SELECT * FROM gap
         QUALIFY behind = MAX(behind) OVER (PARTITION BY league_id, franchise_name)),
gain AS (SELECT w.league_id, w.franchise_name AS taker, b.franchise_name AS giver, w.pos,
                COALESCE(b.value_2qb, 0) - w.floor AS gain
         FROM weak w JOIN depth b ON w.league_id = b.league_id AND w.pos = b.pos
                                 AND w.franchise_name <> b.franchise_name
                                 AND b.roster_pos_rank > b.pos_starters_team
         WHERE COALESCE(b.value_2qb, 0) > w.floor
         QUALIFY ROW_NUMBER() OVER (PARTITION BY w.league_id, taker, giver ORDER BY gain DESC, w.pos) = 1)
SELECT a.league_id, a.taker AS franchise_a, a.giver AS franchise_b, a.pos AS a_pos, a.gain AS a_gain,
       b.pos AS b_pos, b.gain AS b_gain, a.gain + b.gain AS total_gain,
       CAST(ROW_NUMBER() OVER (PARTITION BY a.league_id ORDER BY a.gain + b.gain DESC, a.taker, a.giver)
            AS INTEGER) AS list_rank
FROM gain a JOIN gain b ON a.league_id = b.league_id AND a.taker = b.giver AND a.giver = b.taker
WHERE a.taker < a.giver
"""
)

#: Reference SQL (DuckDB) for ``trade_lineup_impact``.
TRADE_LINEUP_IMPACT_SQL = (
    "WITH "
    + DEPTH_CTES_SQL
    + """,
rv AS (SELECT league_id, franchise_name, roster_ord, player_id, pos, COALESCE(MAX(value_2qb), 0) AS v
       FROM enriched GROUP BY ALL),
it AS (SELECT DISTINCT i.trade_id, i.side, i.league_id, t.franchise_name, i.player_id
       FROM trade_items i JOIN trade_sides t USING (league_id, trade_id, side)),
bad AS (SELECT DISTINCT trade_id FROM it WHERE NOT EXISTS (
          SELECT 1 FROM rv WHERE rv.league_id = it.league_id AND rv.franchise_name = it.franchise_name
                             AND rv.player_id = it.player_id)),
own AS (SELECT t.trade_id, t.side, rv.pos, rv.v, it.player_id IS NOT NULL AS leaves
        FROM trade_sides t JOIN rv USING (league_id, franchise_name)
        LEFT JOIN it ON it.trade_id = t.trade_id AND it.side = t.side AND it.player_id = rv.player_id),
after AS (SELECT trade_id, side, pos, v FROM own WHERE NOT leaves
          UNION ALL
          SELECT o.trade_id, t.side, o.pos, o.v FROM own o JOIN trade_sides t
            ON o.trade_id = t.trade_id AND o.side <> t.side WHERE o.leaves),
ranked AS (SELECT 'before' AS k, trade_id, side, pos, v FROM own
           UNION ALL SELECT 'after', * FROM after),
best AS (SELECT r.*, s.n_slots FROM ranked r JOIN slots s USING (pos)
         QUALIFY ROW_NUMBER() OVER (PARTITION BY k, trade_id, side, pos ORDER BY v DESC) <= s.n_slots),
worth AS (SELECT k, trade_id, side, SUM(v) AS total FROM best GROUP BY ALL),
res AS (
  SELECT t.league_id, t.trade_id, t.side, t.franchise_name, COALESCE(b.total, 0.0) AS lineup_value,
         CASE WHEN o.trade_id IS NOT NULL AND o.franchise_name <> t.franchise_name
               AND t.trade_id NOT IN (SELECT trade_id FROM bad)
              THEN COALESCE(a.total, 0.0) END AS lineup_value_after
  FROM trade_sides t
  LEFT JOIN trade_sides o ON o.trade_id = t.trade_id AND o.side <> t.side
  LEFT JOIN worth b ON b.k = 'before' AND b.trade_id = t.trade_id AND b.side = t.side
  LEFT JOIN worth a ON a.k = 'after' AND a.trade_id = t.trade_id AND a.side = t.side)
SELECT *, lineup_value_after - lineup_value AS lineup_change FROM res
"""
)
