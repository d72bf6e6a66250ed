"""Trade reports: targets to acquire, players to trade away, and packages.

Trade targets are answered for every franchise of every league at once: each
franchise's worst starter per position is matched with the other franchises'
bench players of the same ``(league_id, pos)``. Candidates must rank inside
the league's starting range, which caps them at a few dozen per league and
position, and a league has at most a few dozen franchises, so the matching is
bounded by league size and the cost is linear in the number of leagues.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlab.functions.columns import max_or_null, sum_or_zero, top_per_group
from rosterlab.operators.depth import DEPTH_CTES_SQL, starters
from rosterlab.operators.values import ENRICHED_CTES_SQL

TARGET_COLUMNS = [
    "franchise_name",
    "player_id",
    "player_name",
    "pos",
    "team",
    "age",
    "value_2qb",
    "pos_ecr",
    "dyn_pos_ecr",
]


def worst_starter(depth: DataFrame, skip_nulls: bool = True) -> DataFrame:
    """Worst (largest) season rank among a franchise's starters per position.

    Starters are chosen by value but measured by season rank. With
    ``skip_nulls`` unranked starters are ignored (NULL only if none is
    ranked); without it one unranked starter makes the result NULL.
    Columns: league_id, franchise_name, pos, worst_starter_ecr.
    """
    worst = F.max("pos_ecr") if skip_nulls else max_or_null("pos_ecr")
    return (
        starters(depth)
        .groupBy("league_id", "franchise_name", "pos")
        .agg(worst.cast("int").alias("worst_starter_ecr"))
    )


def trade_targets(
    depth: DataFrame, skip_nulls: bool = True, franchise: str | None = None
) -> DataFrame:
    """Other teams' bench players who would start for a franchise this season.

    For each franchise (``for_franchise``) and position: players of other
    franchises of the same league who are on their own bench, rank inside
    the league's starting range this season, and rank better than the
    franchise's worst starter there. ``skip_nulls=False`` gives the strict
    variant, where one unranked starter removes all targets at the position.
    ``franchise`` keeps one franchise's targets.

    One pass over the depth chart, on its league partitioning: a window per
    franchise and position gives each franchise's worst starter, a window per
    position collects those (at most one per franchise of the league), and
    each bench candidate is matched against that short list. The depth chart
    is neither joined to itself nor computed twice.
    """
    is_starter = F.col("roster_pos_rank") <= F.col("pos_starters_team")
    starter_ecr = F.when(is_starter, F.col("pos_ecr"))
    team_pos = Window.partitionBy("league_id", "pos", "franchise_name")
    worst = F.max(starter_ecr).over(team_pos)
    if not skip_nulls:
        all_ranked = F.count(F.when(is_starter, F.lit(1))).over(team_pos) == F.count(
            starter_ecr
        ).over(team_pos)
        worst = F.when(all_ranked, worst)
    need = F.struct(
        F.col("franchise_name").alias("for_franchise"), F.col("worst").alias("worst")
    )
    league_pos = Window.partitionBy("league_id", "pos")
    needs = F.collect_set(F.when(F.col("worst").isNotNull(), need)).over(league_pos)
    candidate = (F.col("pos_ecr") <= F.col("pos_starters_league")) & (
        F.col("roster_pos_rank") > F.col("pos_starters_team")
    )
    matched = (
        depth.withColumn("worst", worst)
        .withColumn("needs", needs)
        .where(candidate)
        .select("*", F.explode("needs").alias("need"))
        .where(
            (F.col("franchise_name") != F.col("need.for_franchise"))
            & (F.col("pos_ecr") < F.col("need.worst"))
        )
    )
    if franchise is not None:
        matched = matched.where(F.col("need.for_franchise") == F.lit(franchise))
    return matched.select(
        "league_id", F.col("need.for_franchise").alias("for_franchise"), *TARGET_COLUMNS
    )


def trade_target_counts(depth: DataFrame, skip_nulls: bool = True) -> DataFrame:
    """How many targets each franchise finds on each other franchise.

    Columns: league_id, for_franchise, franchise_name, n_targets, target_value.
    """
    return (
        trade_targets(depth, skip_nulls)
        .groupBy("league_id", "for_franchise", "franchise_name")
        .agg(
            F.count(F.lit(1)).alias("n_targets"),
            sum_or_zero("value_2qb").alias("target_value"),
        )
    )


def mutual_trade_partners(depth: DataFrame, skip_nulls: bool = True) -> DataFrame:
    """Pairs of franchises that each have trade targets on the other.

    Built from ``trade_target_counts`` joined to itself with the roles
    swapped, so only pairs that already have targets both ways are formed.
    Each pair appears once, with ``franchise_a`` before ``franchise_b`` by
    code points.
    Columns: league_id, franchise_a, franchise_b, a_targets, a_target_value,
    b_targets, b_target_value.
    """
    counts = trade_target_counts(depth, skip_nulls)
    a = counts.select(
        "league_id",
        F.col("for_franchise").alias("franchise_a"),
        F.col("franchise_name").alias("franchise_b"),
        F.col("n_targets").alias("a_targets"),
        F.col("target_value").alias("a_target_value"),
    ).where(F.col("franchise_a") < F.col("franchise_b"))
    b = counts.select(
        F.col("league_id").alias("b_league_id"),
        F.col("for_franchise").alias("b_for"),
        F.col("franchise_name").alias("b_on"),
        F.col("n_targets").alias("b_targets"),
        F.col("target_value").alias("b_target_value"),
    )
    pairs = a.join(
        b,
        (F.col("league_id") == F.col("b_league_id"))
        & (F.col("franchise_b") == F.col("b_for"))
        & (F.col("franchise_a") == F.col("b_on")),
    )
    return pairs.select(
        "league_id",
        "franchise_a",
        "franchise_b",
        "a_targets",
        "a_target_value",
        "b_targets",
        "b_target_value",
    )


def _by_value() -> list:
    """Most valuable first, unvalued last, then feed order."""
    return [
        F.desc_nulls_last("value_2qb"),
        F.asc("roster_ord"),
        F.asc_nulls_first("fp_id"),
    ]


def _away_list(candidates: DataFrame, k: int, franchise: str | None) -> DataFrame:
    if franchise is not None:
        candidates = candidates.where(F.col("franchise_name") == F.lit(franchise))
    ranked = top_per_group(candidates, ["league_id", "franchise_name"], _by_value(), k)
    return ranked.select(
        "league_id",
        "franchise_name",
        F.col("list_rank").cast("int").alias("list_rank"),
        *TARGET_COLUMNS[1:],
    )


def spare_players(depth: DataFrame) -> DataFrame:
    """Bench players outside the league's starting range on the dynasty page."""
    return depth.where(
        (F.col("dyn_pos_ecr") > F.col("pos_starters_league"))
        & (F.col("roster_pos_rank") > F.col("pos_starters_team"))
        & (F.col("dyn_pos_ecr") > F.col("pos_starters_team"))
    )


def trade_away_bench(depth: DataFrame, k: int = 5, franchise: str | None = None) -> DataFrame:
    """A franchise's most valuable bench players outside dynasty starting range.

    Candidates sit on the bench and rank outside the league's starting range
    on the dynasty page. The ``k`` most valuable per franchise are kept.
    """
    return _away_list(spare_players(depth), k, franchise)


def trade_away_consensus(
    depth: DataFrame, k: int = 5, franchise: str | None = None
) -> DataFrame:
    """A franchise's most valuable players outside both starting ranges.

    Candidates rank outside the league's starting range on both the season
    and the dynasty page; starters can qualify. ``k`` per franchise across
    all positions.
    """
    candidates = depth.where(
        (F.col("dyn_pos_ecr") > F.col("pos_starters_league"))
        & (F.col("pos_ecr") > F.col("pos_starters_league"))
    )
    return _away_list(candidates, k, franchise)


def team_assets(enriched: DataFrame, franchise: str | None = None) -> DataFrame:
    """Every franchise's players, most valuable first, numbered from 1."""
    if franchise is not None:
        enriched = enriched.where(F.col("franchise_name") == F.lit(franchise))
    ranked = top_per_group(enriched, ["league_id", "franchise_name"], _by_value(), None)
    return ranked.select(
        "league_id",
        "franchise_name",
        F.col("list_rank").cast("int").alias("list_rank"),
        "player_id",
        "player_name",
        "team",
        "age",
        "pos",
        "value_2qb",
    )


def trade_package_value(
    trade_sides: DataFrame, trade_items: DataFrame, enriched: DataFrame
) -> DataFrame:
    """Summed value of the players each side of each proposed trade offers.

    A side's items are its distinct selected players, looked up on the
    side's franchise. An empty side is worth 0. The value is NULL when any
    item is not on that franchise or has no value; a player matched twice
    through the crosswalk counts twice.
    Columns: league_id, trade_id, side, franchise_name, package_value.
    """
    sides = trade_sides.select("league_id", "trade_id", "side", "franchise_name")
    items = trade_items.select("league_id", "trade_id", "side", "player_id").distinct()
    owned = enriched.select(
        "league_id", "franchise_name", "player_id", "value_2qb", F.lit(True).alias("owned")
    )
    lines = sides.join(items, ["league_id", "trade_id", "side"], "left").join(
        owned, ["league_id", "franchise_name", "player_id"], "left"
    )
    is_item = F.col("player_id").isNotNull()
    is_owned = F.col("owned").isNotNull()
    return lines.groupBy("league_id", "trade_id", "side", "franchise_name").agg(
        F.when(F.count(F.when(is_item, F.lit(1))) == 0, F.lit(0.0))
        .when(
            (F.count(F.when(is_item & ~is_owned, F.lit(1))) > 0)
            | (F.count(F.when(is_owned & F.col("value_2qb").isNull(), F.lit(1))) > 0),
            F.lit(None).cast("double"),
        )
        .otherwise(F.sum("value_2qb"))
        .alias("package_value")
    )


def trade_value_balance(package_values: DataFrame) -> DataFrame:
    """Both sides of each trade side by side, with the difference.

    Columns: league_id, trade_id, side1_value, side2_value, difference.
    """
    side = F.col("side")
    return (
        package_values.groupBy("league_id", "trade_id")
        .agg(
            F.max(F.when(side == 1, F.col("package_value"))).alias("side1_value"),
            F.max(F.when(side == 2, F.col("package_value"))).alias("side2_value"),
        )
        .withColumn("difference", F.col("side1_value") - F.col("side2_value"))
    )


_WORST = """,
ws AS (SELECT league_id, franchise_name, pos,
              CAST(MAX(pos_ecr) AS INTEGER) AS worst_starter_ecr
       FROM depth WHERE roster_pos_rank <= pos_starters_team
       GROUP BY league_id, franchise_name, pos),
wss AS (SELECT league_id, franchise_name, pos,
               CAST(CASE WHEN COUNT(*) = COUNT(pos_ecr) THEN MAX(pos_ecr) END AS INTEGER)
                 AS worst_starter_ecr
        FROM depth WHERE roster_pos_rank <= pos_starters_team
        GROUP BY league_id, franchise_name, pos)
"""

#: Reference SQL (DuckDB) for ``worst_starter``.
WORST_STARTER_SQL = "WITH " + DEPTH_CTES_SQL + _WORST + "SELECT * FROM ws"
#: Reference SQL (DuckDB) for ``worst_starter`` without skipping NULLs.
WORST_STARTER_STRICT_SQL = "WITH " + DEPTH_CTES_SQL + _WORST + "SELECT * FROM wss"

_TARGETS = """
SELECT p.league_id, w.franchise_name AS for_franchise, p.franchise_name, p.player_id,
       p.player_name, p.pos, p.team, p.age, p.value_2qb, p.pos_ecr, p.dyn_pos_ecr
FROM depth p JOIN {worst} w ON p.league_id = w.league_id AND p.pos = w.pos
WHERE p.franchise_name <> w.franchise_name
  AND p.pos_ecr <= p.pos_starters_league
  AND p.roster_pos_rank > p.pos_starters_team
  AND p.pos_ecr < w.worst_starter_ecr
"""

#: Reference SQL (DuckDB) for ``trade_targets``.
TRADE_TARGETS_SQL = "WITH " + DEPTH_CTES_SQL + _WORST + _TARGETS.format(worst="ws")
#: Reference SQL (DuckDB) for ``trade_targets`` with the strict worst starter.
TRADE_TARGETS_STRICT_SQL = "WITH " + DEPTH_CTES_SQL + _WORST + _TARGETS.format(worst="wss")

#: Reference SQL (DuckDB) CTEs ending in ``tt``, the trade targets.
TRADE_TARGETS_CTES_SQL = (
    "WITH " + DEPTH_CTES_SQL + _WORST + ", tt AS (" + _TARGETS.format(worst="ws") + ")"
)

#: Reference SQL (DuckDB) for ``trade_target_counts``.
TRADE_TARGET_COUNTS_SQL = (
    TRADE_TARGETS_CTES_SQL
    + """
SELECT league_id, for_franchise, franchise_name, COUNT(*) AS n_targets,
       COALESCE(SUM(value_2qb), 0.0) AS target_value
FROM tt GROUP BY league_id, for_franchise, franchise_name
"""
)

_AWAY = """
SELECT league_id, franchise_name, CAST(list_rank AS INTEGER) AS list_rank, player_id,
       player_name, pos, team, age, value_2qb, pos_ecr, dyn_pos_ecr
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY league_id, franchise_name
                                   ORDER BY value_2qb DESC NULLS LAST, roster_ord ASC,
                                            fp_id ASC NULLS FIRST) AS list_rank
      FROM depth WHERE {cond})
WHERE list_rank <= 5
"""

#: Reference SQL (DuckDB) for ``trade_away_bench``.
TRADE_AWAY_BENCH_SQL = "WITH " + DEPTH_CTES_SQL + _AWAY.format(
    cond="dyn_pos_ecr > pos_starters_league AND roster_pos_rank > pos_starters_team "
    "AND dyn_pos_ecr > pos_starters_team"
)
#: Reference SQL (DuckDB) for ``trade_away_consensus``.
TRADE_AWAY_CONSENSUS_SQL = "WITH " + DEPTH_CTES_SQL + _AWAY.format(
    cond="dyn_pos_ecr > pos_starters_league AND pos_ecr > pos_starters_league"
)

#: Reference SQL (DuckDB) for ``team_assets``.
TEAM_ASSETS_SQL = (
    "WITH "
    + ENRICHED_CTES_SQL
    + """
SELECT league_id, franchise_name,
       CAST(ROW_NUMBER() OVER (PARTITION BY league_id, franchise_name
                               ORDER BY value_2qb DESC NULLS LAST, roster_ord ASC,
                                        fp_id ASC NULLS FIRST) AS INTEGER) AS list_rank,
       player_id, player_name, team, age, pos, value_2qb
FROM enriched
"""
)

_PACKAGES = """,
items AS (SELECT DISTINCT league_id, trade_id, side, player_id FROM trade_items),
lines AS (
  SELECT s.league_id, s.trade_id, s.side, s.franchise_name, i.player_id,
         e.value_2qb, e.roster_ord IS NOT NULL AS owned
  FROM trade_sides s
  LEFT JOIN items i ON s.league_id = i.league_id AND s.trade_id = i.trade_id AND s.side = i.side
  LEFT JOIN enriched e ON e.league_id = s.league_id AND e.franchise_name = s.franchise_name
                      AND e.player_id = i.player_id),
packages AS (
  SELECT league_id, trade_id, side, franchise_name,
         CASE WHEN COUNT(player_id) = 0 THEN 0.0
              WHEN COUNT(CASE WHEN player_id IS NOT NULL AND NOT owned THEN 1 END) > 0 THEN NULL
              WHEN COUNT(CASE WHEN owned AND value_2qb IS NULL THEN 1 END) > 0 THEN NULL
              ELSE SUM(value_2qb) END AS package_value
  FROM lines GROUP BY league_id, trade_id, side, franchise_name)
"""

#: Reference SQL (DuckDB) for ``trade_package_value``.
TRADE_PACKAGE_VALUE_SQL = "WITH " + ENRICHED_CTES_SQL + _PACKAGES + "SELECT * FROM packages"

#: Reference SQL (DuckDB) for ``trade_value_balance``.
TRADE_VALUE_BALANCE_SQL = (
    "WITH "
    + ENRICHED_CTES_SQL
    + _PACKAGES
    + """
SELECT league_id, trade_id,
       MAX(CASE WHEN side = 1 THEN package_value END) AS side1_value,
       MAX(CASE WHEN side = 2 THEN package_value END) AS side2_value,
       MAX(CASE WHEN side = 1 THEN package_value END)
         - MAX(CASE WHEN side = 2 THEN package_value END) AS difference
FROM packages GROUP BY league_id, trade_id
"""
)

#: Reference SQL (DuckDB) for ``mutual_trade_partners``.
MUTUAL_TRADE_PARTNERS_SQL = (
    "WITH "
    + DEPTH_CTES_SQL
    + _WORST
    + ", tt AS ("
    + _TARGETS.format(worst="ws")
    + """),
tc AS (SELECT league_id, for_franchise, franchise_name, COUNT(*) AS n_targets,
              COALESCE(SUM(value_2qb), 0.0) AS target_value
       FROM tt GROUP BY league_id, for_franchise, franchise_name)
SELECT a.league_id, a.for_franchise AS franchise_a, a.franchise_name AS franchise_b,
       a.n_targets AS a_targets, a.target_value AS a_target_value,
       b.n_targets AS b_targets, b.target_value AS b_target_value
FROM tc a JOIN tc b ON a.league_id = b.league_id AND a.franchise_name = b.for_franchise
                   AND a.for_franchise = b.franchise_name
WHERE a.for_franchise < a.franchise_name
"""
)
