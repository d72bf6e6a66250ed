"""Free agents: valued players at slotted positions whom a league does not roster.

The pool of valued players is player-level (bounded by the number of
players), while the leagues grow with the data. The full free-agent list is
one row per league and unrostered pool player by definition, so it is as
large as leagues x pool. The reports the analyser shows never need it:

* ``top_free_agents`` keeps ten per league. League ``L`` can hide at most
  ``m_L`` pool rows (those of the players it rosters), so its top ten lie
  within the first ``10 + m_L`` pool rows in value order. Each league asks
  for exactly those ranks, an equi-join on the pool rank, and the work stays
  linear in the number of leagues with no cap on the answer.
* ``free_agent_upgrades`` joins each franchise's starter floor to the pool
  on position and value, so it only produces rows that are in its answer
  before the rostered players are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlab.functions.joins import bounded_broadcast
from rosterlab.operators.depth import DEPTH_CTES_SQL, starters
from rosterlab.operators.values import clean_crosswalk, clean_values

POOL_COLUMNS = [
    "player_id",
    "player_name",
    "pos",
    "age",
    "fp_id",
    "value_2qb",
    "ecr_2qb",
    "ecr_pos",
]


def free_agent_pool(
    players: DataFrame, player_ids: DataFrame, market_values: DataFrame, slots: DataFrame
) -> DataFrame:
    """Valued platform players at positions that have starter slots.

    Platform players are joined to the crosswalk on the platform id and to
    the value sheet on the provider id as text; rows without a value are
    dropped. A player on two valued provider ids gives two rows. Position
    and age are the platform's; ``ecr_2qb`` and ``ecr_pos`` the value sheet's.
    """
    slotted = players.join(slots.select("pos"), "pos", "left_semi")
    ids = clean_crosswalk(player_ids).select("fantasypros_id", "sleeper_id")
    values = (
        clean_values(market_values)
        .where(F.col("value_2qb").isNotNull())
        .select("fp_id", "value_2qb", "ecr_2qb", "ecr_pos")
    )
    return (
        slotted.join(ids, F.col("player_id") == F.col("sleeper_id"))
        .join(values, F.col("fantasypros_id") == F.col("fp_id"))
        .select(*POOL_COLUMNS)
    )


def _leagues(rosters: DataFrame) -> DataFrame:
    return rosters.select("league_id").distinct()


def _rostered(rosters: DataFrame) -> DataFrame:
    """Distinct (league, player) pairs; NULL ids exclude nobody."""
    return (
        rosters.where(F.col("player_id").isNotNull())
        .select("league_id", "player_id")
        .distinct()
    )


def _taken_bits(rostered: DataFrame, places: DataFrame) -> DataFrame:
    """Per league one bit for every place of the pool, set if it is rostered.

    ``taken`` is an array of 64-bit words. A league that rosters nobody from the pool
    has no row.
    """
    word = F.floor(F.col("place") / 64).cast("int")
    words = (
        rostered.join(places, "player_id")
        .groupBy("league_id", word.alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, place % 64)")).alias("bits"))
        .groupBy("league_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words"))
    )
    every = F.sequence(F.lit(0), F.array_max(F.map_keys("words")))
    return words.select(
        "league_id", F.transform(every, lambda w: F.coalesce(F.try_element_at("words", w), F.lit(0))).alias("taken")
    )


def free_agents(pool: DataFrame, rosters: DataFrame) -> DataFrame:
    """Every league's unrostered pool players.

    The result is one row per league and pool row whose player that league
    does not roster, so its size is leagues x pool by definition. The pool
    is a player-level table and is replicated to every league's partition.
    Its players are numbered, and each league carries one bit for each of them, so
    the product is never shuffled and a row costs one look at a bit.
    Columns: league_id, then the pool columns.
    """
    # Rows of one player share a number. The pool is player-level, so one task can number it.
    numbered = bounded_broadcast(pool.withColumn("place", F.dense_rank().over(Window.orderBy("player_id")) - 1))
    taken = _taken_bits(_rostered(rosters), numbered.select("player_id", "place").distinct())
    per_league = _leagues(rosters).join(taken, "league_id", "left").crossJoin(numbered)
    word = F.coalesce(F.get("taken", F.floor(F.col("place") / 64).cast("int")), F.lit(0))
    free = F.getbit(word, (F.col("place") % 64).cast("int")) == 0
    return per_league.where(free).select("league_id", *POOL_COLUMNS)


def _pool_order() -> list:
    return [
        F.desc("value_2qb"),
        F.asc("player_id"),
        F.asc("fp_id"),
        F.asc_nulls_first("ecr_2qb"),
        F.asc_nulls_first("ecr_pos"),
    ]


def top_free_agents(pool: DataFrame, rosters: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most valuable unrostered pool players of every league.

    Ordered by value, then player id and provider id. The pool is numbered
    once (it is player-level, so a single ordered window over it is small);
    each league then looks up only the first ``k + m_L`` numbers, where
    ``m_L`` counts the pool rows of players that league rosters. Removing
    its rostered players leaves at least ``k`` of them whenever the league
    has ``k`` free agents at all, so the answer is exact.
    Columns: league_id, list_rank, player_id, player_name, pos, age,
    value_2qb, ecr_2qb, ecr_pos.
    """
    numbered = bounded_broadcast(
        pool.withColumn("pool_rank", F.row_number().over(Window.orderBy(*_pool_order())))
    )
    rostered = _rostered(rosters)
    hidden = (
        rostered.join(numbered.select("player_id"), "player_id")
        .groupBy("league_id")
        .agg(F.count(F.lit(1)).alias("n_hidden"))
    )
    wanted = (
        _leagues(rosters)
        .join(hidden, "league_id", "left")
        .select(
            "league_id",
            F.explode(
                F.sequence(F.lit(1), F.lit(k) + F.coalesce(F.col("n_hidden"), F.lit(0)))
            ).alias("pool_rank"),
        )
    )
    candidates = wanted.join(numbered, "pool_rank").join(
        rostered, ["league_id", "player_id"], "left_anti"
    )
    by_league = Window.partitionBy("league_id").orderBy("pool_rank")
    return (
        candidates.withColumn("list_rank", F.row_number().over(by_league))
        .where(F.col("list_rank") <= F.lit(k))
        .select(
            "league_id",
            F.col("list_rank").cast("int").alias("list_rank"),
            "player_id",
            "player_name",
            "pos",
            "age",
            "value_2qb",
            "ecr_2qb",
            "ecr_pos",
        )
    )


def free_agent_upgrades(pool: DataFrame, rosters: DataFrame, depth: DataFrame) -> DataFrame:
    """Unrostered players worth more than a franchise's cheapest valued starter.

    For each franchise and position with at least one valued starter, the
    floor is the smallest starter value; every free agent of the league at
    that position above the floor is listed with the gain over it.
    Columns: league_id, franchise_name, pos, player_id, player_name,
    value_2qb, value_gain.
    """
    floors = (
        starters(depth)
        .where(F.col("value_2qb").isNotNull())
        .groupBy("league_id", "franchise_name", "pos")
        .agg(F.min("value_2qb").alias("floor_value"))
    )
    fa = bounded_broadcast(
        pool.select(F.col("pos").alias("fa_pos"), "player_id", "player_name", "value_2qb")
    )
    above = floors.join(
        fa, (F.col("pos") == F.col("fa_pos")) & (F.col("value_2qb") > F.col("floor_value"))
    )
    return above.join(_rostered(rosters), ["league_id", "player_id"], "left_anti").select(
        "league_id",
        "franchise_name",
        "pos",
        "player_id",
        "player_name",
        "value_2qb",
        (F.col("value_2qb") - F.col("floor_value")).alias("value_gain"),
    )


_POOL_CTES = """
pool AS (
  SELECT p.player_id, p.player_name, p.pos, p.age, m.fp_id,
         m.value_2qb, m.ecr_2qb, m.ecr_pos
  FROM players p
  JOIN (SELECT DISTINCT * FROM player_ids) x ON p.player_id = x.sleeper_id
  JOIN (SELECT DISTINCT * FROM market_values) m ON x.fantasypros_id = m.fp_id
  WHERE p.pos IN (SELECT pos FROM slots) AND m.value_2qb IS NOT NULL AND NOT isnan(m.value_2qb)),
lg AS (SELECT DISTINCT league_id FROM rosters WHERE season = 2021),
ros AS (SELECT DISTINCT league_id, player_id FROM rosters
        WHERE season = 2021 AND player_id IS NOT NULL),
fa AS (
  SELECT lg.league_id, pool.* FROM lg CROSS JOIN pool
  WHERE NOT EXISTS (SELECT 1 FROM ros WHERE ros.league_id = lg.league_id
                                        AND ros.player_id = pool.player_id))
"""

#: Reference SQL (DuckDB) for ``free_agents``.
FREE_AGENTS_SQL = "WITH " + _POOL_CTES + "SELECT * FROM fa"

#: Reference SQL (DuckDB) for ``top_free_agents``.
TOP_FREE_AGENTS_SQL = (
    "WITH "
    + _POOL_CTES
    + """
SELECT league_id, CAST(list_rank AS INTEGER) AS list_rank, player_id, player_name, pos, age,
       value_2qb, ecr_2qb, ecr_pos
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY league_id
                                   ORDER BY value_2qb DESC, player_id ASC, fp_id ASC,
                                            ecr_2qb ASC NULLS FIRST,
                                            ecr_pos ASC NULLS FIRST) AS list_rank
      FROM fa)
WHERE list_rank <= 10
"""
)

#: Reference SQL (DuckDB) for ``free_agent_upgrades``.
FREE_AGENT_UPGRADES_SQL = (
    "WITH "
    + DEPTH_CTES_SQL
    + ","
    + _POOL_CTES
    + """,
floors AS (SELECT league_id, franchise_name, pos, MIN(value_2qb) AS floor_value
           FROM depth WHERE roster_pos_rank <= pos_starters_team AND value_2qb IS NOT NULL
           GROUP BY league_id, franchise_name, pos)
SELECT f.league_id, f.franchise_name, f.pos, fa.player_id, fa.player_name, fa.value_2qb,
       fa.value_2qb - f.floor_value AS value_gain
FROM floors f JOIN fa ON f.league_id = fa.league_id AND f.pos = fa.pos
WHERE fa.value_2qb > f.floor_value
"""
)
