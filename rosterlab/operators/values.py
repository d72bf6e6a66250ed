"""Market values, the id crosswalk and roster enrichment.

Two id spaces meet here: the league platform's ``player_id`` (``sleeper_id``
in the crosswalk) and the value and ranking provider's id (``fp_id`` as text
in the value sheet, a number on the ranking pages)::

    rosters.player_id = player_ids.sleeper_id
                        player_ids.fantasypros_id = market_values.fp_id
                                                    number(fp_id) = rankings.player_id

Everything on the right of ``rosters`` is player-level: it is bounded by the
number of players, not by the number of leagues. The roster side joins each of
these tables by itself, so Spark knows how small each one is and copies it to
the roster rows instead of shuffling them. Tables too large for that are joined
by a shuffle, where adaptive execution splits popular players.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlab.functions.columns import lenient_bigint, nan_to_null
from rosterlab.operators.rankings import ecr_lookup


def clean_values(market_values: DataFrame) -> DataFrame:
    """The value sheet with exact repeats counted once and NaN values as NULL."""
    return market_values.distinct().withColumn("value_2qb", nan_to_null("value_2qb"))


def clean_crosswalk(player_ids: DataFrame) -> DataFrame:
    """The id crosswalk with exact repeats counted once."""
    return player_ids.distinct()


def _same_id(left: str, right: str, na_matches: bool) -> Column:
    """Id equality; with ``na_matches`` a NULL id also matches a NULL id."""
    if na_matches:
        return F.col(left).eqNullSafe(F.col(right))
    return F.col(left) == F.col(right)


def player_values(
    market_values: DataFrame, player_ids: DataFrame, na_matches: bool = False
) -> DataFrame:
    """Every value sheet row with the platform id attached through the crosswalk.

    ``fp_id`` and ``fantasypros_id`` are compared as exact text, before any
    cast, so ``12345.0`` does not match ``12345``. A provider id mapped to two
    platform ids gives two rows; an unmatched row keeps a NULL ``sleeper_id``.
    NULL ids match nothing unless ``na_matches`` is set, which makes them
    match each other.
    """
    values = clean_values(market_values)
    ids = clean_crosswalk(player_ids).select("fantasypros_id", "sleeper_id")
    return values.join(ids, _same_id("fp_id", "fantasypros_id", na_matches), "left").select(
        "fp_id", "sleeper_id", "player", "pos", "value_2qb", "ecr_2qb", "ecr_pos"
    )


def distinct_roster_rows(rosters: DataFrame, columns: list[str]) -> DataFrame:
    """The given roster columns, with feed copies (same ``roster_ord``) once.

    Copies are identical rows, and ``roster_ord`` tells apart rows that are
    not copies, so a distinct over any column set that includes it drops
    exactly the copies. The distinct is a hash aggregation that removes
    copies map-side, before the shuffle, however many there are.
    """
    keep = list(dict.fromkeys(["league_id", "roster_ord", *columns]))
    return rosters.select(*keep).distinct()


ENRICHED_COLUMNS = [
    "league_id",
    "franchise_name",
    "player_id",
    "player_name",
    "team",
    "age",
    "pos",
    "fp_id",
    "value_2qb",
    "pos_ecr",
    "dyn_pos_ecr",
    "roster_ord",
]


#: Columns that describe a player and that no total or rank depends on.
PLAYER_DETAILS = ("player_name", "team", "age")

#: Enriched columns that come from the roster itself.
ROSTER_SIDE_COLUMNS = [
    c for c in ENRICHED_COLUMNS if c not in ("fp_id", "value_2qb", "pos_ecr", "dyn_pos_ecr")
]


def enrich_rosters(
    rosters: DataFrame,
    player_ids: DataFrame,
    market_values: DataFrame,
    rankings: DataFrame,
    roster_columns: tuple[str, ...] = (),
    na_matches: bool = False,
    player_details: bool = True,
) -> DataFrame:
    """Every rostered player with market value and season and dynasty rank.

    A player crosswalked to two provider ids on the value sheet gives two rows;
    a provider id missing from the sheet adds none. Players with no match are
    kept once, with NULL value columns. Position, name, club and age are the
    roster's. ``roster_columns`` keeps further roster columns. NULL ids match
    nothing unless ``na_matches`` is set. Without ``player_details`` the result
    lacks name, club and age, which are then neither read nor shuffled:
    Catalyst can't prune the columns of a distinct by itself.
    """
    dropped = () if player_details else PLAYER_DETAILS
    own = [c for c in ROSTER_SIDE_COLUMNS if c not in dropped]
    roster = distinct_roster_rows(rosters, own + list(roster_columns))
    values = clean_values(market_values).select(
        "fp_id", "value_2qb", lenient_bigint("fp_id").alias("fp_num")
    )
    # A semi join keeps Spark's size estimate of the crosswalk, a join would not.
    valued_ids = (
        clean_crosswalk(player_ids)
        .select("sleeper_id", "fantasypros_id", F.lit(True).alias("valued"))
        .join(values, _same_id("fantasypros_id", "fp_id", na_matches), "left_semi")
    )
    ranks = ecr_lookup(rankings).withColumnRenamed("player_id", "rank_player_id")
    return (
        roster.join(valued_ids, _same_id("player_id", "sleeper_id", na_matches), "left")
        .join(values, _same_id("fantasypros_id", "fp_id", na_matches) & F.col("valued"), "left")
        .join(ranks, F.col("fp_num") == F.col("rank_player_id"), "left")
        .select(*[c for c in ENRICHED_COLUMNS if c not in dropped], *roster_columns)
    )


def value_rosters(rosters: DataFrame, player_ids: DataFrame, market_values: DataFrame) -> DataFrame:
    """Every rostered player with market value, as ``enrich_rosters`` but without ranks.

    Columns: league_id, franchise_name, player_id, roster_ord, value_2qb.
    """
    values = clean_values(market_values).select("fp_id", "value_2qb")
    valued_ids = (
        clean_crosswalk(player_ids)
        .join(values, F.col("fantasypros_id") == F.col("fp_id"), "left_semi")
        .select("sleeper_id", "fantasypros_id")
    )
    return (
        distinct_roster_rows(rosters, ["franchise_name", "player_id"])
        .join(valued_ids, F.col("player_id") == F.col("sleeper_id"), "left")
        .join(values, F.col("fantasypros_id") == F.col("fp_id"), "left")
        .select("league_id", "franchise_name", "player_id", "roster_ord", "value_2qb")
    )


#: Reference SQL (DuckDB) for ``player_values``.
PLAYER_VALUES_SQL = """
WITH mv AS (SELECT DISTINCT * FROM market_values),
     pi AS (SELECT DISTINCT * FROM player_ids)
SELECT mv.fp_id, pi.sleeper_id, mv.player, mv.pos,
       CASE WHEN isnan(mv.value_2qb) THEN NULL ELSE mv.value_2qb END AS value_2qb,
       mv.ecr_2qb, mv.ecr_pos
FROM mv LEFT JOIN pi ON mv.fp_id = pi.fantasypros_id
"""

#: Reference SQL (DuckDB) CTEs building ``enriched``: the season's roster rows
#: with value and ranks. The other queries' reference SQL starts from this text.
ENRICHED_CTES_SQL = """
r AS (SELECT DISTINCT ON (league_id, roster_ord) * FROM rosters WHERE season = 2021),
pi AS (SELECT DISTINCT * FROM player_ids),
mv AS (SELECT DISTINCT * FROM market_values),
ecr AS (
  SELECT player_id,
         MIN(CASE WHEN page = 'consensus-cheatsheets' THEN e END) AS pos_ecr,
         MIN(CASE WHEN page = 'dynasty-overall' THEN e END) AS dyn_pos_ecr
  FROM (SELECT page, player_id,
               TRY_CAST(regexp_extract(pos_rank, '([0-9]+)', 1) AS INTEGER) AS e
        FROM rankings
        WHERE page IN ('consensus-cheatsheets', 'dynasty-overall') AND player_id IS NOT NULL)
  GROUP BY player_id),
mvx AS (
  SELECT pi.sleeper_id, mv.fp_id,
         CASE WHEN isnan(mv.value_2qb) THEN NULL ELSE mv.value_2qb END AS value_2qb,
         TRY_CAST(trunc(TRY_CAST(mv.fp_id AS DOUBLE)) AS BIGINT) AS fp_num
  FROM mv JOIN pi ON mv.fp_id = pi.fantasypros_id),
enriched AS (
  SELECT r.league_id, r.franchise_name, r.player_id, r.player_name, r.team, r.age, r.pos,
         m.fp_id, m.value_2qb, e.pos_ecr, e.dyn_pos_ecr, r.roster_ord
  FROM r
  LEFT JOIN mvx m ON r.player_id = m.sleeper_id
  LEFT JOIN ecr e ON m.fp_num = e.player_id)
"""

#: Reference SQL (DuckDB) for ``enrich_rosters``.
ENRICH_ROSTERS_SQL = (
    "WITH "
    + ENRICHED_CTES_SQL
    + """SELECT league_id, franchise_name, player_id, player_name, team, age, pos, fp_id,
       value_2qb, pos_ecr, dyn_pos_ecr, roster_ord
FROM enriched"""
)
