"""Future rookie draft picks: listing, ownership inventory and valuation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlab.functions.columns import nan_to_null, sum_or_zero
from rosterlab.operators.values import clean_values
from rosterlab.sources.tables import scope_leagues

PICK_KEY = ["league_id", "pick_season", "pick_round", "original_franchise_id"]


def league_draft_picks(draft_picks: DataFrame, league_ids: list[str] | None = None) -> DataFrame:
    """Each chosen league's draft picks, every column unchanged.

    ``league_ids=None`` keeps all leagues. Picks are not valued here.
    """
    return scope_leagues(draft_picks, league_ids)


def draft_pick_inventory(draft_picks: DataFrame) -> DataFrame:
    """Picks owned, acquired and traded away per franchise and draft year.

    A franchise appears for a draft year when it owns or originally owned at
    least one pick of it. ``n_owned - n_acquired + n_traded_away`` is the
    number of its own picks that year.
    Columns: league_id, franchise_id, pick_season, n_owned, n_acquired,
    n_traded_away.
    """
    picks = draft_picks.dropDuplicates(PICK_KEY)
    traded = F.col("franchise_id") != F.col("original_franchise_id")
    as_owner = picks.select(
        "league_id",
        "franchise_id",
        "pick_season",
        F.lit(1).alias("owned"),
        F.when(traded, 1).otherwise(0).alias("acquired"),
        F.lit(0).alias("traded_away"),
    )
    as_original = picks.select(
        "league_id",
        F.col("original_franchise_id").alias("franchise_id"),
        "pick_season",
        F.lit(0).alias("owned"),
        F.lit(0).alias("acquired"),
        F.when(traded, 1).otherwise(0).alias("traded_away"),
    )
    return (
        as_owner.unionByName(as_original)
        .groupBy("league_id", "franchise_id", "pick_season")
        .agg(
            F.sum("owned").cast("bigint").alias("n_owned"),
            F.sum("acquired").cast("bigint").alias("n_acquired"),
            F.sum("traded_away").cast("bigint").alias("n_traded_away"),
        )
    )


def rookie_round_values(market_values: DataFrame, league_sizes: DataFrame) -> DataFrame:
    """Expected value of a pick per league size and round.

    The latest rookie class on the value sheet (its largest ``draft_year``)
    is ranked by value. In a league of ``n`` franchises, round ``r`` drafts
    rookies ranked ``(r - 1) * n + 1`` to ``r * n``; a pick of that round is
    worth their mean value (0 if none of them is valued). The class and the
    set of (league size, round) pairs are both small, so this lookup stays
    tiny however many leagues there are.
    Columns: n_franchises, pick_round, round_value.
    """
    values = clean_values(market_values).where(F.col("value_2qb").isNotNull())
    latest = values.agg(F.max("draft_year").alias("draft_year"))
    by_value = Window.partitionBy("draft_year").orderBy(F.desc("value_2qb"), F.asc("fp_id"))
    rookies = values.join(latest, "draft_year").select(
        F.row_number().over(by_value).alias("rookie_rank"), "value_2qb"
    )
    slots = league_sizes.select(
        "n_franchises",
        "pick_round",
        F.explode(
            F.sequence(
                (F.col("pick_round") - 1) * F.col("n_franchises") + 1,
                F.col("pick_round") * F.col("n_franchises"),
            )
        ).alias("rookie_rank"),
    )
    return (
        slots.join(rookies, "rookie_rank", "left")
        .groupBy("n_franchises", "pick_round")
        .agg(F.coalesce(F.avg("value_2qb"), F.lit(0.0)).alias("round_value"))
    )


def pick_prices(pick_values: DataFrame) -> DataFrame:
    """One price per draft and round; repeated rows count once.

    Columns: pick_season, pick_round, price.
    """
    return pick_values.groupBy("pick_season", "pick_round").agg(F.max(nan_to_null("value_2qb")).alias("price"))


def draft_pick_values(
    draft_picks: DataFrame,
    market_values: DataFrame,
    enriched: DataFrame,
    discount_per_year: float = 1.0,
    pick_values: DataFrame | None = None,
) -> DataFrame:
    """Value each franchise's future picks and add it to its roster value.

    A pick is worth what ``pick_values`` asks for its draft and round. Where
    that has no price, it is worth the mean value of the rookies its round would
    draft (``rookie_round_values``), multiplied by ``discount_per_year`` for
    every year after the next draft. Picks count for their current owner. Roster
    value is the franchise's summed player value (NULLs skipped); franchises
    are matched by league and ``franchise_id``, so ``enriched`` must carry
    it (``enrich_rosters(roster_columns=["franchise_id"])``).
    Columns: league_id, franchise_id, n_picks, picks_value, roster_value,
    total_value.
    """
    picks = draft_picks.dropDuplicates(PICK_KEY)
    sizes = picks.groupBy("league_id").agg(
        F.count_distinct("original_franchise_id").alias("n_franchises")
    )
    sized = picks.join(sizes, "league_id")
    needed = sized.select("n_franchises", "pick_round").distinct()
    rounds = rookie_round_values(market_values, needed)
    first_draft = F.min("pick_season").over(Window.partitionBy("league_id"))
    years_out = F.col("pick_season") - first_draft
    by_rookies = F.coalesce(F.col("round_value"), F.lit(0.0)) * F.pow(
        F.lit(float(discount_per_year)), years_out.cast("double")
    )
    valued = sized.join(rounds, ["n_franchises", "pick_round"], "left")
    if pick_values is None:
        valued = valued.withColumn("pick_value", by_rookies)
    else:
        valued = valued.join(pick_prices(pick_values), ["pick_season", "pick_round"], "left").withColumn(
            "pick_value", F.coalesce("price", by_rookies)
        )
    # Summed as exact decimals, so that totals do not depend on the order of rows.
    pick_totals = valued.groupBy("league_id", "franchise_id").agg(
        F.count(F.lit(1)).alias("n_picks"), F.sum(F.col("pick_value").cast("decimal(28,6)")).cast("double").alias("picks_value")
    )
    roster_totals = enriched.groupBy("league_id", "franchise_id").agg(
        sum_or_zero("value_2qb").alias("roster_value")
    )
    return (
        pick_totals.join(roster_totals, ["league_id", "franchise_id"], "full")
        .select(
            "league_id",
            "franchise_id",
            F.coalesce("n_picks", F.lit(0)).cast("bigint").alias("n_picks"),
            F.coalesce("picks_value", F.lit(0.0)).alias("picks_value"),
            F.coalesce("roster_value", F.lit(0.0)).alias("roster_value"),
        )
        .withColumn("total_value", F.col("picks_value") + F.col("roster_value"))
    )


#: Reference SQL (DuckDB) for ``league_draft_picks`` over all leagues.
LEAGUE_DRAFT_PICKS_SQL = "SELECT * FROM draft_picks WHERE season = 2021"

#: Reference SQL (DuckDB) for ``draft_pick_inventory``.
DRAFT_PICK_INVENTORY_SQL = """
WITH p AS (SELECT DISTINCT ON (league_id, pick_season, pick_round, original_franchise_id) *
           FROM draft_picks WHERE season = 2021),
u AS (SELECT league_id, franchise_id, pick_season, 1 AS owned,
             CASE WHEN franchise_id <> original_franchise_id THEN 1 ELSE 0 END AS acquired,
             0 AS traded_away FROM p
      UNION ALL
      SELECT league_id, original_franchise_id, pick_season, 0, 0,
             CASE WHEN franchise_id <> original_franchise_id THEN 1 ELSE 0 END FROM p)
SELECT league_id, franchise_id, pick_season, CAST(SUM(owned) AS BIGINT) AS n_owned,
       CAST(SUM(acquired) AS BIGINT) AS n_acquired,
       CAST(SUM(traded_away) AS BIGINT) AS n_traded_away
FROM u GROUP BY league_id, franchise_id, pick_season
"""
