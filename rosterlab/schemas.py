"""Declared schemas of the stored snapshots the analyser reads.

Every input is read with one of these schemas: columns are bound by name,
extra columns in the files are ignored, and a missing column is reported by
name before any job runs.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SLOTS = _schema(("pos", StringType()), ("n_slots", IntegerType()))

PLAYERS = _schema(
    ("player_id", StringType()),
    ("player_name", StringType()),
    ("pos", StringType()),
    ("team", StringType()),
    ("age", DoubleType()),
    ("status", StringType()),
    ("fantasy_positions", ArrayType(StringType())),
    ("years_exp", IntegerType()),
    ("search_rank", IntegerType()),
    ("updated_at", TimestampType()),
)

PLAYER_IDS = _schema(
    ("fantasypros_id", StringType()),
    ("sleeper_id", StringType()),
    ("mfl_id", StringType()),
    ("name", StringType()),
    ("position", StringType()),
)

MARKET_VALUES = _schema(
    ("fp_id", StringType()),
    ("player", StringType()),
    ("pos", StringType()),
    ("team", StringType()),
    ("age", DoubleType()),
    ("draft_year", IntegerType()),
    ("value_1qb", DoubleType()),
    ("value_2qb", DoubleType()),
    ("ecr_1qb", DoubleType()),
    ("ecr_2qb", DoubleType()),
    ("ecr_pos", DoubleType()),
    ("scrape_date", TimestampType()),
)

RANKINGS = _schema(
    ("page", StringType()),
    ("player_id", LongType()),
    ("player_name", StringType()),
    ("pos", StringType()),
    ("team", StringType()),
    ("pos_rank", StringType()),
    ("rank_ecr", DoubleType()),
    ("sd", DoubleType()),
    ("scraped_at", TimestampType()),
)

ROSTERS = _schema(
    ("league_id", StringType()),
    ("season", IntegerType()),
    ("franchise_id", IntegerType()),
    ("franchise_name", StringType()),
    ("player_id", StringType()),
    ("player_name", StringType()),
    ("pos", StringType()),
    ("team", StringType()),
    ("age", DoubleType()),
    ("roster_ord", LongType()),
    ("pulled_at", TimestampType()),
)

PICK_VALUES = _schema(
    ("pick_season", IntegerType()),
    ("pick_round", IntegerType()),
    ("value_1qb", DoubleType()),
    ("value_2qb", DoubleType()),
    ("scrape_date", TimestampType()),
)

DRAFT_PICKS = _schema(
    ("league_id", StringType()),
    ("season", IntegerType()),
    ("pick_season", IntegerType()),
    ("pick_round", IntegerType()),
    ("original_franchise_id", IntegerType()),
    ("franchise_id", IntegerType()),
    ("franchise_name", StringType()),
)

ROSTER_SCORES = _schema(
    ("league_id", StringType()),
    ("sim", IntegerType()),
    ("week", IntegerType()),
    ("franchise_id", IntegerType()),
    ("franchise_name", StringType()),
    ("player_id", StringType()),
    ("player_name", StringType()),
    ("pos", StringType()),
    ("team", StringType()),
    ("projected_score", DoubleType()),
    ("is_starter", BooleanType()),
    ("loaded_at", TimestampType()),
)

MATCHUPS = _schema(
    ("league_id", StringType()),
    ("sim", IntegerType()),
    ("week", IntegerType()),
    ("franchise_id", IntegerType()),
    ("franchise_name", StringType()),
    ("opponent_id", IntegerType()),
    ("opponent_name", StringType()),
)

TRADE_SIDES = _schema(
    ("league_id", StringType()),
    ("trade_id", LongType()),
    ("side", IntegerType()),
    ("franchise_name", StringType()),
    ("proposed_at", TimestampType()),
)

TRADE_ITEMS = _schema(
    ("league_id", StringType()),
    ("trade_id", LongType()),
    ("side", IntegerType()),
    ("player_id", StringType()),
    ("selected_at", TimestampType()),
)

#: Declared schema of every snapshot table, by table name.
TABLES: dict[str, StructType] = {
    "slots": SLOTS,
    "players": PLAYERS,
    "player_ids": PLAYER_IDS,
    "market_values": MARKET_VALUES,
    "rankings": RANKINGS,
    "rosters": ROSTERS,
    "draft_picks": DRAFT_PICKS,
    "pick_values": PICK_VALUES,
    "roster_scores": ROSTER_SCORES,
    "matchups": MATCHUPS,
    "trade_sides": TRADE_SIDES,
    "trade_items": TRADE_ITEMS,
}

#: Report schemas, used to read written reports back with declared types.
STRENGTH_REPORT = _schema(
    ("league_id", StringType()),
    ("franchise_name", StringType()),
    ("pos", StringType()),
    ("pos_value", DoubleType()),
    ("worst_value", DoubleType()),
    ("best_value", DoubleType()),
)
