"""Loaders keep every input row: in the clean table or in the quarantine."""

from __future__ import annotations

from compare import data_dir
from pyspark.sql import functions as F

from rosterlab.sources import loaders
from rosterlab.sources.tables import Snapshot


def test_value_sheet_rows_are_clean_or_quarantined(spark):
    raw = Snapshot(spark, data_dir("odd")).market_values()
    loaded = loaders.load_market_values(raw)
    assert loaded.quarantine.where(F.col("fp_id").isNotNull()).count() == 0
    assert loaded.clean.count() + loaded.quarantine.count() == raw.distinct().count()
    assert loaded.clean.where(F.isnan("value_2qb")).count() == 0


def test_ranking_rows_without_id_or_rank_are_quarantined(spark):
    raw = Snapshot(spark, data_dir("odd")).rankings()
    loaded = loaders.load_rankings(raw)
    bad = loaded.quarantine.where(
        F.col("player_id").isNotNull()
        & (F.regexp_extract("pos_rank", "([0-9]+)", 1).try_cast("int").isNotNull())
    )
    assert bad.count() == 0
    assert loaded.clean.where(F.col("pos_ecr").isNull()).count() == 0
    usable = raw.where(
        F.col("page").isin("consensus-cheatsheets", "dynasty-overall")
        & F.col("player_id").isNotNull()
    ).select("page", "player_id")
    kept = loaded.clean.select("page", "player_id")
    quarantined = loaded.quarantine.select("page", "player_id")
    never_quarantined = usable.join(quarantined, ["page", "player_id"], "left_anti")
    assert never_quarantined.distinct().join(kept, ["page", "player_id"], "left_anti").count() == 0


def test_crosswalk_rows_with_a_missing_id_are_quarantined(spark):
    raw = Snapshot(spark, data_dir("odd")).player_ids()
    loaded = loaders.load_player_crosswalk(raw)
    complete = raw.where(F.col("fantasypros_id").isNotNull() & F.col("sleeper_id").isNotNull())
    assert loaded.quarantine.count() == raw.count() - complete.count()
    pairs = complete.select("fantasypros_id", "sleeper_id").distinct()
    assert loaded.clean.count() == pairs.count()
