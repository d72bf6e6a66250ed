"""Odd text, numbers, files and keys in the inputs, all made up for the tests."""

from __future__ import annotations

import os
import tempfile

import pytest
from compare import data_dir
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rosterlab.functions.columns import lenient_bigint
from rosterlab.plans.analyser import load_ranked_rosters
from rosterlab.sources import reports
from rosterlab.sources.tables import MissingColumnsError, Snapshot, read_table
from rosterlab.streaming.scores import ScoreTables, run_until_caught_up


def test_csv_reports_keep_line_breaks(spark):
    path = f"{tempfile.mkdtemp(prefix='rosterlab-csv-')}/report"
    schema = StructType([StructField("name", StringType()), StructField("id", StringType())])
    rows = [("two\nlines", "1"), ("carriage\r\nreturn", "2"), ('"quoted"\n', None)]
    reports.write_csv(spark.createDataFrame(rows, schema), path)
    got = {tuple(r) for r in reports.read_csv(spark, path, schema).collect()}
    assert got == set(rows)


def test_ids_are_read_as_plain_numbers(spark):
    texts = ["12345.0", "12.7", "123d", "9007199254740993", "NaN", "", None, "-4.5", "abc"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(lenient_bigint("t")).collect()]
    assert got == [12345, 12, None, 9007199254740993, None, None, None, -4, None]


def test_a_column_lost_between_reads_is_named(spark):
    folder = tempfile.mkdtemp(prefix="rosterlab-tables-")
    slots = read_table(spark, data_dir("sf0.001"), "slots")
    slots.write.parquet(f"{folder}/slots.parquet")
    assert read_table(spark, folder, "slots").count() == 4
    slots.select("pos").write.mode("overwrite").parquet(f"{folder}/slots.parquet")
    with pytest.raises(MissingColumnsError, match="n_slots"):
        read_table(spark, folder, "slots")


def test_a_table_in_a_folder_without_suffix_is_found_by_address(spark):
    folder = tempfile.mkdtemp(prefix="rosterlab-tables-")
    read_table(spark, data_dir("sf0.001"), "slots").write.parquet(f"{folder}/slots")
    assert read_table(spark, f"file://{folder}", "slots").count() == 4


def test_a_row_without_league_fails_a_choice_of_leagues(spark):
    snap = Snapshot(spark, data_dir("sf0.001"))
    rosters = snap.rosters()
    league = rosters.first()["league_id"]
    broken = rosters.union(rosters.limit(1).withColumn("league_id", F.lit(None).cast("string")))
    snap.rosters = lambda: broken
    with pytest.raises(Exception, match="league_id must not be NULL"):
        load_ranked_rosters(snap, [league]).collect()


def test_score_files_dated_weeks_back_count(spark):
    scores = Snapshot(spark, data_dir("sf0.001")).roster_scores()
    root = tempfile.mkdtemp(prefix="rosterlab-stream-")
    scores.limit(40).repartition(2).write.parquet(f"{root}/landing")
    files = sorted(f for f in os.listdir(f"{root}/landing") if f.endswith(".parquet"))
    now = os.stat(f"{root}/landing/{files[1]}").st_mtime
    os.utime(f"{root}/landing/{files[0]}", (now - 30 * 86400, now - 30 * 86400))
    tables = ScoreTables(spark, f"{root}/tables", Snapshot(spark, data_dir("sf0.001")).slots(), outputs=())
    tables.create()
    run_until_caught_up(tables, f"{root}/landing", f"{root}/checkpoint")
    assert tables.read("scores").count() == scores.limit(40).dropDuplicates(["league_id", "sim", "week", "player_id"]).count()


def test_a_scheduled_season_without_scores_has_standings(spark):
    snap = Snapshot(spark, data_dir("sf0.001"))
    games = snap.matchups()
    key = games.select("league_id", "sim").orderBy("league_id", "sim").first()
    games = games.where((F.col("league_id") == key["league_id"]) & (F.col("sim") == key["sim"]))
    tables = ScoreTables(spark, tempfile.mkdtemp(prefix="rosterlab-live-"), snap.slots(), games, ("weekly", "results", "standings"))
    tables.create()
    assert tables.read("results").count() == games.count()
    assert tables.read("standings").count() == games.select("franchise_id").distinct().count()
