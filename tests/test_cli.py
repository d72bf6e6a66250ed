"""The command line writes the same rows as the library functions."""

from __future__ import annotations

import tempfile

from compare import assert_same_rows, data_dir

from rosterlab import schemas
from rosterlab.__main__ import main
from rosterlab.plans import jobs
from rosterlab.sources.reports import read_csv


def test_query_command_writes_the_query(spark):
    tables = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="rosterlab-cli-")
    main(["query", "positional_strength", "--tables", tables, "--out", f"{out}/strength",
          "--format", "csv"])
    got = read_csv(spark, f"{out}/strength", schemas.STRENGTH_REPORT)
    assert_same_rows(got, jobs.positional_strength(spark, tables).toPandas())


def test_analyser_command_writes_all_reports(spark):
    tables = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="rosterlab-cli-")
    main(["analyser", "--strict", "--tables", tables, "--out", f"{out}/strict"])
    targets = jobs.trade_targets_strict(spark, tables)
    written = spark.read.parquet(f"{out}/strict/trade_targets").select(*targets.columns)
    assert_same_rows(written, targets.toPandas())


def test_query_command_keeps_chosen_league_and_team(spark):
    tables = data_dir("sf0.001")
    full = jobs.trade_targets(spark, tables).toPandas()
    league, team = full.league_id[0], full.for_franchise[0]
    out = tempfile.mkdtemp(prefix="rosterlab-cli-")
    main(["query", "trade_targets", "--tables", tables, "--out", f"{out}/targets",
          "--league", league, "--team", team])
    want = full[(full.league_id == league) & (full.for_franchise == team)]
    assert_same_rows(spark.read.parquet(f"{out}/targets"), want)
