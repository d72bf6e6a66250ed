"""Snapshot scans from CSV and JSON exports bind columns by name."""

from __future__ import annotations

import os
import tempfile

from rosterlab.sources.tables import default_slots, read_csv_table, read_json_table


def test_csv_value_sheet_binds_by_name_and_reads_na_as_null(spark):
    folder = tempfile.mkdtemp(prefix="rosterlab-csv-")
    path = os.path.join(folder, "values.csv")
    # A made-up value sheet with its columns in an unusual order and an extra one.
    with open(path, "w", encoding="utf-8") as out:
        out.write("player,fp_id,extra,value_2qb,pos,team,age,draft_year,value_1qb,ecr_1qb,"
                  "ecr_2qb,ecr_pos,scrape_date\n")
        out.write("Some Player,12345.0,x,NA,QB,ABC,24.5,2019,100,1.5,2.5,3,2021-08-29\n")
        out.write("Other Player,777,y,bad,RB,NA,NA,NA,NA,NA,NA,NA,NA\n")
    rows = {r.fp_id: r for r in read_csv_table(spark, path, "market_values").collect()}
    assert rows["12345.0"].player == "Some Player"
    assert rows["12345.0"].value_2qb is None and rows["12345.0"].age == 24.5
    assert rows["777"].value_2qb is None and rows["777"].team is None


def test_json_rankings(spark):
    folder = tempfile.mkdtemp(prefix="rosterlab-json-")
    path = os.path.join(folder, "rankings.json")
    with open(path, "w", encoding="utf-8") as out:
        out.write('{"page": "dynasty-overall", "player_id": 10001, "pos_rank": "WR12", "x": 1}\n')
    (row,) = read_json_table(spark, path, "rankings").collect()
    got = (row.page, row.player_id, row.pos_rank, row.sd)
    assert got == ("dynasty-overall", 10001, "WR12", None)


def test_default_slots(spark):
    got = {r.pos: r.n_slots for r in default_slots(spark).collect()}
    assert got == {"QB": 2, "RB": 3, "WR": 3, "TE": 2}
