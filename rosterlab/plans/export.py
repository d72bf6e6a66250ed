"""Export the strength report as CSV and JSON-lines files.

The files are meant for people and other tools, so they must read back to
exactly the rows written: league ids stay text, NULL stays distinct from the
empty string, and franchise names keep blanks, commas, quotes and emoji.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlab import schemas
from rosterlab.operators import depth as depth_ops
from rosterlab.operators import strength as strength_ops
from rosterlab.plans.workspace import materialize, run_folder
from rosterlab.sources.reports import read_csv, read_json, write_csv, write_json
from rosterlab.sources.tables import Snapshot


def write_strength_files(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write the strength report to ``<out_dir>/csv`` and ``<out_dir>/json``.

    The report is computed once into ``<out_dir>/table`` and both file
    formats are written from that stored table.
    """
    snap = Snapshot(spark, tables_dir)
    depth = depth_ops.roster_depth(
        snap.rosters(), snap.player_ids(), snap.market_values(), snap.rankings(), snap.slots()
    )
    paths = {name: f"{out_dir}/{name}" for name in ["table", "csv", "json"]}
    stored = materialize(spark, strength_ops.positional_strength(depth), paths["table"])
    write_csv(stored, paths["csv"])
    write_json(stored, paths["json"])
    return paths


def export_report_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the strength report for a new run; return the rows read back from CSV."""
    paths = write_strength_files(spark, tables_dir, run_folder(spark, "export_report_files"))
    return read_csv(spark, paths["csv"], schemas.STRENGTH_REPORT)


def read_strength_json(spark: SparkSession, path: str) -> DataFrame:
    """Read the JSON-lines strength report with its declared schema."""
    return read_json(spark, path, schemas.STRENGTH_REPORT)
