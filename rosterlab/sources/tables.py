"""Scans of the stored snapshots, with declared schemas.

Each table is one Parquet folder or file named after the table inside a
tables directory. Columns are bound by name and cast to the declared type;
extra columns are ignored and missing ones are named in the error. Because
the scan is lazy, Catalyst still prunes the columns a query does not use and
pushes its filters (season, league) into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlab import schemas
from rosterlab.sources.reports import CSV_READ_OPTIONS

#: The season the analyser covers unless told otherwise.
DEFAULT_SEASON = 2021


class MissingColumnsError(ValueError):
    """A snapshot lacks columns that its declared schema requires."""


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name``: ``<dir>/<name>.parquet`` or ``<dir>/<name>``."""
    with_suffix = os.path.join(tables_dir, f"{name}.parquet")
    if "://" in tables_dir or os.path.exists(with_suffix):
        return with_suffix
    return os.path.join(tables_dir, name)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Bind ``df`` to the declared schema of table ``name`` by column name.

    Columns already of the declared type pass through; text columns (as CSV
    gives them) are converted leniently, so a malformed number becomes NULL
    instead of failing the job.
    """
    declared = schemas.TABLES[name]
    present = dict(df.dtypes)
    missing = [f.name for f in declared.fields if f.name not in present]
    if missing:
        raise MissingColumnsError(f"table {name} lacks column(s): {', '.join(missing)}")
    return df.select(
        [
            (F.col(f.name) if present[f.name] == f.dataType.simpleString()
             else F.col(f.name).try_cast(f.dataType)).alias(f.name)
            for f in declared.fields
        ]
    )


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one snapshot table with its declared schema."""
    try:
        raw = spark.read.parquet(table_path(tables_dir, name))
    except AnalysisException as error:
        # Only Spark can tell whether a file is in a remote store.
        if "://" not in tables_dir or error.getCondition() != "PATH_NOT_FOUND":
            raise
        raw = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}")
    return conform(raw, name)


def read_csv_table(
    spark: SparkSession, path: str, name: str, null_value: str = "NA"
) -> DataFrame:
    """Scan a CSV export (a value sheet, a crosswalk) as table ``name``.

    Every field is read as text and bound by header name, since a CSV schema
    would bind by position; ``null_value`` marks missing values. Quoted text may
    hold commas, quotes and line breaks.
    """
    raw = spark.read.options(**{**CSV_READ_OPTIONS, "nullValue": null_value}).csv(path)
    return conform(raw, name)


def read_json_table(
    spark: SparkSession, path: str, name: str, required: list[str] | None = None
) -> DataFrame:
    """Scan JSON lines (a ranking page dump, a roster feed) as table ``name``.

    Lines may leave fields out. A ``required`` field that no line has is an
    error; finding out takes a pass over the feed.
    """
    if required:
        field = F.explode(F.json_object_keys("value")).alias("field")
        found = spark.read.text(path).select(field).where(F.col("field").isin(required)).distinct()
        missing = sorted(set(required) - {row.field for row in found.collect()})
        if missing:
            raise MissingColumnsError(f"feed {name} lacks column(s): {', '.join(missing)}")
    return conform(spark.read.schema(schemas.TABLES[name]).json(path), name)


#: Starter slots per position that the analyser uses unless given a slots
#: table: two quarterbacks, three running backs, three wide receivers and two
#: tight ends, with no flex slot.
DEFAULT_SLOTS = [("QB", 2), ("RB", 3), ("WR", 3), ("TE", 2)]


def default_slots(spark: SparkSession) -> DataFrame:
    """The default slot table as a DataFrame (pos, n_slots)."""
    return spark.createDataFrame(DEFAULT_SLOTS, schemas.SLOTS)


class Snapshot:
    """The snapshot tables of one tables directory, read lazily on demand."""

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        season: int = DEFAULT_SEASON,
        league_ids: list[str] | None = None,
    ):
        self.spark = spark
        self.tables_dir = tables_dir
        self.season = season
        self.league_ids = league_ids

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def league_table(self, name: str) -> DataFrame:
        """The rows of a league-level table that belong to the chosen leagues."""
        return scope_leagues(self.table(name), self.league_ids)

    # Player-level feeds: one copy, independent of the number of leagues.
    def slots(self) -> DataFrame:
        """The slots table, or the built-in slots where there is none."""
        try:
            return self.table("slots")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return default_slots(self.spark)

    def players(self) -> DataFrame:
        return self.table("players")

    def player_ids(self) -> DataFrame:
        return self.table("player_ids")

    def market_values(self) -> DataFrame:
        return self.table("market_values")

    def rankings(self) -> DataFrame:
        return self.table("rankings")

    def pick_values(self) -> DataFrame | None:
        """Prices of future rookie picks, where the snapshot has them."""
        try:
            return self.table("pick_values")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    # League-level tables, scoped to the season at the scan.
    def rosters(self) -> DataFrame:
        return self.league_table("rosters").where(F.col("season") == F.lit(self.season))

    def draft_picks(self) -> DataFrame:
        return self.league_table("draft_picks").where(F.col("season") == F.lit(self.season))

    def roster_scores(self) -> DataFrame:
        return self.league_table("roster_scores")

    def matchups(self) -> DataFrame:
        return self.league_table("matchups")

    def trade_sides(self) -> DataFrame:
        return self.league_table("trade_sides")

    def trade_items(self) -> DataFrame:
        return self.league_table("trade_items")


def scope_leagues(df: DataFrame, league_ids: list[str] | None) -> DataFrame:
    """Keep the chosen leagues; ``None`` keeps all. Pushed into the scan."""
    if league_ids is None:
        return df
    return df.where(F.col("league_id").isin(list(league_ids)))
