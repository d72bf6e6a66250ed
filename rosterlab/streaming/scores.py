"""Weekly scores as a stream: ingestion and live season tables.

Score files land in a folder as the simulator produces them. A Structured
Streaming query reads new files in arrival order and hands each micro-batch
to ``ScoreTables.apply_batch``, which

1. drops rows whose key (league, sim, week, player) is already stored and
   appends the rest to the score table, split by league and sim;
2. recomputes the weekly lineup points, game results, standings and
   positional MVPs of the groups of seasons that the batch touched, from the
   stored scores, and replaces those groups' folders in each output table.

Late rows (arriving weeks after their week) therefore update their week like
any other row, redelivered rows count once, and every live table equals the
batch report over everything that has arrived. The streaming checkpoint
records which files were taken; a micro-batch replayed after a stop finds
its rows already stored and rewrites identical results, so a restart neither
loses nor repeats rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from rosterlab import schemas
from rosterlab.operators import season as season_ops

SEASON_KEY = ["league_id", "sim"]
TABLE_NAMES = ("weekly", "results", "standings", "mvps")

#: Live tables have one folder for each of this many groups of seasons. A season
#: has few rows there, and a folder for each would cost more than its rows.
SEASON_GROUPS = 256

#: Tasks that write these folders. Spark would give small tables to a single one.
GROUP_WRITERS = 64


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


#: Column order and types of each stored table.
STORED_SCHEMAS: dict[str, StructType] = {
    "scores": schemas.ROSTER_SCORES,
    "weekly": _schema(
        ("league_id", StringType()),
        ("sim", IntegerType()),
        ("week", IntegerType()),
        ("franchise_id", IntegerType()),
        ("franchise_name", StringType()),
        ("points_for", DoubleType()),
        ("potential_points", DoubleType()),
    ),
    "results": _schema(
        ("league_id", StringType()),
        ("sim", IntegerType()),
        ("week", IntegerType()),
        ("franchise_id", IntegerType()),
        ("franchise_name", StringType()),
        ("opponent_id", IntegerType()),
        ("opponent_name", StringType()),
        ("points_for", DoubleType()),
        ("opponent_points", DoubleType()),
        ("result", StringType()),
    ),
    "standings": _schema(
        ("league_id", StringType()),
        ("sim", IntegerType()),
        ("list_rank", IntegerType()),
        ("franchise_id", IntegerType()),
        ("franchise_name", StringType()),
        ("h2h_wins", LongType()),
        ("points_for", DoubleType()),
        ("potential_points", DoubleType()),
        ("missed_potential", DoubleType()),
    ),
    "mvps": _schema(
        ("league_id", StringType()),
        ("sim", IntegerType()),
        ("pos", StringType()),
        ("player_id", StringType()),
        ("player", StringType()),
        ("points", DoubleType()),
        ("team", StringType()),
    ),
}


@dataclass
class ScoreTables:
    """The stored score table and the live tables derived from it.

    ``root`` holds one folder per table; ``outputs`` names the live tables
    to keep current (any of ``weekly``, ``results``, ``standings``,
    ``mvps``). ``slots`` and ``matchups`` are static inputs. The score table has
    a folder for each league and season. Where only the live tables are read,
    ``season_folders=False`` gives it one for each group of seasons, which takes
    far fewer files; a stored table keeps the folders that it began with.
    """

    spark: SparkSession
    root: str
    slots: DataFrame
    matchups: DataFrame | None = None
    outputs: tuple[str, ...] = TABLE_NAMES
    season_folders: bool = True
    paths: dict[str, str] = field(init=False)

    def __post_init__(self) -> None:
        names = ("scores", *self.outputs)
        self.paths = {name: f"{self.root}/{name}" for name in names}
        if ("results" in self.outputs or "standings" in self.outputs) and self.matchups is None:
            raise ValueError("game results and standings need the matchups table")

    def create(self) -> None:
        """Create the empty tables; tables that already exist are left as they are."""
        for name, path in self.paths.items():
            empty = self.spark.createDataFrame([], STORED_SCHEMAS[name])
            folders = self._folders(name)
            _with_group(empty, folders).write.mode("ignore").partitionBy(*folders).parquet(path)
        shown = [name for name in ("results", "standings") if name in self.outputs]
        if self.matchups is not None and shown and self.read(shown[0]).isEmpty():
            # Scheduled seasons count before their first score, with 0 points.
            self.refresh(_season_groups(self.matchups))

    def read(self, name: str) -> DataFrame:
        """A stored table with its declared column order and types."""
        schema = STORED_SCHEMAS[name]
        return self.spark.read.schema(schema).parquet(self.paths[name]).select(*schema.fieldNames())

    def read_groups(self, name: str, groups: list[int]) -> DataFrame:
        """The rows of a stored table in the given groups of seasons; other folders are skipped."""
        schema = STORED_SCHEMAS[name]
        stored = self.spark.read.schema(schema).parquet(self.paths[name])
        group = F.col("season_group") if "season_group" in stored.columns else _season_group()
        return stored.where(group.isin(groups)).select(*schema.fieldNames())

    def _folders(self, name: str) -> list[str]:
        return SEASON_KEY if name == "scores" and self.season_folders else ["season_group"]

    def _replace(self, name: str, rows: DataFrame) -> None:
        (
            _with_group(rows, ["season_group"])
            .repartition(GROUP_WRITERS, "season_group")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("season_group")
            .parquet(self.paths[name])
        )

    def apply_batch(self, batch: DataFrame, batch_id: int | None = None) -> None:
        """Store one batch of score rows and refresh the seasons it touched.

        Only the groups of seasons that the batch touches are read back, so a
        batch costs the size of these, not of everything stored.
        """
        del batch_id  # batches are idempotent by key, so the id is not needed
        rows = batch.select(*schemas.ROSTER_SCORES.fieldNames())
        groups = _season_groups(rows)
        folders = self._folders("scores")
        stored = self.read_groups("scores", groups)
        # Stored rows keep their values exactly as delivered (a distinct over
        # value columns would turn -0.0 into 0.0), so copies are dropped by key:
        # a row is new if no stored row and no earlier one of the batch has its key.
        # The one shuffle also gives each folder one file.
        # Sorting by a hash of the week first compares numbers more often than texts.
        week = dict.fromkeys(["week_hash", *folders, *SEASON_KEY, "week"])
        by_player = Window.partitionBy(*week).orderBy("player_id", F.desc_nulls_last("stored"))
        player = F.struct("player_id")
        writers = [] if self.season_folders else [GROUP_WRITERS]
        fresh = (
            stored.select(*season_ops.SCORE_KEY, F.lit(True).alias("stored"))
            .unionByName(rows, allowMissingColumns=True)
            .transform(_with_group, folders)
            .repartition(*writers, *folders)
            .withColumn("week_hash", F.xxhash64(*SEASON_KEY, "week"))
            .withColumn("is_copy", F.lag(player).over(by_player).eqNullSafe(player))
            .where(~F.col("is_copy") & F.col("stored").isNull())
            .drop("is_copy", "stored", "week_hash")
        )
        (
            fresh.write.mode("append")
            # Tasks move their own files into place. After a stop in between, the
            # replayed batch finds the moved rows by their keys.
            .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
            .partitionBy(*folders)
            .parquet(self.paths["scores"])
        )
        if self.outputs:
            self.refresh(groups)

    def refresh(self, groups: list[int]) -> None:
        """Recompute the live tables for the given groups of seasons."""
        scores = self.read_groups("scores", groups)
        weekly = season_ops.weekly_lineup_points(scores, self.slots, deduplicated=True)
        if "weekly" in self.outputs:
            self._replace("weekly", weekly.select(*STORED_SCHEMAS["weekly"].fieldNames()))
            weekly = self.read_groups("weekly", groups)
        if self.matchups is not None:
            games = self.matchups.where(_season_group().isin(groups))
            if "results" in self.outputs:
                self._replace("results", season_ops.weekly_matchup_results(weekly, games))
            if "standings" in self.outputs:
                summary = season_ops.season_summary(weekly, games)
                self._replace("standings", season_ops.standings(summary))
        if "mvps" in self.outputs:
            totals = season_ops.player_season_totals(scores, deduplicated=True)
            self._replace("mvps", season_ops.positional_mvps(totals))


def _season_group() -> Column:
    """The group, from 0 to ``SEASON_GROUPS`` - 1, of a row's league and season."""
    return F.pmod(F.xxhash64(*SEASON_KEY), F.lit(SEASON_GROUPS)).cast("int")


def _with_group(rows: DataFrame, folders: list[str]) -> DataFrame:
    """``rows`` with their group of seasons, if that is among the folder columns."""
    return rows.withColumn("season_group", _season_group()) if "season_group" in folders else rows


def _season_groups(rows: DataFrame) -> list[int]:
    """The groups of seasons that ``rows`` belong to."""
    return [row[0] for row in rows.select(_season_group()).distinct().collect()]


def score_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Score files in ``landing_dir`` as a stream, oldest files first.

    Files count however old their timestamps are. By default Spark skips those
    dated more than a week before the newest file.
    """
    reader = spark.readStream.schema(schemas.ROSTER_SCORES).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def run_until_caught_up(
    tables: ScoreTables,
    landing_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every file that has landed so far, then stop.

    Uses an available-now trigger: the query takes all files not yet
    recorded in ``checkpoint_dir`` (in micro-batches of at most
    ``max_files_per_trigger`` files) and ends. Run it again later, or after
    a stop, and it resumes from the checkpoint.
    """
    query = (
        score_stream(tables.spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(tables.apply_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


#: Reference SQL (DuckDB) for the score table once every row has arrived.
DISTINCT_SCORES_SQL = """
SELECT league_id, sim, week, franchise_id, franchise_name, player_id, player_name, pos, team,
       projected_score, is_starter, loaded_at
FROM (SELECT DISTINCT ON (league_id, sim, week, player_id) * FROM roster_scores)
"""
