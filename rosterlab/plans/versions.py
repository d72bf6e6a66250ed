"""League tables that change in one step, on plain Parquet folders.

A table folder holds two things::

    rows/version=<v>/season=<s>/league_id=<l>/   rows, never changed once written
    published/as_of=<v>/                         which version each league is at

An update writes the rows of its leagues as a new version. Readers don't see
them until the list of current versions has been written, too. That list is a
single file, which a storage system moves into place as a whole. An update that
stops at any point before leaves every league as it was, and can simply run
again; what it wrote stays unused. Old versions stay readable for jobs that
began before the update, until their owner removes them.

One writer at a time: of two updates that start from the same list, the later
one would undo the earlier.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rosterlab.plans.workspace import write_table

FOLDERS = ["version", "season", "league_id"]
_VERSION = StructField("version", LongType())
_LIST = "league_id string, version bigint"


def create_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty table, unless there is one."""
    rows = spark.createDataFrame([], StructType([*schema.fields, _VERSION]))
    write_table(rows, f"{path}/rows", partition_by=FOLDERS, mode="ignore")
    write_table(spark.createDataFrame([], _LIST).coalesce(1), f"{path}/published/as_of=0", mode="ignore")


def _current_versions(spark: SparkSession, path: str) -> DataFrame:
    """``league_id`` and ``version`` of every league, from the latest list."""
    lists = spark.read.schema(f"{_LIST}, as_of bigint").parquet(f"{path}/published")
    latest = lists.select("as_of").agg(F.max("as_of")).first()[0]
    return lists.where(F.col("as_of") == F.lit(latest)).select("league_id", "version")


def read_current(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The current rows of every league, with the declared columns in order."""
    rows = spark.read.schema(StructType([*schema.fields, _VERSION])).parquet(f"{path}/rows")
    current = _current_versions(spark, path)
    return rows.join(current, ["league_id", "version"], "left_semi").select(*schema.fieldNames())


def replace_leagues(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Make ``rows`` the only rows of every league that they mention.

    Other leagues stay as they are. ``rows`` may be computed from the table.
    """
    version = time.time_ns()
    # Rows of one league go to one task, so each of its folders gets one file.
    new = rows.withColumn("version", F.lit(version)).repartition("season", "league_id")
    write_table(new, f"{path}/rows", partition_by=FOLDERS, mode="append")
    stored = spark.read.schema(f"{_LIST}, season int").parquet(f"{path}/rows")
    changed = stored.where(F.col("version") == F.lit(version)).select("league_id", "version").distinct()
    kept = _current_versions(spark, path).join(changed, "league_id", "left_anti")
    publish(kept.unionByName(changed), path, version)


def publish(versions: DataFrame, path: str, as_of: int) -> None:
    """Make ``versions`` the list that readers follow."""
    write_table(versions.coalesce(1), f"{path}/published/as_of={as_of}")
