"""Where jobs write: a shared folder named by the cluster.

Jobs write their reports and intermediate tables under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach.
Only when that setting is missing (a local session, a test) does a job pick
a fresh local folder and set it as the checkpoint folder itself. Each run
writes into a new sub-folder, so a run never touches files that an earlier
run or another job made.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local one if unset.

    On a cluster an unset folder is an error: executors could not reach a
    local one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = spark.sparkContext if _has_context(spark) else None
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.conf.get("spark.master", "")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="rosterlab-")
        if context is not None:
            context.setCheckpointDir(root)
    return root.rstrip("/")


def _has_context(spark: SparkSession) -> bool:
    """Whether the session exposes a SparkContext (a remote session does not)."""
    try:
        spark.sparkContext
    except Exception:
        return False
    return True


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/rosterlab/{job}/run-{uuid.uuid4().hex}"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    cluster_by: list[str] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write ``df`` as Parquet, optionally in folders and clustered by keys.

    ``cluster_by`` sorts rows within each file by those keys, so that Parquet
    row-group statistics let a reader skip to one league without a folder
    per league.
    """
    if cluster_by:
        df = df.sortWithinPartitions(*cluster_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, path: str, **kwargs) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, cutting its lineage.

    Later steps read the stored table instead of recomputing the plan, and a
    lost executor only costs re-reading files, not re-running the joins.
    """
    write_table(df, path, **kwargs)
    return spark.read.parquet(path)
