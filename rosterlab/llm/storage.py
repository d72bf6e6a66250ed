"""Intermediate tables of jobs with several large shuffles."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from rosterlab.plans.workspace import materialize


def settle(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df``, read it back, and let go of the shuffles behind it.

    Executors keep a shuffle's files until the driver collects the objects
    that describe it. Left to itself it may do so long after the table is
    written, and the files of all steps pile up on the executors' disks.
    """
    table = materialize(spark, df, path)
    del df
    gc.collect()
    jvm = getattr(spark, "_jvm", None)
    if jvm is not None:  # a remote session leaves this to its server
        jvm.System.gc()
    return table
