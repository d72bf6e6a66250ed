"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlab.plans.workspace import materialize


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has the columns ``a`` and ``b`` of any one orderable type; rows
    with a NULL or with ``a = b`` are ignored. Returns ``node`` and
    ``component``, one row per node that has a link.

    Alternates two rewirings until every component is a star around its
    smallest node: first each node hands its larger neighbours to its smallest
    neighbour, then its smaller ones. Minimums are taken with partial
    aggregation, so that a node with very many links is no bottleneck. Each
    pass writes its links under ``folder``, in shared storage, and reads them
    back: a lost executor never costs more than one pass.
    """
    spark = links.sparkSession
    edges = links.where("a != b").select(
        F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")
    )
    edges = materialize(spark, edges.distinct(), f"{folder}/links-0")
    for step in count(1):
        if _is_stars(edges):
            return edges.select(F.col("child").alias("node"), F.col("parent").alias("component")).union(
                edges.select("parent", "parent").distinct()
            )
        both = edges.union(edges.select("parent", "child"))
        lowest = both.groupBy(F.col("child").alias("node")).agg(F.min("parent").alias("low"))
        lowest = lowest.withColumn("low", F.least("node", "low"))
        # Larger neighbours move to the node's smallest neighbour.
        up = (
            edges.join(lowest, edges["parent"] == lowest["node"])
            .select("child", F.col("low").alias("parent"))
            .distinct()
        )
        # Smaller neighbours, and the node itself, do the same.
        least = up.groupBy(F.col("child").alias("node")).agg(F.min("parent").alias("low"))
        down = (
            up.join(least, up["child"] == least["node"])
            .select(F.explode(F.array("child", "parent")).alias("child"), F.col("low").alias("parent"))
            .where("child > parent")
            .distinct()
        )
        edges = materialize(spark, down, f"{folder}/links-{step}")


def _is_stars(edges: DataFrame) -> bool:
    """Whether every node is either a centre or has exactly one centre."""
    roles = edges.select(F.col("child").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("parent", F.lit(0), F.lit(1))
    )
    tangled = (
        roles.groupBy("node")
        .agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        .where("up > 1 or (up = 1 and down = 1)")
    )
    return tangled.isEmpty()
