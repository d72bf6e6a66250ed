"""Vectors of one label that point almost the same way.

Links all pairs with a cosine similarity over a threshold, by an epsilon grid
order join. Unit vectors that similar are less than epsilon apart. Vectors are
projected on their leading principal directions, sorted by grid cells of width
epsilon along these, and cut into intervals. Pairs of intervals are joined from
the top down: two whose bounding boxes are more than epsilon apart hold no
link and are skipped; others are halved until they are small enough to compare
outright. Spark does the first levels over tables of intervals, and each task
the rest on the rows of one pair.

Equal vectors are joined as one. Of the links only counts and one chain per
linked group leave a task, so groups of many similar vectors stay cheap.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlab.llm.batches import sorted_groups
from rosterlab.llm.components import connected_components
from rosterlab.plans.workspace import materialize, run_folder

#: Principal directions that order and separate the vectors, fitted on at most
#: so many of them. They decide how much is skipped, never what is linked.
DIRECTIONS = 8
FIT_ROWS = 4096
#: Rows of an interval, and of those compared outright.
INTERVAL = 1000
SMALL = 250
_BOX = [f"{side}{i}" for side in ("low", "high") for i in range(DIRECTIONS)]


def _unit_vectors(vectors: DataFrame) -> DataFrame:
    """Each vector scaled to length one, and a key that equal ones share."""

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit, key = [], []
            for label, values in zip(batch.column("label").to_pylist(), batch.column("vector").to_pylist()):
                own = np.array([np.nan if v is None else v for v in values or ()], np.float64)
                most = np.abs(own).max(initial=0.0)
                if label is None or not np.isfinite(own).all() or most == 0:
                    unit.append(None)
                    key.append(None)
                    continue
                own /= most  # keeps squares of huge and tiny values in range
                own /= np.sqrt((own * own).sum())
                unit.append(own.tobytes())
                key.append(hashlib.blake2b(repr(label).encode() + b":" + unit[-1], digest_size=16).digest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(key, pa.binary()), pa.array(unit, pa.binary())],
                names=["vec_id", "label", "key", "unit"],
            )

    kinds = {c: vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    return vectors.mapInArrow(scale, f"vec_id {kinds['vec_id']}, label {kinds['label']}, key binary, unit binary")


def _directions(nodes: DataFrame) -> dict[int, np.ndarray]:
    """Mean and leading principal directions for each number of dimensions."""
    sample = nodes.orderBy(F.xxhash64("key"), "key").select("unit").limit(FIT_ROWS).collect()
    by: dict[int, list] = {}
    for row in sample:
        by.setdefault(len(row["unit"]) // 8, []).append(np.frombuffer(row["unit"]))
    return {n: np.linalg.svd(np.array(own) - np.mean(own, axis=0), full_matrices=False)[2][:DIRECTIONS] for n, own in by.items()}


def _apart(low_a: np.ndarray, high_a: np.ndarray, low_b: np.ndarray, high_b: np.ndarray) -> float:
    """Squared distance of two boxes."""
    gap = np.maximum(np.maximum(low_a - high_b, low_b - high_a), 0)
    return float((gap * gap).sum())


def close_pairs(a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` with at least that cosine, by recursive halving.

    ``at_a`` and ``at_b`` are their places along the principal directions.
    """
    near = 2 * (1 - cosine) + 1e-9
    found, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        i, j, k, m = todo.pop()
        if i == j or k == m:
            continue
        box = at_a[i:j].min(axis=0), at_a[i:j].max(axis=0), at_b[k:m].min(axis=0), at_b[k:m].max(axis=0)
        if _apart(*box) > near:
            continue
        if max(j - i, m - k) <= SMALL:
            x, y = np.nonzero(a[i:j] @ b[k:m].T >= cosine)
            found.append((x + i, y + k))
            continue
        rows = [(i, (i + j) // 2), ((i + j) // 2, j)] if j - i > SMALL else [(i, j)]
        columns = [(k, (k + m) // 2), ((k + m) // 2, m)] if m - k > SMALL else [(k, m)]
        todo.extend((*r, *c) for r in rows for c in columns)
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _lowest_linked(n: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows, the first row it reaches over the links."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, x, low[y])
        np.minimum.at(new, y, low[x])
        new = new[new]
        if (new == low).all():
            return low
        low = new


def link_similar_vectors(
    vectors: DataFrame, *, cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Links and linked group of every vector.

    One row per input row: ``vec_id``, ``n_links`` (other vectors of its label
    with at least that ``cosine``), ``component_id`` (smallest identifier
    reachable over links) and ``kept`` (whether that is its own). A vector that
    is NULL, zero or holds a NULL or a value that is not finite links with
    nothing, and so does one without a label. Vectors of different length don't
    link. A row with a NULL identifier takes no part: it has no links and a
    NULL component. Rows that repeat an identifier count as one item that links
    wherever one of them does. Other columns are ignored.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "similar-vectors")
    vectors = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    rows = materialize(spark, _unit_vectors(vectors), f"{folder}/units")
    nodes = (
        rows.where("vec_id is not null and key is not null")
        .groupBy("key", "label")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("unit").alias("unit"))
    )
    nodes = materialize(spark, nodes, f"{folder}/nodes")
    basis, width = _directions(nodes), float(np.sqrt(2 * (1 - cosine)))
    kind = {c: nodes.schema[c].dataType.simpleString() for c in ("label", "node")}

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.zeros((batch.num_rows, DIRECTIONS))
            for row, unit in enumerate(batch.column("unit").to_pylist()):
                axes = basis.get(len(unit) // 8)
                if axes is not None:
                    at[row, : len(axes)] = axes @ np.frombuffer(unit)
            cells = np.floor(at / width).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cells.tolist(), pa.list_(pa.int64())), pa.array(at.tolist(), pa.list_(pa.float64()))],
                names=[*batch.schema.names, "cells", "place"],
            )

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = -1
        for table, bounds in sorted_groups(batches, ["size", "label"]):
            ends = [*bounds[1:], table.num_rows]
            own = np.empty(table.num_rows, np.int64)
            for lo, hi in zip(bounds, ends):
                own[lo:hi] = seen + 1 + np.arange(hi - lo) // INTERVAL
                seen = int(own[hi - 1])
            yield from table.append_column("part", pa.array(own)).to_batches()

    ordered = nodes.mapInArrow(project, f"key binary, label {kind['label']}, node {kind['node']}, copies long, unit binary, cells array<long>, place array<double>")
    ordered = ordered.withColumn("size", F.length("unit"))
    # Places and keys after the cells let a crowded cell be split as well.
    order = ["size", "label", "cells", "place", "key"]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = ordered.repartitionByRange(tasks, *order).withColumn("task", F.spark_partition_id()).sortWithinPartitions(*order)
    ordered = ordered.select("size", "label", "node", "key", "copies", "unit", "place", "task").mapInArrow(
        number, f"size int, label {kind['label']}, node {kind['node']}, key binary, copies long, unit binary, place array<double>, task int, part long"
    )
    ordered = materialize(spark, ordered.withColumn("part", F.col("task") * F.lit(1 << 32) + F.col("part")), f"{folder}/intervals")

    # Boxes around what each task holds of a label, then around its intervals.
    edges = [f(F.col("place")[i]).alias(c) for c, (f, i) in zip(_BOX, [(f, i) for f in (F.min, F.max) for i in range(DIRECTIONS)])]
    outer = ordered.groupBy("size", "label", "task").agg(*edges)
    inner = ordered.groupBy("size", "label", "task", "part").agg(*edges)
    inner = materialize(spark, inner, f"{folder}/boxes")
    gap = " + ".join(f"pow(greatest(a.low{i} - b.high{i}, b.low{i} - a.high{i}, 0), 2)" for i in range(DIRECTIONS))
    near = F.expr(f"{gap} <= {2 * (1 - cosine) + 1e-9!r}")
    same = F.expr("a.size = b.size and a.label = b.label")
    tasks_near = outer.alias("a").join(outer.alias("b"), same & near & F.expr("a.task <= b.task")).select("a.size", "a.label", F.col("a.task").alias("task_a"), F.col("b.task").alias("task_b"))
    pairs = (
        tasks_near.alias("t")
        .join(inner.alias("a"), F.expr("t.size = a.size and t.label = a.label and t.task_a = a.task"))
        .join(inner.alias("b"), F.expr("t.size = b.size and t.label = b.label and t.task_b = b.task") & near & F.expr("a.part <= b.part"))
        .select(F.col("a.part").alias("a"), F.col("b.part").alias("b"))
    )
    pairs = materialize(spark, pairs, f"{folder}/interval-pairs")
    sides = pairs.select("a", "b", F.col("a").alias("part")).union(pairs.where("a != b").select("a", "b", "b"))

    def compare(table: pa.Table) -> pa.Table:
        part, first = table.column("part").to_numpy(), table.column("a")[0].as_py()
        table = table.take(pa.array(np.lexsort((np.arange(len(part)), part != first))))
        n = int((part == first).sum())
        unit = np.frombuffer(b"".join(table.column("unit").to_pylist())).reshape(table.num_rows, -1)
        place = np.array(table.column("place").to_pylist())
        copies = table.column("copies").to_numpy()
        alone = n == table.num_rows
        x, y = close_pairs(unit[:n], unit if alone else unit[n:], place[:n], place if alone else place[n:], cosine)
        x, y = (x[x < y], y[x < y]) if alone else (x, y + n)
        links = np.bincount(x, copies[y], table.num_rows) + np.bincount(y, copies[x], table.num_rows)
        node = table.column("node")
        low = node.take(pa.array(_lowest_linked(table.num_rows, x, y)))
        out = pa.table({"key": table.column("key"), "a": node, "b": low, "n": pa.array(links.astype(np.int64))})
        return out.filter(pa.array(links > 0))

    rows_of = ordered.select("part", "node", "key", "copies", "unit", "place")
    links = (
        sides.join(rows_of, "part").groupBy("a", "b").applyInArrow(compare, f"key binary, a {kind['node']}, b {kind['node']}, n long")
    )
    links = materialize(spark, links, f"{folder}/links")
    counts = links.groupBy("key").agg(F.sum("n").alias("n"))
    # Copies of one vector may carry different identifiers, and link as well.
    copies = rows.join(nodes.where("copies > 1").select("key", "node"), "key").where("vec_id is not null")
    found = connected_components(links.select("a", "b").union(copies.select("vec_id", "node")), f"{folder}/components")
    own = nodes.join(counts, "key", "left").select("key", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n"))
    return (
        rows.select("vec_id", "key").join(own, "key", "left")
        .join(found.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "vec_id",
            F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n", F.lit(0))).cast("long").alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
            (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"),
        )
    )
