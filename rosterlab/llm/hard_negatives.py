"""Hard negatives: rows of another label that score nearly as high as a positive.

Every anchor has positives, the rows of its own label with the highest inner
products. A hard negative of a positive is a row of another label whose score
lies in a window below the positive's.

Rows are kept in a tree of split points. A row belongs to the nearest point of
each level, and every point knows the range of distances from it to the rows
of every sibling. A window of scores is a ring of distances around the anchor.
By the triangle inequality, a sibling whose ranges don't reach that ring is
skipped with all its rows. Within a leaf all scores are computed, so the
result is exact; a tree that fits the data badly only costs time.

The tree is drawn from a sample of at most ``SAMPLE`` rows, the ranges from all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlab.llm.storage import settle
from rosterlab.plans.workspace import materialize, run_folder

#: Rows that the tree's split points are chosen from.
SAMPLE = 4096
#: Split points of a level.
WAYS = 8
#: Anchors that look through a leaf together.
ANCHORS = 1 << 14


def _distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distance of every row from every point, one point at a time."""
    return np.stack([np.sqrt(((rows - p) ** 2).sum(axis=1)) for p in points], axis=1)


class SplitTree:
    """Split points, and the distances between them and the rows below their siblings.

    A child is a leaf's number, or the complement of a node's number.
    """

    def __init__(self, sample: np.ndarray, leaf_share: float):
        self.points: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.leaves = 0
        self.root = self._grow(sample, leaf_share * len(sample))

    def _grow(self, rows: np.ndarray, leaf_size: float) -> int:
        if len(rows) > max(leaf_size, WAYS):
            # Each further point is the row farthest from those before it.
            points = rows[:1]
            nearest = _distances(rows, points)[:, 0]
            while len(points) < WAYS and nearest.max() > 0:
                points = np.concatenate([points, rows[[nearest.argmax()]]])
                nearest = np.minimum(nearest, _distances(rows, points[-1:])[:, 0])
            if len(points) > 1:
                number = len(self.points)
                self.points.append(points)
                self.children.append([])
                own = _distances(rows, points).argmin(axis=1)
                self.children[number] = [self._grow(rows[own == j], leaf_size) for j in range(len(points))]
                return ~number
        self.leaves += 1
        return self.leaves - 1

    def place(self, rows: np.ndarray) -> tuple[np.ndarray, dict[tuple[int, int], np.ndarray]]:
        """Leaf of every row, and the ranges that these rows give.

        Ranges are by node and child: the least and greatest distance from each
        point of the node, then the same for the rows' length.
        """
        leaf = np.zeros(len(rows), np.int64)
        ranges = {}
        length = np.sqrt((rows**2).sum(axis=1))
        todo = [(self.root, np.arange(len(rows)))]
        while todo:
            at, own = todo.pop()
            if at >= 0:
                leaf[own] = at
                continue
            apart = _distances(rows[own], self.points[~at])
            nearest = apart.argmin(axis=1)
            for j, child in enumerate(self.children[~at]):
                here = nearest == j
                if here.any():
                    seen = np.column_stack([apart[here], length[own[here]]])
                    ranges[~at, j] = np.stack([seen.min(axis=0), seen.max(axis=0)])
                    todo.append((child, own[here]))
        return leaf, ranges

    def visits(
        self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray, ranges: dict[tuple[int, int], np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves that may hold scores in an anchor's windows, each with its anchors.

        ``low`` and ``high`` have a row for each anchor and a column for each
        window; unused ones are NaN.
        """
        square = (anchors**2).sum(axis=1)
        todo = [(self.root, np.arange(len(anchors)))]
        while todo:
            at, own = todo.pop()
            if at >= 0:
                yield at, own
                continue
            apart = _distances(anchors[own], self.points[~at])
            for j, child in enumerate(self.children[~at]):
                if (~at, j) not in ranges:
                    continue
                (*near, shortest), (*far, longest) = ranges[~at, j]
                least = np.maximum(np.maximum(apart - far, near - apart).max(axis=1), 0)
                most = (apart + far).min(axis=1)
                slack = 1 + 1e-9 * (square[own] + longest**2)  # rounding must not lose a row
                best = (square[own] + longest**2 - least**2) / 2 + slack
                worst = (square[own] + shortest**2 - most**2) / 2 - slack
                reached = ((low[own] <= best[:, None]) & (high[own] >= worst[:, None])).any(axis=1)
                if reached.any():
                    todo.append((child, own[reached]))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, width)


def _place(rows: DataFrame, width: int, n_rows: int, leaf_rows: int, folder: str):
    """Rows with the cell that holds them, the tree, its ranges, and cells by leaf."""
    spark = rows.sparkSession
    sample = rows.select("point").orderBy(F.xxhash64("id", "point")).limit(SAMPLE).toArrow()
    tree = SplitTree(_matrix(sample.column("point"), width), leaf_rows / max(n_rows, 1))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf, _ = tree.place(_matrix(batch.column("point"), width))
            yield batch.append_column("leaf", pa.array(leaf))

    kind = {f.name: f.dataType.simpleString() for f in rows.schema}
    fields = ", ".join(f"{n} {t}" for n, t in kind.items())
    placed = rows.mapInArrow(place, f"{fields}, leaf long").withColumn("row", F.monotonically_increasing_id())
    placed = settle(spark, placed, f"{folder}/placed")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, ranges = tree.place(_matrix(batch.column("point"), width))
            found = [(*key, i, *pair) for key, r in ranges.items() for i, pair in enumerate(r.T.tolist())]
            columns = zip(*found) if found else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.float64()] * 2)],
                names=["node", "child", "point", "near", "far"],
            )

    ranges: dict[tuple[int, int], np.ndarray] = {}
    measured = placed.select("point").mapInArrow(measure, "node long, child long, point long, near double, far double")
    for node, child, _, near, far in (
        measured.groupBy("node", "child", "point").agg(F.min("near"), F.max("far")).orderBy("node", "child", "point").collect()
    ):
        ranges.setdefault((node, child), []).append((near, far))
    ranges = {key: np.array(r).T for key, r in ranges.items()}

    # A leaf with very many rows, such as copies, is dealt out over several cells.
    size = np.zeros(tree.leaves, np.int64)
    for leaf, n in placed.groupBy("leaf").count().collect():
        size[leaf] = n
    cells = np.maximum(-(-size // leaf_rows), 1)
    first = np.cumsum(cells) - cells
    by_leaf = spark.createDataFrame(
        list(zip(range(tree.leaves), first.tolist(), cells.tolist())), "leaf long, first long, cells long"
    )
    placed = placed.join(F.broadcast(by_leaf), "leaf").withColumn("cell", F.col("first") + F.col("row") % F.col("cells"))
    return placed.drop("leaf", "first", "cells"), tree, ranges, (first, cells)


def _search(
    placed, anchors: DataFrame, width: int, n_blocks: int, same_label: bool, k: int, path: str
) -> DataFrame:
    """Best ``k`` rows of each window of each anchor: ``anchor``, ``goal``, ``id``, ``row``, ``score``, ``place``.

    ``anchors`` has ``row``, ``label``, ``point`` and the windows' ``low`` and
    ``high``, in hundredths of a score.
    """
    rows, tree, ranges, (first, cells) = placed
    label = rows.schema["label"].dataType.simpleString()
    kind = rows.schema["id"].dataType.simpleString()

    def windows(column: pa.Array) -> np.ndarray:
        lists = column.to_pylist()
        out = np.full((len(lists), max([len(x) for x in lists], default=0)), np.nan)
        for own, values in zip(out, lists):
            own[: len(values)] = values
        return out

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, high = windows(batch.column("low")), windows(batch.column("high"))
            for leaf, own in tree.visits(_matrix(batch.column("point"), width), low / 100, high / 100, ranges):
                part = batch.take(pa.array(own))
                for cell in range(first[leaf], first[leaf] + cells[leaf]):
                    yield part.append_column("cell", pa.array(np.full(len(own), cell)))

    anchors = anchors.select(
        "row", "label", "point", "low", "high", F.pmod(F.xxhash64("row"), F.lit(n_blocks)).alias("block")
    )
    visits = anchors.mapInArrow(
        route, f"row long, label {label}, point binary, low array<double>, high array<double>, block long, cell long"
    )
    visits = materialize(rows.sparkSession, visits, path)
    wanted = visits.select("cell", F.col("block").alias("for_block")).distinct()
    seen = rows.join(wanted, "cell").withColumnRenamed("for_block", "block")

    def compare(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and anchors.num_rows:
            rows = rows.sort_by([("id", "ascending"), ("row", "ascending")])
            points, labels = _matrix(rows.column("point"), width), np.array(rows.column("label").to_pylist())
            number = rows.column("row").to_numpy()
            for batch in anchors.to_batches(max_chunksize=64):
                scores = _matrix(batch.column("point"), width) @ points.T
                own_rows, own_labels = batch.column("row").to_pylist(), batch.column("label").to_pylist()
                bounds = zip(batch.column("low").to_pylist(), batch.column("high").to_pylist())
                for score, row, own, (lows, highs) in zip(scores, own_rows, own_labels, bounds):
                    fits = ((labels == own) == same_label) & (number != row)
                    for goal, (low, high) in enumerate(zip(lows, highs)):
                        at = np.flatnonzero(fits & (100 * score >= low) & (100 * score <= high))
                        if len(at) > k:
                            at = at[score[at] >= np.partition(score[at], len(at) - k)[len(at) - k]]
                        at = at[np.argsort(-score[at], kind="stable")][:k]
                        found.extend((row, goal, i, s) for i, s in zip(at.tolist(), score[at].tolist()))
        columns = list(zip(*found)) if found else [[]] * 4
        at = pa.array(columns[2], pa.int64())
        return pa.table(
            {
                "anchor": pa.array(columns[0], pa.int64()),
                "goal": pa.array(columns[1], pa.int64()),
                "id": rows.column("id").take(at),
                "row": rows.column("row").take(at),
                "score": pa.array(columns[3], pa.float64()).cast(pa.int64()),
            }
        )

    best = Window.partitionBy("anchor", "goal").orderBy(F.desc("score"), "id", "row")
    return (
        seen.select("cell", "block", "id", "row", "label", "point")
        .groupBy("cell", "block")
        .cogroup(visits.groupBy("cell", "block"))
        .applyInArrow(compare, f"anchor long, goal long, id {kind}, row long, score long")
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= k)
    )


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    *,
    n_positives: int = 5,
    n_negatives: int = 3,
    low_percent: int = 50,
    high_percent: int = 95,
    scale: int = 256,
    leaf_rows: int = 1 << 14,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Hard negatives of the rows that ``anchors`` marks, for each of their positives.

    Components are rounded down to multiples of ``1 / scale``; a score is the
    inner product of the whole numbers that result. An anchor's positives are
    the ``n_positives`` other rows of its label with the highest scores. Their
    negatives are the ``n_negatives`` rows of other labels with the highest
    scores from ``low_percent`` to ``high_percent`` of the positive's. Equal
    scores are taken in order of identifiers.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Anchors without positives and
    positives without negatives have no rows; nor has a positive score below 0
    a window. Rows with a NULL label or vector, or a NULL or non-finite
    component, take no part. Shorter vectors count as continued by zeros. Rows
    that repeat an identifier are rows of their own. Other columns are ignored.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "hard-negatives")
    steps = F.transform(vector_col, lambda x: F.floor(scale * x.cast("double")).cast("double"))
    rows = vectors.where(
        F.col(label_col).isNotNull() & F.forall(vector_col, lambda x: F.abs(x) < float("inf"))
    ).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.coalesce(anchors, F.lit(False)).alias("is_anchor"), steps.alias("point"))
    n_rows, n_anchors, width = rows.agg(
        F.count("*"), F.count_if("is_anchor"), F.coalesce(F.max(F.size("point")), F.lit(0))
    ).first()
    width = max(width, 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("point")
            size = np.diff(lists.offsets.to_numpy())
            points = np.zeros((batch.num_rows, width))
            points[np.arange(width) < size[:, None]] = lists.flatten().to_numpy()
            packed = pa.array([p.tobytes() for p in points], pa.binary())
            yield batch.set_column(batch.schema.get_field_index("point"), "point", packed)

    kind = {f.name: f.dataType.simpleString() for f in rows.schema} | {"point": "binary"}
    packed = rows.mapInArrow(pack, ", ".join(f"{n} {t}" for n, t in kind.items()))
    placed = _place(packed, width, n_rows, leaf_rows, folder)
    n_blocks = max(1, -(-n_anchors // ANCHORS))
    asking = placed[0].where("is_anchor")

    # A row's own cell shows how high its positives score at least.
    def near(group: pa.Table) -> pa.Table:
        points, labels = _matrix(group.column("point"), width), np.array(group.column("label").to_pylist())
        at = np.flatnonzero(np.array(group.column("is_anchor").to_pylist(), bool))
        low = np.full(len(at), -np.inf)
        for i, own in enumerate(at):
            alike = labels == labels[own]
            alike[own] = False
            if alike.sum() >= n_positives:
                score = points[alike] @ points[own]
                low[i] = np.partition(score, len(score) - n_positives)[len(score) - n_positives]
        return pa.table({"row": group.column("row").take(pa.array(at)), "bound": pa.array(100 * low)})

    bound = placed[0].groupBy("cell").applyInArrow(near, "row long, bound double")
    first = asking.join(bound, "row").select(
        "row", "label", "point", F.array("bound").alias("low"), F.array(F.lit(float("inf"))).alias("high")
    )
    positives = _search(placed, first, width, n_blocks, True, n_positives, f"{folder}/visits-1")
    positives = settle(spark, positives, f"{folder}/positives")

    goals = positives.groupBy(F.col("anchor").alias("row")).agg(
        F.sort_array(F.collect_list(F.struct("place", "score", "id"))).alias("goals")
    )
    second = asking.join(goals, "row").select(
        "row", "label", "point",
        F.transform("goals", lambda g: (low_percent * g["score"]).cast("double")).alias("low"),
        F.transform("goals", lambda g: (high_percent * g["score"]).cast("double")).alias("high"),
    )
    negatives = _search(placed, second, width, n_blocks, False, n_negatives, f"{folder}/visits-2")
    pairs = positives.select(
        "anchor", (F.col("place") - 1).cast("long").alias("goal"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return (
        negatives.select("anchor", "goal", F.col("place").alias("rank"), F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
        .join(pairs, ["anchor", "goal"])
        .join(asking.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id")), "anchor")
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
