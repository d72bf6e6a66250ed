"""Hard negatives against a search through all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterlab.llm.hard_negatives import SplitTree, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, row string, point int, cell int"


def through_all_rows(rows: list[tuple], every: int) -> set[tuple]:
    good = [
        (i, [int(np.floor(256 * float(x))) for x in v], label)
        for i, v, label, *_ in rows
        if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)
    ]
    found = set()
    for a, own, label in good:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(own, v)), i, other) for i, v, other in good if i != a)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:3]
            found |= {(a, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(inside, 1)}
    return found


def vectors(n: int, spread: float) -> list[tuple]:
    """Rows around a few centres, with ties, copies and odd rows."""
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(6, 12))
    rows = []
    for i in range(n):
        v = centres[i % 6] + spread * rng.normal(size=12)
        v = np.round(v / np.linalg.norm(v), 2)
        rows.append((i, [float(np.float32(x)) for x in v], int(rng.integers(0, 4)), "x", 1, 2))
    copies = [(n + i, rows[1][1], 1, "x", 1, 2) for i in range(80)]
    odd = [
        (10_000, None, 1, "", 0, 0),
        (10_001, [float("nan")] * 12, 1, "", 0, 0),
        (10_002, [None] + [0.5] * 11, 1, "", 0, 0),
        (10_003, rows[0][1], None, "", 0, 0),
        (10_005, [0.0] * 12, 2, "", 0, 0),
    ]
    return rows + copies + odd


@pytest.mark.parametrize(("spread", "leaf_rows"), [(0.05, 25), (1.0, 60), (0.3, 10_000)])
def test_negatives_equal_those_of_a_full_search(spark, spread, leaf_rows):
    rows = vectors(500, spread)
    found = mine_hard_negatives(
        spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, leaf_rows=leaf_rows
    ).collect()
    want = through_all_rows(rows, 5)
    assert len(found) == len(want) > 100
    assert {tuple(r) for r in found} == want


def test_no_rows_and_no_anchors(spark):
    docs = spark.createDataFrame(vectors(20, 0.1), SCHEMA)
    assert mine_hard_negatives(docs.limit(0), F.col("vec_id") % 5 == 0).count() == 0
    assert mine_hard_negatives(docs, F.lit(False)).count() == 0


def test_distant_leaves_are_skipped():
    rng = np.random.default_rng(3)
    rows = np.concatenate([1000 * c + rng.normal(size=(50, 8)) for c in np.eye(8)])
    tree = SplitTree(rows, 50 / len(rows))
    leaf, ranges = tree.place(rows)
    own = rows[:1]
    low = np.array([[0.9 * (own @ own.T).item()]])
    visited = {leaf for leaf, _ in tree.visits(own, low, np.full((1, 1), np.inf), ranges)}
    assert leaf[0] in visited and len(visited) < tree.leaves / 2
