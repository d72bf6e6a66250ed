"""Near duplicates, repeated passages and similar vectors by brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from rosterlab.llm.embedding_dedup import link_similar_vectors
from rosterlab.llm.jaccard_join import near_duplicate_classes
from rosterlab.llm.substring_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string, node string, n int, component_id string, kept string"


def _groups(ids, linked):
    """Smallest id reachable from each place."""
    low = list(range(len(ids)))

    def root(i):
        while low[i] != i:
            i = low[i]
        return i

    for i, j in linked:
        i, j = root(i), root(j)
        low[max(i, j)] = min(i, j)
    smallest = {}
    for i, own in enumerate(ids):
        smallest[root(i)] = min(smallest.get(root(i), own), own)
    return [smallest[root(i)] for i in range(len(ids))]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    base = [[draw.choice("abcdefghij") + draw.choice("xyz") for _ in range(draw.randint(1, 120))] for _ in range(25)]
    out = []
    for own in base:
        for _ in range(draw.randint(1, 14)):  # near copies, each with a few changed words
            copy = list(own)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = draw.choice(["new", "odd", "é"])
            out.append(" ".join(copy) if draw.random() < 0.9 else "\t".join(copy).upper())
    return [*out, "", None, "  \n ", "one", "one two", "one  two", out[0], "q r s " * 5000]


@pytest.mark.parametrize(("k", "percent"), [(3, 90), (5, 80)])
def test_near_duplicate_classes_equal_all_pairs(spark, texts, k, percent):
    rows = [(i * 7 % 1009, t, "x", 1, "y", "z") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, texts[0], None, None, None, None)], SCHEMA)
    sets = []
    for _, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set())
    linked = [
        (i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= percent * len(a | b)
    ]
    ids = [r[0] for r in rows]
    want = {(d, len(s), c) for d, s, c in zip(ids, sets, _groups(ids, linked))}
    got = near_duplicate_classes(docs, k=k, percent=percent).collect()
    assert len(got) == len(rows) + 1
    assert {tuple(r) for r in got if r.doc_id is not None} == want
    assert [r.component_id for r in got if r.doc_id is None] == [None]


def test_repeated_passages_equal_counted_windows(spark):
    draw = random.Random(5)
    base = [" ".join(draw.choices("abcdefgh", k=80)) for _ in range(5)]
    parts = lambda: [*(b[2 * draw.randint(0, 40) : 2 * draw.randint(50, 80)] for b in base), "x y", "z " * 50, "a b " * 25, "\x0b", "é"]
    texts = [" ".join(draw.choice(parts()) for _ in range(draw.randint(0, 8))) for _ in range(300)] + [None, ""]
    rows = [(i % 299, t, "x", 1, "y", "z") for i, t in enumerate(texts)]  # some identifiers repeat
    words = [(d, (t or "").encode().split()) for d, t, *_ in rows]
    seen = Counter(tuple(w[i : i + 35]) for _, w in words for i in range(len(w) - 34))
    want = []
    for d, w in words:
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        want.append((d, len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept) for r in got) == sorted(want)


def test_similar_vectors_equal_all_pairs(spark):
    random = np.random.default_rng(6)
    centres = random.normal(size=(30, 16))
    vectors = centres[random.integers(0, 30, 600)] + random.normal(size=(600, 16)) * random.choice([0.02, 0.1, 0.3], (600, 1))
    labels = random.integers(0, 2, 600)
    rows = [(int(i), [float(x) for x in v], int(l)) for i, (v, l) in enumerate(zip(vectors, labels))]
    rows += [(600, rows[0][1], rows[0][2]), (601, [2 * x for x in rows[0][1]], rows[0][2])]
    odd = [None, [], [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0]]
    schema = "vec_id long, embedding array<double>, label int"
    unlinked = [(700 + i, v, 1) for i, v in enumerate(odd)] + [(800, rows[0][1], None)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_similar_vectors(spark.createDataFrame(rows + unlinked, schema)).collect()}
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    close = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(close, False)
    groups = _groups(list(range(len(rows))), zip(*np.nonzero(close)))
    want = {i: (int(close[i].sum()), g, g == i) for i, g in enumerate(groups)}
    assert got == want | {r[0]: (0, r[0], True) for r in unlinked}
