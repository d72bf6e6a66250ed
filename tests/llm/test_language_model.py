"""The language model against a model that sees one decision after the other."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rosterlab.llm.language_model import score_texts

SCHEMA = "doc_id long, text string, learn boolean, block string, key int"


class Tree:
    """Context tree of one binary decision, updated after every bit."""

    def __init__(self, depth: int):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.own = defaultdict(float)
        self.mixed = defaultdict(float)
        self.below = defaultdict(float)

    def log_chance(self, context: bytes, bit: int, learn: bool) -> float:
        """Log probability of ``bit``; the tree changes only if it learns."""
        own, mixed, below = self.own.copy(), self.mixed.copy(), self.below.copy()
        before = mixed[b""]
        for size in range(self.depth, -1, -1):
            node = context[len(context) - size :]
            n = self.counts[node]
            old = mixed[node]
            own[node] += math.log((n[bit] + 0.5) / (sum(n) + 1))
            if size == self.depth:
                mixed[node] = own[node]
            else:
                high, low = max(own[node], below[node]), min(own[node], below[node])
                mixed[node] = high + math.log1p(math.exp(low - high)) - math.log(2)
            if size:
                below[node[1:]] += mixed[node] - old
        if learn:
            for size in range(self.depth + 1):
                self.counts[context[len(context) - size :]][bit] += 1
            self.own, self.mixed, self.below = own, mixed, below
        return mixed[b""] - before


def one_by_one(rows: list[tuple], depth: int) -> dict[int, float]:
    """Score of every text after all learned texts have been seen."""
    trees = defaultdict(lambda: Tree(depth))

    def see(text: str | None, learn: bool) -> float:
        data, total = bytes(depth) + (text or "").lower().encode() + b"\xff", 0.0
        for i in range(depth, len(data)):
            node = 1
            for shift in range(7, -1, -1):
                bit = data[i] >> shift & 1
                total += trees[node].log_chance(data[i - depth : i], bit, learn)
                node = 2 * node + bit
        return total / math.log(10)

    for row in rows:
        if row[2]:
            see(row[1], True)
    return {row[0]: see(row[1], False) for row in rows}


ROWS = [
    (1, "the cat sat on the mat", True, "x", 1),
    (2, "The cat\tsat on the hat\n", True, "x", 2),
    (3, "the dog sat", False, "y", 3),
    (4, None, None, None, None),
    (5, "", True, "", 5),
    (6, "Ein Käse", True, "z", 6),
    (7, "the cat sat on the mat", True, "x", 1),
    (8, "\U0001f600 ä", False, "x", 1),
]


@pytest.mark.parametrize("depth", [2, 4])
def test_scores_equal_those_of_a_tree_that_learns_bit_by_bit(spark, depth):
    found = score_texts(spark.createDataFrame(ROWS, SCHEMA), F.col("learn"), depth=depth).collect()
    want = one_by_one(ROWS, depth)
    assert {r.doc_id: r.score for r in found} == pytest.approx(want, rel=1e-9)


def test_words_are_counted_over_learned_texts(spark):
    found = {r.doc_id: r for r in score_texts(spark.createDataFrame(ROWS, SCHEMA), F.col("learn")).collect()}
    learned = [[*(text or "").lower().split(), None] for _, text, learn, *_ in ROWS if learn]
    words = [w for own in learned for w in own]
    size = len(words) + len(set(words)) + 1
    for doc_id, text, *_ in ROWS:
        own = [*(text or "").lower().split(), None]
        row = found[doc_id]
        assert (row.n_tokens, row.n_known) == (len(own), sum(w in words for w in own))
        assert row.train_tokens == len(words)
        assert row.base_score == pytest.approx(sum(math.log10((words.count(w) + 1) / size) for w in own))


def test_nothing_to_learn_from_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "ab", False, "x", 1), (1, "ab", False, "x", 1)], SCHEMA)
    rows = score_texts(docs, F.col("learn")).collect()
    assert [r.score for r in rows] == pytest.approx([3 * math.log10(1 / 256)] * 2)
    assert [r.base_score for r in rows] == [0.0, 0.0]
    assert score_texts(docs.limit(0), F.col("learn")).count() == 0


def test_a_long_text_of_learned_words_is_more_probable_than_noise(spark):
    prose = "the quick brown fox jumps over the lazy dog " * 20_000
    noise = "".join(chr(97 + i * i * 7919 % 26) for i in range(len(prose)))
    docs = spark.createDataFrame([(1, prose, True, "", 0), (2, prose[9:], False, "", 0), (3, noise, False, "", 0)], SCHEMA)
    score = {r.doc_id: r.score / r.n for r in score_texts(docs, F.col("learn")).withColumn("n", F.lit(len(prose))).collect()}
    assert score[3] < 10 * score[2] < 0
