"""Passages that occur more than once in a corpus, and texts without them.

A window is a run of ``length`` words. Every word inside a window that also
starts somewhere else, in the same text or another, is removed.

Seed and extend, without comparing every pair of copies:

1. Winnowing picks in each window the seed (a short run of words) with the
   smallest hash. Equal windows pick the same seed at the same place, so a
   repeated window always has a repeated seed, its anchor.
2. An anchor is extended both ways over all windows that picked it. Equal
   stretches are counted, not paired. If all stretches around an anchor are
   equal and there are two or more, every window in them repeats.
3. Where stretches around an anchor differ, one copy of each is cut into its
   windows, and these are counted. This finds how far the texts agree.
4. Verdicts go back to the documents, where repeats that touch are merged into
   maximal ones.

Stretches and windows are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlab.llm.batches import slices, texts_as_bytes
from rosterlab.llm.shingles import hash_runs, hash_stretches, hash_words
from rosterlab.plans.workspace import materialize, run_folder

#: Words in a seed. Shorter seeds repeat by chance, longer ones are picked more
#: densely.
SEED = 12


def stretches(words: np.ndarray, length: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, stretch hash, first and last window of every anchor."""
    if len(words) < length:
        none = np.empty(0, np.int64)
        return none.view(np.uint64), none.view(np.uint64), none, none
    seeds = hash_runs(words, seed)
    width = length - seed + 1
    # Of equal seeds the last one counts, which depends on the window alone.
    back = np.lib.stride_tricks.sliding_window_view(seeds, width)[:, ::-1].argmin(axis=1)
    anchor = np.arange(len(back)) + width - 1 - back
    first = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1])
    last = np.append(first[1:], len(anchor)) - 1
    return seeds[anchor[first]], hash_stretches(words, first, last + length), first, last


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, bytes, np.ndarray]]:
    """Each row's batch, place, text and word hashes."""
    for batch in batches:
        for part in slices(batch):
            texts = part.column("text").to_pylist()
            words, start = hash_words(texts)
            for row, text in enumerate(texts):
                yield part, row, text, words[start[row] : start[row + 1]]


def _in_batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType], size: int = 4096) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)


def remove_repeated_passages(
    docs: DataFrame, *, length: int = 35, seed: int = SEED, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Texts without the passages that repeat.

    One row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``spans``
    (maximal repeats as pairs of first word and end, exclusive) and ``kept``,
    the words left, joined by one space. A NULL or empty text has no words. All
    occurrences of a passage go, the first included. Repeated rows are
    occurrences like any other. A row with a NULL ``doc_id`` takes no part and
    keeps its words. Other columns are ignored. ``length`` may exceed ``seed``
    by 62 at most.
    """
    if not 0 <= length - seed <= 62:
        raise ValueError("length must be between seed and seed + 62")
    spark = docs.sparkSession
    folder = run_folder(spark, "repeated-passages")
    kind = docs.schema[id_col].dataType.simpleString()
    docs = texts_as_bytes(docs, id_col, text_col)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, start = hash_words(part.column("text").to_pylist())
                row, anchor, stretch, n = [], [], [], []
                for i in range(part.num_rows):
                    a, s, _, _ = stretches(words[start[i] : start[i + 1]], length, seed)
                    if len(s):
                        s, at, times = np.unique(s, return_index=True, return_counts=True)
                        row.append(np.full(len(s), i))
                        anchor.append(a[at])
                        stretch.append(s)
                        n.append(times)
                if row:
                    yield pa.RecordBatch.from_arrays(
                        [
                            part.column("doc_id").take(pa.array(np.concatenate(row))),
                            *(pa.array(np.concatenate(x).view(np.int64)) for x in (anchor, stretch, n)),
                        ],
                        names=["doc_id", "anchor", "stretch", "n"],
                    )

    known = docs.where("doc_id is not null")
    places = materialize(
        spark, known.mapInArrow(find, f"doc_id {kind}, anchor long, stretch long, n long"), f"{folder}/places"
    )
    kinds = places.groupBy("anchor", "stretch").agg(F.sum("n").alias("n"), F.min("doc_id").alias("doc_id"))
    anchors = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("n").alias("total")).where("total > 1")
    seen = materialize(spark, kinds.join(anchors, "anchor"), f"{folder}/repeated-anchors")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def windows() -> Iterator[tuple]:
            for part, row, _, words in _texts(batches):
                wanted = {s["stretch"]: s["n"] for s in part.column("wanted")[row].as_py()}
                _, own, first, last = stretches(words, length, seed)
                runs = hash_runs(words, length).view(np.int64)
                for s, lo, hi in zip(own.view(np.int64).tolist(), first, last):
                    if s in wanted:
                        n = wanted.pop(s)
                        yield from ((s, n, i, run) for i, run in enumerate(runs[lo : hi + 1].tolist()))

        return _in_batches(windows(), ["stretch", "n", "place", "run"], [pa.int64()] * 4)

    wanted = seen.where("kinds > 1").groupBy("doc_id").agg(F.collect_list(F.struct("stretch", "n")).alias("wanted"))
    windows = known.join(wanted, "doc_id").mapInArrow(cut, "stretch long, n long, place long, run long").distinct()
    windows = materialize(spark, windows, f"{folder}/windows")
    repeated = windows.groupBy("run").agg(F.sum("n").alias("total")).where("total > 1").select("run")
    partly = windows.join(repeated, "run").groupBy("stretch").agg(F.sum(F.expr("shiftleft(1L, cast(place as int))")).alias("windows"))
    verdicts = partly.union(seen.where("kinds = 1").select("stretch", F.lit(-1).cast("long")))
    verdicts = (
        places.select("doc_id", "stretch").join(verdicts, "stretch").groupBy("doc_id")
        .agg(F.collect_set(F.struct("stretch", "windows")).alias("verdicts"))
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                out = []
                verdict = part.column("verdicts").to_pylist()
                texts = part.column("text").to_pylist()
                hashes, start = hash_words(texts)
                for row, text in enumerate(texts):
                    pieces, words = text.split(), hashes[start[row] : start[row + 1]]
                    gone = np.zeros(len(pieces) + 1, np.int64)
                    masks = {v["stretch"]: v["windows"] for v in verdict[row] or ()}
                    if masks:
                        _, own, first, last = stretches(words, length, seed)
                        for s, lo, hi in zip(own.view(np.int64).tolist(), first, last):
                            if mask := masks.get(s, 0):
                                at = np.arange(lo, hi + 1)[(mask >> np.arange(hi + 1 - lo)) & 1 == 1]
                                gone[at] += 1
                                gone[at + length] -= 1
                    inside = np.cumsum(gone) > 0
                    edge = np.flatnonzero(np.diff(inside, prepend=False))
                    kept = [w for w, g in zip(pieces, inside.tolist()) if not g] if len(edge) else pieces
                    out.append((len(pieces), len(pieces) - len(kept), edge.reshape(-1, 2).tolist(), b" ".join(kept).decode()))
                columns = list(zip(*out)) or [[], [], [], []]
                types = [pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64())), pa.string()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))],
                    names=["doc_id", "n_words", "n_removed", "spans", "kept"],
                )

    return docs.join(verdicts, "doc_id", "left").mapInArrow(
        remove, f"doc_id {kind}, n_words long, n_removed long, spans array<array<long>>, kept string"
    )
