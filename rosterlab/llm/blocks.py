"""Blocks of texts that look up figures of the whole corpus together.

A statistic such as the number of times that a word occurs in a corpus has a
table that may be too large for any task. A block of texts needs only the part
that its own texts name, and names each entry once, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from rosterlab.llm.batches import slices

#: Bytes of text in a block. Larger blocks name fewer entries in all.
BLOCK_BYTES = 1 << 24


def in_blocks(
    batches: Iterator[pa.RecordBatch], slice_bytes: int, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Slices of rows with a ``text``, each with the number of its block.

    Numbers are unique within a job, but another run may give other ones: write
    the rows with their numbers before using them twice.
    """
    first, size = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        for part in slices(batch, slice_bytes):
            yield first + size // block_bytes, part
            size += 64 * part.num_rows + (pc.sum(pc.binary_length(part.column("text"))).as_py() or 0)


def add_up(keys: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the amounts of each."""
    if not len(keys):
        return keys, amounts
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(amounts[order], starts)


def count_distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs."""
    keys = np.sort(keys)
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[starts], np.diff(np.append(starts, len(keys)))


def find(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Places of ``keys`` in the sorted ``known``, which holds all of them."""
    order = np.argsort(keys)
    out = np.empty(len(keys), np.int64)
    out[order] = np.searchsorted(known, keys[order])
    return out
