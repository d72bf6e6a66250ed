"""Arrow batches inside a task: texts in, complete sorted groups out."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def texts_as_bytes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id`` and ``text`` as UTF-8 bytes, the only columns a task reads."""
    return docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text")
    )


def slices(batch: pa.RecordBatch, max_bytes: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of bounded text size, but of one row at least.

    A batch is counted in rows; with very long texts, working on all of its
    rows at once would need memory in proportion to their length.
    """
    sizes = np.asarray(pc.binary_length(batch.column("text")).fill_null(0), dtype=np.int64)
    if not len(sizes):
        return
    piece = np.cumsum(sizes) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), len(sizes)]
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        if hi > lo:
            yield batch.slice(lo, hi - lo)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by ``keys`` as tables of whole groups, with their bounds.

    Group ``i`` of a yielded table is ``table[bounds[i]:bounds[i + 1]]``. A
    group that goes on in the next batch is held back until it is complete.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if held and not _changes(pa.Table.from_batches([held[-1].slice(held[-1].num_rows - 1), batch]), keys).any():
            held.append(batch)
            continue
        table = pa.Table.from_batches([*held, batch]).combine_chunks()
        starts = np.flatnonzero(_changes(table, keys)) + 1
        last = int(starts[-1]) if len(starts) else 0
        if last:
            yield table.slice(0, last), np.concatenate([[0], starts])
        held = table.slice(last).to_batches()
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, np.array([0, table.num_rows])


def _changes(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Where a row's keys differ from those of the row before it."""
    out = np.zeros(max(table.num_rows - 1, 0), bool)
    for key in keys:
        values = table.column(key).to_numpy()
        out |= values[1:] != values[:-1]
    return out
