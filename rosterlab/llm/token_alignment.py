"""How the tokens of two tokenizers cover the same text.

Each tokenizer's tokens tile a text's bytes. Written as a sparse matrix with a
row for every token and a column for every byte, the product of one matrix
with the transpose of the other has an entry for every two tokens that overlap:
the number of bytes they share. Offsets at which both tokenizers end a token
cut the text into groups; the same product over groups counts the pairs of
tokens that share one.

Matrices are held as compressed sparse rows and multiplied row by row, for
many texts at once. Every column of these has entries in few rows, so a
product costs no more than reading the text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlab.llm.blocks import add_up, count_distinct, in_blocks
from rosterlab.llm.storage import settle
from rosterlab.plans.workspace import run_folder

#: How byte-level tokenizers split a text before merging bytes.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Token numbers stay below this, so that two of them fit one number.
_IDS = 1 << 20


class Rows(NamedTuple):
    """A sparse matrix: row ``i`` has ``values[starts[i]:starts[i + 1]]`` in columns ``columns[...]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def multiply(left: Rows, right: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of every entry of the product, in order.

    Every entry of a left row brings the right row of its column, scaled by its
    value; what meets in one place is added up.
    """
    begin = right.starts[left.columns]
    size = right.starts[left.columns + 1] - begin
    ends = np.cumsum(size)
    at = np.repeat(begin - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)
    row = np.repeat(np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts)), size)
    column = right.columns[at]
    value = np.repeat(left.values, size) * right.values[at]
    if not len(row):
        return row, column, value
    moved = (row[1:] != row[:-1]) | (column[1:] != column[:-1])
    if np.any((row[1:] == row[:-1]) & (column[1:] < column[:-1])):
        order = np.lexsort((column, row))
        row, column, value = row[order], column[order], value[order]
        moved = (row[1:] != row[:-1]) | (column[1:] != column[:-1])
    first = np.concatenate([[0], np.flatnonzero(moved) + 1])
    return row[first], column[first], np.add.reduceat(value, first)


def tiles(sizes: np.ndarray) -> Rows:
    """Rows that cover columns from the first to the last, ``sizes[i]`` by row ``i``."""
    starts = np.concatenate([[0], np.cumsum(sizes)])
    return Rows(starts, np.arange(starts[-1]), np.ones(starts[-1], np.int64))


def flipped_tiles(sizes: np.ndarray) -> Rows:
    """The transpose of ``tiles(sizes)``: one entry in each row."""
    total = int(sizes.sum())
    return Rows(np.arange(total + 1), np.repeat(np.arange(len(sizes)), sizes), np.ones(total, np.int64))


def byte_letters() -> list[str]:
    """The printable character by which byte-level files write each byte."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in shown else next(others)) for b in range(256)]


class _Vocabulary:
    """Bytes, lengths and decimal numbers of all tokens of a tokenizer."""

    def __init__(self, tokens: list[bytes]):
        if len(tokens) > _IDS:
            raise ValueError(f"a tokenizer may have at most {_IDS} tokens")
        self.bytes = pa.array(tokens, pa.large_binary())
        self.size = np.array([len(t) for t in tokens], np.int64)


class ByteTokenizer(_Vocabulary):
    """Byte-level tokenizer from a ``tokenizers`` JSON file.

    Merges are applied in the order of the tokens that they make, which files
    of this kind number in that order; one that doesn't is refused.
    """

    def __init__(self, definition: str):
        import tiktoken

        model = json.loads(definition)
        split, rest = model["pre_tokenizer"], model["model"]
        merged = [m if isinstance(m, str) else " ".join(m) for m in rest["merges"]]
        order = [rest["vocab"][m.replace(" ", "")] for m in merged]
        plain = split and split["type"] == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
        if not plain or model["normalizer"] or order != sorted(order):
            raise ValueError("not a plain byte-level tokenizer")
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        special = {token["content"] for token in model["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in t): number for t, number in rest["vocab"].items() if t not in special}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            tokens[number] = token
        super().__init__(tokens)
        self._encoding = tiktoken.Encoding("byte-level", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self._encoding.encode_to_numpy(" " + t, disallowed_special=()) for t in texts]


class PieceTokenizer(_Vocabulary):
    """Tokenizer from a ``sentencepiece`` model that puts a space before a text."""

    def __init__(self, model: bytes):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        tokens = []
        for number in range(self._model.get_piece_size()):
            piece = self._model.id_to_piece(number)
            byte = re.fullmatch("<0x([0-9A-F]{2})>", piece) if self._model.is_byte(number) else None
            tokens.append(bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode())
        super().__init__(tokens)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self._model.encode(texts, num_threads=1)]


@lru_cache(maxsize=2)
def _tokenizer(kind: type[_Vocabulary], source: str | bytes) -> _Vocabulary:
    """One tokenizer for all tasks of a Python process."""
    return kind(source)


def _tokens_of(texts: list[str], tokenizer: _Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all texts, how many each has, and whether they spell it."""
    found = tokenizer.encode(texts)
    n = np.array([len(ids) for ids in found], np.int64)
    ids = np.concatenate([*found, np.empty(0, np.int64)]).astype(np.int64)
    spelled = tokenizer.bytes.take(pa.array(ids)).buffers()[2]
    data = spelled.to_pybytes() if spelled else b""
    ends = np.concatenate([[0], np.cumsum(tokenizer.size[ids])])[np.cumsum(n)]
    right = [data[lo:hi] == b" " + t.encode() for t, lo, hi in zip(texts, [0, *ends[:-1]], ends)]
    return ids, n, np.array(right, bool)


def _written(
    a: np.ndarray, b: np.ndarray, groups: list[np.ndarray], in_group: list[np.ndarray], n_tokens: np.ndarray
) -> list[bytes]:
    """Groups of each text as ``1,2|3;4|5,6``: tokens of both sides in order.

    Every token takes eight bytes, its mark and its digits; unused ones are cut.
    """
    digits = _digits()
    ends = [np.cumsum(n) for n in in_group]
    cells = np.empty(len(a) + len(b), np.uint64)
    before = [(ends[1] - in_group[1])[groups[0]], ends[0][groups[1]]]
    for ids, group, shift, mark in zip((a, b), groups, before, b";|"):
        new = np.concatenate([[True], group[1:] != group[:-1]])[: len(group)]
        cells[np.arange(len(ids)) + shift] = digits[ids] | np.where(new, mark, ord(",")).astype(np.uint64)
    ends = np.cumsum(n_tokens)
    return [cells[lo:hi].tobytes().translate(None, b"\0")[1:] for lo, hi in zip([0, *ends[:-1]], ends)]


@lru_cache(maxsize=1)
def _digits() -> np.ndarray:
    """A zero byte and the decimal digits of every token number, as eight bytes."""
    return np.array([b"\0%d" % i for i in range(_IDS)], "S8").view("<u8")


def align(texts: list[str], first: _Vocabulary, second: _Vocabulary) -> dict[str, np.ndarray | list]:
    """Tokens, groups and links of each text; the figures of ``align_tokens``."""
    a, n_a, right_a = _tokens_of(texts, first)
    b, n_b, right_b = _tokens_of(texts, second)
    good = right_a & right_b & np.array([bool(t) for t in texts], bool)
    a, b = a[np.repeat(good, n_a)], b[np.repeat(good, n_b)]
    n_a, n_b = n_a * good, n_b * good
    size_a, size_b = first.size[a], second.size[b]
    end_a, end_b = np.cumsum(size_a), np.cumsum(size_b)

    ends = np.zeros((end_a[-1] if len(a) else 0) + 1, np.int8)
    ends[end_a] += 1
    ends[end_b] += 1
    cuts = np.flatnonzero(ends == 2)
    group_a, group_b = np.searchsorted(cuts, end_a), np.searchsorted(cuts, end_b)
    text_end = end_a[np.maximum(np.cumsum(n_a) - 1, 0)] if len(a) else np.zeros(len(texts), np.int64)
    up_to = np.where(np.cumsum(n_a) > 0, np.searchsorted(cuts, text_end, side="right"), 0)
    n_groups = np.diff(up_to, prepend=0)

    row, column, _ = multiply(tiles(size_a), flipped_tiles(size_b))
    text = np.repeat(np.arange(len(texts)), n_a)[row]
    # Texts by groups: a text's row holds the number of its tokens in each of its groups.
    starts = np.concatenate([[0], up_to])
    in_group = [np.bincount(g, minlength=len(cuts)) for g in (group_a, group_b)]
    by_text = Rows(starts, np.arange(len(cuts)), in_group[0])
    by_group = Rows(np.arange(len(cuts) + 1), np.repeat(np.arange(len(texts)), n_groups), in_group[1])
    same, _, shared = multiply(by_text, by_group)
    n_shared = np.zeros(len(texts), np.int64)
    n_shared[same] = shared

    pair = a[row] * _IDS + b[column]
    counts = [count_distinct(own) for own in np.split(pair, np.searchsorted(text, np.arange(1, len(texts))))]
    return {
        "n_a": n_a,
        "n_b": n_b,
        "n_groups": n_groups,
        "n_links": np.bincount(text, minlength=len(texts)),
        "n_group_links": n_shared,
        "groups": _written(a, b, [group_a, group_b], in_group, n_a + n_b),
        "pairs": [c[0] for c in counts],
        "times": [c[1] for c in counts],
    }


def align_tokens(
    docs: DataFrame, byte_level: str, pieces: bytes, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokens of two tokenizers on every text, and how they overlap.

    ``byte_level`` is the content of a ``tokenizers`` JSON file of a byte-level
    tokenizer, which gets a space before each text; ``pieces`` that of a
    ``sentencepiece`` model that adds one itself. Strings of special tokens are
    plain text. Returns one row per input row:

    * ``n_a``, ``n_b``: tokens of the first and the second tokenizer.
    * ``n_groups`` and ``groups``: the shortest stretches that both tokenizers
      end at one place, as text: ``1,2|3;4|5,6`` are tokens 1 and 2 over token
      3, then token 4 over tokens 5 and 6.
    * ``n_links``: pairs of tokens that share a byte; ``n_group_links``: pairs
      that share a group.
    * ``block``, ``pairs`` and ``times``: what ``count_links`` needs.

    A text that is NULL or empty, or that one tokenizer can't spell, has no
    tokens: its counts are 0 and its ``groups`` is empty. Rows that repeat an
    identifier are aligned one by one. Other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    names = ["n_a", "n_b", "n_groups", "n_links", "n_group_links"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = _tokenizer(ByteTokenizer, byte_level), _tokenizer(PieceTokenizer, pieces)
        for block, part in in_blocks(batches, 1 << 18):
            found = align([t or "" for t in part.column("text").cast(pa.string()).to_pylist()], first, second)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(np.full(part.num_rows, block)),
                    *[pa.array(found[n].astype(np.int64)) for n in names],
                    pa.array(found["groups"], pa.binary()).cast(pa.string()),
                    pa.array(found["pairs"], pa.list_(pa.int64())),
                    pa.array(found["times"], pa.list_(pa.int64())),
                ],
                names=["doc_id", "block", *names, "groups", "pairs", "times"],
            )

    fields = ", ".join(f"{n} long" for n in names)
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        rows, f"doc_id {kind}, block long, {fields}, groups string, pairs array<long>, times array<long>"
    )


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often tokens overlap in all texts: ``first_id``, ``second_id``, ``n``.

    The most frequent partner of a token is its best translation into the other
    vocabulary. ``aligned`` comes from ``align_tokens``.
    """
    pairs = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("p"))
    counts = pairs.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("n"))
    return counts.select(
        F.expr(f"pair div {_IDS}").alias("first_id"), (F.col("pair") % _IDS).alias("second_id"), "n"
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with figures that compare its links with those of all texts.

    ``count_sum`` adds up, over the links of a text, how many links the corpus
    has between the same two tokens. ``n_best`` counts the links whose number
    is the highest of any for their token of the second tokenizer. The columns
    ``block``, ``pairs`` and ``times`` are replaced by these two. Both are 0
    without tokens.
    """
    spark = aligned.sparkSession
    folder = run_folder(spark, "token-links")
    aligned = settle(spark, aligned, f"{folder}/aligned")

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs of a block once each, as far as its rows come in one batch."""
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1), len(blocks)]
            for lo, hi in zip(cuts[:-1], cuts[1:]):
                own = batch.slice(lo, hi - lo)
                pair, n = add_up(*(own.column(c).flatten().to_numpy() for c in ("pairs", "times")))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(pair), blocks[lo])), pa.array(pair), pa.array(n)], names=["block", "pair", "n"]
                )

    entries = (
        aligned.select("block", "pairs", "times")
        .mapInArrow(named, "block long, pair long, n long")
        .groupBy("block", "pair")
        .agg(F.sum("n").alias("n"))
    )
    entries = settle(spark, entries, f"{folder}/entries")
    counts = entries.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("second_id", F.col("pair") % _IDS)
    counts = settle(spark, counts, f"{folder}/counts")
    highest = counts.groupBy("second_id").agg(F.max("n").alias("highest"))
    counts = counts.join(highest, "second_id").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    known = entries.select("block", "pair").join(counts, "pair")
    kept = [f for f in aligned.schema if f.name not in ("block", "pairs", "times")]

    def compare(own: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known.column("pair").to_numpy())
        pair, n = (known.column(c).to_numpy()[order] for c in ("pair", "n"))
        best = known.column("best").to_numpy()[order]
        out = []
        for batch in own.to_batches(max_chunksize=1 << 10):
            times = batch.column("times").flatten().to_numpy()
            at = np.searchsorted(pair, batch.column("pairs").flatten().to_numpy())
            sizes = np.diff(batch.column("pairs").offsets.to_numpy())
            ends = np.cumsum(sizes)
            sums = []
            for amount in (times * best[at] if len(at) else times, times * n[at] if len(at) else times):
                total = np.concatenate([[0], np.cumsum(amount)])
                sums.append(pa.array((total[ends] - total[ends - sizes]).astype(np.int64)))
            names = [f.name for f in kept]
            out.append(
                pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in names), *sums], names=[*names, "n_best", "count_sum"]
                )
            )
        return pa.Table.from_batches(out)

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)
    return (
        aligned.groupBy("block")
        .cogroup(known.groupBy("block"))
        .applyInArrow(compare, f"{fields}, n_best long, count_sum long")
    )
