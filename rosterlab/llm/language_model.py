"""How probable a text is under a model of the corpus that it stands in.

Context-tree weighting over bytes. Each byte is eight binary decisions, and
every decision has a tree of contexts: nothing, the last byte, the last two,
and so on. A node estimates its decision from what it has seen by the rule of
Krichevsky and Trofimov, and mixes that estimate with those of the longer
contexts below it. The weights follow from how well each described the corpus,
so no depth has to be chosen and no smoothing tuned.

An estimate depends on counts alone, not on their order. The tree is therefore
built from the corpus's table of byte strings and their counts, in groups by
the two bytes before the decision. Only nodes of shorter contexts, of which
there are at most 65,535, pass through Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlab.llm.batches import sorted_groups
from rosterlab.llm.blocks import add_up, count_distinct, find, in_blocks
from rosterlab.llm.shingles import hash_words, mix
from rosterlab.llm.storage import settle
from rosterlab.plans.workspace import run_folder

#: Bytes before a decision that it may depend on.
DEPTH = 5
#: Bytes of text that name their strings and words together.
_BLOCK_BYTES = 1 << 25
#: Keys of a block that wait to be merged.
_PENDING = 1 << 21
#: Closes every text. No UTF-8 text holds this byte.
_END = b"\xff"
#: The word that stands for the end of a text.
_END_WORD = np.uint64(1 << 63)


def _strings(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the ``depth`` bytes before it as one number, and its text.

    Zeros stand before a text; its end is a byte like others.
    """
    data = np.frombuffer(b"".join([bytes(depth) + t + _END for t in texts]), np.uint8).astype(np.uint64)
    size = np.array([len(t) + 1 + depth for t in texts], np.int64)
    string = data.copy()
    for back in range(1, depth + 1):
        string[back:] |= data[:-back] << np.uint64(8 * back)
    inside = np.ones(len(data), bool)
    starts = np.cumsum(size) - size
    inside[(starts[:, None] + np.arange(depth)).ravel()] = False
    return string[inside], np.repeat(np.arange(len(texts)), size - depth)


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word of all texts, and how many each text has.

    The highest bit tells words from strings.
    """
    words, first = hash_words(texts)
    return words | _END_WORD, np.diff(first)


def _bucket(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return (mix(keys) % np.uint64(n_buckets)).astype(np.int64)


def _named(packed: Iterable[bytes], depth: int, n_buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct strings and words of a block, by bucket and then in order.

    Also their number in learned texts, and where each bucket ends.
    """
    found = []
    for docs in map(_unpack, packed):
        learn = docs.column("learn")
        for learned, chosen in ((1, learn), (0, pc.invert(learn))):
            own = docs.column("text").filter(chosen).to_pylist()
            if own:
                key, n = count_distinct(_strings(own, depth)[0])
                found.append((key, n * learned))
                key, n = count_distinct(_words(own)[0])
                found.append((np.append(key, _END_WORD), np.append(n, len(own)) * learned))
        if sum(len(key) for key, _ in found) > _PENDING:
            found = [add_up(*map(np.concatenate, zip(*found)))]
    key, n = add_up(*map(np.concatenate, zip(*found)))
    bucket = _bucket(key, n_buckets)
    order = np.argsort(bucket, kind="stable")
    return key[order], n[order], np.searchsorted(bucket[order], np.arange(n_buckets + 1))


def _entries(texts: DataFrame, depth: int, n_buckets: int) -> DataFrame:
    """What ``_named`` finds in each block, in one row for each bucket."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, parts in groupby((row for b in batches for row in b.to_pylist()), itemgetter("block")):
            key, n, ends = _named((part["docs"] for part in parts), depth, n_buckets)
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x.view(np.int64))) for x in (key, n)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(n_buckets)), pa.array(np.full(n_buckets, block)), *lists],
                names=["bucket", "block", "keys", "n"],
            )

    return texts.select("block", "docs").mapInArrow(entries, "bucket long, block long, keys array<long>, n array<long>")


def _count(entries: DataFrame) -> DataFrame:
    """Strings and words of all blocks with their total: ``bucket``, ``key`` and ``n``."""

    def count(group: pa.Table) -> pa.Table:
        key, n = add_up(_flat(group, "keys"), _flat(group, "n"))
        return pa.table({"bucket": np.full(len(key), group.column("bucket")[0].as_py()), "key": key, "n": n})

    return entries.groupBy("bucket").applyInArrow(count, "bucket long, key long, n long")


def _flat(table: pa.Table, name: str) -> np.ndarray:
    """All elements of a list column, one list after the other."""
    return np.concatenate([c.flatten().to_numpy() for c in table.column(name).chunks])


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for ``x > 0``, by Stirling's series at ``x + 8``."""
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - 1 / (1680 * y**7)
    return series - sum(np.log(x + i) for i in range(8))


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov rule gives to so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(zeros + ones + 1.0)


def _mix(own: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of a node's mixture, and the weight of its own estimate."""
    mixed = np.logaddexp(own, below)
    return mixed - np.log(2), np.exp(own - mixed)


def weigh_contexts(string: np.ndarray, n: np.ndarray, depth: int, top: int) -> tuple[np.ndarray, tuple]:
    """Chance of the last byte of each string after those before it.

    ``string`` holds distinct numbers in order, each the byte and its ``depth``
    predecessors, and ``n`` their counts. Returns the chances of the byte's
    eight decisions, mixed over contexts of ``top`` to ``depth`` bytes, and the
    nodes of ``top`` bytes: number, zeros, ones and log probability. A node's
    number is its context, followed by a one and the bits decided so far.
    """
    chance = np.empty((8, len(string)))
    at = np.arange(len(string))
    log_mixed: list = [None] * 8
    first: list = [None] * 8
    nodes = []
    for size in range(depth, top - 1, -1):
        if size < depth:
            short = string & np.uint64((1 << (8 * size + 8)) - 1)
            string, up = np.unique(short, return_inverse=True)
            n, at = np.bincount(up, n, len(string)), up[at]
        for bit in range(8):
            prefix = string >> np.uint64(8 - bit)
            new = np.concatenate([[True], prefix[1:] != prefix[:-1]])
            node = np.cumsum(new) - 1
            one = (string >> np.uint64(7 - bit) & np.uint64(1)).astype(bool)
            ones = np.bincount(node, n * one)
            zeros = np.bincount(node, n * ~one)
            own = log_estimate(zeros, ones)
            guess = (np.where(one, ones[node], zeros[node]) + 0.5) / (zeros + ones + 1)[node]
            if size == depth:
                log_mixed[bit], chance[bit] = own, guess
            else:
                below = np.bincount(node[up[first[bit]]], log_mixed[bit], len(own))
                log_mixed[bit], weight = _mix(own, below)
                weight = weight[node]
                chance[bit] = (weight * guess)[at] + (1 - weight[at]) * chance[bit]
            first[bit] = np.flatnonzero(new)
            if size == top:
                mark = (prefix[first[bit]] >> np.uint64(bit) << np.uint64(8)) + np.uint64(1 << bit)
                number = mark + (prefix[first[bit]] & np.uint64((1 << bit) - 1))
                nodes.append((number, zeros, ones, log_mixed[bit]))
    return chance, tuple(np.concatenate(part) for part in zip(*nodes))


def _shortest_contexts(nodes: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Contexts of no byte and of one, which all groups share.

    ``nodes`` sums the nodes of two bytes over the first of them. Returns
    ``added`` and ``kept`` by last byte, next byte and decision: the chance is
    ``added + kept * c`` where ``c`` is that from longer contexts.
    """
    table = np.zeros((3, 256, 256))
    number = nodes.column("node").to_numpy()
    for part, name in zip(table, ("zeros", "ones", "below")):
        part[number >> 8, number & 255] = nodes.column(name).to_numpy()
    zeros, ones, below = table
    log_mixed, weight = _mix(log_estimate(zeros, ones), below)
    all_zeros, all_ones = zeros.sum(axis=0), ones.sum(axis=0)
    _, root_weight = _mix(log_estimate(all_zeros, all_ones), log_mixed.sum(axis=0))
    byte, bit = np.arange(256)[:, None], np.arange(8)
    node = (1 << bit) | (byte >> (8 - bit))
    one = (byte >> (7 - bit) & 1).astype(bool)
    guess = (np.where(one, ones[:, node], zeros[:, node]) + 0.5) / (zeros + ones + 1)[:, node]
    root_guess = (np.where(one, all_ones[node], all_zeros[node]) + 0.5) / (all_zeros + all_ones + 1)[node]
    rest = 1 - root_weight[node]
    return root_weight[node] * root_guess + rest * weight[:, node] * guess, rest * (1 - weight[:, node])


def _string_scores(strings: DataFrame, depth: int, n_buckets: int) -> DataFrame:
    """Log10 probability of the last byte of every string (``key``), after the others."""
    strings = (
        strings.select("key", "n", F.expr("shiftright(key, 8) & 65535").alias("ending"))
        .repartition("ending")
        .sortWithinPartitions("ending")
    )

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for table, _ in sorted_groups(batches, ["ending"]):
            string, n = add_up(table.column("key").to_numpy().view(np.uint64), table.column("n").to_numpy())
            yield string, *weigh_contexts(string, n, depth, 2)

    def add_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, (number, *figures) in weigh(batches):
            # Without the first of the two bytes, nodes add up to those of one byte.
            node, where = np.unique(number & np.uint64(0xFFFF), return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(node.view(np.int64)), *[pa.array(np.bincount(where, f)) for f in figures]],
                names=["node", "zeros", "ones", "below"],
            )

    nodes = strings.mapInArrow(add_nodes, "node long, zeros double, ones double, below double").groupBy("node")
    added, kept = _shortest_contexts(nodes.agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]).toArrow())

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for string, chance, _ in weigh(batches):
            last, byte = (string >> np.uint64(8 * i) & np.uint64(255) for i in (1, 0))
            score = np.log10(added[last, byte] + kept[last, byte] * chance.T).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(_bucket(string, n_buckets)), pa.array(string.view(np.int64)), pa.array(score)],
                names=["bucket", "key", "value"],
            )

    return strings.mapInArrow(finish, "bucket long, key long, value double")


def _pack(docs: pa.RecordBatch) -> bytes:
    """A compressed copy of some rows."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, docs.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(docs)
    return sink.getvalue().to_pybytes()


def _unpack(packed: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(packed).read_next_batch()


def score_texts(
    docs: DataFrame, learn: Column, *, depth: int = DEPTH, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Log10 probability of every text under a model learned from some of them.

    ``learn`` says which rows the model learns from; NULL means no. Case of A-Z
    is ignored. Returns one row per input row:

    * ``score``: log10 probability of the text's bytes and its end. Divided by
      the length it is the code length per byte, in decimal digits.
    * ``base_score``: the same from single words, each counted once more than it
      occurs. Words end at ASCII white space; the end of a text is one more.
    * ``n_tokens`` and ``n_known``: words of the text, its end included, and
      those that occur in a learned text.
    * ``train_tokens``: words of all learned texts, ends included.

    A NULL text is an empty one, of which only the end is scored. Rows that
    repeat an identifier are scored one by one. Without rows to learn from, all
    bytes are equally likely. Other columns are ignored. ``depth`` is 2 to 5.
    """
    if not 2 <= depth <= 5:
        raise ValueError("depth must be 2 to 5")
    spark = docs.sparkSession
    folder = run_folder(spark, "language-model")
    kind = docs.schema[id_col].dataType.simpleString()

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, part in in_blocks(batches, 1 << 20, _BLOCK_BYTES):
            texts = pa.array([t.lower() for t in part.column("text").to_pylist()], pa.binary())
            part = part.set_column(part.schema.get_field_index("text"), "text", texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([texts.nbytes]), pa.array([_pack(part)])], names=["block", "size", "docs"]
            )

    texts = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"),
        F.coalesce(learn, F.lit(False)).alias("learn"),
    ).mapInArrow(number, "block long, size long, docs binary")
    texts = settle(spark, texts, f"{folder}/texts")
    n_buckets = 1 + (texts.agg(F.sum("size")).first()[0] or 0) // _BLOCK_BYTES
    entries = settle(spark, _entries(texts, depth, n_buckets), f"{folder}/entries")
    counts = settle(spark, _count(entries), f"{folder}/counts")
    words = counts.where("key < 0")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    values = words.select("bucket", "key", F.col("n").cast("double").alias("value")).union(
        _string_scores(counts.where("key >= 0"), depth, n_buckets)
    )
    values = settle(spark, values, f"{folder}/values")

    def look_up(entries: pa.Table, values: pa.Table) -> pa.Table:
        """The values of each block's keys, in the order of these."""
        if not entries.num_rows:
            return pa.table({"for_block": [], "part": [], "found": []})
        key, value = values.column("key").to_numpy(), values.column("value").to_numpy()
        order = np.argsort(key)
        keys = entries.column("keys").combine_chunks()
        found = value[order][find(key[order], _flat(entries, "keys"))]
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(keys).to_numpy())])
        found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found))
        return pa.table({"for_block": entries.column("block"), "part": entries.column("bucket"), "found": found})

    found = (
        entries.drop("n")
        .groupBy("bucket")
        .cogroup(values.groupBy("bucket"))
        .applyInArrow(look_up, "for_block long, part long, found array<double>")
    )

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        # Keys don't come with their values: finding them again costs less than sending them.
        key, _, _ = _named(texts.column("docs").to_pylist(), depth, n_buckets)
        order = np.argsort(key)
        key, value = key[order], _flat(found.sort_by("part"), "found")[order]
        out = []
        for docs in map(_unpack, texts.column("docs").to_pylist()):
            own = docs.column("text").to_pylist()
            string, text = _strings(own, depth)
            packed = np.sort(string << np.uint64(16) | text.astype(np.uint64))
            score = value[np.searchsorted(key, packed >> np.uint64(16))]
            score = np.bincount((packed & np.uint64(0xFFFF)).astype(np.int64), score, len(own))
            word, n_words = _words(own)
            n = value[find(key, np.append(word, _END_WORD))]
            text = np.repeat(np.arange(len(own)), n_words)
            n_known = np.bincount(text, n[:-1] > 0, len(own)) + (n[-1] > 0)
            base = np.bincount(text, np.log10(n[:-1] + 1), len(own)) + np.log10(n[-1] + 1)
            out.append(
                pa.table(
                    {
                        "doc_id": docs.column("doc_id"),
                        "learn": docs.column("learn"),
                        "n_tokens": n_words + 1,
                        "n_known": n_known.astype(np.int64),
                        "train_tokens": np.full(len(own), total),
                        "base_score": base - (n_words + 1) * np.log10(total + distinct + 1),
                        "score": score,
                    }
                )
            )
        return pa.concat_tables(out)

    return (
        texts.drop("size")
        .groupBy("block")
        .cogroup(found.groupBy("for_block"))
        .applyInArrow(
            score,
            f"doc_id {kind}, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )
