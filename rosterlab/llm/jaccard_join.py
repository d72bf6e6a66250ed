"""Near-duplicate texts: documents whose sets of word shingles nearly agree.

Two documents link when the Jaccard similarity of their sets of ``k``-word
shingles reaches a threshold. The join is exact and avoids comparing all pairs:

1. Documents with equal sets form one node, so copies cost nothing later.
2. In one order of all shingles that puts frequent ones last, similar sets
   share a shingle among the first few of each (the prefix). Nodes with equal
   prefix and size collapse into one group, and only groups that share a
   prefix shingle meet.
3. Group pairs go through filters that never reject a similar pair: the sizes,
   and a parity bitmap whose differing bits bound the sets' difference.
4. What is left is expanded to nodes, checked with longer bitmaps, and compared
   on the full sets.

Groups of near copies would still give a pair for every two members. So the
first round only follows a chain of nearest groups, and the second looks only
at pairs that the first has not already put in one component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlab.llm.batches import slices, sorted_groups, texts_as_bytes
from rosterlab.llm.components import connected_components
from rosterlab.llm.shingles import hash_runs, hash_words, mix
from rosterlab.llm.storage import settle
from rosterlab.plans.workspace import materialize, run_folder

#: Groups that share a shingle meet in cells of at most about twice this many.
CELL = 1000
#: A shingle counts as frequent if it is in more than one of so many documents.
RARE = 500
#: At most this many frequent shingles are sent to the tasks. They only set an
#: order: any order gives the same links, a good one gives fewer candidates.
MAX_FREQUENT = 1 << 18
_BLOCK = 1 << 21


def shingle_sets(texts: list[bytes], k: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z read as a-z.

    A text of fewer than ``k`` words has one shingle, all of its words; a text
    without words has none.
    """
    words, first = hash_words([t.lower() for t in texts])
    out = []
    for lo, hi in zip(first[:-1], first[1:]):
        n = min(int(hi - lo), k)
        runs = hash_runs(words[lo:hi], n) if n else words[:0]
        out.append(np.unique(runs if n == k else mix(runs + np.uint64(n))))
    return out


def _digest(*parts: bytes) -> bytes:
    h = hashlib.blake2b(digest_size=16)
    for part in parts:
        h.update(part)
    return h.digest()


def _parity(shingles: np.ndarray) -> bytes:
    """Bitmap of at least one bit a shingle: whether an odd number falls on it."""
    size = int(len(shingles) - 1).bit_length()
    return np.packbits(np.bincount((shingles >> np.uint64(64 - size)).astype(np.int64), minlength=1 << size) & 1).tobytes()


def _bits_apart(a: bytes, b: bytes) -> int:
    """Differing bits of two bitmaps, the longer one folded to the shorter."""
    a, b = (np.unpackbits(np.frombuffer(x, np.uint8)) for x in (a, b))
    while len(a) != len(b):
        a, b = sorted((a, b), key=len)
        b = b[::2] ^ b[1::2]
    return np.count_nonzero(a != b)


def _frequent_shingles(docs: DataFrame, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (sorted) and counts of shingles that very many documents hold."""

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            shingle, n = np.unique(np.concatenate(block), return_counts=True)
            often = n > max(4, len(block) / RARE)
            return pa.RecordBatch.from_arrays(
                [pa.array(shingle[often].view(np.int64)), pa.array(n[often])], names=["shingle", "n"]
            )

        block, size = [], 0
        for batch in batches:
            for part in slices(batch):
                for own in shingle_sets(part.column("text").to_pylist(), k):
                    block.append(own)
                    size += len(own)
                if size > _BLOCK:
                    yield flush()
                    block, size = [], 0
        if block:
            yield flush()

    rows = (
        docs.select("text")
        .mapInArrow(count_blocks, "shingle long, n long")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "shingle")
        .limit(MAX_FREQUENT)
        .toArrow()
    )
    shingle = rows.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(shingle)
    return shingle[order], rows.column("n").to_numpy()[order]


def _features(docs: DataFrame, k: int, percent: int) -> DataFrame:
    """One row per document: set size, digests of set and prefix, bitmap."""
    frequent, counts = _frequent_shingles(docs, k)

    def prefix_of(own: np.ndarray) -> np.ndarray:
        n = len(own)
        keep = n - (percent * n + 99) // 100 + 1
        if not len(frequent):
            return own[:keep]
        at = np.minimum(np.searchsorted(frequent, own), len(frequent) - 1)
        common = frequent[at] == own
        rare = own[~common][:keep]
        if len(rare) == keep:
            return rare
        rest = np.flatnonzero(common)
        rest = rest[np.lexsort((own[rest], counts[at[rest]]))]
        return np.concatenate([rare, own[rest[: keep - len(rare)]]])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(part.column("text").to_pylist(), k)
                prefixes = [prefix_of(own) if len(own) else own for own in sets]
                bits = np.zeros((len(sets), 1024), np.uint8)
                for row, own in zip(bits, sets):
                    row[:] = np.bincount((own >> np.uint64(54)).astype(np.int64), minlength=1024) & 1
                wide = [_parity(own) if len(own) > 1024 else None for own in sets]
                ends = np.cumsum([0, *map(len, prefixes)])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([len(own) for own in sets], pa.int64()),
                        pa.array([_digest(own.tobytes()) if len(own) else None for own in sets], pa.binary()),
                        pa.array(
                            [_digest(len(s).to_bytes(8, "little"), p.tobytes()) for s, p in zip(sets, prefixes)],
                            pa.binary(),
                        ),
                        pa.array([b.tobytes() for b in np.packbits(bits, axis=1)], pa.binary()),
                        pa.array(wide, pa.binary()),
                        pa.ListArray.from_arrays(
                            pa.array(ends, pa.int32()), pa.array(np.concatenate([*prefixes, sets[0][:0]]).view(np.int64))
                        ),
                    ],
                    names=["doc_id", "n", "node", "grp", "parity", "wide", "prefix"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(
        describe, f"doc_id {kind}, n long, node binary, grp binary, parity binary, wide binary, prefix array<long>"
    )


def _units(nodes: DataFrame) -> DataFrame:
    """Nodes of one group and component as one unit around its smallest node.

    ``radius`` is the largest number of bits in which a member's bitmap
    differs from the leader's.
    """
    lead = nodes.groupBy("grp", "component").agg(
        F.min(F.struct("node", "parity")).alias("lead"), F.first("n").alias("n"), F.count("*").alias("members")
    )
    wide = (
        nodes.join(lead.where("members > 1").select("grp", "component", "lead"), ["grp", "component"])
        .groupBy("grp", "component")
        .agg(F.max(_differing_bits("parity", "lead.parity")).alias("radius"))
    )
    return lead.join(wide, ["grp", "component"], "left").select(
        "grp", "component", F.col("lead.node").alias("node"), F.col("lead.parity").alias("parity"), "n",
        F.coalesce("radius", F.lit(0)).alias("radius"),
    )


def _differing_bits(a: str, b: str):
    """Differing bits of two 128-byte bitmaps, eight bytes at a time."""
    word = "cast(conv(hex(substring({}, 8 * i + 1, 8)), 16, -10) as bigint)"
    return F.expr(
        f"aggregate(sequence(0, 15), 0L, (s, i) -> s + bit_count({word.format(a)} ^ {word.format(b)}))"
    )


def _meet(postings: DataFrame, units: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs of units that share a prefix shingle and pass the filters.

    With ``nearest`` each unit is only paired with the most similar of those
    before it, which links groups of near copies by a chain. Otherwise all
    pairs of different components are returned. Very frequent shingles are
    spread over cells, each holding two parts of their units.
    """
    rows = postings.join(units, "grp").withColumn("parts", F.ceil(F.col("many") / CELL).cast("long"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    if nearest:
        rows = rows.withColumn("cell", F.col("part"))
    else:
        rows = rows.withColumn(
            "cell",
            F.explode(F.expr("transform(sequence(0L, parts - 1), q -> least(part, q) * parts + greatest(part, q))")),
        )

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in sorted_groups(batches, ["shingle", "cell"]):
            node = table.column("node").to_pylist()
            own = {c: table.column(c).to_numpy() for c in ("n", "radius")}
            component = np.unique(np.array(table.column("component").to_pylist(), object), return_inverse=True)[1]
            bits = np.frombuffer(b"".join(table.column("parity").to_pylist()), np.uint64).reshape(-1, 16)
            left, right = [], []
            for lo, hi in zip(bounds, [*bounds[1:], table.num_rows]):
                for i in range(lo + 1, hi):
                    n, radius = own["n"][lo:i], own["radius"][lo:i]
                    apart = np.bitwise_count(bits[lo:i] ^ bits[i]).sum(axis=1, dtype=np.int64) - radius - own["radius"][i]
                    both = n + own["n"][i]
                    good = (100 * np.minimum(n, own["n"][i]) >= percent * np.maximum(n, own["n"][i])) & (
                        (100 + percent) * apart <= (100 - percent) * both
                    )
                    good &= component[lo:i] != component[i]
                    found = np.flatnonzero(good)
                    if nearest and len(found):
                        found = found[[np.argmin(apart[found])]]
                    left.extend(lo + found)
                    right.extend([i] * len(found))
            seen = {(min(node[i], node[j]), max(node[i], node[j])) for i, j in zip(left, right)}
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[k] for p in seen], pa.binary()) for k in (0, 1)], names=["a", "b"]
            )

    return (
        rows.select("shingle", "cell", "node", "component", "n", "radius", "parity")
        .repartition("shingle", "cell")
        .sortWithinPartitions("shingle", "cell")
        .mapInArrow(pairs, "a binary, b binary")
        .distinct()
    )


def _likely(pairs: DataFrame, nodes: DataFrame, percent: int, path: str) -> DataFrame:
    """Pairs that bitmaps as long as the sets don't rule out.

    The short bitmap that travels with every shingle says little about sets of
    thousands of shingles, whose texts take longest to compare.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(*(batch.column(c).to_pylist() for c in ("n_a", "n_b", "bits_a", "bits_b")))
            good = [(100 + percent) * _bits_apart(a, b) <= (100 - percent) * (x + y) for x, y, a, b in both]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    for side in ("a", "b"):
        bits = F.coalesce("wide", "parity").alias(f"bits_{side}")
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), bits), side)
    return settle(pairs.sparkSession, pairs.mapInArrow(check, "a binary, b binary"), path)


def _texts_of(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, k: int, folder: str) -> DataFrame:
    """The compressed text of one document of each node that a pair names."""

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text").to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([_digest(s.tobytes()) for s in shingle_sets(texts, k)], pa.binary()),
                        pa.array([len(t) for t in texts], pa.int64()),
                        pa.array([codec.compress(t, asbytes=True) for t in texts], pa.binary()),
                    ],
                    names=["node", "size", "text"],
                )

    named = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    # Once written, Spark knows how few documents these are and need not shuffle the others' texts.
    wanted = materialize(docs.sparkSession, nodes.join(named, "node").select("doc_id").distinct(), f"{folder}-wanted")
    texts = docs.join(wanted, "doc_id").select("text").mapInArrow(shrink, "node binary, size long, text binary")
    return settle(docs.sparkSession, texts, f"{folder}-texts")


def _verified(pairs: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """The pairs of nodes whose full shingle sets reach the threshold."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")

        def shingles(size: pa.Scalar, text: pa.Scalar) -> np.ndarray:
            return shingle_sets([codec.decompress(text.as_py(), size.as_py(), asbytes=True)], k)[0]

        last, y = None, None
        for batch in batches:
            good = []
            for b, *row in zip(*(batch.column(c) for c in ("b", "size_a", "text_a", "size_b", "text_b"))):
                x = shingles(*row[:2])
                if b != last:  # pairs of one text mostly follow each other
                    last, y = b, shingles(*row[2:])
                same = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * same >= percent * (len(x) + len(y) - same))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    # An identifier that comes with several texts may bring a pair twice, which
    # does no harm to links.
    sides = {c: texts.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}"), F.col("size").alias(f"size_{c}")) for c in ("a", "b")}
    return pairs.join(sides["a"], "a").join(sides["b"], "b").mapInArrow(compare, "a binary, b binary")


def near_duplicate_classes(
    docs: DataFrame, *, k: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Class of near duplicates of every document.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set
    of ``k``-word shingles) and ``component_id``, the smallest ``doc_id`` that
    it reaches over links of ``percent`` per cent Jaccard similarity or more.
    A document without words, or with a NULL text, links with nothing and is
    its own class. A row with a NULL ``doc_id`` takes no part: its class is
    NULL. Rows that repeat a ``doc_id`` are compared by their own texts. Other
    columns are ignored. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")
    docs = texts_as_bytes(docs, id_col, text_col)
    known = docs.where("doc_id is not null")
    features = settle(spark, _features(docs, k, percent), f"{folder}/features")
    nodes = (
        features.where("doc_id is not null and node is not null")
        .groupBy("node", "grp", "n")
        .agg(F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("parity", "wide", "prefix")])
    )
    nodes = settle(spark, nodes, f"{folder}/nodes")

    groups = nodes.groupBy("grp").agg(F.first("prefix").alias("prefix"), F.count("*").alias("members"))
    tokens = groups.select("grp", "members", F.explode("prefix").alias("shingle"))
    shared = tokens.groupBy("shingle").agg(F.sum("members").alias("many")).where("many > 1")
    postings = settle(spark, tokens.join(shared, "shingle").drop("members"), f"{folder}/postings")

    # First round: leaders along chains of nearest groups, members to leaders.
    alone = nodes.withColumn("component", F.lit(b""))
    units = materialize(spark, _units(alone), f"{folder}/units-1")
    chains = _meet(postings, units.withColumn("component", F.col("node")), percent, nearest=True)
    inner = nodes.join(units.select("grp", F.col("node").alias("b")), "grp").where("node != b").select(F.col("node").alias("a"), "b")
    first = settle(spark, chains.union(inner), f"{folder}/pairs-1")
    likely = _likely(first, nodes, percent, f"{folder}/likely-1")
    texts = _texts_of(likely, nodes, known, k, f"{folder}/round-1")
    links = settle(spark, _verified(likely, texts, k, percent), f"{folder}/links-1")
    found = connected_components(links, f"{folder}/components-1")

    # Second round: whatever the first left in different components.
    nodes = nodes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    nodes = settle(spark, nodes.drop("prefix"), f"{folder}/nodes-2")
    units = materialize(spark, _units(nodes), f"{folder}/units-2")
    met = _meet(postings, units, percent, nearest=False)
    unit_of = nodes.join(units.select("grp", "component", F.col("node").alias("unit")), ["grp", "component"]).select("unit", "node")
    second = (
        met.join(unit_of.select(F.col("unit").alias("a"), F.col("node").alias("x")), "a")
        .join(unit_of.select(F.col("unit").alias("b"), F.col("node").alias("y")), "b")
        .select(F.col("x").alias("a"), F.col("y").alias("b"))
        .join(first, ["a", "b"], "left_anti")
    )
    second = settle(spark, second, f"{folder}/pairs-2")
    likely = _likely(second, nodes, percent, f"{folder}/likely-2")
    texts = _texts_of(likely, nodes, known, k, f"{folder}/round-2")
    links = links.union(_verified(likely, texts, k, percent))
    found = connected_components(links, f"{folder}/components-2")

    classes = nodes.select("node", "doc_id").join(found, "node", "left")
    smallest = classes.groupBy("component").agg(F.min("doc_id").alias("smallest")).where("component is not null")
    classes = classes.join(smallest, "component", "left").select(
        "node", F.coalesce("smallest", "doc_id").alias("component_id")
    )
    return features.join(classes, "node", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )
