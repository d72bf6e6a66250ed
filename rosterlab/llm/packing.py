"""Packing token sequences of documents into training sequences of one length.

Every document is tokenized and cut into pieces. Whole lengths become training
sequences of their own; the rest of each document is packed with others by
first-fit decreasing: longest piece first, each into the first sequence with
room. A tournament tree over the room left finds that sequence in logarithmic
time. Pieces are dealt to random groups of bounded size, and each group is
packed by itself.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlab.llm.batches import slices, texts_as_bytes
from rosterlab.llm.token_alignment import byte_letters
from rosterlab.plans.workspace import materialize, run_folder

#: Pieces that are packed together. Larger groups pad less, smaller ones need
#: less memory; the gain is small beyond a few thousand.
GROUP_PIECES = 20_000
#: Words, and parts of words, whose tokens a task remembers before it starts afresh.
MAX_WORDS = 300_000
#: Where the tokens of a word never join: between a Latin letter or a digit and a
#: symbol after it. An apostrophe may belong to both sides, and a dotted capital I
#: becomes two characters in lower case, the second no letter.
_CUT = re.compile(r"(?<=[0-9A-Za-zÀ-ÖØ-öø-įı-ɏ])(?=[!-&(-/:-@\[-`{-~])")
#: Start of the special tokens, which are not to be cut or changed.
_SPECIAL = "<|"
#: A character that is one token when it stands alone, and that no other word
#: without it can give.
_BETWEEN = "~"


#: How a tokenizer of this kind splits a lower-case ASCII text before merging.
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")
#: Closes a piece, and separates words; neither is printable.
_PIECE_END, _WORD_END = "\n", "\x01"


def _plain_encoding(definition: str):
    """Encoder of pieces that each end in ``_PIECE_END``, or None.

    It merges bytes by the numbers of the tokens that they make, several times
    faster than the full tokenizer, and needs a vocabulary numbered in the order
    of its merges, with tokens that end a word marked as such.
    """
    import tiktoken

    model = json.loads(definition)["model"]
    end, vocab = model.get("end_of_word_suffix"), model["vocab"]
    merges = [vocab.get("".join(m) if isinstance(m, list) else m.replace(" ", "")) for m in model.get("merges", [])]
    if not end or merges != list(range(len(vocab) - len(merges), len(vocab))):
        return None
    byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
    ranks = {}
    for token, number in vocab.items():
        core = bytes(byte_of[c] for c in token.removesuffix(end))
        ranks[core + _PIECE_END.encode() if token.endswith(end) else core] = number
    pattern = f"[^{_PIECE_END}{_WORD_END}]*{_PIECE_END}|{_WORD_END}"
    return tiktoken.Encoding("pieces", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def _parts(word: str) -> list[str]:
    """Parts of ``word`` that give its tokens in order, shared by many words."""
    if _SPECIAL in word:
        return [word]
    parts = _CUT.split(word.lower() if word.isascii() else word)
    return [word] if parts == [word] else parts  # one text in memory, not two equal ones


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class WordTokenizer:
    """Tokenizes texts word by word, remembering the tokens of each word.

    Only for tokenizers that ignore the case of ASCII letters and never join
    characters across white space, or a letter and a symbol: the tokens of a
    text are then those of the parts of its words, in order.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        (self._between,) = self._encode(_BETWEEN)
        self._plain = _plain_encoding(definition)
        self._tokens: dict[str, bytes] = {}
        self._clear()

    def _clear(self) -> None:
        self._number = _Numbers()
        self._size = np.empty(0, np.int64)
        self._ids = np.empty(0, np.uint32)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _learn_parts(self, parts: list[str]) -> None:
        """Tokenize new parts, many in one text with a known token between."""
        if self._plain:
            ascii_parts = [p for p in parts if p.isascii() and p.isprintable() and _SPECIAL not in p]
            self._learn_ascii(ascii_parts)
            parts = [p for p in parts if p not in self._tokens]
        self._learn_others(parts)

    def _learn_ascii(self, parts: list[str]) -> None:
        (mark,) = self._plain.encode_ordinary(_WORD_END)
        for lo in range(0, len(parts), 10_000):
            some = parts[lo : lo + 10_000]
            pieces = ["".join([piece + _PIECE_END for piece in _PIECES.findall(p.lower())]) for p in some]
            found = self._plain.encode_to_numpy(_WORD_END.join([*pieces, ""]), disallowed_special=())
            ends = np.flatnonzero(found == mark).tolist()
            data = found.astype(np.uint32).tobytes()
            for part, start, end in zip(some, [-1, *ends], ends):
                self._tokens[part] = data[4 * start + 4 : 4 * end]

    def _learn_others(self, parts: list[str]) -> None:
        """Tokenize parts with the full tokenizer, many in one text.

        That is faster than one text for each. A part that holds the character
        of that token is tokenized alone.
        """
        plain = [p for p in parts if _BETWEEN not in p]
        for lo in range(0, len(plain), 300):
            some = plain[lo : lo + 300]
            found = self._encode(f" {_BETWEEN} ".join([*some, ""]))
            ends = np.flatnonzero(found == self._between).tolist()
            data = found.tobytes()
            for part, start, end in zip(some, [-1, *ends], ends):
                self._tokens[part] = data[4 * start + 4 : 4 * end]
        for part in parts:
            if _BETWEEN in part:
                self._tokens[part] = self._encode(part).tobytes()

    def _learn(self, words: list[str]) -> None:
        """Keep the tokens of new words, in the order of their numbers."""
        if len(self._tokens) > MAX_WORDS:
            self._tokens.clear()
        parts = [_parts(word) for word in words]
        self._learn_parts(list({p for own in parts for p in own if p not in self._tokens}))
        found = [b"".join([self._tokens[p] for p in own]) for own in parts]
        self._size = np.concatenate([self._size, np.array([len(f) // 4 for f in found], np.int64)])
        self._ids = np.concatenate([self._ids, np.frombuffer(b"".join(found), np.uint32)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self._number) > MAX_WORDS:
            self._clear()
        known = len(self._number)
        number = self._number.__getitem__
        words = []
        for text in texts:
            own = text.replace("\n", " ").replace("\t", " ").split(" ")
            words.append(np.fromiter(map(number, own), np.int64, len(own)))
        if len(self._number) > known:
            self._learn(list(islice(self._number, known, None)))
        ends = np.cumsum(self._size)
        out = []
        for at in words:
            size = self._size[at]
            shift = ends[at] - np.cumsum(size)
            out.append(self._ids[np.repeat(shift, size) + np.arange(size.sum())])
        return out


@lru_cache(maxsize=1)
def _tokenizer_of(definition: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python process, with what it learned."""
    return WordTokenizer(definition)


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item; ``sizes`` are at most ``capacity``.

    ``room[1]`` is the root of a tournament tree: each inner node holds the
    largest room of the bins below it, so the way down always keeps to the
    left if there is room, and ends at the first bin that fits.
    """
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)
    which, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        which[item], offset[item] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return which, offset


def token_pieces(docs: DataFrame, definition: str, length: int, end_id: int) -> DataFrame:
    """Every document's tokens and end token, cut into pieces of ``length``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = _tokenizer_of(definition)
        for batch in batches:
            for part in slices(batch, 1 << 21):
                rows, start, size, crc, total = [], [], [], [], []
                for row, ids in enumerate(tokenizer.encode([t.decode() for t in part.column("text").to_pylist()])):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for at in range(0, len(ids), length):
                        piece = ids[at : at + length]
                        rows.append(row)
                        start.append(at)
                        size.append(len(piece))
                        crc.append(zlib.crc32(piece.tobytes()))
                        total.append(len(ids))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows, pa.int64())), *(pa.array(x, pa.int64()) for x in (start, size, crc, total))],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def pack_documents(
    docs: DataFrame,
    *,
    tokenizer_file: str | None = None,
    length: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Where every piece of every document lies in sequences of ``length``.

    One row per piece: ``doc_id``, ``start`` (tokens of the document before
    it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.
    A NULL or empty text has the end token only. Repeated rows and NULL
    identifiers are packed like any other; other columns are ignored.
    ``tokenizer_file`` defaults to the lower-case word tokenizer in the folder
    that the environment names in ``TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    pieces = token_pieces(texts_as_bytes(docs, id_col, text_col), definition, length, end_id)
    pieces = pieces.withColumn("piece", F.monotonically_increasing_id())
    # Piece numbers depend on how rows meet tasks, so they are written once.
    pieces = materialize(spark, pieces, f"{run_folder(spark, 'packing')}/pieces")
    whole = F.col("length") == length
    groups = max(1, -(-pieces.where(~whole).count() // GROUP_PIECES))

    def pack(rows):
        which, rows["offset"] = first_fit_decreasing(rows["length"].to_numpy(), length)
        rows["sequence_id"] = (rows.pop("grp").to_numpy() << 33) | (which << 1)
        return rows

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    kind = pieces.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, " + ", ".join(f"{c} long" for c in columns[1:])
    packed = (
        pieces.where(~whole)
        .withColumn("grp", F.pmod(F.xxhash64("piece"), F.lit(groups)))
        .drop("piece")
        .groupBy("grp")
        .applyInPandas(lambda rows: pack(rows)[columns], schema)
    )
    alone = pieces.where(whole).withColumn("sequence_id", F.col("piece") * 2 + 1).withColumn("offset", F.lit(0).cast("long"))
    return alone.select(columns).union(packed)
