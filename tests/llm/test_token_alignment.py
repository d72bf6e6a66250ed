"""Token alignment against tokens laid side by side, one text at a time."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from rosterlab.llm import token_alignment as ta

FOLDER = os.environ["TOKENIZER_DIR"]
# Texts made up for the test; the last but one holds a character that the
# second tokenizer writes for a space, so its bytes can't be restored.
TEXTS = [
    "The cat sat on the mat.",
    "The cat sat on the mat.",
    "  Two  spaces,\n\nlines\tand a tab ",
    "Käse, naïve, 東京タワー \U0001f600\U0001f468‍\U0001f469",
    "<|endoftext|> and </s> are plain text",
    "x",
    "",
    None,
    "a▁b",
    "-" * 5000 + "supercalifragilistic" * 300,
]


def side_by_side(texts: list[str | None]) -> list[tuple]:
    """Counts and groups of each text, from the libraries' own tokens."""
    first = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    decode = {v: k for k, v in zip(_byte_values(), _byte_letters())}

    def spans(ids, bytes_of):
        out, at = [], 0
        for i in ids:
            out.append((i, at, at + len(bytes_of(i))))
            at = out[-1][2]
        return out, b"".join(map(bytes_of, ids))

    def second_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    found, links = [], []
    for text in texts:
        want = b" " + (text or "").encode()
        a, spelled_a = spans(
            first.encode(" " + (text or ""), add_special_tokens=False).ids,
            lambda i: bytes(decode[c] for c in first.id_to_token(i)),
        )
        b, spelled_b = spans(second.encode(text or ""), second_bytes)
        if not text or spelled_a != want or spelled_b != want:
            a, b = [], []
        links.append([(i, j) for i, lo, hi in a for j, start, end in b if lo < end and start < hi])
        ends = sorted({t[2] for t in a} & {t[2] for t in b})
        groups, lo = [], 0
        for hi in ends:
            groups.append("|".join(",".join(str(i) for i, s, e in side if lo <= s and e <= hi) for side in (a, b)))
            lo = hi
        found.append((len(a), len(b), len(ends), ";".join(groups)))
    total = Counter(pair for own in links for pair in own)
    highest = Counter()
    for (_, j), n in total.items():
        highest[j] = max(highest[j], n)
    return [
        (*row, len(own), sum(total[p] == highest[p[1]] for p in own), sum(total[p] for p in own))
        for row, own in zip(found, links)
    ]


def _byte_letters() -> list[str]:
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return [chr(b) for b in shown] + [chr(256 + i) for i in range(256 - len(shown))]


def _byte_values() -> list[int]:
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return shown + [b for b in range(256) if b not in shown]


@pytest.fixture(scope="module")
def sources():
    with open(f"{FOLDER}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{FOLDER}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def test_alignment_equals_tokens_laid_side_by_side(spark, sources):
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int, block int")
    rows = sorted(ta.count_links(ta.align_tokens(docs, *sources)).collect(), key=lambda r: r.doc_id)
    found = [(r.n_a, r.n_b, r.n_groups, r.groups, r.n_links, r.n_best, r.count_sum) for r in rows]
    assert found == side_by_side(TEXTS)
    groups = [[part.split("|") for part in r.groups.split(";")] if r.groups else [] for r in rows]
    shared = [sum((a.count(",") + 1) * (b.count(",") + 1) for a, b in own) for own in groups]
    assert [r.n_group_links for r in rows] == shared


def test_link_counts_and_an_empty_table(spark, sources):
    docs = spark.createDataFrame([(1, "a cat"), (1, "a cat")], "doc_id long, text string")
    aligned = ta.align_tokens(docs, *sources)
    assert {r.n for r in ta.link_counts(aligned).collect()} == {2}
    assert ta.count_links(aligned.limit(0)).count() == 0


def test_products_equal_those_of_full_matrices():
    rng = np.random.default_rng(5)
    left, right = rng.integers(0, 3, (7, 9)), rng.integers(0, 3, (9, 6))

    def rows(matrix):
        r, c = np.nonzero(matrix)
        return ta.Rows(np.searchsorted(r, np.arange(len(matrix) + 1)), c, matrix[r, c])

    row, column, value = ta.multiply(rows(left), rows(right))
    full = np.zeros((7, 6), int)
    full[row, column] = value
    assert (full == left @ right).all()


def test_a_tokenizer_of_another_kind_is_refused():
    with open(f"{FOLDER}/word_bpe_49k.json", encoding="utf-8") as file, pytest.raises(ValueError):
        ta.ByteTokenizer(file.read())
