"""Licences and licence notices in texts, found by patience alignment.

A notice is rarely quoted word by word: lines are wrapped, names filled in,
words changed. So each template is aligned with the text around its words:
words that occur once in both are anchors, the longest increasing run of them
is kept, and the gaps between are aligned the same way. The share of the
template's words that found a partner is its coverage.

Neighbouring licences differ in a word or two. So templates mark the words that
tell them apart, and these must be in the text as they stand.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rosterlab.llm.batches import slices, texts_as_bytes
from rosterlab.llm.license_notices import TEMPLATES
from rosterlab.llm.shingles import hash_words

MIN_COVERAGE = 0.8

_LETTERS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in bytes(range(256)).lower())


def align(text: list[int], template: list[int]) -> list[tuple[int, int]]:
    """Pairs of places in ``text`` and ``template`` that belong together."""
    pairs, todo = [], [(0, len(text), 0, len(template))]
    while todo:
        a, b, c, d = todo.pop()
        # Equal ends need no anchor.
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        here, there = Counter(text[a:b]), Counter(template[c:d])
        where = {w: i for i, w in enumerate(text[a:b], a) if here[w] == 1}
        anchors = [(where[w], j) for j, w in enumerate(template[c:d], c) if there[w] == 1 and w in where]
        # Longest increasing run by patience: each pile remembers its top card,
        # each card the top of the pile to its left.
        tops: list[int] = []
        cards: list[int] = []
        left: list[int] = []
        for n, (i, _) in enumerate(anchors):
            pile = bisect_left(tops, i)
            left.append(cards[pile - 1] if pile else -1)
            tops[pile:pile + 1], cards[pile:pile + 1] = [i], [n]
        run, n = [], cards[-1] if cards else -1
        while n >= 0:
            run.append(anchors[n])
            n = left[n]
        if run:
            run.reverse()
            pairs.extend(run)
            ends = [(a - 1, c - 1), *run, (b, d)]
            todo.extend((i + 1, k, j + 1, m) for (i, j), (k, m) in zip(ends, ends[1:]))
    return sorted(pairs)


def find_template(words: np.ndarray, template: list[int], coverage: float) -> list[tuple[int, int, float]]:
    """Places where ``template`` is covered: first word, end, coverage.

    Only stretches that hold enough of its words are aligned, each up to twice
    the template's length.
    """
    size, known = len(template), set(template)
    least = coverage * size
    at = np.flatnonzero(np.isin(words, np.array(template, np.uint64)))
    enough = np.searchsorted(at, at + 2 * size) - np.arange(len(at)) >= least
    found, done = [], 0
    for start in at[enough].tolist():
        if start < done:
            continue
        text = words[start : start + 2 * size].tolist()
        if len(known.intersection(text)) < coverage * len(known):
            continue
        pairs = align(text, template)
        if len(pairs) >= least and pairs[0][0] == 0:
            done = start + pairs[-1][0] + 1
            found.append((start, done, len(pairs) / size))
    return found


def marked_words(template: str) -> list[tuple[int, int]]:
    """First and end word of every stretch that stands between stars."""
    marks, at = [], 0
    for n, part in enumerate(template.split("*")):
        size = len(part.encode().translate(_LETTERS).split())
        if n % 2:
            marks.append((at, at + size))
        at += size
    return marks


def find_marked(
    words: np.ndarray, template: list[int], marks: list[tuple[int, int]], coverage: float
) -> list[tuple[int, int, float, frozenset[int]]]:
    """Places where ``template`` is covered and has all its marked words.

    Each is first word, end, coverage and the places of the marked words. The
    first marked stretch is looked up, and the words on both sides are aligned.
    """
    lo, hi = marks[0]
    same = np.ones(max(len(words) - (hi - lo) + 1, 0), bool)
    for k, word in enumerate(template[lo:hi]):
        same &= words[k : k + len(same)] == word
    found = []
    for at in np.flatnonzero(same).tolist():
        start, end = max(at - 2 * lo, 0), at + hi - lo
        place = {j: i + start for i, j in align(words[start:at].tolist(), template[:lo])}
        place |= {j: at + j - lo for j in range(lo, hi)}
        place |= {j + hi: i + end for i, j in align(words[end : end + 2 * (len(template) - hi)].tolist(), template[hi:])}
        whole = all(place.get(j) == place.get(a, -1) + j - a for a, b in marks for j in range(a, b))
        if whole and len(place) >= coverage * len(template):
            marked = frozenset(place[j] for a, b in marks for j in range(a, b))
            found.append((min(place.values()), max(place.values()) + 1, len(place) / len(template), marked))
    return found


def _without_weaker(found: list[dict]) -> list[dict]:
    """``found`` without what a closer template explains.

    A find goes if another has all its marked words and more, or is of the same
    licence and shares some of them. Those without marked words stay.
    """
    kept, taken, owners = [], set(), {}
    for x in sorted(found, key=lambda x: (-len(x["marked"]), -x["coverage"], -x["size"], x["first_word"])):
        marked = x["marked"]
        if marked and (
            any((x["license"], i) in taken for i in marked) or any(marked < other for other in owners.get(min(marked), []))
        ):
            continue
        kept.append(x)
        for i in marked:
            taken.add((x["license"], i))
            owners.setdefault(i, []).append(marked)
    return kept


def scan_licenses(
    docs: DataFrame,
    *,
    templates: list[tuple[str, str]] | None = None,
    coverage: float = MIN_COVERAGE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Licences that every document carries.

    One row per input row: ``doc_id``, ``n_licenses``, ``license`` (that of the
    largest coverage, then of the longest template, then the first in the
    text; NULL if none) and ``found``, an array of (``license``, ``coverage``,
    ``first_word``, ``end_word``) by place, where words are runs of letters and
    digits. Stars in ``templates`` enclose words that a text must have. A NULL
    or empty text has none. Repeated rows and NULL identifiers
    are kept; other columns are ignored.
    """
    templates = TEMPLATES if templates is None else templates
    docs = texts_as_bytes(docs, id_col, text_col)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = [hash_words([text.encode().translate(_LETTERS)])[0] for _, text in templates]
        marks = [marked_words(text) for _, text in templates]
        every = np.unique(np.concatenate([np.empty(0, np.uint64), *hashed]))
        maybe = np.zeros(1 << 16, bool)
        maybe[every >> np.uint64(48)] = True
        member = np.array([np.isin(every, h) for h in hashed]).reshape(len(hashed), len(every)).astype(np.float32)
        least = coverage * member.sum(axis=1)
        needed = [[w for a, b in own for w in h[a:b]] for own, h in zip(marks, hashed)]
        must = np.array([np.isin(every, np.array(n, np.uint64)) for n in needed]).reshape(member.shape).astype(np.float32)
        for batch in batches:
            for part in slices(batch):
                words, first = hash_words([t.translate(_LETTERS) for t in part.column("text").to_pylist()])
                # Which template words does each text have at all?
                at = np.flatnonzero(maybe[words >> np.uint64(48)])
                at = at[np.isin(words[at], every)]
                has = np.zeros((part.num_rows, len(every)), np.float32)
                has[np.searchsorted(first, at, side="right") - 1, np.searchsorted(every, words[at])] = 1
                found: list[list[dict]] = [[] for _ in range(part.num_rows)]
                likely = (has @ member.T >= least) & (least > 0) & (has @ must.T >= must.sum(axis=1))
                for row, t in zip(*np.nonzero(likely)):
                    text, template = words[first[row] : first[row + 1]], hashed[t].tolist()
                    if marks[t]:
                        places = find_marked(text, template, marks[t], coverage)
                    else:
                        places = [(*x, frozenset()) for x in find_template(text, template, coverage)]
                    for lo, hi, share, marked in places:
                        found[row].append(
                            {"license": templates[t][0], "coverage": share, "first_word": lo, "end_word": hi, "size": len(template), "marked": marked}
                        )
                found = [_without_weaker(f) for f in found]
                best = [max(f, key=lambda x: (x["coverage"], x["size"], -x["first_word"]))["license"] if f else None for f in found]
                kinds = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int64()), ("end_word", pa.int64())]))
                rows = [[{k: v for k, v in x.items() if k not in ("size", "marked")} for x in sorted(f, key=lambda x: x["first_word"])] for f in found]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(f) for f in found], pa.int64()), pa.array(best, pa.string()), pa.array(rows, kinds)],
                    names=["doc_id", "n_licenses", "license", "found"],
                )

    return docs.mapInArrow(
        scan,
        f"doc_id {kind}, n_licenses long, license string, "
        "found array<struct<license:string,coverage:double,first_word:long,end_word:long>>",
    )
