"""Words of many texts as 64-bit numbers, computed for a whole batch at once.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return. Equal words get equal numbers in every task.
"""

from __future__ import annotations

import numpy as np

#: Texts are hashed together in pieces of about this many bytes, which bounds
#: the working memory of a task whatever the length of its batches.
CHUNK_BYTES = 1 << 18

_STEP = 0x9E3779B97F4A7C15  # odd, hence invertible modulo 2**64
_BACK = pow(_STEP, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits, one to one."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_STEP, CHUNK_BYTES + 1), _powers(_BACK, CHUNK_BYTES + 1)


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) byte of every word of ``data``."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACE[data]
    edge = np.diff(inside)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of ``texts`` in order, and each text's first word.

    The second array has one more entry than there are texts: the words of
    text ``i`` are ``hashes[first[i]:first[i + 1]]``.
    """
    parts, counts, lo = [np.empty(0, np.uint64)], [0], 0
    while lo < len(texts):
        hi, size = lo, 0
        while hi < len(texts) and (hi == lo or size + len(texts[hi]) < CHUNK_BYTES):
            size += len(texts[hi]) + 1
            hi += 1
        data = np.frombuffer(b"\n".join(texts[lo:hi]) + b"\n", np.uint8)
        start, end = word_spans(data)
        fits = len(data) <= len(_UP)
        up = _UP[: len(data)] if fits else _powers(_STEP, len(data))
        down = _DOWN if fits else _powers(_BACK, len(data))
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * up, out=total[1:])
        parts.append(mix((total[end] - total[start]) * down[start]))
        ends = np.cumsum([len(t) + 1 for t in texts[lo:hi]])
        counts.extend(np.diff(np.searchsorted(start, ends), prepend=0))
        lo = hi
    return np.concatenate(parts), np.cumsum(counts)


def hash_runs(words: np.ndarray, k: int) -> np.ndarray:
    """One hash for each run of ``k`` consecutive words (none if fewer).

    Doubling: a run of ``2 n`` words is hashed from its two halves, so the
    cost grows with the logarithm of ``k``.
    """
    if len(words) < k:
        return np.empty(0, np.uint64)
    out, done, power, span = None, 0, words, 1
    while True:
        if k & span:
            piece = power[done : done + len(words) - k + 1]
            out = piece.copy() if out is None else mix(out * np.uint64(_STEP) + piece)
            done += span
        if done == k:
            return out
        power = mix(power[:-span] * np.uint64(_STEP) + power[span:])
        span *= 2


def hash_stretches(words: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One hash for each stretch ``words[start[i]:end[i]]``, of any length."""
    fits = len(words) <= len(_UP)
    up = _UP[: len(words)] if fits else _powers(_STEP, len(words))
    down = _DOWN if fits else _powers(_BACK, len(words) + 1)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up, out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))
