"""Language of texts, read byte by byte in both directions.

A small bidirectional network of gated recurrent units runs over the UTF-8
bytes of a text and gives every position a probability for each language. Their
mean over all positions is the text's. The network is trained in numpy, by
backpropagation through time, on short stretches of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlab.llm.batches import slices

#: Bytes that the network reads in a row. Texts are cut into such stretches, so
#: that many are read at once and a text may have any length.
STRETCH = 64
HIDDEN = 8
#: Training sees at most about this many texts of each language, and this many
#: stretches of each, from anywhere in the text.
TEXTS_PER_LANGUAGE = 300
STRETCHES_PER_TEXT = 8
#: Texts of all languages together: with very many languages, each gives fewer.
MAX_TEXTS = 60_000
_ROWS = 4096


def _cut(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of all texts, which positions count, and whose they are.

    The last stretch of a text ends where the text does; what it shares with
    the one before counts once. A shorter text is filled up with spaces.
    """
    size = np.array([len(t) for t in texts], np.int64)
    number = -(-size // STRETCH)
    owner = np.repeat(np.arange(len(texts)), number)
    at = (np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)) * STRETCH
    start = np.maximum(np.minimum(at, size[owner] - STRETCH), 0)
    place = start[:, None] + np.arange(STRETCH)
    counts = (place >= at[:, None]) & (place < size[owner][:, None])
    data = np.frombuffer(b"".join(texts) + b" ", np.uint8)
    place = np.where(place < size[owner][:, None], place + (np.cumsum(size) - size)[owner][:, None], len(data) - 1)
    return data[place], counts, owner


class Reader:
    """One direction of the network.

    ``table`` holds each byte's input to the update gate, the reset gate and
    the candidate state, ``state`` that of the state before.
    """

    def __init__(self, random: np.random.Generator):
        self.table = random.normal(0, 0.3, (3 * HIDDEN, 256)).astype(np.float32)
        self.state = random.normal(0, 0.3, (3 * HIDDEN, HIDDEN)).astype(np.float32)

    def read(self, data: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each byte; ``data`` and result have time first."""
        n, h = 2 * HIDDEN, np.zeros((HIDDEN, data.shape[1]), np.float32)
        out = np.empty((len(data), HIDDEN, data.shape[1]), np.float32)
        for t, now in enumerate(data.astype(np.intp)):
            # Bytes are always in range; "clip" only spares the check.
            given, kept = np.take(self.table, now, axis=1, mode="clip"), self.state @ h
            gate = np.tanh((given[:n] + kept[:n]) * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)
            update, reset = gate[:HIDDEN], gate[HIDDEN:]
            fresh = np.tanh(given[n:] + reset * kept[n:])
            if trace is not None:
                trace.append((h, update, reset, fresh, kept[n:]))
            h = fresh + update * (h - fresh)
            out[t] = h
        return out

    def gradients(self, data: np.ndarray, trace: list, back: np.ndarray) -> list[np.ndarray]:
        """Gradients of ``table`` and ``state`` from those of the states."""
        table, state = np.zeros_like(self.table), np.zeros_like(self.state)
        after = np.zeros_like(back[0])
        for t in range(len(data) - 1, -1, -1):
            h, update, reset, fresh, kept = trace[t]
            after = after + back[t]
            to_fresh = after * (1 - update) * (1 - fresh**2)
            to_update = after * (h - fresh) * update * (1 - update)
            to_reset = to_fresh * kept * reset * (1 - reset)
            given = np.concatenate([to_update, to_reset, to_fresh])
            before = np.concatenate([to_update, to_reset, to_fresh * reset])
            np.add.at(table.T, data[t], given.T)
            state += before @ h.T
            after = after * update + self.state.T @ before
        return [table, state]


class LanguageModel:
    """Both directions, and the layer that turns their states into languages."""

    def __init__(self, languages: list[str], seed: int = 0):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.ahead, self.behind = Reader(random), Reader(random)
        self.out = random.normal(0, 0.3, (len(languages), 2 * HIDDEN + 1)).astype(np.float32)

    def _probabilities(self, states: np.ndarray) -> np.ndarray:
        score = self.out[:, :-1] @ states + self.out[:, -1:]
        np.exp(np.minimum(score, 60, out=score), out=score)
        score /= score.sum(axis=-2, keepdims=True)
        return score

    def label(self, data: np.ndarray) -> np.ndarray:
        """Probabilities (time, language, stretch) of each position."""
        data = np.ascontiguousarray(data.T)
        return self._probabilities(np.concatenate([self.ahead.read(data), self.behind.read(data[::-1])[::-1]], axis=1))

    def train(self, data: np.ndarray, counts: np.ndarray, truth: np.ndarray, steps: int = 300, batch: int = 256) -> None:
        """Minimise the cross entropy of all positions that count, by Adam."""
        random = np.random.default_rng(1)
        weights = [self.ahead.table, self.ahead.state, self.behind.table, self.behind.state, self.out]
        mean, square = ([np.zeros_like(w) for w in weights] for _ in range(2))
        for step in range(1, steps + 1):
            pick = random.integers(0, len(data), batch)
            now, use = np.ascontiguousarray(data[pick].T), counts[pick].T[:, None, :]
            traces: tuple[list, list] = ([], [])
            states = np.concatenate([self.ahead.read(now, traces[0]), self.behind.read(now[::-1], traces[1])[::-1]], axis=1)
            error = self._probabilities(states)
            error[:, truth[pick], np.arange(batch)] -= 1
            error *= use / max(use.sum(), 1)
            back = self.out[:, :-1].T @ error
            out = np.concatenate([np.einsum("tln,thn->lh", error, states), error.sum(axis=(0, 2))[:, None]], axis=1)
            found = [
                *self.ahead.gradients(now, traces[0], back[:, :HIDDEN]),
                *self.behind.gradients(now[::-1], traces[1], back[::-1, HIDDEN:]),
                out,
            ]
            rate = 0.03 * (1 - step / (steps + 1))
            for w, g, m, s in zip(weights, found, mean, square):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Mean probability of each language over all bytes of each text."""
        total = np.zeros((len(texts), len(self.languages)))
        data, counts, owner = _cut(texts)
        for lo in range(0, len(data), _ROWS):
            hi = lo + _ROWS
            chance = self.label(data[lo:hi])
            pooled = np.einsum("tln,tn->nl", chance, counts[lo:hi].T.astype(np.float32))
            np.add.at(total, owner[lo:hi], pooled)
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def _draw() -> Column:
    """A number from 0 to 1 for each ``doc_id``, the same in every run."""
    return F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 30)) / (1 << 30)


def train_language_model(
    labelled: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    texts_per_language: int = TEXTS_PER_LANGUAGE,
) -> LanguageModel:
    """A model of the languages of ``labelled``, from a bounded sample of it.

    Every language that labels a text is learned. About ``texts_per_language``
    texts of each, and ``MAX_TEXTS`` in all, are drawn by a hash of their
    identifiers, so a rerun gives the same model. Rows without a language
    or a text are left out.
    """
    rows = labelled.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"), F.col(lang_col).alias("lang")
    ).where("lang is not null and length(text) > 0")
    counts = rows.groupBy("lang").agg(F.count("*").alias("n"), F.min(_draw()).alias("first"))
    n_languages = counts.count()
    if not n_languages:
        return LanguageModel([])
    texts_per_language = max(1, min(texts_per_language, MAX_TEXTS // n_languages))
    spot = f"pmod(xxhash64(doc_id, i), greatest(length(text) - {STRETCH}, 0) + 1)"
    cuts = f"transform(sequence(1, {STRETCHES_PER_TEXT}), i -> substring(text, cast({spot} as int) + 1, {STRETCH}))"
    sample = (
        rows.withColumn("draw", _draw())
        .join(counts, "lang")
        # The first text drawn of a language is always in, so that none is left out.
        .where((F.col("draw") * F.col("n") < texts_per_language) | (F.col("draw") == F.col("first")))
        .select("lang", "draw", (F.col("draw") > F.col("first")).alias("more"), F.expr(cuts).alias("cuts"))
        .orderBy("more", "draw", "cuts")
        .limit(2 * texts_per_language * n_languages)
        .collect()
    )
    model = LanguageModel(sorted({r["lang"] for r in sample}))
    # Stretches of languages with few texts are repeated, so that all weigh alike.
    by = {name: [bytes(c) for r in sample if r["lang"] == name for c in r["cuts"]] for name in model.languages}
    most = max(map(len, by.values()), default=0)
    texts = [own[i % len(own)] for own in by.values() for i in range(most)]
    if texts:
        data, counts, owner = _cut(texts)
        model.train(data, counts, np.repeat(np.arange(len(by)), most)[owner])
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every document.

    One row per input row: ``doc_id``, ``lang_pred`` and ``score``, the mean
    probability of that language. A text that is NULL or has no letter, and any
    text if the model has learned no language, gets ``und`` with score 0. Ties
    go to the first language by name. Repeated rows and NULL identifiers are
    kept; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.when(text.rlike(r"\p{L}"), text.cast("binary")).otherwise(F.lit(b"")).alias("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text").to_pylist()
                best, score = np.zeros(len(texts), int), np.zeros(len(texts))
                if model.languages:
                    chance = model.predict(texts)
                    best, score = chance.argmax(axis=1), chance.max(axis=1)
                names = [model.languages[b] if t and model.languages else "und" for b, t in zip(best, texts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names, pa.string()), pa.array(np.minimum(score, 1.0))],
                    names=["doc_id", "lang_pred", "score"],
                )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
