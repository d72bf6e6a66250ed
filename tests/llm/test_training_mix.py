"""Languages, mixing and packing, and every operator on an empty table."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rosterlab.llm import embedding_dedup, jaccard_join, language_id, license_scan, mixing, packing, pii, quality, secrets, substring_dedup

SCHEMA = "doc_id long, text string, source string, lang string, n_chars int, tokens string, topic string"


def test_first_fit_decreasing_equals_a_plain_search():
    draw = random.Random(7)
    for _ in range(50):
        sizes = np.array([draw.randint(1, 100) for _ in range(draw.randint(0, 60))], np.int64)
        which, offset = packing.first_fit_decreasing(sizes, 100)
        bins = []
        for item in np.argsort(-sizes, kind="stable"):
            at = next((i for i, used in enumerate(bins) if used + sizes[item] <= 100), len(bins))
            bins.extend([0] * (at == len(bins)))
            assert (which[item], offset[item]) == (at, bins[at])
            bins[at] += sizes[item]


def test_packed_pieces_hold_every_token_once(spark):
    draw = random.Random(8)
    bits = ["a", "'s", "don't", " ", "  ", "\n", "\x0b", "\x1c", "é", "é", "😀", "<|endoftext|>", "1", "!?", "ß", "~", "~~", "&", "_", "İ", "Σ", "ÉA", "\u0301", "<|ENDOFTEXT|>"]
    texts = ["".join(draw.choices(bits, k=draw.randint(0, 40))) for _ in range(300)] + [None, "", "word " * 5000]
    docs = spark.createDataFrame([(i, t, "s", "l", 1, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    pieces = packing.pack_documents(docs, length=256).toPandas().sort_values(["sequence_id", "offset"])
    assert (pieces.groupby("sequence_id").length.cumsum() - pieces.length == pieces.offset).all()
    assert pieces.groupby("sequence_id").length.sum().max() <= 256
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i, text in enumerate(texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = pieces[pieces.doc_id == i].sort_values("start")
        want = [(a, len(ids[a : a + 256]), zlib.crc32(ids[a : a + 256].tobytes()), len(ids)) for a in range(0, len(ids), 256)]
        assert list(zip(own.start, own.length, own.ids_crc32, own.doc_tokens)) == want


def test_raking_meets_all_targets(spark):
    cells = spark.createDataFrame(
        [("a", "en", "x", 80), ("a", "de", "y", 30), ("b", "en", "y", 40), ("b", "de", "x", 20), (None, "en", "x", 30)],
        "source string, lang string, topic string, tokens long",
    )
    targets = {"source": {"a": 0.5, "b": 0.5}, "lang": {"en": 0.6, "de": 0.4}}
    got = mixing.rake(cells, targets).toPandas()
    assert got.weight.sum() == pytest.approx(1)
    assert got.groupby("lang").weight.sum()["en"] == pytest.approx(0.6, abs=0.01)
    assert got.groupby("source").weight.sum()["a"] == pytest.approx(0.5, abs=0.01)
    assert got[got.source.isna()].weight.sum() == 0


def test_a_mix_keeps_about_the_asked_share(spark):
    draw = random.Random(9)
    rows = [(i, "w " * draw.randint(1, 50), draw.choice(["a", "a", "a", "b", None]), draw.choice(["en", "de"]), 1, "x", "y") for i in range(3000)]
    docs = spark.createDataFrame([*rows, (3000, None, "a", "en", 1, "x", "y")], SCHEMA)
    got = mixing.mix_documents(docs, keep=0.7).drop("row").toPandas()
    assert len(got) == 3001
    assert got[got.kept].tokens.sum() / got.tokens.sum() == pytest.approx(0.7, abs=0.06)


def test_a_mix_meets_its_targets_with_small_sources(spark):
    draw = random.Random(11)
    rows = [(i, "w " * draw.randint(1, 50), "b" if i % 10 == 0 else "a", "en" if i % 3 else "de", 1, "x", "y") for i in range(6000)]
    docs = spark.createDataFrame([*rows, (6000, None, "b", "en", 1, "x", "y")], SCHEMA)
    mixed = mixing.mix_documents(docs, targets={"source": {"a": 0.5, "b": 0.5}, "lang": {"en": 0.5, "de": 0.5}})
    got = mixing.repeat_rows(mixed).toPandas()
    assert got.columns.tolist() == docs.columns
    assert (got.doc_id == 6000).sum() == 1
    got["words"] = got.text.fillna("").str.split().str.len()
    assert got.words.sum() / sum(len(r[1].split()) for r in rows) == pytest.approx(mixing.KEEP, abs=0.03)
    for side in ("source", "lang"):
        assert (got.groupby(side).words.sum() / got.words.sum()).tolist() == pytest.approx([0.5, 0.5], abs=0.03)


def test_raking_equals_a_plain_fit(spark):
    draw = np.random.default_rng(5)
    tokens = draw.integers(0, 1000, (5, 3, 2)) * draw.integers(0, 2, (5, 3, 2))
    tokens[:, 0, 0] += 1
    tokens[0] += 1
    cells = [(f"s{i}", f"l{j}", f"t{k}", int(n)) for (i, j, k), n in np.ndenumerate(tokens) if n]
    got = mixing.rake(spark.createDataFrame(cells, "source string, lang string, topic string, tokens long")).collect()
    want = tokens.astype(float)
    shares = [tokens.sum(axis=tuple({0, 1, 2} - {side})) ** mixing.FLATTEN for side in range(3)]
    for _ in range(500):
        for side, share in enumerate(shares):
            others = tuple({0, 1, 2} - {side})
            want *= np.expand_dims(share / share.sum() / want.sum(axis=others), others)
    assert len(got) == len(cells)
    for r in got:
        assert r.weight == pytest.approx(want[int(r.source[1]), int(r.lang[1]), int(r.topic[1])], abs=1e-3)


def test_every_source_gets_its_tokens_and_no_document_too_many_copies(spark):
    draw = random.Random(12)
    rows = [(i, "w " * draw.choice([1, 5, 20, 400]), f"s{i % 20}", "en", 1, "x", "y") for i in range(4000)]
    rows += [(4000, "w " * 30, "rare", "en", 1, "x", "y"), (4001, "w " * 9000, None, "en", 1, "x", "y")]
    targets = {"source": {**{f"s{i}": 0.025 for i in range(20)}, "rare": 0.4, "absent": 0.1}}
    mixed = mixing.mix_documents(spark.createDataFrame(rows, SCHEMA), targets=targets, max_copies=7, topic=F.lit("t"))
    got = mixed.drop("row").toPandas()
    assert got[got.source == "rare"].copies.tolist() == [7] and got.copies.max() == 7
    assert got[got.source.isna()].copies.tolist() == [0]
    common = got[got.source.str.startswith("s", na=False)]
    sums = (common.tokens * common.copies).groupby(common.source).sum()
    # Each is at most about one long document off.
    assert sums.max() - sums.min() <= 2 * 400
    missed = {(r.side, r.value): (r.wanted, r.share) for r in mixing.missed_targets(mixed, targets).collect()}
    assert missed["source", "absent"] == pytest.approx((0.1, 0.0)) and missed["source", "rare"][1] < 0.01


def test_languages_of_held_out_texts(spark):
    words = {"en": "the and of ing tion was with", "de": "der und sch ein ung ich für", "fr": "le des eau que été est aux"}
    draw = random.Random(10)
    rows = [(i, " ".join(draw.choices(words[l].split(), k=40)), "s", l, 1, "x", "y") for i, l in enumerate(draw.choices(list(words), k=600))]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language_id.train_language_model(docs.where("doc_id < 400"), texts_per_language=60)
    odd = spark.createDataFrame([(900, None, *["x"] * 2, 1, "x", "y"), (901, "12 ?!", *["x"] * 2, 1, "x", "y")], SCHEMA)
    got = {r.doc_id: r for r in language_id.identify_languages(docs.union(odd), model).collect()}
    right = [got[i].lang_pred == row[3] for i, row in enumerate(rows) if i >= 400]
    assert sum(right) / len(right) > 0.95
    assert (got[900].lang_pred, got[901].lang_pred) == ("und", "und")
    assert all(0 <= r.score <= 1 for r in got.values())


def test_gradients_match_small_changes():
    random = np.random.default_rng(0)
    reader = language_id.Reader(random)
    reader.table, reader.state = reader.table.astype(float), reader.state.astype(float)
    data = random.integers(0, 5, (6, 3))
    pull = random.normal(size=(6, language_id.HIDDEN, 3))
    trace: list = []
    reader.read(data, trace)
    for weights, gradient in zip((reader.table, reader.state), reader.gradients(data, trace, pull)):
        for at in [(0, 1), (9, 2), (20, 3)]:
            loss = []
            for step in (0.03, -0.06):
                weights[at] += step
                loss.append(float((reader.read(data) * pull).sum()))
            weights[at] += 0.03
            assert (loss[0] - loss[1]) / 0.06 == pytest.approx(gradient[at], rel=0.05, abs=0.01)


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    results = [
        language_id.identify_languages(docs, language_id.train_language_model(docs)), license_scan.scan_licenses(docs),
        pii.span_report(pii.personal_data(docs)), secrets.secret_report(secrets.secret_spans(docs)),
        embedding_dedup.link_similar_vectors(vectors), substring_dedup.remove_repeated_passages(docs),
        packing.pack_documents(docs), jaccard_join.near_duplicate_classes(docs), mixing.mix_documents(docs),
        quality.quality_report(docs),
    ]
    assert [r.count() for r in results] == [0] * 10


def test_every_labelled_language_is_learned(spark):
    rows = [(i, f"words of language {i % 230}", "s", f"l{i % 230}", 1, "x", "y") for i in range(500)]
    rows += [(i, "words of a frequent language", "s", "often", 1, "x", "y") for i in range(500, 3000)]
    model = language_id.train_language_model(spark.createDataFrame(rows, SCHEMA), texts_per_language=2)
    assert model.languages == sorted({row[3] for row in rows}) and len(model.languages) == 231


def test_words_get_the_tokens_of_the_plain_tokenizer():
    with open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as file:
        definition = file.read()
    plain = Tokenizer.from_str(definition)
    draw = random.Random(6)
    endings = [t.removesuffix("</w>") for t in plain.get_vocab() if t.endswith("</w>") and t.isascii()]
    odd = ["don't", "~", "a~b", "<|endoftext|>", "x\x01y", "x\x0by", "", "Käse", "I'LL", "'s", "12th", "!!!?", "ÑRRUE.HLOA!!"]
    texts = [" ".join(["".join(draw.choices(endings, k=draw.randrange(1, 4))) for _ in range(200)] + odd) for _ in range(100)]
    found = packing.WordTokenizer(definition).encode(texts)
    assert packing._plain_encoding(definition)
    assert [f.tolist() for f in found] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_a_plain_word_is_remembered_as_one_text():
    word = "plain"
    assert packing._parts(word)[0] is word
