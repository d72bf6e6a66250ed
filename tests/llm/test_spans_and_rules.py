"""Personal data, secrets, licences and quality rules against plain versions.

All texts, names, numbers and credentials are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from rosterlab.llm import license_scan, pii, quality, secrets

SCHEMA = "doc_id long, text string, source string, kept string, spans string, row int, n long"
PIECES = [
    "a@b.c", "_d@e.f", "1.2.3.4", ".5.6.7.8", "999.1", "1", "4111 1111 1111 1111", " ", "  ", "-", "+49 (30) 1234567",
    "é", "😀", "\n", "@", ".", "+", "0", "16-123", "call John Smith at (212) 555-1234 now", "password", "Secret",
    "api_key", "=", ":", '"', "'", "deadbeef0123456789", "AKIAABCDEFGH", "1234567890123456", "xYz9+/kQ8wLm2Pq7Rt5Vb3",
]


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(1)
    texts = ["".join(draw.choices(PIECES, k=draw.randint(0, 30))) for _ in range(400)]
    texts += [None, "", "a" * 50_000, "a@b.cc " * 1000, "token=abcdefg " * 1000, texts[0]]
    rows = [(i, t, "host", "x", "y", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "a@b.c token=abcdefg", None, None, None, None, None)], SCHEMA)


def _digest(spans):
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _personal(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = {
        "email": (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+" if len(text) > 9999
                  else r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(k, *m.span()) for k, (p, good) in rules.items() for m in re.finditer(p, text) if good(m)]


def test_strict_personal_data_equals_plain_patterns(docs):
    got = {r.doc_id: r for r in pii.span_report(pii.personal_data(docs)).collect()}
    assert len(got) == docs.count()
    for row in docs.collect():
        want = _personal(row.text or "")
        assert got[row.doc_id].base_sha256 == _digest(want), row.text[:200]
        assert got[row.doc_id].n_email == sum(k == "email" for k, _, _ in want)
        assert {f"{k}:{a}:{b}" for k, a, b in want} <= set(got[row.doc_id].spans.split(","))


def test_masked_texts_hold_no_strict_spans(docs):
    masked = pii.redact_personal_data(docs)
    assert masked.columns == docs.columns
    rows = {r.doc_id: r.text for r in masked.collect()}
    assert rows[None] == "[EMAIL] token=abcdefg" and rows[400] is None and rows[401] == ""
    assert "@b.cc" not in rows[403]


def test_label_model_finds_the_reliable_labeler():
    # The first labeler is right nine times in ten, the second guesses.
    counts = [("k", (1, 1), 450), ("k", (1, 2), 450), ("k", (2, 1), 450), ("k", (2, 2), 450), ("k", (1, 0), 100), ("k", (0, 1), 5)]
    chance = pii.label_model(counts)
    assert chance["k", (1, 2)] > chance["k", (2, 2)] and chance["k", (1, 1)] > 0.5


def test_names_and_phones_of_all_languages_are_masked_whole(spark):
    names = ["Hans Müller", "Maria García", "María García López", "François Lefèvre", "John Smith", "Jürgen von Weizsäcker"]
    phones = ["(212) 555-1234", "01 23 45 67 89", "612 345 678", "030 1234567", "020 7946 0958"]
    frames = ["please contact {} about it", "the name {} is on the list", "yesterday {} came by"]
    texts = [f.format(n) for n in names for f in frames] + [f"call {p} now" for p in phones]
    others = ["the United States of today", "in New York again", "our Annual Report says so", "die Neue Straße dort"] * 5
    rows = list(enumerate(texts + others))
    masked = [r.text for r in pii.redact_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()]
    want = [f.format("[PERSON]") for _ in names for f in frames] + ["call [PHONE] now"] * len(phones)
    assert masked == want + others


def _secrets(text):
    assign = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(k, a, b) for a, _, k, b in sorted(found)]


def test_known_secrets_equal_plain_patterns(docs):
    got = {r.doc_id: r for r in secrets.secret_report(secrets.secret_spans(docs)).collect()}
    for row in docs.collect():
        assert got[row.doc_id].base_sha256 == _digest(_secrets(row.text or "")), row.text[:200]


def test_random_strings_are_found_and_allowed_ones_are_not(spark):
    texts = ["key xYz9kQ8wLm2Pq7Rt5Vb3 end", "id 123e4567-e89b-12d3-a456-426614174000", "a" * 30 + "1", "Donaudampfschifffahrtsgesellschaft"]
    found = secrets.secret_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [len(r.random) for r in found] == [1, 0, 0, 0]
    assert found[0].random[0]["start"] == 4 and found[0].random[0]["end"] == 24


def test_random_keys_with_slashes_are_found_and_paths_are_not(spark):
    draw = random.Random(4)
    signs = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789/"
    keys = [k for k in ("".join(draw.choices(signs, k=40)) for _ in range(2000)) if k.strip("/").count("/") > 1 and "//" not in k]
    paths = ["/usr/local/lib/python3/dist-packages/numpy", "src/main/java/org/acme/HttpServer2", "var/log/2024/05/17/server_errors", "docs/v2/api/getting-started"]
    texts = [f"aws_secret_access_key = {k}" for k in keys] + [f"see {p} there" for p in paths]
    found = secrets.secret_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert len(keys) > 100
    assert [len(r.random) for r in found] == [1] * len(keys) + [0] * len(paths)


def _measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    where = {}
    for i in range(len(words) - 7):
        where.setdefault(tuple(words[i : i + 8]), []).append(i)
    repeated = {j for at in where.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_equal_plain_counts(spark, docs):
    draw = random.Random(2)
    texts = [" ".join(draw.choices(["a", "b", "c", "#x", "\n", "é", "\x0b"], k=draw.randint(0, 60))) for _ in range(200)]
    more = spark.createDataFrame([(1000 + i, t, "host", "", "", 0, 0) for i, t in enumerate(texts)], SCHEMA)
    every = docs.union(more)
    got = {r.doc_id: r for r in quality.quality_report(every).collect()}
    for row in every.collect():
        r = got[row.doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _measures(row.text or "")
        assert not (r.base_failed and r.kept)
    kept = quality.keep_good_documents(every)
    assert kept.columns == every.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, r in got.items() if r.kept}


def test_hosts_with_few_documents_stay_near_the_mean(spark):
    rows = [("bad", False, 1)] * 90 + [("bad", False, 0)] * 10 + [("good", False, 0)] * 100 + [("new", False, 1)]
    rates = {r.host: r.rate for r in quality.host_rates(spark.createDataFrame(rows, "host string, base_failed boolean, n_soft_failures int")).collect()}
    assert rates["bad"] > 0.8 and rates["good"] < 0.1 and rates["new"] < 1


def test_licences_are_found_despite_changes(spark):
    mit = license_scan.TEMPLATES[1][1].split()
    changed = " ".join(w for i, w in enumerate(mit) if i % 11)
    texts = ["Some prose. Released under the MIT\nLicense.", "x " * 500 + changed + " y" * 500, "No permission for the software is given here.", None, ""]
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.license for r in found] == ["MIT", "MIT", None, None, None]
    assert found[1].found[0]["first_word"] == 500 and found[1].found[0]["coverage"] > 0.85


def test_no_licence_is_taken_for_its_neighbour(spark):
    cases = [
        ("Released under the BSD License.", "MIT"), ("Licensed under CC BY 4.0.", "CC-BY-NC-4.0"), ("Licensed under CC BY-SA 4.0.", "CC-BY-NC-4.0"),
        ("This work is licensed under the GNU General Public License, version 2.", "GPL-3.0"), ("Licensed under the Apache License, Version 1.1.", "Apache-2.0"),
    ]
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(t for t, _ in cases)), "doc_id long, text string")).collect()
    assert all(cases[r.doc_id][1] not in {f["license"] for f in r.found} for r in found)


def test_neighbouring_licences_are_told_apart(spark):
    program = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    bsd = "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS"
    neither = "Neither the name of Example Ltd nor the names of its contributors may be used to endorse or promote products derived from this software without permission."
    cases = [
        ("Released under the BSD License.", []),
        ("Released under the MIT License.", ["MIT"]),
        ("Licensed under CC BY 4.0.", ["CC-BY-4.0"]),
        ("Licensed under CC BY-SA 4.0.", ["CC-BY-SA-4.0"]),
        ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        ("Text is available under the Creative Commons Attribution-ShareAlike 3.0 License.", ["CC-BY-SA-3.0"]),
        ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
        ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
        (program.format("General Public License", "2"), ["GPL-2.0"]),
        (program.format("General Public License", "3"), ["GPL-3.0"]),
        (program.format("Lesser General Public License", "2.1"), ["LGPL-2.1"]),
        (bsd.format(""), ["BSD-2-Clause"]),
        (bsd.format("3. " + neither), ["BSD-3-Clause"]),
        (bsd.format("* " + neither), ["BSD-3-Clause"]),
        ("SPDX-License-Identifier: MIT-0", ["MIT-0"]),
        ("Distributed under GPLv3", ["GPL-3.0"]),
        ("This project is released under the terms of the GPLv3.", ["GPL-3.0"]),
        ("Parts are under the LGPL v2.1, others under GPL-2.0.", ["LGPL-2.1", "GPL-2.0"]),
        ("License: MIT", ["MIT"]),
        ("License: MIT-0", ["MIT-0"]),
        ("MIT License\n\nCopyright (c) 2020 Example Ltd", ["MIT"]),
        ("Creative Commons Attribution 4.0 International License", ["CC-BY-4.0"]),
        ("Creative Commons Attribution-NonCommercial 4.0 International License", ["CC-BY-NC-4.0"]),
        ("The course explains the MIT License and how to license: it takes an hour.", []),
        ("Licensed under the MIT License or the Apache License, Version 2.0, at your option.", ["MIT", "Apache-2.0"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ["MPL-2.0"]),
        ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
        ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.", ["ISC"]),
    ]
    texts = [(i, text) for i, (text, _) in enumerate(cases)]
    found = license_scan.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).orderBy("doc_id").collect()
    got = {cases[r.doc_id][0]: sorted(f["license"] for f in r.found) for r in found}
    assert got == {text: sorted(want) for text, want in cases}


def test_alignment_is_increasing_and_pairs_equal_words():
    draw = random.Random(3)
    for _ in range(200):
        a, b = ([draw.randint(0, 12) for _ in range(draw.randint(0, 20))] for _ in range(2))
        pairs = license_scan.align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))
