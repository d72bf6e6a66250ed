"""Credentials in texts: known forms, and strings too random to be words.

Assigned passwords and tokens, access key ids and long hexadecimal strings are
found by pattern and always count. Secrets of unknown form are looked for among
long unbroken strings: a window slides over each, and the entropy of its
characters is compared with what its character class can reach. Strings that
are known to look random without being secret are suppressed.

All of it is built from Spark SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlab.llm.expressions import bind
from rosterlab.llm.spans import apart_from, count_kind, find_spans, joined

KINDS = ["assign", "access", "hex"]
#: Characters in the sliding window, and in the shortest string looked at.
WINDOW = 20
#: Least entropy of a window, in bits per character, by character class.
MIN_ENTROPY = {"hexadecimal": 2.9, "letters and digits": 3.6, "with symbols": 3.7}
# A part of a path made of words, in one case or as in CamelCase, and of short
# numbers. Random keys may hold slashes too, but hardly ever such parts only.
_PART = r"(?:[A-Z]?[a-z]{3,}|[A-Z]{3,}|(?<![A-Za-z0-9])[A-Za-z]{1,2}(?![A-Za-z])|(?<![0-9])[0-9]{1,4}(?![0-9])|[_.-])+"
#: Strings that look random but are public: identifiers, digests that name an
#: algorithm, addresses of files, samples in manuals.
ALLOWED = r"(?i)^[0-9a-f]{8}-(?:[0-9a-f]{4}-){3}[0-9a-f]{12}$|^(?:sha\d+|md5)[-_]|example|sample|placeholder|^(?:x+|0+|1234567890.*)$|^(?:https?|www)" + rf"|^(?-i:/?(?:{_PART}/){{2,}}(?:{_PART})?)$"

_ALPHABET = 128

_ASSIGN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS = r"AKIA[A-Z0-9]{16,}+"
_HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
_LONG = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}+"


def known_secrets(text: Column) -> Column:
    """Spans of the known forms, by start and then in the order of ``KINDS``."""
    assigned = text.rlike(r"(?i)(?:passw|secret|token|api_?key)[a-z]*[\"']?\x20*[:=]")
    spans = F.concat(
        F.filter(find_spans(text, "assign", _ASSIGN, assigned, group=1), lambda s: F.length(s["value"]) >= 6),
        find_spans(text, "access", _ACCESS, text.contains("AKIA")),
        find_spans(text, "hex", _HEX, text.rlike("[0-9a-f]{24}")),
    )
    order = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(F.lit(KINDS), s["kind"]), s.alias("span")))
    return F.when(F.size(spans) < 2, spans).otherwise(F.transform(F.sort_array(order), lambda o: o["span"]))


def peak_entropy(characters: Column) -> Column:
    """Largest entropy of ``WINDOW`` consecutive characters, in bits.

    ``characters`` is an array of code points below 128. The state holds how
    often each occurs in the window and the sum of ``n log n`` over these
    counts; a step changes two counts and two terms of the sum.
    """
    weight = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 2)])

    def slide(w: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            new, old = characters[i], F.when(i >= WINDOW, characters[i - WINDOW]).otherwise(-1)
            count = state["counts"]
            more = w[count[new] + 1] - w[count[new]]
            left = count[old] + F.when(old == new, 1).otherwise(0)
            less = F.when(i >= WINDOW, w[left] - w[left - 1]).otherwise(0.0)
            total = state["sum"] + more - less
            return F.struct(
                F.transform(count, lambda n, c: n + (c == new).cast("int") - (c == old).cast("int")).alias("counts"),
                total.alias("sum"),
                F.when(i >= WINDOW - 1, F.greatest(state["peak"], math.log2(WINDOW) - total / WINDOW)).otherwise(0.0).alias("peak"),
            )

        start = F.struct(
            F.array_repeat(F.lit(0), _ALPHABET).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("peak")
        )
        return F.aggregate(F.sequence(F.lit(0), F.size(characters) - 1), start, step, lambda s: s["peak"])

    return bind(weight, slide)


def random_strings(text: Column) -> Column:
    """Spans of long strings with a window of high entropy, without allowed ones.

    Only strings with both a letter and a digit are looked at: long words are
    no secrets, and long numbers are some other kind of data.
    """
    spans = find_spans(text, "entropy", _LONG, text.rlike(_LONG))
    mixed = F.filter(spans, lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]") & ~s["value"].rlike(ALLOWED))

    def random(s: Column) -> Column:
        least = (
            F.when(s["value"].rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), MIN_ENTROPY["hexadecimal"])
            .when(s["value"].rlike("^[A-Za-z0-9]+$"), MIN_ENTROPY["letters and digits"])
            .otherwise(MIN_ENTROPY["with symbols"])
        )
        characters = F.transform(F.split(s["value"], ""), lambda c: F.ascii(c))
        return bind(characters, peak_entropy) >= least

    return F.filter(mixed, random)


def _found(text: Column) -> Column:
    def both(known: Column) -> Column:
        return F.struct(known.alias("known"), bind(random_strings(text), lambda r: apart_from(r, known)).alias("random"))

    return bind(known_secrets(text), both)


def secret_spans(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of secrets in every document.

    One row per input row: ``doc_id``, ``known`` and ``random``, arrays of
    (``kind``, ``start``, ``end``, ``value``, ``before``, ``after``). A NULL or
    empty text has none. Repeated rows and NULL identifiers are kept as they
    are; other columns are ignored.
    """
    found = docs.select(F.col(id_col).alias("doc_id"), _found(F.coalesce(F.col(text_col), F.lit(""))).alias("found"))
    return found.select("doc_id", "found.known", "found.random")


def secret_report(found: DataFrame) -> DataFrame:
    """Counts per known form, a digest of these spans, and all spans as text."""
    every = F.sort_array(F.transform(F.concat("known", "random"), lambda s: F.struct(s["start"], F.array_position(F.lit([*KINDS, "entropy"]), s["kind"]), s["kind"].alias("kind"), s["end"].alias("end"))))
    return found.select(
        "doc_id",
        *[count_kind(F.col("known"), k).alias(f"n_{k}") for k in KINDS],
        F.sha2(joined(F.col("known")), 256).alias("base_sha256"),
        joined(every).alias("spans"),
    )
