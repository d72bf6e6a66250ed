"""Places in texts where a pattern matches, as Spark SQL expressions.

A span has a start and an exclusive end, counted in code points. Everything
stays within the row of its text, so no text is shuffled and repeated rows or
missing identifiers need no care.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlab.llm.expressions import bind

#: Type of the spans that ``find_spans`` returns.
SPANS = "array<struct<kind:string,start:int,end:int,value:string,before:string,after:string>>"
_BLOCK = 256


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda total, x: total + x)


def totals_before(values: Column) -> Column:
    """For each element of an int array, the sum of those before it.

    Whole blocks are summed first, so an array of many thousand elements
    doesn't take time with the square of its size.
    """

    def totals(v: Column) -> Column:
        blocks = F.transform(
            F.sequence(F.lit(0), F.floor(F.size(v) / _BLOCK).cast("int")), lambda b: _sum(F.slice(v, b * _BLOCK + 1, _BLOCK))
        )
        return bind(
            blocks,
            lambda sums: F.transform(
                v,
                lambda _, i: _sum(F.slice(sums, 1, F.floor(i / _BLOCK).cast("int")))
                + _sum(F.slice(v, (F.floor(i / _BLOCK) * _BLOCK).cast("int") + 1, i % _BLOCK)),
            ),
        )

    return bind(values, totals)


def find_spans(text: Column, kind: str, pattern: str, possible: Column, group: int = 0, context: int = 0) -> Column:
    """All leftmost non-overlapping matches of ``pattern`` in ``text``.

    Each is a struct of ``kind``, ``start``, ``end``, ``value`` (the pattern's
    ``group``) and up to ``context`` characters ``before`` and ``after`` it.
    ``possible`` is a cheap condition that every text with a match meets.
    """
    none = F.array().cast(SPANS)
    regex = F.lit(pattern)
    parts = F.struct(
        F.split(text, pattern, -1).alias("gaps"),
        F.regexp_extract_all(text, regex, F.lit(0)).alias("found"),
        F.regexp_extract_all(text, regex, F.lit(group)).alias("value"),
    )

    def spans(p: Column) -> Column:
        lengths = F.zip_with(F.slice(p["gaps"], 1, F.size(p["found"])), p["found"], lambda g, m: F.length(g) + F.length(m))
        return bind(
            totals_before(lengths),
            lambda offsets: F.transform(
                p["found"],
                lambda m, i: F.struct(
                    F.lit(kind).alias("kind"),
                    (offsets[i] + F.length(p["gaps"][i])).alias("start"),
                    (offsets[i] + F.length(p["gaps"][i]) + F.length(m)).alias("end"),
                    p["value"][i].alias("value"),
                    F.right(p["gaps"][i], F.lit(context)).alias("before"),
                    F.left(p["gaps"][i + 1], F.lit(context)).alias("after"),
                ),
            ),
        )

    return F.when(possible, bind(parts, lambda p: F.when(F.size(p["found"]) > 0, spans(p)).otherwise(none))).otherwise(none)


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-separated, in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kind(spans: Column, kind: str) -> Column:
    """The spans of one kind, by start."""
    return F.sort_array(F.filter(spans, lambda s: s["kind"] == kind))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def apart_from(spans: Column, taken: Column) -> Column:
    """Those of ``spans`` that overlap none of ``taken``."""
    return F.filter(
        spans, lambda s: ~F.exists(taken, lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"]))
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind, as in ``[EMAIL]``.

    Of spans that overlap, the first names the place and all of them go.
    """
    order = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        new = s["start"] >= state["at"]
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(new, F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]")))
            .otherwise(state["out"]).alias("out"),
        )

    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(order, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    )
