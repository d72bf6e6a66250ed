"""Mixing documents so that their tokens follow target shares.

A training mix has wanted shares of tokens per source, per language and per
topic. Iterative proportional fitting ("raking") finds weights that meet all of
them at once: the table of token counts per (source, language, topic) is scaled
to one set of shares after the other until nothing changes. Each document is
then taken as often as its cell's weight asks for: cells that have too many
tokens lose documents, and those of cells that have too few are repeated, up to
a bound. Which documents of a cell go is drawn by chance, but such that those
that stay have the wanted number of tokens.

All of it is built from Spark SQL functions. Cells are few compared to
documents, but their number may grow with the sources, so they stay in tables.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlab.plans.workspace import materialize, run_folder

#: Raking ends when a round moves less than this share of all tokens, or after
#: ``MAX_ROUNDS``, which only targets that contradict each other need.
TOLERANCE = 1e-4
MAX_ROUNDS = 50
#: Targets that are not given are the present shares raised to this power and
#: scaled to one. Below one it lifts small sources against large ones.
FLATTEN = 0.7
#: Tokens of the mix, as a share of all tokens.
KEEP = 0.8
#: A document comes at most this often, even if its source then misses its target.
MAX_COPIES = 10
#: Documents of a cell are counted in this many slices of their random numbers.
SLICES = 1024

_SIDES = ["source", "lang", "topic"]


def form_topic(text: Column) -> Column:
    """A coarse topic from the form of a text, for corpora without topics."""
    text = F.coalesce(text, F.lit(""))
    return (
        F.when(text.contains(" | "), "table")
        .when(text.rlike(r"(?i)licen[sc]e|copyright"), "notice")
        .when(F.length(text) < 500, "short prose")
        .otherwise("long prose")
    )


def _shares(cells: DataFrame, side: str, given: dict[str, float] | None) -> DataFrame:
    """Wanted share of tokens of each value of ``side``, adding up to one."""
    now = cells.groupBy(side).agg(F.sum("tokens").alias("tokens"))
    if given:
        listed = cells.sparkSession.createDataFrame(list(given.items()), f"{side} string, want double")
        now = now.join(listed, now[side].eqNullSafe(listed[side]), "left").select(now[side], F.coalesce("want", F.lit(0.0)).alias("want"))
    else:
        now = now.select(side, F.pow("tokens", F.lit(FLATTEN)).alias("want"))
    total = now.agg(F.sum("want")).first()[0] or 1.0
    return now.select(F.col(side).alias("value"), (F.col("want") / total).alias("share"))


def rake(cells: DataFrame, targets: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """``cells`` with ``weight``, their wanted share of all tokens.

    ``cells`` has ``source``, ``lang``, ``topic`` and ``tokens``; NULL is a
    value like any other. ``targets`` may give shares by side and value; values
    that it doesn't list get none.
    """
    spark = cells.sparkSession
    folder = run_folder(spark, "mixing")
    cells = materialize(spark, cells, f"{folder}/cells")
    shares = {
        side: materialize(spark, _shares(cells, side, (targets or {}).get(side)), f"{folder}/{side}") for side in _SIDES
    }
    fitted = cells.withColumn("weight", F.col("tokens").cast("double"))
    for step in range(MAX_ROUNDS):
        fitted = fitted.withColumn("before", F.col("weight"))
        for side in _SIDES:
            now = fitted.groupBy(F.col(side).alias("value")).agg(F.sum("weight").alias("now"))
            factor = now.join(shares[side], now["value"].eqNullSafe(shares[side]["value"])).select(
                now["value"], F.when(F.col("now") > 0, F.col("share") / F.col("now")).otherwise(0.0).alias("factor")
            )
            fitted = fitted.join(factor, fitted[side].eqNullSafe(factor["value"])).select(
                *_SIDES, "tokens", "before", (F.col("weight") * F.col("factor")).alias("weight")
            )
        fitted = materialize(spark, fitted, f"{folder}/round-{step}")
        moved = fitted.agg(F.sum(F.abs(F.col("weight") - F.col("before")))).first()[0]
        fitted = fitted.drop("before")
        if (moved or 0.0) < TOLERANCE:
            break
    return fitted


def copy_rates(cells: DataFrame, keep: float = KEEP, max_copies: int = MAX_COPIES) -> DataFrame:
    """``cells`` with ``rate``, how many copies of each document the mix takes.

    Rates are in proportion to weight per token, and the mix has the share
    ``keep`` of all tokens. Cells that are small for their weight have rates
    above one, but none above ``max_copies``; the mix then lacks the tokens
    beyond it. A cell without tokens has rate one.
    """
    total, weight = cells.agg(F.sum("tokens"), F.sum("weight")).first()
    rate = F.col("weight") * (keep * (total or 0) / (weight or 1.0)) / F.col("tokens")
    return cells.withColumn("rate", F.when(F.col("tokens") > 0, F.least(rate, F.lit(float(max_copies)))).otherwise(1.0))


def _same_cell(left: DataFrame, right: DataFrame) -> Column:
    return reduce(and_, [left[side].eqNullSafe(right[side]) for side in _SIDES])


def _with_limits(cells: DataFrame, slices: DataFrame) -> DataFrame:
    """``cells`` with ``limit``: documents that draw less get one copy more.

    The limit is where the tokens of the documents below it reach the part of
    the cell's tokens that whole copies leave open. ``slices`` has the tokens of
    every cell by slice of the draws; within a slice the limit is interpolated.
    """
    so_far = Window.partitionBy(*_SIDES).orderBy("slice")
    slices = slices.where("tokens > 0").withColumn("below", F.sum("tokens").over(so_far) - F.col("tokens"))
    rates = cells.select(*_SIDES, ((F.col("rate") - F.floor("rate")) * F.col("tokens")).alias("open"))
    part = F.least((F.col("open") - F.col("below")) / slices["tokens"], F.lit(1.0))
    limits = (
        slices.join(rates, _same_cell(slices, rates))
        .where(F.col("open") > F.col("below"))
        .groupBy(*[slices[side] for side in _SIDES])
        .agg(F.max((F.col("slice") + part) / SLICES).alias("limit"))
    )
    return cells.join(limits, _same_cell(cells, limits), "left").select(
        *[cells[c] for c in [*_SIDES, "rate"]], F.coalesce("limit", F.lit(0.0)).alias("limit")
    )


def mix_documents(
    docs: DataFrame,
    *,
    targets: dict[str, dict[str, float]] | None = None,
    keep: float = KEEP,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    lang_col: str = "lang",
    topic: Column | None = None,
) -> DataFrame:
    """``docs`` as one column ``row``, with the decision on each document.

    Beside ``row`` come ``source``, ``lang``, ``topic``, ``tokens`` (words),
    ``rate``, ``copies`` (how often the mix has the document, at most
    ``max_copies``) and ``kept`` (whether it has it at all). ``copies`` is the
    whole part of ``rate``, and one more for so many documents of a cell that
    their tokens make up the rest. Which ones depends on a random number from
    the identifier and ``seed``, so a rerun gives the same mix, and rows that
    repeat an identifier are drawn together. A NULL source, language or topic is a
    value of its own. A document without words stays once: it adds no tokens.
    ``missed_targets`` tells which targets the mix can't meet.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(f"row.{text_col}"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row")).select(
        "row",
        F.col(f"row.{source_col}").alias("source"),
        F.col(f"row.{lang_col}").alias("lang"),
        (form_topic(F.col(f"row.{text_col}")) if topic is None else topic).alias("topic"),
        F.size(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")).cast("long").alias("tokens"),
        (F.pmod(F.xxhash64(F.col(f"row.{id_col}"), F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)).alias("draw"),
    )
    folder = run_folder(spark, "mixing")
    slices = rows.groupBy(*_SIDES, F.floor(F.col("draw") * SLICES).alias("slice")).agg(F.sum("tokens").alias("tokens"))
    slices = materialize(spark, slices, f"{folder}/slices")
    cells = copy_rates(rake(slices.groupBy(*_SIDES).agg(F.sum("tokens").alias("tokens")), targets), keep, max_copies)
    cells = materialize(spark, _with_limits(cells, slices), f"{folder}/rates")
    copies = F.when(rows["tokens"] == 0, 1).otherwise((F.floor("rate") + (F.col("draw") < F.col("limit")).cast("int")).cast("int"))
    return rows.join(cells, _same_cell(rows, cells), "left").select(
        "row", *[rows[c] for c in [*_SIDES, "tokens"]], "rate", copies.alias("copies"), (copies > 0).alias("kept")
    )


def missed_targets(
    mixed: DataFrame, targets: dict[str, dict[str, float]] | None = None, tolerance: float = 0.01
) -> DataFrame:
    """Values whose share of the mix is off its target by more than ``tolerance``.

    ``mixed`` comes from ``mix_documents`` with the same ``targets``. Reasons are
    the bound on copies, targets that contradict each other, values that no
    document has, and long documents of small sources, which come whole or not
    at all. Columns: side, value, wanted, share.
    """
    cells = mixed.groupBy(*_SIDES).agg(F.sum("tokens").alias("tokens"), F.sum(F.col("tokens") * F.col("copies")).alias("mixed"))
    cells = materialize(mixed.sparkSession, cells, f"{run_folder(mixed.sparkSession, 'mixing')}/mixed")
    total = cells.agg(F.sum("mixed")).first()[0] or 1
    reports = []
    for side in _SIDES:
        given = (targets or {}).get(side)
        if given:
            rows = [(value, share / sum(given.values())) for value, share in given.items()]
            wanted = mixed.sparkSession.createDataFrame(rows, "value string, share double")
        else:
            wanted = _shares(cells, side, None)
        wanted = wanted.select(F.col("value").alias("target"), F.col("share").alias("wanted"))
        got = cells.groupBy(F.col(side).alias("value")).agg((F.sum("mixed") / total).alias("share"))
        reports.append(
            got.join(wanted, F.col("value").eqNullSafe(F.col("target")), "full").select(
                F.lit(side).alias("side"),
                F.coalesce("value", "target").alias("value"),
                F.coalesce("wanted", F.lit(0.0)).alias("wanted"),
                F.coalesce("share", F.lit(0.0)).alias("share"),
            )
        )
    return reduce(DataFrame.unionByName, reports).where(F.abs(F.col("wanted") - F.col("share")) > tolerance)


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """The mix itself: every row of ``mix_documents`` as often as it has copies."""
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
