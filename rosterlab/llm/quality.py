"""Quality rules for documents, made stricter or milder by their host.

Every document is measured by itself: words, symbols, repeated lines and
repeated passages. Two hard rules reject it whatever its host. Softer rules
are weak evidence alone, so their failures are added up per host: a host's
failure rate, drawn towards the average of all hosts by an empirical beta
prior, says how far to trust it. Documents of distrusted hosts go on the first
soft failure, those of other hosts only on the second.

All of it is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlab.llm.expressions import bind
from rosterlab.plans.workspace import materialize, run_folder

MIN_WORDS = 20
#: Largest percentage of words in repeated passages.
MAX_REPEATED = 30
#: Words in a passage that counts as repeated when it occurs twice.
PASSAGE = 8
#: Soft rules: symbols per hundred characters of words (above the second bound
#: they count as two failures), and repeated lines in a hundred lines.
MAX_SYMBOLS = 10
MANY_SYMBOLS = 20
MAX_DUPLICATE_LINES = 30
#: A host is distrusted if its shrunk rate of soft failures is above this.
MAX_HOST_RATE = 0.5

_SPACE = r"[\x20\x09-\x0D]"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def _repeat_words(words: Column) -> Column:
    """Words in passages that occur twice or more, first occurrence included.

    Passages are hashed in order. Where some hash repeats, sorting them with
    their positions brings equal ones together; the positions that repeat then
    cover up to ``PASSAGE`` words each, less what the next one covers.
    """
    hashes = F.when(
        F.size(words) >= PASSAGE,
        F.transform(F.sequence(F.lit(1), F.size(words) - (PASSAGE - 1)), lambda i: F.xxhash64(F.slice(words, i, PASSAGE))),
    ).otherwise(F.array().cast("array<bigint>"))
    return bind(hashes, lambda h: F.when(F.size(h) == F.size(F.array_distinct(h)), 0).otherwise(_covered(h)))


def _covered(hashes: Column) -> Column:
    def starts(order: Column) -> Column:
        twins = F.zip_with(
            order,
            F.slice(order, 2, F.size(order)),
            lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")),
        )
        return F.sort_array(F.array_distinct(F.flatten(twins)))

    def cover(at: Column) -> Column:
        steps = F.zip_with(at, F.slice(at, 2, F.size(at)), lambda a, b: F.least(F.lit(PASSAGE), F.coalesce(b - a, F.lit(PASSAGE))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return bind(bind(order, starts), cover)


def _measures(text: Column) -> Column:
    words = F.filter(F.split(text, _SPACE + "+"), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    lines = F.transform(lines, lambda line: F.xxhash64(line))
    return bind(
        F.struct(words.alias("words"), lines.alias("lines")),
        lambda x: F.struct(
            F.size(x["words"]).cast("long").alias("n_words"),
            F.length(F.array_join(x["words"], "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
            F.size(x["lines"]).cast("long").alias("n_lines"),
            (F.size(x["lines"]) - F.size(F.array_distinct(x["lines"]))).cast("long").alias("n_dup_lines"),
            _repeat_words(x["words"]).cast("long").alias("n_repeat_words"),
        ),
    )


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` as one column ``row``, with the measures of each text beside it.

    ``at`` numbers the rows. A filter that reads it stays above the measures;
    otherwise the planner would copy them into the filter and run them twice.
    """
    return (
        docs.select(F.struct("*").alias("row"))
        .select(
            "row",
            _measures(F.coalesce(F.col(f"row.{text_col}"), F.lit(""))).alias("m"),
            F.monotonically_increasing_id().alias("at"),
        )
        .select("row", "at", "m.*")
        .withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")),
        )
        .withColumn(
            "n_soft_failures",
            (100 * F.col("n_symbols") > MAX_SYMBOLS * F.col("word_chars")).cast("int")
            + (100 * F.col("n_symbols") > MANY_SYMBOLS * F.col("word_chars")).cast("int")
            + (100 * F.col("n_dup_lines") > MAX_DUPLICATE_LINES * F.col("n_lines")).cast("int"),
        )
    )


def host_rates(measured: DataFrame) -> DataFrame:
    """Soft failure rate of every host, shrunk by a beta prior.

    ``measured`` has ``host``, ``base_failed`` and ``n_soft_failures``. The
    prior's mean and weight are those that the spread of the hosts' own rates
    suggests (method of moments): alike hosts give a strong prior, and a host
    with few documents stays near the mean.
    """
    hosts = measured.where("host is not null").groupBy("host").agg(
        F.count("*").alias("n_docs"),
        F.sum((F.col("base_failed") | (F.col("n_soft_failures") > 0)).cast("long")).alias("n_failed"),
    )
    rate = F.col("n_failed") / F.col("n_docs")
    mean, spread, noise = hosts.agg(
        F.sum("n_failed") / F.sum("n_docs"), F.var_pop(rate), F.avg(1 / F.col("n_docs"))
    ).first() or (None, None, None)
    mean, within = mean or 0.0, (mean or 0.0) * (1 - (mean or 0.0))
    between = max((spread or 0.0) - within * (noise or 0.0), 1e-6)
    weight = max(within / between - 1, 1.0)
    return hosts.withColumn("rate", (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight))


def _judged(measured: DataFrame, hosts: DataFrame) -> DataFrame:
    distrusted = hosts.where(F.col("rate") > MAX_HOST_RATE).select("host", F.lit(1).alias("strict"))
    return measured.join(distrusted, "host", "left").withColumn(
        "kept", ~F.col("base_failed") & (F.col("n_soft_failures") + F.coalesce("strict", F.lit(0)) < 2)
    )


def quality_report(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source"
) -> DataFrame:
    """Measures and verdict of every document.

    One row per input row: ``doc_id``, the measures, ``base_failed`` (fewer
    than 20 words, or over 30% of them in repeated passages) and ``kept``. A
    NULL text is empty and fails. A NULL host has no rate and is not
    distrusted. Repeated rows are judged alike; other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "quality")
    measured = measure(docs.select(id_col, text_col, host_col), text_col).select(
        F.col(f"row.{id_col}").alias("doc_id"), F.col(f"row.{host_col}").alias("host"), *MEASURES,
        "base_failed", "n_soft_failures",
    )
    measured = materialize(spark, measured, f"{folder}/measures")
    hosts = materialize(spark, host_rates(measured), f"{folder}/hosts")
    return _judged(measured, hosts).select("doc_id", *MEASURES, "base_failed", "n_soft_failures", "kept")


def keep_good_documents(docs: DataFrame, *, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with their columns.

    Rows are judged as in ``quality_report``: a NULL or empty text goes, and
    repeated rows stay or go together.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "quality")
    # Writing the rows beside their measures costs less than measuring them twice.
    measured = measure(docs, text_col).select("row", F.col(f"row.{host_col}").alias("host"), "base_failed", "n_soft_failures")
    measured = materialize(spark, measured, f"{folder}/measured")
    hosts = materialize(spark, host_rates(measured), f"{folder}/hosts")
    return _judged(measured, hosts).where("kept").select("row.*")
