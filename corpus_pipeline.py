"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, and decides on all
of them. ``run`` writes every stage's result as Parquet and reads it back, so a
lost executor or a stopped job costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlab.llm.jaccard_join import near_duplicate_classes
from rosterlab.llm.mixing import mix_documents, repeat_rows
from rosterlab.llm.packing import pack_documents
from rosterlab.llm.pii import redact_personal_data
from rosterlab.llm.quality import keep_good_documents
from rosterlab.plans.workspace import materialize, run_folder


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep. A NULL text is empty and goes."""
    return keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that of smallest id.

    Near duplicates share at least 80% of their five-word shingles. Documents
    without words and rows without an identifier stay. Rows that repeat an
    identifier stay or go together.
    """
    classes = near_duplicate_classes(docs, k=5, percent=80)
    later = classes.where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind, as in ``[EMAIL]``."""
    return redact_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A mix of the documents that evens out sources, languages and topics.

    Documents of sources, languages and topics with few tokens may repeat.
    """
    return repeat_rows(mix_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the last result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(spark, stage(spark, docs, sf_dir), f"{folder}/stage-{number}")
    return docs
