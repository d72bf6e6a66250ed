"""The corpus operators over stored tables, one function for each.

Each takes a session and the folder of the tables, applies an operator to the
whole of its table and returns a short report: counts, verdicts and digests
rather than texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlab.llm import (
    embedding_dedup,
    jaccard_join,
    language_id,
    language_model,
    license_scan,
    mixing,
    packing,
    pii,
    quality,
    secrets,
    substring_dedup,
    token_alignment,
)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document.

    A quarter of the documents, told by a checksum of their identifiers, is
    held out from training, so that their predictions show the accuracy.
    """
    docs = _documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.train_language_model(docs.where(~held_out))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document carries, with their coverage and place."""
    return license_scan.scan_licenses(_documents(spark, tables_dir))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of personal data in every document."""
    return pii.span_report(pii.personal_data(_documents(spark, tables_dir)))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of credentials in every document."""
    return secrets.secret_report(secrets.secret_spans(_documents(spark, tables_dir)))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and linked group of every embedding, within its label."""
    return embedding_dedup.link_similar_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that every document loses with passages found elsewhere, too."""
    found = substring_dedup.remove_repeated_passages(_documents(spark, tables_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in the training sequences."""
    return packing.pack_documents(_documents(spark, tables_dir))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copies: documents that share nine tenths of their word triples."""
    return jaccard_join.near_duplicate_classes(_documents(spark, tables_dir), k=3, percent=90)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mix that evens out sources and languages has each document."""
    mixed = mixing.mix_documents(_documents(spark, tables_dir))
    return mixed.select(F.col("row.doc_id").alias("doc_id"), "source", "lang", "topic", "tokens", "rate", "copies", "kept")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.quality_report(_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable every document is under a model of the corpus.

    A seventh of the documents, told by a checksum of their identifiers, is
    held out from training, so that their scores show what the model is worth.
    """
    docs = _documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = language_model.score_texts(docs, learn=~held_out)
    return scores.select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer overlap in every document.

    The tokenizers' files are read from the folder in ``TOKENIZER_DIR``.
    """
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as file:
        byte_level = file.read()
    with open(f"{folder}/piece_bpe_32k.model", "rb") as file:
        pieces = file.read()
    aligned = token_alignment.align_tokens(_documents(spark, tables_dir), byte_level, pieces)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return token_alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_group_links"
    )
