"""The package's jobs over a dataset folder: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.llm import (
    fingerprints,
    language,
    licenses,
    mixing,
    near_duplicates,
    ngram_scores,
    packing,
    quality,
    search,
    spelling,
    token_counts,
    toxicity,
    warc,
)
from threatlens.sources.tables import table_path

#: Shares of all tokens that a training run should see of each language.
LANGUAGE_TARGETS = {"en": 0.50, "de": 0.18, "fr": 0.18, "es": 0.14}


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer's vocabulary below ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fingerprints.fingerprint_edits(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return language.identify_languages(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.judge_quality(_table(spark, tables_dir, "documents"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return licenses.scan_licences(_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return packing.pack_documents(_table(spark, tables_dir, "documents"), vocabulary())


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return toxicity.score_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), vocabulary())


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicates.group_near_duplicates(_table(spark, tables_dir, "documents"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _table(spark, tables_dir, "documents")
    return mixing.mix_documents(docs, docs.select("text", F.col("lang").alias("domain")), LANGUAGE_TARGETS, vocabulary())


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warc.archive_pages(_table(spark, tables_dir, "pages"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variants among the documents' words after one letter is dropped from one run in 97, by a hash."""
    return spelling.group_spellings(_table(spark, tables_dir, "documents"), one_in=97)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ngram_scores.score_documents(_table(spark, tables_dir, "documents"))
