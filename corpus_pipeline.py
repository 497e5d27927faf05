"""From raw documents to packed training sequences, in stages that each keep their result as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.llm import language, mixing, near_duplicates, packing, quality
from threatlens.llm.documents import stored
from threatlens.llm.queries import LANGUAGE_TARGETS, vocabulary
from threatlens.sources.tables import table_path


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality.keep_good(docs)


def identified_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text is close enough to a known language."""
    return language.keep_identified(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated so that the languages' shares of all tokens match the targets."""
    return mixing.repeat_to_rates(docs, docs.select("text", F.col("lang").alias("domain")), LANGUAGE_TARGETS, vocabulary())


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' pieces with their places in sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, vocabulary())


STAGES = [
    ("quality rules", good_documents),
    ("language", identified_documents),
    ("near duplicates", distinct_documents),
    ("mixing", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
