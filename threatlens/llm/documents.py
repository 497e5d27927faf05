"""Steps that several operators share: null-safe document rows and each document's successor."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatlens.session import new_output_dir


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` written to the shared folder and read again, so that lost executors never repeat its work.

    ``options`` are those of Spark's Parquet writer.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions_of(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def held_out(doc_id) -> F.Column:
    """True for the fifth of all documents that no classifier learns from, by the crc32 of the id's text."""
    return F.coalesce(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0, F.lit(False))


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``: the following document's text in ascending ``doc_id``.

    The document after the last is the first. Rows without an id stand first, equal ids in order of
    their text, and null texts are empty. Rows are dealt by ranges of ids, several to a partition, so
    no task orders the whole table; the first row of each range is copied into the range before it.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = 4 * partitions_of(docs)
    cuts = sorted(set(rows.approxQuantile("doc_id", [k / ranges for k in range(1, ranges)], 0.25 / ranges)))
    place = F.lit(0)
    if cuts:
        place = F.coalesce(F.array_size(F.filter(F.lit(cuts), lambda cut: cut <= F.col("doc_id"))), F.lit(0))
    placed = rows.withColumn("range", place.cast("int"))
    heads = placed.groupBy("range").agg(F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id")).alias("head"))
    found = sorted((r["range"], r["head"]["doc_id"]) for r in heads.collect())  # one small row for each range
    if not found:
        return rows.withColumn("next_text", F.col("text"))
    before = {r: found[k - 1][0] for k, (r, _) in enumerate(found)}
    links = docs.sparkSession.createDataFrame(
        [(r, first, before[r]) for r, first in found], "range int, first long, before int"
    )
    at_head = F.col("doc_id").eqNullSafe(F.col("first"))
    copies = F.when(at_head, F.array(F.struct(F.lit(False).alias("copy"), F.col("range").alias("to")),
                                     F.struct(F.lit(True).alias("copy"), F.col("before").alias("to"))))
    copies = copies.otherwise(F.array(F.struct(F.lit(False).alias("copy"), F.col("range").alias("to"))))
    order = Window.partitionBy("to").orderBy("copy", F.col("doc_id").asc_nulls_first(), "text")
    return (
        placed.join(F.broadcast(links), "range")
        .select("doc_id", "text", F.explode(copies).alias("c"))
        .select("doc_id", "text", "c.copy", "c.to")
        .withColumn("next_text", F.lead("text").over(order))
        .filter(~F.col("copy"))
        .select("doc_id", "text", "next_text")
    )
