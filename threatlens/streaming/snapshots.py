"""Per-micro-batch snapshots that stay correct when a batch is replayed.

Each batch writes its snapshot to ``<root>/batch_id=<id>/attempt=<uuid>``: a
new folder per attempt, so a replay after a failure never overwrites or
deletes anything. A replayed batch recomputes the same rows from the same
input, so any complete attempt of a batch is as good as another; readers take
the latest batch and, within it, the first attempt by name.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _with_partitions(schema: T.StructType) -> T.StructType:
    return T.StructType(
        schema.fields + [T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())]
    )


def write_snapshot(rows: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's snapshot under a fresh attempt folder."""
    rows.write.mode("errorifexists").parquet(f"{root}/batch_id={int(batch_id)}/attempt=a{uuid.uuid4().hex}")


def read_snapshots(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Every snapshot row with its ``batch_id`` and ``attempt``; empty when none was written yet."""
    full = _with_partitions(schema)
    try:
        return spark.read.schema(full).parquet(root)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], full)
        raise


def _first_attempt(snaps: DataFrame, schema: T.StructType) -> DataFrame:
    pick = snaps.select("batch_id", "attempt").distinct().orderBy(F.desc("batch_id"), F.asc("attempt")).limit(1)
    return snaps.join(pick, ["batch_id", "attempt"], "left_semi").select(*schema.fieldNames())


def latest_snapshot(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Rows of the newest batch's snapshot."""
    return _first_attempt(read_snapshots(spark, root, schema), schema)


def previous_snapshot(spark: SparkSession, root: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """Rows of batch ``batch_id - 1``'s snapshot; empty for the first batch.

    Every executed batch writes a snapshot, and a batch only runs after the one
    before it committed, so the previous snapshot is always that of ``batch_id - 1``.
    Only that batch's folder is listed, however long the stream has run.
    """
    full = _with_partitions(schema)
    path = f"{root}/batch_id={int(batch_id) - 1}"
    try:
        snaps = spark.read.schema(full).option("basePath", root).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise
    return _first_attempt(snaps, schema)
