"""Raw log text: folders of JSON-lines files read as a table or a stream of lines.

Each line keeps the file it came from. In a batch read ``line_id`` is unique
within that read (Spark's monotonically increasing id); a stream would restart
those ids in every micro-batch, so streamed lines carry no id. ``line_no`` is
not known to a split, distributed text read and is left null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _lines(df: DataFrame) -> DataFrame:
    line_id = F.lit(None).cast("long") if df.isStreaming else F.monotonically_increasing_id()
    return df.select(
        line_id.alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("long").alias("line_no"),
        F.col("value"),
    )


def log_text_scan(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """Every line of the text files under ``path`` (optionally matching a glob ``pattern``)."""
    reader = spark.read.option("pathGlobFilter", pattern) if pattern else spark.read
    return _lines(reader.text(path))


def log_text_stream(spark: SparkSession, path: str, pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of finished files as they appear in the folder ``path``."""
    reader = spark.readStream
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _lines(reader.text(path))
