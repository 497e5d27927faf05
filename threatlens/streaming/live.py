"""Live-feed metrics kept current while feed events stream in.

Late events always count: there is no watermark, and every result covers the
whole history. The KPI stream keeps one state row per attack type (partial
sums), so its state is bounded by the number of types, not of events. The
newest-events stream keeps only the previous top k in its snapshots and merges
each micro-batch's own distributed top k into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from threatlens.operators.live import LATEST_COLUMNS, format_latest, kpi_partials, kpis_from_partials, newest_rows
from threatlens.schemas import FEED
from threatlens.streaming.snapshots import latest_snapshot, previous_snapshot, write_snapshot

KPI_SCHEMA = T.StructType(
    [
        T.StructField("events", T.LongType()),
        T.StructField("top_attack_type", T.StringType()),
        T.StructField("avg_severity", T.DoubleType()),
        T.StructField("success_rate_pct", T.DoubleType()),
    ]
)
# Snapshot rows of the newest-events stream: the 8 displayed feed columns, unformatted.
NEWEST_SCHEMA = T.StructType([FEED[c] for c in LATEST_COLUMNS])


def _start(writer, trigger: dict | None) -> StreamingQuery:
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def stream_live_kpis(feed_stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the live KPIs current: per-type partial sums in state, one KPI snapshot per batch."""

    def publish(partials: DataFrame, batch_id: int) -> None:
        write_snapshot(kpis_from_partials(partials), out_dir, batch_id)

    writer = (
        kpi_partials(feed_stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    return _start(writer, trigger)


def current_live_kpis(spark: SparkSession, out_dir: str) -> DataFrame:
    """The KPI row of the newest committed micro-batch."""
    return latest_snapshot(spark, out_dir, KPI_SCHEMA)


def stream_latest_events(
    feed_stream: DataFrame, out_dir: str, checkpoint: str, k: int = 15, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the k newest events current: top k of (previous snapshot + this batch), per batch."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = previous_snapshot(spark, out_dir, NEWEST_SCHEMA, batch_id)
        merged = newest_rows(batch, k).unionByName(previous)
        write_snapshot(newest_rows(merged, k), out_dir, batch_id)

    writer = feed_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _start(writer, trigger)


def current_latest_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest events of the latest committed micro-batch, ranked and formatted for display."""
    return format_latest(latest_snapshot(spark, out_dir, NEWEST_SCHEMA))
