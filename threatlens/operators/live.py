"""Live-feed metrics: the newest events table and the headline KPIs.

Both are defined over the whole feed history, so late events always count.
The KPIs reduce the feed to one row per attack type first (map-side partial
aggregation), and only those few rows meet in the final step; no feed row is
ever brought to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Tie-break order of the newest-events table after the timestamp.
LATEST_TIE_COLUMNS = ("attack_type", "severity", "country", "industry", "data_GB", "outcome", "duration_min")
LATEST_COLUMNS = ("timestamp", "attack_type", "severity", "country", "industry", "data_GB", "outcome", "duration_min")


def latest_order():
    return [F.desc_nulls_last("timestamp")] + [F.asc_nulls_first(c) for c in LATEST_TIE_COLUMNS]


def newest_rows(feed: DataFrame, k: int = 15) -> DataFrame:
    """The k newest feed rows (8 feed columns, unformatted), via a per-partition top-k."""
    return feed.select(*LATEST_COLUMNS).orderBy(*latest_order()).limit(k)


def format_latest(newest: DataFrame) -> DataFrame:
    """Number the newest rows 1..k and add display fields: HH:mm:ss time, GB to 1 decimal."""
    ranked = newest.withColumn("rank", F.row_number().over(Window.orderBy(*latest_order())).cast("int"))
    return ranked.select(
        "rank",
        "timestamp",
        F.substring(F.col("timestamp").cast("string"), 12, 8).alias("time_hms"),
        "attack_type",
        "severity",
        "country",
        "industry",
        F.bround("data_GB", 1).alias("data_GB"),
        "outcome",
        "duration_min",
    ).orderBy("rank")


def latest_events(feed: DataFrame, k: int = 15) -> DataFrame:
    """The k newest feed events for the dashboard table (the window runs over k rows only)."""
    return format_latest(newest_rows(feed, k))


def kpi_partials(feed: DataFrame, *by: str) -> DataFrame:
    """Per attack type (and ``by``): rows, severity sum and count, and 'Success' rows.

    These partial sums combine by addition, so they can be kept up to date
    incrementally by a stream and merged into :func:`kpis_from_partials`.
    """
    return feed.groupBy(*by, "attack_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.col("severity").cast("long")).alias("severity_sum"),
        F.count("severity").alias("severity_n"),
        F.count(F.when(F.col("outcome") == "Success", 1)).alias("successes"),
    )


def kpis_from_partials(partials: DataFrame, *by: str) -> DataFrame:
    """One KPI row, or one for each group ``by``: events, most frequent type (ties to the smallest text), mean severity, success %."""
    top_key = F.when(F.col("attack_type").isNotNull(), F.struct((-F.col("events")).alias("n"), F.col("attack_type")))
    agg = partials.groupBy(*by).agg(
        F.sum("events").alias("events"),
        F.min_by("attack_type", top_key).alias("top_attack_type"),
        F.sum("severity_sum").alias("severity_sum"),
        F.sum("severity_n").alias("severity_n"),
        F.sum("successes").alias("successes"),
    )
    events = F.coalesce(F.col("events"), F.lit(0)).cast("long")
    return agg.select(
        *by,
        events.alias("events"),
        F.col("top_attack_type"),
        F.try_divide(F.col("severity_sum").cast("double"), F.nullif(F.col("severity_n"), F.lit(0))).alias("avg_severity"),
        F.try_divide(F.col("successes") * 100.0, F.nullif(events, F.lit(0))).alias("success_rate_pct"),
    )


def live_kpis(feed: DataFrame) -> DataFrame:
    """Live headline metrics over the whole feed history."""
    return kpis_from_partials(kpi_partials(feed))


def daily_kpis(history: DataFrame) -> DataFrame:
    """The headline metrics of each ``feed_date``; events without a time form a day of their own, null."""
    return kpis_from_partials(kpi_partials(history, "feed_date"), "feed_date")
