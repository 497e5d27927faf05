"""Summaries kept in parts that can be merged, so that later records are added without reading earlier ones again.

Distinct addresses and mitigation methods stay exact because each has a row of its own in the parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EVENT_KEYS = ("Attack_Type", "Year", "Source_IP")
SESSION_KEYS = ("Attack_Type", "mitigation_method")
# Measure -> summary column that holds its mean.
SESSION_MEANS = {
    "data_compromised_GB": "t3_avg_data_GB",
    "attack_duration_min": "t3_avg_duration_min",
    "attack_severity": "t3_avg_severity",
    "response_time_min": "t3_avg_response_min",
}


def event_partials(clean_events: DataFrame) -> DataFrame:
    """Counts and sums of cleaned security events for each attack type, year and source address."""
    return clean_events.groupBy(*EVENT_KEYS).agg(
        F.count("Event_ID").alias("events"),
        F.sum("severity_score").alias("severity_sum"),
        F.count("severity_score").alias("severity_n"),
        F.sum(F.col("Data_Exfiltrated").cast("long")).alias("exfiltrations"),
    )


def session_partials(clean_sessions: DataFrame) -> DataFrame:
    """Counts and sums of cleaned attack sessions for each attack type and mitigation method."""
    measures = [m for c in SESSION_MEANS for m in (F.sum(F.col(c).cast("double")).alias(f"{c}_sum"), F.count(c).alias(f"{c}_n"))]
    return clean_sessions.groupBy(F.col("attack_type").alias("Attack_Type"), "mitigation_method").agg(
        F.count("attacker_ip").alias("sessions"), *measures)


def merged(parts: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row for each key of partials from several deliveries."""
    return parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in parts.columns if c not in keys])


def _mean(measure: str) -> Column:
    return F.try_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_n"))


def event_summary_of(partials: DataFrame) -> DataFrame:
    """The summary that ``event_summary`` gives for the same events; ``partials`` must be merged."""
    return partials.groupBy("Attack_Type", "Year").agg(
        F.sum("events").alias("t2_total_eventos"),
        _mean("severity").alias("t2_avg_severity"),
        F.sum("exfiltrations").alias("t2_exfiltrations"),
        F.count("Source_IP").alias("t2_unique_ips"),
    )


def session_summary_of(partials: DataFrame) -> DataFrame:
    """The summary that ``session_summary`` gives for the same sessions; ``partials`` must be merged."""
    return partials.groupBy("Attack_Type").agg(
        F.sum("sessions").alias("t3_total_sesiones"),
        *[_mean(measure).alias(name) for measure, name in SESSION_MEANS.items()],
        F.count("mitigation_method").alias("t3_mitigations_count"),
    )
