"""Summaries of security events and attack sessions that enrich the incidents.

They are aggregated before the join, which keeps both joins many-to-one: the
incident fact table is never multiplied. Each is a single hash aggregate with
map-side partial aggregation, so a hot source address or attack type is
collapsed inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def event_summary(clean_events: DataFrame) -> DataFrame:
    """Per (Attack_Type, Year) of cleaned security events.

    ``t2_total_eventos`` counts non-null event ids, ``t2_avg_severity`` averages the
    scored severity words, ``t2_exfiltrations`` counts true exfiltration flags (null
    when all are null) and ``t2_unique_ips`` counts distinct source addresses.
    """
    return clean_events.groupBy("Attack_Type", "Year").agg(
        F.count("Event_ID").alias("t2_total_eventos"),
        F.avg("severity_score").alias("t2_avg_severity"),
        F.sum(F.col("Data_Exfiltrated").cast("long")).alias("t2_exfiltrations"),
        F.count_distinct("Source_IP").alias("t2_unique_ips"),
    )


def approx_unique_source_ips(clean_events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (Attack_Type, Year): HyperLogLog++ estimate of distinct source addresses.

    The sketch has a fixed size per group, so unlike an exact distinct count it
    needs no shuffle of the addresses themselves.
    """
    return clean_events.groupBy("Attack_Type", "Year").agg(
        F.approx_count_distinct("Source_IP", rsd=rsd).alias("approx_unique_ips")
    )


def session_summary(clean_sessions: DataFrame) -> DataFrame:
    """Per attack type of cleaned attack sessions, named ``Attack_Type`` for the join."""
    return clean_sessions.groupBy(F.col("attack_type").alias("Attack_Type")).agg(
        F.count("attacker_ip").alias("t3_total_sesiones"),
        F.avg("data_compromised_GB").alias("t3_avg_data_GB"),
        F.avg("attack_duration_min").alias("t3_avg_duration_min"),
        F.avg("attack_severity").alias("t3_avg_severity"),
        F.avg("response_time_min").alias("t3_avg_response_min"),
        F.count_distinct("mitigation_method").alias("t3_mitigations_count"),
    )
