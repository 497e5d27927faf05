"""Declared schemas and domain constants.

Every source is read with a declared schema: names and types never depend on
inference, so a job behaves the same on a 6k-row sample and a 100 TB export.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Attack types kept by the consolidation (exact, case-sensitive text).
CONSOLIDATION_ATTACK_TYPES = (
    "DDoS",
    "Malware",
    "Man-in-the-Middle",
    "Phishing",
    "Ransomware",
    "SQL Injection",
)

# Attack types the classifiers learn (the consolidation list without Man-in-the-Middle).
MODEL_ATTACK_TYPES = ("DDoS", "Malware", "Phishing", "Ransomware", "SQL Injection")

# Score of the security-event severity words (exact text); any other text is unscored.
SEVERITY_WORD_SCORES = {"Low": 1.0, "Medium": 2.0, "High": 3.0, "Critical": 4.0}

INCIDENTS = T.StructType(
    [
        T.StructField("incident_id", T.LongType()),
        T.StructField("Country", T.StringType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("Attack_Type", T.StringType()),
        T.StructField("Target_Industry", T.StringType()),
        T.StructField("Financial_Loss_M", T.DoubleType()),
        T.StructField("Affected_Users", T.LongType()),
        T.StructField("Attack_Source", T.StringType()),
        T.StructField("Vulnerability_Type", T.StringType()),
        T.StructField("Defense_Mechanism", T.StringType()),
        T.StructField("Resolution_Hours", T.IntegerType()),
    ]
)

SECURITY_EVENTS = T.StructType(
    [
        T.StructField("Event_ID", T.StringType()),
        T.StructField("Timestamp", T.StringType()),
        T.StructField("Source_IP", T.StringType()),
        T.StructField("Destination_IP", T.StringType()),
        T.StructField("User_Agent", T.StringType()),
        T.StructField("Attack_Type", T.StringType()),
        T.StructField("Attack_Severity", T.StringType()),
        T.StructField("Data_Exfiltrated", T.BooleanType()),
        T.StructField("Threat_Intel", T.StringType()),
        T.StructField("Response_Action", T.StringType()),
    ]
)

ATTACK_SESSIONS = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("attack_type", T.StringType()),
        T.StructField("attacker_ip", T.StringType()),
        T.StructField("data_compromised_GB", T.DoubleType()),
        T.StructField("attack_duration_min", T.IntegerType()),
        T.StructField("attack_severity", T.IntegerType()),
        T.StructField("response_time_min", T.IntegerType()),
        T.StructField("target_system", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("security_tools_used", T.StringType()),
        T.StructField("user_role", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("mitigation_method", T.StringType()),
    ]
)

SCORED_SESSIONS = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("actual", T.StringType()),
        T.StructField("predicted", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]
)

# The live feed, in file order: 8 columns written by every producer, 5 more by the log normalizer.
FEED = T.StructType(
    [
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("attack_type", T.StringType()),
        T.StructField("severity", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("data_GB", T.DoubleType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("duration_min", T.IntegerType()),
        T.StructField("src_ip", T.StringType()),
        T.StructField("dst_ip", T.StringType()),
        T.StructField("protocol", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("raw_event_type", T.StringType()),
    ]
)
FEED_COLUMNS = tuple(FEED.fieldNames())

# Normalized log events carry their source line id after the 13 feed columns, so every feed
# row can be traced back to the line it came from. Readers using FEED ignore it.
FEED_WITH_LINE = T.StructType(FEED.fields + [T.StructField("line_id", T.LongType())])

LOG_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

EVENT_SUMMARY_COLUMNS = ("t2_total_eventos", "t2_avg_severity", "t2_exfiltrations", "t2_unique_ips")
SESSION_SUMMARY_COLUMNS = (
    "t3_total_sesiones",
    "t3_avg_data_GB",
    "t3_avg_duration_min",
    "t3_avg_severity",
    "t3_avg_response_min",
    "t3_mitigations_count",
)

CONSOLIDATED = T.StructType(
    INCIDENTS.fields
    + [
        T.StructField("t2_total_eventos", T.LongType()),
        T.StructField("t2_avg_severity", T.DoubleType()),
        T.StructField("t2_exfiltrations", T.LongType()),
        T.StructField("t2_unique_ips", T.LongType()),
        T.StructField("t3_total_sesiones", T.LongType()),
        T.StructField("t3_avg_data_GB", T.DoubleType()),
        T.StructField("t3_avg_duration_min", T.DoubleType()),
        T.StructField("t3_avg_severity", T.DoubleType()),
        T.StructField("t3_avg_response_min", T.DoubleType()),
        T.StructField("t3_mitigations_count", T.LongType()),
    ]
)
CONSOLIDATED_COLUMNS = tuple(CONSOLIDATED.fieldNames())
CONSOLIDATED_PARTITIONS = ("Attack_Type", "Year")

# Numeric and categorical session features of the classifiers.
NUMERIC_FEATURES = ("data_compromised_GB", "attack_duration_min", "attack_severity", "response_time_min")
MIXED_CATEGORICAL = (
    "target_system",
    "outcome",
    "security_tools_used",
    "user_role",
    "industry",
    "mitigation_method",
)
OUTCOME_CATEGORICAL = ("attack_type", "target_system", "industry", "security_tools_used", "mitigation_method")
INDEXED_COLUMNS = (
    "attack_type",
    "target_system",
    "outcome",
    "security_tools_used",
    "user_role",
    "industry",
    "mitigation_method",
)

TABLE_SCHEMAS = {
    "threat_incidents": INCIDENTS,
    "threat_events": SECURITY_EVENTS,
    "attack_records": ATTACK_SESSIONS,
    "session_predictions": SCORED_SESSIONS,
    "feed_events": FEED,
    "log_lines": LOG_LINES,
}
