"""Consolidation jobs: read the three security sources, consolidate, write and audit.

Each ``*_job(spark, tables_dir)`` function reads the dataset folder's tables
with their declared schemas and returns a lazy DataFrame; only the jobs that
write (the consolidated table) run Spark actions themselves.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.functions.columns import seeded_hash_fraction, year_from_text
from threatlens.operators import reports
from threatlens.operators.consolidate import SamplingPlan, consolidate, join_coverage, summarize_events, summarize_sessions
from threatlens.operators.prepare import clean_attack_sessions, clean_security_events, keep_attack_types
from threatlens.operators.sampling import sample_exact, sample_fraction
from threatlens.operators.summaries import approx_unique_source_ips, event_summary
from threatlens.schemas import CONSOLIDATED, CONSOLIDATED_PARTITIONS, CONSOLIDATION_ATTACK_TYPES
from threatlens.session import new_output_dir
from threatlens.sources import tables
from threatlens.sources.parquet import materialize_if_absent, partitioned_scan, partitioned_write

log = logging.getLogger(__name__)


def consolidated_plan(spark: SparkSession, tables_dir: str, sampling: SamplingPlan = SamplingPlan()) -> DataFrame:
    """The lazy consolidation of a dataset folder (nothing is written)."""
    return consolidate(
        tables.incidents(spark, tables_dir),
        tables.security_events(spark, tables_dir),
        tables.attack_sessions(spark, tables_dir),
        sampling,
    )


@dataclass
class Consolidation:
    """A written consolidated table: where it is, its rows as read back, and its audit."""

    path: str
    table: DataFrame
    coverage: dict


def write_consolidated(
    spark: SparkSession,
    tables_dir: str,
    out_path: str,
    sampling: SamplingPlan = SamplingPlan(),
    mode: str = "errorifexists",
) -> Consolidation:
    """Consolidate, write Parquet partitioned by type then year, read back and audit.

    An existing table at ``out_path`` is an error unless the caller passes
    ``mode="overwrite"`` to replace it. The read-back row count must equal the
    incident count, otherwise the write is reported as broken. Coverage is
    computed from the written table, so the join runs once.
    """
    return write_audited(consolidated_plan(spark, tables_dir, sampling), tables.incidents(spark, tables_dir), out_path, mode)


def write_audited(plan: DataFrame, incidents: DataFrame, out_path: str, mode: str = "errorifexists") -> Consolidation:
    """Write the consolidation ``plan`` of ``incidents``, read it back and compare the row counts."""
    partitioned_write(plan, out_path, CONSOLIDATED_PARTITIONS, mode)
    written = partitioned_scan(plan.sparkSession, out_path, CONSOLIDATED)
    coverage = join_coverage(written, incidents).first().asDict()
    if coverage["output_rows"] != coverage["incident_rows"]:
        raise RuntimeError(f"consolidated rows {coverage['output_rows']} != incident rows {coverage['incident_rows']}")
    log.info("join coverage: %s", coverage)
    return Consolidation(out_path, written, coverage)


def consolidate_incidents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidate into a fresh partitioned Parquet table and serve it as read back."""
    return write_consolidated(spark, tables_dir, new_output_dir(spark, "consolidated")).table


def ensure_consolidated(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Build the consolidated table at ``out_path`` only if nothing is there, then serve it."""
    return materialize_if_absent(
        spark, consolidated_plan(spark, tables_dir), out_path, CONSOLIDATED_PARTITIONS, CONSOLIDATED
    )


def ensure_consolidated_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the consolidated table in a fresh location (nothing exists there yet) and serve it."""
    return ensure_consolidated(spark, tables_dir, new_output_dir(spark, "consolidated"))


def clean_threat_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Security events of the consolidation types with a readable year, plus the scored severity word."""
    return clean_security_events(tables.security_events(spark, tables_dir))


def clean_attack_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attack sessions of the consolidation types whose timestamp yields a year, with that year."""
    return clean_attack_sessions(tables.attack_sessions(spark, tables_dir))


def sample_fraction_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seeded 25% Bernoulli sample of the cleaned security events."""
    return sample_fraction(clean_threat_events_job(spark, tables_dir), 0.25, 42, key="Event_ID")


def sample_exact_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact seeded draw of 6000 allowed-type attack sessions."""
    allowed = keep_attack_types(tables.attack_sessions(spark, tables_dir), "attack_type", CONSOLIDATION_ATTACK_TYPES)
    return sample_exact(allowed, 6000, 42, key="session_id")


def event_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (type, year) summary of the sampled security events, as joined onto incidents."""
    return summarize_events(tables.security_events(spark, tables_dir), SamplingPlan(), CONSOLIDATION_ATTACK_TYPES)


def event_summary_all_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event summary with sampling switched off, over every cleaned event."""
    return event_summary(clean_threat_events_job(spark, tables_dir))


def session_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per type summary of the drawn attack sessions, as joined onto incidents."""
    return summarize_sessions(tables.attack_sessions(spark, tables_dir), SamplingPlan(), CONSOLIDATION_ATTACK_TYPES)


def approx_unique_source_ips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct source addresses per (type, year) over every cleaned event."""
    return approx_unique_source_ips(clean_threat_events_job(spark, tables_dir))


def join_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the consolidation: output against incident rows and how many rows found summaries."""
    return join_coverage(consolidated_plan(spark, tables_dir), tables.incidents(spark, tables_dir))


def impact_by_attack_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean loss and total affected users per attack type."""
    # Consolidation keeps every incident row and column, so this report reads incidents directly.
    return reports.impact_by_attack(tables.incidents(spark, tables_dir))


def yearly_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total loss and incident count per year."""
    return reports.yearly_totals(tables.incidents(spark, tables_dir))


def severity_vs_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident-weighted mean event severity and compromised data per attack type."""
    return reports.severity_vs_data(consolidated_plan(spark, tables_dir))


def incident_preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five consolidated rows with the smallest incident id, in the batch's preview columns."""
    return reports.preview(consolidated_plan(spark, tables_dir))


def consolidated_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the consolidated table as written and read back."""
    written = write_consolidated(spark, tables_dir, new_output_dir(spark, "consolidated")).table
    return reports.dataset_profile(written, CONSOLIDATED_PARTITIONS)


def stage_counts(
    incidents: DataFrame, events: DataFrame, sessions: DataFrame, sampling: SamplingPlan = SamplingPlan()
) -> DataFrame:
    """Rows left after each step of the consolidation inputs: (source, step, rows).

    Each source is counted in one pass with conditional counts; the session draw
    is counted on its (bounded) result.
    """
    allowed = list(CONSOLIDATION_ATTACK_TYPES)
    ev_type = F.col("Attack_Type").isin(allowed)
    ev_year = ev_type & year_from_text("Timestamp").isNotNull()
    ev_sample = ev_year
    if sampling.event_fraction is not None:
        ev_sample = ev_year & (seeded_hash_fraction("fraction", sampling.seed, "Event_ID") < F.lit(sampling.event_fraction))
    ev = events.agg(
        F.count(F.lit(1)).alias("read"),
        F.count(F.when(ev_type, 1)).alias("allowed_type"),
        F.count(F.when(ev_year, 1)).alias("readable_year"),
        F.count(F.when(ev_sample, 1)).alias("sampled"),
    )
    ses = sessions.agg(
        F.count(F.lit(1)).alias("read"), F.count(F.when(F.col("attack_type").isin(allowed), 1)).alias("allowed_type")
    )
    drawn = sample_exact(keep_attack_types(sessions, "attack_type", allowed), sampling.session_rows, sampling.seed)
    drawn_counts = drawn.agg(
        F.count(F.lit(1)).alias("drawn"), F.count(F.when(year_from_text("timestamp").isNotNull(), 1)).alias("readable_year")
    )
    inc = incidents.agg(F.count(F.lit(1)).alias("read"))

    def long(df: DataFrame, source: str) -> DataFrame:
        return df.unpivot([], df.columns, "step", "rows").select(
            F.lit(source).alias("source"), "step", F.col("rows").cast("long").alias("rows")
        )

    return (
        long(inc, "threat_incidents")
        .unionByName(long(ev, "threat_events"))
        .unionByName(long(ses, "attack_records"))
        .unionByName(long(drawn_counts, "attack_records"))
    )


def consolidation_stage_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows left after each step of preparing the three consolidation inputs."""
    return stage_counts(
        tables.incidents(spark, tables_dir),
        tables.security_events(spark, tables_dir),
        tables.attack_sessions(spark, tables_dir),
    )


# Reference SQL (DuckDB, over the source tables registered as views under their names).
# Each states what the job of the same name returns, so tests can compare the two.

_CLEAN_EVENTS_SQL = r"""
clean_events AS (
  SELECT * FROM (
    SELECT *,
           CAST(CASE WHEN regexp_full_match(Timestamp,
                  '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z?)?')
                THEN year(try_strptime(substr(Timestamp, 1, 10), '%Y-%m-%d')) END AS INTEGER) AS Year,
           CAST(CASE Attack_Severity WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3
                WHEN 'Critical' THEN 4 END AS DOUBLE) AS severity_score
    FROM threat_events
    WHERE Attack_Type IN ('DDoS', 'Malware', 'Man-in-the-Middle', 'Phishing', 'Ransomware', 'SQL Injection'))
  WHERE Year IS NOT NULL)"""

_EVENT_SUMMARY_SELECT = """
  SELECT Attack_Type, Year,
         count(Event_ID) AS t2_total_eventos,
         avg(severity_score) AS t2_avg_severity,
         CAST(sum(CAST(Data_Exfiltrated AS INTEGER)) AS BIGINT) AS t2_exfiltrations,
         count(DISTINCT Source_IP) AS t2_unique_ips"""

_SAMPLED_EVENTS_SQL = """
sampled_events AS (
  SELECT * FROM clean_events WHERE substr(md5('fraction:42:' || Event_ID), 1, 1) < '4')"""

_DRAWN_SESSIONS_SQL = """
drawn_sessions AS (
  SELECT * FROM attack_records
  WHERE attack_type IN ('DDoS', 'Malware', 'Man-in-the-Middle', 'Phishing', 'Ransomware', 'SQL Injection')
  ORDER BY md5('exact:42:' || CAST(session_id AS VARCHAR)), session_id, timestamp NULLS FIRST,
           attack_type NULLS FIRST, attacker_ip NULLS FIRST, data_compromised_GB NULLS FIRST,
           attack_duration_min NULLS FIRST, attack_severity NULLS FIRST, response_time_min NULLS FIRST,
           target_system NULLS FIRST, outcome NULLS FIRST, security_tools_used NULLS FIRST,
           user_role NULLS FIRST, industry NULLS FIRST, mitigation_method NULLS FIRST
  LIMIT 6000)"""

_SESSION_SUMMARY_SQL = r"""
session_summary AS (
  SELECT attack_type AS Attack_Type,
         count(attacker_ip) AS t3_total_sesiones,
         avg(data_compromised_GB) AS t3_avg_data_GB,
         avg(attack_duration_min) AS t3_avg_duration_min,
         avg(attack_severity) AS t3_avg_severity,
         avg(response_time_min) AS t3_avg_response_min,
         count(DISTINCT mitigation_method) AS t3_mitigations_count
  FROM drawn_sessions
  WHERE regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z?)?')
    AND try_strptime(substr(timestamp, 1, 10), '%Y-%m-%d') IS NOT NULL
  GROUP BY attack_type)"""

CONSOLIDATED_CTE_SQL = f"""
WITH {_CLEAN_EVENTS_SQL},{_SAMPLED_EVENTS_SQL},
event_summary AS ({_EVENT_SUMMARY_SELECT} FROM sampled_events GROUP BY Attack_Type, Year),{_DRAWN_SESSIONS_SQL},{_SESSION_SUMMARY_SQL},
consolidated AS (
  SELECT i.*, e.t2_total_eventos, e.t2_avg_severity, e.t2_exfiltrations, e.t2_unique_ips,
         s.t3_total_sesiones, s.t3_avg_data_GB, s.t3_avg_duration_min, s.t3_avg_severity,
         s.t3_avg_response_min, s.t3_mitigations_count
  FROM threat_incidents i
  LEFT JOIN event_summary e ON i.Attack_Type = e.Attack_Type AND i.Year = e.Year
  LEFT JOIN session_summary s ON i.Attack_Type = s.Attack_Type)"""

CLEAN_THREAT_EVENTS_SQL = f"WITH {_CLEAN_EVENTS_SQL} SELECT * FROM clean_events"

SAMPLE_FRACTION_EVENTS_SQL = f"WITH {_CLEAN_EVENTS_SQL},{_SAMPLED_EVENTS_SQL} SELECT * FROM sampled_events"

CLEAN_ATTACK_SESSIONS_SQL = r"""
SELECT * FROM (
  SELECT *, CAST(CASE WHEN regexp_full_match(timestamp,
                 '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z?)?')
               THEN year(try_strptime(substr(timestamp, 1, 10), '%Y-%m-%d')) END AS INTEGER) AS Year
  FROM attack_records
  WHERE attack_type IN ('DDoS', 'Malware', 'Man-in-the-Middle', 'Phishing', 'Ransomware', 'SQL Injection'))
WHERE Year IS NOT NULL"""

SAMPLE_EXACT_SESSIONS_SQL = f"WITH {_DRAWN_SESSIONS_SQL} SELECT * FROM drawn_sessions"

EVENT_SUMMARY_SQL = f"""WITH {_CLEAN_EVENTS_SQL},{_SAMPLED_EVENTS_SQL}
{_EVENT_SUMMARY_SELECT} FROM sampled_events GROUP BY Attack_Type, Year"""

EVENT_SUMMARY_ALL_ROWS_SQL = f"""WITH {_CLEAN_EVENTS_SQL}
{_EVENT_SUMMARY_SELECT} FROM clean_events GROUP BY Attack_Type, Year"""

SESSION_SUMMARY_SQL = f"WITH {_DRAWN_SESSIONS_SQL},{_SESSION_SUMMARY_SQL} SELECT * FROM session_summary"

CONSOLIDATE_INCIDENTS_SQL = f"{CONSOLIDATED_CTE_SQL} SELECT * FROM consolidated"

JOIN_COVERAGE_SQL = f"""{CONSOLIDATED_CTE_SQL}
SELECT count(*) AS output_rows,
       (SELECT count(*) FROM threat_incidents) AS incident_rows,
       count(t2_total_eventos) AS t2_matched,
       100.0 * count(t2_total_eventos) / nullif(count(*), 0) AS t2_match_pct,
       count(t3_total_sesiones) AS t3_matched,
       100.0 * count(t3_total_sesiones) / nullif(count(*), 0) AS t3_match_pct
FROM consolidated"""

IMPACT_BY_ATTACK_SQL = """
SELECT Attack_Type, avg(Financial_Loss_M) AS avg_loss_M, CAST(sum(Affected_Users) AS BIGINT) AS total_afectados
FROM threat_incidents GROUP BY Attack_Type ORDER BY avg_loss_M DESC NULLS LAST"""

YEARLY_TOTALS_SQL = """
SELECT Year, sum(Financial_Loss_M) AS total_loss_M, count(*) AS incidentes
FROM threat_incidents GROUP BY Year ORDER BY Year NULLS FIRST"""

SEVERITY_VS_DATA_SQL = f"""{CONSOLIDATED_CTE_SQL}
SELECT Attack_Type, avg(t2_avg_severity) AS severidad_eventos, avg(t3_avg_data_GB) AS datos_comprometidos_GB
FROM consolidated GROUP BY Attack_Type ORDER BY Attack_Type NULLS FIRST"""

INCIDENT_PREVIEW_SQL = f"""{CONSOLIDATED_CTE_SQL}
SELECT incident_id, Country, Year, Attack_Type, Financial_Loss_M, t2_total_eventos, t2_avg_severity, t3_avg_data_GB
FROM consolidated
ORDER BY incident_id, Country NULLS FIRST, Year NULLS FIRST, Attack_Type NULLS FIRST, Financial_Loss_M NULLS FIRST,
         t2_total_eventos NULLS FIRST, t2_avg_severity NULLS FIRST, t3_avg_data_GB NULLS FIRST
LIMIT 5"""

CONSOLIDATED_PROFILE_SQL = """
SELECT count(*) AS row_count, CAST(21 AS INTEGER) AS column_count,
       count(DISTINCT (coalesce(Attack_Type, '<null>'), coalesce(CAST(Year AS VARCHAR), '<null>'))) AS partition_count
FROM threat_incidents"""

CONSOLIDATION_STAGE_COUNTS_SQL = f"""
WITH {_CLEAN_EVENTS_SQL},{_SAMPLED_EVENTS_SQL},{_DRAWN_SESSIONS_SQL}
SELECT 'threat_incidents' AS source, 'read' AS step, count(*) AS rows FROM threat_incidents
UNION ALL SELECT 'threat_events', 'read', count(*) FROM threat_events
UNION ALL SELECT 'threat_events', 'allowed_type', count(*) FROM threat_events
  WHERE Attack_Type IN ('DDoS', 'Malware', 'Man-in-the-Middle', 'Phishing', 'Ransomware', 'SQL Injection')
UNION ALL SELECT 'threat_events', 'readable_year', count(*) FROM clean_events
UNION ALL SELECT 'threat_events', 'sampled', count(*) FROM sampled_events
UNION ALL SELECT 'attack_records', 'read', count(*) FROM attack_records
UNION ALL SELECT 'attack_records', 'allowed_type', count(*) FROM attack_records
  WHERE attack_type IN ('DDoS', 'Malware', 'Man-in-the-Middle', 'Phishing', 'Ransomware', 'SQL Injection')
UNION ALL SELECT 'attack_records', 'drawn', count(*) FROM drawn_sessions
UNION ALL SELECT 'attack_records', 'readable_year', count(*) FROM drawn_sessions
  WHERE regexp_full_match(timestamp, '\\d{{4}}-\\d{{2}}-\\d{{2}}([ T]([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d(\\.\\d+)?Z?)?')
    AND try_strptime(substr(timestamp, 1, 10), '%Y-%m-%d') IS NOT NULL"""
