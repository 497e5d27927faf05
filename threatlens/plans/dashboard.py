"""Dashboard jobs: the selection, headline figures, charts, rankings, detail and live feed.

Reports that only use incident columns read the incident table directly: the
consolidation keeps every incident row and column unchanged, so the joins would
be wasted work there. Reports that show joined summary columns read the
consolidation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.operators import live, reports
from threatlens.plans.consolidation import CONSOLIDATE_INCIDENTS_SQL, CONSOLIDATED_CTE_SQL, consolidated_plan, write_consolidated
from threatlens.session import new_output_dir, shared_dir
from threatlens.schemas import CONSOLIDATED
from threatlens.sources import tables
from threatlens.sources.feed import archive_feed, feed_scan
from threatlens.sources.parquet import partitioned_scan

# The selection of the dashboard's filter check: years, types and industries.
CHECK_YEARS = (2018, 2022)
CHECK_TYPES = ("DDoS", "Phishing", "Ransomware")
CHECK_INDUSTRIES = ("Banking", "Healthcare", "Government", "IT")


def _default_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.filter_incidents(tables.incidents(spark, tables_dir))


def _default_consolidated_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.filter_incidents(consolidated_plan(spark, tables_dir))


def filter_incidents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidated incidents of 2018-2022, three attack types and four industries."""
    return reports.filter_incidents(consolidated_plan(spark, tables_dir), CHECK_YEARS, CHECK_TYPES, CHECK_INDUSTRIES)


def headline_kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard headline figures over the default selection, with the live feed size."""
    return reports.headline_kpis(_default_selection(spark, tables_dir), tables.feed_events(spark, tables_dir))


def attack_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents and percentage share per attack type in the default selection."""
    return reports.attack_distribution(_default_selection(spark, tables_dir))


def loss_by_year_attack_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total loss per (year, attack type) in the default selection."""
    return reports.loss_by_year_attack(_default_selection(spark, tables_dir))


def incidents_by_year_attack_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident count per (year, attack type) in the default selection."""
    return reports.incidents_by_year_attack(_default_selection(spark, tables_dir))


def avg_loss_by_attack_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean loss per attack type in the default selection, smallest first."""
    return reports.avg_loss_by_attack(_default_selection(spark, tables_dir))


def incidents_by_industry_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident count per target industry in the default selection, most first."""
    return reports.incidents_by_industry(_default_selection(spark, tables_dir))


def avg_severity_by_attack_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean joined event severity per attack type in the default selection."""
    return reports.avg_severity_by_attack(_default_consolidated_selection(spark, tables_dir))


def avg_data_by_attack_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean joined compromised data per attack type in the default selection."""
    return reports.avg_data_by_attack(_default_consolidated_selection(spark, tables_dir))


def filter_domains_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The years, attack types and industries the dashboard filters offer."""
    return reports.filter_domains(tables.incidents(spark, tables_dir))


def top_countries_by_incidents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten countries with most incidents in the default selection."""
    return reports.top_countries_by_incidents(_default_selection(spark, tables_dir))


def top_countries_by_loss_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen countries with the largest total loss in the default selection."""
    return reports.top_countries_by_loss(_default_selection(spark, tables_dir))


def incident_detail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every incident of the default selection with its key figures, largest loss first."""
    return reports.incident_detail(_default_consolidated_selection(spark, tables_dir))


def latest_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen newest live-feed events, formatted for the dashboard table."""
    return live.latest_events(tables.feed_events(spark, tables_dir))


def live_kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live-feed headline metrics over the whole feed history."""
    return live.live_kpis(tables.feed_events(spark, tables_dir))


def dashboard_snapshot(
    consolidated: DataFrame,
    feed: DataFrame,
    years: tuple[int, int] | None = None,
    types: Sequence[str] | None = None,
    industries: Sequence[str] | None = None,
) -> DataFrame:
    """One dashboard refresh as a long table of (section, item, payload JSON) rows.

    The selection is applied once and aggregated once into a cube of additive
    measures, materialized by a reliable checkpoint; every chart is computed from
    that cube, so the selection is scanned once for all charts (and once more for
    the detail table). ``item`` orders the rows within a section.
    """
    selected = reports.filter_incidents(consolidated, years, types, industries)
    shared_dir(consolidated.sparkSession)
    # The cube is small (one row per year, type, industry and country present); it is
    # written once to the shared checkpoint folder and every chart reads it from there.
    cube = reports.incident_cube(selected).checkpoint()
    sections = {
        **reports.cube_charts(cube, feed),
        "incident_detail": reports.incident_detail(selected),
        "filter_domains": reports.filter_domains(consolidated),
        "latest_events": live.latest_events(feed),
        "live_kpis": live.live_kpis(feed),
    }
    parts = []
    for name, df in sections.items():
        ordered = df.select(
            F.lit(name).alias("section"),
            F.to_json(F.struct(*df.columns)).alias("payload"),
            # The reports are ordered; a global row number over each keeps that order as ``item``.
            F.monotonically_increasing_id().alias("item"),
        )
        parts.append(ordered)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("section", "item", "payload")


def dashboard_refresh(
    spark: SparkSession,
    consolidated_path: str,
    feed_path: str,
    years: tuple[int, int] | None = None,
    types: Sequence[str] | None = None,
    industries: Sequence[str] | None = None,
    feed_format: str = "csv",
) -> DataFrame:
    """One refresh over the written consolidated table and the live feed folder.

    The selection's year range and type list prune the table's Attack_Type and
    Year directories before any file is opened.
    """
    consolidated = partitioned_scan(spark, consolidated_path, CONSOLIDATED)
    return dashboard_snapshot(consolidated, feed_scan(spark, feed_path, fmt=feed_format), years, types, industries)


def archive_live_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the feed as daily history and report the headline figures of each day in it."""
    return live.daily_kpis(archive_feed(tables.feed_events(spark, tables_dir), new_output_dir(spark, "feed-history")))


def pruned_report(spark: SparkSession, table_path: str, years: tuple[int, int], types: Sequence[str]) -> DataFrame:
    """The report per year and attack type of a selection, from the consolidated table at ``table_path``.

    Only the folders of the selected years and types are opened.
    """
    return reports.yearly_attack_report(reports.filter_incidents(partitioned_scan(spark, table_path, CONSOLIDATED), years, types))


def partition_pruned_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report of DDoS and ransomware from 2020 to 2022, from a freshly written consolidated table."""
    written = write_consolidated(spark, tables_dir, new_output_dir(spark, "consolidated"))
    return pruned_report(spark, written.path, (2020, 2022), ("DDoS", "Ransomware"))


def dashboard_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole dashboard refresh over the default selection."""
    return dashboard_snapshot(consolidated_plan(spark, tables_dir), tables.feed_events(spark, tables_dir))


# Reference SQL (DuckDB, over the source tables registered as views under their names).

_SELECTED = """
selected AS (
  SELECT * FROM threat_incidents
  WHERE Year IS NOT NULL AND Attack_Type IS NOT NULL AND Target_Industry IS NOT NULL)"""


def _with_consolidated(body: str) -> str:
    return f"""{CONSOLIDATED_CTE_SQL},
selected AS (
  SELECT * FROM consolidated
  WHERE Year IS NOT NULL AND Attack_Type IS NOT NULL AND Target_Industry IS NOT NULL)
{body}"""


FILTER_INCIDENTS_SQL = _with_consolidated("""
SELECT * FROM selected
WHERE Year BETWEEN 2018 AND 2022 AND Attack_Type IN ('DDoS', 'Phishing', 'Ransomware')
  AND Target_Industry IN ('Banking', 'Healthcare', 'Government', 'IT')""")

HEADLINE_KPIS_SQL = f"""WITH {_SELECTED}
SELECT count(*) AS incidents,
       coalesce(sum(Financial_Loss_M), 0) / 1000.0 AS loss_billions,
       CAST(coalesce(sum(Affected_Users), 0) AS DOUBLE) / 1e9 AS users_billions,
       count(DISTINCT Country) AS countries,
       (SELECT count(*) FROM feed_events) AS feed_events
FROM selected"""

ATTACK_DISTRIBUTION_SQL = f"""WITH {_SELECTED}
SELECT Attack_Type, count(*) AS incidents, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM selected GROUP BY Attack_Type ORDER BY incidents DESC, Attack_Type"""

LOSS_BY_YEAR_ATTACK_SQL = f"""WITH {_SELECTED}
SELECT Year, Attack_Type, coalesce(sum(Financial_Loss_M), 0.0) AS total_loss_M
FROM selected GROUP BY Year, Attack_Type ORDER BY Year, Attack_Type"""

INCIDENTS_BY_YEAR_ATTACK_SQL = f"""WITH {_SELECTED}
SELECT Year, Attack_Type, count(*) AS incidents
FROM selected GROUP BY Year, Attack_Type ORDER BY Year, Attack_Type"""

AVG_LOSS_BY_ATTACK_SQL = f"""WITH {_SELECTED}
SELECT Attack_Type, avg(Financial_Loss_M) AS avg_loss_M
FROM selected GROUP BY Attack_Type ORDER BY avg_loss_M ASC NULLS LAST, Attack_Type"""

INCIDENTS_BY_INDUSTRY_SQL = f"""WITH {_SELECTED}
SELECT Target_Industry, count(*) AS incidents
FROM selected GROUP BY Target_Industry ORDER BY incidents DESC, Target_Industry"""

AVG_SEVERITY_BY_ATTACK_SQL = _with_consolidated("""
SELECT Attack_Type, avg(t2_avg_severity) AS avg_severity
FROM selected GROUP BY Attack_Type HAVING avg(t2_avg_severity) IS NOT NULL
ORDER BY avg_severity DESC, Attack_Type""")

AVG_DATA_BY_ATTACK_SQL = _with_consolidated("""
SELECT Attack_Type, avg(t3_avg_data_GB) AS avg_data_GB
FROM selected GROUP BY Attack_Type HAVING avg(t3_avg_data_GB) IS NOT NULL
ORDER BY avg_data_GB DESC, Attack_Type""")

FILTER_DOMAINS_SQL = """
SELECT DISTINCT dimension, value FROM (
  SELECT 'year' AS dimension, CAST(Year AS VARCHAR) AS value FROM threat_incidents
  UNION ALL SELECT 'attack_type', Attack_Type FROM threat_incidents
  UNION ALL SELECT 'industry', Target_Industry FROM threat_incidents)
WHERE value IS NOT NULL ORDER BY dimension, value"""

TOP_COUNTRIES_BY_INCIDENTS_SQL = f"""WITH {_SELECTED}
SELECT * FROM (
  SELECT Country, count(*) AS incidents FROM selected WHERE Country IS NOT NULL
  GROUP BY Country ORDER BY incidents DESC, Country LIMIT 10)
ORDER BY incidents, Country"""

TOP_COUNTRIES_BY_LOSS_SQL = f"""WITH {_SELECTED}
SELECT Country, coalesce(sum(Financial_Loss_M), 0.0) AS total_loss_M FROM selected WHERE Country IS NOT NULL
GROUP BY Country ORDER BY total_loss_M DESC, Country LIMIT 15"""

INCIDENT_DETAIL_SQL = _with_consolidated("""
SELECT incident_id, Country, Year, Attack_Type, Target_Industry, Financial_Loss_M, Affected_Users,
       t2_total_eventos, t2_avg_severity, t3_avg_data_GB
FROM selected ORDER BY Financial_Loss_M DESC NULLS LAST, incident_id""")

LATEST_EVENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC NULLS LAST, attack_type NULLS FIRST, severity NULLS FIRST,
              country NULLS FIRST, industry NULLS FIRST, data_GB NULLS FIRST, outcome NULLS FIRST,
              duration_min NULLS FIRST) AS INTEGER) AS rank,
       timestamp, strftime(timestamp, '%H:%M:%S') AS time_hms, attack_type, severity, country, industry,
       round_even(data_GB, 1) AS data_GB, outcome, duration_min
FROM feed_events
ORDER BY rank LIMIT 15"""

LIVE_KPIS_SQL = """
WITH counts AS (
  SELECT attack_type, count(*) AS n FROM feed_events WHERE attack_type IS NOT NULL GROUP BY attack_type)
SELECT count(*) AS events,
       (SELECT attack_type FROM counts ORDER BY n DESC, attack_type LIMIT 1) AS top_attack_type,
       avg(severity) AS avg_severity,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE outcome = 'Success') / count(*) END AS success_rate_pct
FROM feed_events"""


ARCHIVE_LIVE_FEED_SQL = """
WITH days AS (SELECT CAST(timestamp AS DATE) AS feed_date, * FROM feed_events),
counts AS (
  SELECT feed_date, attack_type, row_number() OVER (PARTITION BY feed_date ORDER BY count(*) DESC, attack_type) AS place
  FROM days WHERE attack_type IS NOT NULL GROUP BY feed_date, attack_type)
SELECT feed_date, count(*) AS events,
       (SELECT attack_type FROM counts WHERE place = 1 AND counts.feed_date IS NOT DISTINCT FROM days.feed_date) AS top_attack_type,
       avg(severity) AS avg_severity, 100.0 * count(*) FILTER (WHERE outcome = 'Success') / count(*) AS success_rate_pct
FROM days GROUP BY feed_date"""

PARTITION_PRUNED_REPORTS_SQL = f"""
WITH selected AS (
  SELECT * FROM ({CONSOLIDATE_INCIDENTS_SQL})
  WHERE Year BETWEEN 2020 AND 2022 AND Attack_Type IN ('DDoS', 'Ransomware') AND Target_Industry IS NOT NULL)
SELECT Year, Attack_Type, count(*) AS incidents, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct,
       coalesce(sum(Financial_Loss_M), 0) AS total_loss_M, avg(Financial_Loss_M) AS avg_loss_M,
       CAST(coalesce(sum(Affected_Users), 0) AS BIGINT) AS affected_users, count(DISTINCT Country) AS countries,
       avg(t2_avg_severity) AS avg_severity, avg(t3_avg_data_GB) AS avg_data_GB
FROM selected GROUP BY Year, Attack_Type"""
