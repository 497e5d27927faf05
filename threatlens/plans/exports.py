"""Jobs over folders of CSV exports: one folder each of incidents, security events and attack sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from threatlens.operators.consolidate import SamplingPlan, consolidate
from threatlens.operators.features import MIXED
from threatlens.operators.models import classify_sessions
from threatlens.operators.prepare import field_faults
from threatlens.plans.consolidation import Consolidation, write_audited
from threatlens.schemas import ATTACK_SESSIONS, INCIDENTS, SECURITY_EVENTS
from threatlens.sources.csv import EVENT_HEADERS, INCIDENT_HEADERS, export_scan, export_texts


def incidents_and_events(spark: SparkSession, incidents_dir: str, events_dir: str) -> DataFrame:
    """Every exported incident and event in one table; ``dataset`` tells them apart.

    Columns that only the other source has are null.
    """
    incidents = export_scan(spark, incidents_dir, INCIDENTS, INCIDENT_HEADERS)
    events = export_scan(spark, events_dir, SECURITY_EVENTS, EVENT_HEADERS)
    return incidents.select(F.lit("incidents").alias("dataset"), "*").unionByName(
        events.select(F.lit("events").alias("dataset"), "*"), allowMissingColumns=True
    )


def classify_exports(spark: SparkSession, sessions_dir: str, model_path: str) -> DataFrame:
    """Attack types of newly exported sessions, as the forest saved at ``model_path`` predicts them."""
    return classify_sessions(export_scan(spark, sessions_dir, ATTACK_SESSIONS, {}), model_path, MIXED)


def consolidate_exports(
    spark: SparkSession, incidents_dir: str, events_dir: str, sessions_dir: str, out_path: str,
    sampling: SamplingPlan = SamplingPlan(event_fraction=None, session_rows=None), mode: str = "errorifexists",
) -> Consolidation:
    """Consolidate the exports into a partitioned table at ``out_path``, by default without sampling."""
    incidents = export_scan(spark, incidents_dir, INCIDENTS, INCIDENT_HEADERS)
    events = export_scan(spark, events_dir, SECURITY_EVENTS, EVENT_HEADERS)
    sessions = export_scan(spark, sessions_dir, ATTACK_SESSIONS, {})
    return write_audited(consolidate(incidents, events, sessions, sampling), incidents, out_path, mode)


CHECKED = "dataset string, column_name string, records long, empty long, unreadable long, unusable long"


def check_exports(spark: SparkSession, incidents_dir: str, events_dir: str, sessions_dir: str, quarantine_dir: str) -> DataFrame:
    """Count each column's empty, unreadable and unusable fields in new exports, and set the affected records aside.

    Unreadable fields would become null; unusable ones make the consolidation leave the record out. Such records are
    written as text to ``quarantine_dir``, in a table for each source, with their ``file_name`` and
    ``columns_at_fault``. The counts are taken while that table is written, so each file is read once.
    """
    sources = {
        "incidents": (incidents_dir, INCIDENTS, INCIDENT_HEADERS, None, None),
        "events": (events_dir, SECURITY_EVENTS, EVENT_HEADERS, "Attack_Type", "Timestamp"),
        "sessions": (sessions_dir, ATTACK_SESSIONS, {}, "attack_type", "timestamp"),
    }
    rows = []
    for dataset, (folder, schema, headers, type_column, time_column) in sources.items():
        texts = export_texts(spark, folder, schema, headers)
        faults = field_faults(schema, type_column, time_column)
        counts = Observation()
        counted = [F.count_if(fault).alias(f"{kind} {name}") for name, kinds in faults.items() for kind, fault in kinds.items()]
        at_fault = F.array_compact(F.array(*[
            F.when(kinds["unreadable"] | kinds["unusable"], F.lit(name)) for name, kinds in faults.items()]))
        marked = texts.observe(counts, F.count("*").alias("records"), *counted).withColumn("columns_at_fault", at_fault)
        marked.where(F.size("columns_at_fault") > 0).write.parquet(f"{quarantine_dir}/{dataset}")
        found = counts.get
        rows += [(dataset, name, found["records"], *[found[f"{kind} {name}"] for kind in kinds]) for name, kinds in faults.items()]
    return spark.createDataFrame(rows, CHECKED)
