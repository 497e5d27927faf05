"""A stored consolidated table that takes in new export files as they arrive.

The store keeps, beside the table, mergeable summaries of all events and sessions taken in so far and the names of
their files. An update reads only the new files, these summaries and the stored incidents. It writes a new version in a
folder of its own and marks it as finished at the end, so readers never see half an update and a failed one can simply
run again. Older versions stay until their owner removes them. Run one update of a store at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.operators import partials
from threatlens.operators.consolidate import enrich_with_events, enrich_with_sessions
from threatlens.operators.prepare import clean_attack_sessions, clean_security_events
from threatlens.schemas import ATTACK_SESSIONS, CONSOLIDATED, CONSOLIDATED_COLUMNS, CONSOLIDATED_PARTITIONS
from threatlens.schemas import CONSOLIDATION_ATTACK_TYPES, INCIDENTS, SECURITY_EVENTS
from threatlens.sources.csv import EVENT_HEADERS, INCIDENT_HEADERS, export_scan
from threatlens.sources.parquet import partitioned_scan, partitioned_write

FILES = "dataset string, file_name string, records long"


def _newest(spark: SparkSession, store_dir: str) -> str | None:
    """The folder of the last finished version."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{store_dir}/version-*/_finished")
    marks = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return max((mark.getPath().getParent().toString() for mark in marks), default=None)


def current_table(spark: SparkSession, store_dir: str) -> DataFrame:
    """The consolidated table as of the last finished update."""
    version = _newest(spark, store_dir)
    if version is None:
        raise FileNotFoundError(f"Nothing has been taken in at {store_dir}")
    return partitioned_scan(spark, f"{version}/table", CONSOLIDATED)


def take_in(
    incidents: DataFrame, events: DataFrame, sessions: DataFrame, store_dir: str,
    allowed: Sequence[str] = CONSOLIDATION_ATTACK_TYPES,
) -> DataFrame:
    """Add a delivery to the store and return the whole table, as if all deliveries had been consolidated at once.

    Each source has its declared columns and a ``file_name``. Records of files that the store has already are left
    out, so a delivery that comes again changes nothing.
    """
    spark = incidents.sparkSession
    before = _newest(spark, store_dir)
    number = 0 if before is None else int(before.rsplit("/", 1)[1].split("-")[1]) + 1
    version = f"{store_dir}/version-{number:09d}-{uuid.uuid4().hex}"
    delivery = {"incidents": incidents, "events": events, "sessions": sessions}
    if before is not None:
        known = spark.read.schema(FILES).parquet(f"{before}/files")
        delivery = {
            dataset: records.join(known.where(F.col("dataset") == dataset).select("file_name"), "file_name", "left_anti")
            for dataset, records in delivery.items()
        }
    named = [records.select(F.lit(dataset).alias("dataset"), "file_name") for dataset, records in delivery.items()]
    arrived = named[0].unionAll(named[1]).unionAll(named[2]).groupBy("dataset", "file_name").agg(F.count("*").alias("records"))
    arrived.write.parquet(f"{version}/files")
    files = spark.read.schema(FILES).parquet(f"{version}/files")
    if before is not None:
        if files.isEmpty():
            return current_table(spark, store_dir)
        known.write.mode("append").parquet(f"{version}/files")
        files = spark.read.schema(FILES).parquet(f"{version}/files")

    def summarized(name: str, parts: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        """The store's merged partials with those of the delivery, written to the new version."""
        if before is not None:
            parts = partials.merged(spark.read.schema(parts.schema).parquet(f"{before}/{name}").unionByName(parts), keys)
        parts.write.parquet(f"{version}/{name}")
        return spark.read.schema(parts.schema).parquet(f"{version}/{name}")

    of_events = partials.event_partials(clean_security_events(delivery["events"], allowed))
    of_sessions = partials.session_partials(clean_attack_sessions(delivery["sessions"], allowed))
    event_parts = summarized("events", of_events, partials.EVENT_KEYS)
    session_parts = summarized("sessions", of_sessions, partials.SESSION_KEYS)
    rows = delivery["incidents"].select(*INCIDENTS.fieldNames())
    if before is not None:
        rows = partitioned_scan(spark, f"{before}/table", CONSOLIDATED).select(*INCIDENTS.fieldNames()).unionByName(rows)
    n_types = max(len(allowed), 1)
    table = enrich_with_events(rows, partials.event_summary_of(event_parts), n_types)
    table = enrich_with_sessions(table, partials.session_summary_of(session_parts), n_types).select(*CONSOLIDATED_COLUMNS)
    partitioned_write(table, f"{version}/table", CONSOLIDATED_PARTITIONS)
    written = partitioned_scan(spark, f"{version}/table", CONSOLIDATED)
    wanted = files.where(F.col("dataset") == "incidents").agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0]
    if written.count() != wanted:
        raise RuntimeError(f"The updated table at {version} does not have the {wanted} incidents taken in")
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{version}/_finished")
    mark.getFileSystem(spark._jsc.hadoopConfiguration()).create(mark, False).close()
    return written


def take_in_exports(spark: SparkSession, incidents_dir: str, events_dir: str, sessions_dir: str, store_dir: str) -> DataFrame:
    """Add the files of three folders of CSV exports to the store (see ``take_in``)."""
    return take_in(
        export_scan(spark, incidents_dir, INCIDENTS, INCIDENT_HEADERS, with_file=True),
        export_scan(spark, events_dir, SECURITY_EVENTS, EVENT_HEADERS, with_file=True),
        export_scan(spark, sessions_dir, ATTACK_SESSIONS, {}, with_file=True),
        store_dir,
    )
