"""New exports: the check before they are taken in, and the stored table that they update."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from threatlens.operators.consolidate import SamplingPlan, consolidate
from threatlens.plans.exports import check_exports
from threatlens.plans.updates import current_table, take_in
from threatlens.schemas import ATTACK_SESSIONS, CONSOLIDATED_COLUMNS
from threatlens.sources import tables

# Made-up exports with values that cannot be read or used.
INCIDENTS = """incident_id,Country,Year,Attack Type,Target Industry,Financial Loss (in Million $),Number of Affected Users,\
Attack Source,Security Vulnerability Type,Defense Mechanism Used,Incident Resolution Time (in Hours)
1,UK,2020.0,ddos,IT,1.5,pending,x,y,z,3
2,"",pending, ,IT,"12,5",,x,y,z,3.5
"""
EVENTS = """Event ID,Timestamp,Source IP,Destination IP,User Agent,Attack Type,Attack Severity,Data Exfiltrated,Threat Intelligence,Response Action
EV1,2021-02-03 10:00:00,1.1.1.1,,"two
lines",DDoS,High,True,t,Blocked
EV2,2021-02-30,1.1.1.1,,a,DDoS ,High,yes,t,Blocked
EV3,,,,,,,,,
"""


def test_faults_are_counted_by_column_and_their_records_set_aside(spark, tmp_path):
    files = {"incidents": INCIDENTS, "events": EVENTS, "sessions": ",".join(ATTACK_SESSIONS.fieldNames()) + "\n"}
    for dataset, content in files.items():
        (tmp_path / dataset).mkdir()
        (tmp_path / dataset / f"{dataset}-1.csv").write_text(content)
    quarantine = str(tmp_path / "quarantine")
    counts = check_exports(spark, *[str(tmp_path / dataset) for dataset in files], quarantine).collect()
    assert [sum(r.dataset == dataset for r in counts) for dataset in files] == [11, 10, 14]
    assert {(r.dataset, r.records) for r in counts} == {("incidents", 2), ("events", 3), ("sessions", 0)}
    found = {(r.dataset, r.column_name): (r.empty, r.unreadable, r.unusable) for r in counts if r.empty + r.unreadable + r.unusable}
    assert {name: n for (dataset, name), n in found.items() if dataset == "incidents"} == {
        "Country": (1, 0, 0), "Year": (0, 1, 0), "Financial_Loss_M": (0, 1, 0), "Affected_Users": (1, 1, 0), "Resolution_Hours": (0, 1, 0)}
    assert {name: n for (dataset, name), n in found.items() if dataset == "events"} == {
        "Timestamp": (1, 0, 1), "Source_IP": (1, 0, 0), "Destination_IP": (3, 0, 0), "User_Agent": (1, 0, 0), "Attack_Type": (1, 0, 1),
        "Attack_Severity": (1, 0, 0), "Data_Exfiltrated": (1, 1, 0), "Threat_Intel": (1, 0, 0), "Response_Action": (1, 0, 0)}
    aside = spark.read.parquet(f"{quarantine}/events").collect()
    assert [(r.Event_ID, r.file_name, r.columns_at_fault) for r in aside] == [
        ("EV2", "events-1.csv", ["Timestamp", "Attack_Type", "Data_Exfiltrated"])]
    assert {r.incident_id for r in spark.read.parquet(f"{quarantine}/incidents").collect()} == {"1", "2"}


def _rows(table):
    return sorted((tuple(r) for r in table.select(*CONSOLIDATED_COLUMNS).collect()), key=repr)


def _alike(a, b):
    return math.isclose(a, b, rel_tol=1e-9) if isinstance(a, float) and isinstance(b, float) else a == b


@pytest.mark.parametrize("which,order", [("sf001", (0, 1, 2)), ("odd_dir", (2, 0, 1))])
def test_deliveries_give_the_table_of_one_consolidation(spark, request, tmp_path, which, order):
    tables_dir, store = request.getfixturevalue(which), str(tmp_path / "store")
    sources = [read(spark, tables_dir) for read in (tables.incidents, tables.security_events, tables.attack_sessions)]
    parts = [df.withColumn("file_name", F.pmod(F.xxhash64(*df.columns), F.lit(3)).cast("string")) for df in sources]
    for k in order:
        table = take_in(*[df.where(F.col("file_name") == str(k)) for df in parts], store)
    wanted = sorted(_rows(consolidate(*sources, SamplingPlan(None, None))), key=lambda r: repr(r[:11]))
    got = sorted(_rows(table), key=lambda r: repr(r[:11]))
    assert len(got) == len(wanted) and all(_alike(a, b) for g, w in zip(got, wanted) for a, b in zip(g, w))
    versions = len(list((tmp_path / "store").glob("version-*/_finished")))
    take_in(*parts, store)
    assert len(list((tmp_path / "store").glob("version-*/_finished"))) == versions == 3
    assert _rows(current_table(spark, store)) == _rows(table)


def test_an_unfinished_update_is_not_seen(spark, sf001, tmp_path):
    store = tmp_path / "store"
    with pytest.raises(FileNotFoundError):
        current_table(spark, str(store))
    incidents, events, sessions = (
        read(spark, sf001).limit(20).withColumn("file_name", F.lit("a"))
        for read in (tables.incidents, tables.security_events, tables.attack_sessions))
    take_in(incidents, events, sessions, str(store))
    (store / "version-000000001-stopped" / "table").mkdir(parents=True)
    assert current_table(spark, str(store)).count() == 20
    assert take_in(incidents.withColumn("file_name", F.lit("b")), events, sessions, str(store)).count() == 40
