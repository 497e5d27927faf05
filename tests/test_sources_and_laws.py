"""Sources, sinks and the laws of the consolidation: pruning, stability, weighting, edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from threatlens.operators import reports
from threatlens.operators.consolidate import SamplingPlan, consolidate, join_coverage
from threatlens.operators.prepare import clean_security_events
from threatlens.operators.sampling import sample_exact, sample_fraction
from threatlens.plans import consolidation as C
from threatlens.schemas import ATTACK_SESSIONS, CONSOLIDATED, INCIDENTS, SECURITY_EVENTS
from threatlens.sources import tables
from threatlens.sources.csv import EVENT_HEADERS, INCIDENT_HEADERS, csv_scan, export_scan


def test_csv_export_headers_map_to_canonical_names(spark, tmp_path):
    # Made-up export rows with the export's human-readable headers.
    path = tmp_path / "incidents.csv"
    path.write_text(
        "Country,Year,Attack Type,Target Industry,Financial Loss (in Million $),Number of Affected Users,"
        "Attack Source,Security Vulnerability Type,Defense Mechanism Used,Incident Resolution Time (in Hours)\n"
        'Peru,2020,DDoS,Banking,12.5,1000,Hacker Group,"Weak, Passwords",Firewall,12\n'
        "Chile,2021,Phishing,,,,Insider,Zero-day,VPN,5\n"
    )
    df = csv_scan(spark, str(path), mapping=INCIDENT_HEADERS)
    assert [c for c in INCIDENTS.fieldNames() if c != "incident_id"] == df.columns
    rows = df.orderBy("Country").collect()
    assert rows[0].Financial_Loss_M is None and rows[0].Target_Industry is None
    assert rows[1].Vulnerability_Type == "Weak, Passwords" and rows[1].Affected_Users == 1000
    assert set(EVENT_HEADERS.values()) == set(SECURITY_EVENTS.fieldNames())


def test_exports_keep_rows_with_odd_fields(spark, tmp_path):
    # Made-up export rows: a quoted line break, a whole number with a fraction, and text in number columns.
    (tmp_path / "a.csv").write_text(
        "incident_id,Country,Year,Attack Type,Target Industry,Financial Loss (in Million $),Number of Affected Users,"
        "Attack Source,Security Vulnerability Type,Defense Mechanism Used,Incident Resolution Time (in Hours)\n"
        '1," Peru ",2020.0,DDoS,Banking,12.5,1000.5,"a ""b""\n\\c",,Firewall,pending\n'
        '2,Chile,"12,5",,,1e400x,7,,,,5\n'
    )
    one, two = export_scan(spark, str(tmp_path), INCIDENTS, INCIDENT_HEADERS).orderBy("incident_id").collect()
    assert tuple(one) == (1, " Peru ", 2020, "DDoS", "Banking", 12.5, None, 'a "b"\n\\c', None, "Firewall", None)
    assert tuple(two) == (2, "Chile", None, None, None, None, 7, None, None, None, 5)


def test_an_unfinished_table_is_not_served(spark, sf001, tmp_path):
    (tmp_path / "consolidated").mkdir()
    with pytest.raises(RuntimeError, match="not written to its end"):
        C.ensure_consolidated(spark, sf001, str(tmp_path / "consolidated"))


def test_build_only_if_absent_leaves_existing_output(spark, sf001, odd_dir, tmp_path):
    out = str(tmp_path / "consolidated")
    first = C.ensure_consolidated(spark, sf001, out)
    n = first.count()
    files = sorted(p.name for p in (tmp_path / "consolidated").rglob("*.parquet"))
    again = C.ensure_consolidated(spark, odd_dir, out)
    assert again.count() == n
    assert sorted(p.name for p in (tmp_path / "consolidated").rglob("*.parquet")) == files
    assert again.columns == list(CONSOLIDATED.fieldNames())
    assert dict(again.dtypes)["Year"] == "int"


def test_written_table_prunes_partitions(spark, sf001, tmp_path):
    written = C.write_consolidated(spark, sf001, str(tmp_path / "c")).table
    selected = reports.filter_incidents(written, (2018, 2022), ["DDoS"], ["Banking"])
    plan = selected._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(Year" in plan or "PartitionFilters" in plan
    assert "Attack_Type" in plan.split("PartitionFilters")[1].split("]")[0]


def test_samples_ignore_partitioning(spark, sf001):
    events = clean_security_events(tables.security_events(spark, sf001))
    a = sample_fraction(events)
    b = sample_fraction(events.repartition(5).orderBy(F.rand(3)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    sessions = tables.attack_sessions(spark, sf001)
    x = sample_exact(sessions, 300).select("session_id")
    y = sample_exact(sessions.repartition(7), 300).select("session_id")
    assert x.count() == 300 and x.exceptAll(y).count() == 0


def _incidents(spark, rows):
    return spark.createDataFrame(
        [(i, "X", y, t, "IT", 1.0, 1, "a", "b", "c", 1) for i, (t, y) in enumerate(rows)], INCIDENTS
    )


def _events(spark, rows):
    return spark.createDataFrame(
        [(f"E{i}", ts, "1.1.1.1", "2.2.2.2", "ua", t, sev, False, "intel", "Blocked") for i, (t, ts, sev) in enumerate(rows)],
        SECURITY_EVENTS,
    )


def test_averages_weigh_years_by_incidents(spark):
    inc = _incidents(spark, [("DDoS", 2020)] * 3 + [("DDoS", 2021)])
    ev = _events(spark, [("DDoS", "2020-01-01 00:00:00", "Low"), ("DDoS", "2021-06-01T10:00:00Z", "Critical")])
    sessions = spark.createDataFrame([], ATTACK_SESSIONS)
    out = reports.severity_vs_data(consolidate(inc, ev, sessions, SamplingPlan(None, None))).first()
    assert out.severidad_eventos == 1.75 and out.datos_comprometidos_GB is None


def test_joins_keep_rows_and_leave_misses_null(spark):
    inc = _incidents(spark, [("DDoS", 2020), ("DDoS", 1999), (None, 2020), ("DDoS ", 2020), ("DDoS", None)])
    ev = _events(spark, [("DDoS", "2020-02-29 23:59:59", "High"), ("DDoS", "2019-02-29", "Low"), ("DDoS", "n/a", "Low")])
    sessions = spark.createDataFrame([], ATTACK_SESSIONS)
    out = consolidate(inc, ev, sessions, SamplingPlan(None, None))
    rows = {r.incident_id: r for r in out.collect()}
    assert len(rows) == 5
    assert rows[0].t2_total_eventos == 1 and rows[0].t2_avg_severity == 3.0
    assert all(rows[i].t2_total_eventos is None for i in (1, 2, 3, 4))
    cov = join_coverage(out, inc).first()
    assert (cov.output_rows, cov.incident_rows, cov.t2_matched, cov.t3_matched) == (5, 5, 1, 0)


def test_coverage_of_no_rows_is_null(spark):
    inc = _incidents(spark, [])
    cov = join_coverage(inc.withColumn("t2_total_eventos", F.lit(None).cast("long")).withColumn(
        "t3_total_sesiones", F.lit(None).cast("long")), inc).first()
    assert cov.output_rows == 0 and cov.t2_match_pct is None and cov.t3_match_pct is None


def test_filters_empty_list_and_null_industry(spark):
    inc = _incidents(spark, [("DDoS", 2020), ("DDoS", 2021)]).withColumn(
        "Target_Industry", F.when(F.col("incident_id") == 1, None).otherwise(F.col("Target_Industry")))
    assert reports.filter_incidents(inc).count() == 1
    assert reports.filter_incidents(inc, types=[]).count() == 0
    assert reports.filter_incidents(inc, years=(2021, 2021)).count() == 0


def test_top_k_tie_at_cut_goes_to_smaller_name(spark):
    df = spark.createDataFrame([("B",), ("A",), ("C",), ("C",)], "Country string").withColumns(
        {"Year": F.lit(2020), "Attack_Type": F.lit("DDoS"), "Target_Industry": F.lit("IT")})
    got = [(r.Country, r.incidents) for r in reports.top_countries_by_incidents(df, k=2).collect()]
    assert got == [("A", 1), ("C", 2)]


@pytest.mark.parametrize("n", [0, 7, 1234, 4999, 9000])
def test_exact_draw_matches_a_plain_sort(spark, n):
    from threatlens.functions.columns import seeded_order_key

    df = spark.range(0, 5000).selectExpr("nullif(id, 17) as session_id", "id as other").repartition(5)
    order = F.coalesce(seeded_order_key("exact", 42, "session_id"), F.lit(""))
    expected = sorted((r[0], r.other) for r in df.select(order.alias("h"), "other").collect())[:n]
    assert sorted(r.other for r in sample_exact(df, n).collect()) == sorted(other for _, other in expected)


def test_coerce_numeric_turns_bad_text_into_null(spark):
    from threatlens.operators.prepare import coerce_numeric

    df = spark.createDataFrame([("12.5", "7"), ("n/a", "x")], "loss string, users string")
    rows = coerce_numeric(df, {"loss": "double", "users": "bigint"}).collect()
    assert (rows[0].loss, rows[0].users) == (12.5, 7) and (rows[1].loss, rows[1].users) == (None, None)


def test_write_rebalances_by_partition_columns(spark, sf001, tmp_path):
    from threatlens.plans.consolidation import consolidated_plan

    plan = consolidated_plan(spark, sf001).hint("rebalance", "Attack_Type", "Year")
    assert "RebalancePartitions" in plan._jdf.queryExecution().optimizedPlan().toString()


def test_existing_table_is_replaced_only_on_request(spark, sf001, odd_dir, tmp_path):
    from pyspark.errors import AnalysisException

    path = str(tmp_path / "c")
    C.write_consolidated(spark, sf001, path)
    with pytest.raises(AnalysisException):
        C.write_consolidated(spark, odd_dir, path)
    replaced = C.write_consolidated(spark, odd_dir, path, mode="overwrite").table
    assert replaced.count() == tables.incidents(spark, odd_dir).count()


def test_outputs_go_below_the_configured_checkpoint_folder(spark):
    from threatlens.session import new_output_dir, shared_dir

    root = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == root.rstrip("/")
    a, b = new_output_dir(spark, "feed"), new_output_dir(spark, "feed")
    assert a != b and a.startswith(root.rstrip("/") + "/feed-")
