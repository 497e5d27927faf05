"""Dashboard and live-feed jobs against their reference SQL, with order checks."""

from __future__ import annotations

import pytest
from rowcheck import assert_same_rows

from threatlens.plans import dashboard as D

CASES = [
    (D.filter_incidents_job, D.FILTER_INCIDENTS_SQL, False),
    (D.headline_kpis_job, D.HEADLINE_KPIS_SQL, False),
    (D.attack_distribution_job, D.ATTACK_DISTRIBUTION_SQL, True),
    (D.loss_by_year_attack_job, D.LOSS_BY_YEAR_ATTACK_SQL, False),
    (D.incidents_by_year_attack_job, D.INCIDENTS_BY_YEAR_ATTACK_SQL, False),
    (D.avg_loss_by_attack_job, D.AVG_LOSS_BY_ATTACK_SQL, True),
    (D.incidents_by_industry_job, D.INCIDENTS_BY_INDUSTRY_SQL, True),
    (D.avg_severity_by_attack_job, D.AVG_SEVERITY_BY_ATTACK_SQL, True),
    (D.avg_data_by_attack_job, D.AVG_DATA_BY_ATTACK_SQL, True),
    (D.filter_domains_job, D.FILTER_DOMAINS_SQL, True),
    (D.top_countries_by_incidents_job, D.TOP_COUNTRIES_BY_INCIDENTS_SQL, True),
    (D.top_countries_by_loss_job, D.TOP_COUNTRIES_BY_LOSS_SQL, True),
    (D.incident_detail_job, D.INCIDENT_DETAIL_SQL, True),
    (D.latest_events_job, D.LATEST_EVENTS_SQL, True),
    (D.live_kpis_job, D.LIVE_KPIS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql, ordered):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql, ordered=ordered)


def test_snapshot_has_every_section(spark, sf001):
    rows = D.dashboard_snapshot_job(spark, sf001).groupBy("section").count().collect()
    assert {r.section for r in rows} >= {"headline_kpis", "incident_detail", "live_kpis", "latest_events"}


def test_snapshot_charts_equal_the_single_reports(spark, sf001):
    import json

    snap = D.dashboard_snapshot_job(spark, sf001)
    got = {}
    for r in snap.collect():
        got.setdefault(r.section, []).append((r.item, json.loads(r.payload)))
    singles = {
        "headline_kpis": D.headline_kpis_job, "attack_distribution": D.attack_distribution_job,
        "loss_by_year_attack": D.loss_by_year_attack_job, "avg_loss_by_attack": D.avg_loss_by_attack_job,
        "incidents_by_industry": D.incidents_by_industry_job, "avg_severity_by_attack": D.avg_severity_by_attack_job,
        "avg_data_by_attack": D.avg_data_by_attack_job, "top_countries_by_incidents": D.top_countries_by_incidents_job,
        "top_countries_by_loss": D.top_countries_by_loss_job,
    }
    for name, job in singles.items():
        expected = [r.asDict() for r in job(spark, sf001).collect()]
        rows = [p for _, p in sorted(got[name], key=lambda x: x[0])]
        assert len(rows) == len(expected), name
        for a, b in zip(rows, expected):
            for k, v in b.items():
                assert a[k] == pytest.approx(v) if isinstance(v, float) else a[k] == v, (name, a, b)


def test_snapshot_charts_read_the_cube_not_the_table(spark, sf001):
    snap = D.dashboard_snapshot_job(spark, sf001)
    plan = snap._jdf.queryExecution().executedPlan().toString()
    # The detail table and the filter choices read the incidents; every chart reads the cube.
    assert plan.count("threat_incidents.parquet") == 2
