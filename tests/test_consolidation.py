"""Consolidation jobs against their reference SQL, plus the laws the jobs promise."""

from __future__ import annotations

import pytest
from rowcheck import assert_same_rows

from threatlens.plans import consolidation as C

CASES = [
    (C.clean_threat_events_job, C.CLEAN_THREAT_EVENTS_SQL),
    (C.sample_fraction_events_job, C.SAMPLE_FRACTION_EVENTS_SQL),
    (C.clean_attack_sessions_job, C.CLEAN_ATTACK_SESSIONS_SQL),
    (C.sample_exact_sessions_job, C.SAMPLE_EXACT_SESSIONS_SQL),
    (C.event_summary_job, C.EVENT_SUMMARY_SQL),
    (C.event_summary_all_rows_job, C.EVENT_SUMMARY_ALL_ROWS_SQL),
    (C.session_summary_job, C.SESSION_SUMMARY_SQL),
    (C.join_coverage_job, C.JOIN_COVERAGE_SQL),
    (C.impact_by_attack_job, C.IMPACT_BY_ATTACK_SQL),
    (C.yearly_totals_job, C.YEARLY_TOTALS_SQL),
    (C.severity_vs_data_job, C.SEVERITY_VS_DATA_SQL),
    (C.incident_preview_job, C.INCIDENT_PREVIEW_SQL),
    (C.consolidate_incidents_job, C.CONSOLIDATE_INCIDENTS_SQL),
    (C.ensure_consolidated_job, C.CONSOLIDATE_INCIDENTS_SQL),
    (C.consolidated_profile_job, C.CONSOLIDATED_PROFILE_SQL),
    (C.consolidation_stage_counts_job, C.CONSOLIDATION_STAGE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_approximate_distinct_sources_within_tolerance(spark, request, which):
    from rowcheck import duckdb_query

    tables_dir = request.getfixturevalue(which)
    _, exact = duckdb_query(tables_dir, C.EVENT_SUMMARY_ALL_ROWS_SQL)
    exact = {(r[0], r[1]): r[5] for r in exact}
    got = {(r.Attack_Type, r.Year): r.approx_unique_ips for r in C.approx_unique_source_ips_job(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(0.1 * n, 10), (k, got[k], n)
