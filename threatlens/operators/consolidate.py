"""Consolidation: enrich every incident with its event and session summaries.

Both summaries are grouped by attack type (and year), so their size is bounded by
the allow-list of attack types times the number of four-digit years, whatever the
size of the event and session tables. That bound is checked before the summary is
broadcast; the incident table is then joined in place, with no shuffle of the fact
rows. Above the bound the join is left to the planner (adaptive execution picks a
shuffled join).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.operators.prepare import clean_attack_sessions, clean_security_events, keep_attack_types
from threatlens.operators.sampling import sample_exact, sample_fraction
from threatlens.operators.summaries import event_summary, session_summary
from threatlens.schemas import (
    CONSOLIDATED_COLUMNS,
    CONSOLIDATION_ATTACK_TYPES,
    EVENT_SUMMARY_COLUMNS,
    INCIDENTS,
    SESSION_SUMMARY_COLUMNS,
)

# Years are four-digit by the time-text rule, so a summary has at most this many rows per type.
MAX_YEARS = 10_000
# Summaries up to this many rows are broadcast to the incident scan.
BROADCAST_ROW_LIMIT = 1_000_000


def _small_side(summary: DataFrame, max_rows: int) -> DataFrame:
    return F.broadcast(summary) if max_rows <= BROADCAST_ROW_LIMIT else summary


def enrich_with_events(incidents: DataFrame, events_summary: DataFrame, n_types: int) -> DataFrame:
    """Left join on (Attack_Type, Year); unmatched or null keys get null ``t2_*`` columns."""
    side = _small_side(events_summary.select("Attack_Type", "Year", *EVENT_SUMMARY_COLUMNS), n_types * MAX_YEARS)
    return incidents.join(side, ["Attack_Type", "Year"], "left")


def enrich_with_sessions(df: DataFrame, sessions_summary: DataFrame, n_types: int) -> DataFrame:
    """Left join on Attack_Type alone, so the ``t3_*`` columns repeat across years."""
    side = _small_side(sessions_summary.select("Attack_Type", *SESSION_SUMMARY_COLUMNS), n_types)
    return df.join(side, ["Attack_Type"], "left")


@dataclass(frozen=True)
class SamplingPlan:
    """How the sources are sampled before they are summarized.

    ``event_fraction`` is the seeded Bernoulli share of security events and
    ``session_rows`` the exact seeded draw of attack sessions; ``None`` turns a
    sample off.
    """

    event_fraction: float | None = 0.25
    session_rows: int | None = 6000
    seed: int = 42


def summarize_events(events: DataFrame, sampling: SamplingPlan, allowed: Sequence[str]) -> DataFrame:
    cleaned = clean_security_events(events, allowed)
    return event_summary(sample_fraction(cleaned, sampling.event_fraction, sampling.seed, key="Event_ID"))


def summarize_sessions(sessions: DataFrame, sampling: SamplingPlan, allowed: Sequence[str]) -> DataFrame:
    drawn = sample_exact(keep_attack_types(sessions, "attack_type", allowed), sampling.session_rows, sampling.seed)
    return session_summary(clean_attack_sessions(drawn, allowed))


def consolidate(
    incidents: DataFrame,
    events: DataFrame,
    sessions: DataFrame,
    sampling: SamplingPlan = SamplingPlan(),
    allowed: Sequence[str] = CONSOLIDATION_ATTACK_TYPES,
) -> DataFrame:
    """One row per incident with its four ``t2_*`` and six ``t3_*`` summary columns.

    Incidents are not filtered: matching is by exact text, so a type outside the
    allow-list (or with different case or spacing) simply finds no summary.
    Incident columns beyond the declared ones pass through after them.
    """
    n_types = max(len(allowed), 1)
    joined = enrich_with_sessions(
        enrich_with_events(incidents, summarize_events(events, sampling, allowed), n_types),
        summarize_sessions(sessions, sampling, allowed),
        n_types,
    )
    extra = [c for c in incidents.columns if c not in INCIDENTS.fieldNames()]
    return joined.select(*CONSOLIDATED_COLUMNS, *extra)


def join_coverage(consolidated: DataFrame, incidents: DataFrame) -> DataFrame:
    """One row auditing a consolidation: output rows against incident rows and match rates.

    Both inputs are reduced in a single aggregation over their union, so no join
    (and no second pass over either table) is needed.
    """
    out = consolidated.select(
        F.lit(1).alias("_out"),
        F.col("t2_total_eventos").isNotNull().cast("int").alias("_t2"),
        F.col("t3_total_sesiones").isNotNull().cast("int").alias("_t3"),
    )
    src = incidents.select(F.lit(0).alias("_out"), F.lit(0).alias("_t2"), F.lit(0).alias("_t3"))
    agg = out.unionByName(src).agg(
        F.sum("_out").alias("output_rows"),
        F.count(F.when(F.col("_out") == 0, 1)).alias("incident_rows"),
        F.sum("_t2").alias("t2_matched"),
        F.sum("_t3").alias("t3_matched"),
    )
    output_rows = F.coalesce(F.col("output_rows"), F.lit(0)).cast("long")
    return agg.select(
        output_rows.alias("output_rows"),
        F.col("incident_rows").cast("long").alias("incident_rows"),
        F.coalesce(F.col("t2_matched"), F.lit(0)).cast("long").alias("t2_matched"),
        F.try_divide(F.col("t2_matched") * 100.0, F.nullif(output_rows, F.lit(0))).alias("t2_match_pct"),
        F.coalesce(F.col("t3_matched"), F.lit(0)).cast("long").alias("t3_matched"),
        F.try_divide(F.col("t3_matched") * 100.0, F.nullif(output_rows, F.lit(0))).alias("t3_match_pct"),
    )
