"""Row-level cleaning of the security sources before they are summarized."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threatlens.functions.columns import severity_score, year_from_text
from threatlens.schemas import CONSOLIDATION_ATTACK_TYPES
from threatlens.sources.csv import converted


def keep_attack_types(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Keep rows whose ``column`` is exactly one of ``allowed`` (case and spaces matter)."""
    if not allowed:
        return df.where(F.lit(False))
    return df.where(F.col(column).isin(list(allowed)))


def with_year(df: DataFrame, ts_column: str, year_column: str = "Year") -> DataFrame:
    """Add the year of a time-text column and drop rows whose text has no year."""
    return df.withColumn(year_column, year_from_text(ts_column)).where(F.col(year_column).isNotNull())


def complete_cases(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (all columns when omitted)."""
    return df.dropna(how="any", subset=list(columns) if columns else None)


def coerce_numeric(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to numeric types; values that do not convert become null."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def clean_security_events(
    events: DataFrame, allowed: Sequence[str] = CONSOLIDATION_ATTACK_TYPES
) -> DataFrame:
    """Security events of allowed types with a readable year and a scored severity word."""
    kept = with_year(keep_attack_types(events, "Attack_Type", allowed), "Timestamp")
    return kept.withColumn("severity_score", severity_score("Attack_Severity"))


def clean_attack_sessions(
    sessions: DataFrame, allowed: Sequence[str] = CONSOLIDATION_ATTACK_TYPES
) -> DataFrame:
    """Attack sessions of allowed types whose timestamp text yields a year."""
    return with_year(keep_attack_types(sessions, "attack_type", allowed), "timestamp")




def field_faults(
    schema: T.StructType, type_column: str | None, time_column: str | None,
    allowed: Sequence[str] = CONSOLIDATION_ATTACK_TYPES,
) -> dict[str, dict[str, Column]]:
    """For each column of text records, whether its field is ``empty``, ``unreadable`` or ``unusable``; never two of them.

    An unreadable field does not fit the column's type. One is unusable if the cleaning above drops its record: an attack
    type in ``type_column`` that is not allowed, or a text in ``time_column`` that gives no year.
    """
    faults = {}
    for field in schema.fields:
        text = F.col(field.name)
        empty = F.coalesce(text == "", F.lit(True))
        unusable = F.lit(False)
        if field.name == type_column:
            unusable = ~text.isin(list(allowed))
        elif field.name == time_column:
            unusable = year_from_text(text).isNull()
        unreadable = converted(text, field.dataType).isNull()
        faults[field.name] = {"empty": empty, "unreadable": ~empty & unreadable, "unusable": ~empty & unusable}
    return faults
