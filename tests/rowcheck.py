"""Compare Spark results with DuckDB over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

SOURCE_TABLES = (
    "threat_incidents",
    "threat_events",
    "attack_records",
    "session_predictions",
    "feed_events",
    "log_lines",
)


def duckdb_query(tables_dir: str, sql: str):
    """Run ``sql`` in DuckDB with the dataset's tables registered as views; rows as tuples."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if hasattr(v, "is_integer") and not isinstance(v, (int, bool)):  # Decimal
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, tables_dir: str, sql: str, ordered: bool = False):
    """Spark result equals the DuckDB reference as a multiset (or in order), floats to 1e-6."""
    cols, expected = duckdb_query(tables_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), (len(got), len(exp))
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    for g, e in zip(got, exp):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6), (g, e)
            else:
                assert a == b, (g, e)
