"""Compare a Spark DataFrame with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

from adspend.plans.oracle import reference_sql

TABLES = ["adlog_lines", "ad_messages", "margin_docs", "seen_audiences", "report_docs"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        if p.exists():
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{p}'")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def same_rows(a, b, rel_tol: float = 1e-9) -> bool:
    """Whether two collections of rows agree in any order, amounts within a relative tolerance."""
    a, b = rows_of(a), rows_of(b)
    return len(a) == len(b) and all(
        len(x) == len(y) and all(p == q or isinstance(p, float) and isinstance(q, float)
                                 and math.isclose(p, q, rel_tol=rel_tol, abs_tol=1e-6) for p, q in zip(x, y))
        for x, y in zip(a, b))


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def assert_matches_sql(df, tables_dir: str, name: str, rel_tol: float = 1e-9):
    """Same columns, same multiset of rows (money within a relative tolerance)."""
    con = duck(tables_dir)
    rel = con.sql(reference_sql(name))
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns], (df.columns, rel.columns)
    got = [tuple(r) for r in df.collect()]
    want = rel.fetchall()
    assert len(got) == len(want), (len(got), len(want))
    g, w = rows_of(got), rows_of(want)
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
