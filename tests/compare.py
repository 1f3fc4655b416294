"""Multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb


def register_tables(con: duckdb.DuckDBPyConnection, folder: str, names) -> None:
    for name in names:
        con.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")


def normalize(v):
    """A hashable, engine-neutral form of a value."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.15g}") if v.is_finite() else str(v)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(sorted((k, normalize(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, normalize(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    return v


def spark_rows(df):
    cols = df.columns
    return cols, Counter(tuple(normalize(r[c]) for c in cols) for r in df.collect())


def duck_rows(con, sql: str, cols):
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in cols if c not in names]
    if missing:
        raise AssertionError(f"DuckDB statement lacks columns {missing}; has {names}")
    idx = [names.index(c) for c in cols]
    out = Counter()
    for row in rel.fetchall():
        out[tuple(normalize(_struct(row[i])) for i in idx)] += 1
    return out


def _struct(v):
    if isinstance(v, list):
        return [_struct(x) for x in v]
    return v


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
