"""Helpers that compare a Spark result with a DuckDB result of the same query."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of the folder as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 4)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        import numpy as np

        if isinstance(v, np.generic):
            return _norm(v.item())
        if isinstance(v, np.ndarray):
            return _norm(v.tolist())
    except ImportError:
        pass
    return v


def normalized_rows(rows, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in rows]
    return sorted(out, key=lambda t: repr(t))


def spark_rows(df) -> list[tuple]:
    return normalized_rows(df.collect(), df.columns)


def duckdb_rows(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str]) -> list[tuple]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = [dict(zip(names, r)) for r in cur.fetchall()]
    return normalized_rows(rows, columns)


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"{len(a)} vs {len(b)} rows; only spark: {only_a}; only sql: {only_b}"
