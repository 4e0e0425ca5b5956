"""Helpers that compare a Spark result with DuckDB's answer to the reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from starforge.schemas import INPUT_NAMES


def duck_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every raw table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        return "nan" if math.isnan(f) else f
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _split(rows):
    """Group rows by their non-float values; floats are kept for a tolerant comparison."""
    groups: dict[tuple, list[tuple]] = {}
    for r in rows:
        vals = [_norm(v) for v in r]
        key = tuple("<f>" if isinstance(v, float) else v for v in vals)
        groups.setdefault(key, []).append(tuple(v for v in vals if isinstance(v, float)))
    return {k: sorted(v) for k, v in groups.items()}


def _close(a: tuple, b: tuple) -> bool:
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(a, b))


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, ignore: tuple[str, ...] = ()) -> tuple[int, int, list]:
    """Return (spark rows, duckdb rows, sample of differing rows) over the Spark column order.

    Rows are matched as multisets; float values match within a relative 1e-9,
    so sums added up in a different order still agree.
    """
    cols = [c for c in spark_df.columns if c not in ignore]
    left_rows = spark_df.select(*cols).collect()
    rel = con.sql(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in cols]
    right_rows = [tuple(r[i] for i in idx) for r in rel.fetchall()]
    left, right = _split(left_rows), _split(right_rows)
    diff = []
    for key in set(left) | set(right):
        a, b = left.get(key, []), right.get(key, [])
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            diff.append((key, a[:2], b[:2]))
    return len(left_rows), len(right_rows), diff[:4]
