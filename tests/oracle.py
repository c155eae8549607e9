"""Compare a Spark query with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "notifications",
    "measure_log",
    "attr_changes",
    "entity_creates",
    "device_registrations",
    "service_groups",
    "subscription_docs",
    "events",
]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", float(f"{value:.6g}"))
    if isinstance(value, dict):
        return ("map", tuple(sorted((k, _norm(v)) for k, v in value.items())))
    if hasattr(value, "asDict"):
        return _norm(value.asDict())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, tables_dir: str, sql: str, columns: list[str] | None = None):
    """The Spark result and the DuckDB result hold the same multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    cols = columns or s_cols
    s_idx = [s_cols.index(c) for c in cols]
    d_idx = [d_cols.index(c) for c in cols]
    left = Counter(tuple(_norm(r[i]) for i in s_idx) for r in s_rows)
    right = Counter(tuple(_norm(r[i]) for i in d_idx) for r in d_rows)
    only_spark = left - right
    only_duck = right - left
    assert not only_spark and not only_duck, (
        f"{sum(left.values())} spark rows vs {sum(right.values())} duckdb rows; "
        f"only in spark: {list(only_spark.items())[:5]}; "
        f"only in duckdb: {list(only_duck.items())[:5]}"
    )
    return sum(left.values())


def assert_close_rows(
    df, tables_dir: str, sql: str, key: list[str], approx: list[str], rel_tol: float = 1e-9
):
    """Same keys and exact columns on both sides; ``approx`` columns agree within
    ``rel_tol`` (sums of doubles depend on the order they are added in)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    exact = [c for c in s_cols if c not in approx]
    assert exact + approx, "no columns to compare"
    assert_same_rows(df, tables_dir, sql, exact)

    def by_key(cols, rows):
        k_idx = [cols.index(c) for c in key]
        a_idx = [cols.index(c) for c in approx]
        out = {}
        for r in rows:
            k = tuple(_norm(r[i]) for i in k_idx)
            assert k not in out, f"key {k} is not unique"
            out[k] = [r[i] for i in a_idx]
        return out

    left, right = by_key(s_cols, s_rows), by_key(d_cols, d_rows)
    assert left.keys() == right.keys()
    for k, values in left.items():
        for name, a, b in zip(approx, values, right[k]):
            scale = max(abs(a), abs(b), 1.0)
            assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=rel_tol * scale), (k, name, a, b)
    return len(left)
