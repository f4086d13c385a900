"""Order-insensitive comparison of query results with oracle results."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = [
    "dags", "dag_runs", "task_attempts", "task_logs", "order_docs", "metrics", "heartbeats",
    "lineage_edges", "manifests", "connections", "dag_files",
]


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (pd.Timestamp, datetime.datetime, datetime.date)):
        ts = pd.Timestamp(v)
        return (ts.tz_convert(None) if ts.tzinfo else ts).isoformat()
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_cell(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _cell(x)) for k, x in v.items()))
    if hasattr(v, "item"):
        return _cell(v.item())
    return v


def _is_missing(x) -> bool:
    if isinstance(x, (list, tuple, dict)) or type(x).__name__ == "ndarray":
        return False
    return bool(pd.isna(x))


def _sort_key(row: tuple) -> str:
    return repr(tuple(float(f"{x:.5g}") if isinstance(x, float) else x for x in row))


def normalise(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [
        tuple(None if _is_missing(x) else _cell(x) for x in rec)
        for rec in df[columns].astype(object).itertuples(index=False)
    ]
    return sorted(rows, key=_sort_key)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    cols = list(expected.columns)
    assert list(got.columns) == cols, (list(got.columns), cols)
    g, e = normalise(got, cols), normalise(expected, cols)
    assert len(g) == len(e), (len(g), len(e))
    diffs = [(a, b) for a, b in zip(g, e) if not _same(a, b)]
    assert not diffs, diffs[:3]
