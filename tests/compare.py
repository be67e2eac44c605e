"""Compare a Spark result with a SQL statement run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["load_source", "load_target", "job_messages", "process_log", "step_ledger",
          "conn_profiles", "orders", "customer", "nation"]


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def _split(row):
    exact = tuple("<float>" if isinstance(x, float) else x for x in row)
    floats = tuple(x for x in row if isinstance(x, float))
    return exact, floats


def _close(a, b):
    return all(math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-9) for x, y in zip(a, b))


def _diff(got_rows, want_rows):
    """Rows of want not matched in got (and the reverse), floats compared with a tolerance."""
    got, want = {}, {}
    for r in got_rows:
        e, f = _split(r)
        got.setdefault(e, []).append(f)
    for r in want_rows:
        e, f = _split(r)
        want.setdefault(e, []).append(f)
    missing, extra = [], []
    for e in set(got) | set(want):
        g, w = sorted(got.get(e, [])), sorted(want.get(e, []))
        if len(g) != len(w) or not all(_close(a, b) for a, b in zip(g, w)):
            missing.append((e, w[:2]))
            extra.append((e, g[:2]))
    return missing, extra


def assert_same_rows(df, tables_dir: str, sql: str):
    cols, expected = duckdb_rows(tables_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = spark_rows(df)
    want = [tuple(_norm(x) for x in r) for r in expected]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    missing, extra = _diff(got, want)
    assert not missing and not extra, (
        f"{len(missing)} groups differ, e.g. expected {missing[:3]} got {extra[:3]}"
    )
