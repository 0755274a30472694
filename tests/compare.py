"""Multiset comparison of a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("enrollment_history", "orientation_roster", "cohort_spec", "extract_lines")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_sql(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def close(a, b, tol=1e-6):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=tol, abs_tol=tol):
                return False
        elif x != y:
            return False
    return True


def assert_same_rows(spark_rows, sql_rows):
    a = sorted(spark_rows, key=_key)
    b = sorted(sql_rows, key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not close(x, y)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
