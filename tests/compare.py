"""Comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v else v
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__), str(v)) for v in row)


def duck_rows(sql: str, tables_dir: str, columns: list[str] | None = None):
    con = duckdb.connect()
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    if columns is not None:
        idx = [names.index(c) for c in columns]
        rows = [tuple(r[i] for i in idx) for r in rows]
        names = columns
    return names, rows


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str, ignore: tuple[str, ...] = ("created_at", "updated_at")):
    """The Spark result equals the SQL result as a bag of rows, on the SQL's columns."""
    names, expected = duck_rows(sql, tables_dir)
    cols = [c for c in names if c not in ignore]
    missing = [c for c in cols if c not in df.columns]
    assert not missing, f"columns missing from the Spark result: {missing}"
    idx = [names.index(c) for c in cols]
    expected = sorted((tuple(_norm(r[i]) for i in idx) for r in expected), key=_key)
    actual = sorted((tuple(_norm(v) for v in r) for r in df.select(*cols).collect()), key=_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"first difference:\n  spark {a}\n  sql   {e}"
