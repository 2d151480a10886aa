"""Comparison helpers: run reference SQL in DuckDB and compare with Spark."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "__int__") and type(value).__name__ == "Decimal":
        return float(value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)),
                  round(v, 6) if isinstance(v, float) else (v if v is not None else 0))
                 for v in row)


def normalised(rows, ordered: bool = False):
    out = [tuple(_norm(v) for v in row) for row in rows]
    if not ordered:
        out.sort(key=_sort_key)
    return out


def duck_rows(data_dir: str, sql: str):
    con = duck_connection(data_dir)
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()


def assert_matches_sql(df, data_dir: str, sql: str, ordered: bool = False, tol: float = 1e-6):
    """Spark result equals the DuckDB result, column for column."""
    spark_rows = normalised([tuple(r) for r in df.collect()], ordered)
    duck = normalised(duck_rows(data_dir, sql), ordered)
    assert len(spark_rows) == len(duck), (len(spark_rows), len(duck))
    for a, b in zip(spark_rows, duck):
        assert len(a) == len(b), (a, b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, y, rel_tol=tol, abs_tol=tol), (a, b)
            else:
                assert x == y, (a, b)
