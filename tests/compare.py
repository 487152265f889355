"""Helpers for comparing a Spark job's result with DuckDB reference SQL."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of the folder registered as a view."""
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
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same_rows(spark_rows: list[tuple], sql_rows: list[tuple], limit: int = 5) -> None:
    if spark_rows == sql_rows:
        return
    a, b = set(spark_rows), set(sql_rows)
    only_spark = sorted(a - b, key=repr)[:limit]
    only_sql = sorted(b - a, key=repr)[:limit]
    raise AssertionError(
        f"{len(spark_rows)} Spark rows vs {len(sql_rows)} SQL rows; "
        f"only in Spark: {only_spark}; only in SQL: {only_sql}")
