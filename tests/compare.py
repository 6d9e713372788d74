"""Helpers to compare a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
from pyspark.sql import functions as F

TABLES = ("process_event_messages", "sensor_a_messages", "sensor_b_messages")


def duck_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float) and math.isnan(value):
        return "nan"
    return value


def _sort_key(row):
    # Floats are compared with a tolerance, so they only order coarsely here.
    out = []
    for v in row:
        if isinstance(v, float):
            v = round(v, 3)
        out.append((v is None, str(type(v)), v if v is not None else 0))
    return out


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same_rows(df, sql: str, base_dir: str, rel: float = 1e-9) -> None:
    """The Spark DataFrame and the reference SQL return the same multiset of rows."""
    cols_s, cols_d = list(df.columns), None
    rows_s = [tuple(_norm(v) for v in r) for r in df.collect()]
    cols_d, rows_d = duck_rows(sql, base_dir)
    rows_d = [tuple(_norm(v) for v in r) for r in rows_d]
    assert cols_s == cols_d, (cols_s, cols_d)
    assert len(rows_s) == len(rows_d), f"{len(rows_s)} spark rows vs {len(rows_d)} reference rows"
    rows_s.sort(key=_sort_key)
    rows_d.sort(key=_sort_key)
    for a, b in zip(rows_s, rows_d):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            raise AssertionError(f"rows differ:\nspark:     {a}\nreference: {b}")


def counted(rows, column: str):
    """The rows, and an accumulator of how many were worked out, repeats included."""
    seen = rows.sparkSession.sparkContext.accumulator(0)

    def passed(value):
        seen.add(1)
        return value

    return rows.withColumn(column, F.udf(passed, rows.schema[column].dataType)(column)), seen
