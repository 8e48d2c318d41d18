"""Comparing result frames from Spark and DuckDB as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pyarrow as pa

TABLES = ["trip_log", "trip_messages", "metric_objects", "lookup_requests"]
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duck_rows(tables_dir: str, sql: str, columns: list[str] | None = None) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    table = con.sql(sql).to_arrow_table()
    if columns:
        table = table.select(columns)
    return _rows(table)


def spark_rows(df, columns: list[str] | None = None) -> list[tuple]:
    table = df.toArrow()
    if columns:
        table = table.select(columns)
    return _rows(table)


def _value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", (v - _EPOCH) // dt.timedelta(microseconds=1))
    if hasattr(v, "is_nan") and not isinstance(v, float):  # Decimal
        return float(v)
    return v


def _rows(table: pa.Table) -> list[tuple]:
    return [tuple(_value(v) for v in row.values()) for row in table.to_pylist()]


def _sort_key(row):
    return tuple((0, "") if v is None else
                 (1, "nan") if isinstance(v, float) and math.isnan(v) else
                 (2, repr(v)) for v in row)


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple], rel: float = 0.0, show: int = 5):
    """Multiset equality; doubles compare exactly unless ``rel`` is given."""
    assert len(got) == len(want), f"row counts differ: got {len(got)}, want {len(want)}"
    g, w = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    bad = [(x, y) for x, y in zip(g, w)
           if len(x) != len(y) or not all(_same(a, b, rel) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:show]}"
