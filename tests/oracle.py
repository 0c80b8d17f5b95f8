"""Run expected-result SQL in DuckDB over the stored tables and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import duckdb

TABLES = ["topic_records", "archived_records", "group_offsets", "monitor_settings", "events"]


def duck_rows(sf_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(sf_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(a, key=_order) == sorted(b, key=_order)


def _order(row):
    return tuple((x is None, repr(x)) for x in row)
