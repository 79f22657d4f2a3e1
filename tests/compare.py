"""Row comparison between Spark results, DuckDB results and hand-written expectations."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb

from marketmart.sources.tables import EXTRA_TABLE_FILES, TABLE_FILES


def normalize(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral() else value.normalize()
    if isinstance(value, dt.timedelta):
        return value
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return normalize(value.item())
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(normalize(v) for v in r) for r in df.collect()]


def rows_of_duckdb(sql: str, location: str) -> list[tuple]:
    con = duckdb.connect()
    for stem in (TABLE_FILES | EXTRA_TABLE_FILES).values():
        if os.path.exists(f"{location}/{stem}.parquet"):
            con.execute(f"CREATE VIEW {stem} AS SELECT * FROM read_parquet('{location}/{stem}.parquet')")
    return [tuple(normalize(v) for v in r) for r in con.execute(sql).fetchall()]


def same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> bool:
    if not ordered:
        actual, expected = sorted(actual, key=_key), sorted(expected, key=_key)
    return actual == expected


def diff(actual: list[tuple], expected: list[tuple], limit: int = 5) -> str:
    a, e = set(actual), set(expected)
    return (f"{len(actual)} vs {len(expected)} rows; only in actual: {list(a - e)[:limit]}; "
            f"only in expected: {list(e - a)[:limit]}")
