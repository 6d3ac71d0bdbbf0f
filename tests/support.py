"""Helpers to compare a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["ticks", "candles", "feed_frames", "topic_records", "watchlist", "metric_samples", "alert_samples",
          "deliveries", "feed_errors", "stream_batches"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    # A zone far from UTC: the statements must not depend on the session zone.
    con.execute("SET TimeZone = 'Asia/Kolkata'")
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return _canon(v.item())
    return v


def rows_of(records: list[tuple]) -> list[tuple]:
    return [tuple(_canon(x) for x in r) for r in records]


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if isinstance(a, float) and isinstance(b, (int, float)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(b, float) and isinstance(a, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, rows_of([tuple(r) for r in df.collect()])


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rows_of(rel.fetchall())


def assert_same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9):
    assert len(left) == len(right), f"row counts differ: {len(left)} != {len(right)}"
    ls, rs = sorted(left, key=_sort_key), sorted(right, key=_sort_key)
    for i, (a, b) in enumerate(zip(ls, rs)):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            assert _close(x, y, rel=rel), f"row {i} differs:\n spark {a}\n sql   {b}"


def assert_matches_sql(df, folder: str, sql: str, rel: float = 1e-9):
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(folder, sql)
    assert scols == dcols, f"columns differ: {scols} != {dcols}"
    assert_same_rows(srows, drows, rel=rel)
