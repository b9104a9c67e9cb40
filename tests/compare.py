"""Multiset comparison of a Spark result with a DuckDB statement over the same tables."""
from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["hfp_events", "dump_lines", "source_blobs", "archive_files", "extract_requests", "feeds", "route_segments"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def diff(df, con, sql, limit: int = 5) -> str | None:
    """None when equal as multisets (floats to 6 places), else a short report."""
    a, b = spark_rows(df), duck_rows(con, sql)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    return (f"spark {len(a)} rows, duckdb {len(b)} rows; only spark: {sorted(sa - sb, key=_key)[:limit]}; "
            f"only duckdb: {sorted(sb - sa, key=_key)[:limit]}")
