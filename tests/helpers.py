"""Test helpers: loading tables into DuckDB and comparing result sets."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb
import pandas as pd

INPUT_TABLES = [
    "ontime_reporting",
    "ontime_marketing",
    "flight_archives",
    "isd_lines",
    "isd_history",
    "faa_master",
    "opensky_aircraft",
    "airport_codes",
    "airport_queries",
    "airport_time_zones",
    "route_block_times",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer():
            return int(v)
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day).isoformat()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> Counter:
    sub = df[columns].astype(object).where(df[columns].notna(), None)
    return Counter(tuple(_norm(v) for v in row) for row in sub.itertuples(index=False, name=None))


def diff(spark_pdf: pd.DataFrame, expected_pdf: pd.DataFrame) -> str | None:
    """None when both hold the same multiset of rows, else a short report."""
    cols = list(expected_pdf.columns)
    missing = [c for c in cols if c not in spark_pdf.columns]
    if missing:
        return f"columns missing from result: {missing}; result has {list(spark_pdf.columns)}"
    a, b = rows_of(spark_pdf, cols), rows_of(expected_pdf, cols)
    if a == b:
        return None
    extra, lack = a - b, b - a
    return (
        f"rows {sum(a.values())} vs {sum(b.values())}; "
        f"only in result {sum(extra.values())}: {list(extra)[:3]}; "
        f"only in reference {sum(lack.values())}: {list(lack)[:3]}"
    )
