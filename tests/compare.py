"""Compare a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

RAW_TABLES = [
    "portfolio_companies", "kpi_submissions", "fx_rates", "code_aliases", "currency_aliases",
    "kpi_overrides", "fx_overrides", "extract_files",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set TimeZone='UTC'")
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0 or math.isinf(v):
            return v + 0.0
        return float(f"{v:.{places + 4}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    if v.__class__.__name__ == "Decimal":
        return int(v) if v == int(v) else float(v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of_spark(df, places: int = 6):
    return Counter(tuple(_norm(v, places) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str, places: int = 6):
    return Counter(tuple(_norm(v, places) for v in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str, places: int = 6) -> None:
    cols = df.columns
    dcols = [d[0] for d in con.execute(f"select * from ({sql}) limit 0").description]
    assert cols == dcols, f"columns differ:\n spark {cols}\n duck  {dcols}"
    a = rows_of_spark(df, places)
    b = rows_of_duck(con, sql, places)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(a.values())} duck {sum(b.values())}\n"
            f" only spark: {only_a}\n only duck: {only_b}"
        )
