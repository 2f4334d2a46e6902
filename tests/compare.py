"""Comparing a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("request_log", "log_archive", "company", "filing", "form", "industry",
          "profile_page", "scrape_key", "client_label")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list | tuple):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_sql(tables_dir: str, sql: str) -> list[tuple]:
    con = duck(tables_dir)
    try:
        return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)
    finally:
        con.close()


def assert_same_rows(df, tables_dir: str, sql: str, columns: list[str] | None = None):
    if columns is not None:
        assert df.columns == columns, df.columns
    got, want = rows_of_spark(df), rows_of_sql(tables_dir, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
