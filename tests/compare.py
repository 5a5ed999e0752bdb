"""Comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

INPUTS = ("catalog_rows", "catalog_edits", "rate_payloads", "report_requests")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUTS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, (decimal.Decimal, float, int)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of(records, cols=None) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def spark_rows(df, cols: list[str]) -> list[tuple]:
    return rows_of([tuple(r) for r in df.select(*cols).collect()])


def sql_rows(con, sql: str, cols: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    return rows_of(rel.select(*[f'"{c}"' for c in cols]).fetchall())


def assert_same(got: list[tuple], want: list[tuple], label: str = "") -> None:
    if got == want:
        return
    g, w = set(got), set(want)
    extra, missing = list(g - w)[:5], list(w - g)[:5]
    raise AssertionError(f"{label}: got {len(got)} rows, want {len(want)}; "
                         f"unexpected {extra}; missing {missing}")
