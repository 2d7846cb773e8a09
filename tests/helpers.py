"""Comparison helpers: Spark results against DuckDB over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("carton_picks", "site_assortment", "item_attributes", "replenishment_forecasts")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _close(x, y, digits: int) -> bool:
    """Equal, or doubles that may have been rounded apart."""
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-12, abs_tol=1.5 * 10**-digits)
    return x == y


def _sort_key(row):
    return [(x is None, str(x)) for x in row]


def normalise(rows, digits: int = 6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in rows), key=_sort_key)


def sql_rows(base: str, sql: str, columns: list[str]):
    q = duck(base).execute(sql)
    names = [d[0].lower() for d in q.description]
    idx = [names.index(c.lower()) for c in columns]
    return [tuple(r[i] for i in idx) for r in q.fetchall()]


def assert_matches_sql(df, base: str, sql: str, digits: int = 6):
    """The DataFrame equals the SQL result as a bag of rows (doubles to ``digits``)."""
    got = normalise([tuple(r) for r in df.collect()], digits)
    want = normalise(sql_rows(base, sql, df.columns), digits)
    assert len(got) == len(want), f"{len(got)} rows, SQL gives {len(want)}"
    for a, b in zip(got, want):
        assert all(_close(x, y, digits) for x, y in zip(a, b)), f"{a} != {b}"
