"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ["sellout_extract", "stock_extract", "store_catalogue", "store_master", "product_master",
          "chain_catalogue", "calendar_days", "fact_history", "fact_redelivery", "viewer_weekly"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def rows(seq) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in seq), key=_key)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def assert_same(got, expected, show: int = 5) -> None:
    g, e = rows(got), rows(expected)
    if g != e:
        sg, se = set(g), set(e)
        raise AssertionError(
            f"{len(g)} rows vs {len(e)} expected; only got: {sorted(sg - se, key=_key)[:show]}; "
            f"only expected: {sorted(se - sg, key=_key)[:show]}")
