"""Comparing a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb


def duckdb_views(folder: str, tables) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("n", float(v), str(v.normalize()))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", v, None)
    if isinstance(v, int):
        return ("n", float(v), str(Decimal(v).normalize()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    return v


def _sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def _close(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        if a and a[0] == "n" and b[0] == "n":
            if a[2] is not None and b[2] is not None:
                return a[2] == b[2]
            return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
        return all(_close(x, y) for x, y in zip(a, b))
    return False


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got: list[tuple], want: list[tuple], ordered: bool = False) -> None:
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got = sorted(got, key=_sort_key)
        want = sorted(want, key=_sort_key)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def assert_matches_sql(df, con, sql: str, ordered: bool = False) -> None:
    assert_same_rows(rows_of(df), sql_rows(con, sql), ordered)
