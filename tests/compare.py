"""Compare a Spark result with a SQL statement of it, as multisets of rows."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math

from pyspark.sql import DataFrame


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row) -> str:
    return repr(row)


def rows_of_spark(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same(df: DataFrame, con, sql: str) -> None:
    names, expected = rows_of_sql(con, sql)
    assert df.columns == names, f"columns differ: {df.columns} vs {names}"
    got = rows_of_spark(df)
    g = collections.Counter(_key(r) for r in got)
    e = collections.Counter(_key(r) for r in expected)
    if g != e:
        only_g = list((g - e).elements())[:5]
        only_e = list((e - g).elements())[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; only in result: {only_g}; only expected: {only_e}"
        )
