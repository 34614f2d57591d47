"""Order-insensitive comparison of a Spark result with a reference SQL result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import DataFrame

from tests.conftest import duck_views


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) + 0.0
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df: DataFrame):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(folder: str, sql: str):
    con = duck_views(folder)
    try:
        res = con.execute(sql).fetchall()
    finally:
        con.close()
    return sorted((tuple(_norm(v) for v in r) for r in res), key=_key)


def assert_same(df: DataFrame, folder: str, sql: str):
    got = rows_of_spark(df)
    want = rows_of_sql(folder, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
