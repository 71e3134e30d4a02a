"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def norm(value, digits: int = 6):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits)
    if isinstance(value, Decimal):
        return round(float(value), digits)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, dt.datetime):
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, bool):
        return bool(value)
    return value


def spark_rows(df, columns):
    return [tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql):
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(norm(v) for v in row) for row in rel.fetchall()]


def assert_same(df, con, sql, label=""):
    cols, expected = duck_rows(con, sql)
    assert set(cols) == set(df.columns), f"{label}: columns {sorted(df.columns)} != {sorted(cols)}"
    got = spark_rows(df, cols)
    exp_c, got_c = Counter(expected), Counter(got)
    missing = list((exp_c - got_c).elements())[:5]
    extra = list((got_c - exp_c).elements())[:5]
    assert not missing and not extra, f"{label}: {len(expected)} expected, {len(got)} got; missing {missing}; extra {extra}"
