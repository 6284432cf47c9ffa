"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import Row


def _norm(value):
    if isinstance(value, Row):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def _close(a, b, rel: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, Decimal) and isinstance(b, Decimal):
        return a == b  # money is exact
    if isinstance(a, (float, Decimal)) or isinstance(b, (float, Decimal)):
        if a is None or b is None:
            return a is None and b is None
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    return a == b


def _sort_key(row):
    row = [float(v) if isinstance(v, Decimal) else v for v in row]
    return tuple((v is None, str(type(v)), v if not isinstance(v, tuple) else str(v)) for v in row)


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    index = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in index) for r in rel.fetchall()]


def assert_same_rows(actual, expected, rel: float = 1e-9, context: str = ""):
    assert len(actual) == len(expected), f"{context}: {len(actual)} rows vs {len(expected)} expected"
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    bad = [(x, y) for x, y in zip(a, e) if not _close(x, y, rel)]
    assert not bad, f"{context}: {len(bad)} rows differ, first: {bad[0]}"


def assert_matches_sql(df, con, sql, rel: float = 1e-9, columns=None):
    cols = columns or df.columns
    assert_same_rows(spark_rows(df, cols), duck_rows(con, sql, cols), rel, context=sql[:60])
