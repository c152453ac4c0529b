"""Order-insensitive comparison of a Spark result with reference SQL run on DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(sorted((_norm(x) for x in v), key=repr))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(df, con, sql, columns=None):
    if columns is not None:
        assert df.columns == list(columns), (df.columns, columns)
    ours = Counter(rows_of_spark(df))
    ref = Counter(rows_of_duck(con, sql))
    missing = ref - ours
    extra = ours - ref
    assert not missing and not extra, (
        f"rows differ: {sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
