"""Helpers shared by the tests."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def rows(df: DataFrame) -> list[dict]:
    """Collect with timestamps as aware UTC datetimes, whatever the session zone."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    ts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)}
    out = []
    for r in df.select(*cols).collect():
        d = r.asDict(recursive=True)
        for name in ts:
            if d[name] is not None:
                d[name] = EPOCH + timedelta(microseconds=d[name])
        out.append(d)
    return out


def same(a, b, rel: float = 1e-12) -> bool:
    """Equality with NaN equal to NaN and a relative tolerance for floats."""
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-300)
    if isinstance(a, datetime) and isinstance(b, date) and not isinstance(b, datetime):
        return a.date() == b
    return a == b


def diff_rows(expected: dict, actual: dict, columns: list[str]) -> list[str]:
    problems = []
    for c in columns:
        if not same(expected.get(c), actual.get(c)):
            problems.append(f"{c}: expected {expected.get(c)!r}, got {actual.get(c)!r}")
    return problems
