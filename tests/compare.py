"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import duckdb


def norm(v):
    if isinstance(v, str) and v.startswith("{") and v.endswith("}"):
        try:
            return ("json", norm(json.loads(v)))
        except ValueError:
            return v
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True))
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return ("obj",) + tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same(spark_rows: Counter, duck_rows: Counter, label: str) -> None:
    if spark_rows == duck_rows:
        return
    only_s = list((spark_rows - duck_rows).elements())[:5]
    only_d = list((duck_rows - spark_rows).elements())[:5]
    raise AssertionError(f"{label}: {sum(spark_rows.values())} spark rows vs {sum(duck_rows.values())} "
                         f"reference rows\nonly spark: {only_s}\nonly reference: {only_d}")
