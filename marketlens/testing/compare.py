"""Multiset comparison of a Spark DataFrame with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame


def _norm(v: object, digits: int) -> object:
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if hasattr(v, "__float__") and not isinstance(v, str):
        return round(float(v), digits)
    return v


def normalise(rows: Iterable[Sequence[object]], digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def spark_rows(df: DataFrame) -> list[tuple]:
    """Rows of ``df`` as tuples, timestamps as naive UTC.

    PySpark returns timestamps as naive datetimes in the Python process's
    local zone, whatever the session zone is.
    """

    def fix(v: object) -> object:
        if isinstance(v, dt.datetime) and v.tzinfo is None:
            return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v

    return [tuple(fix(v) for v in r) for r in df.collect()]


def duckdb_rows(sql: str, folder: str, tables: Sequence[str] = ("purchases", "catalog", "order_messages")) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def diff_summary(left: Counter, right: Counter, limit: int = 5) -> str:
    only_l = left - right
    only_r = right - left
    return (
        f"spark-only {sum(only_l.values())}: {list(only_l.items())[:limit]}\n"
        f"sql-only {sum(only_r.values())}: {list(only_r.items())[:limit]}"
    )
