"""Row-multiset comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ["pings", "zones", "zone_files", "session_log", "ping_csv_lines"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        delta = v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return ("ts", delta // dt.timedelta(microseconds=1))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


class Rows:
    """A multiset of normalised rows whose floats compare with a relative tolerance."""

    def __init__(self, rows):
        self.rows = sorted(rows, key=_sort_key)

    def __eq__(self, other) -> bool:
        return len(self.rows) == len(other.rows) and all(
            _close(a, b) for a, b in zip(self.rows, other.rows))

    def counter(self) -> Counter:
        return Counter(_sort_key(r) for r in self.rows)


def _sort_key(row):
    return tuple((0, float(f"{v:.5g}")) if isinstance(v, float) and math.isfinite(v)
                 else (1, repr(v)) for v in row)


def _close(a, b) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float) and math.isfinite(x) and math.isfinite(y):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12):
                return False
        elif x != y:
            return False
    return len(a) == len(b)


def spark_rows(df) -> Rows:
    return Rows([tuple(_norm(v) for v in row) for row in df.collect()])


def duckdb_rows(sql: str, tables_dir: str) -> Rows:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    return Rows([tuple(_norm(v) for v in row) for row in rows])


def diff(a: Rows, b: Rows, limit: int = 5) -> str:
    a, b = a.counter(), b.counter()
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only left {len(list((a - b).elements()))}: {only_a}\nonly right {len(list((b - a).elements()))}: {only_b}"
