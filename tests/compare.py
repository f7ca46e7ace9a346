"""Helpers for comparing a Spark result with DuckDB rows as a bag."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("prose_lines", "palindrome_lines", "number_lines", "experiment", "experiment_run",
          "experiment_event", "scaleout_experiment", "scaleout_run", "generator_specs")


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every table of ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(r):
    def k(x):
        if isinstance(x, float):
            x = float(f"{x:.6g}")
        return (x is None, str(type(x)), x if x is not None else 0)
    return tuple(k(x) for x in r)


def normalize(rows) -> list[tuple]:
    """Rows as sortable tuples with instants as epoch micros."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_bag(a: list[tuple], b: list[tuple]) -> bool:
    """Equal bags of normalized rows, floats compared with a tight tolerance."""
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
