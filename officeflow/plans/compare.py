"""Run a reference statement with DuckDB over the same tables and compare results.

Used by the test suite: a query's rows must equal its reference SQL's rows as
a multiset (order is not compared; doubles agree to a relative 1e-9, since a
mean's last bits depend on summation order).
"""

from __future__ import annotations

import datetime
import math
import os

import pandas as pd

TABLES = ("staff", "staff_forms", "staff_removals", "currency_ref", "rate_feed", "amount_edits",
          "form_states", "canvas_saves", "json_files")


def run_reference(sql: str, folder: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_cell(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def differences(spark_rows: pd.DataFrame, reference: pd.DataFrame, limit: int = 5) -> list[str]:
    """Human-readable differences between two results, empty when they agree."""
    cols = list(spark_rows.columns)
    if sorted(cols) != sorted(reference.columns):
        return [f"columns differ: {cols} vs {list(reference.columns)}"]
    a = sorted(_rows(spark_rows, cols), key=_key)
    b = sorted(_rows(reference, cols), key=_key)
    if len(a) != len(b):
        return [f"row counts differ: {len(a)} vs {len(b)}"]
    problems = []
    for ra, rb in zip(a, b):
        if not all(_same(x, y) for x, y in zip(ra, rb)):
            problems.append(f"{ra!r} != {rb!r}")
            if len(problems) >= limit:
                break
    return problems
