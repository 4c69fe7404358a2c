"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item") and not isinstance(v, (list, dict)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _same(a, b, rtol, atol):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= atol + rtol * max(abs(a), abs(b))
    if hasattr(a, "__len__") and hasattr(b, "__len__") and not isinstance(a, str):
        return len(a) == len(b) and all(_same(x, y, rtol, atol) for x, y in zip(a, b))
    if isinstance(a, datetime.datetime) != isinstance(b, datetime.datetime) and \
            isinstance(a, datetime.date) and isinstance(b, datetime.date):
        da = a.date() if isinstance(a, datetime.datetime) else a
        db = b.date() if isinstance(b, datetime.datetime) else b
        return da == db
    return a == b


def assert_matches(spark_df, expected: pd.DataFrame, key: list[str], rtol: float = 1e-6, atol: float = 1e-6,
                   max_bad: int = 0, columns: list[str] | None = None):
    """Rows are matched by key; every column of ``columns`` (default: all expected ones) must agree."""
    got = spark_df.toPandas()
    cols = columns or list(expected.columns)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    if not key:
        key = [c for c in cols if not expected[c].map(lambda v: hasattr(v, "__len__") and not isinstance(v, str)).any()]
    if len(got) > 1:
        g = got.sort_values(key, na_position="first").reset_index(drop=True)
        e = expected.sort_values(key, na_position="first").reset_index(drop=True)
    else:
        g, e = got.reset_index(drop=True), expected.reset_index(drop=True)
    bad = []
    for c in cols:
        for i, (a, b) in enumerate(zip(g[c].tolist(), e[c].tolist())):
            if not _same(a, b, rtol, atol):
                bad.append((c, {k: g.loc[i, k] for k in key}, a, b))
    assert len(bad) <= max_bad, f"{len(bad)} mismatches, first: {bad[:5]}"
    return g
