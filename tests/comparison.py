"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``data_dir`` as a view of its name (UTC clock)."""
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(data_dir)):
        if name.endswith(".parquet"):
            path = os.path.join(data_dir, name)
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _plain(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    """Plain Python values: floats for decimals, naive UTC datetimes, tuples for arrays and maps."""
    out = pd.DataFrame({c: [_plain(v) for v in df[c].astype(object)] for c in df.columns})
    return out


def _same(x, y) -> bool:
    x, y = _plain(x), _plain(y)
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        return math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def differences(spark_rows: pd.DataFrame, sql_rows: pd.DataFrame, key: tuple[str, ...]) -> list[str]:
    """Human-readable differences between two results keyed by ``key`` (empty when equal)."""
    a, b = normalise(spark_rows), normalise(sql_rows)
    problems = []
    if list(a.columns) != list(b.columns):
        return [f"columns {list(a.columns)} != {list(b.columns)}"]
    if a.duplicated(list(key)).any():
        problems.append(f"{int(a.duplicated(list(key)).sum())} repeated keys in the Spark result")
    if len(a) != len(b):
        problems.append(f"{len(a)} rows from Spark, {len(b)} from SQL")
    left = {tuple(r[k] for k in key): r for r in a.to_dict("records")}
    right = {tuple(r[k] for k in key): r for r in b.to_dict("records")}
    only_a = left.keys() - right.keys()
    only_b = right.keys() - left.keys()
    if only_a:
        problems.append(f"{len(only_a)} keys only in Spark, e.g. {sorted(only_a, key=str)[:3]}")
    if only_b:
        problems.append(f"{len(only_b)} keys only in SQL, e.g. {sorted(only_b, key=str)[:3]}")
    for k in left.keys() & right.keys():
        for c in a.columns:
            if not _same(left[k][c], right[k][c]):
                problems.append(f"key {k} column {c}: {left[k][c]!r} != {right[k][c]!r}")
                if len(problems) > 20:
                    return problems
    return problems
