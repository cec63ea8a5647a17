"""Compare a Spark result with the same result stated in SQL and run in DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (np.ndarray, list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if isinstance(value, np.generic):
        return value.item()
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime(value.year, value.month, value.day)
    return value


def _rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in pdf[columns].itertuples(index=False, name=None)]


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (bool, np.bool_)) or isinstance(b, (bool, np.bool_)):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _sort_key(row: tuple, key_idx: list[int]):
    return tuple((v is None, str(v)) for v in (row[i] for i in key_idx))


def assert_same(spark_df, sql: str, tables_dir: str, key: list[str] | None = None,
                rel: float = 1e-9, abs_: float = 1e-9) -> int:
    """Assert the Spark DataFrame and the SQL give the same rows; returns the row count."""
    got = spark_df.toPandas()
    want = duckdb_result(sql, tables_dir)
    columns = list(got.columns)
    assert list(want.columns) == columns, f"columns differ: {list(want.columns)} vs {columns}"
    assert len(got) == len(want), f"row count {len(got)} vs expected {len(want)}"
    key_idx = [columns.index(k) for k in (key or columns)]
    g = sorted(_rows(got, columns), key=lambda r: _sort_key(r, key_idx))
    w = sorted(_rows(want, columns), key=lambda r: _sort_key(r, key_idx))
    for a, b in zip(g, w):
        assert _close(a, b, rel, abs_), f"row differs:\n spark {a}\n sql   {b}"
    return len(got)
