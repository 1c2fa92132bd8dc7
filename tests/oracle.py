"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame, places: int) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_bool_dtype(s):
            out[c] = pd.Series([None if v is None or (isinstance(v, float) and math.isnan(v)) else bool(v) for v in s], dtype=object)
        elif pd.api.types.is_float_dtype(s) or pd.api.types.is_integer_dtype(s) or s.dtype == object and s.map(lambda v: isinstance(v, (float, int, np.number))).all():
            def fix(v):
                if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NA:
                    return None
                f = float(v)
                if math.isinf(f):
                    return f
                return round(f, places) + 0.0
            out[c] = pd.Series([fix(v) for v in s], dtype=object)
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = pd.Series([None if pd.isna(v) else pd.Timestamp(v).isoformat() for v in s], dtype=object)
        else:
            out[c] = pd.Series([_text(v) for v in s], dtype=object)
    return out


def _text(v):
    if v is None or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (datetime.date, pd.Timestamp)):
        return pd.Timestamp(v).isoformat()
    return str(v)


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_matches_sql(result, sql: str, data_dir: str, places: int = 6, rel: float = 1e-9) -> None:
    """Assert the Spark DataFrame equals the SQL result as a multiset of rows."""
    got = result.toPandas()
    want = duck(data_dir).execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g = _rows(_normalise(got, places))
    w = _rows(_normalise(want, places))
    for a, b in zip(g, w):
        for x, y, col in zip(a, b, got.columns):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=10 ** (-places + 1)), (col, a, b)
            else:
                assert x == y, (col, a, b)
