"""Compare a Spark result with a DuckDB result, order-insensitively, floats within tolerance."""

from __future__ import annotations

import datetime as dt
import inspect

import duckdb
import numpy as np
import pandas as pd

TABLES = ["trade_ledger", "trade_exports", "chart_payloads", "daily_bars", "securities", "action_payloads"]


def at_reference_day(job, spark, tables_dir: str):
    """Run a job at the valuation day of the reference SQL, if it takes one."""
    dated = "as_of" in inspect.signature(job).parameters
    return job(spark, tables_dir, as_of="2026-12-31") if dated else job(spark, tables_dir)


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute("SET memory_limit = '8GB'")
    con.execute("SET preserve_insertion_order = false")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(col: pd.Series) -> pd.Series:
    if col.dtype == object:
        sample = col.dropna()
        if len(sample) and isinstance(sample.iloc[0], (dt.date, dt.datetime)):
            return pd.to_datetime(col)
    if str(col.dtype).startswith("datetime64"):
        return pd.to_datetime(col).astype("datetime64[us]")
    return col


def _sortable(df: pd.DataFrame, key: list[str]) -> pd.DataFrame:
    tmp = df.copy()
    for k in key:
        tmp[k] = tmp[k].map(lambda v: "\x00null" if v is None or (isinstance(v, float) and np.isnan(v)) else str(v))
    order = tmp.sort_values(key, kind="mergesort").index
    return df.loc[order].reset_index(drop=True)


def assert_same(got: pd.DataFrame, want: pd.DataFrame, key: list[str], rtol=1e-9, atol=1e-6) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    got = got.apply(_norm)
    want = want.apply(_norm)
    got, want = _sortable(got, key), _sortable(want, key)
    for c in got.columns:
        a, b = got[c], want[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            a = pd.to_numeric(a, errors="coerce").to_numpy(dtype=float)
            b = pd.to_numeric(b, errors="coerce").to_numpy(dtype=float)
            ok = np.isclose(a, b, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), (c, got[~ok].head(3).to_dict("records"), want[~ok].head(3).to_dict("records"))
        else:
            left = a.astype(object).where(a.notna(), None).tolist()
            right = b.astype(object).where(b.notna(), None).tolist()
            if left != right:
                bad = [i for i, (x, y) in enumerate(zip(left, right)) if x != y and str(x) != str(y)]
                assert not bad, (c, [(left[i], right[i]) for i in bad[:3]])
