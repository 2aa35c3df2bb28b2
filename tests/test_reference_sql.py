"""Every job with reference SQL matches DuckDB on the stored tables, full and odd copies."""

import os

import pytest

from costbook.operators import (
     cost_basis, fx, market_data, prices,
)
from costbook.plans import jobs
from tests.compare import assert_same, duck


def _folders(data_dir):
    out = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


def _flat_bars(df):
    meta = df["metadata"].map(lambda m: m if isinstance(m, dict) else (m.asDict() if m is not None else {}))
    for f in ("symbol", "currency", "instrumentType", "exchangeName", "firstTradeDate", "gmtoffset", "timezone",
              "exchangeTimezoneName"):
        df["m_" + f] = meta.map(lambda m, f=f: m.get(f))
    return df.drop(columns=["metadata"])


def test_chart_decode_matches(spark, data_dir):
    for folder in _folders(data_dir):
        assert_same(jobs.chart_decode(spark, folder).toPandas(), duck(folder, market_data.CHART_DECODE_SQL),
                    ["requested_symbol", "fetch_range", "fetched_at", "status", "n_bars"])


def test_chart_to_bars_matches(spark, data_dir):
    for folder in _folders(data_dir):
        assert_same(jobs.chart_to_bars(spark, folder).toPandas(), duck(folder, market_data.CHART_TO_BARS_SQL),
                    ["requested_symbol", "fetch_range", "fetched_at", "pos"])


def test_refresh_bars_incremental_matches(spark, data_dir):
    key = ["bar_date", "m_symbol", "m_currency", "m_exchangeName", "m_instrumentType", "close", "open", "volume"]
    for folder in _folders(data_dir):
        got = _flat_bars(jobs.refresh_bars_incremental(spark, folder).toPandas())
        want = _flat_bars(duck(folder, market_data.REFRESH_BARS_INCREMENTAL_SQL))
        assert_same(got, want, key)
