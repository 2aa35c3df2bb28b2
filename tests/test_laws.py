"""Identities the reports must satisfy on the stored sf0.01 tables."""

import os

import pytest
from pyspark.sql import functions as F

from costbook.plans import jobs
from tests.compare import at_reference_day


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _by_key(df, key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_profit_split_and_method_independence(spark, tables):
    key = ["security_name", "ticker", "currency"]
    reports = [_by_key(at_reference_day(f, spark, tables), key) for f in
               (jobs.valuation_report, jobs.valuation_report_fifo, jobs.valuation_report_lifo)]
    assert reports[0].keys() == reports[1].keys() == reports[2].keys()
    for k, avg in reports[0].items():
        for x in ("qc", "gc"):
            total = avg[f"total_pnl_{x}"]
            assert total == pytest.approx(avg[f"realised_pnl_{x}"] + avg[f"unrealised_pnl_{x}"] + avg[f"income_{x}"],
                                          rel=1e-9, abs=1e-6)
            for other in reports[1:]:
                assert other[k][f"total_pnl_{x}"] == pytest.approx(total, rel=1e-9, abs=1e-6)


def test_realised_minus_cost_is_the_same_for_every_method(spark, tables):
    # realised_M = cash flow + cost_M - income, so realised_M - cost_M cannot depend on M.
    for r in at_reference_day(jobs.cost_method_comparison, spark, tables).collect():
        base = r.realised_avg_gc - r.cost_avg_gc
        assert r.realised_fifo_gc - r.cost_fifo_gc == pytest.approx(base, rel=1e-9, abs=1e-6)
        assert r.realised_lifo_gc - r.cost_lifo_gc == pytest.approx(base, rel=1e-9, abs=1e-6)


def test_portfolio_value_on_valuation_day_equals_report(spark, tables):
    last = at_reference_day(jobs.daily_portfolio_value, spark, tables).orderBy(F.desc("date")).first()
    total = at_reference_day(jobs.valuation_report, spark, tables).agg(F.sum("market_value_gc")).first()[0]
    assert last.market_value_gc == pytest.approx(total, rel=1e-9, abs=1e-6)


def test_exposure_shares_sum_to_one(spark, tables):
    shares = [r.share for r in at_reference_day(jobs.currency_exposure, spark, tables).collect()]
    assert sum(shares) == pytest.approx(1.0)


def test_yearly_realised_profit_sums_to_final(spark, tables):
    yearly = {r.ticker: r.total for r in at_reference_day(jobs.realised_pnl_by_year, spark, tables)
              .groupBy("ticker").agg(F.sum("realised_gc").alias("total")).collect()}
    final = {r.ticker: r.realised_avg_gc for r in at_reference_day(jobs.cost_method_comparison, spark, tables).collect()}
    for t, v in final.items():
        assert yearly[t] == pytest.approx(v, rel=1e-9, abs=1e-6)


def test_open_lots_sum_to_final_cost_per_ticker(spark, tables):
    lots = {r.ticker: (r.qc, r.gc) for r in at_reference_day(jobs.open_lots_lifo, spark, tables)
            .groupBy("ticker").agg(F.sum("cost_qc").alias("qc"), F.sum("cost_gc").alias("gc")).collect()}
    for r in at_reference_day(jobs.cost_method_comparison, spark, tables).collect():
        qc, gc = lots.get(r.ticker, (0.0, 0.0))
        assert qc == pytest.approx(r.cost_lifo_qc, rel=1e-9, abs=1e-6)
        assert gc == pytest.approx(r.cost_lifo_gc, rel=1e-9, abs=1e-6)


def test_approximate_aggregates_stay_within_their_bounds(spark, tables):
    approx = {r.month: r.approx_tickers for r in at_reference_day(jobs.distinct_tickers_by_month, spark, tables).collect()}
    ledger = spark.read.parquet(os.path.join(tables, "trade_ledger.parquet"))
    exact = {r.month: r.n for r in ledger.groupBy(F.trunc("date", "month").cast("date").alias("month"))
             .agg(F.count_distinct("ticker").alias("n")).collect()}
    for m, n in exact.items():
        assert abs(approx[m] - n) <= max(1, round(0.05 * n))
    for r in at_reference_day(jobs.trade_value_quantiles, spark, tables).collect():
        assert r.p50 <= r.p90 <= r.p99


def test_money_weighted_return_is_a_root(spark, tables):
    rows = [r for r in at_reference_day(jobs.money_weighted_return, spark, tables).collect() if r.mwr is not None]
    assert rows and all(-0.99 < r.mwr < 100 for r in rows)
