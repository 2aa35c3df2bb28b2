"""Splits and dividends worked out by hand; all responses and trades are made up for the tests."""

import datetime as dt
import json

import pytest

from costbook import schemas
from costbook.operators import attribution, corporate_actions as ca
from costbook.plans import nightly
from costbook.plans.valuation import Valuation
from costbook.sources.store import TableStore
from tests.conftest import bars_df, day, ledger_df


def noon(d, month=1):
    return int(dt.datetime(2024, month, d, 12, tzinfo=dt.timezone.utc).timestamp())


def response(symbol, closes, dividends=(), splits=(), fetched=20, answered=None, events=True):
    """closes: (day of January, close); dividends: (day, amount); splits: (day, numerator, denominator)."""
    prices = [c for _, c in closes]
    result = {
        "meta": {"symbol": answered or symbol, "currency": "SGD"},
        "timestamp": [noon(d) for d, _ in closes],
        "indicators": {"quote": [{"open": prices, "high": [None] * len(prices), "low": prices, "close": prices, "volume": [10] * len(prices)}]},
    }
    if events:
        result["events"] = {"dividends": [{"date": noon(d), "amount": a} for d, a in dividends],
                            "splits": [{"date": noon(d), "numerator": n, "denominator": m} for d, n, m in splits]}
    return symbol, day(fetched), json.dumps({"chart": {"result": [result]}})


def responses(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.ACTION_PAYLOADS)


def test_closes_are_restated_for_later_splits_and_dividends(spark):
    r = response("AAA", [(2, 100.0), (3, 50.0), (4, 48.0)], dividends=[(4, 2.0), (4, 3.0), (9, 7.0)], splits=[(3, 2, 1), (9, 5, 1)])
    rows = ca.split_adjusted_prices(responses(spark, r, r)).orderBy("bar_date").collect()
    assert [(x.close, x.split_factor, x.split_close) for x in rows] == [(100.0, 2.0, 50.0), (50.0, 1.0, 50.0), (48.0, 1.0, 48.0)]
    assert [x.total_return_close for x in rows] == pytest.approx([45.0, 45.0, 48.0])


def test_dividend_shares_are_worked_out_before_bars_become_rows(spark):
    """Work on all bars of a response in a step behind `explode` would be repeated for every bar."""
    r = response("AAA", [(2, 100.0), (3, 50.0)], dividends=[(3, 2.0)])
    plan = ca.split_adjusted_prices(responses(spark, r))._jdf.queryExecution().optimizedPlan().toString()
    behind_explode, _, before = plan.partition("Generate explode(bars")
    assert "array_max" in before and "array_max" not in behind_explode


def test_odd_responses(spark):
    good = response("AAA", [(2, 10.0), (2, 11.0), (3, None), (4, 0.0)], events=False)
    broken = ("AAA", day(25), '{"chart":')
    older = response("AAA", [(2, 99.0)], fetched=10)
    empty = response("BBB", [(2, None)], dividends=[(2, 1.0)])
    rows = ca.split_adjusted_prices(responses(spark, good, broken, older, empty)).collect()
    assert [(x.symbol, x.bar_date.day, x.total_return_close) for x in rows] == [("AAA", 2, 11.0)]
    assert ca.split_adjusted_prices(responses(spark)).count() == 0


def test_dividends_are_compared_with_the_holding_before_the_ex_date(spark):
    r = response("AAA", [(2, 10.0), (20, 10.0)], dividends=[(5, 0.5), (15, 1.0)])
    trades = [(2, "Buy", 10, 9), (4, "Buy", 10, 9), (5, "Sell", 5, 9), (8, "Div", 20, 0.5), (12, "Dividend", 1, 1), (16, "Sell", 15, 9)]
    ledger = ledger_df(spark, [(i, day(d), t, "A", "AAA", "SGD", float(q), float(p), 1.0) for i, (d, t, q, p) in enumerate(trades)])
    rows = ca.dividend_reconciliation(responses(spark, r), ledger, dt.date(2024, 1, 31)).orderBy("ex_date").collect()
    assert [(x.units_held, x.expected_qc, x.n_booked, x.booked_qc, x.difference_qc) for x in rows] == [
        (20.0, 10.0, 1, 10.0, 0.0), (15.0, 15.0, 0, 0.0, -15.0)]


def test_forecast_repeats_the_last_year(spark):
    r = response("AAA", [(2, 10.0), (30, 10.0)], dividends=[(5, 0.5)])
    report = spark.createDataFrame([("A", "AAA", "USD", 10.0, 1.5)], "security_name string, ticker string, currency string, quantity_signed double, to_sgd double")
    for as_of, expected in ((dt.date(2024, 1, 31), 2025), (dt.date(2026, 1, 4), 2026), (dt.date(2026, 1, 5), 2027)):
        (x,) = ca.dividend_forecast(responses(spark, r), report, as_of).collect()
        assert (x.expected_date, x.income_qc, x.income_gc) == (dt.date(expected, 1, 5), 5.0, 7.5)


def test_backfill_fills_gaps_once(spark, tmp_path):
    bars = bars_df(spark, [("AAA", "SGD", dt.date(2024, 1, 2), None), ("AAA", "SGD", dt.date(2024, 1, 4), 7.0)])
    securities = spark.createDataFrame([], schemas.SECURITIES)
    store = TableStore(spark, str(tmp_path)).initialise(ledger_df(spark, []), securities, bars)
    landed = responses(
        spark, response("AAA", [(2, 10.0), (3, 6.0), (4, 6.0)], splits=[(3, 2, 1)]), response("BBB", [(2, 1.0)], answered="CCC"), ("DDD", day(2), "x"))
    filled = nightly.backfill_bars(store, landed).orderBy("bar_date").collect()
    assert [(x.bar_date.day, x.open, x.high, x.close, x.reason) for x in filled] == [(2, 5.0, None, 5.0, "null_close"), (3, 6.0, None, 6.0, "missing")]
    assert [x.close for x in store.bars().orderBy("bar_date").collect()] == [5.0, 6.0, 7.0]
    assert [x.requested_symbol for x in store.read_latest("action_rejects").collect()] == ["DDD"]
    assert nightly.backfill_bars(store, landed).count() == 0


def test_monthly_profits_add_up(spark):
    trades = [(1, 10, "Buy", 10, 10), (3, 5, "Sell", 10, 12), (5, 5, "Buy", 1, 10)]
    ledger = ledger_df(spark, [(i, day(d, month=m), t, "A", "AAA", "SGD", float(q), float(p), 0.0) for i, (m, d, t, q, p) in enumerate(trades)])
    known = [("AAA", "SGD", dt.date(2024, 1, 31), 11.0), ("AAA", "SGD", dt.date(2024, 5, 20), 13.0)]
    rates = [(pair, "SGD", dt.date(2024, 1, 1), 1.0) for pair in ("USD/SGD", "HKD/SGD")]
    v = Valuation(ledger, bars_df(spark, known + rates), dt.date(2024, 6, 15))
    rows = attribution.monthly_profit_attribution(v.valued(), v.bars, v.fx(), v.day).orderBy("month").collect()
    assert [(x.month.month, x.value_end_gc, x.profit_gc) for x in rows] == [(1, 110.0, 10.0), (2, 110.0, 0.0), (3, 0.0, 10.0), (5, 13.0, 3.0), (6, 13.0, 0.0)]
    assert sum(x.profit_gc for x in rows) == v.positions().first().total_pnl_gc
