"""Edge cases of the accounting rules, on small ledgers built here."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from costbook import schemas
from costbook.config import AVERAGE, FIFO, LIFO
from costbook.operators import market_data as md
from costbook.operators.cost_basis import cost_basis, cost_scan
from costbook.operators.fx import daily_fx, require_rates, trade_fx_asof
from costbook.operators.ledger_sync import export_quarantine, sync_ledger
from costbook.operators.prices import latest_prices
from costbook.plans.valuation import Valuation
from costbook.sources.store import TableStore
from tests.conftest import bars_df, day, ledger_df

AS_OF = dt.date(2024, 1, 31)
SGD_BARS = [("USD/SGD", "SGD", dt.date(2024, 1, 2), 1.25), ("HKD/SGD", "SGD", dt.date(2024, 1, 2), 0.1875)]


def rated(spark, rows):
    ledger = ledger_df(spark, rows)
    fx = daily_fx(ledger, bars_df(spark, SGD_BARS), AS_OF)
    return require_rates(trade_fx_asof(ledger, fx, AS_OF))


def costs(spark, rows, method):
    return {r.seq: (r.cum_cost_qc, r.cum_cost_gc) for r in cost_basis(rated(spark, rows), method).collect()}


def test_backdated_buy_is_costed_in_date_order(spark):
    rows = [
        (1, day(5), "Buy", "A", "AAA", "SGD", 10.0, 10.0, 0.0),
        (2, day(6), "Sell", "A", "AAA", "SGD", 10.0, 12.0, 0.0),
        (3, day(3), "Buy", "A", "AAA", "SGD", 10.0, 20.0, 0.0),  # entered late, dated first
    ]
    fifo = costs(spark, rows, FIFO)
    assert fifo[3] == (200.0, 200.0) and fifo[1] == (300.0, 300.0) and fifo[2] == (100.0, 100.0)


def test_weekend_trade_takes_friday_rate(spark):
    ledger = ledger_df(spark, [(1, dt.datetime(2024, 1, 6, 14, 30), "Buy", "A", "AAA", "USD", 1.0, 1.0, 0.0)])
    bars = bars_df(spark, [("USD/SGD", "SGD", dt.date(2024, 1, 5), 1.5), ("USD/SGD", "SGD", dt.date(2024, 1, 8), 2.0)])
    fx = daily_fx(ledger, bars, AS_OF)
    assert trade_fx_asof(ledger, fx, AS_OF).first().to_sgd == 1.5


def test_currency_without_pair_fails_with_clear_error(spark):
    rows = [(1, day(3), "Buy", "E", "EEE", "EUR", 1.0, 1.0, 0.0)]
    with pytest.raises(Exception, match="no SGD rate for trade seq=1"):
        Valuation(ledger_df(spark, rows), bars_df(spark, SGD_BARS), AS_OF).report().collect()


OVERSOLD = [
    (1, day(3), "Buy", "A", "AAA", "SGD", 10.0, 100.0, 2.0),
    (2, day(4), "Sell", "A", "AAA", "SGD", 15.0, 100.0, 0.0),
]


@pytest.mark.parametrize("method", [FIFO, LIFO])
def test_overselling_lots_fails(spark, method):
    with pytest.raises(Exception, match="exceeds"):
        costs(spark, OVERSOLD, method)


def test_average_cost_goes_negative_when_oversold(spark):
    assert costs(spark, OVERSOLD, AVERAGE)[2] == pytest.approx((-498.0, -498.0))


@pytest.mark.parametrize("method", [FIFO, LIFO, AVERAGE])
def test_float_residue_closes_lots(spark, method):
    rows = [
        (1, day(3), "Buy", "A", "AAA", "SGD", 1.0, 10.0, 1.0),
        (2, day(3), "Buy", "A", "AAA", "SGD", 48.0, 11.0, 2.0),
        (3, day(4), "Sell", "A", "AAA", "SGD", 49.0, 12.0, 0.0),
        (4, day(5), "Buy", "A", "AAA", "SGD", 0.1, 10.0, 0.0),
        (5, day(5), "Buy", "A", "AAA", "SGD", 0.2, 10.0, 0.0),
        (6, day(6), "Sell", "A", "AAA", "SGD", 0.3, 10.0, 0.0),
    ]
    c = costs(spark, rows, method)
    assert c[3] == (0.0, 0.0) and c[6] == (0.0, 0.0)


@pytest.mark.parametrize("method", [FIFO, LIFO, AVERAGE])
def test_zero_sell_and_other_types_repeat_cost(spark, method):
    rows = [
        (1, day(3), "Buy", "A", "AAA", "SGD", 10.0, 10.0, 1.0),
        (2, day(4), "Sell", "A", "AAA", "SGD", 0.0, 12.0, 1.0),
        (3, day(5), "Interest", "A", "AAA", "SGD", 1.0, 5.0, 0.0),
        (4, day(6), "div", "A", "AAA", "SGD", 10.0, 1.0, 0.0),
    ]
    c = costs(spark, rows, method)
    assert c[1] == c[2] == c[3] == c[4] == (101.0, 101.0)


def test_unknown_type_is_cash_but_not_income(spark):
    rows = [(1, day(3), "Buy", "A", "AAA", "SGD", 1.0, 10.0, 0.0),
            (2, day(4), "Interest", "A", "AAA", "SGD", 1.0, 5.0, 0.0)]
    v = Valuation(ledger_df(spark, rows), bars_df(spark, SGD_BARS), AS_OF)
    e = {r.seq: r for r in v.enriched().collect()}
    assert e[2].cashflow_qc == 5.0 and e[2].income_qc == 0.0
    pos = v.positions().first()
    assert pos.realised_pnl_qc == pytest.approx(5.0)


def test_null_close_on_newest_bar(spark):
    bars = bars_df(spark, [("AAA", "SGD", dt.date(2024, 1, 3), 9.0), ("AAA", "SGD", dt.date(2024, 1, 4), None)])
    row = latest_prices(bars, AS_OF).first()
    assert row.latest_px_date == dt.date(2024, 1, 4) and row.latest_px is None
    rows = [(1, day(3), "Buy", "A", "AAA", "SGD", 1.0, 10.0, 0.0)]
    pos = Valuation(ledger_df(spark, rows), bars.unionByName(bars_df(spark, SGD_BARS)), AS_OF).positions().first()
    assert pos.latest_px == 0.0 and pos.market_value_qc == 0.0


def test_renamed_security_gives_two_rows_sharing_cost(spark):
    rows = [(1, day(3), "Buy", "Old Name", "AAA", "SGD", 1.0, 10.0, 0.0),
            (2, day(4), "Buy", "New Name", "AAA", "SGD", 1.0, 20.0, 0.0)]
    pos = Valuation(ledger_df(spark, rows), bars_df(spark, SGD_BARS), AS_OF).positions().collect()
    # Each row takes the ticker's cost on its own last row, so the cost shows in both.
    assert {p.security_name: p.cum_cost_qc for p in pos} == {"Old Name": 10.0, "New Name": 30.0}


def _exports(spark, rows):
    full = [(f, dt.datetime(2024, 2, 1), n, *r) for f, n, r in rows]
    return spark.createDataFrame(full, schemas.EXPORTS)


def test_sync_ignores_edits_and_loads_new_rows_sharing_a_key(spark):
    ledger = ledger_df(spark, [(7, day(3), "Buy", "A", "AAA", "SGD", 1.0, 10.0, 0.0)])
    exports = _exports(spark, [
        ("f1", 2, ("1/3/2024 0:00:00", "Buy", "A", "AAA", "SGD", "1", "11", "0")),  # edited price
        ("f1", 3, ("1/4/2024 9:05:00", "Buy", "A", "AAA", "SGD", "2", "10", "0")),
        ("f1", 4, ("1/4/2024 9:05:00", "Buy", "A", "AAA", "SGD", "3", "10", "0")),
        ("f1", 5, ("2024-01-04 09:05:00", "Buy", "A", "AAA", "SGD", "3", "10", "0")),
        ("f1", 6, ("1/4/2024 9:06:00", "Buy", "A", "AAA ", "SGD", "1,200", "10", "0")),
        ("f1", 7, (None, None, None, None, None, None, None, None)),
    ])
    added = sync_ledger(exports, ledger).orderBy("seq").collect()
    assert [(r.seq, r.line_no, r.quantity) for r in added] == [(8, 3, 2.0), (9, 4, 3.0)]
    reasons = {r.line_no: r.reason for r in export_quarantine(exports).collect()}
    assert reasons == {5: "bad_date", 6: "bad_number", 7: "blank"}
    # Running again against the updated ledger adds nothing.
    again = sync_ledger(exports, ledger.unionByName(spark.createDataFrame(
        [tuple(r)[:9] for r in added], schemas.LEDGER)))
    assert again.count() == 0


def test_epoch_to_local_bar_date(spark):
    df = spark.createDataFrame([(1704229200,)], "t long")
    from costbook.functions.columns import clock_time, epoch_to_bar_date

    row = df.select(
        epoch_to_bar_date("t").alias("sg"), epoch_to_bar_date("t", "America/New_York").alias("ny"),
    ).first()
    assert row.sg == dt.date(2024, 1, 3) and row.ny == dt.date(2024, 1, 2)
    s = spark.createDataFrame([(1704205800,)], "t long").select(
        clock_time("t").alias("hhmm"), clock_time("t", legacy_hours=True).alias("legacy")).first()
    assert (s.hhmm, s.legacy) == (2230, 2222)


def _payload(symbol, ts=(1704229200,), close=(1.0,), currency="USD"):
    body = {"chart": {"result": [{
        "meta": {"symbol": symbol, "currency": currency, "instrumentType": "EQUITY", "exchangeName": "X",
                 "firstTradeDate": 1, "gmtoffset": 0, "timezone": "UTC", "exchangeTimezoneName": "UTC",
                 "currentTradingPeriod": {"regular": {"start": 1704205800, "end": 1704229200},
                                          "pre": {"start": 1704205800, "end": 1704205800},
                                          "post": {"start": 1704229200, "end": 1704229200}}},
        "timestamp": list(ts),
        "indicators": {"quote": [{"open": list(close), "high": list(close), "low": list(close),
                                  "close": list(close), "volume": [1] * len(close)}]}}]}}
    return json.dumps(body)


def test_known_symbols_keep_keys_and_new_ones_are_numbered(spark):
    ledger = ledger_df(spark, [(i, day(3), "Buy", s, s, "USD", 1.0, 1.0, 0.0) for i, s in enumerate("ABCD", 1)])
    current = spark.createDataFrame(
        [(1, "B", "USD", "EQUITY", "X", 1, 0, "UTC", "UTC", 0, 0, 0, 0, 0, 0, 1),
         (5, "D", "USD", "EQUITY", "X", 1, 0, "UTC", "UTC", 0, 0, 0, 0, 0, 0, 1)], schemas.SECURITIES)
    t = dt.datetime(2024, 1, 3, 9)
    payloads = spark.createDataFrame(
        [(s, "1d", t, _payload(s)) for s in "ABC"] + [("D", "1d", t, "<html>busy</html>")], schemas.PAYLOADS)
    keys = {r.sec_id: r.sec_ik for r in md.refresh_securities(ledger, payloads, current).collect()}
    assert keys == {"A": 6, "B": 1, "C": 7}
    rejects = {r.symbol for r in md.security_rejects(ledger, payloads).collect()}
    assert "D" in rejects


def test_bad_payloads_leave_stored_bars_unchanged(spark):
    ledger = ledger_df(spark, [(1, day(3), "Buy", "A", "A", "USD", 1.0, 1.0, 0.0)])
    stored = bars_df(spark, [("A", "USD", dt.date(2024, 1, 2), 5.0)])
    t = dt.datetime(2024, 1, 3, 9)
    bad = [
        "not json at all",
        json.dumps({"chart": {"result": None, "error": {"code": "Not Found"}}}),
        json.dumps({"chart": {"result": []}}),
        _payload("A", ts=()),
        _payload("A", ts=(1704229200, 1704315600), close=(1.0,)),
    ]
    payloads = spark.createDataFrame([("A", "5d", t, b) for b in bad], schemas.PAYLOADS)
    statuses = sorted(r.status for r in md.chart_decode(payloads).collect())
    assert statuses == ["no_result", "no_result", "no_timestamp", "not_json", "unequal_arrays"]
    after = md.refresh_bars_incremental(stored, payloads, ledger).collect()
    assert [(r.bar_date, r.close) for r in after] == [(dt.date(2024, 1, 2), 5.0)]


def test_later_fetch_corrects_bar(spark):
    ledger = ledger_df(spark, [(1, day(3), "Buy", "A", "A", "USD", 1.0, 1.0, 0.0)])
    stored = bars_df(spark, [("A", "USD", dt.date(2024, 1, 2), 5.0)]).limit(0)
    payloads = spark.createDataFrame([
        ("A", "5d", dt.datetime(2024, 1, 3, 9), _payload("A", close=(1.0,))),
        ("A", "5d", dt.datetime(2024, 1, 3, 17), _payload("A", close=(2.0,))),
        ("A", "5d", dt.datetime(2024, 1, 3, 17), _payload("A", close=(2.0,))),  # exact repeat
    ], schemas.PAYLOADS)
    out = md.refresh_bars_incremental(stored, payloads, ledger).collect()
    assert [(r.bar_date, r.close, r.metadata.exchangeName) for r in out] == [(dt.date(2024, 1, 3), 2.0, "X")]


def test_failed_snapshot_write_keeps_previous_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    store.write_snapshot("securities", spark.createDataFrame([], schemas.SECURITIES))
    first = store.latest_version("securities")
    boom = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("disk gone"))).alias("x"))
    with pytest.raises(Exception):
        store.write_snapshot("securities", boom)
    assert store.latest_version("securities") == first
    assert store.securities().count() == 0


def test_split_average_scan_equals_sequential_scan_on_a_hot_ticker(spark):
    rnd = random.Random(7)
    rows, seq = [], 0
    held = {"HOT": 0, "COLD": 0}  # in tenths of a unit, so the book never drifts
    start = dt.datetime(2020, 1, 1)
    for i in range(3000):
        ticker = "HOT" if i % 3 else "COLD"
        when = start + dt.timedelta(hours=7 * i + rnd.randint(0, 5))
        seq += 1
        if held[ticker] > 0 and rnd.random() < 0.4:
            tenths = held[ticker] if rnd.random() < 0.1 else rnd.randint(0, held[ticker])
            held[ticker] -= tenths
            rows.append((seq, when, "Sell", ticker, ticker, "USD", tenths / 10, 10.0, 1.0))
        elif rnd.random() < 0.05:
            rows.append((seq, when, rnd.choice(["Div", "Interest"]), ticker, ticker, "USD", 1.0, 0.5, 0.0))
        else:
            tenths = rnd.randint(1, 500)
            held[ticker] += tenths
            rows.append((seq, when, "Buy", ticker, ticker, "USD", tenths / 10, round(rnd.uniform(5, 50), 2), 1.25))
    ledger = ledger_df(spark, rows)
    bars = bars_df(spark, [("USD/SGD", "SGD", dt.date(2019, 12, 31), 1.25), ("USD/SGD", "SGD", dt.date(2021, 6, 1), 1.5)])
    fx = daily_fx(ledger, bars, dt.date(2026, 12, 31))
    r = trade_fx_asof(ledger, fx, dt.date(2026, 12, 31))
    split = {x.seq: x for x in cost_basis(r, AVERAGE).collect()}
    whole = {x.seq: x for x in cost_scan(r, (AVERAGE,)).collect()}
    assert len(split) == len(whole) == len(rows)
    for s, w in whole.items():
        assert split[s].cum_cost_qc == pytest.approx(w.cost_qc_avg, rel=1e-9, abs=1e-6)
        assert split[s].cum_cost_gc == pytest.approx(w.cost_gc_avg, rel=1e-9, abs=1e-6)
