"""Results worked out by hand for small ledgers and payloads, all made up for the tests."""

import datetime as dt
import json

import pytest

from costbook import schemas
from costbook.config import as_date
from costbook.functions.columns import is_plain_number, parse_month_first_time
from costbook.operators import cost_basis, fx, lot_months, market_data, prices, reports
from costbook.operators.average_cost import average_cost
from costbook.plans.valuation import Valuation
from costbook.sources.store import TableStore
from tests.conftest import bars_df, day, ledger_df

AS_OF = dt.date(2024, 1, 31)


def valuation(spark, trades, bars=()):
    """Trades are (day, type, name, quantity, price, fees) of one SGD ticker, in arrival order."""
    rows = [(i, day(d), t, name, "AAA", "SGD", float(q), float(p), float(f)) for i, (d, t, name, q, p, f) in enumerate(trades)]
    known = [("AAA", "SGD", dt.date(2024, 1, d), c) for d, c in bars]
    rates = [(pair, "SGD", dt.date(2024, 1, 1), 1.0) for pair in ("USD/SGD", "HKD/SGD")]
    return Valuation(ledger_df(spark, rows), bars_df(spark, known + rates), AS_OF)


def test_reports_default_to_the_run_date():
    assert abs(as_date(None) - dt.date.today()) <= dt.timedelta(days=1)


def test_float_residue_takes_nothing_from_the_next_lot(spark):
    v = valuation(spark, [(2, "Buy", "A", 0.1, 10, 0), (3, "Buy", "A", 0.2, 10, 0), (4, "Buy", "A", 5, 10, 0), (5, "Sell", "A", 0.1 + 0.2, 10, 0)])
    row = lot_months.sale_matches(v.rated(), "FIFO").first()
    assert (row.min_buy_date, row.max_buy_date) == (day(2), day(3))


def test_skipped_sell_on_an_empty_book_changes_nothing(spark):
    v = valuation(spark, [(2, "Sell", "A", 5, 9, 0), (3, "Buy", "A", 10, 10, 0), (4, "Sell", "A", 2, 11, 0)])
    rows = average_cost(v.rated(), empty_sell="skip").orderBy("seq").collect()
    assert [r.cum_cost_gc for r in rows] == [0.0, 100.0, 80.0]
    with pytest.raises(Exception, match="empty book"):
        average_cost(v.rated()).collect()


def test_newest_lots_go_first(spark):
    v = valuation(spark, [(2, "Buy", "A", 10, 100, 2), (3, "Buy", "A", 10, 120, 4), (5, "Sell", "A", 5, 130, 1)])
    sale = reports.realised_pnl_by_sale(v.enriched_multi(("LIFO",), with_prev=True), "lifo").first()
    assert (sale.proceeds_gc, sale.cost_released_gc, sale.realised_gc) == (649.0, 600.0, 49.0)
    held = lot_months.sale_matches(v.rated(), "LIFO").first()
    assert (held.mean_holding_days, held.min_buy_date, held.max_buy_date) == (2.0, day(3), day(3))


def test_position_history(spark):
    v = valuation(spark, [(2, "Buy", "A", 10, 10, 1), (2, "Buy", "A", 10, 20, 1), (4, "Sell", "A", 10, 30, 1)])
    rows = reports.position_history(v.enriched()).orderBy("day").collect()
    assert [(r.day.day, r.quantity, r.cum_cost_gc, r.cashflow_gc) for r in rows] == [(2, 20.0, 302.0, -302.0), (4, 10.0, 152.0, -3.0)]


def test_fx_rate_changes(spark):
    closes = [(1, 1.0), (2, 2.0), (3, None), (4, 1.0), (5, 0.0), (8, 3.0)]
    bars = bars_df(spark, [("USD/SGD", "SGD", dt.date(2024, 1, d), c) for d, c in closes])
    rows = fx.fx_rate_changes(bars, AS_OF, top=1).orderBy("bar_date").collect()
    assert [(r.bar_date.day, r.change, r.flagged) for r in rows] == [
        (1, None, False), (2, 1.0, True), (4, -0.5, False), (5, -1.0, False), (8, None, False)
    ]


def test_a_zero_close_gives_no_return(spark):
    bars = bars_df(spark, [("AAA", "SGD", dt.date(2024, 1, d), c) for d, c in ((1, 0.0), (2, 5.0), (3, 10.0))])
    assert [r.ret for r in prices.daily_returns(bars).orderBy("bar_date").collect()] == [None, None, 1.0]


def test_final_newlines_are_no_part_of_numbers_and_times(spark):
    df = spark.createDataFrame([("12", "1/2/2024 3:04:05"), ("12\n", "1/2/2024 3:04:05\n")], "n string, t string")
    rows = df.select(is_plain_number("n").alias("n"), parse_month_first_time("t").alias("t")).collect()
    assert [tuple(r) for r in rows] == [(True, dt.datetime(2024, 1, 2, 3, 4, 5)), (False, None)]


def body(volume="[1.0]", symbol="AAA", at=1704153600):
    quote = f'{{"open":[1],"high":[1],"low":[1],"close":[1],"volume":{volume}}}'
    meta = json.dumps({"symbol": symbol, "currency": "SGD", "instrumentType": "EQUITY", "exchangeName": "X"})
    return f'{{"chart":{{"result":[{{"meta":{meta},"timestamp":[{at}],"indicators":{{"quote":[{quote}]}}}}]}}}}'


def payloads(spark, rows):
    return spark.createDataFrame([(s, "5d", day(i + 1), b) for i, (s, b) in enumerate(rows)], schemas.PAYLOADS)


@pytest.mark.parametrize(("text", "status"), [
    (body(), "ok"), (body("[1]") + " \n", "ok"), (body("[1, 2]"), "unequal_arrays"), (body() + " more", "not_json"),
    (body() + body(), "not_json"), (body() + "," + body(), "not_json"), (body() + ",7", "not_json"), (body() + "]", "not_json"),
    (body().replace('"', "'"), "not_json"), (body()[:-3], "not_json"), ("", "not_json"), (None, "not_json"),
    ("[]", "no_result"), ("null", "no_result"), ('"busy"', "no_result"), ("{}", "no_result"),
])
def test_payload_status(spark, text, status):
    assert market_data.chart_decode(payloads(spark, [("AAA", text)])).first().status == status


def test_whole_volumes_written_as_decimals(spark):
    usable = market_data.usable_payloads(payloads(spark, [("AAA", body("[12.0]"))]))
    assert market_data.payload_bars(usable).first().volume == 12


def test_security_keys_are_never_reused(spark, tmp_path):
    ledger = ledger_df(spark, [(i, day(1), "Buy", s, s, "SGD", 1.0, 1.0, 0.0) for i, s in enumerate("ABC")])
    none = spark.createDataFrame([], schemas.SECURITIES)
    store = TableStore(spark, str(tmp_path)).initialise(ledger, none, spark.createDataFrame([], schemas.BARS))
    seen = []
    for symbols in ("AB", "A", "AC", "ABC"):
        landed = payloads(spark, [(s, body(symbol=s)) for s in symbols])
        store.write_securities(market_data.refresh_securities(ledger, landed, store.security_keys()))
        seen.append({r.sec_id: r.sec_ik for r in store.securities().collect()})
    first = seen[0]
    assert seen[1] == {"A": first["A"]}
    assert seen[2]["C"] > max(first.values())
    assert seen[3] == {**first, "C": seen[2]["C"]}


def test_trade_time_text_is_read_twice_at_most(spark):
    # Filters evaluate the whole expression again, so every further use of the text costs time on each export line.
    assert str(parse_month_first_time("sold_at")).count("sold_at") == 2
