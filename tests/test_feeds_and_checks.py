"""Worksheet files, full reloads, security versions and price comparisons on rows made up for the tests."""

import datetime as dt
import json

import pytest

from costbook import schemas
from costbook.operators import ledger_checks, market_data
from costbook.plans import nightly
from costbook.sources.store import TableStore
from costbook.streaming import jobs
from tests.conftest import bars_df, day, ledger_df


def body(symbol, days, currency="SGD", exchange="X"):
    """A chart response with one quote for each day of January 2024."""
    times = [int(dt.datetime(2024, 1, d, 2, tzinfo=dt.timezone.utc).timestamp()) for d in days]
    quote = {k: [float(d) for d in days] for k in ("open", "high", "low", "close", "volume")}
    meta = {"symbol": symbol, "currency": currency, "instrumentType": "EQUITY", "exchangeName": exchange}
    return json.dumps({"chart": {"result": [{"meta": meta, "timestamp": times, "indicators": {"quote": [quote]}}]}})


def test_full_reload_replaces_only_symbols_with_usable_history(spark, tmp_path):
    bars = bars_df(spark, [(s, "SGD", dt.date(2023, 1, d), 9.0) for s in ("AAA", "BBB") for d in (1, 2, 3)])
    securities = spark.createDataFrame([("AAA",), ("BBB",), ("CCC",)], "sec_id string")
    known = spark.createDataFrame([], schemas.SECURITIES).unionByName(securities, allowMissingColumns=True)
    store = TableStore(spark, str(tmp_path)).initialise(ledger_df(spark, []), known, bars)
    landed = spark.createDataFrame(
        [("AAA", "30y", day(5), body("AAA", [2, 3])), ("BBB", "30y", day(5), "broken"), ("BBB", "5d", day(5), body("BBB", [2]))],
        schemas.PAYLOADS,
    )
    for before in (3, 2):
        counts = nightly.full_history_reload(store, landed).orderBy("symbol").collect()
        assert [tuple(r) for r in counts] == [("AAA", "AAA", True, before, 2), ("BBB", "BBB", False, 3, 3), ("CCC", "CCC", False, 0, 0)]
    assert [r.status for r in store.read_latest("reload_rejects").collect()] == ["not_json"]


def test_newest_fetch_wins_however_it_arrives(spark, tmp_path):
    """A batch feed and a full reload, then a stream of older and newer payloads, on one table."""
    bars = bars_df(spark, [("AAA", "SGD", dt.date(2023, 1, 1), 9.0)])
    known = spark.createDataFrame([], schemas.SECURITIES)
    trades = [(i, day(1), "Buy", s, s, "SGD", 1.0, 1.0, 0.0) for i, s in enumerate(("AAA", "BBB"))]
    store = TableStore(spark, f"{tmp_path}/tables").initialise(ledger_df(spark, trades), known, bars)
    landed = lambda *rows: spark.createDataFrame(rows, schemas.PAYLOADS)
    priced = lambda symbol, days, close: body(symbol, days).replace('"close": [2.0', f'"close": [{close}')

    counts = nightly.market_data_feed(store, landed(("AAA", "5d", day(10), priced("AAA", [2, 3], 20.0)))).collect()
    assert [(r.sec_id, r.bars_before, r.bars_after) for r in counts] == [("AAA", 1, 3)]
    full = nightly.full_history_reload(store, landed(("BBB", "30y", day(10), priced("BBB", [2], 30.0)))
                                       .unionByName(landed(("AAA", "5d", day(11), "unused"))), ["BBB"]).collect()
    assert [(r.symbol, r.rows_after) for r in full] == [("BBB", 1)]

    def stream(*rows):
        landed(*rows).write.mode("append").parquet(f"{tmp_path}/landing")
        jobs.stream_bars_upsert(spark, store, f"{tmp_path}/landing", f"{tmp_path}/checkpoint")
        rows = store.bars().where("bar_date = '2024-01-02'").collect()
        return {r.metadata.symbol: r.close for r in rows}

    older = stream(*[(s, "5d", day(9), priced(s, [2], 1.0)) for s in ("AAA", "BBB")])
    assert older == {"AAA": 20.0, "BBB": 30.0}
    assert stream(("BBB", "5d", day(12), priced("BBB", [2], 31.0))) == {"AAA": 20.0, "BBB": 31.0}
    assert sorted(r.sec_id for r in store.securities().collect()) == ["AAA", "BBB"]
    assert store.read_latest("latest_payloads").count() == 2


def test_security_versions(spark):
    seen = [(1, "X"), (2, "X"), (3, "Y"), (3, "Y"), (4, "X")]
    rows = spark.createDataFrame([("AAA", "5d", day(d), body("AAA", [d], exchange=x)) for d, x in seen], schemas.PAYLOADS)
    found = market_data.securities_history(rows).orderBy("version").collect()
    assert [(r.version, r.valid_from, r.valid_to, r.exchange_name, r.cur_ind) for r in found] == [
        (1, day(1), day(3), "X", 0), (2, day(3), day(4), "Y", 0), (3, day(4), None, "X", 1),
    ]


def test_trade_prices_against_recent_closes(spark):
    trades = [(i, day(d, 9), t, "A", "AAA", c, q, 11.0, 0.0) for i, (d, t, c, q) in enumerate([
        (2, "Buy", "SGD", 1.0), (4, "Sell", "SGD", 1.0), (12, "Buy", "SGD", 1.0), (13, "Buy", "SGD", 1.0),
        (5, "Buy", "USD", 1.0), (5, "Div", "SGD", 1.0), (5, "Buy", "SGD", 0.0)])]
    bars = bars_df(spark, [("AAA", "SGD", dt.date(2024, 1, 3), 10.0), ("AAA", "SGD", dt.date(2024, 1, 5), 0.0)])
    found = ledger_checks.trade_price_check(ledger_df(spark, trades), bars).orderBy("seq").collect()
    assert [(r.seq, r.ref_close, r.deviation) for r in found] == [
        (0, None, None), (1, 10.0, pytest.approx(0.1)), (2, 0.0, None), (3, None, None), (4, None, None),
    ]
