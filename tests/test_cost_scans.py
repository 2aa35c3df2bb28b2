"""The scans behind average and lot cost, called on made-up Arrow batches."""

import datetime as dt

import pyarrow as pa
import pytest

from costbook.config import LIFO
from costbook.operators import average_cost, lot_months
from costbook.operators.cost_basis import CostError, LotBook
from costbook.plans.valuation import Valuation
from tests.conftest import bars_df, day, ledger_df

TRADES = [("A", 1, "Buy", 10.0), ("A", 1, "Sell", 4.0), ("A", 1, "Div", 6.0), ("A", 2, "Sell", 6.0), ("A", 2, "Buy", 5.0), ("B", 2, "Buy", 1.0)]
OPENING = {("A", 1): 0.0, ("A", 2): 6.0, ("B", 2): 0.0}


def batch(month_column, price=2.0, **more):
    columns = {
        "ticker": pa.array([t for t, *_ in TRADES]), month_column: pa.array([dt.date(2024, m, 1) for _, m, *_ in TRADES]),
        "date": pa.array([dt.datetime(2024, m, 1 + i) for i, (_, m, *_) in enumerate(TRADES)], pa.timestamp("us")),
        "seq": pa.array(range(len(TRADES)), pa.int64()), "type": pa.array([x[2] for x in TRADES]),
        "quantity": pa.array([x[3] for x in TRADES]), "price": pa.array([price] * len(TRADES), pa.float64()),
        "fees": pa.array([1.0] * len(TRADES)), "to_sgd": pa.array([0.5] * len(TRADES)), **more,
    }
    return pa.RecordBatch.from_pydict(columns)


def test_average_scan_does_not_depend_on_batches():
    rows = batch("_blk", _q_open=pa.array([OPENING[x[:2]] for x in TRADES]))
    names = [*rows.schema.names, *average_cost._MAPS, *average_cost._PREV, "_q_before", "_first", "_last"]
    run = lambda batches: pa.Table.from_batches(average_cost._month_scan(names, "fail", True)(iter(batches)))
    whole = run([rows])
    assert whole.equals(run([rows.slice(i, 1) for i in range(len(TRADES))]).combine_chunks())
    assert whole["_b_pqc"].to_pylist() == pytest.approx([20, 12, 12, 0, 10, 2])
    assert whole["_pb_pqc"].to_pylist() == pytest.approx([0, 20, 12, 0, 0, 0])
    assert whole["_q_before"].to_pylist() == [0, 10, 6, 6, 0, 0]
    assert whole["_last"].to_pylist() == [False, False, True, False, True, True]


def test_a_buy_without_a_price_is_named():
    rows = batch("_blk", price=None, _q_open=pa.array([0.0] * len(TRADES)))
    with pytest.raises(CostError, match="seq=0"):
        list(average_cost._month_scan([], "fail", False)(iter([rows])))


def test_lot_scan_reads_the_cost_once_a_row(monkeypatch):
    rows = batch("_month", _own=pa.array([True] * 3 + [False] + [True] * 2)).set_column(4, "type", pa.array(["Buy", "Sell", "Div", "Buy", "Sell", "Buy"]))
    calls, cost = [], LotBook.cost
    monkeypatch.setattr(LotBook, "cost", lambda book: calls.append(1) or cost(book))
    names = [*rows.schema.names, *lot_months._SCANNED.names]
    (found,) = lot_months._match(LIFO, names)(iter([rows]))
    # Three months are opened, and four of the five rows are trades.
    assert len(calls) == 3 + 4
    assert found["_qc"].to_pylist() == pytest.approx([21, 13, 13, -10, 3])
    assert found["_prev_qc"].to_pylist() == pytest.approx([0, 21, 13, 0, 0])


def made_up_valuation(spark):
    """Three months of two tickers; B begins with a Sell of units that it never held."""
    trades = [("A", 1, "Buy", 10.0), ("A", 1, "Sell", 4.0), ("A", 2, "Div", 1.0), ("A", 2, "Buy", 3.0), ("A", 3, "Sell", 9.0), ("A", 3, "Buy", 2.0),
              ("B", 1, "Sell", 5.0), ("B", 2, "Buy", 10.0), ("B", 3, "Sell", 2.0)]
    rows = [(i, day(1 + i, month=m), kind, t, t, "SGD", q, 2.0 + i, 1.0) for i, (t, m, kind, q) in enumerate(trades)]
    rates = [(pair, "SGD", dt.date(2024, 1, 1), 1.0) for pair in ("USD/SGD", "HKD/SGD")]
    return Valuation(ledger_df(spark, rows), bars_df(spark, rates), dt.date(2024, 12, 31))


def test_large_tickers_cost_the_same_in_months(spark, monkeypatch):
    rated = made_up_valuation(spark).rated()
    run = lambda: [tuple(r) for r in average_cost.average_cost(rated, "skip", True).orderBy("seq").drop("date").collect()]
    whole = run()
    monkeypatch.setattr(average_cost, "SPLIT_ROWS", 0)
    for found, expected in zip(run(), whole, strict=True):
        assert found == pytest.approx(expected)


def test_rates_used_twice_are_one_plan(spark):
    v = made_up_valuation(spark)
    assert v.rated().sameSemantics(v.rated())
