import pytest

from costbook.config import AVERAGE, FIFO, LIFO
from costbook.operators.cost_basis import cost_basis
from costbook.plans.valuation import Valuation
from tests.golden import AAA_COST, AS_OF, golden_bars, golden_ledger


@pytest.fixture(scope="module")
def valuation(spark):
    return Valuation(golden_ledger(spark), golden_bars(spark), AS_OF)


def test_trade_rates_and_running_quantities(valuation):
    rows = {r.seq: r for r in valuation.enriched().collect()}
    assert [rows[s].to_sgd for s in range(1, 9)] == [1.25, 1.5, 1.5, 1.25, 1.5, 1.0, 1.0, 0.1875]
    assert [rows[s].cum_quantity for s in range(1, 9)] == [10, 20, 15, 15, 7.5, 100, 0, 200]
    assert [rows[s].cashflow_qc for s in range(1, 9)] == [-1002, -1204, 649, 30.5, 1049, -201, 249, -2008]
    assert rows[1].lagged_cum_quantity is None and rows[3].lagged_cum_quantity == 20
    assert rows[4].income_qc == 30.5 and rows[4].income_gc == 38.125


@pytest.mark.parametrize("method", [FIFO, LIFO, AVERAGE])
def test_cost_after_every_row(valuation, method):
    got = {r.seq: (r.cum_cost_qc, r.cum_cost_gc) for r in cost_basis(valuation.rated(), method).collect()}
    for seq, (qc, gc) in AAA_COST[method].items():
        assert got[seq] == pytest.approx((qc, gc), abs=1e-9)
    assert got[7] == (0.0, 0.0)
    assert got[8] == pytest.approx((2008, 376.5))


EXPECTED_AAA = {
    FIFO: dict(cum_cost_qc=904, cum_cost_gc=1356, unrealised_pnl_qc=221, unrealised_pnl_gc=331.5,
               realised_pnl_qc=396, realised_pnl_gc=844.5),
    LIFO: dict(cum_cost_qc=752, cum_cost_gc=940, unrealised_pnl_qc=373, unrealised_pnl_gc=747.5,
               realised_pnl_qc=244, realised_pnl_gc=428.5),
    AVERAGE: dict(cum_cost_qc=831, cum_cost_gc=1152.25, unrealised_pnl_qc=294, unrealised_pnl_gc=535.25,
                  realised_pnl_qc=323, realised_pnl_gc=640.75),
}


@pytest.mark.parametrize("method", [FIFO, LIFO, AVERAGE])
def test_positions(valuation, method):
    pos = {r.ticker: r.asDict() for r in valuation.positions(method).collect()}
    aaa = pos["AAA"]
    common = dict(cashflow_qc=-477.5, cashflow_gc=-473.375, income_qc=30.5, income_gc=38.125,
                  market_value_qc=1125, market_value_gc=1687.5, total_pnl_qc=647.5, total_pnl_gc=1214.125,
                  investment_qc=2206, investment_gc=3058.5, divestment_qc=1702, divestment_gc=2553,
                  fees=8.5, fees_gc=12.125)
    for k, v in {**common, **EXPECTED_AAA[method]}.items():
        assert aaa[k] == pytest.approx(v, abs=1e-9), k
    bbb, ccc = pos["BBB"], pos["CCC"]
    assert bbb["quantity_signed"] == 0 and bbb["realised_pnl_qc"] == 48 and bbb["total_pnl_gc"] == 48
    assert ccc["latest_px"] == 0 and ccc["latest_px_date"] is None
    assert ccc["cum_cost_gc"] == pytest.approx(376.5) and ccc["unrealised_pnl_gc"] == pytest.approx(-376.5)
    assert aaa["valuation_date"] == "2024-01-08"


def test_report_hides_closed_positions(valuation):
    assert sorted(r.ticker for r in valuation.report().collect()) == ["AAA", "CCC"]
