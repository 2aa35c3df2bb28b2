"""Lot methods against brute-force forms written from their definitions."""

import datetime as dt
import random

import pytest

from costbook.config import FIFO, LIFO
from costbook.operators.cost_basis import cost_basis
from costbook.operators.fx import daily_fx, trade_fx_asof
from costbook.operators.lot_months import open_lots, sale_matches
from tests.conftest import bars_df, ledger_df

EPS = 1e-9


def _ledger(seed, n=400):
    rnd = random.Random(seed)
    rows, held = [], 0
    start = dt.datetime(2021, 3, 1)
    for i in range(n):
        when = start + dt.timedelta(hours=5 * i)
        if held and rnd.random() < 0.45:
            tenths = held if rnd.random() < 0.15 else rnd.randint(0, held)
            held -= tenths
            rows.append((i + 1, when, "Sell", "L", "LOT", "HKD", tenths / 10, 3.0, 0.5))
        elif rnd.random() < 0.05:
            rows.append((i + 1, when, "Div", "L", "LOT", "HKD", held / 10, 0.1, 0.0))
        else:
            tenths = rnd.randint(1, 300)
            held += tenths
            rows.append((i + 1, when, "Buy", "L", "LOT", "HKD", tenths / 10, round(rnd.uniform(1, 9), 2),
                         round(rnd.uniform(0, 2), 2)))
    return rows


def _rated(spark, rows):
    ledger = ledger_df(spark, rows)
    bars = bars_df(spark, [("HKD/SGD", "SGD", dt.date(2021, 1, 4), 0.17), ("HKD/SGD", "SGD", dt.date(2021, 9, 1), 0.18)])
    return trade_fx_asof(ledger, daily_fx(ledger, bars, dt.date(2026, 12, 31)), dt.date(2026, 12, 31))


def _brute(rows, rate_of, newest_first):
    """Cost after each row: remaining of lot j after row t from the holding path.

    FIFO: remaining_j = clamp(B_j - S_t, 0, q_j) with B cumulative bought, S cumulative sold.
    LIFO: remaining_j = clamp(min(Q_j..Q_t) - (Q_j - q_j), 0, q_j) with Q the holding.
    """
    out, qs, bs, ss = {}, [], [], []
    q = b = s = 0.0
    for i, (seq, _, typ, *_rest) in enumerate(rows):
        qty, p, f = rows[i][6], rows[i][7], rows[i][8]
        if typ == "Buy":
            q += qty
            b += qty
        elif typ == "Sell":
            q -= qty
            s += qty
        qs.append(q)
        bs.append(b)
        ss.append(s)
        cost_qc = cost_gc = 0.0
        for j in range(i + 1):
            if rows[j][2] != "Buy":
                continue
            qj, pj, fj = rows[j][6], rows[j][7], rows[j][8]
            if newest_first:
                rem = min(max(min(qs[j:i + 1]) - (qs[j] - qj), 0.0), qj)
            else:
                rem = min(max(bs[j] - ss[i], 0.0), qj)
            if rem > EPS:
                cost_qc += rem * pj + fj
                cost_gc += rate_of[rows[j][0]] * (rem * pj + fj)
        out[seq] = (cost_qc, cost_gc)
    return out


@pytest.mark.parametrize("method", [FIFO, LIFO])
@pytest.mark.parametrize("seed", [1, 2])
def test_lot_cost_matches_brute_force(spark, method, seed):
    rows = _ledger(seed)
    rated = _rated(spark, rows)
    rate_of = {r.seq: r.to_sgd for r in rated.collect()}
    want = _brute(rows, rate_of, newest_first=method == LIFO)
    got = {r.seq: (r.cum_cost_qc, r.cum_cost_gc) for r in cost_basis(rated, method).collect()}
    for seq, (qc, gc) in want.items():
        assert got[seq] == pytest.approx((qc, gc), rel=1e-9, abs=1e-6), seq


@pytest.mark.parametrize("method", [FIFO, LIFO])
def test_open_lots_sum_to_final_cost(spark, method):
    rows = _ledger(3)
    rated = _rated(spark, rows)
    final = {r.seq: r for r in cost_basis(rated, method).collect()}[rows[-1][0]]
    lots = open_lots(rated, method).collect()
    assert sum(lot.cost_qc for lot in lots) == pytest.approx(final.cum_cost_qc, rel=1e-9, abs=1e-6)
    assert sum(lot.cost_gc for lot in lots) == pytest.approx(final.cum_cost_gc, rel=1e-9, abs=1e-6)
    assert all(lot.remaining > EPS for lot in lots)


def test_fifo_holding_period_of_a_sale(spark):
    rows = [
        (1, dt.datetime(2024, 1, 1), "Buy", "A", "AAA", "SGD", 10.0, 1.0, 0.0),
        (2, dt.datetime(2024, 1, 3), "Buy", "A", "AAA", "SGD", 10.0, 1.0, 0.0),
        (3, dt.datetime(2024, 1, 5), "Sell", "A", "AAA", "SGD", 15.0, 1.0, 0.0),
    ]
    m = sale_matches(_rated(spark, rows), FIFO).first()
    # 10 units held 4 days and 5 units held 2 days.
    assert m.mean_holding_days == pytest.approx((10 * 4 + 5 * 2) / 15)
    assert (m.min_buy_date, m.max_buy_date) == (rows[0][1], rows[1][1])


@pytest.mark.parametrize("method", [FIFO, LIFO])
def test_months_equal_one_ordered_scan(spark, method):
    """Fractional trades over three years, where a month's sales reach many months back."""
    rnd = random.Random(7)
    rows, held, when = [], 0, dt.datetime(2021, 3, 1)
    for i in range(1500):
        when += dt.timedelta(hours=rnd.choice([0, 3, 30]))
        if held and (i // 150) % 2 and rnd.random() < 0.8:
            units = held if rnd.random() < 0.02 else rnd.randint(0, min(held, 900))
            rows.append((i, when, "Sell", "L", rnd.choice(["LOT"]), "HKD", units / 1000, 3.0, 0.5))
            held -= units
        else:
            units = rnd.choice([0, 1, 7, rnd.randint(1, 3000)])
            rows.append((i, when, rnd.choice(["Buy", "Buy", "Div"]), "L", "LOT", "HKD", units / 1000, 2.5, 0.25))
            held += units if rows[-1][2] == "Buy" else 0
    rows = [r for r in rows if not (r[2] == "Buy" and r[6] == 0)]
    rated = _rated(spark, rows)
    result = lambda split: {r.seq: (r.cum_cost_qc, r.cum_cost_gc) for r in cost_basis(rated, method, split).collect()}
    months, whole = result(True), result(False)
    assert len(months) == len(rows)
    for seq, cost in whole.items():
        assert months[seq] == pytest.approx(cost, rel=1e-9, abs=1e-6), seq


@pytest.mark.parametrize("method", [FIFO, LIFO])
def test_no_window_reads_to_the_end_of_a_month_for_every_row(spark, method):
    """Such a frame takes time with the square of the rows that a ticker has in a month."""
    rated = _rated(spark, _ledger(4, 50))
    for rows in (open_lots(rated, method), sale_matches(rated, method)):
        assert "unboundedfollowing" not in rows._jdf.queryExecution().optimizedPlan().toString().lower()
