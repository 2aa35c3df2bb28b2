"""Valuation: FX table -> rated ledger -> enriched ledger -> positions -> report.

All steps are lazy DataFrame operators, so one action plans the whole valuation: the
calendar-bounded FX table is broadcast, the ledger is shuffled once by ticker for the
cost scan, positions are pre-aggregated map-side, and prices join on a key-unique side.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from costbook.config import AVERAGE, as_date
from costbook.operators.enrich import ENRICH_LEDGER_SQL, enrich_ledger, enrich_with_costs, trade_values
from costbook.operators.fx import daily_fx, latest_fx, require_rates, trade_fx_asof
from costbook.operators.positions import open_positions, position_rollup, value_positions
from costbook.operators.prices import LATEST_PRICES_SQL, latest_prices


@dataclass(frozen=True)
class Valuation:
    """Lazy building blocks of one valuation of a ledger against stored bars at as_of."""

    ledger: DataFrame
    bars: DataFrame
    as_of: object = None
    # "fail": an average-cost Sell on an empty book stops the job; "skip": it changes
    # nothing, so one dirty line cannot stop a scheduled run.
    empty_sell: str = "fail"
    # Enriched ledgers already built, per method, so that reports that need one twice share its plan.
    _built: dict = field(default_factory=dict, compare=False, repr=False)

    @property
    def day(self):
        return as_date(self.as_of)

    def fx(self) -> DataFrame:
        return daily_fx(self.ledger, self.bars, self.day, with_source=True)

    def rated(self, strict: bool = True) -> DataFrame:
        rated = trade_fx_asof(self.ledger, self.fx().drop("source_bar_date"), self.day)
        return require_rates(rated) if strict else rated

    def valued(self) -> DataFrame:
        """The rated ledger with its trade values and cash flows, without cost."""
        return trade_values(self.rated())

    def enriched(self, method: str = AVERAGE) -> DataFrame:
        if method not in self._built:
            self._built[method] = enrich_ledger(self.rated(), method, self.empty_sell)
        return self._built[method]

    def enriched_multi(self, methods, with_prev: bool = False) -> DataFrame:
        return enrich_with_costs(self.rated(), tuple(methods), with_prev, self.empty_sell)

    def prices(self) -> DataFrame:
        return latest_prices(self.bars, self.day)

    def fx_today(self) -> DataFrame:
        return latest_fx(self.fx(), self.day)

    def positions(self, method: str = AVERAGE) -> DataFrame:
        rolled = position_rollup(self.enriched(method))
        return value_positions(rolled, self.prices(), self.fx_today(), self.day)

    def report(self, method: str = AVERAGE) -> DataFrame:
        return open_positions(self.positions(method))


def valuation_report(ledger: DataFrame, bars: DataFrame, as_of=None, method: str = AVERAGE) -> DataFrame:
    """Open positions valued in trade currency and SGD with realised and unrealised P&L."""
    return Valuation(ledger, bars, as_of).report(method)


def positions(ledger: DataFrame, bars: DataFrame, as_of=None, method: str = AVERAGE) -> DataFrame:
    """Every position, closed ones included."""
    return Valuation(ledger, bars, as_of).positions(method)


# Reference SQL (DuckDB, as_of 2026-12-31): positions and the valuation report.
POSITIONS_SQL = ENRICH_LEDGER_SQL.replace("\nSELECT seq, date, type", "\n, e AS (SELECT seq, date, type", 1) + """)
, px AS (""" + LATEST_PRICES_SQL + """)
, fxt AS (SELECT price_currency, to_sgd AS fx_rate FROM fx WHERE date = DATE '2026-12-31')
, g AS (
  SELECT security_name, ticker, currency,
         sum(quantity_signed) AS quantity_signed,
         arg_max(cum_cost_qc, (date, seq)) AS cum_cost_qc, arg_max(cum_cost_gc, (date, seq)) AS cum_cost_gc,
         sum(cashflow_qc) AS cashflow_qc, sum(cashflow_gc) AS cashflow_gc,
         sum(investment_qc) AS investment_qc, sum(investment_gc) AS investment_gc,
         sum(divestment_qc) AS divestment_qc, sum(divestment_gc) AS divestment_gc,
         sum(income_qc) AS income_qc, sum(income_gc) AS income_gc, sum(fees) AS fees, sum(fees_gc) AS fees_gc
  FROM e GROUP BY security_name, ticker, currency)
, m AS (
  SELECT g.*, px.latest_px_date, coalesce(px.latest_px, 0.0) AS latest_px,
         CASE WHEN g.currency = 'SGD' THEN 1.0 ELSE fxt.fx_rate END AS to_sgd
  FROM g LEFT JOIN px ON px.symbol = g.ticker AND px.currency = g.currency
  LEFT JOIN fxt ON fxt.price_currency = g.currency)
, mv AS (SELECT *, quantity_signed * latest_px AS market_value_qc, quantity_signed * latest_px * to_sgd AS market_value_gc
         FROM m)
SELECT security_name, ticker, currency, quantity_signed, cum_cost_qc, cum_cost_gc, cashflow_qc, cashflow_gc,
       investment_qc, investment_gc, divestment_qc, divestment_gc, income_qc, income_gc, fees, fees_gc,
       latest_px_date, latest_px, to_sgd, market_value_qc, market_value_gc,
       cashflow_qc + market_value_qc AS total_pnl_qc, cashflow_gc + market_value_gc AS total_pnl_gc,
       market_value_qc - cum_cost_qc AS unrealised_pnl_qc, market_value_gc - cum_cost_gc AS unrealised_pnl_gc,
       (cashflow_qc + market_value_qc) - (market_value_qc - cum_cost_qc) - income_qc AS realised_pnl_qc,
       (cashflow_gc + market_value_gc) - (market_value_gc - cum_cost_gc) - income_gc AS realised_pnl_gc,
       '2026-12-31' AS valuation_date
FROM mv
"""

VALUATION_REPORT_SQL = f"SELECT * FROM ({POSITIONS_SQL}) p WHERE abs(quantity_signed) > 1e-9"
