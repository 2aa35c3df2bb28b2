"""Runnable jobs: each reads the stored tables of one folder and returns a DataFrame.

Every function takes `(spark, tables_dir)` plus keyword parameters with the documented
defaults, so a scheduler, a notebook or a test can call any job the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costbook.config import AVERAGE, FIFO, LIFO
from costbook.operators import attribution
from costbook.operators import corporate_actions as ca
from costbook.operators import cost_basis as cb
from costbook.operators import ledger_checks as lc
from costbook.operators import ledger_sync as ls
from costbook.operators import lot_months as lm
from costbook.operators import market_data as md
from costbook.operators import performance as pf
from costbook.operators import reports as rp
from costbook.operators import fx as fxo
from costbook.operators.prices import daily_returns as _daily_returns
from costbook.operators.prices import latest_prices as _latest_prices
from costbook.operators.prices import rolling_volatility as _rolling_volatility
from costbook.plans.valuation import Valuation
from costbook.sources.tables import load_tables, read_actions


def _valuation(spark: SparkSession, tables_dir: str, as_of=None) -> Valuation:
    t = load_tables(spark, tables_dir)
    return Valuation(t.ledger, t.bars, as_of)


def valuation_report(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Open positions with average cost, valued in trade currency and SGD."""
    return _valuation(spark, tables_dir, as_of).report(AVERAGE)


def valuation_report_fifo(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Open positions valued as the report, with first-in-first-out cost."""
    return _valuation(spark, tables_dir, as_of).report(FIFO)


def valuation_report_lifo(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Open positions valued as the report, with last-in-first-out cost."""
    return _valuation(spark, tables_dir, as_of).report(LIFO)


def positions(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Every position, closed ones included, at as_of."""
    return _valuation(spark, tables_dir, as_of).positions(AVERAGE)


def enrich_ledger(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Every ledger row with rate, average cost, quantities, values and cash flows."""
    return _valuation(spark, tables_dir, as_of).enriched(AVERAGE)


def daily_fx(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Gap-filled daily SGD rates of USD and HKD from the first trade to as_of."""
    v = _valuation(spark, tables_dir, as_of)
    return fxo.daily_fx(v.ledger, v.bars, v.day)


def trade_fx_asof(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each trade's SGD rate of its own day (null where none exists)."""
    v = _valuation(spark, tables_dir, as_of)
    return v.rated(strict=False).select("seq", "date", "currency", "to_sgd")


def latest_fx(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The rate each foreign currency converts at on as_of, with its source bar day."""
    return _valuation(spark, tables_dir, as_of).fx_today()


def latest_prices(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Newest bar date and close per (symbol, currency) on or before as_of."""
    return _latest_prices(load_tables(spark, tables_dir).bars, as_of)


def _cost(spark, tables_dir, as_of, method) -> DataFrame:
    return cb.cost_basis(_valuation(spark, tables_dir, as_of).rated(strict=False), method)


def cost_basis_average(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Weighted-average cost after every ledger row."""
    return _cost(spark, tables_dir, as_of, AVERAGE)


def cost_basis_fifo(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """First-in-first-out cost after every ledger row."""
    return _cost(spark, tables_dir, as_of, FIFO)


def cost_basis_lifo(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Last-in-first-out cost after every ledger row."""
    return _cost(spark, tables_dir, as_of, LIFO)


def unrated_trades(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Trades that cannot be converted to SGD, with the reason."""
    return fxo.unrated_trades(_valuation(spark, tables_dir, as_of).rated(strict=False))


def fx_gap_report(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """How much of the daily FX table is carried forward, per pair."""
    v = _valuation(spark, tables_dir, as_of)
    return fxo.fx_gap_report(v.ledger, v.bars, v.day)


def bars_in_base_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every security bar's close converted to SGD at its own day's rate."""
    return fxo.bars_in_base_currency(load_tables(spark, tables_dir).bars)



def ledger_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid export line typed into ledger columns."""
    return ls.ledger_normalize(load_tables(spark, tables_dir).exports)


def export_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export line that cannot be loaded, with the reason."""
    return ls.export_quarantine(load_tables(spark, tables_dir).exports)


def ledger_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file on its own, the valid lines whose key is not in the stored ledger."""
    t = load_tables(spark, tables_dir)
    return ls.ledger_delta(t.exports, t.ledger)


def sync_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trades a sync of every export file adds to the stored ledger, with their seq."""
    t = load_tables(spark, tables_dir)
    return ls.sync_ledger(t.exports, t.ledger)


def ledger_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: lines read, rejected, added and already known."""
    t = load_tables(spark, tables_dir)
    return ls.ledger_load_audit(t.exports, t.ledger)


def ledger_edit_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines that match a loaded trade by key but differ in values."""
    t = load_tables(spark, tables_dir)
    return ls.ledger_edit_drift(t.exports, t.ledger)


def repeated_trade_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger keys held by more than one row."""
    return lc.repeated_trade_keys(load_tables(spark, tables_dir).ledger)


def backdated_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows entered after later-dated rows of the same ticker."""
    return lc.backdated_trades(load_tables(spark, tables_dir).ledger)


def oversell_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers that sell more than they hold in ledger order."""
    return lc.oversell_check(load_tables(spark, tables_dir).ledger)


def dividend_quantity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dividend's units against the holding just before it."""
    return lc.dividend_quantity_check(load_tables(spark, tables_dir).ledger)


def daily_holdings(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """End-of-day holding per ticker and currency on every day it traded."""
    return lc.daily_holdings(load_tables(spark, tables_dir).ledger, as_of)


def ticker_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers recorded under more than one security name."""
    return lc.ticker_name_variants(load_tables(spark, tables_dir).ledger)


def ticker_currency_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers whose ledger currency cannot be matched to a bar currency."""
    t = load_tables(spark, tables_dir)
    return lc.ticker_currency_mismatch(t.ledger, t.bars)


def symbol_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols the market-data feed must fetch."""
    return lc.symbol_universe(load_tables(spark, tables_dir).ledger)


def distinct_tickers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct tickers traded per month."""
    return lc.distinct_tickers_by_month(load_tables(spark, tables_dir).ledger)


# Market data ---------------------------------------------------------------------------


def chart_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed payload classified as usable or rejected."""
    return md.chart_decode(load_tables(spark, tables_dir).payloads)


def chart_to_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable payload unnested into daily bars."""
    return md.chart_to_bars(load_tables(spark, tables_dir).payloads)


def refresh_bars_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bar table after upserting the landed 5-day payloads."""
    t = load_tables(spark, tables_dir)
    return md.refresh_bars_incremental(t.bars, t.payloads, t.ledger)


def refresh_bars_full(spark: SparkSession, tables_dir: str, symbols=()) -> DataFrame:
    """The bar table after replacing chosen symbols' history with their latest 30-year payload."""
    t = load_tables(spark, tables_dir)
    return md.refresh_bars_full(t.bars, t.payloads, t.securities, symbols)


def refresh_securities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rebuilt securities snapshot."""
    t = load_tables(spark, tables_dir)
    return md.refresh_securities(t.ledger, t.payloads, t.securities)


def bar_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, bar counts before and after the incremental refresh."""
    t = load_tables(spark, tables_dir)
    return md.bar_load_audit(t.bars, t.payloads, t.ledger)


def bar_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored symbol, data-quality figures of its bars."""
    return md.bar_quality_report(load_tables(spark, tables_dir).bars)


def bar_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose close changed between overlapping payloads."""
    return md.bar_corrections(load_tables(spark, tables_dir).payloads)


def bar_metadata_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols whose bars carry more than one currency, exchange or instrument type."""
    return md.bar_metadata_conflicts(load_tables(spark, tables_dir).bars)


def security_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per traded ticker, whether it can be priced."""
    t = load_tables(spark, tables_dir)
    return md.security_coverage(t.ledger, t.securities, t.bars, t.payloads)


def securities_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored securities rows whose attributes differ from the latest payload metadata."""
    t = load_tables(spark, tables_dir)
    return md.securities_drift(t.securities, t.payloads)


def feed_run_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per universe symbol and feed day, payloads landed and usable."""
    t = load_tables(spark, tables_dir)
    return md.feed_run_coverage(t.ledger, t.payloads)


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close-to-close daily returns of every symbol."""
    return _daily_returns(load_tables(spark, tables_dir).bars)


def rolling_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annualised 60-day rolling volatility of daily returns."""
    return _rolling_volatility(_daily_returns(load_tables(spark, tables_dir).bars))


# Valuation reports -------------------------------------------------------------------


def currency_exposure(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """SGD market value, cost and unrealised profit per trade currency."""
    return rp.currency_exposure(_valuation(spark, tables_dir, as_of).report())


def position_concentration(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Concentration summary of the open positions."""
    v = _valuation(spark, tables_dir, as_of)
    return rp.position_concentration(v.report(), v.day)


def top_positions(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The twenty largest open positions by SGD market value."""
    return rp.top_positions(_valuation(spark, tables_dir, as_of).report())


def stale_price_positions(spark: SparkSession, tables_dir: str, as_of=None, stale_days: int = 7) -> DataFrame:
    """Open positions valued on an old price or on none."""
    v = _valuation(spark, tables_dir, as_of)
    return rp.stale_price_positions(v.report(), v.day, stale_days)


def unrealised_fx_effect(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Unrealised SGD profit split into price and exchange-rate parts."""
    return rp.unrealised_fx_effect(_valuation(spark, tables_dir, as_of).report())


def break_even_prices(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Average-cost break-even price of every open position."""
    return rp.break_even_prices(_valuation(spark, tables_dir, as_of).report())


def trailing_dividend_yield(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Trailing twelve-month dividend income over market value."""
    v = _valuation(spark, tables_dir, as_of)
    return rp.trailing_dividend_yield(v.report(), v.enriched(), v.day)


def income_by_month(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Dividend income per month and currency."""
    return rp.income_by_month(_valuation(spark, tables_dir, as_of).valued())


def fees_by_year(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Fees per calendar year and trade currency."""
    return rp.fees_by_year(_valuation(spark, tables_dir, as_of).valued())


def cash_flow_calendar(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Monthly money in and out of the portfolio in SGD."""
    return rp.cash_flow_calendar(_valuation(spark, tables_dir, as_of).valued())


def trade_value_quantiles(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Approximate trade-size quantiles in SGD per trade currency."""
    return rp.trade_value_quantiles(_valuation(spark, tables_dir, as_of).valued())


def realised_pnl_by_year(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Realised profit per ticker and calendar year under average cost."""
    return rp.realised_pnl_by_year(_valuation(spark, tables_dir, as_of).enriched())


def cost_method_comparison(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per ticker, final cost and realised profit under all three methods."""
    v = _valuation(spark, tables_dir, as_of)
    return rp.cost_method_comparison(v.enriched(), lm.open_lots(v.rated(), FIFO), lm.open_lots(v.rated(), LIFO))


def realised_pnl_by_sale(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Realised profit of every sale under average cost."""
    enriched = _valuation(spark, tables_dir, as_of).enriched_multi((AVERAGE,), with_prev=True)
    return rp.realised_pnl_by_sale(enriched, "avg")


def realised_pnl_by_sale_fifo(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Realised profit of every sale with first-in-first-out lot matching."""
    enriched = _valuation(spark, tables_dir, as_of).enriched_multi((FIFO,), with_prev=True)
    return rp.realised_pnl_by_sale(enriched, "fifo")


def holding_period_fifo(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """How long the units of every sale were held, first-in-first-out."""
    return lm.sale_matches(_valuation(spark, tables_dir, as_of).rated(strict=False), FIFO)


def realised_pnl_by_sale_lifo(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Realised profit of every sale with last-in-first-out lot matching."""
    enriched = _valuation(spark, tables_dir, as_of).enriched_multi((LIFO,), with_prev=True)
    return rp.realised_pnl_by_sale(enriched, "lifo")


def holding_period_lifo(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """How long the units of every sale were held, last-in-first-out."""
    return lm.sale_matches(_valuation(spark, tables_dir, as_of).rated(strict=False), LIFO)


def position_history(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Quantity, cost and cash flow of every position after each day with a trade."""
    return rp.position_history(_valuation(spark, tables_dir, as_of).enriched())


def fx_rate_changes(spark: SparkSession, tables_dir: str, as_of=None, top: int = 20) -> DataFrame:
    """Moves of the stored SGD rates from bar to bar, with each pair's `top` largest flagged."""
    return fxo.fx_rate_changes(load_tables(spark, tables_dir).bars, as_of, top)


def open_lots_fifo(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Purchase lots still open under first-in-first-out matching."""
    return lm.open_lots(_valuation(spark, tables_dir, as_of).rated(strict=False), FIFO)


def open_lots_lifo(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Purchase lots still open under last-in-first-out matching."""
    return lm.open_lots(_valuation(spark, tables_dir, as_of).rated(strict=False), LIFO)


def daily_portfolio_value(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Portfolio market value in SGD at the end of every day."""
    v = _valuation(spark, tables_dir, as_of)
    return pf.daily_portfolio_value(v.ledger, v.bars, v.fx().drop("source_bar_date"), v.day)


def monthly_time_weighted_return(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Monthly time-weighted return of the portfolio in SGD."""
    v = _valuation(spark, tables_dir, as_of)
    values = pf.daily_portfolio_value(v.ledger, v.bars, v.fx().drop("source_bar_date"), v.day)
    return pf.monthly_time_weighted_return(values, v.valued())


def money_weighted_return(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Annualised internal rate of return of each position in SGD."""
    v = _valuation(spark, tables_dir, as_of)
    return pf.money_weighted_return(v.positions(), v.valued(), v.day)


def month_end_positions(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Open positions revalued at every month end of the history."""
    v = _valuation(spark, tables_dir, as_of)
    return pf.month_end_positions(v.enriched(), v.bars, v.fx().drop("source_bar_date"), v.day)


def historical_var(spark: SparkSession, tables_dir: str, as_of=None, lookback_days: int | None = None) -> DataFrame:
    """One-day historical value at risk of the open portfolio in SGD."""
    v = _valuation(spark, tables_dir, as_of)
    return pf.historical_var(v.report(), v.bars, v.fx().drop("source_bar_date"), v.day, lookback_days)


def benchmark_comparison(
    spark: SparkSession, tables_dir: str, as_of=None, benchmark: str = "VXTR", benchmark_currency: str = "USD"
) -> DataFrame:
    """Each position's profit against the same cash flows put into an index fund."""
    v = _valuation(spark, tables_dir, as_of)
    benchmark_gc = pf.benchmark_prices(v.bars, v.fx(), v.day, benchmark, benchmark_currency)
    return pf.benchmark_comparison(v.valued(), v.prices(), v.fx_today(), benchmark_gc, v.day)


def trade_price_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trade's price against the market close of its day."""
    t = load_tables(spark, tables_dir)
    return lc.trade_price_check(t.ledger, t.bars)


def securities_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of every security's attributes with their periods."""
    return md.securities_history(load_tables(spark, tables_dir).payloads)


def monthly_profit_attribution(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """SGD profit of every position in every month."""
    v = _valuation(spark, tables_dir, as_of)
    return attribution.monthly_profit_attribution(v.valued(), v.bars, v.fx(), v.day)


# Corporate actions ---------------------------------------------------------------------


def split_adjusted_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily closes restated for later splits and dividends."""
    return ca.split_adjusted_prices(read_actions(spark, tables_dir))


def dividend_reconciliation(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Declared dividends on the units held beside the dividends booked."""
    return ca.dividend_reconciliation(read_actions(spark, tables_dir), load_tables(spark, tables_dir).ledger, as_of)


def dividend_forecast(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The next year's dividends on the open positions."""
    v = _valuation(spark, tables_dir, as_of)
    return ca.dividend_forecast(read_actions(spark, tables_dir), v.report(), v.day)


def bars_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days without a stored close that the corporate-action quotes can fill."""
    return ca.missing_bars(read_actions(spark, tables_dir), load_tables(spark, tables_dir).bars).select(
        "metadata.symbol", "bar_date", "metadata.currency", "open", "high", "low", "close", "reason")
