"""Positions and the valuation report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.config import BASE_CURRENCY, EPS, as_date

POSITION_KEY = ["security_name", "ticker", "currency"]

POSITION_COLUMNS = [
    "security_name", "ticker", "currency", "quantity_signed", "cum_cost_qc", "cum_cost_gc",
    "cashflow_qc", "cashflow_gc", "investment_qc", "investment_gc", "divestment_qc", "divestment_gc",
    "income_qc", "income_gc", "fees", "fees_gc", "latest_px_date", "latest_px", "to_sgd",
    "market_value_qc", "market_value_gc", "total_pnl_qc", "total_pnl_gc", "unrealised_pnl_qc",
    "unrealised_pnl_gc", "realised_pnl_qc", "realised_pnl_gc", "valuation_date",
]

_SUMS = [
    "quantity_signed", "cashflow_qc", "cashflow_gc", "investment_qc", "investment_gc",
    "divestment_qc", "divestment_gc", "income_qc", "income_gc", "fees", "fees_gc",
]


def position_rollup(enriched: DataFrame, cost_columns=("cum_cost_qc", "cum_cost_gc")) -> DataFrame:
    """Per (security_name, ticker, currency): sums of flows and the last row's cost.

    Partial aggregation combines rows map-side before the shuffle, so a hot ticker is
    pre-aggregated in every task instead of landing whole in one.
    """
    last = F.max_by(F.struct(*[F.col(c) for c in cost_columns]), F.struct("date", "seq"))
    rolled = enriched.groupBy(*POSITION_KEY).agg(*[F.sum(c).alias(c) for c in _SUMS], last.alias("_last"))
    return rolled.select(*POSITION_KEY, *_SUMS, *[F.col(f"_last.{c}").alias(c) for c in cost_columns])


def value_positions(rolled: DataFrame, prices: DataFrame, fx_today: DataFrame, as_of=None) -> DataFrame:
    """Attach latest price and FX, then market value and the P&L split.

    market_value_qc = quantity * latest_px (0 when unpriced); market_value_gc converts at
    today's rate; total = cashflow + market value; unrealised = market value - cost;
    realised = total - unrealised - income. Prices are one row per (symbol, currency) and
    FX one row per currency, so both joins are against small, key-unique sides.
    """
    px = prices.select(F.col("symbol").alias("_sym"), F.col("currency").alias("_px_ccy"), "latest_px_date",
                       F.col("latest_px").alias("_px"))
    fx = fx_today.select(F.col("price_currency").alias("_fx_ccy"), F.col("to_sgd").alias("_fx"))
    j = rolled.join(px, (rolled["ticker"] == px["_sym"]) & (rolled["currency"] == px["_px_ccy"]), "left").join(
        F.broadcast(fx), F.col("currency") == F.col("_fx_ccy"), "left"
    )
    out = (
        j.withColumn("latest_px", F.coalesce(F.col("_px"), F.lit(0.0)))
        .withColumn("to_sgd", F.when(F.col("currency") == BASE_CURRENCY, F.lit(1.0)).otherwise(F.col("_fx")))
        .withColumn("market_value_qc", F.col("quantity_signed") * F.col("latest_px"))
        .withColumn("market_value_gc", F.col("market_value_qc") * F.col("to_sgd"))
    )
    for x in ("qc", "gc"):
        out = (
            out.withColumn(f"total_pnl_{x}", F.col(f"cashflow_{x}") + F.col(f"market_value_{x}"))
            .withColumn(f"unrealised_pnl_{x}", F.col(f"market_value_{x}") - F.col(f"cum_cost_{x}"))
            .withColumn(
                f"realised_pnl_{x}",
                F.col(f"total_pnl_{x}") - F.col(f"unrealised_pnl_{x}") - F.col(f"income_{x}"),
            )
        )
    return out.withColumn("valuation_date", F.lit(as_date(as_of).isoformat())).select(*POSITION_COLUMNS)


def open_positions(positions: DataFrame) -> DataFrame:
    """Positions whose net quantity is not zero (beyond EPS)."""
    return positions.where(F.abs(F.col("quantity_signed")) > EPS)
