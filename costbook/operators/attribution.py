"""Profit of every position by month, from value change and cash flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costbook.config import BASE_CURRENCY, EPS, as_date
from costbook.operators.enrich import ENRICH_LEDGER_SQL
from costbook.operators.performance import carried_prices
from costbook.operators.positions import POSITION_KEY


def monthly_profit_attribution(valued: DataFrame, bars: DataFrame, fx: DataFrame, as_of=None) -> DataFrame:
    """Each position's SGD profit in every month in which it traded or was held.

    profit = value at the month's end - value at the end of the month before + cash flow, which
    includes income. Over all months it adds up to the position's total profit. `valued` is the ledger with cash flows; it
    is summed per position and month first. Months between two of these appear only while units are held, so
    closed positions add no rows.
    """
    day = F.lit(as_date(as_of))
    flows = ("quantity_signed", "cashflow_gc", "income_gc")
    monthly = valued.groupBy(*POSITION_KEY, F.trunc("date", "month").alias("traded")).agg(*[F.sum(c).alias(c) for c in flows])
    by_month = Window.partitionBy(*POSITION_KEY).orderBy("traded")
    held = monthly.withColumn("held", F.sum("quantity_signed").over(by_month)).withColumn(
        "next", F.coalesce(F.lead("traded").over(by_month), F.add_months(F.trunc(day, "month"), 1)))
    last = F.when(F.abs("held") > EPS, F.add_months("next", -1)).otherwise(F.col("traded"))
    months = held.withColumn("month", F.explode(F.sequence("traded", F.greatest(last, "traded"), F.expr("INTERVAL 1 MONTH"))))

    prices = carried_prices(bars, as_of, monthly=True).select(
        F.col("symbol").alias("ticker"), "currency", F.trunc("day", "month").alias("month"), "price")
    rates = fx.select(F.col("date").alias("valued_on"), F.col("price_currency").alias("currency"), "to_sgd")
    rate = F.when(F.col("currency") == BASE_CURRENCY, 1.0).otherwise(F.col("to_sgd"))
    ends = (
        months.join(prices, ["ticker", "currency", "month"], "left")
        .withColumn("valued_on", F.least(F.last_day("month"), day)).join(F.broadcast(rates), ["valued_on", "currency"], "left")
        .withColumn("value_end_gc", F.col("held") * F.coalesce("price", F.lit(0.0)) * rate)
    )
    in_order = Window.partitionBy(*POSITION_KEY).orderBy("month")
    follows = F.lag("month").over(in_order) == F.add_months("month", -1)
    traded = F.col("month") == F.col("traded")
    return ends.select(
        "month", *POSITION_KEY, F.when(follows, F.lag("value_end_gc").over(in_order)).otherwise(0.0).alias("value_start_gc"), "value_end_gc",
        *[F.when(traded, F.col(c)).otherwise(0.0).alias(c) for c in ("cashflow_gc", "income_gc")],
    ).withColumn("profit_gc", F.col("value_end_gc") - F.col("value_start_gc") + F.col("cashflow_gc"))


def _attribution_sql() -> str:
    from costbook.operators.fx import DAILY_FX_SQL

    return f"""
WITH fx AS ({DAILY_FX_SQL}), e AS ({ENRICH_LEDGER_SQL}),
flows AS (
  SELECT security_name, ticker, currency, CAST(date_trunc('month', date) AS DATE) AS month,
         sum(quantity_signed) AS q, sum(cashflow_gc) AS cash, sum(income_gc) AS income
  FROM e GROUP BY ALL),
grid AS (
  SELECT security_name, ticker, currency,
         CAST(unnest(generate_series(min(month), DATE '2026-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
  FROM flows GROUP BY security_name, ticker, currency),
held AS (
  SELECT g.*, f.q IS NOT NULL AS traded, coalesce(f.cash, 0) AS cash, coalesce(f.income, 0) AS income,
         sum(coalesce(f.q, 0)) OVER (PARTITION BY g.security_name, g.ticker, g.currency ORDER BY g.month) AS h, last_day(g.month) AS month_end
  FROM grid g LEFT JOIN flows f USING (security_name, ticker, currency, month)),
picks AS (
  SELECT metadata.symbol AS symbol, metadata.currency AS currency, bar_date, close AS px FROM daily_bars
  QUALIFY row_number() OVER (
    PARTITION BY metadata.symbol, metadata.currency, bar_date
    ORDER BY metadata.exchangeName NULLS FIRST, metadata.instrumentType NULLS FIRST, close IS NULL, close DESC) = 1),
priced AS (
  SELECT h.*, p.px FROM held h ASOF LEFT JOIN picks p ON p.symbol = h.ticker AND p.currency = h.currency AND h.month_end >= p.bar_date),
worth AS (
  SELECT p.*, h * coalesce(px, 0) * CASE WHEN p.currency = 'SGD' THEN 1.0 ELSE fx.to_sgd END AS value
  FROM priced p LEFT JOIN fx ON fx.date = p.month_end AND fx.price_currency = p.currency),
steps AS (
  SELECT *, lag(h, 1, 0) OVER w AS h0, lag(value, 1, 0) OVER w AS value0 FROM worth
  WINDOW w AS (PARTITION BY security_name, ticker, currency ORDER BY month))
SELECT month, security_name, ticker, currency, value0 AS value_start_gc, value AS value_end_gc, cash AS cashflow_gc,
       income AS income_gc, value - value0 + cash AS profit_gc
FROM steps WHERE traded OR abs(h0) > 1e-9
"""


# Reference SQL (DuckDB, as_of 2026-12-31): SGD profit per position and month.
MONTHLY_PROFIT_ATTRIBUTION_SQL = _attribution_sql()
