"""Latest prices, daily returns and rolling volatility from the stored bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costbook.config import as_date


def latest_prices(bars: DataFrame, as_of=None) -> DataFrame:
    """Per (symbol, currency): newest bar date on or before as_of and the close on it.

    Among rows of that date the close is picked by ascending exchangeName, then
    instrumentType, then non-null close first, then the larger close; a null close there
    stays null. One partial/final aggregation with `min_by`, so no window and no sort.
    """
    b = bars.where(F.col("bar_date") <= F.lit(as_date(as_of)))
    pick = F.struct(
        (-F.datediff(F.col("bar_date"), F.lit("1970-01-01").cast("date"))).alias("newest"),
        F.col("metadata.exchangeName").alias("exchange"),
        F.col("metadata.instrumentType").alias("itype"),
        F.col("close").isNull().alias("null_close"),
        (-F.col("close")).alias("neg_close"),
    )
    return b.groupBy(F.col("metadata.symbol").alias("symbol"), F.col("metadata.currency").alias("currency")).agg(
        F.max("bar_date").alias("latest_px_date"), F.min_by("close", pick).alias("latest_px")
    )


def daily_closes(bars: DataFrame) -> DataFrame:
    """One close per (symbol, currency, bar day) among rows with a non-null close:
    ascending exchangeName, then instrumentType, then the larger close."""
    pick = F.struct(
        F.col("metadata.exchangeName").alias("exchange"),
        F.col("metadata.instrumentType").alias("itype"),
        (-F.col("close")).alias("neg_close"),
    )
    return (
        bars.where(F.col("close").isNotNull())
        .groupBy(F.col("metadata.symbol").alias("symbol"), F.col("metadata.currency").alias("currency"), "bar_date")
        .agg(F.min_by("close", pick).alias("close"))
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """Close-to-close returns per (symbol, currency); null on a series' first day."""
    w = Window.partitionBy("symbol", "currency").orderBy("bar_date")
    closes = daily_closes(bars)
    return closes.select(
        "symbol", "currency", "bar_date", "close",
        F.lag("bar_date").over(w).alias("prev_date"),
        (F.try_divide("close", F.lag("close").over(w)) - 1).alias("ret"),
    )


def rolling_volatility(returns: DataFrame, window: int = 60, periods_per_year: int = 252) -> DataFrame:
    """Annualised sample standard deviation of the last `window` non-null returns."""
    r = returns.where(F.col("ret").isNotNull())
    w = Window.partitionBy("symbol", "currency").orderBy("bar_date").rowsBetween(-(window - 1), 0)
    n = F.count("ret").over(w)
    vol = F.when(n >= window, F.stddev_samp("ret").over(w) * F.sqrt(F.lit(float(periods_per_year))))
    return r.select("symbol", "currency", "bar_date", n.cast("int").alias("n_returns"), vol.alias("vol_60"))


# Reference SQL (DuckDB, as_of 2026-12-31): newest bar per (symbol, currency) and its close.
LATEST_PRICES_SQL = """
SELECT symbol, currency, latest_px_date, latest_px FROM (
  SELECT metadata.symbol AS symbol, metadata.currency AS currency, bar_date AS latest_px_date, close AS latest_px,
         row_number() OVER (PARTITION BY metadata.symbol, metadata.currency
                            ORDER BY bar_date DESC, metadata.exchangeName ASC NULLS FIRST,
                                     metadata.instrumentType ASC NULLS FIRST, (close IS NULL) ASC, close DESC) AS rn
  FROM daily_bars WHERE bar_date <= DATE '2026-12-31') t
WHERE rn = 1
"""

# Close-to-close returns per (symbol, currency) over days with a non-null close.
DAILY_RETURNS_SQL = """
WITH c AS (
  SELECT symbol, currency, bar_date, close FROM (
    SELECT metadata.symbol AS symbol, metadata.currency AS currency, bar_date, close,
           row_number() OVER (PARTITION BY metadata.symbol, metadata.currency, bar_date
                              ORDER BY metadata.exchangeName ASC NULLS FIRST,
                                       metadata.instrumentType ASC NULLS FIRST, close DESC) AS rn
    FROM daily_bars WHERE close IS NOT NULL) t WHERE rn = 1)
SELECT symbol, currency, bar_date, close,
       lag(bar_date) OVER w AS prev_date, close / lag(close) OVER w - 1 AS ret
FROM c WINDOW w AS (PARTITION BY symbol, currency ORDER BY bar_date)
"""

# Annualised 60-return rolling volatility.
ROLLING_VOLATILITY_SQL = f"""
SELECT symbol, currency, bar_date, CAST(count(ret) OVER w AS INTEGER) AS n_returns,
       CASE WHEN count(ret) OVER w >= 60 THEN stddev_samp(ret) OVER w * sqrt(252) END AS vol_60
FROM ({DAILY_RETURNS_SQL}) d
WHERE ret IS NOT NULL
WINDOW w AS (PARTITION BY symbol, currency ORDER BY bar_date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
"""
