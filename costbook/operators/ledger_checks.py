"""Audits of the stored ledger: keys, ordering, holdings, names and currencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costbook.config import BUY, DIV, EPS, FX_SYMBOL_ALIASES, SELL, end_of_day
from costbook.functions.columns import signed_quantity
from costbook.operators.ledger_sync import TRADE_KEY
from costbook.operators.prices import DAILY_RETURNS_SQL, daily_closes
from costbook.operators.running import blocked_running, seq_block, trade_day


def repeated_trade_keys(ledger: DataFrame) -> DataFrame:
    """Trade keys held by two or more ledger rows, with how many distinct value triples."""
    return (
        ledger.groupBy(*TRADE_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("quantity", "price", "fees").alias("n_variants"),
            F.min("seq").alias("min_seq"),
            F.max("seq").alias("max_seq"),
        )
        .where(F.col("n_rows") >= 2)
        .select("date", "ticker", "type", "security_name", "n_rows", "n_variants", "min_seq", "max_seq")
    )


def trade_price_check(ledger: DataFrame, bars: DataFrame, max_age_days: int = 7) -> DataFrame:
    """Every Buy and Sell with the market close of its day and how far its price is off.

    The close may be up to `max_age_days` old; without one, reference and deviation are null.
    Each close is repeated for the days on which it is the latest, so that trades find theirs by
    an equality join, which spreads a much-traded ticker over its days.
    """
    series = Window.partitionBy("symbol", "currency").orderBy("bar_date")
    last_day = F.least(F.date_add("bar_date", max_age_days), F.date_sub(F.lead("bar_date").over(series), 1))
    closes = daily_closes(bars).withColumn("last_day", last_day).select(
        F.col("symbol").alias("ticker"), "currency", F.explode(F.sequence("bar_date", "last_day")).alias("day"),
        F.col("bar_date").alias("ref_date"), F.col("close").alias("ref_close"),
    )
    trades = ledger.where(F.col("type").isin(BUY, SELL) & (F.col("quantity") > 0)).withColumn("day", F.to_date("date"))
    return trades.join(closes, ["ticker", "currency", "day"], "left").select(
        "seq", "ticker", "date", "price", "ref_date", "ref_close", (F.try_divide("price", "ref_close") - 1).alias("deviation")
    )


def backdated_trades(ledger: DataFrame) -> DataFrame:
    """Rows dated before a row of the same ticker that arrived earlier (smaller seq)."""
    with_prior = blocked_running(
        ledger, ["ticker"], ["seq"], seq_block("seq"), F.col("date"), "prior_max_date", agg="max", exclusive=True
    )
    return with_prior.where(F.col("date") < F.col("prior_max_date")).select(
        "seq", "ticker", "date", "prior_max_date",
        F.timestamp_diff("SECOND", F.col("date"), F.col("prior_max_date")).cast("long").alias("lag_seconds"),
    )


def holdings_per_row(ledger: DataFrame, exclusive: bool = False) -> DataFrame:
    """Each row with `holding`: running Buy-minus-Sell quantity per ticker in (date, seq) order."""
    return blocked_running(
        ledger, ["ticker"], ["date", "seq"], trade_day("date"), signed_quantity(), "holding", exclusive=exclusive
    )


def oversell_check(ledger: DataFrame) -> DataFrame:
    """Tickers whose holding drops below zero (beyond EPS) at some row in ledger order."""
    breaches = holdings_per_row(ledger).where(F.col("holding") < -EPS)
    first = F.min_by(F.struct("seq", "date", "holding"), F.struct("date", "seq"))
    return breaches.groupBy("ticker").agg(first.alias("_f"), F.count("*").alias("n_breaches")).select(
        "ticker",
        F.col("_f.seq").alias("first_seq"),
        F.col("_f.date").alias("first_date"),
        F.col("_f.holding").alias("holding_after"),
        "n_breaches",
    )


def dividend_quantity_check(ledger: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Each `Div` row's units paid on against the holding just before it."""
    rows = holdings_per_row(ledger, exclusive=True).where(F.col("type") == DIV)
    diff = F.col("quantity") - F.col("holding")
    return rows.select(
        "seq", "ticker", "date", "quantity", F.col("holding").alias("holding_before"),
        diff.alias("diff"), (F.abs(diff) > tolerance).alias("mismatch"),
    )


def daily_holdings(ledger: DataFrame, as_of=None) -> DataFrame:
    """End-of-day holding per (ticker, currency) on every day it traded.

    Rows are pre-aggregated to one per (ticker, currency, day) before the running window,
    so the window sees at most one row per calendar day of each series.
    """
    rows = ledger.where(F.col("date") < F.lit(end_of_day(as_of)))
    daily = rows.groupBy("ticker", "currency", trade_day("date").alias("day")).agg(
        F.count("*").alias("rows_that_day"), F.sum(signed_quantity()).alias("change")
    )
    w = Window.partitionBy("ticker", "currency").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("holding", F.sum("change").over(w))


def ticker_name_variants(ledger: DataFrame) -> DataFrame:
    """Tickers recorded under two or more exact security names, one row per name."""
    per_name = ledger.groupBy("ticker", "security_name").agg(
        F.count("*").alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum(signed_quantity()).alias("quantity_signed"),
    )
    names = Window.partitionBy("ticker")
    return per_name.withColumn("_names", F.count("*").over(names)).where(F.col("_names") >= 2).drop("_names")


def ticker_currency_mismatch(ledger: DataFrame, bars: DataFrame) -> DataFrame:
    """Tickers traded in several currencies, or whose bar currencies lack a traded one."""
    traded = ledger.groupBy("ticker").agg(F.array_sort(F.collect_set("currency")).alias("ledger_currencies"))
    quoted = bars.groupBy(F.col("metadata.symbol").alias("ticker")).agg(
        F.array_sort(F.collect_set("metadata.currency")).alias("bar_currencies")
    )
    j = traded.join(quoted, "ticker", "left").withColumn(
        "bar_currencies", F.coalesce("bar_currencies", F.array().cast("array<string>"))
    )
    lacking = F.size(F.array_except("ledger_currencies", "bar_currencies")) > 0
    return j.where((F.size("ledger_currencies") > 1) | ((F.size("bar_currencies") > 0) & lacking)).select(
        "ticker", "ledger_currencies", "bar_currencies"
    )


def symbol_universe(ledger: DataFrame) -> DataFrame:
    """Every distinct traded ticker plus the FX pair symbols the feed must fetch."""
    fx = ledger.sparkSession.createDataFrame([(s,) for s in FX_SYMBOL_ALIASES], "symbol string")
    return ledger.select(F.col("ticker").alias("symbol")).unionByName(fx).distinct()


def distinct_tickers_by_month(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct tickers per calendar month (HyperLogLog++ sketch)."""
    return ledger.groupBy(F.trunc("date", "month").cast("date").alias("month")).agg(
        F.count("*").alias("n_rows"), F.approx_count_distinct("ticker", rsd).alias("approx_tickers")
    )


# Reference SQL (DuckDB) for the ledger audits.

# Keys held by two or more rows.
REPEATED_TRADE_KEYS_SQL = """
SELECT date, ticker, type, security_name, count(*) AS n_rows,
       count(DISTINCT (quantity, price, fees)) AS n_variants, min(seq) AS min_seq, max(seq) AS max_seq
FROM trade_ledger GROUP BY date, ticker, type, security_name HAVING count(*) >= 2
"""

# Rows dated before a same-ticker row that arrived earlier.
BACKDATED_TRADES_SQL = """
SELECT seq, ticker, date, prior_max_date,
       CAST(date_diff('second', date, prior_max_date) AS BIGINT) AS lag_seconds
FROM (SELECT seq, ticker, date,
             max(date) OVER (PARTITION BY ticker ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS prior_max_date
      FROM trade_ledger) t
WHERE date < prior_max_date
"""

# First breach and breach count per ticker whose holding goes below zero.
OVERSELL_CHECK_SQL = """
WITH h AS (
  SELECT seq, ticker, date,
         sum(CASE WHEN type = 'Buy' THEN quantity WHEN type = 'Sell' THEN -quantity ELSE 0 END)
           OVER (PARTITION BY ticker ORDER BY date, seq ROWS UNBOUNDED PRECEDING) AS holding
  FROM trade_ledger),
b AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date, seq) AS rn,
             count(*) OVER (PARTITION BY ticker) AS n FROM h WHERE holding < -1e-9)
SELECT ticker, seq AS first_seq, date AS first_date, holding AS holding_after, n AS n_breaches FROM b WHERE rn = 1
"""

# Each dividend's units against the holding just before it.
DIVIDEND_QUANTITY_CHECK_SQL = """
WITH h AS (
  SELECT seq, ticker, date, type, quantity,
         coalesce(sum(CASE WHEN type = 'Buy' THEN quantity WHEN type = 'Sell' THEN -quantity ELSE 0 END)
           OVER (PARTITION BY ticker ORDER BY date, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS holding_before
  FROM trade_ledger)
SELECT seq, ticker, date, quantity, holding_before, quantity - holding_before AS diff,
       abs(quantity - holding_before) > 1e-6 AS mismatch
FROM h WHERE type = 'Div'
"""

# End-of-day holding per (ticker, currency) on each trading day.
DAILY_HOLDINGS_SQL = """
WITH d AS (
  SELECT ticker, currency, CAST(date AS DATE) AS day, count(*) AS rows_that_day,
         sum(CASE WHEN type = 'Buy' THEN quantity WHEN type = 'Sell' THEN -quantity ELSE 0 END) AS change
  FROM trade_ledger WHERE CAST(date AS DATE) <= DATE '2026-12-31' GROUP BY ALL)
SELECT ticker, currency, day, rows_that_day, change,
       sum(change) OVER (PARTITION BY ticker, currency ORDER BY day ROWS UNBOUNDED PRECEDING) AS holding
FROM d
"""

# Tickers under two or more exact names, one row per name.
TICKER_NAME_VARIANTS_SQL = """
SELECT ticker, security_name, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date,
       sum(CASE WHEN type = 'Buy' THEN quantity WHEN type = 'Sell' THEN -quantity ELSE 0 END) AS quantity_signed
FROM trade_ledger
WHERE ticker IN (SELECT ticker FROM trade_ledger GROUP BY ticker HAVING count(DISTINCT security_name) >= 2)
GROUP BY ticker, security_name
"""

# Traded tickers plus the FX pair symbols.
SYMBOL_UNIVERSE_SQL = """
SELECT DISTINCT ticker AS symbol FROM trade_ledger
UNION SELECT 'SGD=X' UNION SELECT 'HKDSGD=X'
"""

# Tickers traded in several currencies or lacking a traded currency among their bars.
TICKER_CURRENCY_MISMATCH_SQL = """
WITH l AS (SELECT ticker, list_sort(list(DISTINCT currency)) AS ledger_currencies FROM trade_ledger GROUP BY 1),
b AS (SELECT metadata.symbol AS ticker, list_sort(list(DISTINCT metadata.currency)
        FILTER (WHERE metadata.currency IS NOT NULL)) AS bar_currencies FROM daily_bars GROUP BY 1),
j AS (SELECT l.ticker, l.ledger_currencies, coalesce(b.bar_currencies, []) AS bar_currencies
      FROM l LEFT JOIN b USING (ticker))
SELECT ticker, ledger_currencies, bar_currencies FROM j
WHERE len(ledger_currencies) > 1
   OR (len(bar_currencies) > 0 AND len(list_filter(ledger_currencies, lambda c: NOT list_contains(bar_currencies, c))) > 0)
"""

# Trades against the latest close of the week before.
TRADE_PRICE_CHECK_SQL = f"""
WITH t AS (SELECT *, CAST(date AS DATE) AS day FROM trade_ledger WHERE type IN ('Buy', 'Sell') AND quantity > 0),
c AS (SELECT symbol, currency, bar_date, close FROM ({DAILY_RETURNS_SQL}) r)
SELECT t.seq, t.ticker, t.date, t.price, c.bar_date AS ref_date, c.close AS ref_close,
       CASE WHEN c.close <> 0 THEN t.price / c.close - 1 END AS deviation
FROM t LEFT JOIN c ON c.symbol = t.ticker AND c.currency = t.currency AND c.bar_date = (
  SELECT max(x.bar_date) FROM c x
  WHERE x.symbol = t.ticker AND x.currency = t.currency AND x.bar_date BETWEEN t.day - 7 AND t.day)
"""
