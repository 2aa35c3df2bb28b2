"""Reports over the enriched ledger and the valuation report.

Each takes lazy DataFrames and returns one; portfolio totals are scalar subqueries, and
top-k steps use a distributed `orderBy(...).limit(k)` (a per-task top-k, then a merge).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costbook.config import BUY, DIV, SELL, as_date
from costbook.operators.positions import POSITION_KEY


def _share(part, total):
    return F.when(total != 0, part / total)


def _total_mv(report: DataFrame):
    return report.select(F.sum("market_value_gc")).scalar()


def currency_exposure(report: DataFrame) -> DataFrame:
    """SGD market value, cost and unrealised profit per trade currency, with its share."""
    total = _total_mv(report)
    return report.groupBy("currency").agg(
        F.count("*").alias("positions"),
        F.sum("market_value_gc").alias("market_value_gc"),
        F.sum("cum_cost_gc").alias("cum_cost_gc"),
        F.sum("unrealised_pnl_gc").alias("unrealised_pnl_gc"),
    ).withColumn("share", _share(F.col("market_value_gc"), total))


def top_positions(report: DataFrame, k: int = 20) -> DataFrame:
    """The k largest open positions by SGD market value, ranked, with portfolio weight."""
    total = _total_mv(report)
    order = [F.desc("market_value_gc"), F.asc("ticker"), F.asc("security_name"), F.asc("currency")]
    top = report.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "security_name", "ticker", "currency", "quantity_signed", "market_value_gc", "unrealised_pnl_gc",
        _share(F.col("market_value_gc"), total).alias("weight"),
    )


def position_concentration(report: DataFrame, as_of=None) -> DataFrame:
    """One row: count, total SGD value, largest 1/5/10 shares and the Herfindahl index."""
    total = F.col("total_market_value_gc")
    ranked = report.orderBy(F.desc("market_value_gc")).limit(10).select(
        F.row_number().over(Window.orderBy(F.desc("market_value_gc"))).alias("_r"), "market_value_gc"
    )
    tops = {
        n: F.coalesce(ranked.where(F.col("_r") <= n).select(F.sum("market_value_gc")).scalar(), F.lit(0.0))
        for n in (1, 5, 10)
    }
    summary = report.agg(
        F.count("*").alias("positions"),
        F.sum("market_value_gc").alias("total_market_value_gc"),
        F.sum(F.col("market_value_gc") * F.col("market_value_gc")).alias("_sq"),
    )
    return summary.select(
        F.lit(as_date(as_of).isoformat()).alias("valuation_date"),
        "positions", "total_market_value_gc",
        *[_share(tops[n], total).alias(f"top{n}_share") for n in (1, 5, 10)],
        _share(F.col("_sq"), total * total).alias("hhi"),
    )


def stale_price_positions(report: DataFrame, as_of=None, stale_days: int = 7) -> DataFrame:
    """Open positions priced on a bar older than stale_days before as_of, or not priced."""
    day = F.lit(as_date(as_of))
    stale = F.col("latest_px_date").isNull() | (F.col("latest_px_date") < F.date_sub(day, stale_days))
    return report.where(stale).select(
        *POSITION_KEY, "latest_px_date", "latest_px",
        F.datediff(day, F.col("latest_px_date")).cast("int").alias("days_stale"),
        "quantity_signed", "market_value_gc",
    )


def unrealised_fx_effect(report: DataFrame) -> DataFrame:
    """Unrealised SGD profit split into a price part (at today's rate) and an FX part."""
    price = F.col("unrealised_pnl_qc") * F.col("to_sgd")
    return report.select(
        *POSITION_KEY, "unrealised_pnl_gc", price.alias("price_effect_gc"),
        (F.col("unrealised_pnl_gc") - price).alias("fx_effect_gc"),
    )


def break_even_prices(report: DataFrame) -> DataFrame:
    """Average-cost break-even price and the move the latest price needs to reach it."""
    be = F.col("cum_cost_qc") / F.col("quantity_signed")
    return report.select(
        *POSITION_KEY, "quantity_signed", "latest_px", be.alias("break_even_qc"),
        F.when(F.col("latest_px") != 0, be / F.col("latest_px") - 1).alias("move_to_break_even"),
    )


def trailing_dividend_yield(report: DataFrame, enriched: DataFrame, as_of=None, days: int = 365) -> DataFrame:
    """Dividend income of the trailing year over current market value, per open position."""
    day = as_date(as_of)
    lo = dt.datetime.combine(day - dt.timedelta(days=days - 1), dt.time())
    recent = enriched.where((F.col("date") >= F.lit(lo)) & (F.to_date("date") <= F.lit(day)))
    income = recent.groupBy(*POSITION_KEY).agg(F.sum("income_qc").alias("_inc"))
    j = report.join(income, POSITION_KEY, "left")
    inc = F.coalesce(F.col("_inc"), F.lit(0.0))
    return j.select(
        *POSITION_KEY, inc.alias("income_12m_qc"), "market_value_qc",
        F.when(F.col("market_value_qc") != 0, inc / F.col("market_value_qc")).alias("yield_12m"),
    )


def _month(c="date"):
    return F.trunc(F.col(c), "month").cast("date")


def income_by_month(enriched: DataFrame) -> DataFrame:
    """Dividend income per month and currency (type exactly Div; fees included)."""
    return enriched.where(F.col("type") == DIV).groupBy(_month().alias("month"), "currency").agg(
        F.count("*").alias("dividends"), F.sum("income_qc").alias("income_qc"), F.sum("income_gc").alias("income_gc")
    )


def fees_by_year(enriched: DataFrame) -> DataFrame:
    """Fees per calendar year and trade currency, in both currencies."""
    return enriched.groupBy(F.year("date").alias("year"), "currency").agg(
        F.count("*").alias("rows"), F.sum("fees").alias("fees"), F.sum("fees_gc").alias("fees_gc")
    )


def cash_flow_calendar(enriched: DataFrame) -> DataFrame:
    """Monthly SGD purchases, sales, income and net cash flow."""
    return enriched.groupBy(_month().alias("month")).agg(
        F.count("*").alias("rows"),
        *[F.sum(c).alias(c) for c in ("investment_gc", "divestment_gc", "income_gc", "cashflow_gc")],
    )


def trade_value_quantiles(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of SGD trade size per currency (Greenwald-Khanna sketch)."""
    q = F.percentile_approx("clean_value_gc", [0.5, 0.9, 0.99], accuracy)
    return (
        enriched.where(F.col("type").isin(BUY, SELL))
        .groupBy("currency")
        .agg(F.count("*").alias("n_trades"), q.alias("_q"))
        .select("currency", "n_trades", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


def realised_pnl_by_year(enriched: DataFrame) -> DataFrame:
    """Realised profit per ticker and calendar year: change of cash + cost - income over the year."""
    last_cost = F.max_by(F.struct("cum_cost_qc", "cum_cost_gc"), F.struct("date", "seq"))
    yearly = enriched.groupBy("ticker", F.year("date").alias("year")).agg(
        F.sum(F.col("cashflow_qc") - F.col("income_qc")).alias("_net_qc"),
        F.sum(F.col("cashflow_gc") - F.col("income_gc")).alias("_net_gc"),
        last_cost.alias("_c"),
    )
    # One row per (ticker, year): the window is bounded by the calendar.
    w = Window.partitionBy("ticker").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    r = yearly.select(
        "ticker", "year",
        (F.sum("_net_qc").over(w) + F.col("_c.cum_cost_qc")).alias("_r_qc"),
        (F.sum("_net_gc").over(w) + F.col("_c.cum_cost_gc")).alias("_r_gc"),
    )
    prev = Window.partitionBy("ticker").orderBy("year")
    return r.select(
        "ticker", F.col("year").cast("int").alias("year"),
        (F.col("_r_qc") - F.coalesce(F.lag("_r_qc").over(prev), F.lit(0.0))).alias("realised_qc"),
        (F.col("_r_gc") - F.coalesce(F.lag("_r_gc").over(prev), F.lit(0.0))).alias("realised_gc"),
    )


def cost_method_comparison(enriched: DataFrame, fifo_lots: DataFrame, lifo_lots: DataFrame) -> DataFrame:
    """Per ticker: final cost and realised SGD profit under average, FIFO and LIFO.

    `enriched` has average cost; the final cost of the lot methods is that of their open lots.
    """
    last = F.max_by(F.struct("cum_quantity", "cum_cost_qc", "cum_cost_gc"), F.struct("date", "seq"))
    per = enriched.groupBy("ticker").agg(last.alias("_l"), (F.sum("cashflow_gc") - F.sum("income_gc")).alias("_flow"))
    for method, lots in (("fifo", fifo_lots), ("lifo", lifo_lots)):
        costs = lots.groupBy("ticker").agg(*(F.sum(f"cost_{x}").alias(f"cost_{method}_{x}") for x in ("qc", "gc")))
        per = per.join(costs, "ticker", "left").fillna(0.0, [f"cost_{method}_qc", f"cost_{method}_gc"])
    per = per.withColumns({f"cost_avg_{x}": F.col(f"_l.cum_cost_{x}") for x in ("qc", "gc")})
    methods = ("avg", "fifo", "lifo")
    return per.select(
        "ticker", F.col("_l.cum_quantity").alias("quantity"), *(f"cost_{m}_{x}" for x in ("qc", "gc") for m in methods),
        *((F.col("_flow") + F.col(f"cost_{m}_gc")).alias(f"realised_{m}_gc") for m in methods),
    )


def realised_pnl_by_sale(enriched_prev: DataFrame, method_suffix: str = "avg") -> DataFrame:
    """Per Sell of positive quantity: proceeds, cost released and realised profit, both currencies."""
    sells = enriched_prev.where((F.col("type") == SELL) & (F.col("quantity") > 0))
    cols = ["seq", "ticker", "date", "quantity"]
    exprs = []
    for x, fee in (("qc", "fees"), ("gc", "fees_gc")):
        proceeds = F.col(f"clean_value_{x}") - F.col(fee)
        released = F.col(f"prev_cost_{x}_{method_suffix}") - F.col(f"cost_{x}_{method_suffix}")
        exprs += [proceeds.alias(f"proceeds_{x}"), released.alias(f"cost_released_{x}"),
                  (proceeds - released).alias(f"realised_{x}")]
    out = sells.select(*cols, *exprs)
    order = ["proceeds_qc", "proceeds_gc", "cost_released_qc", "cost_released_gc", "realised_qc", "realised_gc"]
    return out.select(*cols, *order)


def position_history(enriched: DataFrame) -> DataFrame:
    """Every position after each day with one of its rows: quantity and cash flows so far, and
    the cost on its last row. Rows are first summed per day, so a window sees one row per day."""
    sums = {"quantity": "quantity_signed", "cashflow_qc": "cashflow_qc", "cashflow_gc": "cashflow_gc"}
    daily = enriched.groupBy(*POSITION_KEY, F.to_date("date").alias("day")).agg(
        *[F.sum(c).alias(name) for name, c in sums.items()],
        F.max_by(F.struct("cum_cost_qc", "cum_cost_gc"), F.struct("date", "seq")).alias("cost"),
    )
    run = Window.partitionBy(*POSITION_KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    so_far = [F.sum(name).over(run).alias(name) for name in sums]
    return daily.select(*POSITION_KEY, "day", so_far[0], "cost.cum_cost_qc", "cost.cum_cost_gc", *so_far[1:])


# Reference SQL (DuckDB, as_of 2026-12-31) for the reports, over the valuation SQL.

def _over_enriched(body: str) -> str:
    from costbook.operators.enrich import ENRICH_LEDGER_SQL

    return f"SELECT * FROM (WITH e AS ({ENRICH_LEDGER_SQL}) {body}) q"


def _over_report(body: str) -> str:
    from costbook.plans.valuation import VALUATION_REPORT_SQL

    return f"SELECT * FROM (WITH r AS ({VALUATION_REPORT_SQL}) {body}) q"


# Dividend income per month and currency.
INCOME_BY_MONTH_SQL = _over_enriched("""
SELECT CAST(date_trunc('month', date) AS DATE) AS month, currency, count(*) AS dividends,
       sum(income_qc) AS income_qc, sum(income_gc) AS income_gc
FROM e WHERE type = 'Div' GROUP BY 1, 2
""")

# Fees per year and currency.
FEES_BY_YEAR_SQL = _over_enriched("""
SELECT CAST(year(date) AS INTEGER) AS year, currency, count(*) AS rows, sum(fees) AS fees, sum(fees_gc) AS fees_gc
FROM e GROUP BY 1, 2
""")

# Monthly SGD flows.
CASH_FLOW_CALENDAR_SQL = _over_enriched("""
SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS rows, sum(investment_gc) AS investment_gc,
       sum(divestment_gc) AS divestment_gc, sum(income_gc) AS income_gc, sum(cashflow_gc) AS cashflow_gc
FROM e GROUP BY 1
""")

# Realised profit per ticker and year.
REALISED_PNL_BY_YEAR_SQL = _over_enriched("""
, y AS (
  SELECT ticker, year(date) AS year, sum(cashflow_qc - income_qc) AS net_qc, sum(cashflow_gc - income_gc) AS net_gc,
         arg_max(cum_cost_qc, (date, seq)) AS c_qc, arg_max(cum_cost_gc, (date, seq)) AS c_gc
  FROM e GROUP BY 1, 2)
, r AS (
  SELECT ticker, year,
         sum(net_qc) OVER w + c_qc AS r_qc, sum(net_gc) OVER w + c_gc AS r_gc
  FROM y WINDOW w AS (PARTITION BY ticker ORDER BY year ROWS UNBOUNDED PRECEDING))
SELECT ticker, CAST(year AS INTEGER) AS year,
       r_qc - coalesce(lag(r_qc) OVER (PARTITION BY ticker ORDER BY year), 0) AS realised_qc,
       r_gc - coalesce(lag(r_gc) OVER (PARTITION BY ticker ORDER BY year), 0) AS realised_gc
FROM r
""")

# SGD exposure per trade currency.
CURRENCY_EXPOSURE_SQL = _over_report("""
SELECT currency, count(*) AS positions, sum(market_value_gc) AS market_value_gc, sum(cum_cost_gc) AS cum_cost_gc,
       sum(unrealised_pnl_gc) AS unrealised_pnl_gc,
       CASE WHEN (SELECT sum(market_value_gc) FROM r) <> 0
            THEN sum(market_value_gc) / (SELECT sum(market_value_gc) FROM r) END AS share
FROM r GROUP BY currency
""")

# Positions valued on an old price or none.
STALE_PRICE_POSITIONS_SQL = _over_report("""
SELECT security_name, ticker, currency, latest_px_date, latest_px,
       CAST(DATE '2026-12-31' - latest_px_date AS INTEGER) AS days_stale, quantity_signed, market_value_gc
FROM r WHERE latest_px_date IS NULL OR latest_px_date < DATE '2026-12-24'
""")

# Unrealised SGD profit split into price and FX parts.
UNREALISED_FX_EFFECT_SQL = _over_report("""
SELECT security_name, ticker, currency, unrealised_pnl_gc, unrealised_pnl_qc * to_sgd AS price_effect_gc,
       unrealised_pnl_gc - unrealised_pnl_qc * to_sgd AS fx_effect_gc
FROM r
""")

# Average-cost break-even price.
BREAK_EVEN_PRICES_SQL = _over_report("""
SELECT security_name, ticker, currency, quantity_signed, latest_px, cum_cost_qc / quantity_signed AS break_even_qc,
       CASE WHEN latest_px <> 0 THEN cum_cost_qc / quantity_signed / latest_px - 1 END AS move_to_break_even
FROM r
""")

# The twenty largest open positions.
TOP_POSITIONS_SQL = _over_report("""
SELECT CAST(row_number() OVER (ORDER BY market_value_gc DESC, ticker, security_name, currency) AS INTEGER) AS rank,
       security_name, ticker, currency, quantity_signed, market_value_gc, unrealised_pnl_gc,
       CASE WHEN (SELECT sum(market_value_gc) FROM r) <> 0
            THEN market_value_gc / (SELECT sum(market_value_gc) FROM r) END AS weight
FROM r ORDER BY rank LIMIT 20
""")

# Realised profit of every sale under average cost.
REALISED_PNL_BY_SALE_SQL = _over_enriched("""
, l AS (
  SELECT *, coalesce(lag(cum_cost_qc) OVER w, 0) AS before_qc, coalesce(lag(cum_cost_gc) OVER w, 0) AS before_gc
  FROM e WINDOW w AS (PARTITION BY ticker ORDER BY date, seq))
SELECT seq, ticker, date, quantity,
       clean_value_qc - fees AS proceeds_qc, clean_value_gc - fees_gc AS proceeds_gc,
       before_qc - cum_cost_qc AS cost_released_qc, before_gc - cum_cost_gc AS cost_released_gc,
       (clean_value_qc - fees) - (before_qc - cum_cost_qc) AS realised_qc,
       (clean_value_gc - fees_gc) - (before_gc - cum_cost_gc) AS realised_gc
FROM l WHERE type = 'Sell' AND quantity > 0
""")

# One-line concentration summary of the open positions.
POSITION_CONCENTRATION_SQL = _over_report("""
, t AS (SELECT sum(market_value_gc) AS total FROM r),
k AS (SELECT market_value_gc, row_number() OVER (ORDER BY market_value_gc DESC) AS rk FROM r)
SELECT '2026-12-31' AS valuation_date, (SELECT count(*) FROM r) AS positions, t.total AS total_market_value_gc,
       CASE WHEN t.total <> 0 THEN coalesce((SELECT sum(market_value_gc) FROM k WHERE rk <= 1), 0) / t.total END
         AS top1_share,
       CASE WHEN t.total <> 0 THEN coalesce((SELECT sum(market_value_gc) FROM k WHERE rk <= 5), 0) / t.total END
         AS top5_share,
       CASE WHEN t.total <> 0 THEN coalesce((SELECT sum(market_value_gc) FROM k WHERE rk <= 10), 0) / t.total END
         AS top10_share,
       CASE WHEN t.total <> 0 THEN (SELECT sum(market_value_gc * market_value_gc) FROM r) / (t.total * t.total) END
         AS hhi
FROM t
""")


def _trailing_yield_sql() -> str:
    from costbook.operators.enrich import ENRICH_LEDGER_SQL
    from costbook.plans.valuation import VALUATION_REPORT_SQL

    return f"""
WITH r AS ({VALUATION_REPORT_SQL}),
e AS ({ENRICH_LEDGER_SQL}),
i AS (SELECT security_name, ticker, currency, sum(income_qc) AS inc FROM e
      WHERE CAST(date AS DATE) > DATE '2026-12-31' - INTERVAL 365 DAY AND CAST(date AS DATE) <= DATE '2026-12-31'
      GROUP BY ALL)
SELECT r.security_name, r.ticker, r.currency, coalesce(i.inc, 0.0) AS income_12m_qc, r.market_value_qc,
       CASE WHEN r.market_value_qc <> 0 THEN coalesce(i.inc, 0.0) / r.market_value_qc END AS yield_12m
FROM r LEFT JOIN i USING (security_name, ticker, currency)
"""


# Trailing twelve-month dividend income over market value, per open position.
TRAILING_DIVIDEND_YIELD_SQL = _trailing_yield_sql()


def _fifo_sale_sql() -> str:
    from costbook.operators.cost_basis import COST_BASIS_FIFO_SQL
    from costbook.operators.enrich import ENRICH_LEDGER_SQL

    return f"""
WITH e AS ({ENRICH_LEDGER_SQL}),
c AS ({COST_BASIS_FIFO_SQL}),
l AS (
  SELECT e.seq, e.ticker, e.date, e.type, e.quantity, e.clean_value_qc, e.clean_value_gc, e.fees, e.fees_gc,
         c.cum_cost_qc AS after_qc, c.cum_cost_gc AS after_gc,
         coalesce(lag(c.cum_cost_qc) OVER w, 0) AS before_qc, coalesce(lag(c.cum_cost_gc) OVER w, 0) AS before_gc
  FROM e JOIN c USING (seq) WINDOW w AS (PARTITION BY e.ticker ORDER BY e.date, e.seq))
SELECT seq, ticker, date, quantity,
       clean_value_qc - fees AS proceeds_qc, clean_value_gc - fees_gc AS proceeds_gc,
       before_qc - after_qc AS cost_released_qc, before_gc - after_gc AS cost_released_gc,
       (clean_value_qc - fees) - (before_qc - after_qc) AS realised_qc,
       (clean_value_gc - fees_gc) - (before_gc - after_gc) AS realised_gc
FROM l WHERE type = 'Sell' AND quantity > 0
"""


# Realised profit of every sale with first-in-first-out lot matching.
REALISED_PNL_BY_SALE_FIFO_SQL = _fifo_sale_sql()
