"""Daily FX rates to the base currency and the lookups built on them.

The daily FX table has one row per (calendar day, priced currency) from the first trade
to the valuation date, so its size is bounded by the calendar (about 365 rows per year
per pair) and never by the ledger. That bound is what makes it safe to broadcast into
every ledger-sized join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costbook.config import BASE_CURRENCY, FX_PAIRS, as_date, end_of_day
from costbook.functions.columns import base_rate, pair_currency


def _pair_closes(bars: DataFrame, as_of, pairs=FX_PAIRS) -> DataFrame:
    """One close per (pair, bar day) on or before as_of: the largest non-null close."""
    return (
        bars.where(
            F.col("metadata.symbol").isin(list(pairs))
            & F.col("close").isNotNull()
            & (F.col("bar_date") <= F.lit(as_date(as_of)))
        )
        .groupBy(F.col("metadata.symbol").alias("pair"), "bar_date")
        .agg(F.max("close").alias("close"))
    )


def fx_spine(ledger: DataFrame, as_of, pairs=FX_PAIRS) -> DataFrame:
    """Every calendar day from the first trade's day through as_of, for each pair."""
    first_day = ledger.agg(F.to_date(F.min("date")).alias("lo"))
    hi = F.lit(as_date(as_of))
    days = first_day.select(
        F.explode(F.when(F.col("lo") <= hi, F.sequence(F.col("lo"), hi)).otherwise(F.array())).alias("date")
    )
    # Plain expressions, so that Spark sees that two uses of the rates are the same and shuffles what follows once.
    return days.select("date", F.explode(F.array(*map(F.lit, pairs))).alias("pair"))


def daily_fx(ledger: DataFrame, bars: DataFrame, as_of=None, pairs=FX_PAIRS, with_source: bool = False) -> DataFrame:
    """Gap-filled daily rates: `date, price_currency, to_sgd`.

    Each day takes the close of the pair's most recent bar on or before it; missing days,
    weekends and null closes carry the last close forward without limit, and bars before
    the first trade seed the fill. The fill is a running `last(ignorenulls)` over the
    union of spine days and bar days, one small window per pair.
    """
    spine = fx_spine(ledger, as_of, pairs).select("pair", "date", F.lit(None).cast("double").alias("close"),
                                                   F.lit(True).alias("on_spine"))
    closes = _pair_closes(bars, as_of, pairs).select(
        "pair", F.col("bar_date").alias("date"), "close", F.lit(False).alias("on_spine")
    )
    w = Window.partitionBy("pair").orderBy("date", "on_spine").rowsBetween(Window.unboundedPreceding, 0)
    filled = (
        spine.unionByName(closes)
        .withColumn("to_sgd", F.last("close", ignorenulls=True).over(w))
        .withColumn("source_bar_date", F.last(F.when(F.col("close").isNotNull(), F.col("date")), ignorenulls=True).over(w))
        .where("on_spine")
    )
    cols = [F.col("date"), pair_currency("pair").alias("price_currency"), F.col("to_sgd")]
    if with_source:
        cols.append(F.col("source_bar_date"))
    return filled.select(*cols)


def trade_fx_asof(ledger: DataFrame, fx: DataFrame, as_of=None) -> DataFrame:
    """Ledger rows dated on or before as_of with `to_sgd`: the rate of the trade's own day.

    1.0 for base-currency trades; null when no rate exists (a currency without a pair, or
    a day before the pair's first close). The FX table is calendar-bounded, so it is
    broadcast and the ledger is never shuffled for this join.
    """
    rows = ledger.where(F.col("date") < F.lit(end_of_day(as_of)))
    rates = fx.select(F.col("date").alias("_fx_day"), F.col("price_currency").alias("_fx_ccy"), F.col("to_sgd").alias("_fx_rate"))
    joined = rows.join(
        F.broadcast(rates),
        (F.to_date(rows["date"]) == F.col("_fx_day")) & (rows["currency"] == F.col("_fx_ccy")),
        "left",
    )
    return joined.withColumn("to_sgd", base_rate("currency", "_fx_rate")).drop("_fx_day", "_fx_ccy", "_fx_rate")


def latest_fx(fx_with_source: DataFrame, as_of=None) -> DataFrame:
    """The rate each foreign currency converts at on as_of and the bar day it comes from."""
    return fx_with_source.where(F.col("date") == F.lit(as_date(as_of))).select(
        "price_currency", "to_sgd", "source_bar_date"
    )


def fx_rate_changes(bars: DataFrame, as_of=None, top: int = 20, pairs=FX_PAIRS) -> DataFrame:
    """Each pair's stored rates with their move since the bar before; the `top` largest moves
    of a pair, up or down, are flagged, ties going to the earlier day.

    A move from a rate of 0 is null. The windows see one row per calendar day.
    """
    before = Window.partitionBy("pair").orderBy("bar_date")
    largest = Window.partitionBy("pair").orderBy(F.abs("change").desc_nulls_last(), "bar_date")
    return (
        _pair_closes(bars, as_of, pairs)
        .select(
            "pair", "bar_date", F.col("close").alias("to_sgd"), F.lag("bar_date").over(before).alias("prev_date"),
            F.lag("close").over(before).alias("prev_to_sgd"),
        )
        .withColumn("change", F.try_divide("to_sgd", "prev_to_sgd") - 1)
        .withColumn("flagged", F.col("change").isNotNull() & (F.row_number().over(largest) <= top))
    )


def fx_gap_report(ledger: DataFrame, bars: DataFrame, as_of=None, pairs=FX_PAIRS) -> DataFrame:
    """Per pair: spine days, days carried forward, the longest carried run and the last bar day."""
    spine = fx_spine(ledger, as_of, pairs)
    observed = _pair_closes(bars, as_of, pairs).select("pair", F.col("bar_date").alias("date"), F.lit(True).alias("seen"))
    days = spine.join(observed, ["pair", "date"], "left").withColumn("filled", F.col("seen").isNull())
    # Runs of filled days: consecutive filled days share (date - running count of observed days).
    w = Window.partitionBy("pair").orderBy("date")
    runs = (
        days.withColumn("obs_before", F.sum(F.when(F.col("filled"), 0).otherwise(1)).over(w))
        .where("filled")
        .groupBy("pair", "obs_before")
        .agg(F.count("*").alias("run"))
        .groupBy("pair")
        .agg(F.max("run").alias("longest_fill_run"))
    )
    counts = days.groupBy("pair").agg(
        F.count("*").alias("spine_days"), F.sum(F.col("filled").cast("long")).alias("filled_days")
    )
    last_bar = _pair_closes(bars, as_of, pairs).groupBy("pair").agg(F.max("bar_date").alias("last_bar_date"))
    all_pairs = ledger.sparkSession.createDataFrame([(p,) for p in pairs], "pair string")
    return (
        all_pairs.join(counts, "pair", "left")
        .join(runs, "pair", "left")
        .join(last_bar, "pair", "left")
        .select(
            "pair",
            F.coalesce("spine_days", F.lit(0)).cast("long").alias("spine_days"),
            F.coalesce("filled_days", F.lit(0)).cast("long").alias("filled_days"),
            F.coalesce("longest_fill_run", F.lit(0)).cast("long").alias("longest_fill_run"),
            "last_bar_date",
        )
    )


def unrated_trades(rated: DataFrame, pairs=FX_PAIRS) -> DataFrame:
    """Trades without an SGD rate: `no_pair` for an unpriced currency, else `no_bar_yet`."""
    priced = [p.split("/")[0] for p in pairs]
    return rated.where(F.col("to_sgd").isNull()).select(
        "seq",
        "date",
        "ticker",
        "currency",
        F.when(F.col("currency").isin(priced), F.lit("no_bar_yet")).otherwise(F.lit("no_pair")).alias("reason"),
    )


def require_rates(rated: DataFrame) -> DataFrame:
    """Fail the job with a clear message when any trade has no SGD rate."""
    msg = F.concat(
        F.lit("no SGD rate for trade seq="), F.col("seq").cast("string"),
        F.lit(" currency="), F.coalesce(F.col("currency"), F.lit("null")),
        F.lit(" date="), F.col("date").cast("string"),
    )
    return rated.withColumn("to_sgd", F.when(F.col("to_sgd").isNull(), F.raise_error(msg)).otherwise(F.col("to_sgd")))


def bars_in_base_currency(bars: DataFrame, pairs=FX_PAIRS) -> DataFrame:
    """Every security bar's close in SGD at its own day's pair rate (1.0 for SGD bars).

    The rate of a day is the pair's most recent non-null close on or before it. Rates are
    filled densely over the calendar span of the bars (bounded by days x pairs), so the
    lookup is a broadcast equi-join on (currency, day) and the bars are never shuffled.
    """
    closes = (
        bars.where(F.col("metadata.symbol").isin(list(pairs)) & F.col("close").isNotNull())
        .groupBy(F.col("metadata.symbol").alias("pair"), "bar_date")
        .agg(F.max("close").alias("close"))
    )
    span = closes.agg(F.min("bar_date").alias("lo")).crossJoin(bars.agg(F.max("bar_date").alias("hi")))
    days = span.select(F.explode(F.when(F.col("lo") <= F.col("hi"), F.sequence("lo", "hi")).otherwise(F.array())).alias("date"))
    pair_rows = bars.sparkSession.createDataFrame([(p,) for p in pairs], "pair string")
    spine = days.join(F.broadcast(pair_rows), how="cross").select(
        "pair", "date", F.lit(None).cast("double").alias("close"), F.lit(True).alias("on_spine"))
    w = Window.partitionBy("pair").orderBy("date", "on_spine").rowsBetween(Window.unboundedPreceding, 0)
    rates = (
        spine.unionByName(closes.select("pair", F.col("bar_date").alias("date"), "close", F.lit(False).alias("on_spine")))
        .withColumn("rate_close", F.last("close", ignorenulls=True).over(w))
        .where("on_spine")
        .select(pair_currency("pair").alias("rate_ccy"), F.col("date").alias("rate_day"), "rate_close")
    )
    sec = bars.where(~F.col("metadata.symbol").isin(list(pairs)) | F.col("metadata.symbol").isNull()).select(
        F.col("metadata.symbol").alias("symbol"),
        F.col("metadata.currency").alias("currency"),
        F.col("metadata.exchangeName").alias("exchange_name"),
        "bar_date",
        "close",
    )
    joined = sec.join(
        F.broadcast(rates),
        (sec["currency"] == F.col("rate_ccy")) & (sec["bar_date"] == F.col("rate_day")),
        "left",
    )
    rate = F.when(F.col("currency") == BASE_CURRENCY, F.lit(1.0)).otherwise(F.col("rate_close"))
    return joined.select(
        "symbol", "currency", "exchange_name", "bar_date", "close",
        rate.alias("rate"), (F.col("close") * rate).alias("close_sgd"),
    )


# Reference SQL (DuckDB, tables registered as views under their names, as_of 2026-12-31).

# Gap-filled daily rates: an as-of join of the day-by-pair spine onto the pair closes.
DAILY_FX_SQL = """
WITH lo AS (SELECT CAST(min(date) AS DATE) AS d FROM trade_ledger),
days AS (
  SELECT CAST(unnest(generate_series(CAST((SELECT d FROM lo) AS TIMESTAMP), TIMESTAMP '2026-12-31',
                                      INTERVAL 1 DAY)) AS DATE) AS date),
pairs(pair, ccy) AS (VALUES ('USD/SGD', 'USD'), ('HKD/SGD', 'HKD')),
closes AS (
  SELECT metadata.symbol AS pair, bar_date, max(close) AS close FROM daily_bars
  WHERE close IS NOT NULL AND bar_date <= DATE '2026-12-31' AND metadata.symbol IN ('USD/SGD', 'HKD/SGD')
  GROUP BY ALL),
spine AS (SELECT d.date, p.pair, p.ccy FROM days d CROSS JOIN pairs p)
SELECT s.date, s.ccy AS price_currency, c.close AS to_sgd
FROM spine s ASOF LEFT JOIN closes c ON s.pair = c.pair AND s.date >= c.bar_date
"""

# Each trade's rate of its own calendar day; 1.0 for SGD.
TRADE_FX_ASOF_SQL = f"""
WITH fx AS ({DAILY_FX_SQL})
SELECT l.seq, l.date, l.currency,
       CASE WHEN l.currency = 'SGD' THEN 1.0 ELSE fx.to_sgd END AS to_sgd
FROM trade_ledger l
LEFT JOIN fx ON fx.date = CAST(l.date AS DATE) AND fx.price_currency = l.currency
WHERE CAST(l.date AS DATE) <= DATE '2026-12-31'
"""

# Trades without a rate, with the reason.
UNRATED_TRADES_SQL = f"""
WITH r AS ({TRADE_FX_ASOF_SQL})
SELECT r.seq, r.date, l.ticker, r.currency,
       CASE WHEN r.currency IN ('USD', 'HKD') THEN 'no_bar_yet' ELSE 'no_pair' END AS reason
FROM r JOIN trade_ledger l USING (seq)
WHERE r.to_sgd IS NULL
"""

# The rate on the valuation date and the bar day it comes from.
LATEST_FX_SQL = f"""
WITH fx AS ({DAILY_FX_SQL}),
src AS (
  SELECT split_part(metadata.symbol, '/', 1) AS price_currency, max(bar_date) AS source_bar_date
  FROM daily_bars
  WHERE close IS NOT NULL AND bar_date <= DATE '2026-12-31' AND metadata.symbol IN ('USD/SGD', 'HKD/SGD')
  GROUP BY 1)
SELECT fx.price_currency, fx.to_sgd, src.source_bar_date
FROM fx LEFT JOIN src USING (price_currency)
WHERE fx.date = DATE '2026-12-31'
"""

# Per pair: spine days, days carried forward, the longest carried run and the last bar day.
FX_GAP_REPORT_SQL = f"""
WITH fx AS ({DAILY_FX_SQL}),
obs AS (
  SELECT DISTINCT metadata.symbol AS pair, bar_date FROM daily_bars
  WHERE close IS NOT NULL AND bar_date <= DATE '2026-12-31' AND metadata.symbol IN ('USD/SGD', 'HKD/SGD')),
d AS (
  SELECT fx.price_currency || '/SGD' AS pair, fx.date, obs.bar_date IS NULL AS filled
  FROM fx LEFT JOIN obs ON obs.pair = fx.price_currency || '/SGD' AND obs.bar_date = fx.date),
g AS (SELECT *, sum(CASE WHEN filled THEN 0 ELSE 1 END) OVER (PARTITION BY pair ORDER BY date) AS grp FROM d),
runs AS (SELECT pair, max(n) AS longest FROM (SELECT pair, grp, count(*) AS n FROM g WHERE filled GROUP BY 1, 2) x
         GROUP BY 1),
pairs(pair) AS (VALUES ('USD/SGD'), ('HKD/SGD'))
SELECT p.pair, coalesce(c.spine_days, 0) AS spine_days, coalesce(c.filled_days, 0) AS filled_days,
       coalesce(r.longest, 0) AS longest_fill_run, lb.last_bar_date
FROM pairs p
LEFT JOIN (SELECT pair, count(*) AS spine_days, count(*) FILTER (WHERE filled) AS filled_days FROM d GROUP BY 1) c
  USING (pair)
LEFT JOIN runs r USING (pair)
LEFT JOIN (SELECT pair, max(bar_date) AS last_bar_date FROM obs GROUP BY 1) lb USING (pair)
"""

# Every security bar's close in SGD at its own day's pair rate.
BARS_IN_BASE_CURRENCY_SQL = """
WITH closes AS (
  SELECT split_part(metadata.symbol, '/', 1) AS ccy, bar_date, max(close) AS rate FROM daily_bars
  WHERE close IS NOT NULL AND metadata.symbol IN ('USD/SGD', 'HKD/SGD') GROUP BY 1, 2),
s AS (
  SELECT metadata.symbol AS symbol, metadata.currency AS currency, metadata.exchangeName AS exchange_name,
         bar_date, close
  FROM daily_bars WHERE metadata.symbol IS NULL OR metadata.symbol NOT IN ('USD/SGD', 'HKD/SGD'))
SELECT s.symbol, s.currency, s.exchange_name, s.bar_date, s.close,
       CASE WHEN s.currency = 'SGD' THEN 1.0 ELSE c.rate END AS rate,
       s.close * CASE WHEN s.currency = 'SGD' THEN 1.0 ELSE c.rate END AS close_sgd
FROM s ASOF LEFT JOIN closes c ON c.ccy = s.currency AND s.bar_date >= c.bar_date
"""
