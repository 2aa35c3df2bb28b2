"""Splits and dividends: adjusted closes, dividend reconciliation and forecast, and gaps filled in the stored bars.

A corporate-action response holds the quotes of one symbol with its dividends and splits.
Everything about one response is worked out inside its own row with array functions, so the only
shuffle is the one that picks the latest response of each symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costbook import schemas
from costbook.config import DIV, EPS, MARKET_TZ, as_date, end_of_day
from costbook.functions.columns import epoch_to_bar_date, fx_symbol_alias, signed_quantity
from costbook.operators.market_data import DECODED_PAYLOADS_TEMPLATE, META_FIELDS, QUOTE_FIELDS, computed_once, decode_payloads
from costbook.operators.positions import POSITION_KEY


def _product(factors, after):
    """The product of the factors dated after a day, 1 if there are none."""
    return F.aggregate(F.filter(factors, lambda f: f["day"] > after), F.lit(1.0), lambda so_far, f: so_far * f["factor"])


def latest_actions(responses: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """The latest usable response of each requested symbol (ties: greater body text), as arrays in date order.

    `bars` has one element per day with a close above 0; of several, the last position counts.
    `dividends` has the summed amount of each ex-date, and `splits` the factor of each split. Events after the last
    bar are left out, as are splits without two positive numbers and dividends without a date or an amount.
    """
    pick = F.max_by(F.struct("_r", "_q"), F.struct("fetched_at", "body")).alias("p")
    latest = (
        decode_payloads(responses, schemas.ACTION_BODY).where("status = 'ok'")
        .groupBy(F.col("requested_symbol").alias("symbol")).agg(pick).select("symbol", "p._r", "p._q")
    )
    quotes = F.arrays_zip(F.col("_r.timestamp").alias("ts"), *[F.col(f"_q.{c}").alias(c) for c in QUOTE_FIELDS])
    dated = F.transform(quotes, lambda b, i: F.struct(
        epoch_to_bar_date(b["ts"], tz).alias("day"), i.alias("pos"), *[b[c].alias(c) for c in QUOTE_FIELDS]))
    events = F.col("_r.events")
    dividends = F.transform(events["dividends"], lambda d: F.struct(epoch_to_bar_date(d["date"], tz).alias("day"), d["amount"].alias("amount")))
    splits = F.transform(events["splits"], lambda s: F.struct(
        epoch_to_bar_date(s["date"], tz).alias("day"),
        F.when((s["numerator"] > 0) & (s["denominator"] > 0), s["numerator"] / s["denominator"]).alias("factor")))
    read = computed_once(latest.select(
        "symbol", F.col("_r.meta").alias("meta"),
        F.sort_array(F.filter(dated, lambda b: (b["close"] > 0) & b["day"].isNotNull())).alias("all_bars"),
        F.coalesce(dividends, F.array()).alias("all_dividends"), F.coalesce(splits, F.array()).alias("all_splits"),
    ))
    last_day = F.try_element_at("all_bars", F.lit(-1))["day"]
    known = computed_once(read.select(
        "symbol", "meta",
        F.filter("all_bars", lambda b, i: ~b["day"].eqNullSafe(F.get("all_bars", i + 1)["day"])).alias("bars"),
        F.filter("all_dividends", lambda d: (d["day"] <= last_day) & d["amount"].isNotNull()).alias("paid"),
        F.filter("all_splits", lambda s: (s["day"] <= last_day) & s["factor"].isNotNull()).alias("splits"),
    ))
    ex_dates = F.array_sort(F.array_distinct(F.transform("paid", lambda d: d["day"])))
    summed = F.transform(ex_dates, lambda day: F.struct(day.alias("day"), F.aggregate(
        F.filter("paid", lambda d: d["day"] == day), F.lit(0.0), lambda total, d: total + d["amount"]).alias("amount")))
    return computed_once(known.select("symbol", "meta", "bars", "splits", summed.alias("dividends")))


def _adjusted_bars(actions: DataFrame) -> DataFrame:
    """One row per bar of `latest_actions` with its split and dividend factors."""

    def kept_share(dividend):
        """What a dividend leaves of the price before it: 1 - amount / split-adjusted close."""
        before = F.array_max(F.filter("bars", lambda b: b["day"] < dividend["day"]))
        share = 1 - dividend["amount"] * _product(F.col("splits"), before["day"]) / before["close"]
        return F.named_struct(F.lit("day"), dividend["day"], F.lit("factor"), share)

    # Beside `explode`, the shares would be worked out from all bars again for every single bar.
    shared = computed_once(actions.select("symbol", "meta", "splits", "bars", F.transform("dividends", kept_share).alias("shares")))
    return shared.select("symbol", "meta", "splits", "shares", F.explode("bars").alias("b")).select(
        "symbol", "meta", "b.*", _product(F.col("splits"), F.col("b.day")).alias("split_factor"),
        _product(F.col("shares"), F.col("b.day")).alias("dividend_factor"),
    )


def split_adjusted_prices(responses: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Daily closes as traded, restated for later splits, and restated for later splits and dividends."""
    split_close = F.col("close") / F.col("split_factor")
    return _adjusted_bars(latest_actions(responses, tz)).select(
        "symbol", F.col("day").alias("bar_date"), "close", "split_factor", split_close.alias("split_close"),
        (split_close * F.col("dividend_factor")).alias("total_return_close"),
    )


def declared_dividends(actions: DataFrame) -> DataFrame:
    """The summed amount per unit of each symbol and ex-date: `ticker, ex_date, amount`."""
    return actions.select(F.col("symbol").alias("ticker"), F.inline("dividends")).withColumnRenamed("day", "ex_date")


def dividend_reconciliation(responses: DataFrame, ledger: DataFrame, as_of=None, tz: str = MARKET_TZ) -> DataFrame:
    """Declared dividends on the units held beside the dividends booked from then until the next ex-date.

    The ledger is summed per ticker and day before anything else, so a window over a ticker
    sees at most one row per calendar day, however often the ticker trades.
    """
    is_dividend = F.col("type") == DIV
    booked = ledger.where(F.col("date") < F.lit(end_of_day(as_of))).select(
        "ticker", F.to_date("date").alias("day"), signed_quantity().alias("units"),
        F.when(is_dividend, 1).otherwise(0).alias("n"), F.when(is_dividend, F.col("quantity") * F.col("price")).alias("paid"),
        F.lit(None).cast("double").alias("amount"),
    )
    declared = declared_dividends(latest_actions(responses, tz)).where(F.col("ex_date") <= F.lit(as_date(as_of))).select(
        "ticker", F.col("ex_date").alias("day"), F.lit(0.0).alias("units"), F.lit(0).alias("n"), F.lit(None).cast("double").alias("paid"), "amount",
    )
    days = booked.unionByName(declared).groupBy("ticker", "day").agg(*[F.sum(c).alias(c) for c in ("units", "n", "paid", "amount")])
    so_far = Window.partitionBy("ticker").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    ex_day = F.when(F.col("amount").isNotNull(), F.struct(
        F.col("day").alias("ex_date"), "amount", F.coalesce(F.sum("units").over(before), F.lit(0.0)).alias("units_held")))
    periods = days.withColumn("ex_day", ex_day).withColumn("ex_day", F.last("ex_day", ignorenulls=True).over(so_far))
    expected = F.col("units_held") * F.col("amount")
    return (
        periods.where(F.col("ex_day").isNotNull()).groupBy("ticker", "ex_day")
        .agg(F.sum("n").alias("n_booked"), F.coalesce(F.sum("paid"), F.lit(0.0)).alias("booked_qc"))
        .select("ticker", "ex_day.*", "n_booked", "booked_qc")
        .where((F.abs("units_held") > EPS) | (F.col("n_booked") > 0))
        .select("ticker", "ex_date", "amount", "units_held", expected.alias("expected_qc"), "n_booked", "booked_qc",
                (F.col("booked_qc") - expected).alias("difference_qc"))
    )


def dividend_forecast(responses: DataFrame, report: DataFrame, as_of=None, tz: str = MARKET_TZ) -> DataFrame:
    """The dividends of each open position's last known year, repeated on today's holding after as_of.

    The last year ends with the symbol's last bar on or before as_of. Each ex-date moves forward by the
    fewest whole years that put it after as_of. `report` is the valuation report.
    """
    today = F.lit(as_date(as_of))
    actions = latest_actions(responses, tz).withColumn(
        "last_day", F.array_max(F.filter(F.transform("bars", lambda b: b["day"]), lambda d: d <= today)))
    last_year = actions.select(F.col("symbol").alias("ticker"), "last_day", F.inline("dividends")).where(
        (F.col("day") > F.date_sub("last_day", 365)) & (F.col("day") <= F.col("last_day"))
    ).withColumnRenamed("day", "ex_date")
    years = F.greatest(F.year(today) - F.year("ex_date"), F.lit(1))
    moved = F.add_months("ex_date", years * 12)
    expected = F.when(moved > today, moved).otherwise(F.add_months("ex_date", years * 12 + 12))
    income = F.col("quantity_signed") * F.col("amount")
    return report.select(*POSITION_KEY, "quantity_signed", "to_sgd").join(last_year, "ticker").select(
        *POSITION_KEY, "ex_date", expected.alias("expected_date"), "amount", F.col("quantity_signed").alias("quantity"),
        income.alias("income_qc"), (income * F.col("to_sgd")).alias("income_gc"),
    )


def missing_bars(responses: DataFrame, bars: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Bars for every day on which a response has a close and the stored bars have none, with the reason.

    Prices are restated for later splits and volumes with them. Responses that answer with another symbol than
    the requested one are left out. The columns are those of stored bars plus `reason`.
    """
    meta = F.col("meta")
    quoted = _adjusted_bars(latest_actions(responses, tz)).where(meta["symbol"] == F.col("symbol"))
    prices = [(F.col(c) / F.col("split_factor")).alias(c) for c in ("open", "high", "low", "close")]
    found = quoted.select(
        fx_symbol_alias("symbol").alias("symbol"), F.col("day").alias("bar_date"), *prices, F.round(F.col("volume") * F.col("split_factor")).cast("long").alias("volume"),
        F.struct(fx_symbol_alias(meta["symbol"]).alias("symbol"), *[meta[c].alias(c) for c in META_FIELDS[1:]]).alias("metadata"),
    )
    stored = bars.groupBy(F.col("metadata.symbol").alias("symbol"), "bar_date").agg(F.max(F.col("close").isNotNull()).alias("has_close"))
    reason = F.when(F.col("has_close").isNull(), "missing").otherwise("null_close")
    return found.join(stored, ["symbol", "bar_date"], "left").where(~F.coalesce("has_close", F.lit(False))).select(
        *schemas.BAR_COLUMNS, reason.alias("reason"))


def fill_bars(bars: DataFrame, missing: DataFrame) -> DataFrame:
    """The bars with the missing ones added; these replace rows without a close of their symbol and day."""
    filled = missing.select(F.col("metadata.symbol").alias("_symbol"), F.col("bar_date").alias("_day"))
    replaced = (bars["metadata.symbol"] == filled["_symbol"]) & (bars["bar_date"] == filled["_day"]) & bars["close"].isNull()
    return bars.join(filled, replaced, "left_anti").unionByName(missing.select(*schemas.BAR_COLUMNS), allowMissingColumns=True)


# Reference SQL (DuckDB, as_of 2026-12-31): the latest usable response of every symbol, its bars, splits and dividends.
_ACTIONS_SQL = f"""
latest AS (
  SELECT requested_symbol AS symbol, r0, q0, ts
  FROM ({DECODED_PAYLOADS_TEMPLATE.format(source="(SELECT *, '' AS fetch_range FROM action_payloads)")}) d
  WHERE status = 'ok' QUALIFY row_number() OVER (PARTITION BY requested_symbol ORDER BY fetched_at DESC, body DESC) = 1),
positions_ AS (
  SELECT symbol, unnest(range(len(CAST(ts AS BIGINT[])))) AS pos, unnest(CAST(ts AS BIGINT[])) AS t,
         unnest(CAST(json_extract(q0, '$.close') AS DOUBLE[])) AS close
  FROM latest),
bars AS (
  SELECT symbol, CAST(timezone('Asia/Singapore', to_timestamp(t)) AS DATE) AS bar_date, arg_max(close, pos) AS close
  FROM positions_ WHERE close > 0 GROUP BY ALL),
last_bar AS (SELECT symbol, max(bar_date) AS last_day FROM bars GROUP BY symbol),
events AS (
  SELECT symbol, 'split' AS kind, unnest(CAST(json_extract(r0, '$.events.splits') AS JSON[])) AS e FROM latest
  UNION ALL
  SELECT symbol, 'dividend', unnest(CAST(json_extract(r0, '$.events.dividends') AS JSON[])) FROM latest),
dated AS (
  SELECT symbol, kind, CAST(timezone('Asia/Singapore', to_timestamp(CAST(e->'$.date' AS BIGINT))) AS DATE) AS day,
         CAST(e->'$.numerator' AS DOUBLE) / CAST(e->'$.denominator' AS DOUBLE) AS ratio, CAST(e->'$.amount' AS DOUBLE) AS amount
  FROM events),
splits AS (SELECT symbol, day, ratio FROM dated JOIN last_bar USING (symbol) WHERE kind = 'split' AND day <= last_day),
dividends AS (
  SELECT symbol, day, sum(amount) AS amount FROM dated JOIN last_bar USING (symbol)
  WHERE kind = 'dividend' AND day <= last_day GROUP BY ALL),
split_bars AS (
  SELECT b.symbol, b.bar_date, b.close, coalesce(product(s.ratio), 1.0) AS split_factor
  FROM bars b LEFT JOIN splits s ON s.symbol = b.symbol AND s.day > b.bar_date GROUP BY ALL)
"""

SPLIT_ADJUSTED_PRICES_SQL = f"""
WITH {_ACTIONS_SQL},
shares AS (
  SELECT d.symbol, d.day, 1 - d.amount / (b.close / b.split_factor) AS share
  FROM dividends d ASOF JOIN split_bars b ON b.symbol = d.symbol AND d.day > b.bar_date)
SELECT b.symbol, b.bar_date, b.close, b.split_factor, b.close / b.split_factor AS split_close,
       b.close / b.split_factor * coalesce(product(h.share), 1.0) AS total_return_close
FROM split_bars b LEFT JOIN shares h ON h.symbol = b.symbol AND h.day > b.bar_date
GROUP BY b.symbol, b.bar_date, b.close, b.split_factor
"""

DIVIDEND_RECONCILIATION_SQL = f"""
WITH {_ACTIONS_SQL},
periods AS (
  SELECT symbol AS ticker, day AS ex_date, amount, lead(day) OVER (PARTITION BY symbol ORDER BY day) AS next_day
  FROM dividends WHERE day <= DATE '2026-12-31'),
trades AS (SELECT * FROM trade_ledger WHERE date < TIMESTAMP '2027-01-01'),
held AS (
  SELECT p.ticker, p.ex_date, coalesce(sum(CASE t.type WHEN 'Buy' THEN quantity WHEN 'Sell' THEN -quantity ELSE 0 END), 0.0) AS units_held
  FROM periods p LEFT JOIN trades t ON t.ticker = p.ticker AND t.date < p.ex_date GROUP BY ALL),
booked AS (
  SELECT p.ticker, p.ex_date, count(t.seq) AS n_booked, coalesce(sum(t.quantity * t.price), 0.0) AS booked_qc
  FROM periods p LEFT JOIN trades t
    ON t.ticker = p.ticker AND t.type = 'Div' AND t.date >= p.ex_date AND (p.next_day IS NULL OR t.date < p.next_day)
  GROUP BY ALL)
SELECT ticker, ex_date, amount, units_held, units_held * amount AS expected_qc, n_booked, booked_qc,
       booked_qc - units_held * amount AS difference_qc
FROM periods JOIN held USING (ticker, ex_date) JOIN booked USING (ticker, ex_date)
WHERE abs(units_held) > 1e-9 OR n_booked > 0
"""

BARS_BACKFILL_SQL = f"""
WITH {_ACTIONS_SQL},
opens AS (
  SELECT symbol, json_extract_string(r0, '$.meta.symbol') AS answered, json_extract_string(r0, '$.meta.currency') AS currency,
         unnest(range(len(CAST(ts AS BIGINT[])))) AS pos, unnest(CAST(ts AS BIGINT[])) AS t,
         unnest(CAST(json_extract(q0, '$.open') AS DOUBLE[])) AS o, unnest(CAST(json_extract(q0, '$.high') AS DOUBLE[])) AS h,
         unnest(CAST(json_extract(q0, '$.low') AS DOUBLE[])) AS l, unnest(CAST(json_extract(q0, '$.close') AS DOUBLE[])) AS c
  FROM latest),
quoted AS (
  SELECT *, CAST(timezone('Asia/Singapore', to_timestamp(t)) AS DATE) AS bar_date FROM opens WHERE c > 0 AND answered = symbol
  QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY pos DESC) = 1),
stored AS (SELECT metadata.symbol AS symbol, bar_date, bool_or(close IS NOT NULL) AS has_close FROM daily_bars GROUP BY ALL)
SELECT q.symbol, q.bar_date, q.currency, o / split_factor AS open, h / split_factor AS high, l / split_factor AS low,
       c / split_factor AS close, CASE WHEN has_close IS NULL THEN 'missing' ELSE 'null_close' END AS reason
FROM quoted q JOIN split_bars USING (symbol, bar_date) LEFT JOIN stored s ON s.symbol = q.symbol AND s.bar_date = q.bar_date
WHERE NOT coalesce(has_close, false)
"""
