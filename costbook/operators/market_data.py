"""Chart payloads -> bars and the securities dimension, and the audits around them.

A landed payload is parsed once with `from_json` against the declared body schema, so
only the fields the jobs read are materialised. Bars come out of one `posexplode` over
the zipped quote arrays; upserts and replacements are set-based (pre-aggregate the
winning bar per key, then a null-safe anti-join and a union), never per-row writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costbook import schemas
from costbook.config import MARKET_TZ
from costbook.functions.columns import clock_time, epoch_to_bar_date, fx_symbol_alias
from costbook.operators.ledger_checks import symbol_universe

PAYLOAD_KEY = ["requested_symbol", "fetch_range", "fetched_at", "body"]
QUOTE_FIELDS = ["open", "high", "low", "close", "volume"]
#: The fetch time and array position of the payload bar that a stored bar came from; null if it came otherwise.
BAR_VERSION = ["_fetched_at", "_pos"]
UPSERT_KEY = ["bar_date", "symbol", "currency", "exchangeName", "instrumentType"]
META_FIELDS = [f.name for f in schemas.BAR_METADATA.fields]


def computed_once(rows: DataFrame) -> DataFrame:
    """The same rows behind a generator, through which the optimiser copies no expression."""
    return rows.select(F.inline(F.array(F.struct(*rows.columns))))


def decode_payloads(payloads: DataFrame, body=schemas.CHART_BODY) -> DataFrame:
    """Every payload row with `status`, the first result `_r` and the first quote `_q`, read by the schema `body`.

    status is the first failing check: not_json, no_result, no_timestamp, unequal_arrays;
    otherwise ok.
    """
    # from_json alone would take a valid prefix for the whole body, and single quotes for
    # double ones. So the body also has to be just one element of a strictly parsed array,
    # with a 7 behind it that an early closing bracket would cut off.
    strict = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(",7]")))
    one_document = F.coalesce(F.try_variant_get(strict, "$[1]", "int") == 7, F.lit(False)) & F.try_variant_get(
        strict, "$[2]", "string"
    ).isNull()
    parsed = payloads.withColumn("_j", F.from_json("body", body)).withColumn("_one", one_document)
    r = F.get(F.col("_j.chart.result"), 0)
    quote = F.get(F.col("_r.indicators.quote"), 0)
    volume = F.transform(quote["volume"], lambda x: x.try_cast("long"))
    staged = parsed.withColumn("_r", r).withColumn("_q", F.when(quote.isNotNull(), quote.withField("volume", volume)))
    ts_len = F.size(F.col("_r.timestamp"))
    lacks = F.greatest(*[F.col(f"_q.{c}").isNull() for c in QUOTE_FIELDS])
    unequal = F.greatest(*[F.size(F.col(f"_q.{c}")) != ts_len for c in QUOTE_FIELDS])
    status = (
        F.when(~F.col("_one"), F.lit("not_json"))
        .when(F.coalesce(F.size(F.col("_j.chart.result")), F.lit(-1)) <= 0, F.lit("no_result"))
        .when(F.col("_r.timestamp").isNull() | (ts_len == 0), F.lit("no_timestamp"))
        .when(F.col("_q").isNull() | lacks | unequal, F.lit("unequal_arrays"))
        .otherwise(F.lit("ok"))
    )
    # A filter on the result would otherwise repeat the parse below itself.
    return computed_once(staged.withColumn("status", status).drop("_j", "_one"))


def chart_decode(payloads: DataFrame) -> DataFrame:
    """Classify every landed payload (repeats included): status, returned symbol, bar count."""
    d = decode_payloads(payloads)
    ok = F.col("status") == "ok"
    return d.select(
        "requested_symbol", "fetch_range", "fetched_at", "status",
        F.when(ok, F.col("_r.meta.symbol")).alias("returned_symbol"),
        F.when(ok, F.size("_r.timestamp")).cast("int").alias("n_bars"),
    )


def usable_payloads(payloads: DataFrame) -> DataFrame:
    """Decoded payloads with status ok, exact repeated rows once."""
    return decode_payloads(payloads.dropDuplicates(PAYLOAD_KEY)).where(F.col("status") == "ok")


def _meta_struct(tz: str = MARKET_TZ):
    meta = F.col("_r.meta")
    return F.struct(
        fx_symbol_alias(meta["symbol"]).alias("symbol"),
        *[meta[c].alias(c) for c in META_FIELDS[1:]],
    )


def payload_bars(usable: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """One row per array position of each usable payload: the bar plus its payload identity."""
    zipped = F.arrays_zip(
        F.col("_r.timestamp").alias("ts"), *[F.col(f"_q.{c}").alias(c) for c in QUOTE_FIELDS]
    )
    exploded = usable.select(
        "requested_symbol", "fetch_range", "fetched_at", _meta_struct(tz).alias("metadata"),
        F.posexplode(zipped).alias("pos", "b"),
    )
    return exploded.select(
        "requested_symbol", "fetch_range", "fetched_at", F.col("pos").cast("int").alias("pos"),
        epoch_to_bar_date(F.col("b.ts"), tz).alias("bar_date"),
        *[F.col(f"b.{c}").alias(c) for c in QUOTE_FIELDS],
        "metadata",
    )


def chart_to_bars(payloads: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Every usable payload unnested into daily bars with local bar date and aliased symbol."""
    return payload_bars(usable_payloads(payloads), tz).select(
        "requested_symbol", "fetch_range", "fetched_at", "pos",
        F.col("metadata.symbol").alias("symbol"), "bar_date", *QUOTE_FIELDS,
        F.col("metadata.currency").alias("currency"),
        F.col("metadata.exchangeName").alias("exchange_name"),
        F.col("metadata.instrumentType").alias("instrument_type"),
    )


def _key_cols(df_bars: DataFrame):
    return [
        df_bars["bar_date"], df_bars["metadata.symbol"], df_bars["metadata.currency"],
        df_bars["metadata.exchangeName"], df_bars["metadata.instrumentType"],
    ]


def _keyed(bars: DataFrame) -> DataFrame:
    return bars.select(
        *schemas.BAR_COLUMNS,
        *[c.alias(f"_k{i}") for i, c in enumerate(_key_cols(bars))],
    )


def _null_safe(left: DataFrame, right: DataFrame):
    cond = None
    for i in range(len(UPSERT_KEY)):
        c = left[f"_k{i}"].eqNullSafe(right[f"_r{i}"])
        cond = c if cond is None else cond & c
    return cond


def latest_bar_per_key(bars_with_order: DataFrame) -> DataFrame:
    """The bar of the latest (fetched_at, pos) per upsert key (nulls equal) with its version, map-side combined."""
    version = (F.col("fetched_at").alias("_fetched_at"), F.col("pos").cast("long").alias("_pos"))
    winner = F.max_by(F.struct(*schemas.BAR_COLUMNS, *version), F.struct("fetched_at", "pos"))
    keyed = bars_with_order.select(
        "fetched_at", "pos", *schemas.BAR_COLUMNS,
        *[c.alias(f"_r{i}") for i, c in enumerate(_key_cols(bars_with_order))],
    )
    return keyed.groupBy(*[f"_r{i}" for i in range(len(UPSERT_KEY))]).agg(winner.alias("_w")).select(
        *[f"_r{i}" for i in range(len(UPSERT_KEY))], "_w.*"
    )


def upsert_bars(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Replace every stored row whose upsert key an incoming bar carries; keep the rest.

    `incoming` has bar columns plus `fetched_at, pos`; the latest per key wins.
    """
    winners = latest_bar_per_key(incoming)
    keyed = _keyed(stored)
    keep = keyed.join(winners, _null_safe(keyed, winners), "left_anti")
    return keep.select(*schemas.BAR_COLUMNS).unionByName(winners.select(*schemas.BAR_COLUMNS))


def upsert_newer_bars(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert bars with versions, keeping per key the bar of the newest (fetched_at, pos) seen so far.

    The incoming winner of a key is applied only when no stored row of the key has an equal
    or newer version; stored rows without a version lose to any payload bar. Applied winners
    replace every stored row of their key.
    """
    winners = latest_bar_per_key(incoming)
    columns = [*schemas.BAR_COLUMNS, *BAR_VERSION]
    keyed = stored.select(*columns, *[c.alias(f"_k{i}") for i, c in enumerate(_key_cols(stored))])
    versioned = keyed.where(F.col("_fetched_at").isNotNull())
    not_older = F.struct(*[versioned[c] for c in BAR_VERSION]) >= F.struct(*[winners[c] for c in BAR_VERSION])
    applied = winners.join(versioned, _null_safe(versioned, winners) & not_older, "left_anti")
    keep = keyed.join(applied, _null_safe(keyed, applied), "left_anti")
    return keep.select(*columns).unionByName(applied.select(*columns))


def applied_daily_payloads(payloads: DataFrame, ledger: DataFrame) -> DataFrame:
    """Usable 5-day payloads of traded symbols and FX pairs (exact repeats once)."""
    universe = symbol_universe(ledger)
    p = payloads.where(F.col("fetch_range") == "5d")
    p = p.join(universe, p["requested_symbol"] == universe["symbol"], "left_semi")
    return usable_payloads(p)


def refresh_bars_incremental(bars: DataFrame, payloads: DataFrame, ledger: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """The whole bar table after upserting every applied 5-day payload."""
    incoming = payload_bars(applied_daily_payloads(payloads, ledger), tz)
    return upsert_bars(bars, incoming)


def reload_scope(securities: DataFrame, symbols=()) -> DataFrame:
    """The distinct symbols of a full reload: `symbols` or, when empty, every securities sec_id."""
    if symbols:
        return securities.sparkSession.createDataFrame([(s,) for s in set(symbols)], "symbol string")
    return securities.select(F.col("sec_id").alias("symbol")).distinct()


def refresh_bars_full(
    bars: DataFrame, payloads: DataFrame, securities: DataFrame, symbols=(), tz: str = MARKET_TZ
) -> DataFrame:
    """Replace the whole history of each scope symbol with its latest usable 30-year payload.

    Scope is `symbols` or, when empty, every securities `sec_id`. Symbols without such a
    payload, and symbols outside the scope, keep their stored rows exactly. If `bars` has
    versions, the new rows have theirs.
    """
    scope = reload_scope(securities, symbols)
    p = payloads.where(F.col("fetch_range") == "30y")
    p = p.join(scope, p["requested_symbol"] == scope["symbol"], "left_semi")
    usable = usable_payloads(p)
    latest = usable.groupBy("requested_symbol").agg(F.max("fetched_at").alias("_latest"))
    chosen = usable.join(latest, "requested_symbol").where(F.col("fetched_at") == F.col("_latest")).drop("_latest")
    new_bars = payload_bars(chosen, tz)
    # Within one payload a repeated key keeps the larger array position.
    winners = latest_bar_per_key(new_bars)
    replaced = winners.select(F.col("metadata.symbol").alias("_sym")).distinct()
    keep = bars.join(replaced, bars["metadata.symbol"] == replaced["_sym"], "left_anti")
    columns = [*schemas.BAR_COLUMNS, *(c for c in BAR_VERSION if c in bars.columns)]
    return keep.select(*columns).unionByName(winners.select(*columns))


def bar_load_audit(bars: DataFrame, payloads: DataFrame, ledger: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Per symbol carried by an applied payload: rows before and after, keys inserted and updated."""
    incoming = payload_bars(applied_daily_payloads(payloads, ledger), tz)
    winners = latest_bar_per_key(incoming)
    stored_keys = _keyed(bars).select(*[f"_k{i}" for i in range(len(UPSERT_KEY))]).distinct()
    flagged = winners.join(stored_keys, _null_safe(stored_keys, winners), "left").select(
        F.col("_r1").alias("symbol"), F.col("_k0").isNotNull().alias("_present")
    )
    keys = flagged.groupBy("symbol").agg(
        F.count_if(~F.col("_present")).alias("keys_inserted"), F.count_if(F.col("_present")).alias("keys_updated")
    )
    after = upsert_bars(bars, incoming)
    before_n = bars.groupBy(F.col("metadata.symbol").alias("symbol")).agg(F.count("*").alias("rows_before"))
    after_n = after.groupBy(F.col("metadata.symbol").alias("symbol")).agg(F.count("*").alias("rows_after"))
    return (
        keys.join(before_n, keys["symbol"].eqNullSafe(before_n["symbol"]), "left").drop(before_n["symbol"])
        .join(after_n, keys["symbol"].eqNullSafe(after_n["symbol"]), "left").drop(after_n["symbol"])
        .select(
            "symbol",
            F.coalesce("rows_before", F.lit(0)).cast("long").alias("rows_before"),
            F.coalesce("rows_after", F.lit(0)).cast("long").alias("rows_after"),
            F.col("keys_inserted").cast("long"), F.col("keys_updated").cast("long"),
        )
    )


def latest_payloads(payloads: DataFrame) -> DataFrame:
    """The latest usable payload of each requested symbol, as landed (ties: later range, then later text)."""
    last = F.max(F.struct("fetched_at", "fetch_range", "body"))
    per = usable_payloads(payloads).groupBy("requested_symbol").agg(last.alias("p"))
    return per.select("requested_symbol", "p.fetch_range", "p.fetched_at", "p.body")


def _latest_usable_per_symbol(usable: DataFrame) -> DataFrame:
    """The latest usable payload of each requested symbol (ties: later fetch_range text)."""
    pick = F.max_by(F.struct("_r", "fetched_at"), F.struct("fetched_at", "fetch_range", "body"))
    return usable.groupBy("requested_symbol").agg(pick.alias("_p")).select(
        "requested_symbol", F.col("_p._r").alias("_r"), F.col("_p.fetched_at").alias("fetched_at")
    )


def security_rows(latest: DataFrame, tz: str = MARKET_TZ, legacy_hours: bool = False) -> DataFrame:
    """Dimension attributes from payload `meta`; session bounds as local HHMM clock times."""
    meta = F.col("_r.meta")
    period = meta["currentTradingPeriod"]
    sessions = []
    for part, prefix in (("regular", "reg"), ("pre", "pre"), ("post", "post")):
        for edge in ("start", "end"):
            legacy = legacy_hours and (prefix, edge) in (("reg", "start"), ("reg", "end"), ("pre", "start"))
            sessions.append(clock_time(period[part][edge], tz, legacy).alias(f"{prefix}_{edge}_time_utc8"))
    return latest.select(
        "fetched_at",
        meta["symbol"].alias("sec_id"),
        meta["currency"].alias("currency"),
        meta["instrumentType"].alias("instrument_type"),
        meta["exchangeName"].alias("exchange_name"),
        meta["firstTradeDate"].alias("first_trade_date"),
        meta["gmtoffset"].alias("gmtoffset"),
        meta["timezone"].alias("timezone"),
        meta["exchangeTimezoneName"].alias("exchange_timezone_name"),
        *sessions,
    )


def refresh_securities(ledger: DataFrame, payloads: DataFrame, current: DataFrame, tz: str = MARKET_TZ,
                       legacy_hours: bool = False) -> DataFrame:
    """The new securities snapshot from the latest usable payload of every universe symbol.

    `current` holds every key given so far, also those of symbols that the last snapshot
    lacks. Known sec_ids keep their (smallest) key; new ones get the old maximum plus their rank
    in code-point order. Only the new symbols are ranked, one small window.
    """
    universe = symbol_universe(ledger)
    p = payloads.join(universe, payloads["requested_symbol"] == universe["symbol"], "left_semi")
    rows = security_rows(_latest_usable_per_symbol(usable_payloads(p)), tz, legacy_hours)
    pick = F.max_by(F.struct(*[c for c in rows.columns if c != "sec_id"]), F.col("fetched_at"))
    dedup = rows.groupBy("sec_id").agg(pick.alias("_s")).select("sec_id", "_s.*").drop("fetched_at")
    keys = current.groupBy("sec_id").agg(F.min("sec_ik").alias("_old_ik"))
    base = current.select(F.coalesce(F.max("sec_ik"), F.lit(0)).alias("m")).scalar()
    j = dedup.join(keys, "sec_id", "left")
    new_rank = F.row_number().over(Window.orderBy("sec_id"))
    known = j.where(F.col("_old_ik").isNotNull()).withColumn("sec_ik", F.col("_old_ik"))
    fresh = j.where(F.col("_old_ik").isNull()).withColumn("sec_ik", (base + new_rank).cast("long"))
    return known.unionByName(fresh).withColumn("cur_ind", F.lit(1)).select(*schemas.SECURITIES_COLUMNS)


def securities_history(payloads: DataFrame) -> DataFrame:
    """Every version of a security's attributes, with the time from and until which it held.

    A version starts with the security's first usable payload and wherever currency, instrument
    type, exchange or its time zone differ from the payload before (nulls are equal). The last
    version is current and has no end. Payloads fetched at the same moment are taken in the order of
    their text.
    """
    meta = F.col("_r.meta")
    fields = {"currency": "currency", "instrument_type": "instrumentType", "exchange_name": "exchangeName",
              "exchange_timezone_name": "exchangeTimezoneName"}
    seen = decode_payloads(payloads).where("status = 'ok'").select(
        meta["symbol"].alias("sec_id"), *PAYLOAD_KEY,
        F.struct(*[meta[source].alias(name) for name, source in fields.items()]).alias("state"),
    )
    in_order = Window.partitionBy("sec_id").orderBy("fetched_at", "fetch_range", "requested_symbol", "body")
    by_time = Window.partitionBy("sec_id").orderBy("nth")
    starts = (
        seen.withColumn("nth", F.row_number().over(in_order)).withColumn("before", F.lag("state").over(in_order))
        .where((F.col("nth") == 1) | ~F.col("state").eqNullSafe(F.col("before")))
    )
    ends = F.lead("fetched_at").over(by_time)
    return starts.select(
        "sec_id", F.row_number().over(by_time).alias("version"), F.col("fetched_at").alias("valid_from"), ends.alias("valid_to"),
        "state.*", F.lead("nth").over(by_time).isNull().cast("int").alias("cur_ind"),
    )


def security_rejects(ledger: DataFrame, payloads: DataFrame) -> DataFrame:
    """Universe symbols without any usable payload, so they drop out of the dimension."""
    universe = symbol_universe(ledger)
    ok = usable_payloads(payloads).select("requested_symbol").distinct()
    return universe.join(ok, universe["symbol"] == ok["requested_symbol"], "left_anti")


def payload_rejects(payloads: DataFrame) -> DataFrame:
    """Landed payloads that failed decoding, with the reason."""
    return chart_decode(payloads).where(F.col("status") != "ok")


def bar_quality_report(bars: DataFrame) -> DataFrame:
    """Per stored symbol: span, null closes, surplus rows per key and missing weekdays."""
    key = F.struct(*[F.col(f"metadata.{c}") for c in ("currency", "exchangeName", "instrumentType")], "bar_date")
    weekday = F.dayofweek("bar_date").between(2, 6)
    per = bars.groupBy(F.col("metadata.symbol").alias("symbol")).agg(
        F.count("*").alias("n_rows"),
        F.min("bar_date").alias("first_date"),
        F.max("bar_date").alias("last_date"),
        F.count_if(F.col("close").isNull()).alias("null_close_rows"),
        F.count_distinct(key).alias("_keys"),
        F.count_distinct(F.when(weekday, F.col("bar_date"))).alias("_weekdays_present"),
    )
    span_weekdays = F.size(F.filter(F.sequence("first_date", "last_date"), lambda d: F.dayofweek(d).between(2, 6)))
    return per.select(
        "symbol", "n_rows", "first_date", "last_date", "null_close_rows",
        (F.col("n_rows") - F.col("_keys")).cast("long").alias("surplus_rows"),
        (span_weekdays - F.col("_weekdays_present")).cast("long").alias("missing_weekdays"),
    )


def bar_corrections(payloads: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Bars whose close differs between payloads, with first and final close."""
    b = chart_to_bars(payloads, tz)
    g = ["symbol", "currency", "exchange_name", "instrument_type", "bar_date"]
    order = F.struct("fetched_at", "fetch_range", "pos")
    has_close = F.col("close").isNotNull()
    per = b.groupBy(*g).agg(
        F.count("*").alias("n_bars"),
        F.count_distinct("close").alias("n_closes"),
        F.min_by(F.when(has_close, F.col("close")), F.when(has_close, order)).alias("first_close"),
        F.max_by(F.when(has_close, F.col("close")), F.when(has_close, order)).alias("final_close"),
    )
    return per.where(F.col("n_closes") >= 2).withColumn(
        "rel_change", F.try_divide(F.col("final_close") - F.col("first_close"), F.col("first_close"))
    )


def bar_metadata_conflicts(bars: DataFrame) -> DataFrame:
    """Symbols whose bars carry two or more (currency, exchange, instrument type) variants."""
    per = bars.groupBy(
        F.col("metadata.symbol").alias("symbol"),
        F.col("metadata.currency").alias("currency"),
        F.col("metadata.exchangeName").alias("exchange_name"),
        F.col("metadata.instrumentType").alias("instrument_type"),
    ).agg(F.count("*").alias("n_rows"), F.min("bar_date").alias("first_date"), F.max("bar_date").alias("last_date"))
    w = Window.partitionBy("symbol")
    return per.withColumn("_variants", F.count("*").over(w)).where(F.col("_variants") >= 2).drop("_variants")


def security_coverage(ledger: DataFrame, securities: DataFrame, bars: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per traded ticker: trades, and whether it has a dimension row, bars and a usable payload."""
    t = ledger.groupBy("ticker").agg(F.count("*").alias("n_trades"))
    sec = securities.select(F.col("sec_id").alias("_sid")).distinct()
    b = bars.groupBy(F.col("metadata.symbol").alias("_bsym")).agg(F.max("bar_date").alias("last_bar_date"))
    ok = chart_decode(payloads).where(F.col("status") == "ok").select(F.col("requested_symbol").alias("_psym")).distinct()
    return (
        t.join(sec, t["ticker"] == sec["_sid"], "left")
        .join(b, t["ticker"] == b["_bsym"], "left")
        .join(ok, t["ticker"] == ok["_psym"], "left")
        .select(
            "ticker", "n_trades",
            F.col("_sid").isNotNull().alias("in_securities"),
            F.col("_bsym").isNotNull().alias("has_bars"),
            "last_bar_date",
            F.col("_psym").isNotNull().alias("has_payload"),
        )
    )


DRIFT_FIELDS = [
    ("currency", "currency"), ("instrument_type", "instrumentType"), ("exchange_name", "exchangeName"),
    ("gmtoffset", "gmtoffset"), ("timezone", "timezone"),
]


def securities_drift(securities: DataFrame, payloads: DataFrame) -> DataFrame:
    """Stored dimension rows whose attributes differ from the latest usable payload's meta."""
    latest = _latest_usable_per_symbol(usable_payloads(payloads))
    j = securities.join(latest, securities["sec_id"] == latest["requested_symbol"])
    changed = F.filter(
        F.array(*[F.when(~F.col(s).eqNullSafe(F.col(f"_r.meta.{m}")), F.lit(s)) for s, m in DRIFT_FIELDS]),
        lambda x: x.isNotNull(),
    )
    return j.withColumn("changed_fields", changed).where(F.size("changed_fields") > 0).select(
        "sec_ik", "sec_id", "changed_fields",
        F.col("exchange_name").alias("stored_exchange_name"), F.col("_r.meta.exchangeName").alias("new_exchange_name"),
        F.col("gmtoffset").alias("stored_gmtoffset"), F.col("_r.meta.gmtoffset").alias("new_gmtoffset"),
    )


def feed_run_coverage(ledger: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per (universe symbol, feed day): 5-day payloads landed, usable ones and the latest usable fetch.

    The result is the dense grid symbols x feed days; feed days are calendar-bounded, so
    they are broadcast into the product.
    """
    daily = payloads.where(F.col("fetch_range") == "5d").dropDuplicates(PAYLOAD_KEY)
    decoded = chart_decode(daily).withColumn("day", F.to_date("fetched_at"))
    days = decoded.select("day").distinct()
    counts = decoded.groupBy("requested_symbol", "day").agg(
        F.count("*").alias("n_payloads"),
        F.count_if(F.col("status") == "ok").alias("n_ok"),
        F.max(F.when(F.col("status") == "ok", F.col("fetched_at"))).alias("latest_ok_fetch"),
    )
    grid = symbol_universe(ledger).crossJoin(F.broadcast(days))
    return grid.join(
        counts, (grid["symbol"] == counts["requested_symbol"]) & (grid["day"] == counts["day"]), "left"
    ).select(
        "symbol", grid["day"],
        F.coalesce("n_payloads", F.lit(0)).cast("long").alias("n_payloads"),
        F.coalesce("n_ok", F.lit(0)).cast("long").alias("n_ok"),
        "latest_ok_fetch",
    )


def bar_symbol(sec_id_col) -> F.Column:
    """The bar symbol of a dimension sec_id (FX symbols aliased)."""
    return fx_symbol_alias(sec_id_col)


# Reference SQL (DuckDB) for payload decoding and bar loads.

# Every payload of {source} with its first result, first quote and decode status.
DECODED_PAYLOADS_TEMPLATE = """
WITH p AS (
  SELECT requested_symbol, fetch_range, fetched_at, body,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_json
  FROM {source}),
p2 AS (SELECT *, CASE WHEN is_json THEN json_extract(body, '$.chart.result') END AS res FROM p),
r AS (
  SELECT *, CASE WHEN json_type(res) = 'ARRAY' THEN json_array_length(res) ELSE 0 END AS n_res,
         CASE WHEN json_type(res) = 'ARRAY' THEN json_extract(res, '$[0]') END AS r0
  FROM p2),
t AS (
  SELECT *, json_extract(r0, '$.timestamp') AS ts, json_extract(r0, '$.indicators.quote[0]') AS q0 FROM r),
s AS (
  SELECT *,
    CASE WHEN NOT is_json THEN 'not_json'
         WHEN n_res = 0 THEN 'no_result'
         WHEN ts IS NULL OR json_type(ts) <> 'ARRAY' OR json_array_length(ts) = 0 THEN 'no_timestamp'
         WHEN q0 IS NULL OR json_type(q0) <> 'OBJECT'
              OR coalesce(json_type(q0, '$.open'), 'NULL') <> 'ARRAY'
              OR coalesce(json_type(q0, '$.high'), 'NULL') <> 'ARRAY'
              OR coalesce(json_type(q0, '$.low'), 'NULL') <> 'ARRAY'
              OR coalesce(json_type(q0, '$.close'), 'NULL') <> 'ARRAY'
              OR coalesce(json_type(q0, '$.volume'), 'NULL') <> 'ARRAY'
              OR json_array_length(q0, '$.open') <> json_array_length(ts)
              OR json_array_length(q0, '$.high') <> json_array_length(ts)
              OR json_array_length(q0, '$.low') <> json_array_length(ts)
              OR json_array_length(q0, '$.close') <> json_array_length(ts)
              OR json_array_length(q0, '$.volume') <> json_array_length(ts) THEN 'unequal_arrays'
         ELSE 'ok' END AS status
  FROM t)
SELECT * FROM s
"""

DECODED_PAYLOADS_SQL = DECODED_PAYLOADS_TEMPLATE.format(source="chart_payloads")

# Every payload classified.
CHART_DECODE_SQL = f"""
SELECT requested_symbol, fetch_range, fetched_at, status,
       CASE WHEN status = 'ok' THEN json_extract_string(r0, '$.meta.symbol') END AS returned_symbol,
       CASE WHEN status = 'ok' THEN CAST(json_array_length(ts) AS INTEGER) END AS n_bars
FROM ({DECODED_PAYLOADS_SQL}) d
"""

# One row per array position of each usable payload (exact repeats once).
_PAYLOAD_BARS = f"""
WITH du AS (
  SELECT * FROM ({DECODED_PAYLOADS_TEMPLATE.format(
      source="(SELECT DISTINCT requested_symbol, fetch_range, fetched_at, body FROM chart_payloads)")}) d
  WHERE status = 'ok'),
x AS (
  -- Meta fields are read before the unnest, so no exploded row carries the body.
  SELECT requested_symbol, fetch_range, fetched_at,
         CASE json_extract_string(r0, '$.meta.symbol') WHEN 'SGD=X' THEN 'USD/SGD' WHEN 'HKDSGD=X' THEN 'HKD/SGD'
              ELSE json_extract_string(r0, '$.meta.symbol') END AS symbol,
         json_extract_string(r0, '$.meta.currency') AS currency,
         json_extract_string(r0, '$.meta.exchangeName') AS exchange_name,
         json_extract_string(r0, '$.meta.instrumentType') AS instrument_type,
         CAST(json_extract(r0, '$.meta.firstTradeDate') AS BIGINT) AS first_trade_date,
         CAST(json_extract(r0, '$.meta.gmtoffset') AS INTEGER) AS gmtoffset,
         json_extract_string(r0, '$.meta.timezone') AS tz_short,
         json_extract_string(r0, '$.meta.exchangeTimezoneName') AS tz_name,
         CAST(ts AS BIGINT[]) AS t_, CAST(json_extract(q0, '$.open') AS DOUBLE[]) AS o_,
         CAST(json_extract(q0, '$.high') AS DOUBLE[]) AS h_, CAST(json_extract(q0, '$.low') AS DOUBLE[]) AS l_,
         CAST(json_extract(q0, '$.close') AS DOUBLE[]) AS c_, CAST(json_extract(q0, '$.volume') AS BIGINT[]) AS v_
  FROM du),
b AS (
  -- Unnests in one select list run in parallel, one row per array position.
  SELECT requested_symbol, fetch_range, fetched_at, symbol, currency, exchange_name, instrument_type,
         first_trade_date, gmtoffset, tz_short, tz_name,
         CAST(unnest(range(len(t_))) AS INTEGER) AS pos, unnest(t_) AS ts, unnest(o_) AS open, unnest(h_) AS high,
         unnest(l_) AS low, unnest(c_) AS close, unnest(v_) AS volume
  FROM x)
SELECT requested_symbol, fetch_range, fetched_at, pos, symbol,
       CAST(timezone('Asia/Singapore', to_timestamp(ts)) AS DATE) AS bar_date,
       open, high, low, close, volume, currency, exchange_name, instrument_type,
       first_trade_date, gmtoffset, tz_short, tz_name
FROM b
"""

CHART_TO_BARS_SQL = f"""
SELECT requested_symbol, fetch_range, fetched_at, pos, symbol, bar_date, open, high, low, close, volume,
       currency, exchange_name, instrument_type
FROM ({_PAYLOAD_BARS}) pb
"""

# The bar table after upserting the applied 5-day payloads (latest fetch, then position, wins).
REFRESH_BARS_INCREMENTAL_SQL = f"""
WITH pb AS ({_PAYLOAD_BARS}),
universe AS (SELECT DISTINCT ticker AS s FROM trade_ledger UNION SELECT 'SGD=X' UNION SELECT 'HKDSGD=X'),
applied AS (SELECT * FROM pb WHERE fetch_range = '5d' AND requested_symbol IN (SELECT s FROM universe)),
w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY bar_date, symbol, currency, exchange_name, instrument_type
                                 ORDER BY fetched_at DESC, pos DESC) AS rn
    FROM applied) z WHERE rn = 1),
keep AS (
  SELECT b.* FROM daily_bars b
  WHERE NOT EXISTS (
    SELECT 1 FROM w WHERE w.bar_date IS NOT DISTINCT FROM b.bar_date
      AND w.symbol IS NOT DISTINCT FROM b.metadata.symbol AND w.currency IS NOT DISTINCT FROM b.metadata.currency
      AND w.exchange_name IS NOT DISTINCT FROM b.metadata.exchangeName
      AND w.instrument_type IS NOT DISTINCT FROM b.metadata.instrumentType))
SELECT bar_date, open, high, low, close, volume, metadata FROM keep
UNION ALL
SELECT bar_date, open, high, low, close, volume,
       {{'symbol': symbol, 'currency': currency, 'instrumentType': instrument_type, 'exchangeName': exchange_name,
        'firstTradeDate': first_trade_date, 'gmtoffset': gmtoffset, 'timezone': tz_short,
        'exchangeTimezoneName': tz_name}} AS metadata
FROM w
"""

# Per stored symbol: span, null closes, surplus rows per upsert key and missing weekdays.
BAR_QUALITY_REPORT_SQL = """
WITH s AS (
  SELECT metadata.symbol AS symbol, count(*) AS n_rows, min(bar_date) AS first_date, max(bar_date) AS last_date,
         count(*) FILTER (WHERE close IS NULL) AS null_close_rows,
         count(DISTINCT (bar_date, metadata.currency, metadata.exchangeName, metadata.instrumentType)) AS keys,
         count(DISTINCT bar_date) FILTER (WHERE isodow(bar_date) <= 5) AS weekdays_present
  FROM daily_bars GROUP BY 1)
SELECT symbol, n_rows, first_date, last_date, null_close_rows, n_rows - keys AS surplus_rows,
       (SELECT count(*) FROM generate_series(first_date, last_date, INTERVAL 1 DAY) g(d) WHERE isodow(d) <= 5)
         - weekdays_present AS missing_weekdays
FROM s
"""

# Symbols whose bars carry two or more (currency, exchange, instrument type) variants.
BAR_METADATA_CONFLICTS_SQL = """
WITH v AS (
  SELECT metadata.symbol AS symbol, metadata.currency AS currency, metadata.exchangeName AS exchange_name,
         metadata.instrumentType AS instrument_type, count(*) AS n_rows, min(bar_date) AS first_date,
         max(bar_date) AS last_date
  FROM daily_bars GROUP BY ALL)
SELECT * FROM v WHERE symbol IN (SELECT symbol FROM v GROUP BY symbol HAVING count(*) >= 2)
   OR (symbol IS NULL AND (SELECT count(*) FROM v WHERE symbol IS NULL) >= 2)
"""

# Per traded ticker: trades, and whether it has a dimension row, bars and a usable payload.
SECURITY_COVERAGE_SQL = f"""
WITH ok AS (SELECT DISTINCT requested_symbol FROM ({CHART_DECODE_SQL}) d WHERE status = 'ok')
SELECT t.ticker, t.n_trades,
       t.ticker IN (SELECT sec_id FROM securities WHERE sec_id IS NOT NULL) AS in_securities,
       b.last_bar_date IS NOT NULL OR t.ticker IN (SELECT metadata.symbol FROM daily_bars) AS has_bars,
       b.last_bar_date,
       t.ticker IN (SELECT requested_symbol FROM ok) AS has_payload
FROM (SELECT ticker, count(*) AS n_trades FROM trade_ledger GROUP BY 1) t
LEFT JOIN (SELECT metadata.symbol AS s, max(bar_date) AS last_bar_date FROM daily_bars GROUP BY 1) b ON b.s = t.ticker
"""

_DISTINCT_DECODED = DECODED_PAYLOADS_TEMPLATE.format(
    source="(SELECT DISTINCT requested_symbol, fetch_range, fetched_at, body FROM chart_payloads)")


def _clock(path: str) -> str:
    ts = f"timezone('Asia/Singapore', to_timestamp(CAST(json_extract(r0, '{path}') AS BIGINT)))"
    return f"CAST(hour({ts}) * 100 + minute({ts}) AS INTEGER)"


# The rebuilt securities snapshot: latest usable payload per universe symbol, known keys kept.
REFRESH_SECURITIES_SQL = f"""
WITH universe AS (SELECT DISTINCT ticker AS s FROM trade_ledger UNION SELECT 'SGD=X' UNION SELECT 'HKDSGD=X'),
ok AS (SELECT * FROM ({_DISTINCT_DECODED}) d WHERE status = 'ok' AND requested_symbol IN (SELECT s FROM universe)),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY requested_symbol
                                            ORDER BY fetched_at DESC, fetch_range DESC, body DESC) AS rn FROM ok) x
  WHERE rn = 1),
rows AS (
  SELECT fetched_at, json_extract_string(r0, '$.meta.symbol') AS sec_id,
         json_extract_string(r0, '$.meta.currency') AS currency,
         json_extract_string(r0, '$.meta.instrumentType') AS instrument_type,
         json_extract_string(r0, '$.meta.exchangeName') AS exchange_name,
         CAST(json_extract(r0, '$.meta.firstTradeDate') AS BIGINT) AS first_trade_date,
         CAST(json_extract(r0, '$.meta.gmtoffset') AS INTEGER) AS gmtoffset,
         json_extract_string(r0, '$.meta.timezone') AS timezone,
         json_extract_string(r0, '$.meta.exchangeTimezoneName') AS exchange_timezone_name,
         {_clock('$.meta.currentTradingPeriod.regular.start')} AS reg_start_time_utc8,
         {_clock('$.meta.currentTradingPeriod.regular.end')} AS reg_end_time_utc8,
         {_clock('$.meta.currentTradingPeriod.pre.start')} AS pre_start_time_utc8,
         {_clock('$.meta.currentTradingPeriod.pre.end')} AS pre_end_time_utc8,
         {_clock('$.meta.currentTradingPeriod.post.start')} AS post_start_time_utc8,
         {_clock('$.meta.currentTradingPeriod.post.end')} AS post_end_time_utc8
  FROM latest),
dedup AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sec_id ORDER BY fetched_at DESC) AS rn FROM rows) x
          WHERE rn = 1),
keys AS (SELECT sec_id, min(sec_ik) AS old_ik FROM securities GROUP BY 1),
j AS (SELECT d.*, k.old_ik FROM dedup d LEFT JOIN keys k USING (sec_id))
SELECT CAST(coalesce(old_ik, (SELECT coalesce(max(sec_ik), 0) FROM securities)
         + row_number() OVER (PARTITION BY old_ik IS NULL ORDER BY sec_id)) AS BIGINT) AS sec_ik,
       sec_id, currency, instrument_type, exchange_name, first_trade_date, gmtoffset, timezone, exchange_timezone_name,
       reg_start_time_utc8, reg_end_time_utc8, pre_start_time_utc8, pre_end_time_utc8, post_start_time_utc8,
       post_end_time_utc8, 1 AS cur_ind
FROM j
"""

# Per universe symbol and feed day: 5-day payloads landed, usable ones and the latest usable fetch.
FEED_RUN_COVERAGE_SQL = f"""
WITH universe AS (SELECT DISTINCT ticker AS symbol FROM trade_ledger UNION SELECT 'SGD=X' UNION SELECT 'HKDSGD=X'),
d AS (SELECT requested_symbol, fetched_at, status, CAST(fetched_at AS DATE) AS day
      FROM ({_DISTINCT_DECODED}) x WHERE fetch_range = '5d'),
days AS (SELECT DISTINCT day FROM d),
c AS (SELECT requested_symbol, day, count(*) AS n_payloads, count(*) FILTER (WHERE status = 'ok') AS n_ok,
             max(fetched_at) FILTER (WHERE status = 'ok') AS latest_ok_fetch FROM d GROUP BY 1, 2)
SELECT u.symbol, days.day, coalesce(c.n_payloads, 0) AS n_payloads, coalesce(c.n_ok, 0) AS n_ok, c.latest_ok_fetch
FROM universe u CROSS JOIN days
LEFT JOIN c ON c.requested_symbol = u.symbol AND c.day = days.day
"""

# Bars whose close differs between payloads, with first and final close.
BAR_CORRECTIONS_SQL = f"""
WITH b AS ({CHART_TO_BARS_SQL})
SELECT symbol, currency, exchange_name, instrument_type, bar_date, count(*) AS n_bars,
       count(DISTINCT close) AS n_closes,
       arg_min(close, (fetched_at, fetch_range, pos)) FILTER (WHERE close IS NOT NULL) AS first_close,
       arg_max(close, (fetched_at, fetch_range, pos)) FILTER (WHERE close IS NOT NULL) AS final_close,
       (arg_max(close, (fetched_at, fetch_range, pos)) FILTER (WHERE close IS NOT NULL)
        - arg_min(close, (fetched_at, fetch_range, pos)) FILTER (WHERE close IS NOT NULL))
       / arg_min(close, (fetched_at, fetch_range, pos)) FILTER (WHERE close IS NOT NULL) AS rel_change
FROM b GROUP BY ALL HAVING count(DISTINCT close) >= 2
"""
