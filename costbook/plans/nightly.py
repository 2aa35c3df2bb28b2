"""Scheduled runs that update the live tables of a TableStore.

* `market_data_feed`: rebuild the securities snapshot, then upsert the daily bars.
* `nightly_valuation`: sync new trades, run the market-data feed on the synced ledger,
  then value the open positions on the updated tables.
* `backfill_bars`: fill days without a close from corporate-action quotes.

Each step writes a new snapshot (or appends to the ledger) in one job commit, so a run
that fails leaves every table readable at its previous state, and a rerun with no new
input reproduces the same contents. Bars keep the version of the payload they came from, as the
streams do, so that on one table the newest fetch wins whichever way it arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook import schemas
from costbook.config import AVERAGE, MARKET_TZ
from costbook.operators import corporate_actions as ca
from costbook.operators import ledger_sync as ls
from costbook.operators import market_data as md
from costbook.plans.valuation import Valuation
from costbook.sources.store import TableStore, versioned_bars


def refresh_dimension(store: TableStore, payloads: DataFrame, tz: str = MARKET_TZ) -> None:
    """Rebuild the securities snapshot from new payloads and the latest one known of every symbol.

    That one payload per symbol is kept as a table of its own, so earlier payloads are never read again.
    """
    payloads = payloads.select(*md.PAYLOAD_KEY)
    if store.has("latest_payloads"):
        payloads = payloads.unionByName(store.read_snapshot("latest_payloads", schemas.PAYLOADS))
    store.write_snapshot("latest_payloads", md.latest_payloads(payloads))
    latest = store.read_snapshot("latest_payloads", schemas.PAYLOADS)
    store.write_securities(md.refresh_securities(store.ledger(), latest, store.security_keys(), tz))


def market_data_feed(store: TableStore, payloads: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Refresh securities and bars from landed payloads; per-security bar counts before and after."""
    ledger = store.ledger()
    current_bars = store.bars()
    refresh_dimension(store, payloads, tz)
    store.write_snapshot("payload_rejects", md.payload_rejects(payloads))
    store.write_snapshot("security_rejects", md.security_rejects(ledger, payloads))
    incoming = md.payload_bars(md.applied_daily_payloads(payloads, ledger), tz)
    store.write_bars(md.upsert_newer_bars(versioned_bars(store), incoming))
    new_sec, new_bars = store.securities(), store.bars()
    before = current_bars.groupBy(F.col("metadata.symbol").alias("_s")).agg(F.count("*").alias("bars_before"))
    after = new_bars.groupBy(F.col("metadata.symbol").alias("_s")).agg(F.count("*").alias("bars_after"))
    out = new_sec.select("sec_ik", "sec_id", md.bar_symbol(F.col("sec_id")).alias("bar_symbol"))
    return (
        out.join(before, out["bar_symbol"] == before["_s"], "left").drop("_s")
        .join(after, out["bar_symbol"] == after["_s"], "left").drop("_s")
        .select(
            "sec_ik", "sec_id", "bar_symbol",
            F.coalesce("bars_before", F.lit(0)).cast("long").alias("bars_before"),
            F.coalesce("bars_after", F.lit(0)).cast("long").alias("bars_after"),
        )
    )


def full_history_reload(store: TableStore, payloads: DataFrame, symbols=(), tz: str = MARKET_TZ) -> DataFrame:
    """Replace stored bars by full-history payloads; row counts before and after per symbol.

    Scope and rules are those of `refresh_bars_full`. The new bars are one new snapshot, so a
    failed run leaves the old ones readable. Counts and rejected payloads are stored beside them.
    """
    payloads = payloads.where("fetch_range = '30y'")
    old, scope = store.bars(), md.reload_scope(store.securities(), symbols)
    store.write_snapshot("reload_rejects", md.payload_rejects(payloads))
    store.write_bars(md.refresh_bars_full(versioned_bars(store), payloads, store.securities(), symbols, tz))

    def counted(bars: DataFrame, name: str) -> DataFrame:
        return bars.groupBy(F.col("metadata.symbol").alias("bar_symbol")).agg(F.count("*").alias(name))

    applied = md.usable_payloads(payloads).select(F.col("requested_symbol").alias("symbol"), F.lit(True).alias("reloaded")).distinct()
    counts = (
        scope.withColumn("bar_symbol", md.bar_symbol("symbol")).join(applied, "symbol", "left")
        .join(counted(old, "rows_before"), "bar_symbol", "left").join(counted(store.bars(), "rows_after"), "bar_symbol", "left")
        .select("symbol", "bar_symbol", "reloaded", "rows_before", "rows_after")
        .fillna({"reloaded": False, "rows_before": 0, "rows_after": 0})
    )
    return store.spark.read.parquet(store.write_snapshot("reload_counts", counts))


def backfill_bars(store: TableStore, responses: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Fill days without a stored close from corporate-action responses; the filled bars with their reasons.

    The filled bars and the rejected responses are stored beside the bars, which are one new snapshot. So a failed run leaves
    the old bars readable, and a second run finds nothing to fill. Any later payload replaces a filled bar.
    """
    rejects = md.decode_payloads(responses, schemas.ACTION_BODY).where("status <> 'ok'")
    store.write_snapshot("action_rejects", rejects.select("requested_symbol", "fetched_at", "status"))
    path = store.write_snapshot("filled_bars", ca.missing_bars(responses, store.bars(), tz))
    filled = store.spark.read.parquet(path)
    store.write_bars(ca.fill_bars(versioned_bars(store), filled))
    return filled.select("metadata.symbol", "bar_date", "metadata.currency", "open", "high", "low", "close", "reason")


def sync_into(store: TableStore, exports: DataFrame) -> DataFrame:
    """Append the new trades of `exports` to the store's ledger; store bad lines and counts per file."""
    current = store.ledger()
    added = ls.sync_ledger(exports, current)
    store.write_snapshot("export_quarantine", ls.export_quarantine(exports))
    store.write_snapshot("export_counts", ls.load_counts(exports, added))
    store.append_ledger(added)
    return added


def nightly_valuation(store: TableStore, exports: DataFrame, payloads: DataFrame, as_of=None,
                      tz: str = MARKET_TZ, empty_sell: str = "skip") -> DataFrame:
    """Sync trades, refresh market data, then write and return the valuation report.

    Synced lines keep their text exactly, so a Sell under a mistyped ticker (say with a
    trailing space) lands on an empty book; by default such a Sell changes no cost
    rather than stopping the run.
    """
    sync_into(store, exports)
    market_data_feed(store, payloads, tz)
    report = Valuation(store.ledger(), store.bars(), as_of, empty_sell).report(AVERAGE)
    path = store.write_snapshot("valuation_report", report)
    return store.spark.read.parquet(path)
