"""Streaming ledger sync and bar feed.

Sources are folders of landed Parquet files read with `readStream`; every micro-batch
runs the batch operators in `foreachBatch` against the store's live tables. Progress is
kept in the stream checkpoint, and every batch is idempotent against the tables it
writes, so a restart that replays the last batch (after its table write but before its
checkpoint commit) changes nothing:

* ledger sync adds only trades whose key is not in the ledger, so a replayed or
  re-offered file adds nothing;
* bars remember the (fetched_at, array position) of the payload bar they hold, and a
  bar replaces a stored one only when it is newer, so replays and late landings of older
  fetches are no-ops, whatever the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costbook import schemas
from costbook.config import AVERAGE, MARKET_TZ
from costbook.operators import ledger_sync as ls
from costbook.operators import market_data as md
from costbook.operators.prices import latest_prices
from costbook.plans.nightly import refresh_dimension
from costbook.plans.valuation import Valuation
from costbook.sources.store import TableStore, versioned_bars


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def export_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed export files (one Parquet file holds whole export files) as a stream."""
    return spark.readStream.schema(schemas.EXPORTS).parquet(landing_dir)


def payload_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed chart payloads as a stream, in landing order."""
    return spark.readStream.schema(schemas.PAYLOADS).parquet(landing_dir)


def _sync_batch(store: TableStore, batch: DataFrame, batch_id: int, after=None) -> None:
    batch = batch.persist()
    try:
        store.write_snapshot("export_quarantine", ls.export_quarantine(batch))
        store.append_ledger(ls.sync_ledger(batch, store.ledger()))
        if after is not None:
            after(store)
    finally:
        batch.unpersist()


def stream_ledger_sync(spark: SparkSession, store: TableStore, landing_dir: str, checkpoint: str,
                       available_now: bool = True):
    """Apply landed export files to the ledger exactly once; returns the streaming query."""
    q = export_stream(spark, landing_dir).writeStream.foreachBatch(
        lambda df, bid: _sync_batch(store, df, bid)
    )
    return _run(q, checkpoint, available_now)


def synced_rows(store: TableStore) -> DataFrame:
    """Ledger rows that came from export files, with their source line."""
    return store.ledger_with_lineage().where(F.col("export_file").isNotNull()).select(*ls.SYNCED_COLUMNS)


def stream_positions(spark: SparkSession, store: TableStore, landing_dir: str, checkpoint: str, as_of=None,
                     available_now: bool = True, empty_sell: str = "skip"):
    """Ledger sync that rewrites the open-position report after every batch."""

    def refresh(s: TableStore):
        s.write_snapshot("valuation_report", Valuation(s.ledger(), s.bars(), as_of, empty_sell).report(AVERAGE))

    q = export_stream(spark, landing_dir).writeStream.foreachBatch(
        lambda df, bid: _sync_batch(store, df, bid, refresh)
    )
    return _run(q, checkpoint, available_now)


def _bars_batch(store: TableStore, batch: DataFrame, tz: str, after=None) -> None:
    batch = batch.persist()
    try:
        ledger = store.ledger()
        store.write_snapshot("payload_rejects", md.payload_rejects(batch))
        incoming = md.payload_bars(md.applied_daily_payloads(batch, ledger), tz)
        store.write_bars(md.upsert_newer_bars(versioned_bars(store), incoming))
        refresh_dimension(store, batch, tz)
        if after is not None:
            after(store)
    finally:
        batch.unpersist()


def stream_bars_upsert(spark: SparkSession, store: TableStore, landing_dir: str, checkpoint: str,
                       tz: str = MARKET_TZ, available_now: bool = True):
    """Apply landed 5-day payloads to the bars as they arrive; returns the streaming query."""
    q = payload_stream(spark, landing_dir).writeStream.foreachBatch(lambda df, bid: _bars_batch(store, df, tz))
    return _run(q, checkpoint, available_now)


def stream_latest_prices(spark: SparkSession, store: TableStore, landing_dir: str, checkpoint: str, as_of=None,
                         tz: str = MARKET_TZ, available_now: bool = True):
    """Bar feed that also rewrites the latest-price table after every batch."""

    def refresh(s: TableStore):
        s.write_snapshot("latest_prices", latest_prices(s.bars(), as_of))

    q = payload_stream(spark, landing_dir).writeStream.foreachBatch(
        lambda df, bid: _bars_batch(store, df, tz, refresh)
    )
    return _run(q, checkpoint, available_now)
