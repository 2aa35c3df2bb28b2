"""Readers of the stored tables, each with its declared schema.

Every reader takes the folder that holds the tables, so the same code reads a local
test copy or a shared cluster path. Parquet scans get column pruning and filter
pushdown from Catalyst; callers should filter before heavy operators.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from costbook import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The loaded trade ledger: one row per trade or cash event, `seq` = arrival order."""
    return read_table(spark, root, "trade_ledger", schemas.LEDGER)


def read_exports(spark: SparkSession, root: str) -> DataFrame:
    """Raw worksheet export lines; trade fields are text. Extra columns are dropped."""
    return read_table(spark, root, "trade_exports", schemas.EXPORTS)


def read_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Landed chart responses `(requested_symbol, fetch_range, fetched_at, body)`."""
    return read_table(spark, root, "chart_payloads", schemas.PAYLOADS)


def read_actions(spark: SparkSession, root: str) -> DataFrame:
    """Landed corporate-action responses `(requested_symbol, fetched_at, body)`."""
    return read_table(spark, root, "action_payloads", schemas.ACTION_PAYLOADS)


def read_bars(spark: SparkSession, root: str) -> DataFrame:
    """Stored end-of-day bars with their metadata struct; FX pairs included."""
    return read_table(spark, root, "daily_bars", schemas.BARS)


def read_securities(spark: SparkSession, root: str) -> DataFrame:
    """The securities dimension snapshot."""
    return read_table(spark, root, "securities", schemas.SECURITIES)


@dataclass(frozen=True)
class Tables:
    """Lazy handles on every stored table of one folder."""

    ledger: DataFrame
    exports: DataFrame
    payloads: DataFrame
    bars: DataFrame
    securities: DataFrame


def load_tables(spark: SparkSession, root: str) -> Tables:
    return Tables(
        ledger=read_ledger(spark, root),
        exports=read_exports(spark, root),
        payloads=read_payloads(spark, root),
        bars=read_bars(spark, root),
        securities=read_securities(spark, root),
    )
