"""A folder of live tables: an append-only ledger and versioned snapshots.

* The ledger is append-only: each sync appends its new rows (with the export file and
  line they came from) in one job commit, so a failed sync appends nothing.
* Snapshot tables (securities, bars, reports) are never overwritten in place: every
  write goes to a new `version=<utc time>-<id>` folder and readers take the newest
  committed version. A run that fails midway leaves the previous snapshot readable,
  and reading a table while its next version is written is safe.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from costbook import schemas

LEDGER_LINEAGE = [StructField("export_file", StringType(), True), StructField("line_no", LongType(), True)]
STORED_LEDGER = StructType(schemas.LEDGER.fields + LEDGER_LINEAGE)


def _version() -> str:
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Live tables under one root folder (local, HDFS or object store)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # Append-only ledger -----------------------------------------------------------------

    def ledger_with_lineage(self) -> DataFrame:
        return self.spark.read.schema(STORED_LEDGER).parquet(self.path("trade_ledger"))

    def ledger(self) -> DataFrame:
        return self.ledger_with_lineage().select(*schemas.LEDGER_COLUMNS)

    def append_ledger(self, rows: DataFrame) -> None:
        cols = [F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                for f in STORED_LEDGER.fields]
        rows.select(*cols).write.mode("append").parquet(self.path("trade_ledger"))

    # Snapshots --------------------------------------------------------------------------

    def write_snapshot(self, name: str, df: DataFrame) -> str:
        target = f"{self.path(name)}/version={_version()}"
        df.write.mode("errorifexists").parquet(target)
        return target

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def versions(self, name: str) -> list[str]:
        """Committed versions of a snapshot table (folders with a _SUCCESS marker), oldest first."""
        fs, root = self._fs(self.path(name))
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            folder = status.getPath()
            label = folder.getName()
            if status.isDirectory() and label.startswith("version=") and fs.exists(
                folder.suffix("/_SUCCESS")
            ):
                out.append(label[len("version="):])
        return sorted(out)

    def has(self, name: str) -> bool:
        return bool(self.versions(name))

    def latest_version(self, name: str) -> str | None:
        found = self.versions(name)
        return found[-1] if found else None

    def read_snapshot(self, name: str, schema: StructType) -> DataFrame:
        version = self.latest_version(name)
        if version is None:
            raise FileNotFoundError(f"no committed snapshot of {name!r} under {self.root}")
        return self.spark.read.schema(schema).parquet(f"{self.path(name)}/version={version}")

    def read_latest(self, name: str) -> DataFrame:
        """The newest committed snapshot with the schema it was written with."""
        version = self.latest_version(name)
        if version is None:
            raise FileNotFoundError(f"no committed snapshot of {name!r} under {self.root}")
        return self.spark.read.parquet(f"{self.path(name)}/version={version}")

    def securities(self) -> DataFrame:
        return self.read_snapshot("securities", schemas.SECURITIES)

    def security_keys(self) -> DataFrame:
        """Every security key given so far, also of symbols that the newest snapshot lacks."""
        current = self.securities().select("sec_id", "sec_ik")
        fs, path = self._fs(self.path("security_keys"))
        if not fs.exists(path):
            return current
        return current.unionByName(self.spark.read.schema(current.schema).parquet(self.path("security_keys"))).distinct()

    def write_securities(self, snapshot: DataFrame) -> str:
        """Write a new snapshot; the keys that it no longer holds stay in the key table."""
        kept = self.securities().select("sec_id", "sec_ik").join(snapshot.select("sec_id"), "sec_id", "left_anti")
        kept.write.mode("append").parquet(self.path("security_keys"))
        return self.write_snapshot("securities", snapshot)

    def write_bars(self, bars: DataFrame) -> str:
        """Write a new snapshot, each symbol in one file and sorted, so that filters on symbols and days skip row groups."""
        placed = bars.repartition(F.col("metadata.symbol")).sortWithinPartitions("metadata.symbol", "bar_date")
        return self.write_snapshot("daily_bars", placed)

    def read_all(self, name: str) -> DataFrame:
        """The distinct rows of all committed snapshots, such as the rejects of every batch."""
        paths = [f"{self.path(name)}/version={v}" for v in self.versions(name)]
        if not paths:
            raise FileNotFoundError(f"no committed snapshot of {name!r} under {self.root}")
        return self.spark.read.parquet(*paths).distinct()

    def bars(self) -> DataFrame:
        return self.read_snapshot("daily_bars", schemas.BARS)

    # Initialisation ----------------------------------------------------------------------

    def initialise(self, ledger: DataFrame, securities: DataFrame, bars: DataFrame) -> "TableStore":
        """Start a store from existing tables (a one-off migration of the stored state)."""
        self.append_ledger(ledger)
        self.write_snapshot("securities", securities)
        self.write_bars(bars)
        return self


# Bars carry the (fetched_at, pos) of the payload bar they came from, so a stream can
# refuse a late-landing older fetch; rows loaded otherwise have null versions.
BAR_VERSION = [StructField("_fetched_at", schemas.PAYLOADS["fetched_at"].dataType, True),
               StructField("_pos", LongType(), True)]
VERSIONED_BARS = StructType(schemas.BARS.fields + BAR_VERSION)


def versioned_bars(store: TableStore) -> DataFrame:
    """The latest bars snapshot with its per-row payload version (null when unknown)."""
    version = store.latest_version("daily_bars")
    path = f"{store.path('daily_bars')}/version={version}"
    return store.spark.read.schema(VERSIONED_BARS).parquet(path)
