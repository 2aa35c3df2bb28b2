"""Ledger sync: validate worksheet export lines and append unseen trades to the ledger.

Export files apply one at a time in `(exported_at, export_file)` order. A valid line is
added unless a ledger row — stored, or added by an earlier file — has the same trade
key `(date, ticker, type, security_name)`; lines of one file that share a new key are
all added. Text is compared exactly (binary string equality), never trimmed or folded.
New rows continue the ledger's `seq` in `(exported_at, export_file, line_no)` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costbook.functions.columns import is_blank, is_plain_number, parse_month_first_time
from costbook.schemas import EXPORT_TRADE_FIELDS
from costbook.session import checkpoint_dir

TRADE_KEY = ["date", "ticker", "type", "security_name"]
TEXT_FIELDS = ["type", "security_name", "ticker", "currency"]
NUMBER_FIELDS = ["quantity", "price", "fees"]
FILE_ORDER = ["exported_at", "export_file"]

# Lines per block when numbering added lines; bounds the rows any one task ranks.
LINE_BLOCK = 1 << 16

SYNCED_COLUMNS = [
    "seq", "date", "type", "security_name", "ticker", "currency", "quantity", "price", "fees",
    "export_file", "line_no",
]


def classify_exports(exports: DataFrame) -> DataFrame:
    """Every export line with `reason` (null when valid) and its typed trade values.

    The first failing check names the reason: blank, missing_field, bad_date, bad_number.
    The parse and the checks are computed once as columns, then the reason is read off
    them, so no expression is evaluated twice per line.
    """
    checked = exports.select(
        "export_file", "exported_at", "line_no",
        *[F.col(c).alias(f"raw_{c}") for c in ("date", *NUMBER_FIELDS)],
        *TEXT_FIELDS,
        parse_month_first_time("date").alias("date"),
        F.least(*[is_blank(c) for c in EXPORT_TRADE_FIELDS]).alias("_blank"),
        F.greatest(*[is_blank(c) for c in TEXT_FIELDS]).alias("_missing"),
        F.least(*[is_plain_number(c) for c in NUMBER_FIELDS]).alias("_numbers_ok"),
    )
    reason = (
        F.when(F.col("_blank"), F.lit("blank"))
        .when(F.col("_missing"), F.lit("missing_field"))
        .when(F.col("date").isNull(), F.lit("bad_date"))
        .when(~F.col("_numbers_ok"), F.lit("bad_number"))
    )
    return checked.select(
        "export_file", "exported_at", "line_no",
        reason.alias("reason"),
        "raw_date", "raw_quantity", "raw_price", "raw_fees",
        "date", *TEXT_FIELDS,
        *[F.col(f"raw_{c}").try_cast("double").alias(c) for c in NUMBER_FIELDS],
    )


def ledger_normalize(exports: DataFrame) -> DataFrame:
    """Valid export lines typed into ledger columns (copies in several files each kept)."""
    return classify_exports(exports).where(F.col("reason").isNull()).select(
        "export_file", "line_no", "exported_at", "date", "type", "security_name", "ticker", "currency",
        *NUMBER_FIELDS,
    )


def export_quarantine(exports: DataFrame) -> DataFrame:
    """Every export line that cannot be loaded, with the first failing check as reason."""
    return classify_exports(exports).where(F.col("reason").isNotNull()).select(
        "export_file", "line_no", "reason", "raw_date", "raw_quantity", "raw_price", "raw_fees"
    )


def stored_keys(exports: DataFrame, ledger: DataFrame) -> DataFrame:
    """Trade keys of the ledger within the period that the export lines cover.

    The period is known before the ledger is read, so a day's sync skips the files of other
    years and shuffles only the keys that can match.
    """
    dates = exports.select(parse_month_first_time("date").alias("date"))
    period = dates.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    within = F.col("date").between(period.select("first").scalar(), period.select("last").scalar())
    return ledger.where(within).select(*TRADE_KEY)


def ledger_delta(exports: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per file on its own: valid lines whose trade key is not in the stored ledger."""
    return (
        ledger_normalize(exports)
        .join(stored_keys(exports, ledger), TRADE_KEY, "left_anti")
        .select("export_file", "line_no", "date", "type", "security_name", "ticker", "currency", *NUMBER_FIELDS)
    )


def file_ranks(exports: DataFrame) -> DataFrame:
    """Each export file's position in apply order (exported_at, export_file), from 1.

    One row per file, so the ranking window is bounded by the number of files.
    """
    files = exports.select(*FILE_ORDER).distinct()
    return files.withColumn("_file_rank", F.dense_rank().over(Window.orderBy(*FILE_ORDER)).cast("long"))


def _added_lines(exports: DataFrame, ledger: DataFrame) -> DataFrame:
    """Valid lines that sync adds: key not stored, and the line is in the key's first file."""
    checkpoint_dir(exports.sparkSession)
    # Lines whose key is not stored yet, checkpointed to the shared folder: the first-file
    # aggregate, the join back and the numbering all read them, and classifying every
    # export line once is the expensive part of a sync.
    fresh = (
        ledger_normalize(exports)
        .join(stored_keys(exports, ledger), TRADE_KEY, "left_anti")
        .join(file_ranks(exports), FILE_ORDER)
        .checkpoint(eager=True)
    )
    # The first file of each new key, pre-aggregated map-side; a join (which adaptive
    # execution can split for a skewed key) brings it back to the lines.
    first = fresh.groupBy(*TRADE_KEY).agg(F.min("_file_rank").alias("_first"))
    return fresh.join(first, TRADE_KEY).where(F.col("_first") == F.col("_file_rank")).drop("_first", "_file_rank")


def number_lines(lines: DataFrame, start: F.Column) -> DataFrame:
    """Add `seq` = start + rank of the line in (exported_at, export_file, line_no) order.

    Ranks are built from per-(file, line block) counts: a running sum over that small
    table gives each block its offset, and `row_number` ranks lines inside one block, so
    no task ranks more than LINE_BLOCK lines whatever the size of a file.
    """
    blocked = lines.withColumn("_blk", F.floor(F.col("line_no") / F.lit(LINE_BLOCK)))
    counts = blocked.groupBy(*FILE_ORDER, "_blk").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        *FILE_ORDER, "_blk",
        (F.sum("_n").over(Window.orderBy(*FILE_ORDER, "_blk").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n"))
        .alias("_offset"),
    )
    ranked = blocked.withColumn("_rank", F.row_number().over(Window.partitionBy(*FILE_ORDER, "_blk").orderBy("line_no")))
    return (
        ranked.join(offsets, [*FILE_ORDER, "_blk"])
        .withColumn("seq", (start + F.col("_offset") + F.col("_rank")).cast("long"))
        .drop("_blk", "_rank", "_offset")
    )


def sync_ledger(exports: DataFrame, ledger: DataFrame) -> DataFrame:
    """The rows a sync appends to the ledger, with their new `seq` and source line."""
    start = F.coalesce(ledger.select(F.max("seq")).scalar(), F.lit(0))
    return number_lines(_added_lines(exports, ledger), start).select(*SYNCED_COLUMNS)


def ledger_load_audit(exports: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per export file: lines read, blank, invalid, valid, added and already known."""
    return load_counts(exports, _added_lines(exports, ledger))


def load_counts(exports: DataFrame, added: DataFrame) -> DataFrame:
    """The load audit of `exports`, given the rows that a sync of them adds."""
    classified = classify_exports(exports)
    added = added.groupBy("export_file").agg(F.count("*").alias("added_lines"))
    per_file = classified.groupBy("export_file").agg(
        F.min("exported_at").alias("exported_at"),
        F.count("*").alias("lines"),
        F.count_if(F.col("reason") == "blank").alias("blank_lines"),
        F.count_if(F.col("reason").isNotNull() & (F.col("reason") != "blank")).alias("invalid_lines"),
        F.count_if(F.col("reason").isNull()).alias("valid_lines"),
    )
    return per_file.join(added, "export_file", "left").select(
        "export_file", "exported_at", "lines", "blank_lines", "invalid_lines", "valid_lines",
        F.coalesce("added_lines", F.lit(0)).cast("long").alias("added_lines"),
        (F.col("valid_lines") - F.coalesce("added_lines", F.lit(0))).cast("long").alias("known_lines"),
    )


def ledger_edit_drift(exports: DataFrame, ledger: DataFrame) -> DataFrame:
    """Valid lines matching loaded trades by key where no match has equal quantity, price and fees.

    Both tests are joins (an equi-join on the key, an anti-join on key and values), so a
    key with many stored copies is never gathered into one list.
    """
    stored = ledger.groupBy(*TRADE_KEY).agg(F.count("*").alias("ledger_matches"), F.min("seq").alias("ledger_seq"))
    exact = ledger.select(*TRADE_KEY, *NUMBER_FIELDS)
    return (
        ledger_normalize(exports)
        .join(stored, TRADE_KEY)
        .join(exact, [*TRADE_KEY, *NUMBER_FIELDS], "left_anti")
        .select(
            "export_file", "line_no", "date", "ticker", "type", "security_name", *NUMBER_FIELDS,
            "ledger_matches", "ledger_seq",
        )
    )


# Reference SQL (DuckDB) for export validation and sync.

# Every export line with its rejection reason (null when valid) and typed values.
CLASSIFIED_EXPORTS_SQL = r"""
SELECT export_file, exported_at, line_no,
  CASE
    WHEN coalesce(date, '') = '' AND coalesce(type, '') = '' AND coalesce(security_name, '') = ''
         AND coalesce(ticker, '') = '' AND coalesce(currency, '') = '' AND coalesce(quantity, '') = ''
         AND coalesce(price, '') = '' AND coalesce(fees, '') = '' THEN 'blank'
    WHEN coalesce(type, '') = '' OR coalesce(security_name, '') = '' OR coalesce(ticker, '') = ''
         OR coalesce(currency, '') = '' THEN 'missing_field'
    WHEN NOT coalesce(regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}'), false)
         OR try_strptime(date, '%m/%d/%Y %H:%M:%S') IS NULL THEN 'bad_date'
    WHEN NOT (coalesce(regexp_full_match(quantity, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'), false)
              AND coalesce(regexp_full_match(price, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'), false)
              AND coalesce(regexp_full_match(fees, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'), false))
         THEN 'bad_number'
  END AS reason,
  date AS raw_date, quantity AS raw_quantity, price AS raw_price, fees AS raw_fees,
  try_strptime(date, '%m/%d/%Y %H:%M:%S') AS date_ts, type, security_name, ticker, currency,
  TRY_CAST(quantity AS DOUBLE) AS q, TRY_CAST(price AS DOUBLE) AS p, TRY_CAST(fees AS DOUBLE) AS f
FROM trade_exports
"""

# Lines that cannot be loaded.
EXPORT_QUARANTINE_SQL = f"""
SELECT export_file, line_no, reason, raw_date, raw_quantity, raw_price, raw_fees
FROM ({CLASSIFIED_EXPORTS_SQL}) c WHERE reason IS NOT NULL
"""

# Valid lines typed into ledger columns.
LEDGER_NORMALIZE_SQL = f"""
SELECT export_file, line_no, exported_at, date_ts AS date, type, security_name, ticker, currency,
       q AS quantity, p AS price, f AS fees
FROM ({CLASSIFIED_EXPORTS_SQL}) c WHERE reason IS NULL
"""

# Per file, valid lines whose key is not in the stored ledger.
LEDGER_DELTA_SQL = f"""
SELECT export_file, line_no, date, type, security_name, ticker, currency, quantity, price, fees
FROM ({LEDGER_NORMALIZE_SQL}) n
WHERE NOT EXISTS (SELECT 1 FROM trade_ledger l WHERE l.date = n.date AND l.ticker = n.ticker
                  AND l.type = n.type AND l.security_name = n.security_name)
"""

# The rows a sync adds, with seq continuing the ledger in (exported_at, export_file, line_no) order.
SYNC_LEDGER_SQL = f"""
WITH fresh AS (
  SELECT *, rank() OVER (PARTITION BY date, ticker, type, security_name ORDER BY exported_at, export_file) AS fr
  FROM ({LEDGER_NORMALIZE_SQL}) n
  WHERE NOT EXISTS (SELECT 1 FROM trade_ledger l WHERE l.date = n.date AND l.ticker = n.ticker
                    AND l.type = n.type AND l.security_name = n.security_name))
SELECT CAST((SELECT coalesce(max(seq), 0) FROM trade_ledger)
            + row_number() OVER (ORDER BY exported_at, export_file, line_no) AS BIGINT) AS seq,
       date, type, security_name, ticker, currency, quantity, price, fees, export_file, line_no
FROM fresh WHERE fr = 1
"""

# Per file: lines, blank, invalid, valid, added and known.
LEDGER_LOAD_AUDIT_SQL = f"""
WITH c AS ({CLASSIFIED_EXPORTS_SQL}),
added AS (SELECT export_file, count(*) AS added_lines FROM ({SYNC_LEDGER_SQL}) s GROUP BY 1)
SELECT c.export_file, min(c.exported_at) AS exported_at, count(*) AS lines,
       count(*) FILTER (WHERE reason = 'blank') AS blank_lines,
       count(*) FILTER (WHERE reason IS NOT NULL AND reason <> 'blank') AS invalid_lines,
       count(*) FILTER (WHERE reason IS NULL) AS valid_lines,
       coalesce(max(a.added_lines), 0) AS added_lines,
       count(*) FILTER (WHERE reason IS NULL) - coalesce(max(a.added_lines), 0) AS known_lines
FROM c LEFT JOIN added a USING (export_file)
GROUP BY c.export_file
"""

# Lines matching a loaded trade by key with no exact value match.
LEDGER_EDIT_DRIFT_SQL = f"""
WITH n AS ({LEDGER_NORMALIZE_SQL})
SELECT n.export_file, n.line_no, n.date, n.ticker, n.type, n.security_name, n.quantity, n.price, n.fees,
       count(*) AS ledger_matches, min(l.seq) AS ledger_seq
FROM n JOIN trade_ledger l
  ON l.date = n.date AND l.ticker = n.ticker AND l.type = n.type AND l.security_name = n.security_name
GROUP BY ALL
HAVING count(*) FILTER (WHERE l.quantity = n.quantity AND l.price = n.price AND l.fees = n.fees) = 0
"""
