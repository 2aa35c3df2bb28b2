"""Declared schemas of every stored table and of the chart payload JSON.

Nothing is inferred: readers pass these to `spark.read.schema(...)`, so a file with a
drifting column type fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


LEDGER = _struct(
    ("seq", LongType()),
    ("date", TimestampNTZType()),
    ("type", StringType()),
    ("security_name", StringType()),
    ("ticker", StringType()),
    ("currency", StringType()),
    ("quantity", DoubleType()),
    ("price", DoubleType()),
    ("fees", DoubleType()),
)

LEDGER_COLUMNS = [f.name for f in LEDGER.fields]

# The eight trade fields of a worksheet export, all text.
EXPORT_TRADE_FIELDS = ["date", "type", "security_name", "ticker", "currency", "quantity", "price", "fees"]

EXPORTS = _struct(
    ("export_file", StringType()),
    ("exported_at", TimestampNTZType()),
    ("line_no", LongType()),
    *[(c, StringType()) for c in EXPORT_TRADE_FIELDS],
)

PAYLOADS = _struct(
    ("requested_symbol", StringType()),
    ("fetch_range", StringType()),
    ("fetched_at", TimestampNTZType()),
    ("body", StringType()),
)

BAR_METADATA = _struct(
    ("symbol", StringType()),
    ("currency", StringType()),
    ("instrumentType", StringType()),
    ("exchangeName", StringType()),
    ("firstTradeDate", LongType()),
    ("gmtoffset", IntegerType()),
    ("timezone", StringType()),
    ("exchangeTimezoneName", StringType()),
)

BARS = _struct(
    ("bar_date", DateType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
    ("metadata", BAR_METADATA),
)

BAR_COLUMNS = [f.name for f in BARS.fields]

SESSION_COLUMNS = [
    "reg_start_time_utc8",
    "reg_end_time_utc8",
    "pre_start_time_utc8",
    "pre_end_time_utc8",
    "post_start_time_utc8",
    "post_end_time_utc8",
]

SECURITIES = _struct(
    ("sec_ik", LongType()),
    ("sec_id", StringType()),
    ("currency", StringType()),
    ("instrument_type", StringType()),
    ("exchange_name", StringType()),
    ("first_trade_date", LongType()),
    ("gmtoffset", IntegerType()),
    ("timezone", StringType()),
    ("exchange_timezone_name", StringType()),
    *[(c, IntegerType()) for c in SESSION_COLUMNS],
    ("cur_ind", IntegerType()),
)

SECURITIES_COLUMNS = [f.name for f in SECURITIES.fields]

_PERIOD = _struct(("start", LongType()), ("end", LongType()))

_QUOTE = _struct(*[(c, ArrayType(DoubleType())) for c in ("open", "high", "low", "close", "volume")])
_CHART_META = _struct(
    *[(f.name, f.dataType) for f in BAR_METADATA.fields],
    ("currentTradingPeriod", _struct(("pre", _PERIOD), ("regular", _PERIOD), ("post", _PERIOD))),
)


def _chart_body(*more_fields):
    """A chart response body; `more_fields` stand beside the quotes of a result."""
    result = _struct(
        ("meta", _CHART_META), ("timestamp", ArrayType(LongType())), ("indicators", _struct(("quote", ArrayType(_QUOTE)))), *more_fields
    )
    return _struct(("chart", _struct(("result", ArrayType(result)))))


# The fields of a chart response body that any job reads; other fields are ignored.
CHART_BODY = _chart_body()

ACTION_PAYLOADS = _struct(("requested_symbol", StringType()), ("fetched_at", TimestampNTZType()), ("body", StringType()))

# A chart response that also lists the dividends and splits of its period.
ACTION_BODY = _chart_body((
    "events",
    _struct(
        ("dividends", ArrayType(_struct(("date", LongType()), ("amount", DoubleType())))),
        ("splits", ArrayType(_struct(("date", LongType()), ("numerator", DoubleType()), ("denominator", DoubleType())))),
    ),
))
