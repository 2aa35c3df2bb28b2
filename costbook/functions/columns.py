"""Scalar column expressions.

Everything here is a built-in Spark expression, so it stays inside whole-stage
codegen; there is no Python UDF on any hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from costbook.config import BASE_CURRENCY, BUY, FX_SYMBOL_ALIASES, MARKET_TZ, SELL

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Month-first trade time with one- or two-digit month, day and hour.
MONTH_FIRST_TIME = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})\z"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sign(type_col="type") -> Column:
    """+1 for a Buy, -1 for a Sell, 0 for anything else (exact, case-sensitive)."""
    t = col(type_col)
    return F.when(t == BUY, F.lit(1)).when(t == SELL, F.lit(-1)).otherwise(F.lit(0)).cast("int")


def signed_quantity(type_col="type", quantity_col="quantity") -> Column:
    """Quantity for a Buy, minus quantity for a Sell, 0 otherwise."""
    t, q = col(type_col), col(quantity_col)
    return F.when(t == BUY, q).when(t == SELL, -q + F.lit(0.0)).otherwise(F.lit(0.0))


def base_rate(currency_col, rate_col) -> Column:
    """The base currency converts at exactly 1.0; others at the given rate."""
    return F.when(col(currency_col) == BASE_CURRENCY, F.lit(1.0)).otherwise(col(rate_col))


def epoch_to_utc_ntz(epoch_col) -> Column:
    """Epoch seconds as a UTC wall-clock TIMESTAMP_NTZ, independent of the session zone."""
    return F.timestamp_add("SECOND", col(epoch_col), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def epoch_to_local(epoch_col, tz: str = MARKET_TZ) -> Column:
    """Epoch seconds as wall-clock time in `tz`."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), epoch_to_utc_ntz(epoch_col))


def epoch_to_bar_date(epoch_col, tz: str = MARKET_TZ) -> Column:
    """The calendar day in `tz` of a bar's epoch-second timestamp."""
    return F.to_date(epoch_to_local(epoch_col, tz))


def clock_time(epoch_col, tz: str = MARKET_TZ, legacy_hours: bool = False) -> Column:
    """Epoch seconds as an integer clock time hour*100 + minute in `tz`.

    `legacy_hours` repeats the hour in place of the minute (21:30 -> 2121), as older
    dimension snapshots stored three of the six session bounds.
    """
    local = epoch_to_local(epoch_col, tz)
    minute = F.hour(local) if legacy_hours else F.minute(local)
    return F.when(col(epoch_col).isNull(), F.lit(None)).otherwise(F.hour(local) * 100 + minute).cast("int")


def fx_symbol_alias(symbol_col) -> Column:
    """Quote-source FX symbols become pair names (`SGD=X` -> `USD/SGD`); others unchanged."""
    s = col(symbol_col)
    expr = s
    for raw, pair in reversed(list(FX_SYMBOL_ALIASES.items())):
        expr = F.when(s == raw, F.lit(pair)).otherwise(expr)
    return expr


def pair_currency(pair_col) -> Column:
    """The currency priced by a pair: the text before the slash."""
    return F.substring_index(col(pair_col), "/", 1)


def is_blank(c) -> Column:
    return col(c).isNull() | (col(c) == "")


def is_plain_number(c) -> Column:
    return F.coalesce(col(c).rlike(PLAIN_NUMBER), F.lit(False))


def parse_month_first_time(c) -> Column:
    """Month-first `M/d/yyyy H:mm:ss` text to TIMESTAMP_NTZ; null unless a real calendar time."""
    s = col(c)
    # Casting ISO text rejects impossible days (2/30), months (13/1) and times (24:00:00).
    iso = F.regexp_replace(s, MONTH_FIRST_TIME, "$3-$1-$2 $4:$5:$6")
    return F.when(s.rlike(MONTH_FIRST_TIME), iso.try_cast("timestamp_ntz"))
