"""Domain constants shared by every operator."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

# Base (reporting) currency; `_gc` columns are in this currency.
BASE_CURRENCY = "SGD"

# FX pairs that convert a trade currency to the base currency: pair symbol as stored in
# bars -> the trade currency it prices (the text before the slash).
FX_PAIRS = ("USD/SGD", "HKD/SGD")

# Quote-source symbols of the FX pairs and the bar symbols they are stored under.
FX_SYMBOL_ALIASES = {"SGD=X": "USD/SGD", "HKDSGD=X": "HKD/SGD"}

# Quantities within this distance of zero count as zero (closed lots, flat positions).
EPS = 1e-9

# Local zone of bar days and session clock times; reports default to its current day.
MARKET_TZ = "Asia/Singapore"

# Trade types with accounting meaning; matched exactly and case-sensitively.
BUY, SELL, DIV = "Buy", "Sell", "Div"

# Cost methods.
AVERAGE, FIFO, LIFO = "WEIGHTED_AVERAGE", "FIFO", "LIFO"
COST_METHODS = (AVERAGE, FIFO, LIFO)


def as_date(value) -> dt.date:
    """Accept a date, a datetime or an ISO `yyyy-MM-dd` string; None is the day of the run."""
    if value is None:
        return dt.datetime.now(ZoneInfo(MARKET_TZ)).date()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def end_of_day(value) -> dt.datetime:
    """First instant after the given day, for pushable `date < end` filters."""
    return dt.datetime.combine(as_date(value) + dt.timedelta(days=1), dt.time())
