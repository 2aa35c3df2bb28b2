import datetime as dt
import os

import pytest

from costbook import schemas
from costbook.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("costbook-tests", cores="*", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001 / sf0.01 / sf0.1 table copies."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def day(d, h=0, m=0, s=0, month=1, year=2024):
    return dt.datetime(year, month, d, h, m, s)


def ledger_df(spark, rows):
    """rows: (seq, date, type, security_name, ticker, currency, quantity, price, fees)."""
    return spark.createDataFrame(rows, schemas.LEDGER)


def bars_df(spark, rows):
    """rows: (symbol, currency, bar_date, close) with constant metadata for other fields."""
    full = [
        (d, c, c, c, c, None, (sym, ccy, "EQUITY", "EXCH", None, 28800, "SGT", "Asia/Singapore"))
        for sym, ccy, d, c in rows
    ]
    return spark.createDataFrame(full, schemas.BARS)
