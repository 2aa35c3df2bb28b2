"""The hand-worked example ledger: three tickers in USD, SGD and HKD over one week."""

import datetime as dt

from tests.conftest import bars_df, day, ledger_df

AS_OF = dt.date(2024, 1, 8)

LEDGER_ROWS = [
    (1, day(2), "Buy", "Alpha Corp", "AAA", "USD", 10.0, 100.0, 2.0),
    (2, day(3), "Buy", "Alpha Corp", "AAA", "USD", 10.0, 120.0, 4.0),
    (3, day(4), "Sell", "Alpha Corp", "AAA", "USD", 5.0, 130.0, 1.0),
    (4, day(6), "Div", "Alpha Corp", "AAA", "USD", 15.0, 2.0, 0.5),
    (5, day(8), "Sell", "Alpha Corp", "AAA", "USD", 7.5, 140.0, 1.0),
    (6, day(2), "Buy", "Beta Ltd", "BBB", "SGD", 100.0, 2.0, 1.0),
    (7, day(5), "Sell", "Beta Ltd", "BBB", "SGD", 100.0, 2.5, 1.0),
    (8, day(3), "Buy", "Gamma Holdings", "CCC", "HKD", 200.0, 10.0, 8.0),
]


def d(n):
    return dt.date(2024, 1, n)


BAR_ROWS = [
    ("USD/SGD", "SGD", d(2), 1.25),
    ("USD/SGD", "SGD", d(3), 1.5),
    ("USD/SGD", "SGD", d(4), None),
    ("USD/SGD", "SGD", d(5), 1.25),
    ("USD/SGD", "SGD", d(8), 1.5),
    ("HKD/SGD", "SGD", d(2), 0.1875),
    ("AAA", "USD", d(8), 150.0),
    ("BBB", "SGD", d(5), 3.0),
]


def golden_ledger(spark):
    return ledger_df(spark, LEDGER_ROWS)


def golden_bars(spark):
    return bars_df(spark, BAR_ROWS)


# Cost after each AAA row (seq -> (qc, gc)) per method.
AAA_COST = {
    "FIFO": {1: (1002, 1252.5), 2: (2206, 3058.5), 3: (1706, 2433.5), 4: (1706, 2433.5), 5: (904, 1356)},
    "LIFO": {1: (1002, 1252.5), 2: (2206, 3058.5), 3: (1606, 2158.5), 4: (1606, 2158.5), 5: (752, 940)},
    "WEIGHTED_AVERAGE": {
        1: (1002, 1252.5), 2: (2206, 3058.5), 3: (1656, 2296), 4: (1656, 2296), 5: (831, 1152.25)
    },
}
