"""Cost of open holdings after every ledger row: FIFO, LIFO and weighted average.

Cost is path dependent: each row's value depends on every earlier row of its ticker in
`(date, seq)` order. The books below hold that state: quantity, principal and fee pools for
average cost, open lots for FIFO and LIFO. Jobs split tickers into months (see average_cost
and lot_months), so that no task holds a whole large ticker.

`cost_scan` is the plain form: the ledger is hash-partitioned by ticker and sorted by
`(ticker, date, seq)`, and one Arrow scan per partition walks its tickers one after another.

Accounting conventions:

* A Buy opens a lot (quantity q, price p, fee f, trade-day rate x).
* `cum_cost_qc` = sum over open lots of remaining*p + f; `cum_cost_gc` uses x*(...).
  A lot keeps its whole fee until it is fully consumed.
* A Sell's own price, fee and rate never enter the cost. Any other type, and a Sell of
  quantity 0, repeat the previous cost. Negative Buy or Sell quantities are errors.
* Quantities within EPS of zero count as zero (closed lots, flat books).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from costbook.config import AVERAGE, BUY, COST_METHODS, EPS, FIFO, LIFO, SELL

SCAN_INPUT = ["ticker", "date", "seq", "type", "quantity", "price", "fees", "to_sgd"]

_SUFFIX = {AVERAGE: "avg", FIFO: "fifo", LIFO: "lifo"}


class CostError(ValueError):
    """A ledger that cannot be costed under the chosen method."""


class _Sum:
    """Neumaier-compensated running sum, so long lot histories do not drift."""

    __slots__ = ("s", "c")

    def __init__(self):
        self.s = 0.0
        self.c = 0.0

    def add(self, v: float) -> None:
        t = self.s + v
        if abs(self.s) >= abs(v):
            self.c += (self.s - t) + v
        else:
            self.c += (v - t) + self.s
        self.s = t

    def value(self) -> float:
        return self.s + self.c

    def reset(self) -> None:
        self.s = 0.0
        self.c = 0.0


class AverageBook:
    """Weighted-average cost: a Sell scales both principals by Q'/Q; fees stay whole.

    A Sell on an empty book fails, or with `empty_sell="skip"` changes nothing.
    """

    def __init__(self, ticker, empty_sell: str = "fail"):
        self.ticker = ticker
        self.empty_sell = empty_sell
        self.q = 0.0
        self.p_qc = self.p_gc = self.f_qc = self.f_gc = 0.0

    def buy(self, seq, date, q, p, f, x):
        self.q += q
        self.p_qc += q * p
        self.f_qc += f
        self.p_gc += q * p * x
        self.f_gc += f * x

    def sell(self, seq, date, q):
        if abs(self.q) <= EPS:
            if self.empty_sell == "skip":
                return None
            raise CostError(f"average cost: Sell seq={seq} of ticker {self.ticker!r} on an empty book")
        after = self.q - q
        ratio = after / self.q
        self.p_qc *= ratio
        self.p_gc *= ratio
        self.q = after
        if abs(after) <= EPS:
            self.q = self.p_qc = self.p_gc = self.f_qc = self.f_gc = 0.0
        return None

    def cost(self):
        return self.p_qc + self.f_qc, self.p_gc + self.f_gc


class LotBook:
    """FIFO (oldest lot first) or LIFO (newest first) lot matching."""

    def __init__(self, ticker, newest_first: bool):
        self.ticker = ticker
        self.newest_first = newest_first
        self.lots: deque = deque()  # [remaining, price, fee, rate, buy_seq, buy_date]
        self.held = _Sum()
        self.total_qc = _Sum()
        self.total_gc = _Sum()

    def buy(self, seq, date, q, p, f, x):
        self.lots.append([q, p, f, x, seq, date])
        self.held.add(q)
        self.total_qc.add(q * p + f)
        self.total_gc.add(x * (q * p + f))

    def sell(self, seq, date, q):
        if self.held.value() < q - EPS:
            name = "LIFO" if self.newest_first else "FIFO"
            raise CostError(
                f"{name} cost: Sell seq={seq} of {q} units of ticker {self.ticker!r} exceeds the "
                f"{self.held.value()} units held in open lots"
            )
        need = q
        taken = []
        while need > EPS and self.lots:
            lot = self.lots[-1] if self.newest_first else self.lots[0]
            rem, p, f, x = lot[0], lot[1], lot[2], lot[3]
            take = rem if need >= rem else need
            left = rem - take
            need -= take
            taken.append((take, lot[5]))
            if left <= EPS:
                self.total_qc.add(-(rem * p + f))
                self.total_gc.add(-(x * (rem * p + f)))
                self.held.add(-rem)
                if self.newest_first:
                    self.lots.pop()
                else:
                    self.lots.popleft()
            else:
                self.total_qc.add(-(take * p))
                self.total_gc.add(-(x * (take * p)))
                self.held.add(-take)
                lot[0] = left
        return taken

    def cost(self):
        if not self.lots:
            return 0.0, 0.0
        return self.total_qc.value(), self.total_gc.value()

    def open_lots(self):
        return [lot for lot in self.lots if lot[0] > EPS]


def _book(method: str, ticker, empty_sell: str = "fail"):
    if method == AVERAGE:
        return AverageBook(ticker, empty_sell)
    if method == FIFO:
        return LotBook(ticker, newest_first=False)
    if method == LIFO:
        return LotBook(ticker, newest_first=True)
    raise CostError(f"unknown cost method {method!r}; expected one of {COST_METHODS}")


def _ticker_rows(batches: Iterator[pa.RecordBatch]):
    """Yield (batch, row tuples) for partitions sorted by (ticker, date, seq); each row is
    (ticker, date, seq, type, quantity, price, fees, to_sgd). Order is checked per ticker."""
    last = None
    for batch in batches:
        tickers = batch.column("ticker").to_pylist()
        cols = [batch.column(c) for c in SCAN_INPUT[1:]]
        dates = cols[0].cast(pa.int64()).to_pylist()
        seqs = cols[1].to_pylist()
        rows = list(zip(tickers, dates, seqs, *[c.to_pylist() for c in cols[2:]]))
        for r in rows:
            key = (r[0], r[1], r[2])
            if last is not None and (key[0] < last[0] or (key[0] == last[0] and key[1:] < last[1:])):
                raise CostError("cost scan received rows out of (ticker, date, seq) order")
            last = key
        yield batch, rows


def _check_quantity(ticker, seq, typ, q):
    if q is None or q < 0:
        raise CostError(f"{typ} seq={seq} of ticker {ticker!r} has invalid quantity {q!r}")


def _check_rate(ticker, seq, x):
    if x is None:
        raise CostError(f"no SGD rate for Buy seq={seq} of ticker {ticker!r}")


def _row_scan(methods, names, with_prev=False, empty_sell="fail"):
    """Per-row output: the input columns, running and lagged quantity, cost per method
    (and, with `with_prev`, each method's cost just before the row)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, books, cum, lagged = None, None, 0.0, None
        for batch, rows in _ticker_rows(batches):
            cums, lags = [], []
            costs = [([], []) for _ in methods]
            prevs = [([], []) for _ in methods]
            for ticker, date, seq, typ, q, p, f, x in rows:
                if ticker != current:
                    current, cum, lagged = ticker, 0.0, None
                    books = [_book(m, ticker, empty_sell) for m in methods]
                if with_prev:
                    for (pq_list, pg_list), b in zip(prevs, books):
                        pq, pg = b.cost()
                        pq_list.append(pq)
                        pg_list.append(pg)
                if typ == BUY:
                    _check_quantity(ticker, seq, typ, q)
                    _check_rate(ticker, seq, x)
                    for b in books:
                        b.buy(seq, date, q, p, f, x)
                    cum += q
                elif typ == SELL:
                    _check_quantity(ticker, seq, typ, q)
                    if q > 0:
                        for b in books:
                            b.sell(seq, date, q)
                    cum += -q
                lags.append(lagged)
                cums.append(cum)
                lagged = cum
                for (cq_list, cg_list), b in zip(costs, books):
                    cq, cg = b.cost()
                    cq_list.append(cq)
                    cg_list.append(cg)
            arrays = list(batch.columns) + [pa.array(cums, pa.float64()), pa.array(lags, pa.float64())]
            for cq_list, cg_list in costs:
                arrays += [pa.array(cq_list, pa.float64()), pa.array(cg_list, pa.float64())]
            if with_prev:
                for pq_list, pg_list in prevs:
                    arrays += [pa.array(pq_list, pa.float64()), pa.array(pg_list, pa.float64())]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return scan


def _ordered_by_ticker(rated: DataFrame, columns=None) -> DataFrame:
    # Hash-partition by ticker, then sort inside partitions by ledger order; each Arrow
    # scan walks a partition's tickers one after another, in (date, seq) order.
    cols = columns or SCAN_INPUT
    return rated.select(*cols).repartition("ticker").sortWithinPartitions("ticker", "date", "seq")


def cost_scan(rated: DataFrame, methods=(AVERAGE,), with_prev: bool = False, empty_sell: str = "fail") -> DataFrame:
    """Every input row with `cum_quantity`, `lagged_cum_quantity` and, per method M,
    `cost_qc_M, cost_gc_M` (M in avg, fifo, lifo) appended.

    `empty_sell="skip"` lets an average-cost Sell on an empty book change nothing instead
    of failing. With `with_prev`, `prev_cost_qc_M, prev_cost_gc_M` hold the cost before the row (0 on
    a ticker's first row). `rated` needs the ledger columns and `to_sgd`; any further columns
    pass through untouched as Arrow buffers. A Buy without a rate, a negative quantity,
    an oversold lot book (FIFO, LIFO) or a Sell on an empty average book fails the job
    with a CostError naming the row.
    """
    methods = tuple(methods)
    for m in methods:
        _book(m, None)
    passthrough = SCAN_INPUT + [c for c in rated.columns if c not in SCAN_INPUT]
    base = rated.select(*passthrough)
    extra = [StructField("cum_quantity", DoubleType()), StructField("lagged_cum_quantity", DoubleType())]
    for m in methods:
        extra += [StructField(f"cost_qc_{_SUFFIX[m]}", DoubleType()), StructField(f"cost_gc_{_SUFFIX[m]}", DoubleType())]
    if with_prev:
        for m in methods:
            extra += [StructField(f"prev_cost_qc_{_SUFFIX[m]}", DoubleType()),
                      StructField(f"prev_cost_gc_{_SUFFIX[m]}", DoubleType())]
    schema = StructType(base.schema.fields + extra)
    return _ordered_by_ticker(base, passthrough).mapInArrow(
        _row_scan(methods, schema.fieldNames(), with_prev, empty_sell), schema
    )


def cost_basis(rated: DataFrame, method: str = AVERAGE, split_tickers: bool = True) -> DataFrame:
    """`seq, ticker, cum_cost_qc, cum_cost_gc` after every row under one method.

    All methods run as month-sized scans per ticker (average_cost.average_cost and lot_months.lot_cost);
    without `split_tickers` each ticker is scanned in one ordered stream.
    """
    _book(method, None)
    if method != AVERAGE and split_tickers:
        from costbook.operators.lot_months import lot_cost

        return lot_cost(rated.select(*SCAN_INPUT), method).select("seq", "ticker", "cum_cost_qc", "cum_cost_gc")
    if method == AVERAGE and split_tickers:
        from costbook.operators.average_cost import average_cost

        return average_cost(rated.select(*SCAN_INPUT)).select("seq", "ticker", "cum_cost_qc", "cum_cost_gc")
    s = _SUFFIX[method]
    return cost_scan(rated.select(*SCAN_INPUT), (method,)).select(
        "seq", "ticker", F.col(f"cost_qc_{s}").alias("cum_cost_qc"), F.col(f"cost_gc_{s}").alias("cum_cost_gc")
    )


# Reference SQL (DuckDB, as_of 2026-12-31) for the cost methods, built on the trade rates.

_RATED_ROWS = """
  SELECT l.seq, l.date, l.type, l.security_name, l.ticker, l.currency, l.quantity, l.price, l.fees,
         CASE WHEN l.currency = 'SGD' THEN 1.0 ELSE fx.to_sgd END AS x
  FROM trade_ledger l
  LEFT JOIN fx ON fx.date = CAST(l.date AS DATE) AND fx.price_currency = l.currency
  WHERE CAST(l.date AS DATE) <= DATE '2026-12-31'
"""


def _with_fx(body: str, recursive: bool = False) -> str:
    from costbook.operators.fx import DAILY_FX_SQL

    head = "WITH RECURSIVE" if recursive else "WITH"
    return f"{head} fx AS ({DAILY_FX_SQL}), rated AS ({_RATED_ROWS}), {body}"


# FIFO in closed form: lot j's remaining after row t is clamp(B_j - S_t, 0, q_j), where B
# is cumulative bought through the lot and S cumulative sold through the row.
COST_BASIS_FIFO_SQL = _with_fx("""
run AS (
  SELECT *, sum(CASE WHEN type = 'Buy' THEN quantity ELSE 0 END) OVER w AS b,
            sum(CASE WHEN type = 'Sell' THEN quantity ELSE 0 END) OVER w AS s
  FROM rated WINDOW w AS (PARTITION BY ticker ORDER BY date, seq ROWS UNBOUNDED PRECEDING)),
ord AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date, seq) AS k FROM run),
pairs AS (
  SELECT t.seq, t.ticker, j.price, j.fees, j.x,
         greatest(least(j.b - t.s, j.quantity), 0) AS rem
  FROM ord t JOIN ord j ON j.ticker = t.ticker AND j.k <= t.k AND j.type = 'Buy')
SELECT o.seq, o.ticker,
       coalesce(sum(p.rem * p.price + p.fees) FILTER (WHERE p.rem > 1e-9), 0) AS cum_cost_qc,
       coalesce(sum(p.x * (p.rem * p.price + p.fees)) FILTER (WHERE p.rem > 1e-9), 0) AS cum_cost_gc
FROM ord o LEFT JOIN pairs p ON p.seq = o.seq
GROUP BY o.seq, o.ticker
""")

# Weighted average as a recursion over each ticker's rows in ledger order; the CTE
# `avg_cost(seq, ticker, cum_cost_qc, cum_cost_gc)` is reused by the valuation SQL.
AVERAGE_COST_CTES = """
ord AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date, seq) AS k FROM rated),
rec AS (
  SELECT ticker, k, seq,
         CASE WHEN type = 'Buy' THEN quantity ELSE 0 END AS q,
         CASE WHEN type = 'Buy' THEN quantity * price ELSE 0 END AS p_qc,
         CASE WHEN type = 'Buy' THEN quantity * price * x ELSE 0 END AS p_gc,
         CASE WHEN type = 'Buy' THEN fees ELSE 0 END AS f_qc,
         CASE WHEN type = 'Buy' THEN fees * x ELSE 0 END AS f_gc
  FROM ord WHERE k = 1
  UNION ALL
  SELECT o.ticker, o.k, o.seq,
         CASE WHEN o.type = 'Buy' THEN r.q + o.quantity
              WHEN o.type = 'Sell' AND o.quantity > 0 AND abs(r.q - o.quantity) <= 1e-9 THEN 0
              WHEN o.type = 'Sell' AND o.quantity > 0 THEN r.q - o.quantity ELSE r.q END,
         CASE WHEN o.type = 'Buy' THEN r.p_qc + o.quantity * o.price
              WHEN o.type = 'Sell' AND o.quantity > 0 AND abs(r.q - o.quantity) <= 1e-9 THEN 0
              WHEN o.type = 'Sell' AND o.quantity > 0 THEN r.p_qc * ((r.q - o.quantity) / r.q) ELSE r.p_qc END,
         CASE WHEN o.type = 'Buy' THEN r.p_gc + o.quantity * o.price * o.x
              WHEN o.type = 'Sell' AND o.quantity > 0 AND abs(r.q - o.quantity) <= 1e-9 THEN 0
              WHEN o.type = 'Sell' AND o.quantity > 0 THEN r.p_gc * ((r.q - o.quantity) / r.q) ELSE r.p_gc END,
         CASE WHEN o.type = 'Buy' THEN r.f_qc + o.fees
              WHEN o.type = 'Sell' AND o.quantity > 0 AND abs(r.q - o.quantity) <= 1e-9 THEN 0 ELSE r.f_qc END,
         CASE WHEN o.type = 'Buy' THEN r.f_gc + o.fees * o.x
              WHEN o.type = 'Sell' AND o.quantity > 0 AND abs(r.q - o.quantity) <= 1e-9 THEN 0 ELSE r.f_gc END
  FROM rec r JOIN ord o ON o.ticker = r.ticker AND o.k = r.k + 1),
avg_cost AS (SELECT seq, ticker, p_qc + f_qc AS cum_cost_qc, p_gc + f_gc AS cum_cost_gc FROM rec)
"""

COST_BASIS_AVERAGE_SQL = _with_fx(AVERAGE_COST_CTES + "SELECT * FROM avg_cost", recursive=True)

# Lots still open after each ticker's last row under FIFO: remaining = clamp(B_j - S, 0, q_j).
OPEN_LOTS_FIFO_SQL = _with_fx("""
run AS (
  SELECT *, sum(CASE WHEN type = 'Buy' THEN quantity ELSE 0 END)
              OVER (PARTITION BY ticker ORDER BY date, seq ROWS UNBOUNDED PRECEDING) AS b,
            sum(CASE WHEN type = 'Sell' THEN quantity ELSE 0 END) OVER (PARTITION BY ticker) AS sold
  FROM rated),
lots AS (SELECT *, greatest(least(b - sold, quantity), 0) AS remaining FROM run WHERE type = 'Buy')
SELECT seq AS buy_seq, ticker, date AS buy_date, remaining, price, fees, x AS to_sgd,
       remaining * price + fees AS cost_qc, x * (remaining * price + fees) AS cost_gc
FROM lots WHERE remaining > 1e-9
""")
