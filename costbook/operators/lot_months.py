"""FIFO and LIFO cost without sending a whole ticker to one task.

Lots form a queue or a stack, which no running sum can replace. But the lots that a month's sales consume can be
told from quantities alone. Every lot covers a stretch of its month's units:

* first in, first out: units are counted as they are bought, and sales use them up from the start;
* last in, first out: a unit's place is the height of the holding, and sales lower it from the top.

1. Each (ticker, month) is reduced to one row: the units it takes from earlier months and the stretch it leaves.
2. One pass over these rows, whose number is bounded by the calendar, tells which stretch of which earlier month
   each month takes.
3. Each month gets the lots of those stretches in front of its own rows. Its rows are then matched in ledger
   order, one (ticker, month) at a time, and give the cost relative to the month's start.
4. A running sum over the months' changes turns that into the cost after every row.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType, TimestampNTZType

from costbook.config import BUY, EPS, FIFO, LIFO, SELL
from costbook.functions.columns import signed_quantity
from costbook.operators.cost_basis import SCAN_INPUT, CostError, LotBook, _check_quantity, _check_rate
from costbook.session import checkpoint_dir

MONTH = ["ticker", "_month"]
#: What matching adds to each row: its number in the month, holding and cost since the month's start, cost before the
#: row, and the holding days and first and last purchase of the units that a sale consumed.
_SCANNED = StructType(
    [StructField("_n", LongType()), *(StructField(x, DoubleType()) for x in ("_held", "_qc", "_gc", "_prev_qc", "_prev_gc", "_days"))]
    + [StructField(x, TimestampNTZType()) for x in ("_first_buy", "_last_buy")]
)


def _with_levels(rows: DataFrame) -> DataFrame:
    """Rows with `_nth`, their number in the month, and since the month's start `_bought`, the units bought, and
    `_holding`, the change of the holding."""
    in_order = Window.partitionBy(*MONTH).orderBy("date", "seq")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    bought = F.sum(F.when(F.col("type") == BUY, F.col("quantity")).otherwise(0.0)).over(so_far)
    held = F.sum(signed_quantity()).over(so_far)
    return rows.withColumns({"_nth": F.row_number().over(in_order), "_bought": bought, "_holding": held})


def _level(method: str) -> Column:
    """The place of a row's last unit in the month's count (first in, first out) or height (last in, first out) of units."""
    return F.col("_bought" if method == FIFO else "_holding")


def _month_rows(levels: DataFrame) -> DataFrame:
    """Per month: units sold and bought, the lowest holding and the last one, counted from the month's start.

    Both methods read these same columns, so a query that compares them works the months out once.
    """
    sold = F.sum(F.when(F.col("type") == SELL, F.col("quantity")).otherwise(0.0))
    return levels.groupBy(*MONTH).agg(
        sold.alias("sold"), F.max("_bought").alias("bought"), F.min("_holding").alias("dip"), F.sum(signed_quantity()).alias("held")
    )


def _take(newest_first: bool, strict: bool):
    """Scan months sorted by ticker and month; one row for each stretch that a month takes from an earlier one.

    What is open after a ticker's last month comes with a null `_taker`. With `strict`, selling more than is held fails.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, stretches, out = None, deque(), []

        def rest():
            out.extend((current, month, None, low, high) for month, low, high in stretches)

        for batch in batches:
            for ticker, month, sold, bought, dip, held in zip(*(c.to_pylist() for c in batch.columns)):
                # The units taken from earlier months or the month's own start, and the stretch of units it adds.
                low = min(dip, 0.0) if newest_first else 0.0
                taken, high = (-low, held) if newest_first else (sold, bought)
                if ticker != current:
                    rest()
                    current, stretches = ticker, deque()
                if strict and dip + sum(end - start for _, start, end in stretches) < -EPS:
                    raise CostError(f"a Sell of ticker {ticker!r} in {month:%Y-%m} exceeds the units held in open lots")
                while taken > EPS and stretches:
                    owner, start, end = stretches.pop() if newest_first else stretches.popleft()
                    part = min(taken, end - start)
                    taken -= part
                    if newest_first:
                        out.append((ticker, owner, month, end - part, end))
                        end -= part
                    else:
                        out.append((ticker, owner, month, start, start + part))
                        start += part
                    if end - start > EPS:
                        (stretches.append if newest_first else stretches.appendleft)((owner, start, end))
                low += 0.0 if newest_first else max(taken, 0.0)
                if high - low > EPS:
                    stretches.append((month, low, high))
            yield _stretch_batch(out)
            out = []
        rest()
        yield _stretch_batch(out)

    return scan


def _stretch_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.string(), pa.date32(), pa.date32(), pa.float64(), pa.float64())
    columns = list(zip(*rows)) or [()] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*MONTH, "_taker", "_from", "_to"])


def _stretches(levels: DataFrame, method: str, strict: bool = False) -> DataFrame:
    """The stretch of units that each month (`_taker`) takes from an earlier one; null for what is open after the last month."""
    return _month_rows(levels).repartition("ticker").sortWithinPartitions(*MONTH).mapInArrow(
        _take(method == LIFO, strict), "ticker string, _month date, _taker date, _from double, _to double"
    )


def _bought_lots(levels: DataFrame, method: str) -> DataFrame:
    """Every Buy with `_bottom` and `_top`, the place of what its own month leaves of it."""
    levels = levels.withColumn("_level", _level(method))
    top = F.col("_level")
    if method == LIFO:
        # In reverse order, since Spark would read the rest of the month again for every row of a frame that runs to its end.
        later = Window.partitionBy(*MONTH).orderBy(F.desc("_nth")).rowsBetween(Window.unboundedPreceding, -1)
        top = F.least(top, F.min("_level").over(later))
    return levels.withColumn("_top", top).where(F.col("type") == BUY).withColumn("_bottom", F.col("_level") - F.col("quantity"))


def _within(lots: DataFrame, method: str) -> DataFrame:
    """Lots that reach into the stretch `_from` to `_to` of their month: `_taker`, `remaining` and the Buy's columns."""
    start, end = F.greatest("_bottom", "_from"), F.least("_top", "_to")
    remaining = F.col("_top") - start if method == FIFO else end - F.col("_bottom")
    return lots.where(end - start > EPS).select("_taker", remaining.alias("remaining"), *SCAN_INPUT)


def taken_lots(rows: DataFrame, method: str) -> DataFrame:
    """The lots that each month takes units from, as they are before it: `_taker`, `remaining` and the Buy's columns."""
    levels = _with_levels(rows)
    taken = _stretches(levels, method).where("_taker is not null")
    return _within(_bought_lots(levels, method).join(taken, MONTH), method)


def _values(column: pa.Array) -> list:
    """The column as a list; numbers without nulls go through NumPy, which is many times faster."""
    plain = not column.null_count and (pa.types.is_floating(column.type) or pa.types.is_integer(column.type))
    return column.to_numpy().tolist() if plain else column.to_pylist()


def _match(method: str, names: list[str]):
    """Scan partitions sorted by (ticker, month, own row, date, seq) and match every month's sales."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, book = (None, None), None
        for batch in batches:
            columns = [batch.column(c) for c in (*MONTH, "_own", *SCAN_INPUT[1:])]
            columns[3] = columns[3].cast(pa.int64())
            out, own_rows = [], []
            for i, (ticker, month, own, date, seq, typ, q, p, f, x) in enumerate(zip(*map(_values, columns))):
                if month != key[1] or ticker != key[0]:
                    key, book, start = (ticker, month), LotBook(ticker, method == LIFO), None
                    held, n = 0.0, 0
                if not own:
                    book.buy(seq, date, q, p, f, x)
                    continue
                if start is None:
                    start_qc, start_gc = start = book.cost()
                    qc = gc = 0.0
                prev_qc, prev_gc, days, first, last = qc, gc, None, None, None
                if typ == BUY or typ == SELL:
                    _check_quantity(ticker, seq, typ, q)
                if typ == BUY:
                    _check_rate(ticker, seq, x)
                    held += q
                    if q > EPS:
                        book.buy(seq, date, q, p, f, x)
                elif typ == SELL and q > 0:
                    held -= q
                    taken = book.sell(seq, date, q)
                    units = sum([t for t, _ in taken])
                    if units > 0:
                        days = sum([t * (date - d) for t, d in taken]) / 86_400_000_000 / units
                        bought = [d for _, d in taken]
                        first, last = min(bought), max(bought)
                if typ == BUY or typ == SELL:
                    qc, gc = book.cost()
                    qc -= start_qc
                    gc -= start_gc
                out.append((n, held, qc, gc, prev_qc, prev_gc, days, first, last))
                own_rows.append(i)
                n += 1
            kept = batch.take(pa.array(own_rows, pa.int64()))
            types = [pa.int64(), *[pa.float64()] * 6, *[pa.timestamp("us")] * 2]
            found = [pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * len(types), types)]
            yield pa.RecordBatch.from_arrays([*kept.columns, *found], names)

    return scan


def matched_rows(rated: DataFrame, method: str) -> DataFrame:
    """Every ledger row with its month's running holding and cost, and the lots its sale consumed."""
    if method not in (FIFO, LIFO):
        raise CostError(f"lot matching needs FIFO or LIFO, got {method!r}")
    rows = rated.withColumn("_month", F.trunc("date", "month").cast("date"))
    lots = taken_lots(rows.select("_month", *SCAN_INPUT), method)
    lots = lots.withColumnRenamed("_taker", "_month").withColumn("quantity", F.col("remaining")).drop("remaining")
    both = rows.withColumn("_own", F.lit(True)).unionByName(lots.withColumn("_own", F.lit(False)), allowMissingColumns=True)
    schema = StructType(both.schema.fields + _SCANNED.fields)
    return (
        both.repartition(*MONTH).sortWithinPartitions(*MONTH, "_own", "date", "seq")
        .mapInArrow(_match(method, schema.names), schema).drop("_own")
    )


def lot_cost(rated: DataFrame, method: str) -> DataFrame:
    """Rated ledger rows with `cum_quantity`, `lagged_cum_quantity`, the cost after each row (`cum_cost_qc/gc`) and
    before it (`prev_cost_qc/gc`) under FIFO or LIFO; other columns pass through.

    A Buy without a rate, a negative quantity or a Sell of more than is held fails the job with a
    CostError that names the row.
    """
    checkpoint_dir(rated.sparkSession)
    local = matched_rows(rated, method).checkpoint(eager=True)
    last = lambda c: F.max_by(c, "_n")
    months = local.groupBy(*MONTH).agg(
        F.sum(signed_quantity().cast("decimal(32,16)")).alias("held"), last("_qc").alias("qc"), last("_gc").alias("gc")
    )
    before = Window.partitionBy("ticker").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    opening = months.select(*MONTH, *(F.sum(c).over(before).cast("double").alias(f"_open_{c}") for c in ("held", "qc", "gc")))
    opened = local.join(opening, MONTH)
    at_start = F.coalesce("_open_held", F.lit(0.0))
    held, lagged = at_start + F.col("_held"), at_start + F.col("_held") - signed_quantity()

    def cost(column: str, currency: str, units) -> F.Column:
        return F.when(F.abs(units) > EPS, F.coalesce(f"_open_{currency}", F.lit(0.0)) + F.col(column)).otherwise(0.0)

    return opened.select(
        *rated.columns,
        held.alias("cum_quantity"),
        F.when((F.col("_n") > 0) | F.col("_open_held").isNotNull(), lagged).alias("lagged_cum_quantity"),
        *(cost(f"_{c}", c, held).alias(f"cum_cost_{c}") for c in ("qc", "gc")),
        *(cost(f"_prev_{c}", c, lagged).alias(f"prev_cost_{c}") for c in ("qc", "gc")),
    )


def open_lots(rated: DataFrame, method: str) -> DataFrame:
    """Every Buy lot still open after its ticker's last row, with remaining units and cost.

    Fails as `lot_cost` does.
    """
    if method not in (FIFO, LIFO):
        raise CostError(f"open lots need a lot method (FIFO or LIFO), got {method!r}")
    rows = rated.select(*SCAN_INPUT).withColumn("_month", F.trunc("date", "month").cast("date"))
    named = lambda text: F.raise_error(F.concat(F.lit(text), F.col("seq").cast("string"), F.lit(" of ticker "), "ticker"))
    traded, units = F.col("type").isin(BUY, SELL), F.col("quantity")
    quantity = (
        F.when(traded & (units.isNull() | (units < 0)), named("invalid quantity of seq="))
        .when((F.col("type") == BUY) & F.col("to_sgd").isNull(), named("no SGD rate for Buy seq=")).otherwise(units)
    )
    rows = rows.withColumn("quantity", quantity)
    cost_qc = F.col("remaining") * F.col("price") + F.col("fees")
    # A month has one open stretch at most, so the join comes first and months without open units are not worked out again.
    still_open = _stretches(_with_levels(rows), method, strict=True).where("_taker is null")
    lots = _bought_lots(_with_levels(rows.join(still_open, MONTH)), method)
    return _within(lots, method).select(
        F.col("seq").alias("buy_seq"), "ticker", F.col("date").alias("buy_date"), "remaining", "price", "fees", "to_sgd",
        cost_qc.alias("cost_qc"), (F.col("to_sgd") * cost_qc).alias("cost_gc"),
    )


def sale_matches(rated: DataFrame, method: str) -> DataFrame:
    """Per Sell of positive quantity: unit-weighted mean holding days of the lots it consumes
    and the earliest and latest buy dates among them."""
    return matched_rows(rated.select(*SCAN_INPUT), method).where((F.col("type") == SELL) & (F.col("quantity") > 0)).select(
        "seq", "ticker", "date", "quantity", F.col("_days").alias("mean_holding_days"),
        F.col("_first_buy").alias("min_buy_date"), F.col("_last_buy").alias("max_buy_date"),
    )
