"""Weighted-average cost without sending a large ticker to one task.

Average cost is a recurrence per ticker: a Buy adds to the principal P and fee pool F,
a Sell scales P by Q_after / Q_before, and a Sell that empties the book resets both.
A ticker of up to SPLIT_ROWS rows is one block: its rows are sorted in ledger order and one
Arrow scan gives the cost after each of them.

A larger ticker is split into months. Once the book quantity before each row is known, every
row is an affine map of the state, `P -> a*P + b` and `F -> c*F + d`, and affine maps compose
associatively. So, for the rows of large tickers only:

1. each month gets its opening holding from month totals (a running sum over one row per
   month), and a scan composes the maps of its rows from the identity;
2. each month's total map is composed over the months of its ticker, one row per month,
   which bounds that step by the calendar, to give every month its incoming state.

The incoming states are few (large tickers times months), so they are broadcast. The ledger
itself is shuffled once, by block, and no copy of it is stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from costbook.config import BUY, EPS, SELL
from costbook.functions.columns import signed_quantity
from costbook.operators.cost_basis import SCAN_INPUT, CostError

#: Tickers with more rows than this are split into months, so that no task scans them whole.
SPLIT_ROWS = 1 << 18

_MAPS = ["_a_p", "_b_pqc", "_b_pgc", "_a_f", "_b_fqc", "_b_fgc"]
# The same maps just before a row is applied (the identity at a month's first row).
_PREV = ["_pa_p", "_pb_pqc", "_pb_pgc", "_pa_f", "_pb_fqc", "_pb_fgc"]

#: The cost with which a month of a large ticker begins.
_STATE = ["_in_pqc", "_in_pgc", "_in_fqc", "_in_fgc"]


def _floats(column: pa.Array) -> np.ndarray:
    return column.cast(pa.float64()).to_numpy(zero_copy_only=False)


def _check_trades(batch: pa.RecordBatch, buys: np.ndarray, sells: np.ndarray) -> None:
    """Fail on the first Buy or Sell that cannot be costed."""
    units, rates = batch.column("quantity"), batch.column("to_sgd")
    no_units = (buys | sells) & pc.fill_null(pc.less(units, 0.0), True).to_numpy(zero_copy_only=False)
    no_value = buys & pc.or_(batch.column("price").is_null(), batch.column("fees").is_null()).to_numpy(zero_copy_only=False)
    no_rate = buys & rates.is_null().to_numpy(zero_copy_only=False)
    bad = no_units | no_value | no_rate
    if bad.any():
        i = int(bad.argmax())
        typ, seq, ticker, q = (batch.column(c)[i].as_py() for c in ("type", "seq", "ticker", "quantity"))
        if no_units[i]:
            raise CostError(f"{typ} seq={seq} of ticker {ticker!r} has invalid quantity {q!r}")
        raise CostError(f"no {'SGD rate' if no_rate[i] else 'price or fee'} for Buy seq={seq} of ticker {ticker!r}")


def _month_scan(names, empty_sell, with_prev):
    """Scan partitions sorted by (ticker, block, date, seq); state resets at each new
    (ticker, block), so one call serves every block of the partition. Whatever does not depend on the
    row before is worked out for a whole batch at once. Units of a skipped Sell stay in the book, but not in
    the running quantity."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = pending = None
        held = skipped = a_p = b_pqc = b_pgc = a_f = b_fqc = b_fgc = 0.0
        for batch in batches:
            if not batch.num_rows:
                continue
            tickers, blocks, types = batch.column("ticker"), batch.column("_blk"), batch.column("type")
            same = pc.and_(pc.equal(tickers[1:], tickers[:-1]), pc.equal(blocks[1:], blocks[:-1]))
            first = (tickers[0].as_py(), blocks[0].as_py())
            starts = np.append(first != key, ~same.to_numpy(zero_copy_only=False).astype(bool))
            key = (tickers[-1].as_py(), blocks[-1].as_py())
            buys, sells = (pc.fill_null(pc.equal(types, t), False).to_numpy(zero_copy_only=False) for t in (BUY, SELL))
            _check_trades(batch, buys, sells)
            units, price, fees, rate, opening = (_floats(batch.column(c)) for c in ("quantity", "price", "fees", "to_sgd", "_q_open"))
            value = units * price
            before_batch = (a_p, b_pqc, b_pgc, a_f, b_fqc, b_fgc)
            befores, maps = [], []
            add_before, add_maps = befores.append, maps.extend
            rows = (starts, buys, sells, units, value, value * rate, fees, fees * rate, opening)
            for i, (start, buy, sell, q, v_qc, v_gc, f_qc, f_gc, q_open) in enumerate(zip(*(c.tolist() for c in rows))):
                if start:
                    a_p, b_pqc, b_pgc, a_f, b_fqc, b_fgc = 1.0, 0.0, 0.0, 1.0, 0.0, 0.0
                    held, skipped = q_open, 0.0
                add_before(held - skipped)
                if buy:
                    b_pqc += v_qc
                    b_pgc += v_gc
                    b_fqc += f_qc
                    b_fgc += f_gc
                    held += q
                elif sell and q > 0:
                    after = held - q
                    if abs(held) > EPS:
                        ratio = after / held
                        a_p *= ratio
                        b_pqc *= ratio
                        b_pgc *= ratio
                        if abs(after) <= EPS:
                            a_p = b_pqc = b_pgc = a_f = b_fqc = b_fgc = 0.0
                        held = after
                    elif empty_sell == "skip":
                        skipped += q
                    else:
                        seq, ticker = batch.column("seq")[i].as_py(), tickers[i].as_py()
                        raise CostError(f"average cost: Sell seq={seq} of ticker {ticker!r} on an empty book")
                add_maps((a_p, b_pqc, b_pgc, a_f, b_fqc, b_fgc))
            after_rows = np.array(maps).reshape(-1, len(_MAPS))
            found = [*after_rows.T]
            if with_prev:
                before_rows = np.vstack([before_batch, after_rows[:-1]])
                before_rows[starts] = (1.0, 0.0, 0.0, 1.0, 0.0, 0.0)
                found += [*before_rows.T]
            arrays = [*batch.columns, *(pa.array(c) for c in found), pa.array(befores, pa.float64()), pa.array(starts)]
            # A row is a month's last when the next row starts a month; the next batch's
            # first row decides for this batch's last row, so each batch waits one step.
            if pending is not None:
                yield _finish(*pending, names, next_starts=starts[0])
            pending = arrays, starts
        if pending is not None:
            yield _finish(*pending, names, next_starts=True)

    return scan


def _finish(arrays, starts: np.ndarray, names, next_starts: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*arrays, pa.array(np.append(starts[1:], next_starts))], names=names)


_CARRY_SCHEMA = (
    "ticker string, _blk date, _q_open double, _in_pqc double, _in_pgc double, _in_fqc double, _in_fgc double, _first_blk boolean"
)


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Incoming (P_qc, P_gc, F_qc, F_gc) of every month, from month summaries sorted by
    (ticker, month); one row per month, so the work is bounded by the calendar."""
    current = None
    p_qc = p_gc = f_qc = f_gc = 0.0
    for batch in batches:
        tickers = batch.column("ticker").to_pylist()
        cols = [batch.column(c).to_pylist() for c in _MAPS]
        out = {k: [] for k in ("_in_pqc", "_in_pgc", "_in_fqc", "_in_fgc", "_first_blk")}
        for ticker, a_p, b_pqc, b_pgc, a_f, b_fqc, b_fgc in zip(tickers, *cols):
            first = ticker != current
            if first:
                current = ticker
                p_qc = p_gc = f_qc = f_gc = 0.0
            for k, v in zip(("_in_pqc", "_in_pgc", "_in_fqc", "_in_fgc", "_first_blk"), (p_qc, p_gc, f_qc, f_gc, first)):
                out[k].append(v)
            p_qc = a_p * p_qc + b_pqc
            p_gc = a_p * p_gc + b_pgc
            f_qc = a_f * f_qc + b_fqc
            f_gc = a_f * f_gc + b_fgc
        yield pa.RecordBatch.from_arrays(
            [batch.column("ticker"), batch.column("_blk"), batch.column("_q_open")]
            + [pa.array(out[k], pa.float64()) for k in ("_in_pqc", "_in_pgc", "_in_fqc", "_in_fgc")]
            + [pa.array(out["_first_blk"], pa.bool_())],
            names=["ticker", "_blk", "_q_open", "_in_pqc", "_in_pgc", "_in_fqc", "_in_fgc", "_first_blk"],
        )


def _scanned(rows: DataFrame, empty_sell: str, with_prev: bool) -> DataFrame:
    """Rows with `_q_open` and the maps of their block up to each of them."""
    maps = _MAPS + _PREV if with_prev else _MAPS
    extra = [StructField(k, DoubleType()) for k in [*maps, "_q_before"]] + [
        StructField("_first", BooleanType()), StructField("_last", BooleanType())
    ]
    schema = StructType(rows.schema.fields + extra)
    return (
        rows.repartition("ticker", "_blk")
        .sortWithinPartitions("ticker", "_blk", "date", "seq")
        .mapInArrow(_month_scan(schema.fieldNames(), empty_sell, with_prev), schema)
    )


def _incoming(rows: DataFrame, empty_sell: str) -> DataFrame:
    """The holding and cost with which every month of the given tickers begins.

    Tickers with a skipped Sell are left out: its units stay in the book, so later holdings aren't sums of the rows before.
    """
    rows = rows.select(*SCAN_INPUT, F.trunc("date", "month").cast("date").alias("_blk"))
    month_qty = rows.groupBy("ticker", "_blk").agg(F.sum(signed_quantity()).alias("_dq"))
    before = Window.partitionBy("ticker").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    opening = month_qty.select("ticker", "_blk", F.coalesce(F.sum("_dq").over(before), F.lit(0.0)).alias("_q_open"))
    local = _scanned(rows.join(F.broadcast(opening), ["ticker", "_blk"]), empty_sell, False)
    skips = (F.col("type") == SELL) & (F.col("quantity") > 0) & (F.abs("_q_before") <= EPS)
    totals = local.groupBy("ticker", "_blk").agg(
        *(F.max(F.when(F.col("_last"), F.col(c))).alias(c) for c in _MAPS), F.max("_q_open").alias("_q_open"), F.max(skips).alias("_skips")
    )
    whole = totals.withColumn("_skips", F.max("_skips").over(Window.partitionBy("ticker"))).where(~F.col("_skips"))
    return whole.repartition("ticker").sortWithinPartitions("ticker", "_blk").mapInArrow(_compose, _CARRY_SCHEMA)


def average_cost(rated: DataFrame, empty_sell: str = "fail", with_prev: bool = False) -> DataFrame:
    """Rated ledger rows with `cum_quantity`, `lagged_cum_quantity`, `cum_cost_qc` and
    `cum_cost_gc` under weighted-average cost; every input column passes through. With
    `with_prev`, `prev_cost_qc` and `prev_cost_gc` hold the cost just before the row.

    A Buy without a rate, a negative quantity, or a Sell on an empty book (unless
    `empty_sell="skip"`) fails the job with a CostError naming the row. Rows are counted per ticker when this is called.
    """
    passthrough = SCAN_INPUT + [c for c in rated.columns if c not in SCAN_INPUT]
    rows = rated.select(*passthrough).where(F.col("ticker").isNotNull())
    large = [r.ticker for r in rows.groupBy("ticker").count().where(F.col("count") > SPLIT_ROWS).collect()]
    block, opens = F.lit("1970-01-01").cast("date"), F.lit(True)
    states = []
    if large:
        carries = _incoming(rows.where(F.col("ticker").isin(large)), empty_sell).withColumnRenamed("_blk", "_month")
        rows = rows.withColumn("_month", F.trunc("date", "month").cast("date")).join(F.broadcast(carries), ["ticker", "_month"], "left")
        block = F.when(F.col("_first_blk").isNotNull(), F.col("_month")).otherwise(block)
        states = [F.coalesce(c, F.lit(0.0)).alias(c) for c in _STATE] + [F.coalesce("_first_blk", F.lit(True)).alias("_first_blk")]
        opens = F.col("_first_blk")
    opening = F.coalesce("_q_open", F.lit(0.0)) if large else F.lit(0.0)
    rows = rows.select(*passthrough, *states, opening.alias("_q_open"), block.alias("_blk"))
    scanned = _scanned(rows, empty_sell, with_prev)
    qty = F.col("quantity") * F.when(F.col("type") == BUY, 1).when(F.col("type") == SELL, -1).otherwise(0)

    def cost(step: str, currency: str) -> F.Column:
        """The block's map up to a row (`_`) or to the one before (`_p`), applied to the block's incoming state."""
        found = F.col(f"{step}b_p{currency}") + F.col(f"{step}b_f{currency}")
        if not large:
            return found
        return F.col(f"{step}a_p") * F.col(f"_in_p{currency}") + F.col(f"{step}a_f") * F.col(f"_in_f{currency}") + found

    return scanned.select(
        *passthrough,
        *(cost("_p", c).alias(f"prev_cost_{c}") for c in ("qc", "gc") if with_prev),
        (F.col("_q_before") + qty).alias("cum_quantity"),
        F.when(~(F.col("_first") & opens), F.col("_q_before")).alias("lagged_cum_quantity"),
        *(cost("_", c).alias(f"cum_cost_{c}") for c in ("qc", "gc")),
    )
