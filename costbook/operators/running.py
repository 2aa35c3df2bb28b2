"""Running aggregates per key without putting a whole key in one task.

A plain `Window.partitionBy(key)` sends every row of a key to one task, so one hot
ticker can hold a third of the ledger in a single partition. Here the ordering is split
into blocks that are monotone in it (the trade day for `(date, seq)` order, a range of
`seq` for arrival order):

1. pre-aggregate each (key, block) — partial aggregation runs map-side;
2. a window over the block totals gives each block the aggregate of all earlier blocks;
   it sees one row per block, so its size is bounded by the calendar, not the data;
3. a window inside (key, block) gives the within-block running value;
4. the two are combined after an equi-join on (key, block), whose ledger side is already
   partitioned by (key, block) from step 3.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}
_COMBINE = {"sum": lambda a, b: a + b, "max": F.greatest, "min": F.least}


def trade_day(date_col: str = "date") -> Column:
    return F.to_date(F.col(date_col))


def seq_block(seq_col: str = "seq", width: int = 1 << 16) -> Column:
    return F.floor(F.col(seq_col) / F.lit(width))


def blocked_running(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    block: Column,
    value: Column,
    out: str,
    agg: str = "sum",
    exclusive: bool = False,
) -> DataFrame:
    """Add `out` = running `agg` of `value` per `keys` in `order`.

    `block` must be non-decreasing in `order` within a key. With `exclusive` the current
    row is left out (null when nothing precedes it, for max/min; 0.0 for sum).
    """
    fn, combine = _AGGS[agg], _COMBINE[agg]
    tagged = df.withColumn("_blk", block).withColumn("_val", value)
    totals = tagged.groupBy(*keys, "_blk").agg(fn("_val").alias("_blk_total"))
    w_blocks = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*keys, "_blk", fn("_blk_total").over(w_blocks).alias("_carry"))
    end = -1 if exclusive else 0
    w_in = Window.partitionBy(*keys, "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    local = tagged.withColumn("_local", fn("_val").over(w_in))
    joined = local.join(carried, [*keys, "_blk"], "left")
    carry, loc = F.col("_carry"), F.col("_local")
    both = F.when(carry.isNull(), loc).when(loc.isNull(), carry).otherwise(combine(carry, loc))
    if agg == "sum":
        both = F.coalesce(both, F.lit(0.0))
    return joined.withColumn(out, both).drop("_blk", "_val", "_local", "_carry")
