"""The enriched ledger: every trade with its SGD rate, cost, quantities, values and cash flows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.config import AVERAGE, BUY, DIV, SELL
from costbook.functions.columns import sign
from costbook.operators.average_cost import average_cost
from costbook.operators.cost_basis import _SUFFIX, AVERAGE_COST_CTES, _with_fx
from costbook.operators.lot_months import lot_cost

ENRICHED_COLUMNS = [
    "seq", "date", "type", "security_name", "ticker", "currency", "quantity", "price", "fees",
    "to_sgd", "cum_cost_qc", "cum_cost_gc", "sign", "fees_gc", "quantity_signed", "cum_quantity",
    "clean_value_qc", "clean_value_gc", "dirty_value_qc", "dirty_value_gc", "lagged_cum_quantity",
    "investment_qc", "investment_gc", "divestment_qc", "divestment_gc", "income_qc", "income_gc",
    "cashflow_qc", "cashflow_gc",
]


def trade_values(df: DataFrame) -> DataFrame:
    """Row-wise trade values in both currencies (no ordering needed).

    clean = quantity*price, dirty = clean + fee; investment, divestment and income take the
    dirty value of Buy, Sell and Div rows; cash flow is -dirty for a Buy, clean - fee for a
    Sell and clean + fee for anything else (dividend fees add to income by convention).
    """
    t = F.col("type")
    out = (
        df.withColumn("sign", sign("type"))
        .withColumn("fees_gc", F.col("fees") * F.col("to_sgd"))
        .withColumn("quantity_signed", F.col("quantity") * F.col("sign"))
        .withColumn("clean_value_qc", F.col("quantity") * F.col("price"))
        .withColumn("clean_value_gc", F.col("clean_value_qc") * F.col("to_sgd"))
        .withColumn("dirty_value_qc", F.col("clean_value_qc") + F.col("fees"))
        .withColumn("dirty_value_gc", F.col("clean_value_gc") + F.col("fees_gc"))
    )
    for x, fee in (("qc", "fees"), ("gc", "fees_gc")):
        dirty, clean = F.col(f"dirty_value_{x}"), F.col(f"clean_value_{x}")
        out = (
            out.withColumn(f"investment_{x}", F.when(t == BUY, dirty).otherwise(F.lit(0.0)))
            .withColumn(f"divestment_{x}", F.when(t == SELL, dirty).otherwise(F.lit(0.0)))
            .withColumn(f"income_{x}", F.when(t == DIV, dirty).otherwise(F.lit(0.0)))
            .withColumn(
                f"cashflow_{x}",
                F.when(t == BUY, -dirty + F.lit(0.0))
                .when(t == SELL, clean - F.col(fee))
                .otherwise(clean + F.col(fee)),
            )
        )
    return out


def enrich_with_costs(rated: DataFrame, methods=(AVERAGE,), with_prev: bool = False, empty_sell: str = "fail") -> DataFrame:
    """Rated ledger rows with trade values, running quantities and the cost of each method.

    The first method's cost is `cum_cost_qc/gc`; every method also has its own
    `cost_qc_M/cost_gc_M` columns (M in avg, fifo, lifo) and, with `with_prev`, the cost before the row in `prev_cost_qc_M/gc_M`.
    """
    costed = rated
    for method in methods:
        costed = costed.drop("cum_quantity", "lagged_cum_quantity")
        costed = average_cost(costed, empty_sell, with_prev) if method == AVERAGE else lot_cost(costed, method)
        names = {f"{p or 'cum_'}cost_{c}": f"{p}cost_{c}_{_SUFFIX[method]}" for p in ("", "prev_") for c in ("qc", "gc")}
        costed = costed.withColumnsRenamed(names)
    main = {f"cum_cost_{c}": F.col(f"cost_{c}_{_SUFFIX[methods[0]]}") for c in ("qc", "gc")}
    return trade_values(costed.withColumns(main))


def enrich_ledger(rated: DataFrame, method: str = AVERAGE, empty_sell: str = "fail") -> DataFrame:
    """The enriched ledger (one row per rated ledger row) with cost under `method`."""
    return enrich_with_costs(rated, (method,), empty_sell=empty_sell).select(*ENRICHED_COLUMNS)


# Reference SQL (DuckDB, as_of 2026-12-31): the enriched ledger with average cost.
ENRICH_LEDGER_SQL = _with_fx(AVERAGE_COST_CTES + """,
v AS (
  SELECT r.seq, r.date, r.type, r.security_name, r.ticker, r.currency, r.quantity, r.price, r.fees,
         r.x AS to_sgd, c.cum_cost_qc, c.cum_cost_gc,
         CAST(CASE WHEN r.type = 'Buy' THEN 1 WHEN r.type = 'Sell' THEN -1 ELSE 0 END AS INTEGER) AS sign
  FROM rated r JOIN avg_cost c USING (seq)),
w AS (
  SELECT *, fees * to_sgd AS fees_gc, quantity * sign AS quantity_signed,
         sum(quantity * sign) OVER (PARTITION BY ticker ORDER BY date, seq ROWS UNBOUNDED PRECEDING) AS cum_quantity,
         quantity * price AS clean_value_qc, quantity * price * to_sgd AS clean_value_gc
  FROM v)
SELECT seq, date, type, security_name, ticker, currency, quantity, price, fees, to_sgd, cum_cost_qc, cum_cost_gc,
       sign, fees_gc, quantity_signed, cum_quantity, clean_value_qc, clean_value_gc,
       clean_value_qc + fees AS dirty_value_qc, clean_value_gc + fees_gc AS dirty_value_gc,
       lag(cum_quantity) OVER (PARTITION BY ticker ORDER BY date, seq) AS lagged_cum_quantity,
       CASE WHEN type = 'Buy' THEN clean_value_qc + fees ELSE 0 END AS investment_qc,
       CASE WHEN type = 'Buy' THEN clean_value_gc + fees_gc ELSE 0 END AS investment_gc,
       CASE WHEN type = 'Sell' THEN clean_value_qc + fees ELSE 0 END AS divestment_qc,
       CASE WHEN type = 'Sell' THEN clean_value_gc + fees_gc ELSE 0 END AS divestment_gc,
       CASE WHEN type = 'Div' THEN clean_value_qc + fees ELSE 0 END AS income_qc,
       CASE WHEN type = 'Div' THEN clean_value_gc + fees_gc ELSE 0 END AS income_gc,
       CASE WHEN type = 'Buy' THEN -(clean_value_qc + fees) WHEN type = 'Sell' THEN clean_value_qc - fees
            ELSE clean_value_qc + fees END AS cashflow_qc,
       CASE WHEN type = 'Buy' THEN -(clean_value_gc + fees_gc) WHEN type = 'Sell' THEN clean_value_gc - fees_gc
            ELSE clean_value_gc + fees_gc END AS cashflow_gc
FROM w
""", recursive=True)
