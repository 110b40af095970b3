"""First-in, first-out (FIFO) cost of goods sold, based on actual purchase prices.

Running totals map each product's purchase lots and sales to intervals of cumulative units. The cost
of the first ``x`` units is piecewise linear in ``x``, with a breakpoint at each lot endpoint. A sweep
over the lot and sale endpoints, using another running total, evaluates that cost at every endpoint.
A sale's cost is the difference between its end and start values. This avoids a range join between
sales and lots, and distributes even a heavily skewed product across all tasks.
"""

from __future__ import annotations

from datetime import date
from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import MONEY, MONEY_TOTAL
from starmart.operators.ordering import add_running_totals
from starmart.runtime import run_concurrently, spool, union_all
from starmart.sources.extracts import Sources
from starmart.staging import purchases, sales

# Enough precision for any price times any position, with headroom to add values without losing scale.
_WIDE_DECIMAL = "decimal(36,4)"

# Size the sweep's tasks by row count, because its rows are many times larger in a sort than in a shuffle.
_LINES_PER_TASK = 200_000


def compute_fifo_costs(sources: Sources, run_date: date) -> DataFrame:
    """Return the costed and uncosted units, lot count, FIFO cost and margin for each sales line.

    A product's nth unit sold takes the cost of its nth unit purchased, even if the purchase came later.
    Units in excess of total purchases are uncosted. Returns and lines without a product consume no units.
    The margin is null unless a line consumes units and all of them are costed.
    """
    extract = sources.on(run_date)
    order_columns = ("product_nk", "ordered_at", "order_qty")
    sales_lines = spool(
        sales.priced_lines(extract).selectExpr(
            f"{sales.LINE_ID} AS line", *order_columns, "line_subtotal"
        )
    )
    purchase_lines = purchases.build_fact_lines(extract).selectExpr(
        f"{purchases.LINE_ID} AS line", *order_columns, "unit_price"
    )
    is_allocatable = F.expr("order_qty > 0 AND product_nk IS NOT NULL")
    line_count = sales_lines.count() + extract.table("purchaseorderdetail").count()
    tasks = max(
        ceil(line_count / _LINES_PER_TASK),
        sources.spark.sparkContext.defaultParallelism,
    )
    endpoints = run_concurrently(
        sources.spark,
        *(
            partial(_explode_interval_endpoints, lines.filter(is_allocatable), tasks)
            for lines in (sales_lines, purchase_lines)
        ),
    )
    unallocated_sales = sales_lines.filter(~is_allocatable).selectExpr(
        "line", "0 AS order_qty", "0L AS units", "0L AS lots", "0 AS cost"
    )
    return union_all(
        [_allocate_lot_costs(*endpoints, tasks), unallocated_sales]
    ).selectExpr(
        f"line AS {sales.LINE_ID}",
        "units AS costed_units",
        "order_qty - units AS uncosted_units",
        "lots AS lot_count",
        f"CAST(cost AS {MONEY_TOTAL}) AS fifo_cost",
        f"CAST(if(units > 0 AND units = order_qty, line_subtotal - cost, NULL) AS {MONEY_TOTAL}) AS fifo_margin",
    )


def _explode_interval_endpoints(lines: DataFrame, tasks: int) -> DataFrame:
    """Return two rows per line: the start (``side`` 1) and end (``side`` -1) ``position`` in cumulative units."""
    with_totals = add_running_totals(
        lines, ["ordered_at", "line"], {"units": "order_qty"}, ["product_nk"], tasks
    )
    endpoints = with_totals.selectExpr(
        "*",
        "stack(2, units_before, 1, units_before + order_qty, -1) AS (position, side)",
    )
    return endpoints.drop("ordered_at", "units_before", "units_total")


def _allocate_lot_costs(
    sale_endpoints: DataFrame, lot_endpoints: DataFrame, tasks: int
) -> DataFrame:
    """Return each sale's ``units`` covered by purchase lots, their ``cost`` and the number of ``lots`` used."""
    # Events at the same position sort as lot ends, then sale endpoints, then lot starts.
    events = union_all(
        [
            lot_endpoints.selectExpr("*", "side AS kink"),
            sale_endpoints.selectExpr("*", "0 AS kink"),
        ]
    )
    delta_exprs = {
        "price": "kink * unit_price",
        "price_offset": f"CAST(kink * position * unit_price AS {_WIDE_DECIMAL})",
        "open": "kink",
        "open_offset": "kink * position",
        "started": "int(kink = 1)",
    }
    endpoint_totals = add_running_totals(
        events, ["position", "kink", "line"], delta_exprs, ["product_nk"], tasks
    ).filter("kink = 0")
    cumulative_cost = f"CAST(position * CAST(price_before AS {MONEY}) AS {_WIDE_DECIMAL}) - CAST(price_offset_before AS {_WIDE_DECIMAL})"
    sale_columns = ("line", "order_qty", "line_subtotal")
    signed_totals = endpoint_totals.selectExpr(
        *sale_columns,
        "-side * (position * open_before - open_offset_before) AS units",
        f"if(side = 1, -({cumulative_cost}), {cumulative_cost}) AS cost",
        "if(side = 1, open_before - started_before, started_before) AS lots",
    )
    agg_exprs = (
        "sum(units) AS units",
        f"CAST(sum(cost) AS {MONEY_TOTAL}) AS cost",
        "sum(lots) AS lots",
    )
    return (
        signed_totals.repartition(tasks, "line")
        .groupBy(*sale_columns)
        .agg(*map(F.expr, agg_exprs))
    )
