"""Join the order line and order header streams, where either side may arrive arbitrarily late.

With no watermark to bound the delay, Spark's stream-stream join would keep every line in state
indefinitely. Instead, each line is buffered in a queryable table only until its header arrives.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.money import MONEY
from starmart.operators.dedup import (
    drop_exact_duplicates,
    compute_id_ranges,
    filter_by_id_ranges,
)
from starmart.operators.joins import skew_join
from starmart.runtime import checkpoint, run_concurrently, union_all
from starmart.sources.extracts import Sources
from starmart.staging import sales
from starmart.staging.sales import LINE_ID, ORDER_ID
from starmart.streaming.landing import LandingZone, is_batch_committed, filter_new_rows
from starmart.warehouse.catalog import Warehouse
from starmart.warehouse.schema import Table

MATCHED_LINES = Table(
    name="matched_lines",
    columns={
        LINE_ID: "bigint",
        ORDER_ID: "bigint",
        "sales_order_number": "string",
        "order_date_key": "int",
        "total_due_line": MONEY,
    },
    sort_by=(LINE_ID,),
)
PENDING_LINES = Table(
    name="waiting_lines",
    columns={
        LINE_ID: "bigint",
        ORDER_ID: "bigint",
        "order_qty": "int",
        "unit_price": MONEY,
        "unit_price_discount": "decimal(18,6)",
    },
)
ARRIVED_ORDERS = Table(
    name="arrived_orders",
    columns={
        ORDER_ID: "bigint",
        "sales_order_number": "string",
        "order_date_key": "int",
        "order_subtotal": MONEY,
        "order_tax": MONEY,
        "order_freight": MONEY,
    },
    sort_by=(ORDER_ID,),
)


def stream_order_lines(landing: LandingZone, warehouse: Warehouse) -> StreamingQuery:
    """Buffer each line in ``PENDING_LINES`` until its header arrives, then append it to ``MATCHED_LINES``."""
    stream_df = union_all(
        landing.stream(warehouse.spark, table)
        for table in ("salesorderdetail", "salesorderheader")
    )
    return landing.start(
        stream_df,
        warehouse,
        MATCHED_LINES.name,
        partial(_match_lines_to_orders, landing, warehouse),
    )


def read_line_status(warehouse: Warehouse) -> DataFrame:
    """Return every received line with its status: 'matched' (with order details) or 'waiting'."""
    lines_df = union_all(
        warehouse.read(table).selectExpr("*", f"'{status}' AS status")
        for status, table in (("matched", MATCHED_LINES), ("waiting", PENDING_LINES))
    )
    return lines_df.selectExpr(
        LINE_ID,
        f"{ORDER_ID} AS salesorderid",
        "status",
        "sales_order_number",
        "order_date_key",
        "total_due_line",
    )


def _match_lines_to_orders(
    landing: LandingZone, warehouse: Warehouse, batch_df: DataFrame, batch_id: int
) -> None:
    matched_table, pending_table, orders_table = map(
        warehouse.table, (MATCHED_LINES, PENDING_LINES, ARRIVED_ORDERS)
    )
    sources = (
        Sources(warehouse.spark, landing.folder)
        .with_table(
            "salesorderdetail", batch_df.filter("salesorderdetailid IS NOT NULL")
        )
        .with_table("salesorderheader", batch_df.filter("salesorderdetailid IS NULL"))
    )
    new_lines_df = pending_table.conform(sales.read_raw_lines(sources))
    new_orders_df = orders_table.conform(sales.read_orders(sources))

    # Pending lines can only match new orders, so read stored orders only for the new lines' ID ranges.
    id_ranges = compute_id_ranges(new_lines_df, LINE_ID, ORDER_ID)
    stored_orders_df = filter_by_id_ranges(
        orders_table.read(), ORDER_ID, id_ranges.get(ORDER_ID)
    )
    orders_df = drop_exact_duplicates(
        new_orders_df.unionByName(stored_orders_df), ORDER_ID
    ).selectExpr("*", "true AS has_order")
    lines_df = drop_exact_duplicates(
        filter_new_rows(
            new_lines_df, matched_table, id_ranges.get(LINE_ID)
        ).unionByName(pending_table.read()),
        LINE_ID,
    )
    joined_df = checkpoint(skew_join(lines_df, orders_df, ORDER_ID, "left"))

    matched_batch, orders_batch, pending_batch = run_concurrently(
        warehouse.spark,
        partial(matched_table.stage, sales.with_amounts(joined_df.filter("has_order"))),
        partial(orders_table.stage, new_orders_df),
        partial(pending_table.stage, joined_df.filter("has_order IS NULL")),
    )
    # Update the pending table last so that no lines are lost if the job fails between commits.
    for table, staged_batch in (
        (matched_table, matched_batch),
        (orders_table, orders_batch),
    ):
        if not is_batch_committed(table, batch_id):
            table.append(staged_batch, stream_batch=batch_id)
    pending_table.replace(pending_batch)
