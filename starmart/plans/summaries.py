"""Monthly summary table, refreshed incrementally from the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import MONEY_TOTAL
from starmart.warehouse.catalog import Warehouse
from starmart.warehouse.schema import SALES, Table

MONTHLY_SALES = Table(
    name="monthly_sales",
    columns={
        "order_month": "int",
        "line_count": "bigint",
        "total_revenue": MONEY_TOTAL,
        "net_sales": MONEY_TOTAL,
        "units_sold": "bigint",
        "order_count": "bigint",
    },
    partition="order_month",
)


def refresh_monthly_sales(warehouse: Warehouse) -> DataFrame:
    """Recompute the months whose facts changed since the last refresh, and return their new rows.

    Changed months are detected from the fact table's folder names alone. Recomputing a whole month keeps
    its distinct order count exact, handles both corrections and appends, and avoids double counting.
    The ``new_lines`` column is the change in each month's ``line_count``.
    """
    facts = warehouse.table(SALES)
    summary = warehouse.table(MONTHLY_SALES)
    latest_folders = {
        str(month): max(folders) for month, folders in facts.partitions().items()
    }
    processed_folders = summary.marks.get("newest_folders", {})
    months = {
        int(month)
        for month in {*latest_folders, *processed_folders}
        if latest_folders.get(month) != processed_folders.get(month)
    }
    previous_counts = summary.read(months).selectExpr(
        "order_month", "line_count AS lines_before"
    )
    if months:
        totals = (
            facts.read(months)
            .groupBy("order_month")
            .agg(
                F.count("*").alias("line_count"),
                F.sum("total_due_line").alias("total_revenue"),
                F.sum("line_subtotal").alias("net_sales"),
                F.sum("order_qty").alias("units_sold"),
                F.count_distinct("sales_order_number").alias("order_count"),
            )
        )
        batch = summary.stage(totals.repartition(len(months), "order_month"))
        summary.replace_partitions(batch, months, newest_folders=latest_folders)
    refreshed = summary.read(months).join(previous_counts, "order_month", "left")
    return refreshed.selectExpr(
        *MONTHLY_SALES.columns, "line_count - coalesce(lines_before, 0) AS new_lines"
    )
