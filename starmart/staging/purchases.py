"""Staging of purchase order lines, before surrogate key lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.functions.dates import date_key
from starmart.functions.money import extended_amount
from starmart.operators.dedup import drop_exact_duplicates
from starmart.operators.joins import skew_join
from starmart.sources.extracts import Sources

LINE_ID = "purchase_order_line_id"

# Maps each required fact column to the staged columns it depends on.
REQUIRED_COLUMNS = {
    "order_date_key": ("order_date_key",),
    "order_qty": ("order_qty",),
    "unit_price": ("unit_price",),
    "line_total": ("order_qty", "unit_price"),
}
IS_COMPLETE = (
    "order_date_key IS NOT NULL AND order_qty IS NOT NULL AND unit_price IS NOT NULL"
)


def read_deduplicated_lines(sources: Sources) -> DataFrame:
    """Read purchase order lines with warehouse column names and drop exact duplicates."""
    raw_lines = sources.table("purchaseorderdetail").selectExpr(
        f"purchaseorderdetailid AS {LINE_ID}",
        "purchaseorderid",
        "productid AS product_nk",
        "orderqty AS order_qty",
        "unitprice AS unit_price",
    )
    return drop_exact_duplicates(raw_lines, LINE_ID)


def join_order_headers(lines: DataFrame, sources: Sources) -> DataFrame:
    """Inner join lines to their headers, adding the order number, date, vendor and line total.

    Required columns may still be null.
    """
    headers = sources.table("purchaseorderheader").withColumn(
        "order_date_key", date_key("orderdate")
    )
    orders = headers.selectExpr(
        "purchaseorderid",
        "string(purchaseorderid) AS purchase_order_number",
        "orderdate AS ordered_at",
        "order_date_key",
        "vendorid AS vendor_nk",
    )
    return skew_join(lines, orders, "purchaseorderid").withColumn(
        "line_total", extended_amount("order_qty", "unit_price")
    )


def build_fact_lines(sources: Sources) -> DataFrame:
    """Build the lines of the purchases fact, excluding those with nulls in required columns."""
    return join_order_headers(read_deduplicated_lines(sources), sources).filter(
        IS_COMPLETE
    )
