"""Staging of sales order lines, headers and measures, before surrogate key lookup.

Functions that take ``sources`` expect it to be filtered to a single extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_key, elapsed_days
from starmart.functions.money import (
    MONEY,
    extended_amount,
    net_amount,
    prorate,
    add_prorated_amounts,
)
from starmart.operators.dedup import (
    IdRanges,
    drop_exact_duplicates,
    filter_by_id_ranges,
)
from starmart.operators.joins import lookup, force_shuffle_join, skew_join
from starmart.sources.extracts import Sources

LINE_ID = "sales_order_line_id"
ORDER_ID = "sales_order_id"

# Maps each required fact column to the staged columns it depends on.
MANDATORY = {
    "order_date_key": ("order_date_key",),
    "order_qty": ("order_qty",),
    "unit_price": ("unit_price",),
    "unit_price_discount": ("unit_price_discount",),
    "line_subtotal": ("order_qty", "unit_price", "unit_price_discount"),
}
IS_PRICED = "order_qty IS NOT NULL AND unit_price IS NOT NULL AND unit_price_discount IS NOT NULL"
IS_COMPLETE = f"order_date_key IS NOT NULL AND {IS_PRICED}"


def filter_lines_above_watermark(sources: Sources, watermark: int | None) -> Sources:
    """Return ``sources`` filtered to line ids above ``watermark``. The predicate is pushed down to the scan."""
    if watermark is None:
        return sources
    new_lines = sources.table("salesorderdetail").filter(
        f"salesorderdetailid > {watermark:d}"
    )
    return sources.with_table("salesorderdetail", new_lines)


def filter_orders_to_batch(
    sources: Sources, order_id_ranges: IdRanges | None
) -> Sources:
    """Return ``sources`` with only the headers its lines reference, given those lines' order id ranges.

    This lets a small batch skip most header files and run the lookups on only its own orders.
    """
    batch_order_ids = (
        sources.table("salesorderdetail").select("salesorderid").distinct()
    )
    headers_in_range = filter_by_id_ranges(
        sources.table("salesorderheader"), "salesorderid", order_id_ranges
    )
    return sources.with_table(
        "salesorderheader",
        headers_in_range.join(batch_order_ids, "salesorderid", "left_semi"),
    )


def prune_order_headers(sources: Sources, order_id_ranges: IdRanges | None) -> Sources:
    """Return ``sources`` with no more headers than lines, keeping every header that a line references.

    Semi-joining to the batch shuffles all headers in range, which pays off only if it removes most of them.
    """
    headers_in_range = filter_by_id_ranges(
        sources.table("salesorderheader"), "salesorderid", order_id_ranges
    )
    if headers_in_range.count() <= sources.table("salesorderdetail").count():
        return sources.with_table("salesorderheader", headers_in_range)
    return filter_orders_to_batch(sources, order_id_ranges)


def read_raw_lines(sources: Sources) -> DataFrame:
    """Read order lines with warehouse column names, without deduplicating them."""
    return sources.table("salesorderdetail").selectExpr(
        f"salesorderdetailid AS {LINE_ID}",
        f"salesorderid AS {ORDER_ID}",
        "productid AS product_nk",
        "orderqty AS order_qty",
        "unitprice AS unit_price",
        "unitpricediscount AS unit_price_discount",
        "linetotal AS source_amount",
        "landedat AS landed_at",
    )


def read_deduplicated_lines(sources: Sources) -> DataFrame:
    """Read order lines and drop exact duplicates."""
    return drop_exact_duplicates(read_raw_lines(sources), LINE_ID)


def read_orders(sources: Sources) -> DataFrame:
    """Read order headers with warehouse column names, adding date keys and delivery measures."""
    derived_columns = {
        "order_date_key": date_key("orderdate"),
        "due_date_key": date_key("duedate"),
        "ship_date_key": date_key("shipdate"),
        "shipping_days": elapsed_days("orderdate", "shipdate"),
    }
    headers = sources.table("salesorderheader").withColumns(derived_columns)
    return headers.selectExpr(
        f"salesorderid AS {ORDER_ID}",
        "salesordernumber AS sales_order_number",
        "orderdate AS ordered_at",
        *derived_columns,
        "shipdate <= duedate AS on_time_delivery",
        "customerid AS customer_nk",
        "territoryid AS territory_nk",
        "salespersonid AS employee_nk",
        "shipmethodid AS ship_method_nk",
        "creditcardid AS credit_card_nk",
        "subtotal AS order_subtotal",
        "taxamt AS order_tax",
        "freight AS order_freight",
    )


def read_customers(sources: Sources) -> DataFrame:
    """Read each customer's ``customer_nk`` and ``store_nk`` from the extract."""
    return sources.table("salescustomer").selectExpr(
        "customerid AS customer_nk", "storeid AS store_nk"
    )


def join_order_headers(
    lines: DataFrame, sources: Sources, *, with_store: bool = False
) -> DataFrame:
    """Inner join lines to their order headers, keeping only orders whose customer is in the extract."""
    if with_store:
        matched_orders = force_shuffle_join(
            skew_join(read_orders(sources), read_customers(sources), "customer_nk")
        )
    else:
        matched_orders = skew_join(
            read_orders(sources), read_customers(sources), "customer_nk", "left_semi"
        )
    return skew_join(lines, matched_orders, ORDER_ID)


def build_order_lines(sources: Sources) -> DataFrame:
    """Build a load's candidate lines, deduplicated and joined to their headers. Required columns may still be null."""
    return join_order_headers(read_deduplicated_lines(sources), sources)


def priced_lines(sources: Sources, *, with_store: bool = False) -> DataFrame:
    """Build the lines of the sales fact, with their amounts and optionally their customer's store."""
    return with_amounts(
        join_order_headers(
            read_deduplicated_lines(sources), sources, with_store=with_store
        ).filter(IS_COMPLETE)
    )


def read_product_offers(sources: Sources) -> DataFrame:
    """Read all ``product_nk`` and ``offer_id`` pairs. ``promotion_nk`` is null if the offer isn't in the extract."""
    pairs = sources.table("specialofferproduct").selectExpr(
        "productid AS product_nk", "specialofferid AS offer_id"
    )
    offers = sources.table("codelist", "specialoffer").selectExpr("codeid AS offer_id")
    return lookup(pairs, offers, "offer_id", "offer_id AS promotion_nk")


def get_first_offer_per_product(sources: Sources) -> DataFrame:
    """Return each product's lowest offer id among the offers in the extract.

    This is a convention, because order lines don't record which offer applied.
    """
    return (
        read_product_offers(sources)
        .groupBy("product_nk")
        .agg(F.expr("min(promotion_nk) AS promotion_nk"))
    )


def with_amounts(lines: DataFrame) -> DataFrame:
    """Add each line's net amount, prorated tax and freight, and total due.

    Proration uses the header's stored subtotal, not the sum of the lines, and rounding remainders aren't
    redistributed. The total due is rounded once, so it may differ from the sum of its rounded components.
    """
    with_subtotal = lines.withColumn(
        "line_subtotal", net_amount("order_qty", "unit_price", "unit_price_discount")
    )
    return with_subtotal.withColumns(
        {
            "tax_amount_alloc": prorate("order_tax", "line_subtotal", "order_subtotal"),
            "freight_amount_alloc": prorate(
                "order_freight", "line_subtotal", "order_subtotal"
            ),
            "total_due_line": add_prorated_amounts(
                "line_subtotal", "order_subtotal", "order_tax", "order_freight"
            ),
        }
    )


def with_margin(lines: DataFrame) -> DataFrame:
    """Add cost and gross margin from the ``standard_cost`` column, treating a null cost as 0."""
    with_costs = lines.withColumn(
        "standard_cost_amount",
        extended_amount("order_qty", "coalesce(standard_cost, 0)"),
    )
    return with_costs.withColumn(
        "gross_margin_amount",
        F.expr(f"CAST(line_subtotal - standard_cost_amount AS {MONEY})"),
    )


def read_unit_costs(sources: Sources) -> DataFrame:
    """Read ``standard_cost`` per ``product_nk`` from the extract."""
    return sources.table("product").selectExpr(
        "productid AS product_nk", "standardcost AS standard_cost"
    )


def with_extract_margin(lines: DataFrame, sources: Sources) -> DataFrame:
    """Join the extract's unit costs and apply ``with_margin``."""
    return with_margin(skew_join(lines, read_unit_costs(sources), "product_nk", "left"))
