"""Sales channel and salesperson performance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_from_key, year_from_key
from starmart.functions.money import ratio, sum_money
from starmart.operators.ordering import add_rank_and_total
from starmart.reports.star import Star
from starmart.runtime import checkpoint
from starmart.warehouse.schema import CREDIT_CARD, CUSTOMER, EMPLOYEE, STORE, TERRITORY


def channel_cube(star: Star) -> DataFrame:
    """Build a cube of net sales and distinct order counts by territory group, customer type and card type.

    ``rolled_up`` is the grouping ID: those columns contribute 4, 2 and 1 respectively when rolled up.
    Nearly all order numbers occur in a single cube cell, so their counts are additive and can be
    pre-aggregated. Only those spanning multiple cells need a distinct count across the eight grouping sets.
    """
    orders = (
        star.sales()
        .groupBy(
            "sales_order_number", "territory_key", "customer_key", "credit_card_key"
        )
        .agg(F.sum("line_subtotal").alias("net_sales"))
    )
    channel_attributes = {
        TERRITORY: "territory_group",
        CUSTOMER: "customer_type",
        CREDIT_CARD: "card_type",
    }
    for dimension, attribute in channel_attributes.items():
        orders = star.describe(orders, dimension, attribute)
    cube_columns = list(channel_attributes.values())
    # Aggregate first so each window partition has one row per cell, even if many orders share an order number.
    cell_totals = (
        orders.groupBy(*cube_columns, "sales_order_number")
        .agg(F.sum("net_sales").alias("net_sales"))
        .selectExpr(
            "*", "count(*) OVER (PARTITION BY sales_order_number) = 1 AS in_one_cell"
        )
        .groupBy(
            *cube_columns,
            F.expr("if(in_one_cell, NULL, sales_order_number) AS shared_number"),
        )
        .agg(
            F.sum("net_sales").alias("net_sales"),
            F.expr(
                "count(sales_order_number) FILTER (WHERE in_one_cell) AS own_numbers"
            ),
        )
    )
    return (
        cell_totals.cube(*cube_columns)
        .agg(
            F.expr("int(grouping_id()) AS rolled_up"),
            sum_money("net_sales").alias("net_sales"),
            F.expr("sum(own_numbers) + count(DISTINCT shared_number) AS order_count"),
        )
        .select("rolled_up", *cube_columns, "net_sales", "order_count")
    )


def salesperson_ranking(star: Star) -> DataFrame:
    """Rank salespeople by quarterly net sales, with order count, store count and sales share. Ties share a rank."""
    employee_sales = star.known(
        star.sales("store_key").filter("employee_key IS NOT NULL"), EMPLOYEE
    )
    quarterly_sales = (
        star.describe(employee_sales, STORE, "store_nk")
        .groupBy(
            year_from_key("order_date_key"),
            F.quarter(date_from_key("order_date_key")).alias("quarter"),
            "employee_nk",
        )
        .agg(
            F.sum("line_subtotal").alias("net_sales"),
            F.count_distinct("sales_order_number").alias("order_count"),
            F.count_distinct("store_nk").alias("store_count"),
        )
    )
    ranked = add_rank_and_total(
        checkpoint(quarterly_sales), "net_sales", ["year", "quarter"]
    )
    sales_share = ratio("net_sales", "net_sales_total", otherwise=0)
    return ranked.select(
        *quarterly_sales.columns, "place", sales_share.alias("sales_share")
    )
