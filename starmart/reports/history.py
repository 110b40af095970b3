"""Sales reports that compare dimension attributes as of the order date with their current values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_from_key, month_from_key, year_from_key
from starmart.functions.money import sum_money
from starmart.operators.joins import lookup_as_of
from starmart.reports.star import Star
from starmart.warehouse.schema import CUSTOMER, PRODUCT, Dimension


def margin_as_of_order(star: Star) -> DataFrame:
    """Return monthly margin at both the order-date and current product cost, treating unknown costs as 0.

    ``restated_lines`` counts the lines for which the two costs differ.
    """
    daily_sales = _daily_sales_with_historical_and_current_value(
        star, PRODUCT, "standard_cost"
    )
    return (
        daily_sales.selectExpr(
            "*",
            "coalesce(value_then, 0) AS cost_then",
            "coalesce(value_now, 0) AS cost_now",
        )
        .groupBy(year_from_key("order_date_key"), month_from_key("order_date_key"))
        .agg(
            sum_money("net_sales").alias("net_sales"),
            sum_money("net_sales - units * cost_then").alias("margin_at_order"),
            sum_money("net_sales - units * cost_now").alias("margin_at_current"),
            F.expr("sum(if(cost_then != cost_now, line_count, 0)) AS restated_lines"),
        )
    )


def revenue_by_customer_history(star: Star) -> DataFrame:
    """Return yearly customer count and net sales by order-date and current customer territory (0 becomes null)."""
    return (
        _daily_sales_with_historical_and_current_value(
            star, CUSTOMER, "nullif(territory_nk, 0)"
        )
        .filter("has_history")
        .groupBy(
            year_from_key("order_date_key"),
            F.expr("value_then AS territory_then"),
            F.expr("value_now AS territory_now"),
        )
        .agg(
            F.count_distinct("customer_nk").alias("customer_count"),
            sum_money("net_sales").alias("net_sales"),
        )
    )


def _daily_sales_with_historical_and_current_value(
    star: Star, dimension: Dimension, value_expr: str
) -> DataFrame:
    """Return daily sales per dimension member, with ``value_expr`` from both the order-date and current versions.

    History starts with the initial load, so earlier orders use the first version.
    """
    daily_sales = (
        star.sales()
        .groupBy(dimension.key, "order_date_key")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("order_qty").alias("units"),
            F.sum("line_subtotal").alias("net_sales"),
        )
        .withColumn("order_date", date_from_key("order_date_key"))
    )
    versions = star.history(dimension).selectExpr(
        "*",
        f"{value_expr} AS value_then",
        f"max(if(is_current, {value_expr}, NULL)) OVER (PARTITION BY {dimension.natural_key}) AS value_now",
        "true AS has_history",
    )
    return lookup_as_of(
        star.identify(daily_sales, dimension),
        versions,
        dimension.natural_key,
        "order_date",
        ["value_then", "value_now", "has_history"],
        backdate_first=True,
    )
