"""Reconciliation audits for the order lines and amounts in the fact loads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import month_from_key, year_from_key
from starmart.functions.money import MONEY_TOTAL, ratio, sum_money
from starmart.operators.joins import lookup, skew_join
from starmart.sources.extracts import Sources
from starmart.staging import purchases, sales, stock
from starmart.staging.sales import LINE_ID, ORDER_ID
from starmart.warehouse.schema import PURCHASES, SALES, Fact

# Residual name -> (header amount column, line amount column that should sum to it).
_RESIDUALS = {
    "subtotal_residual": ("order_subtotal", "line_subtotal"),
    "tax_residual": ("order_tax", "tax_amount_alloc"),
    "freight_residual": ("order_freight", "freight_amount_alloc"),
}


def reconcile_lines(sources: Sources, run_date: date) -> DataFrame:
    """Reconcile all raw sales rows by landing month and outcome: 'loaded' or the first rejection reason.

    The reasons are 'copy', 'no_header', 'no_customer', 'undated' and 'incomplete'.
    """
    extract = sources.on(run_date)
    orders = lookup(
        sales.read_orders(extract),
        sales.read_customers(extract),
        "customer_nk",
        "true AS has_customer",
    )
    order_outcome_sql = """CASE WHEN has_customer IS NULL THEN 'no_customer'
                            WHEN order_date_key IS NULL THEN 'undated'
                            ELSE 'loaded' END AS order_outcome"""
    raw_lines = sales.read_raw_lines(extract).selectExpr(
        LINE_ID,
        ORDER_ID,
        "year(landed_at) AS year",
        "month(landed_at) AS month",
        f"{sales.IS_PRICED} AS is_priced",
        "order_qty",
        "source_amount",
    )
    lines = lookup(
        raw_lines.groupBy(*raw_lines.columns).count(),
        orders,
        ORDER_ID,
        order_outcome_sql,
    )
    line_outcome_sql = """CASE WHEN order_outcome IS NULL THEN 'no_header'
                      WHEN order_outcome = 'loaded' AND NOT is_priced THEN 'incomplete'
                      ELSE order_outcome END"""
    return (
        lines.selectExpr(
            "*",
            f"stack(2, {line_outcome_sql}, 1L, 'copy', count - 1) AS (outcome, times)",
        )
        .filter("times > 0")
        .groupBy("year", "month", "outcome")
        .agg(
            F.sum("times").alias("line_count"),
            F.expr("coalesce(sum(times * order_qty), 0) AS units"),
            sum_money("times * source_amount").alias("source_amount"),
        )
    )


def allocation_residuals(sources: Sources, run_date: date) -> DataFrame:
    """Return residuals for orders whose loaded lines don't sum to the header's subtotal, tax or freight."""
    residuals = (
        F.expr(
            f"CAST(coalesce(max({header_col}), 0) - sum({line_col}) AS {MONEY_TOTAL}) AS {name}"
        )
        for name, (header_col, line_col) in _RESIDUALS.items()
    )
    return (
        sales.priced_lines(sources.on(run_date))
        .groupBy(F.expr(f"{ORDER_ID} AS salesorderid"))
        .agg(F.count("*").alias("line_count"), *residuals)
        .filter(" OR ".join(f"{name} != 0" for name in _RESIDUALS))
    )


def fan_out_inflation(sources: Sources, run_date: date) -> DataFrame:
    """Measure how much loading with ``fan_out`` would inflate row counts and amounts, by fact and month.

    Multiplies each product's totals by its number of offers or locations instead of duplicating rows.
    """
    extract = sources.on(run_date)
    sales_inflation = _measure_fan_out_inflation(
        SALES,
        sales.priced_lines(extract),
        "line_subtotal",
        sales.read_product_offers(extract),
    )
    return sales_inflation.unionByName(
        _measure_fan_out_inflation(
            PURCHASES,
            purchases.build_fact_lines(extract),
            "line_total",
            stock.read_stock_levels(extract),
        )
    )


def _measure_fan_out_inflation(
    fact: Fact, lines: DataFrame, amount_col: str, fan_out_rows: DataFrame
) -> DataFrame:
    product_totals = lines.groupBy(
        "product_nk", year_from_key("order_date_key"), month_from_key("order_date_key")
    ).agg(F.count("*").alias("line_count"), F.sum(amount_col).alias("amount"))
    return (
        skew_join(
            product_totals,
            fan_out_rows.groupBy("product_nk").count(),
            "product_nk",
            "left",
        )
        .groupBy(F.lit(fact.name).alias("table_name"), "year", "month")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.expr("sum(line_count * coalesce(count, 1)) AS fanned_count"),
            sum_money("amount").alias("amount"),
            sum_money("amount * coalesce(count, 1)").alias("fanned_amount"),
        )
        .withColumn("inflation", ratio("fanned_amount", "amount"))
    )
