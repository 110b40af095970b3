"""Approximate reports built on fixed-size sketches with a small, known error."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import month_from_key, year_from_key
from starmart.functions.money import ratio
from starmart.reports.star import Star
from starmart.warehouse.catalog import Warehouse
from starmart.warehouse.schema import CUSTOMER, PRODUCT, TERRITORY, Table

# 2**14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB.
_HLL_LG_CONFIG_K = 14
# A percentile's relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
# The error in a product's count is less than the month's line count divided by this value.
_MAX_TRACKED_PRODUCTS = 5000

CUSTOMER_SKETCHES = Table(
    name="customer_sketches",
    columns={
        "territory_nk": "bigint",
        "year": "int",
        "month": "int",
        "line_count": "bigint",
        "customers": "binary",
    },
)


def approximate_order_value(star: Star) -> DataFrame:
    """Estimate monthly average order value as exact revenue divided by the approximate distinct order count."""
    return (
        star.sales()
        .groupBy(year_from_key("order_date_key"), month_from_key("order_date_key"))
        .agg(
            F.sum("total_due_line").alias("total_revenue"),
            F.hll_sketch_estimate(_build_distinct_sketch("sales_order_number")).alias(
                "order_count"
            ),
        )
        .withColumn("avg_order_value", ratio("total_revenue", "order_count"))
    )


def store_customer_sketches(star: Star, warehouse: Warehouse) -> None:
    """Store the line count and a mergeable HLL sketch of known customers with sales, per territory and month."""
    grouped_sales = star.sales().groupBy(
        "customer_key",
        "territory_key",
        year_from_key("order_date_key"),
        month_from_key("order_date_key"),
    )
    sketches = (
        star.describe(
            star.known(grouped_sales.count(), CUSTOMER), TERRITORY, "territory_nk"
        )
        .groupBy("territory_nk", "year", "month")
        .agg(
            F.sum("count").alias("line_count"),
            _build_distinct_sketch("customer_nk").alias("customers"),
        )
    )
    table = warehouse.table(CUSTOMER_SKETCHES)
    table.replace(table.stage(sketches))


def estimate_active_customers(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct customers from the stored sketches, rolled up by territory, year and month.

    ``depth`` is the number of columns that a row is grouped by.
    """
    rollup_columns = ("territory_nk", "year", "month")
    return (
        warehouse.read(CUSTOMER_SKETCHES)
        .rollup(*rollup_columns)
        .agg(
            F.expr(f"{len(rollup_columns)} - bit_count(grouping_id()) AS depth"),
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customer_count"),
        )
        .select("depth", *rollup_columns, "line_count", "customer_count")
    )


def order_value_percentiles(star: Star) -> DataFrame:
    """Return the order count and approximate median, 90th and 99th percentile order values per month."""
    orders = (
        star.sales()
        .filter("sales_order_number IS NOT NULL")
        .groupBy(
            year_from_key("order_date_key"),
            month_from_key("order_date_key"),
            "sales_order_number",
        )
        .agg(F.sum("total_due_line").alias("order_value"))
    )
    monthly = orders.groupBy("year", "month").agg(
        F.count("*").alias("order_count"),
        F.percentile_approx(
            "order_value", [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY
        ).alias("p"),
    )
    return monthly.selectExpr(
        "year", "month", "order_count", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
    )


def frequent_products(star: Star, min_share: float = 0.01) -> DataFrame:
    """Find products with at least ``min_share`` of a month's lines, using one bounded top-k sketch per month.

    Counts are approximate. To avoid false negatives, products slightly below the threshold may be included.
    """
    adjusted_min_share = min_share - 2 / _MAX_TRACKED_PRODUCTS
    if adjusted_min_share < 2 / _MAX_TRACKED_PRODUCTS:
        raise ValueError(
            f"A share of {min_share} is too small to tell from the sketch's error"
        )
    monthly = (
        star.known(star.sales(), PRODUCT)
        .groupBy(year_from_key("order_date_key"), month_from_key("order_date_key"))
        .agg(
            F.count("*").alias("month_lines"),
            F.expr(
                f"approx_top_k(product_nk, {ceil(2 / adjusted_min_share)}, {_MAX_TRACKED_PRODUCTS}) AS leaders"
            ),
        )
    )
    return (
        monthly.selectExpr(
            "year",
            "month",
            "month_lines",
            "inline(leaders) AS (product_nk, line_count)",
        )
        .filter(F.col("line_count") >= F.col("month_lines") * adjusted_min_share)
        .select("year", "month", "product_nk", "month_lines", "line_count")
    )


def _build_distinct_sketch(column: str) -> Column:
    """Build an HLL sketch of a column, hashing values first because the sketch would ignore empty strings."""
    return F.expr(
        f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {_HLL_LG_CONFIG_K})"
    )
