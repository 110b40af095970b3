"""Monthly KPI queries: exact aggregates, SQL views, incremental refreshes and approximations."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.purchases import load_purchases
from starmart.plans.sales import append_landed_sales, load_sales
from starmart.plans.summaries import refresh_monthly_sales
from starmart.queries.inputs import (
    create_empty_warehouse,
    generate_scratch_namespace,
    build_source_star,
    create_warehouse_with_dimensions,
)
from starmart.queries.periods import RUN_DATE, RUN_DATES
from starmart.reports import estimates, kpis
from starmart.runtime import run_concurrently, union_all
from starmart.sources.extracts import Sources
from starmart.warehouse.catalog import Warehouse
from starmart.warehouse.schema import PRODUCT, TERRITORY


def kpi_sales_revenue(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return monthly total revenue, net sales, gross margin and margin rate."""
    return kpis.SALES_REVENUE.compute(build_source_star(spark, source_folder))


def kpi_units_sold(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return monthly units sold, net of returns."""
    return kpis.UNITS_SOLD.compute(build_source_star(spark, source_folder))


def kpi_aov(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the monthly average order value: total due divided by the count of distinct order numbers."""
    return kpis.AVERAGE_ORDER_VALUE.compute(build_source_star(spark, source_folder))


def kpi_avg_discount(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the monthly average discount, weighted by each order line's amount after discount."""
    return kpis.AVERAGE_DISCOUNT.compute(build_source_star(spark, source_folder))


def kpi_shipping_days(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the monthly average days from order to shipment for shipped order lines."""
    return kpis.SHIPPING_DAYS.compute(build_source_star(spark, source_folder))


def kpi_on_time_delivery(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the monthly share of order lines shipped by their due time. Unshipped lines count as late."""
    return kpis.ON_TIME_DELIVERY.compute(build_source_star(spark, source_folder))


def kpi_revenue_by_territory(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return monthly revenue by territory name. Sales without a territory are grouped under null."""
    return kpis.REVENUE_BY_TERRITORY.compute(build_source_star(spark, source_folder))


def kpi_total_purchases(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the total monthly cost of purchases."""
    return kpis.TOTAL_PURCHASES.compute(build_source_star(spark, source_folder))


def kpi_sales_scorecard(spark: SparkSession, source_folder: str) -> DataFrame:
    """Compute all nine monthly sales measures in a single pass over the sales data."""
    return kpis.SALES_SCORECARD.compute(build_source_star(spark, source_folder))


def kpi_sql_views(spark: SparkSession, source_folder: str) -> DataFrame:
    """Load the KPI input tables, publish the eight views over them, and return the monthly scorecard."""
    sources = Sources(spark, source_folder)
    warehouse = create_warehouse_with_dimensions(sources, [PRODUCT, TERRITORY])
    run_concurrently(
        spark,
        *(
            partial(load, sources, warehouse, RUN_DATE)
            for load in (load_sales, load_purchases)
        ),
    )
    namespaced_warehouse = Warehouse(
        spark, warehouse.location, generate_scratch_namespace()
    )
    kpis.publish_kpi_views(namespaced_warehouse)
    return kpis.read_monthly_scorecard(spark, namespaced_warehouse.namespace)


def kpi_incremental_refresh(spark: SparkSession, source_folder: str) -> DataFrame:
    """Refresh the monthly sales summary incrementally and return the updated rows for the months each run changed.

    No dimensions are loaded because the summary doesn't depend on any.
    """
    sources = Sources(spark, source_folder)
    warehouse = create_empty_warehouse(spark)
    refresh_dfs = []
    for load_date in RUN_DATES:
        append_landed_sales(sources.landed_through(load_date), warehouse, RUN_DATE)
        refresh_dfs.append(
            refresh_monthly_sales(warehouse).selectExpr(
                f"DATE '{load_date}' AS load_date", "*"
            )
        )
    return union_all(refresh_dfs).selectExpr(
        "load_date",
        "int(order_month div 100) AS year",
        "order_month % 100 AS month",
        "new_lines",
        "total_revenue",
        "net_sales",
        "units_sold",
        "order_count",
    )


def kpi_aov_approx(spark: SparkSession, source_folder: str) -> DataFrame:
    """Estimate the monthly average order value using an approximate distinct count of orders."""
    return estimates.approximate_order_value(build_source_star(spark, source_folder))


def active_customers_approx(spark: SparkSession, source_folder: str) -> DataFrame:
    """Estimate active customers by territory, year and month, plus a grand total, by rolling up stored sketches."""
    warehouse = create_empty_warehouse(spark)
    estimates.store_customer_sketches(
        build_source_star(spark, source_folder), warehouse
    )
    return estimates.estimate_active_customers(warehouse)


def order_value_percentiles(spark: SparkSession, source_folder: str) -> DataFrame:
    """Estimate the monthly median, 90th and 99th percentiles of order value."""
    return estimates.order_value_percentiles(build_source_star(spark, source_folder))


def frequent_products(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the products that account for at least 1% of a month's sales order lines."""
    return estimates.frequent_products(build_source_star(spark, source_folder))
