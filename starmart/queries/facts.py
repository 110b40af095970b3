"""Fact table loads, each run in an empty warehouse. Surrogate keys are resolved to natural keys in the output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.corrections import repair_late_members
from starmart.plans.dimensions import catch_up_dimensions, refresh_dimensions
from starmart.plans.inventory import load_inventory_snapshots
from starmart.plans.keys import with_natural_keys
from starmart.plans.lifecycle import ORDER_LIFECYCLE, track_orders
from starmart.plans.purchases import append_purchases, load_purchases
from starmart.plans.sales import load_new_sales, load_sales
from starmart.queries.inputs import (
    create_empty_warehouse,
    create_warehouse_with_dimensions,
)
from starmart.queries.periods import RUN_DATE, RUN_DATES
from starmart.sources.extracts import Sources
from starmart.warehouse.catalog import Warehouse
from starmart.warehouse.schema import (
    CUSTOMER,
    INVENTORY,
    PRODUCT,
    PROMOTION,
    PURCHASES,
    SALES,
    Fact,
)


def fact_sales(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the sales fact table after a full load."""
    warehouse = _run_full_load(spark, source_folder, SALES, load_sales)
    return with_natural_keys(
        warehouse.read(SALES), warehouse, *SALES.dimensions
    ).selectExpr(
        "fact_sales_id",
        "sales_order_line_id",
        "sales_order_number",
        *SALES.date_keys,
        *(dimension.natural_key for dimension in SALES.dimensions),
        "order_qty",
        "unit_price",
        "unit_price_discount",
        "line_subtotal",
        "tax_amount_alloc",
        "freight_amount_alloc",
        "total_due_line",
        "standard_cost_amount",
        "gross_margin_amount",
        "shipping_days",
        "on_time_delivery",
    )


def sales_quarantine(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the order lines quarantined by a full sales load, each with its missing required columns."""
    warehouse = create_empty_warehouse(spark)
    load_sales(Sources(spark, source_folder), warehouse, RUN_DATE)
    return warehouse.read(SALES.quarantine).withColumn(
        "missing_columns", F.array_join("missing_columns", ", ")
    )


def fact_sales_fan_out(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the sales fact table with each order line fanned out to one row per offer on its product."""
    warehouse = _run_full_load(spark, source_folder, SALES, load_sales, fan_out=True)
    return with_natural_keys(
        warehouse.read(SALES), warehouse, PROMOTION, PRODUCT
    ).select(
        "fact_sales_id",
        "sales_order_line_id",
        "promotion_nk",
        "order_date_key",
        "product_nk",
        "order_qty",
        "line_subtotal",
        "total_due_line",
        "gross_margin_amount",
    )


def fact_sales_incremental(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the sales fact table after watermark-based incremental loads, with each row's dimension versions."""
    warehouse = _run_incremental_loads(
        Sources(spark, source_folder), SALES, load_new_sales
    )
    return with_natural_keys(
        warehouse.read(SALES), warehouse, PRODUCT, CUSTOMER
    ).select(
        "sales_order_line_id",
        "fact_sales_id",
        "load_date",
        "order_date_key",
        "product_valid_from",
        "customer_valid_from",
        "total_due_line",
        "standard_cost_amount",
        "gross_margin_amount",
    )


def fact_order_lifecycle(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the accumulating snapshot of orders after four runs, each using the latest customer extract."""
    sources = Sources(spark, source_folder)
    warehouse = create_empty_warehouse(spark)
    for run_date in RUN_DATES:
        track_orders(sources, warehouse, run_date, extract_date=RUN_DATE)
    return warehouse.read(ORDER_LIFECYCLE).drop("order_month")


def late_member_repair(spark: SparkSession, source_folder: str) -> DataFrame:
    """Load sales incrementally, then repair and return the rows with a late-arriving product or customer."""
    sources = Sources(spark, source_folder)
    warehouse = _run_incremental_loads(sources, SALES, load_new_sales)
    repairs = repair_late_members(sources, warehouse).select(
        "fact_sales_id", "product_repaired", "customer_repaired"
    )
    repaired_sales = warehouse.read(SALES).join(repairs, "fact_sales_id")
    return with_natural_keys(repaired_sales, warehouse, PRODUCT, CUSTOMER).select(
        "sales_order_line_id",
        "product_repaired",
        "customer_repaired",
        "product_valid_from",
        "customer_valid_from",
        "standard_cost_amount",
        "gross_margin_amount",
    )


def fact_purchases(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the purchases fact table after a full load."""
    warehouse = _run_full_load(spark, source_folder, PURCHASES, load_purchases)
    return with_natural_keys(
        warehouse.read(PURCHASES), warehouse, *PURCHASES.dimensions
    ).select(
        "fact_purchases_id",
        "purchase_order_line_id",
        "purchase_order_number",
        "order_date_key",
        "vendor_nk",
        "product_nk",
        "location_nk",
        "order_qty",
        "unit_price",
        "line_total",
    )


def fact_purchases_fan_out(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the purchases fact table with each order line fanned out to one row per location stocking its product."""
    warehouse = _run_full_load(
        spark, source_folder, PURCHASES, load_purchases, fan_out=True
    )
    return with_natural_keys(
        warehouse.read(PURCHASES), warehouse, *PURCHASES.dimensions
    ).select(
        "purchase_order_line_id",
        "location_nk",
        "order_date_key",
        "vendor_nk",
        "product_nk",
        "order_qty",
        "line_total",
    )


def fact_purchases_append(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the purchases fact table after incremental loads that append only new order lines."""
    warehouse = _run_incremental_loads(
        Sources(spark, source_folder), PURCHASES, append_purchases
    )
    return with_natural_keys(
        warehouse.read(PURCHASES), warehouse, *PURCHASES.dimensions
    ).select(
        "fact_purchases_id",
        "purchase_order_line_id",
        "load_date",
        "order_date_key",
        "vendor_nk",
        "product_nk",
        "product_valid_from",
        "location_nk",
        "line_total",
    )


def fact_inventory_snapshot(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the inventory snapshot fact table after backfilling every extract and reloading the latest one."""
    sources = Sources(spark, source_folder)
    warehouse = create_empty_warehouse(spark)
    catch_up_dimensions(sources, warehouse, INVENTORY.dimensions)
    snapshot_dates = sources.extract_dates("productinventory")
    load_inventory_snapshots(sources, warehouse, snapshot_dates, RUN_DATE)
    load_inventory_snapshots(sources, warehouse, snapshot_dates[-1:], RUN_DATE)
    return with_natural_keys(
        warehouse.read(INVENTORY), warehouse, *INVENTORY.dimensions
    ).select(
        "fact_inventory_snapshot_id",
        "snapshot_date_key",
        "product_nk",
        "product_valid_from",
        "location_nk",
        "quantity_on_hand",
    )


def _run_full_load(
    spark: SparkSession,
    source_folder: str,
    fact: Fact,
    load_fn: Callable,
    *,
    fan_out: bool = False,
) -> Warehouse:
    sources = Sources(spark, source_folder)
    warehouse = create_warehouse_with_dimensions(sources, fact.dimensions)
    load_fn(sources, warehouse, RUN_DATE, fan_out=fan_out)
    return warehouse


def _run_incremental_loads(
    sources: Sources, fact: Fact, load_fn: Callable
) -> Warehouse:
    warehouse = create_empty_warehouse(sources.spark)
    for run_date in RUN_DATES:
        refresh_dimensions(sources, warehouse, run_date, fact.dimensions)
        load_fn(sources, warehouse, run_date)
    return warehouse
