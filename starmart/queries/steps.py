"""Individual fact load steps, each run in isolation so that its output can be inspected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.audits.watermarks import trace_watermark
from starmart.operators.dedup import find_new_rows
from starmart.operators.ordering import number_rows
from starmart.plans.dimensions import catch_up_dimensions
from starmart.plans.keys import with_natural_keys, with_surrogate_keys
from starmart.plans.purchases import append_purchases, load_purchases
from starmart.plans.sales import resolve_lines
from starmart.queries.inputs import create_empty_warehouse, build_source_star
from starmart.queries.periods import PREVIOUS_RUN_DATE, RUN_DATE, RUN_DATES
from starmart.sources.extracts import Sources
from starmart.staging import purchases, sales
from starmart.warehouse.catalog import Warehouse
from starmart.warehouse.control import read_watermark
from starmart.warehouse.schema import PRODUCT, PURCHASES, SALES


def watermark_advance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the batch size and watermarks for each run, including a rerun of the last one."""
    return trace_watermark(
        Sources(spark, source_dir),
        create_empty_warehouse(spark),
        [*RUN_DATES, RUN_DATE],
    )


def incremental_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the deduplicated sales lines above the watermark stored by the previous run."""
    sources = Sources(spark, source_dir)
    warehouse = create_empty_warehouse(spark)
    trace_watermark(sources, warehouse, [PREVIOUS_RUN_DATE])
    return sales.read_deduplicated_lines(
        sales.filter_lines_above_watermark(
            sources, read_watermark(warehouse, SALES.name)
        )
    )


def lookup_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each sales line's eight resolved natural keys after loading all extracts into the dimensions."""
    sources = Sources(spark, source_dir)
    warehouse = create_empty_warehouse(spark)
    catch_up_dimensions(sources, warehouse, SALES.dimensions)
    extract = sources.on(RUN_DATE)
    resolved_lines = resolve_lines(
        sales.read_deduplicated_lines(extract), extract, warehouse
    ).filter(sales.IS_COMPLETE)
    line_keys = resolved_lines.selectExpr(
        sales.LINE_ID, *(dimension.key for dimension in SALES.dimensions)
    )
    return with_natural_keys(line_keys, warehouse, *SALES.dimensions).selectExpr(
        sales.LINE_ID,
        *(dimension.natural_key for dimension in SALES.dimensions),
        "product_valid_from",
        "customer_valid_from",
    )


def lookup_current_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up the surrogate key of the current product version for each purchase line."""
    sources = Sources(spark, source_dir)
    warehouse = create_empty_warehouse(spark)
    catch_up_dimensions(sources, warehouse, [PRODUCT])
    lines = with_surrogate_keys(purchases.build_fact_lines(sources), warehouse, PRODUCT)
    return lines.select(purchases.LINE_ID, "product_nk", "product_key")


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the surrogate key that a full load assigns to each sales line."""
    return number_rows(
        build_source_star(spark, source_dir).sales().select(sales.LINE_ID),
        [sales.LINE_ID],
        SALES.key,
    )


def line_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each sales line's net amount, total due, cost and margin."""
    lines = build_source_star(spark, source_dir).sales("gross_margin_amount")
    return lines.select(
        sales.LINE_ID,
        "line_subtotal",
        "total_due_line",
        "standard_cost_amount",
        "gross_margin_amount",
    )


def prorate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each sales line's prorated tax and freight, along with the order-level amounts."""
    return sales.priced_lines(Sources(spark, source_dir).on(RUN_DATE)).select(
        sales.LINE_ID,
        "line_subtotal",
        "order_subtotal",
        "order_tax",
        "order_freight",
        "tax_amount_alloc",
        "freight_amount_alloc",
    )


def delivery_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each sales line's three date keys, days to shipment and on-time flag."""
    lines = build_source_star(spark, source_dir).sales()
    return lines.select(
        sales.LINE_ID, *SALES.date_keys, "shipping_days", "on_time_delivery"
    )


def insert_if_absent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the purchase lines that an append would insert into the previous run's fact table."""
    sources = Sources(spark, source_dir)
    existing_lines = _load_previous_purchases(sources).read(PURCHASES)
    new_lines = find_new_rows(
        purchases.build_fact_lines(sources), existing_lines, purchases.LINE_ID
    )
    return new_lines.select(
        purchases.LINE_ID, "purchase_order_number", "order_date_key", "line_total"
    )


def append_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append to the previous run's purchases fact table and return the row count, ID range and total per load date."""
    sources = Sources(spark, source_dir)
    warehouse = _load_previous_purchases(sources)
    append_purchases(sources, warehouse, RUN_DATE)
    return _summarize_purchase_loads(warehouse)


def truncate_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the previous run's purchases fact table and return the row count, ID range and total per load date."""
    sources = Sources(spark, source_dir)
    warehouse = _load_previous_purchases(sources)
    load_purchases(sources, warehouse, RUN_DATE)
    return _summarize_purchase_loads(warehouse)


def _load_previous_purchases(sources: Sources) -> Warehouse:
    warehouse = create_empty_warehouse(sources.spark)
    load_purchases(
        sources.landed_through(PREVIOUS_RUN_DATE), warehouse, PREVIOUS_RUN_DATE
    )
    return warehouse


def _summarize_purchase_loads(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.read(PURCHASES)
        .groupBy("load_date")
        .agg(
            F.count("*").alias("fact_rows"),
            F.min(PURCHASES.key).alias("min_fact_id"),
            F.max(PURCHASES.key).alias("max_fact_id"),
            F.sum("line_total").alias("total_purchases"),
        )
    )
