"""Dimension loads, run from an empty warehouse over every extract in the source folder."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import to_date_key
from starmart.operators.scd import find_attribute_changes, merge_members
from starmart.plans import dimensions as loads
from starmart.plans.calendar import extend_calendar_to_keys, load_calendar
from starmart.plans.facts import date_key_bounds_sql
from starmart.queries.inputs import create_empty_warehouse, build_source_star
from starmart.queries.periods import PREVIOUS_RUN_DATE, RUN_DATE, RUN_DATES
from starmart.runtime import run_concurrently, create_literal_df, union_all
from starmart.sources.extracts import Sources
from starmart.staging import purchases, sales
from starmart.staging.members import (
    build_customer_candidates,
    members,
    get_source_table_name,
)
from starmart.warehouse import schema
from starmart.warehouse.schema import CALENDAR, CUSTOMER, PRODUCT, Dimension


def dim_date(spark: SparkSession, source_folder: str) -> DataFrame:
    """Load the default calendar, extended to cover the run date and all sales and purchase fact dates."""
    extract = Sources(spark, source_folder).on(RUN_DATE)
    warehouse = create_empty_warehouse(spark)
    # Line dates come from the order header, so one row per order with a loadable line is enough.
    priced_orders = (
        sales.read_raw_lines(extract)
        .filter(sales.IS_PRICED)
        .select(sales.ORDER_ID)
        .distinct()
    )
    loadable_orders = sales.join_order_headers(priced_orders, extract).filter(
        "order_date_key IS NOT NULL"
    )
    _, sales_bounds, purchase_bounds = run_concurrently(
        spark,
        partial(load_calendar, warehouse),
        loadable_orders.selectExpr(*date_key_bounds_sql(schema.SALES)).first,
        purchases.build_fact_lines(extract)
        .selectExpr(*date_key_bounds_sql(schema.PURCHASES))
        .first,
    )
    extend_calendar_to_keys(
        warehouse, to_date_key(RUN_DATE), *sales_bounds, *purchase_bounds
    )
    return warehouse.read(CALENDAR)


def dim_product(spark: SparkSession, source_folder: str) -> DataFrame:
    """Load the SCD2 history of every product, with its subcategory and category."""
    return _merge_all_extracts(spark, source_folder, PRODUCT)


def dim_customer(spark: SparkSession, source_folder: str) -> DataFrame:
    """Load the SCD2 history of every store and individual customer."""
    return _merge_all_extracts(spark, source_folder, CUSTOMER)


def dim_territory(spark: SparkSession, source_folder: str) -> DataFrame:
    """Load sales territories from all extracts, keeping the latest values for each."""
    return _merge_all_extracts(spark, source_folder, schema.TERRITORY)


def dim_employee(spark: SparkSession, source_folder: str) -> DataFrame:
    """Load salespeople from all extracts, keeping the latest full name for each."""
    return _merge_all_extracts(spark, source_folder, schema.EMPLOYEE)


def dim_store(spark: SparkSession, source_folder: str) -> DataFrame:
    """Load stores from all extracts, keeping the latest name for each."""
    return _merge_all_extracts(spark, source_folder, schema.STORE)


def dim_shipmethod(spark: SparkSession, source_folder: str) -> DataFrame:
    """Load shipping methods from all extracts, keeping the latest name for each."""
    return _merge_all_extracts(spark, source_folder, schema.SHIP_METHOD)


def dim_promotion(spark: SparkSession, source_folder: str) -> DataFrame:
    """Load special offers from all extracts, keeping the latest values for each."""
    return _merge_all_extracts(spark, source_folder, schema.PROMOTION)


def dim_vendor(spark: SparkSession, source_folder: str) -> DataFrame:
    """Load vendors from all extracts, keeping the latest name for each."""
    return _merge_all_extracts(spark, source_folder, schema.VENDOR)


def dim_creditcard(spark: SparkSession, source_folder: str) -> DataFrame:
    """Load credit cards from all extracts, keeping the latest card type for each."""
    return _merge_all_extracts(spark, source_folder, schema.CREDIT_CARD)


def dim_location(spark: SparkSession, source_folder: str) -> DataFrame:
    """Load stock locations from all extracts, keeping the latest name for each."""
    return _merge_all_extracts(spark, source_folder, schema.LOCATION)


def refresh_dimensions(spark: SparkSession, source_folder: str) -> DataFrame:
    """Refresh all ten dimensions for each run date and return merge counts per run and dimension."""
    sources = Sources(spark, source_folder)
    warehouse = create_empty_warehouse(spark)
    report = [
        {"load_date": run_date, "table_name": name, **asdict(counts)}
        for run_date in RUN_DATES
        for name, counts in loads.refresh_dimensions(
            sources, warehouse, run_date
        ).items()
    ]
    counts = "inserted bigint, changed bigint, unchanged bigint, absent bigint, row_count bigint"
    return create_literal_df(
        spark, report, f"load_date date, table_name string, {counts}"
    )


def customer_extract(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return each extract's candidate customer rows, covering every email and phone combination and their store."""
    return build_customer_candidates(Sources(spark, source_folder))


def scd1_merge(spark: SparkSession, source_folder: str) -> DataFrame:
    """Preview the SCD1 merge of the latest credit card extract: each card's resulting values and merge action."""
    return _preview_latest_merge(spark, source_folder, schema.CREDIT_CARD)


def scd2_merge(spark: SparkSession, source_folder: str) -> DataFrame:
    """Preview the SCD2 merge of the latest product extract: all resulting versions and each product's merge action."""
    return _preview_latest_merge(spark, source_folder, PRODUCT)


def scd2_changes(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the product and customer attributes that changed in each new version, with old and new values."""
    star = build_source_star(spark, source_folder)
    return union_all(
        find_attribute_changes(star.history(dimension), dimension).selectExpr(
            f"'{dimension.name}' AS table_name", "*"
        )
        for dimension in (PRODUCT, CUSTOMER)
    )


def scd2_same_day_merge(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return product versions after backfilling all but the first extract on the latest run date."""
    sources = Sources(spark, source_folder)
    warehouse = create_empty_warehouse(spark)
    first_extract_date = min(sources.extract_dates("product"), default=RUN_DATE)
    loads.refresh_dimensions(sources, warehouse, first_extract_date, [PRODUCT])
    loads.catch_up_dimensions(sources, warehouse, [PRODUCT], load_date=RUN_DATE)
    return warehouse.read(PRODUCT).selectExpr(
        "product_nk",
        "row_number() OVER (PARTITION BY product_nk ORDER BY product_key) AS version_number",
        "product_name",
        "standard_cost",
        "list_price",
        "valid_from",
        "valid_to",
        "is_current",
    )


def _merge_all_extracts(
    spark: SparkSession, source_folder: str, dimension: Dimension
) -> DataFrame:
    sources = Sources(spark, source_folder)
    warehouse = create_empty_warehouse(spark)
    for extract_date in sources.extract_dates(get_source_table_name(dimension)):
        loads.refresh_dimensions(sources, warehouse, extract_date, [dimension])
    return warehouse.read(dimension).drop("first_loaded")


def _preview_latest_merge(
    spark: SparkSession, source_folder: str, dimension: Dimension
) -> DataFrame:
    sources = Sources(spark, source_folder)
    warehouse = create_empty_warehouse(spark)
    loads.catch_up_dimensions(
        sources, warehouse, [dimension], through=PREVIOUS_RUN_DATE
    )
    incoming = members(sources.on(RUN_DATE), dimension).withColumn(
        "load_date", F.col("extract_date")
    )
    return merge_members(warehouse.read(dimension), incoming, dimension).select(
        *dimension.columns, "action"
    )
