"""Validate staged rows against the warehouse constraints before loading."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_key
from starmart.operators.constraints import (
    foreign_key_report,
    missing_columns,
    find_duplicate_keys,
)
from starmart.reports.star import SourceStar
from starmart.runtime import checkpoint, run_concurrently, union_all
from starmart.sources.extracts import Sources
from starmart.staging import purchases, sales, stock
from starmart.staging.calendar import build_calendar
from starmart.staging.members import count_customer_candidates
from starmart.warehouse.catalog import Warehouse
from starmart.warehouse.schema import (
    CALENDAR,
    DIMENSIONS,
    INVENTORY,
    PURCHASES,
    SALES,
    Fact,
)

# Rule name -> (source table, unique key column).
_UNIQUE_KEYS = {
    "sales_line": ("salesorderdetail", "salesorderdetailid"),
    "purchase_line": ("purchaseorderdetail", "purchaseorderdetailid"),
    "order_number": ("salesorderheader", "salesordernumber"),
}


def check_unique(sources: Sources, run_date: date) -> DataFrame:
    """Report the duplicate line ids, order numbers and customers that a load must deduplicate.

    ``distinct_rows`` of 1 means exact duplicates. A customer is counted once per candidate dimension row.
    """
    duplicates = {
        rule: find_duplicate_keys(sources.table(table), key)
        for rule, (table, key) in _UNIQUE_KEYS.items()
    }
    duplicates["current_customer"] = count_customer_candidates(
        sources.on(run_date)
    ).filter("row_count > 1")
    return union_all(
        keys.selectExpr(
            f"'{rule}' AS rule_name",
            f"string({keys.columns[0]}) AS key_value",
            "row_count",
            "distinct_rows",
        )
        for rule, keys in duplicates.items()
    )


def check_not_null(
    sources: Sources, quarantine: Warehouse, run_date: date
) -> DataFrame:
    """Count the staged rows with a null value, per fact table and mandatory column.

    Overwrites the quarantine tables in ``quarantine`` with the invalid rows. Each row is written
    once, with all of its missing columns listed.
    """
    extract = sources.on(run_date)
    snapshots = stock.read_stock_levels(sources).withColumn(
        "snapshot_date_key", date_key("snapshot_date")
    )
    staged = [
        (SALES, sales.build_order_lines(extract), sales.MANDATORY),
        (
            PURCHASES,
            purchases.join_order_headers(
                purchases.read_deduplicated_lines(extract), extract
            ),
            purchases.REQUIRED_COLUMNS,
        ),
        (INVENTORY, snapshots, stock.MANDATORY),
    ]
    checks = (
        partial(_check_fact_not_null, quarantine, run_date, *check_args)
        for check_args in staged
    )
    return union_all(run_concurrently(sources.spark, *checks))


def check_foreign_keys(sources: Sources, run_date: date) -> DataFrame:
    """Count the fact rows with a null, matched or orphaned value for each of the 18 foreign keys.

    Date keys are checked against the default calendar, which shows how far a load must extend it.
    """
    star = SourceStar(sources, run_date)
    stock_levels = stock.read_stock_levels(sources.on(run_date)).filter(
        "quantity_on_hand IS NOT NULL"
    )
    snapshot = stock_levels.select(
        date_key("snapshot_date").alias("snapshot_date_key"),
        F.expr("product_nk AS product_key"),
        F.expr("location_nk AS location_key"),
    )
    calendar_keys = build_calendar(sources.spark).select(CALENDAR.key)
    dim_keys = {
        dimension: star.members(dimension).select(dimension.key)
        for dimension in DIMENSIONS
    }

    def build_report(fact: Fact, rows: DataFrame) -> DataFrame:
        parents = dict.fromkeys(fact.date_keys, calendar_keys) | {
            dim.key: dim_keys[dim] for dim in fact.dimensions
        }
        return foreign_key_report(rows, parents).selectExpr(
            f"'{fact.name}' AS table_name", "*"
        )

    facts = {
        SALES: star.sales("promotion_key", "store_key"),
        PURCHASES: star.purchases("location_key"),
        INVENTORY: snapshot,
    }
    return union_all(build_report(fact, rows) for fact, rows in facts.items())


def _check_fact_not_null(
    quarantine: Warehouse,
    run_date: date,
    fact: Fact,
    rows: DataFrame,
    mandatory: Mapping[str, Sequence[str]],
) -> DataFrame:
    table = quarantine.table(fact.quarantine)
    flagged = rows.withColumns(
        {"missing_columns": missing_columns(mandatory), "load_date": F.lit(run_date)}
    )
    # Aggregate valid rows into a single count so the source joins run only once.
    invalid_row = F.expr(
        f"if(missing_columns IS NULL, NULL, struct({', '.join(fact.quarantine.columns)})) AS failing"
    )
    row_counts = checkpoint(flagged.select(invalid_row).groupBy("failing").count())
    table.replace(
        table.stage(row_counts.filter("failing IS NOT NULL").select("failing.*"))
    )
    null_counts_sql = ", ".join(
        f"'{name}', count_if(array_contains(failing.missing_columns, '{name}'))"
        for name in mandatory
    )
    return (
        row_counts.selectExpr(
            "coalesce(sum(count), 0) AS checked_rows",
            f"map({null_counts_sql}) AS nulls",
        )
        .selectExpr(
            f"'{fact.name}' AS table_name",
            "checked_rows",
            "explode(nulls) AS (column_name, null_rows)",
        )
        .selectExpr(
            "table_name",
            "column_name",
            "checked_rows",
            "null_rows",
            "null_rows = 0 AS passed",
        )
    )
