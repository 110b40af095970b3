"""Correct existing sales facts in place, rewriting only the affected order month partitions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.bitmaps import exclude_ids
from starmart.operators.joins import lookup, skew_join
from starmart.plans.calendar import extend_calendar_to_keys
from starmart.plans.facts import (
    FactLoad,
    date_key_bounds_sql,
    read_parent_keys,
    validate_facts,
)
from starmart.plans.sales import resolve_lines, with_measures
from starmart.runtime import spool, union_all
from starmart.sources.extracts import Sources
from starmart.staging import sales
from starmart.staging.sales import LINE_ID, ORDER_ID
from starmart.warehouse.catalog import Warehouse
from starmart.warehouse.schema import CUSTOMER, PRODUCT, SALES, Dimension
from starmart.warehouse.storage import StoredTable

# Columns that keep their originally loaded values, regardless of later source or dimension changes.
_IMMUTABLE_COLUMNS = (SALES.key, "load_date", "created_at")
# Foreign keys that are retained as long as the fact references the same customer or product.
_KEY_RETENTION_CONDITIONS = {
    "customer_key": "same_customer",
    "store_key": "same_customer",
    "product_key": "same_product",
    "promotion_key": "same_product",
}
_COST_DEPENDENT_COLUMNS = ("standard_cost_amount", "gross_margin_amount")


def upsert_sales(sources: Sources, warehouse: Warehouse, run_date: date) -> DataFrame:
    """Upsert all source lines into the fact table, and return ``fact_sales_id`` and ``action`` for each change.

    Existing lines that have changed, typically by shipping, are 'updated'. They keep their id, and also
    their product and promotion keys or customer and store keys unless they now reference a different
    product or customer. Cost and margin are recomputed from the new quantity and amount at the product
    version's unit cost. Lines missing from the fact table are 'inserted', regardless of their id.
    Updates are published before inserts, and a rerun applies only the remaining changes.
    """
    table = warehouse.table(SALES)
    if table.marks.get("fan_out"):
        raise ValueError(
            "A fact loaded with fan_out has several rows per line and can't be merged by line id"
        )
    last_id = table.marks.get("last_id", 0)
    changed_df = spool(
        _find_changed_lines(table.read(), sources.on(run_date), warehouse)
    )
    updated_df = _build_updated_facts(
        changed_df.filter("stored IS NOT NULL"), warehouse
    )
    _rewrite_partitions(warehouse, table, updated_df)
    load = FactLoad(
        warehouse, SALES, run_date, mandatory=sales.MANDATORY, id_order=[LINE_ID]
    )
    load.append(
        changed_df.filter("stored IS NULL").drop(
            "stored", *_KEY_RETENTION_CONDITIONS.values()
        )
    )
    inserted_df = load.table.read().filter(f"{SALES.key} > {last_id}")
    changes_by_action = {"updated": updated_df, "inserted": inserted_df}
    return union_all(
        df.selectExpr(SALES.key, f"'{action}' AS action")
        for action, df in changes_by_action.items()
    )


def repair_late_members(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Link facts with a late-arriving product or customer to that member's earliest version.

    Repairing a product key also recomputes cost and margin. Returns the repaired facts, with the flags
    ``product_repaired`` and ``customer_repaired``.
    """
    table = warehouse.table(SALES)
    unresolved_df = table.read().filter("product_key IS NULL OR customer_key IS NULL")
    source_lines_df = skew_join(
        sales.read_raw_lines(sources), unresolved_df, LINE_ID, "left_semi"
    )
    enriched_df = unresolved_df.join(
        source_lines_df.select(LINE_ID, ORDER_ID, "product_nk").distinct(), LINE_ID
    )
    enriched_df = lookup(
        enriched_df, sales.read_orders(sources), ORDER_ID, "customer_nk"
    )
    enriched_df = skew_join(
        enriched_df,
        _get_earliest_versions(warehouse, PRODUCT, "standard_cost"),
        "product_nk",
        "left",
    )
    enriched_df = skew_join(
        enriched_df, _get_earliest_versions(warehouse, CUSTOMER), "customer_nk", "left"
    )
    repairable_df = enriched_df.selectExpr(
        "*",
        "product_key IS NULL AND earliest_product_key IS NOT NULL AS product_repaired",
        "customer_key IS NULL AND earliest_customer_key IS NOT NULL AS customer_repaired",
        "struct(standard_cost_amount, gross_margin_amount) AS stored",
    ).filter("product_repaired OR customer_repaired")
    repaired_df = sales.with_margin(repairable_df).withColumns(
        {
            "product_key": F.expr("coalesce(product_key, earliest_product_key)"),
            "customer_key": F.expr("coalesce(customer_key, earliest_customer_key)"),
            "standard_cost_amount": F.expr(
                "if(product_repaired, standard_cost_amount, stored.standard_cost_amount)"
            ),
            "gross_margin_amount": F.expr(
                "if(product_repaired, gross_margin_amount, stored.gross_margin_amount)"
            ),
        }
    )
    flag_columns = ("product_repaired", "customer_repaired")
    corrected_df = spool(
        repaired_df.selectExpr(
            *SALES.columns, *flag_columns, "order_month AS stored_month"
        )
    )
    _rewrite_partitions(warehouse, table, corrected_df)
    return corrected_df.drop("stored_month")


def _find_changed_lines(
    facts: DataFrame, extract: Sources, warehouse: Warehouse
) -> DataFrame:
    """Return new and changed source lines, with the existing fact in ``stored`` (null for new lines).

    Lines that match their fact, including its keys, are filtered out right after the comparison join.
    Only the remaining lines are deduplicated and have their stored keys mapped to the current versions.
    """
    compared_columns = [
        name
        for name in SALES.columns
        if name
        not in (
            *_IMMUTABLE_COLUMNS,
            *_KEY_RETENTION_CONDITIONS,
            *_COST_DEPENDENT_COLUMNS,
        )
    ]

    def build_change_filter(*key_conditions: str) -> str:
        is_unchanged = " AND ".join(
            [
                *key_conditions,
                *(f"{name} <=> stored.{name}" for name in compared_columns),
            ]
        )
        return f"stored IS NULL OR ({sales.IS_COMPLETE}) AND NOT ({is_unchanged})"

    incoming_df = with_measures(
        resolve_lines(sales.read_raw_lines(extract), extract, warehouse)
    )
    joined_df = skew_join(
        incoming_df, facts.selectExpr(LINE_ID, "struct(*) AS stored"), LINE_ID, "left"
    )
    candidates_df = joined_df.filter(
        build_change_filter(
            "customer_key <=> stored.customer_key", "product_key <=> stored.product_key"
        )
    )
    for dimension, flag_column in (
        (CUSTOMER, "same_customer"),
        (PRODUCT, "same_product"),
    ):
        key = dimension.key
        current_key_sql = f"max(if(is_current, {key}, NULL)) OVER (PARTITION BY {dimension.natural_key}) AS current_key"
        key_mapping_df = warehouse.read(dimension).selectExpr(
            f"{key} AS stored_key", current_key_sql
        )
        mapped_df = skew_join(
            candidates_df.withColumn("stored_key", F.col(f"stored.{key}")),
            key_mapping_df,
            "stored_key",
            "left",
        )
        candidates_df = mapped_df.withColumn(
            flag_column, F.expr(f"{key} <=> current_key")
        ).drop("stored_key", "current_key")
    row_number = F.expr(
        f"row_number() OVER (PARTITION BY {LINE_ID} ORDER BY {LINE_ID})"
    )
    return (
        candidates_df.filter(build_change_filter("same_customer", "same_product"))
        .withColumn("_n", row_number)
        .filter("_n = 1")
        .drop("_n")
    )


def _build_updated_facts(changed_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    column_exprs = {name: name for name in SALES.columns}
    column_exprs |= {name: f"stored.{name}" for name in _IMMUTABLE_COLUMNS}
    column_exprs |= {
        name: f"if({condition}, stored.{name}, {name})"
        for name, condition in _KEY_RETENTION_CONDITIONS.items()
    }
    column_exprs["stored_month"] = "stored.order_month"
    updated_df = changed_df.selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )
    return sales.with_margin(
        lookup(updated_df, warehouse.read(PRODUCT), "product_key", "standard_cost")
    )


def _get_earliest_versions(
    warehouse: Warehouse, dimension: Dimension, *attributes: str
) -> DataFrame:
    key = dimension.key
    version_order = F.struct("valid_from", dimension.key)
    agg_exprs = [
        F.min_by(key, version_order).alias(f"earliest_{key}"),
        *(F.min_by(name, version_order).alias(name) for name in attributes),
    ]
    return warehouse.read(dimension).groupBy(dimension.natural_key).agg(*agg_exprs)


def _rewrite_partitions(
    warehouse: Warehouse, table: StoredTable, corrected_df: DataFrame
) -> None:
    """Replace existing facts with corrected ones by id. ``stored_month`` is each existing row's partition."""
    affected_months_df = corrected_df.selectExpr(
        "explode(array(stored_month, order_month)) AS month"
    ).distinct()
    months = {row.month for row in affected_months_df.collect()}
    if months:
        merged_df = exclude_ids(
            table.read(months), corrected_df, SALES.key
        ).unionByName(corrected_df.select(*SALES.columns))
        batch = table.stage(merged_df.hint("rebalance", "order_month"))
        extend_calendar_to_keys(
            warehouse, *corrected_df.selectExpr(*date_key_bounds_sql(SALES)).first()
        )
        validate_facts(
            table.read_batch(batch),
            SALES,
            read_parent_keys(warehouse, SALES),
            fan_out=table.marks["fan_out"],
        )
        table.replace_partitions(batch, months)
