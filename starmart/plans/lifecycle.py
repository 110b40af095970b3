"""Accumulating snapshot with one row per sales order, updated as the order gains lines, becomes overdue or ships."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import to_date_key, is_on_or_before
from starmart.functions.money import MONEY_TOTAL
from starmart.operators.constraints import (
    enforce_constraints,
    null_violations,
    uniqueness_violations,
)
from starmart.operators.dedup import (
    find_new_rows,
    compute_id_ranges,
    filter_by_id_ranges,
)
from starmart.operators.joins import lookup, skew_join
from starmart.plans.feeds import sales_feed
from starmart.runtime import temporary_spool
from starmart.sources.extracts import SourceError, Sources
from starmart.staging import sales
from starmart.staging.members import members
from starmart.warehouse.catalog import Warehouse
from starmart.warehouse.schema import CUSTOMER, Table
from starmart.warehouse.storage import Batch, StoredTable

_HEADER_COLUMNS = {
    "sales_order_number": "string",
    "customer_nk": "bigint",
    "order_date_key": "int",
    "due_date_key": "int",
    "ship_date_key": "int",
    "shipping_days": "int",
    "on_time_delivery": "boolean",
}
_TOTAL_COLUMNS = {
    "line_count": "bigint",
    "units": "bigint",
    "net_sales": MONEY_TOTAL,
    "total_due": MONEY_TOTAL,
}
_TRACKED_COLUMNS = {**_HEADER_COLUMNS, **_TOTAL_COLUMNS, "status": "string"}
_AUDIT_COLUMNS = {"first_loaded": "date", "last_changed": "date"}

ORDER_LIFECYCLE = Table(
    name="fact_order_lifecycle",
    columns={
        "salesorderid": "bigint",
        **_TRACKED_COLUMNS,
        **_AUDIT_COLUMNS,
        "order_month": "int",
    },
    required=(
        "salesorderid",
        "order_date_key",
        *_TOTAL_COLUMNS,
        "status",
        *_AUDIT_COLUMNS,
    ),
    partition="order_month",
    sort_by=("order_month", "salesorderid"),
)
LIFECYCLE_FEED = sales_feed(ORDER_LIFECYCLE.name)


def track_orders(
    sources: Sources,
    warehouse: Warehouse,
    run_date: date,
    *,
    extract_date: date | None = None,
    recheck: bool = False,
) -> None:
    """Update the snapshot through ``run_date``, using the customer extract for ``extract_date`` (default: run date).

    Recomputes orders that have new lines or haven't shipped. With ``recheck``, recomputes all orders,
    which also picks up corrections to shipped ones. Only order month partitions with changes are
    rewritten. Rerunning or restarting the latest run is safe; an earlier run date raises ``SourceError``.
    """
    table = warehouse.table(ORDER_LIFECYCLE)
    extract = sources.landed_through(run_date).on(extract_date or run_date)
    if str(run_date) < table.marks.get("run_date", ""):
        raise SourceError(
            f"{ORDER_LIFECYCLE.name} has already been brought to {table.marks['run_date']}"
        )
    if recheck:
        LIFECYCLE_FEED.rewind(warehouse)
    with LIFECYCLE_FEED.next_batch(extract, warehouse) as batch, temporary_spool(
        sources.spark
    ) as spool:
        unshipped_ids = (
            table.read().filter("status != 'shipped'").select("salesorderid")
        )
        active_ids = spool(
            batch.table("salesorderdetail")
            .select("salesorderid")
            .union(unshipped_ids)
            .distinct()
        )
        id_ranges = compute_id_ranges(active_ids, "salesorderid").get("salesorderid")
        for name in ("salesorderdetail", "salesorderheader"):
            extract = extract.with_table(
                name,
                filter_by_id_ranges(extract.table(name), "salesorderid", id_ranges),
            )
        headers = skew_join(
            extract.table("salesorderheader"), active_ids, "salesorderid", "left_semi"
        )
        states = _compute_order_states(extract, headers, run_date)
        _upsert(
            table,
            spool(
                _detect_changes(
                    states,
                    filter_by_id_ranges(table.read(), "salesorderid", id_ranges),
                    run_date,
                )
            ),
            run_date,
        )


def _compute_order_states(
    extract: Sources, headers: DataFrame, run_date: date
) -> DataFrame:
    """Compute the tracked columns for the orders in ``headers`` as of the run date."""
    ship_date_as_of_run = F.when(
        is_on_or_before("shipdate", run_date), F.col("shipdate")
    )
    totals = (
        sales.priced_lines(
            extract.with_table(
                "salesorderheader", headers.withColumn("shipdate", ship_date_as_of_run)
            )
        )
        .groupBy(F.col(sales.ORDER_ID).alias("salesorderid"), *_HEADER_COLUMNS)
        .agg(
            F.count("*").alias("line_count"),
            F.sum("order_qty").alias("units"),
            F.sum("line_subtotal").alias("net_sales"),
            F.sum("total_due_line").alias("total_due"),
        )
    )
    status = f"""CASE WHEN ship_date_key IS NOT NULL THEN 'shipped'
                      WHEN due_date_key < {to_date_key(run_date)} THEN 'overdue'
                      ELSE 'open' END"""
    return lookup(
        totals, members(extract, CUSTOMER), "customer_nk", "true AS is_member"
    ).withColumns(
        {
            "customer_nk": F.expr("if(is_member, customer_nk, NULL)"),
            "status": F.expr(status),
        }
    )


def _detect_changes(states: DataFrame, stored: DataFrame, run_date: date) -> DataFrame:
    """Return rows for new or changed orders, with the partition of any existing row as ``stored_month``."""
    joined = states.join(
        stored.selectExpr("salesorderid", "struct(*) AS stored"), "salesorderid", "left"
    )
    return joined.filter(
        " OR ".join(f"NOT {name} <=> stored.{name}" for name in _TRACKED_COLUMNS)
    ).selectExpr(
        "salesorderid",
        *_TRACKED_COLUMNS,
        f"coalesce(stored.first_loaded, DATE '{run_date}') AS first_loaded",
        f"DATE '{run_date}' AS last_changed",
        "int(order_date_key div 100) AS order_month",
        "stored.order_month AS stored_month",
    )


def _upsert(table: StoredTable, changes: DataFrame, run_date: date) -> None:
    affected = changes.selectExpr(
        "explode(array_compact(array(stored_month, order_month))) AS month"
    ).distinct()
    if months := {row.month for row in affected.collect()}:
        merged = find_new_rows(table.read(months), changes, "salesorderid").unionByName(
            changes.drop("stored_month")
        )
        batch = table.stage(merged.hint("rebalance", "order_month"))
        staged = table.read_batch(batch)
        null_check = null_violations(staged, ORDER_LIFECYCLE.required, "salesorderid")
        enforce_constraints(
            ORDER_LIFECYCLE.name,
            null_check,
            uniqueness_violations(staged, ["salesorderid"]),
        )
        table.replace_partitions(batch, months, run_date=str(run_date))
    elif table.marks.get("run_date") != str(run_date):
        table.append(Batch(), run_date=str(run_date))
