"""Running totals over the sales line stream.

Each job stores the line IDs it has processed in order to deduplicate across micro-batches. Totals
are committed before those IDs. If a job fails between the two commits, the replayed batch finds the
same new lines and skips the totals update that was already committed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import month_from_key, year_from_key
from starmart.functions.money import MONEY_TOTAL, ratio
from starmart.operators.dedup import compute_id_ranges
from starmart.operators.joins import lookup
from starmart.runtime import checkpoint, run_concurrently, union_all
from starmart.sources.extracts import Sources
from starmart.staging import sales
from starmart.staging.sales import LINE_ID, ORDER_ID
from starmart.streaming.landing import LandingZone, add_to_totals, filter_new_rows
from starmart.warehouse.catalog import Warehouse
from starmart.warehouse.schema import Table
from starmart.warehouse.storage import StoredTable

# A line is late if it arrives more than this many hours after its order was placed.
LATE_AFTER_HOURS = 48

MONTHLY_REVENUE = Table(
    name="monthly_revenue",
    columns={
        "year": "int",
        "month": "int",
        "total_revenue": MONEY_TOTAL,
        "net_sales": MONEY_TOTAL,
        "gross_margin": MONEY_TOTAL,
    },
)
LANDING_VOLUME = Table(
    name="landing_volume",
    columns={
        "landing_date": "date",
        "delivered_rows": "bigint",
        "line_count": "bigint",
        "incomplete_lines": "bigint",
        "orphan_lines": "bigint",
        "late_lines": "bigint",
    },
)
REVENUE_LINES = Table(
    name="monthly_revenue_lines", columns={LINE_ID: "bigint"}, sort_by=(LINE_ID,)
)
LANDED_LINES = Table(
    name="landing_volume_lines", columns={LINE_ID: "bigint"}, sort_by=(LINE_ID,)
)


def stream_monthly_revenue(
    landing: LandingZone, source_folder: str, warehouse: Warehouse, run_date: date
) -> StreamingQuery:
    """Aggregate revenue, net sales and margin by order month, using customers and costs as of ``run_date``."""

    def aggregate_batch(batch_df: DataFrame, batch_id: int) -> None:
        processed_ids_table = warehouse.table(REVENUE_LINES)
        lines_df, sources = _get_new_lines(
            Sources(warehouse.spark, source_folder).on(run_date),
            batch_df,
            processed_ids_table,
        )
        facts_df = sales.join_order_headers(lines_df, sources).filter(sales.IS_COMPLETE)
        priced_df = sales.with_extract_margin(sales.with_amounts(facts_df), sources)
        amounts_df = priced_df.select(
            LINE_ID,
            year_from_key("order_date_key"),
            month_from_key("order_date_key"),
            F.col("total_due_line").alias("total_revenue"),
            F.col("line_subtotal").alias("net_sales"),
            F.col("gross_margin_amount").alias("gross_margin"),
        )
        new_lines_df = checkpoint(amounts_df)
        _publish(
            warehouse.table(MONTHLY_REVENUE),
            new_lines_df.drop(LINE_ID),
            ["year", "month"],
            processed_ids_table,
            new_lines_df,
            batch_id,
        )

    return landing.start(
        landing.stream(warehouse.spark, "salesorderdetail"),
        warehouse,
        MONTHLY_REVENUE.name,
        aggregate_batch,
    )


def read_monthly_revenue(warehouse: Warehouse) -> DataFrame:
    """Return the current totals from ``stream_monthly_revenue``, with the gross margin rate added."""
    margin_rate = ratio("gross_margin", "net_sales", otherwise=0)
    return warehouse.read(MONTHLY_REVENUE).withColumn("gross_margin_pct", margin_rate)


def stream_landing_volume(
    landing: LandingZone, source_folder: str, warehouse: Warehouse
) -> StreamingQuery:
    """Count delivered rows and distinct, incomplete, orphaned and late lines by landing date."""

    def aggregate_batch(batch_df: DataFrame, batch_id: int) -> None:
        processed_ids_table = warehouse.table(LANDED_LINES)
        lines_df, sources = _get_new_lines(
            Sources(warehouse.spark, source_folder), batch_df, processed_ids_table
        )
        flags_df = lookup(
            lines_df,
            sales.read_orders(sources),
            ORDER_ID,
            "ordered_at",
            "true AS has_order",
        ).selectExpr(
            LINE_ID,
            "date(landed_at) AS landing_date",
            "1 AS line_count",
            f"if({sales.IS_PRICED}, 0, 1) AS incomplete_lines",
            "if(has_order, 0, 1) AS orphan_lines",
            f"if(landed_at > ordered_at + INTERVAL {LATE_AFTER_HOURS} HOURS, 1, 0) AS late_lines",
        )
        new_lines_df = checkpoint(flags_df)
        delivered_df = batch_df.selectExpr(
            "date(landedat) AS landing_date", "1 AS delivered_rows"
        )
        increments_df = union_all([delivered_df, new_lines_df.drop(LINE_ID)]).fillna(0)
        _publish(
            warehouse.table(LANDING_VOLUME),
            increments_df,
            ["landing_date"],
            processed_ids_table,
            new_lines_df,
            batch_id,
        )

    return landing.start(
        landing.stream(warehouse.spark, "salesorderdetail"),
        warehouse,
        LANDING_VOLUME.name,
        aggregate_batch,
    )


def _get_new_lines(
    static_sources: Sources, batch_df: DataFrame, processed_ids_table: StoredTable
) -> tuple[DataFrame, Sources]:
    """Return the batch's deduplicated, unprocessed lines and the sources filtered to its order ID ranges."""
    sources = static_sources.with_table("salesorderdetail", batch_df)
    id_ranges = compute_id_ranges(sales.read_raw_lines(sources), LINE_ID, ORDER_ID)
    new_lines_df = filter_new_rows(
        sales.read_deduplicated_lines(sources),
        processed_ids_table,
        id_ranges.get(LINE_ID),
    )
    return new_lines_df, sales.filter_orders_to_batch(sources, id_ranges.get(ORDER_ID))


def _publish(
    totals_table: StoredTable,
    increments_df: DataFrame,
    keys: Sequence[str],
    processed_ids_table: StoredTable,
    new_lines_df: DataFrame,
    batch_id: int,
) -> None:
    _, new_ids_batch = run_concurrently(
        totals_table.spark,
        partial(add_to_totals, totals_table, increments_df, keys, batch_id),
        partial(processed_ids_table.stage, new_lines_df),
    )
    processed_ids_table.append(new_ids_batch)
