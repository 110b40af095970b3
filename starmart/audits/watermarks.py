"""Audits of which lines the sales load's line-id watermark includes and skips."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import force_shuffle_join, skew_join
from starmart.runtime import create_literal_df
from starmart.sources.extracts import Sources
from starmart.staging import sales
from starmart.staging.sales import LINE_ID, ORDER_ID
from starmart.warehouse.catalog import Warehouse
from starmart.warehouse.control import advance_watermark, read_watermark
from starmart.warehouse.schema import SALES


def trace_watermark(
    sources: Sources, warehouse: Warehouse, run_dates: Sequence[date]
) -> DataFrame:
    """Advance the stored watermark through a series of runs without loading facts, returning one row per batch.

    Use a scratch warehouse: in a real one, lines that the watermark advances past would never be loaded.
    """
    runs = []
    for run_number, run_date in enumerate(run_dates, start=1):
        watermark = read_watermark(warehouse, SALES.name)
        batch = sales.build_order_lines(
            sales.filter_lines_above_watermark(
                sources.on(run_date).landed_through(run_date), watermark
            )
        )
        line_count, max_line_id = batch.selectExpr(
            "count(*)", f"max({LINE_ID})"
        ).first()
        advance_watermark(warehouse, SALES.name, max_line_id)
        runs.append(
            {
                "run_number": run_number,
                "run_date": run_date,
                "batch_lines": line_count,
                "watermark_before": watermark,
                "watermark_after": max_line_id if line_count else watermark,
            }
        )
    schema = "run_number int, run_date date, batch_lines bigint, watermark_before string, watermark_after string"
    return create_literal_df(sources.spark, runs, schema)


def find_missed_lines(sources: Sources, run_dates: Sequence[date]) -> DataFrame:
    """Find lines that a full load on the last run date includes but incremental runs permanently skip.

    ``passed_on`` is the first run to leave the watermark at or above the line id. ``reason`` is
    'late' if the line hadn't landed by then, or 'no_customer' if that run's extract lacked its customer.
    """
    # The collected set is bounded: at most one entry per run for each customer.
    customers = (
        sources.table("salescustomer")
        .filter(F.col("extractdate").isin(*run_dates))
        .groupBy(F.expr("customerid AS customer_nk"))
        .agg(F.collect_set("extractdate").alias("known_on"))
    )
    orders = force_shuffle_join(
        skew_join(sales.read_orders(sources), customers, "customer_nk")
    )
    max_line_ids = (
        sales.read_raw_lines(sources)
        .groupBy(ORDER_ID, F.expr("date(landed_at) AS landed_on"))
        .agg(F.max(LINE_ID).alias(LINE_ID))
    )
    run_watermarks = (
        skew_join(max_line_ids, orders, ORDER_ID)
        .selectExpr(LINE_ID, "landed_on", "explode(known_on) AS run_date")
        .filter("landed_on <= run_date")
        .groupBy("run_date")
        .agg(F.max(LINE_ID))
        .collect()
    )
    when_clauses = " ".join(
        f"WHEN {LINE_ID} <= {watermark} THEN DATE '{run_date}'"
        for run_date, watermark in sorted(run_watermarks)
    )
    reason_sql = """CASE WHEN date(landed_at) > passed_on THEN 'late'
                     WHEN NOT array_contains(known_on, passed_on) THEN 'no_customer' END"""
    return (
        skew_join(sales.read_deduplicated_lines(sources), orders, ORDER_ID)
        .filter(
            f"{sales.IS_COMPLETE} AND array_contains(known_on, DATE '{max(run_dates)}')"
        )
        .selectExpr(
            "*",
            (
                f"CASE {when_clauses} END AS passed_on"
                if when_clauses
                else "date(NULL) AS passed_on"
            ),
        )
        .selectExpr(
            LINE_ID,
            "passed_on",
            f"{reason_sql} AS reason",
            "landed_at",
            "order_qty",
            "unit_price",
        )
        .filter("reason IS NOT NULL")
    )
