"""Streaming versions of the warehouse loads, triggered by file arrival rather than a schedule."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.dimensions import merge_into_dimension, stage_redacted_members
from starmart.plans.sales import append_sales
from starmart.sources.extracts import Sources
from starmart.streaming.landing import LandingZone, is_batch_committed
from starmart.warehouse.catalog import Warehouse
from starmart.warehouse.schema import CUSTOMER, SALES


def stream_sales(
    landing: LandingZone, source_folder: str, warehouse: Warehouse, run_date: date
) -> StreamingQuery:
    """Append each incoming sales line to the fact table exactly once, regardless of ID or arrival order.

    Order headers and the ``run_date`` extract are read from ``source_folder`` and must exist before
    their lines arrive. Lines already in the fact table are skipped, which handles duplicates and replays.
    """

    def append_batch(lines_df: DataFrame, batch_id: int) -> None:
        sources = Sources(warehouse.spark, source_folder).with_table(
            "salesorderdetail", lines_df
        )
        append_sales(sources, warehouse, run_date)

    return landing.start(
        landing.stream(warehouse.spark, "salesorderdetail"),
        warehouse,
        SALES.name,
        append_batch,
    )


def stream_customers(
    landing: LandingZone, source_folder: str, warehouse: Warehouse
) -> StreamingQuery:
    """Merge incoming customer extracts into the SCD Type 2 dimension, oldest first.

    A micro-batch may contain a partial extract or several extracts. Persons, stores and contacts for
    the same dates are read from ``source_folder``.
    """

    def merge_batch(customers_df: DataFrame, batch_id: int) -> None:
        table = warehouse.table(CUSTOMER)
        min_date, max_date = customers_df.selectExpr(
            "min(extractdate)", "max(extractdate)"
        ).first()
        if min_date is not None and not is_batch_committed(table, batch_id):
            sources = Sources(warehouse.spark, source_folder).with_table(
                "salescustomer", customers_df
            )
            staged_members = stage_redacted_members(
                sources.between(min_date, max_date), warehouse, CUSTOMER
            )
            merge_into_dimension(table, staged_members, stream_batch=batch_id)

    return landing.start(
        landing.stream(warehouse.spark, "salescustomer"),
        warehouse,
        CUSTOMER.name,
        merge_batch,
    )
