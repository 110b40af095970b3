"""Read and write the control table, which stores one high-water mark per incremental load."""

from __future__ import annotations

from datetime import datetime
from threading import Lock

from pyspark.sql import functions as F

from starmart.runtime import create_literal_df
from starmart.warehouse.catalog import Warehouse
from starmart.warehouse.schema import RUN_CONTROL

# Fact loads run concurrently and write their watermarks to the same table.
_write_lock = Lock()


def read_watermark(warehouse: Warehouse, load_name: str) -> int | None:
    """Return the highest ID a load has processed, or None if its watermark is missing, null or empty."""
    raw_watermark = _read_raw_watermark(warehouse, load_name)
    return int(raw_watermark) if raw_watermark else None


def read_landing_watermark(warehouse: Warehouse, load_name: str) -> datetime | None:
    """Return the latest landing time processed by a load that uses a timestamp watermark rather than an ID."""
    raw_watermark = _read_raw_watermark(warehouse, load_name)
    return datetime.fromisoformat(raw_watermark) if raw_watermark else None


def store_watermark(
    warehouse: Warehouse, load_name: str, watermark: int | datetime | None
) -> None:
    """Upsert a load's watermark and update timestamp, leaving other loads' rows unchanged."""
    watermark_df = create_literal_df(
        warehouse.spark,
        [
            {
                "pipeline_name": load_name,
                "last_watermark_value": None if watermark is None else str(watermark),
            }
        ],
        "pipeline_name string, last_watermark_value string",
    )
    with _write_lock:
        control_table = warehouse.table(RUN_CONTROL)
        other_loads_df = control_table.read().filter(
            F.col("pipeline_name") != load_name
        )
        control_table.replace(
            control_table.stage(
                other_loads_df.unionByName(control_table.conform(watermark_df))
            )
        )


def advance_watermark(warehouse: Warehouse, load_name: str, max_id: int | None) -> None:
    """Advance a load's watermark to a batch's ``max_id``. The watermark never decreases; None is a no-op."""
    if max_id is None:
        return
    current_watermark = read_watermark(warehouse, load_name)
    if current_watermark is None or max_id > current_watermark:
        store_watermark(warehouse, load_name, max_id)


def _read_raw_watermark(warehouse: Warehouse, load_name: str) -> str | None:
    watermark_df = warehouse.read(RUN_CONTROL).filter(
        F.col("pipeline_name") == load_name
    )
    row = watermark_df.select("last_watermark_value").first()
    return row[0] if row else None
