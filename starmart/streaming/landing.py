"""Shared streaming utilities for reading a landing folder and applying each micro-batch exactly once.

Rows can arrive out of order and late data must not be dropped, so state can never be expired by an
event-time watermark. The jobs therefore keep state in stored tables rather than on the executors.
This keeps the state queryable and lets joins use adaptive skew handling.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.dedup import IdRanges, find_new_rows, filter_by_id_ranges
from starmart.sources.schemas import get_source_schema
from starmart.warehouse.catalog import Warehouse
from starmart.warehouse.storage import StoredTable


@dataclass(frozen=True)
class LandingZone:
    """A folder that receives fully written Parquet files under ``<table>.parquet/``, at any depth.

    By default, a job processes the available data in micro-batches of at most ``max_files`` files and
    then stops. Set ``poll_interval`` (e.g. ``"1 minute"``) to keep it running.
    """

    folder: str
    max_files: int | None = None
    poll_interval: str | None = None

    def stream(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a source table as a stream, using its declared schema."""
        reader = spark.readStream.schema(get_source_schema(table)).option(
            "recursiveFileLookup", True
        )
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return reader.parquet(f"{self.folder}/{table}.parquet")

    def start(
        self,
        stream_df: DataFrame,
        warehouse: Warehouse,
        job_name: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a streaming query, or resume it from the checkpoint stored alongside the warehouse tables."""
        trigger = (
            {"processingTime": self.poll_interval}
            if self.poll_interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{warehouse.location}/checkpoints/{job_name}"
        )
        return writer.trigger(**trigger).foreachBatch(process_batch).start()


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Check whether the table's ``stream_batch`` mark equals ``batch_id``. Spark only replays the last batch."""
    return table.marks.get("stream_batch") == batch_id


def filter_new_rows(
    df: DataFrame, target_table: StoredTable, id_ranges: IdRanges | None
) -> DataFrame:
    """Return rows whose key is not in ``target_table``, scanning it only within the keys' ``id_ranges``."""
    key = target_table.definition.key
    return find_new_rows(
        df, filter_by_id_ranges(target_table.read(), key, id_ranges), key
    )


def add_to_totals(
    table: StoredTable, increments_df: DataFrame, keys: Sequence[str], batch_id: int
) -> None:
    """Add a micro-batch to the running totals grouped by ``keys``, unless it is already committed."""
    if is_batch_committed(table, batch_id):
        return
    sum_exprs = (
        F.expr(f"sum({name}) AS {name}")
        for name in table.definition.columns
        if name not in keys
    )
    totals_df = table.read().unionByName(increments_df).groupBy(*keys).agg(*sum_exprs)
    table.replace(table.stage(totals_df), stream_batch=batch_id)
