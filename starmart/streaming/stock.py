"""Track the latest stock level for each product and location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.streaming.landing import LandingZone, is_batch_committed
from starmart.warehouse.catalog import Warehouse
from starmart.warehouse.schema import Table

# Stores only the two latest readings per product and location, newest first.
STOCK_READINGS = Table(
    name="stock_levels",
    columns={
        "productid": "bigint",
        "locationid": "bigint",
        "readings": "array<struct<extractdate: date, quantity: int>>",
        "stockout_count": "bigint",
        "bucket": "int",
    },
    partition="bucket",
)


def stream_stock_levels(
    landing: LandingZone, warehouse: Warehouse, num_buckets: int = 32
) -> StreamingQuery:
    """Upsert incoming stock extracts, which may arrive out of order. Rows with a null quantity are ignored.

    Products are hashed into ``num_buckets`` partitions, and each micro-batch reads and rewrites only
    the affected ones. An existing table keeps its original bucket count.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = warehouse.table(STOCK_READINGS)
        if is_batch_committed(table, batch_id):
            return
        effective_num_buckets = table.marks.get("buckets", num_buckets)
        updates_df = batch_df.filter("quantity IS NOT NULL").selectExpr(
            "productid",
            "locationid",
            "array(struct(extractdate, quantity)) AS readings",
            "if(quantity <= 0, 1L, 0L) AS stockout_count",
            f"int(pmod(xxhash64(productid), {effective_num_buckets:d})) AS bucket",
        )
        affected_buckets = {
            row.bucket for row in updates_df.select("bucket").distinct().collect()
        }
        # Groups are bounded: one stored row plus at most one row per extract date in the micro-batch.
        merged_df = (
            table.read(affected_buckets)
            .unionByName(updates_df)
            .groupBy("bucket", "productid", "locationid")
            .agg(
                F.expr(
                    "slice(sort_array(flatten(collect_list(readings)), false), 1, 2) AS readings"
                ),
                F.sum("stockout_count").alias("stockout_count"),
            )
        )
        staged_batch = table.stage(merged_df.hint("rebalance", "bucket"))
        table.replace_partitions(
            staged_batch,
            affected_buckets,
            stream_batch=batch_id,
            buckets=effective_num_buckets,
        )

    return landing.start(
        landing.stream(warehouse.spark, "productinventory"),
        warehouse,
        STOCK_READINGS.name,
        upsert_batch,
    )


def read_latest_stock_levels(warehouse: Warehouse) -> DataFrame:
    """Return the latest date and quantity, previous quantity and stockout count per product and location."""
    return warehouse.read(STOCK_READINGS).selectExpr(
        "productid",
        "locationid",
        "readings[0].extractdate AS last_seen",
        "readings[0].quantity AS quantity_on_hand",
        "get(readings, 1).quantity AS previous_quantity",
        "stockout_count",
    )
