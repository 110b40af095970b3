"""Test upserts, repairs, compaction, summaries and exports of the stored sales fact table."""

from __future__ import annotations
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from starmart.plans.compaction import compact
from starmart.plans.corrections import upsert_sales
from starmart.plans.dimensions import refresh_dimensions
from starmart.warehouse.schema import CUSTOMER, PRODUCT, SALES, Table
from tests.builders import (
    FEBRUARY,
    JANUARY,
    make_entity,
    make_extract,
    make_sales_line,
    make_order,
)

DIMENSION_SOURCES = {
    "product": make_extract(JANUARY, {"productid": 1, "standardcost": 1})
    + make_extract(
        FEBRUARY,
        {"productid": 1, "standardcost": 2},
        {"productid": 2, "standardcost": 3},
    ),
    "salescustomer": make_extract(
        [JANUARY, FEBRUARY], *({"customerid": n, "storeid": n} for n in (1, 2))
    ),
    "businessentity": make_extract(JANUARY, make_entity("store", 1, name="Old"))
    + make_extract(
        FEBRUARY, make_entity("store", 1, name="New"), make_entity("store", 2)
    ),
}
ORDERS = [
    make_order(1, orderdate="2010-11-05"),
    make_order(2, orderdate="2010-12-05"),
    make_order(3),
    make_order(4),
]
LINES = [
    make_sales_line(10, 1),
    make_sales_line(20, 2),
    make_sales_line(30, 3),
    make_sales_line(40, 4),
]


def test_compact_merges_small_files_in_one_folder(spark, warehouse):
    table = warehouse.table(
        Table(name="ids", columns={"id": "bigint", "month": "int"}, partition="month")
    )
    table.append(
        table.stage(
            spark.range(400).selectExpr("id", "1 AS month"), max_rows_per_file=10
        )
    )
    assert (compact(table), compact(table)) == (1, 0)
    assert (len(table.read().inputFiles()), table.read().count()) == (1, 400)


def test_compact_rewrites_entire_unpartitioned_table_and_preserves_watermarks(
    spark, warehouse
):
    table = warehouse.table(Table(name="ids", columns={"id": "bigint"}))
    for start in (0, 3, 6):
        table.append(table.stage(spark.range(start, start + 3)), last_id=start + 2)
    assert compact(table) == 3
    assert (len(table.folders), table.marks, table.read().count()) == (
        1,
        {"last_id": 8},
        9,
    )
