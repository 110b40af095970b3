"""Tests for streaming jobs across micro-batches, restarts and replays."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from itertools import count
from pathlib import Path

import pytest

from starmart.streaming.landing import LandingZone
from starmart.streaming.loads import stream_customers, stream_sales
from starmart.streaming.order_join import (
    MATCHED_LINES,
    PENDING_LINES,
    read_line_status,
    stream_order_lines,
)
from starmart.streaming.stock import (
    STOCK_READINGS,
    read_latest_stock_levels,
    stream_stock_levels,
)
from starmart.streaming.totals import (
    LANDING_VOLUME,
    MONTHLY_REVENUE,
    read_monthly_revenue,
    stream_landing_volume,
    stream_monthly_revenue,
)
from starmart.warehouse.schema import CUSTOMER, SALES
from tests.builders import (
    FEBRUARY,
    JANUARY,
    MARCH,
    make_entity,
    make_extract,
    make_sales_line,
    make_order,
    stock,
    write_table,
)
from tests.comparison import collect_sorted_rows


@pytest.fixture
def landing(tmp_path):
    return LandingZone(str(tmp_path / "landing"))


@pytest.fixture
def land(landing):
    file_ids = count()

    def write_landing_files(**tables: list[dict]) -> None:
        for table, rows in tables.items():
            hidden_path = Path(
                landing.folder, f"{table}.parquet", f"_{next(file_ids)}.parquet"
            )
            write_table(hidden_path, table, rows)
            hidden_path.rename(
                hidden_path.with_name(hidden_path.name.removeprefix("_"))
            )

    return write_landing_files


@pytest.fixture
def static(make_sources):
    return make_sources(
        salesorderheader=[
            make_order(1, subtotal=100, taxamt=10),
            make_order(2, orderdate="2010-12-01"),
        ],
        salescustomer=make_extract(JANUARY, {"customerid": 1}),
        product=make_extract(JANUARY, {"productid": 1, "standardcost": 4}),
        businessentity=make_extract(
            [JANUARY, FEBRUARY, MARCH], make_entity("store", 1)
        ),
    ).folder


FIRST_LINES = [
    make_sales_line(5),
    make_sales_line(5),
    make_sales_line(6, orderqty=None),
]
LATER_LINES = [
    make_sales_line(5),
    make_sales_line(6, orderqty=None),
    make_sales_line(1, 2),
    make_sales_line(7),
    make_sales_line(8, 99, landedat="2011-01-02"),
]


def test_sales_load_exactly_once_across_batches_and_replay(
    landing, land, static, warehouse, stop_after_publishing
):
    land(salesorderdetail=FIRST_LINES)
    with stop_after_publishing(SALES):
        stream_sales(landing, static, warehouse, JANUARY).awaitTermination()
    land(salesorderdetail=LATER_LINES)
    stream_sales(landing, static, warehouse, JANUARY).awaitTermination()
    assert collect_sorted_rows(
        warehouse.read(SALES), "fact_sales_id", "sales_order_line_id"
    ) == [(1, 5), (2, 1), (3, 7)]
    assert collect_sorted_rows(
        warehouse.read(SALES.quarantine), "sales_order_line_id"
    ) == [(6,)]


def test_revenue_deduplicates_lines_across_batches_and_replay(
    landing, land, static, warehouse, stop_after_publishing
):
    land(salesorderdetail=FIRST_LINES)
    with stop_after_publishing(MONTHLY_REVENUE):
        stream_monthly_revenue(landing, static, warehouse, JANUARY).awaitTermination()
    assert collect_sorted_rows(read_monthly_revenue(warehouse)) == [
        (2011, 1, 11, 10, 6, 0.6)
    ]
    land(salesorderdetail=LATER_LINES)
    stream_monthly_revenue(landing, static, warehouse, JANUARY).awaitTermination()
    assert collect_sorted_rows(read_monthly_revenue(warehouse)) == [
        (2010, 12, 10, 10, 6, 0.6),
        (2011, 1, 22, 20, 12, 0.6),
    ]


def test_landing_volume_counts_duplicates_and_late_data_with_one_file_per_batch(
    landing, land, static, warehouse
):
    for lines in (FIRST_LINES, [], LATER_LINES):
        land(salesorderdetail=lines)
    query = stream_landing_volume(
        LandingZone(landing.folder, max_files=1), static, warehouse
    )
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 2
    assert collect_sorted_rows(warehouse.read(LANDING_VOLUME)) == [
        (date(2011, 1, 2), 1, 1, 0, 1, 0),
        (date(2011, 1, 10), 7, 4, 1, 0, 1),
    ]


def test_replayed_customer_backlog_creates_no_extra_scd2_versions(
    landing, land, static, warehouse, stop_after_publishing
):
    def make_customer(customer_id: int, extract_date: date, territory_id: int) -> dict:
        return {
            "customerid": customer_id,
            "storeid": 1,
            "territoryid": territory_id,
            "extractdate": extract_date,
        }

    land(
        salescustomer=[
            make_customer(1, JANUARY, 1),
            make_customer(2, JANUARY, 1),
            make_customer(1, FEBRUARY, 2),
        ]
    )
    with stop_after_publishing(CUSTOMER):
        stream_customers(landing, static, warehouse).awaitTermination()
    land(salescustomer=[make_customer(2, FEBRUARY, 1), make_customer(1, MARCH, 1)])
    stream_customers(landing, static, warehouse).awaitTermination()
    columns = ("customer_key", "customer_nk", "territory_nk", "valid_from", "valid_to")
    assert collect_sorted_rows(warehouse.read(CUSTOMER), *columns) == [
        (1, 1, 1, JANUARY, FEBRUARY),
        (2, 2, 1, JANUARY, None),
        (3, 1, 2, FEBRUARY, MARCH),
        (4, 1, 1, MARCH, None),
    ]


@pytest.mark.parametrize(
    "table", [MATCHED_LINES, PENDING_LINES], ids=lambda table: table.name
)
def test_unmatched_lines_stay_pending_across_restarts_until_header_arrives(
    landing, land, warehouse, stop_after_publishing, table
):
    land(
        salesorderdetail=[
            make_sales_line(1, 1),
            make_sales_line(2, 2),
            make_sales_line(3, 3),
        ],
        salesorderheader=[make_order(1)],
    )
    stream_order_lines(landing, warehouse).awaitTermination()
    assert collect_sorted_rows(
        warehouse.read(PENDING_LINES), "sales_order_line_id"
    ) == [(2,), (3,)]

    land(
        salesorderdetail=[
            make_sales_line(1, 1),
            make_sales_line(3, 3),
            make_sales_line(4, 1),
        ],
        salesorderheader=[make_order(2, subtotal=30, freight=1)],
    )
    with stop_after_publishing(table):
        stream_order_lines(landing, warehouse).awaitTermination()
    land(
        salesorderdetail=[make_sales_line(2, 2), make_sales_line(5, 2, unitprice=None)]
    )
    stream_order_lines(landing, warehouse).awaitTermination()
    assert collect_sorted_rows(
        read_line_status(warehouse),
        "sales_order_line_id",
        "status",
        "sales_order_number",
        "total_due_line",
    ) == [
        (1, "matched", "SO1", 10),
        (2, "matched", "SO2", Decimal("10.3333")),
        (3, "waiting", None, None),
        (4, "matched", "SO1", 10),
        (5, "matched", "SO2", None),
    ]


def test_out_of_order_stock_reading_does_not_overwrite_latest(
    landing, land, warehouse, stop_after_publishing
):
    land(
        productinventory=make_extract(MARCH, stock(1, 1, 0), stock(1, 2, None))
        + make_extract(JANUARY, stock(1, 1, -1))
    )
    with stop_after_publishing(STOCK_READINGS):
        stream_stock_levels(landing, warehouse).awaitTermination()
    land(productinventory=make_extract(FEBRUARY, stock(1, 1, 8), stock(1, 2, 3)))
    stream_stock_levels(landing, warehouse).awaitTermination()
    assert collect_sorted_rows(read_latest_stock_levels(warehouse)) == [
        (1, 1, MARCH, 0, 8, 2),
        (1, 2, FEBRUARY, 3, None, 0),
    ]


def test_polling_job_processes_new_files_without_restart(landing, land, warehouse):
    land(productinventory=make_extract(JANUARY, stock(1, 1, 4)))
    query = stream_stock_levels(
        LandingZone(landing.folder, poll_interval="100 milliseconds"), warehouse
    )
    try:
        query.processAllAvailable()
        land(productinventory=make_extract(FEBRUARY, stock(1, 1, 6)))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(read_latest_stock_levels(warehouse)) == [
        (1, 1, FEBRUARY, 6, 4, 0)
    ]
