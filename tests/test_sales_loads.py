"""Tests for full and incremental loads of the sales fact table, with hand-calculated results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from starmart.plans.dimensions import refresh_dimensions
from starmart.warehouse.control import advance_watermark, read_watermark
from starmart.warehouse.schema import PRODUCT, PROMOTION, RUN_CONTROL, SALES, TERRITORY
from tests.builders import (
    FEBRUARY,
    JANUARY,
    make_code,
    make_extract,
    make_sales_line,
    make_order,
)
from tests.comparison import make_df, collect_sorted_rows

CUSTOMERS = make_extract([JANUARY, FEBRUARY], {"customerid": 1})
AMOUNT_COLUMNS = [
    name
    for name, dtype in SALES.columns.items()
    if dtype == "decimal(18,4)" and name != "unit_price"
]


def parse_decimals(text: str) -> list[Decimal]:
    return [Decimal(number) for number in text.split()]


@pytest.fixture
def worked_example(make_sources, warehouse):
    def make_header(order_id, dates, amounts, territory_id=1):
        values = zip(
            ("orderdate", "duedate", "shipdate", "subtotal", "taxamt", "freight"),
            (*dates, *amounts),
        )
        return make_order(order_id, territoryid=territory_id, **dict(values))

    sources = make_sources(
        salescustomer=CUSTOMERS,
        product=make_extract(
            JANUARY, {"productid": 1, "standardcost": 6}, {"productid": 2}
        ),
        codelist=make_extract(
            JANUARY,
            make_code("salesterritory", 1, "North"),
            make_code("specialoffer", 5),
            make_code("specialoffer", 6),
        ),
        specialofferproduct=[
            {"specialofferid": offer_id, "productid": 1} for offer_id in (4, 5, 6)
        ],
        salesorderheader=[
            make_header(1, ("2011-05-31", "2011-06-07", "2011-06-07"), (100, 8, 2.5)),
            make_header(
                2, ("2011-05-31", "2011-06-12", None), (0, 5, 1), territory_id=None
            ),
            make_header(
                3, ("2011-06-01 23:00", "2011-06-02", "2011-06-02 01:00"), (3, 1, 1)
            ),
            make_header(4, (None, None, None), (10, 0, 0)),
        ],
        salesorderdetail=[
            make_sales_line(1, 1, orderqty=4),
            make_sales_line(1, 1, orderqty=4),
            make_sales_line(
                2, 1, productid=2, orderqty=3, unitprice=25, unitpricediscount=0.2
            ),
            make_sales_line(3, 2),
            make_sales_line(4, 3, productid=3, unitprice=1),
            make_sales_line(5, 4, unitprice=None),
            make_sales_line(6, 99),
        ],
    )
    refresh_dimensions(sources, warehouse, JANUARY, [PRODUCT, TERRITORY, PROMOTION])
    return sources


@pytest.fixture
def two_months(make_sources):
    return make_sources(
        salescustomer=CUSTOMERS,
        product=make_extract(JANUARY, {"productid": 1, "standardcost": 1})
        + make_extract(FEBRUARY, {"productid": 1, "standardcost": 2}),
        salesorderheader=[make_order()],
        salesorderdetail=[
            make_sales_line(1),
            make_sales_line(5, landedat="2011-02-01"),
            make_sales_line(9, landedat="2011-01-31 23:59:59.999999"),
            make_sales_line(10, landedat="2011-02-01"),
            make_sales_line(11, landedat="2011-02-01", orderqty=None),
            make_sales_line(12, landedat="2011-03-01"),
        ],
    )


def test_watermark_compares_numerically_never_decreases_and_preserves_other_rows(
    spark, warehouse
):
    control_table = warehouse.table(RUN_CONTROL)
    blank_watermarks_df = make_df(
        spark,
        "pipeline_name string, last_watermark_value string",
        ("empty", ""),
        ("null", None),
    )
    control_table.replace(control_table.stage(blank_watermarks_df))
    other_pipeline_rows = collect_sorted_rows(control_table.read())
    for max_id in (0, 9, 10, 2, None):
        advance_watermark(warehouse, "mine", max_id)
    assert [
        read_watermark(warehouse, name) for name in ("mine", "empty", "null", "missing")
    ] == [10, None, None, None]
    assert (
        collect_sorted_rows(
            warehouse.read(RUN_CONTROL).filter("pipeline_name != 'mine'")
        )
        == other_pipeline_rows
    )
