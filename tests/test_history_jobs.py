"""Test backfills, personal data erasure and the order snapshot. All names and addresses are fictitious."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starmart.plans.backfill import backfill_extract
from starmart.plans.dimensions import catch_up_dimensions, refresh_dimensions
from starmart.plans.erasure import erase_persons
from starmart.plans.lifecycle import ORDER_LIFECYCLE, track_orders
from starmart.sources.extracts import SourceError
from starmart.warehouse.schema import CUSTOMER, EMPLOYEE, PRODUCT, RUN_CONTROL
from tests.builders import (
    FEBRUARY,
    JANUARY,
    MARCH,
    make_entity,
    make_extract,
    make_sales_line,
    make_order,
)
from tests.comparison import make_df, collect_sorted_rows

APRIL = date(2011, 4, 30)


def make_product_color_history(**colors_by_product: str) -> list[dict]:
    """Build extract rows for ``p1``, ``p2``, ... from one color code per month from January (``-`` if absent)."""
    return [
        {"productid": int(name[1:]), "color": color, "extractdate": extract_date}
        for name, color_codes in colors_by_product.items()
        for color, extract_date in zip(color_codes, (JANUARY, FEBRUARY, MARCH, APRIL))
        if color != "-"
    ]


def test_backfill_merges_late_extract_and_next_refresh_preserves_it(
    make_sources, warehouse, stop_before_publishing
):
    sources = make_sources(
        product=make_product_color_history(
            p1="ABAA", p2="ABBB", p3="ABCC", p4="-A--", p5="AAAA"
        )
    )
    for extract_date in (JANUARY, MARCH):
        refresh_dimensions(sources, warehouse, extract_date, [PRODUCT])
    with pytest.raises(SourceError, match="no longer there"):
        backfill_extract(
            make_sources(product=make_product_color_history(p1="-B")),
            warehouse,
            FEBRUARY,
            [PRODUCT],
        )
    with stop_before_publishing(PRODUCT):
        backfill_extract(sources, warehouse, FEBRUARY, [PRODUCT])
    for _ in range(2):
        backfill_extract(sources, warehouse, FEBRUARY, [PRODUCT])
    assert warehouse.table(PRODUCT).version == 3

    refresh_dimensions(sources, warehouse, APRIL, [PRODUCT])
    assert collect_sorted_rows(
        warehouse.read(PRODUCT),
        "product_nk",
        "valid_from",
        "valid_to",
        "color",
        "product_key",
    ) == [
        (1, JANUARY, FEBRUARY, "A", 1),
        (1, FEBRUARY, MARCH, "B", 7),
        (1, MARCH, None, "A", 10),
        (2, JANUARY, FEBRUARY, "A", 2),
        (2, FEBRUARY, None, "B", 5),
        (3, JANUARY, FEBRUARY, "A", 3),
        (3, FEBRUARY, MARCH, "B", 8),
        (3, MARCH, None, "C", 6),
        (4, FEBRUARY, None, "A", 9),
        (5, JANUARY, None, "A", 4),
    ]


def test_erasure_persists_after_refresh_and_returns_all_superseded_paths(
    spark, make_sources, warehouse, stop_before_publishing
):
    months = [JANUARY, FEBRUARY, MARCH]
    persons = [
        make_entity("person", n, firstname="Kim", lastname=name)
        for n, name in ((1, "Erased"), (2, "Kept"))
    ]
    sources = make_sources(
        businessentity=make_extract(months, *persons, make_entity("salesperson", 1)),
        salescustomer=make_extract(
            months, *({"customerid": n, "personid": n} for n in (1, 2))
        ),
        personcontact=[
            make_entity("email", 1, contact=f"{day}@example.com", extractdate=day)
            for day in months
        ],
    )
    catch_up_dimensions(sources, warehouse, [CUSTOMER, EMPLOYEE], through=FEBRUARY)
    requests_df = make_df(spark, "id int", (1,), (1,), (None,), (77,))
    with stop_before_publishing(CUSTOMER):
        erase_persons(warehouse, requests_df)
    superseded_paths = erase_persons(warehouse, requests_df)
    assert erase_persons(warehouse, requests_df) == superseded_paths

    refresh_dimensions(sources, warehouse, MARCH, [CUSTOMER, EMPLOYEE])
    assert collect_sorted_rows(
        warehouse.read(CUSTOMER),
        "customer_key",
        "customer_name",
        "email_address",
        "valid_to",
    ) == [
        (1, None, None, FEBRUARY),
        (2, "Kim Kept", None, None),
        (3, None, None, None),
    ]
    assert collect_sorted_rows(
        warehouse.read(EMPLOYEE), "employee_key", "employee_name"
    ) == [(1, None)]
    pii_files = [
        file
        for file in Path(warehouse.location).rglob("*.parquet")
        if "Erased" in str(pq.read_table(file))
    ]
    assert pii_files and all(
        str(file).startswith(tuple(superseded_paths)) for file in pii_files
    )


def test_order_lifecycle_is_tracked_from_entry_to_shipment(
    make_sources, warehouse, stop_before_publishing
):
    def make_order_sources(*orders: dict):
        lines = [
            make_sales_line(1),
            make_sales_line(2, 2),
            make_sales_line(2, 2),
            make_sales_line(3, 3),
            make_sales_line(4, 4),
            make_sales_line(0, 4, landedat="2011-02-03"),
            make_sales_line(5, 5),
        ]
        customers = make_extract([JANUARY, FEBRUARY], {"customerid": 1})
        return make_sources(
            salescustomer=customers,
            salesorderheader=list(orders),
            salesorderdetail=lines,
        )

    old_order = make_order(1, orderdate="2010-12-01", shipdate="2010-12-02")
    recent_orders = [
        make_order(2, duedate="2011-01-31"),
        make_order(3, duedate="2011-01-30", shipdate="2011-02-01"),
        make_order(4),
    ]
    track_orders(make_order_sources(old_order, *recent_orders), warehouse, JANUARY)
    assert collect_sorted_rows(
        warehouse.read(ORDER_LIFECYCLE), "salesorderid", "status", "ship_date_key"
    ) == [
        (1, "shipped", 20101202),
        (2, "open", None),
        (3, "overdue", None),
        (4, "open", None),
    ]
    december_partition = warehouse.table(ORDER_LIFECYCLE).partitions()[201012]
    updated_sources = make_order_sources(old_order, *recent_orders, make_order(5))
    with stop_before_publishing(RUN_CONTROL):
        track_orders(updated_sources, warehouse, FEBRUARY)
    track_orders(updated_sources, warehouse, FEBRUARY)
    table = warehouse.table(ORDER_LIFECYCLE)
    assert (table.version, table.partitions()[201012]) == (2, december_partition)
    assert collect_sorted_rows(
        table.read(),
        "salesorderid",
        "status",
        "net_sales",
        "first_loaded",
        "last_changed",
    ) == [
        (1, "shipped", 10, JANUARY, JANUARY),
        (2, "overdue", 10, JANUARY, FEBRUARY),
        (3, "shipped", 10, JANUARY, FEBRUARY),
        (4, "open", 20, JANUARY, FEBRUARY),
        (5, "open", 10, FEBRUARY, FEBRUARY),
    ]
    with pytest.raises(SourceError, match="already been brought to 2011-02-28"):
        track_orders(updated_sources, warehouse, JANUARY)

    track_orders(
        make_order_sources(old_order | {"shipdate": "2010-12-09"}, *recent_orders),
        warehouse,
        FEBRUARY,
        recheck=True,
    )
    assert collect_sorted_rows(
        warehouse.read(ORDER_LIFECYCLE).filter("salesorderid = 1"), "shipping_days"
    ) == [(8,)]
