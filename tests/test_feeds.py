"""Tests for sales lines held as pending until their order can be resolved."""

from __future__ import annotations

from starmart.plans.feeds import sales_feed
from tests.builders import JANUARY, make_extract, make_sales_line, make_order
from tests.comparison import collect_sorted_rows


def test_identifies_pending_lines_without_shuffling_batch(
    make_sources, warehouse, configure, write_plans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "2k"})
    sources = make_sources(
        salescustomer=make_extract(JANUARY, {"customerid": 1}),
        salesorderheader=[
            make_order(1, customerid=2),
            *(make_order(n) for n in range(2, 5000)),
        ],
        salesorderdetail=[
            make_sales_line(-1, None),
            make_sales_line(0, 0),
            *(make_sales_line(n, n) for n in range(5000)),
        ],
    )
    feed = sales_feed("lines")
    with feed.next_batch(sources.on(JANUARY), warehouse) as batch:
        assert batch.table("salesorderdetail").count() == 5002
    assert collect_sorted_rows(warehouse.read(feed.pending), "salesorderdetailid") == [
        (-1,),
        (0,),
        (1,),
    ]
    assert "SortMergeJoin" not in write_plans[feed.pending.name]
