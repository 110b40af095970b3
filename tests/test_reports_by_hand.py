"""Edge-case tests for reports and audits, using small datasets with hand-calculated results."""

from __future__ import annotations

from datetime import date

import pytest

from starmart.audits.constraints import check_foreign_keys, check_not_null, check_unique
from starmart.audits.sales import reconcile_lines
from starmart.audits.sources import duplicate_customers
from starmart.audits.watermarks import find_missed_lines
from starmart.operators.scd import find_attribute_changes
from starmart.reports import channels, customers, delivery, history, inventory, products
from starmart.reports.fifo import compute_fifo_costs
from starmart.reports.star import SourceStar
from starmart.staging.sales import read_product_offers
from starmart.warehouse.schema import PRODUCT, SALES
from tests.builders import (
    FEBRUARY,
    JANUARY,
    MARCH,
    make_code,
    make_entity,
    make_extract,
    make_sales_line,
    make_order,
    make_purchase_line,
    stock,
)
from tests.comparison import collect_sorted_rows

DIMENSION_SOURCES = {
    "product": make_extract(
        MARCH, *({"productid": product_id} for product_id in range(1, 6))
    ),
    "salescustomer": make_extract(
        MARCH,
        *({"customerid": customer_id, "storeid": 1} for customer_id in range(1, 6)),
    ),
    "businessentity": make_extract(MARCH, make_entity("store", 1)),
}


@pytest.fixture
def star(make_sources):
    return lambda **tables: SourceStar(
        make_sources(**(DIMENSION_SOURCES | tables)), MARCH
    )


def test_abc_class_thresholds_are_inclusive(star):
    lines = [
        make_sales_line(n, productid=n, unitprice=price)
        for n, price in enumerate([80, 15, 5, 0], start=1)
    ]
    classes_df = products.abc_classes(
        star(salesorderheader=[make_order()], salesorderdetail=lines)
    )
    assert collect_sorted_rows(
        classes_df, "place", "cumulative_share", "abc_class"
    ) == [(1, 0.8, "A"), (2, 0.95, "B"), (3, 1, "C")]


def test_sales_bridge_separates_volume_price_and_assortment_effects(star):
    lines = [
        make_sales_line(1, 1, orderqty=2),
        make_sales_line(2, 1, productid=2, unitprice=7),
        make_sales_line(3, 2, orderqty=3, unitprice=12),
        make_sales_line(4, 2, productid=3, unitprice=4),
    ]
    bridge_df = products.sales_bridge(
        star(
            salesorderheader=[make_order(1, orderdate="2010-01-10"), make_order(2)],
            salesorderdetail=lines,
        )
    )
    assert collect_sorted_rows(bridge_df) == [
        (date(2010, 1, 1), None, 0, 0, 0, 27, 27),
        (date(2011, 1, 1), None, 27, 10, 6, -3, 40),
    ]


def test_tied_customers_get_equal_rfm_scores(star):
    amounts = {1: 10, 2: 10, 3: 10, 4: 20, 5: 30}
    sales_star = star(
        salesorderheader=[make_order(n, customerid=n) for n in amounts],
        salesorderdetail=[
            make_sales_line(n, n, unitprice=amount) for n, amount in amounts.items()
        ],
    )
    scores = collect_sorted_rows(
        customers.rfm_scores(sales_star, MARCH), "value_score", "recency_score"
    )
    assert scores == [(1, 1), (1, 1), (1, 1), (4, 1), (5, 1)]


def test_channel_cube_totals_count_distinct_order_numbers(star):
    sales_star = star(
        creditcard=make_extract(MARCH, {"creditcardid": 1, "cardtype": "Gold"}),
        salesorderheader=[
            make_order(1),
            make_order(2, salesordernumber="SO1", creditcardid=1),
            make_order(3),
            make_order(4, salesordernumber=None),
        ],
        salesorderdetail=[make_sales_line(n, n) for n in (1, 2, 3, 4)],
    )
    by_card_df = channels.channel_cube(sales_star).filter("rolled_up >= 6")
    assert collect_sorted_rows(by_card_df, "rolled_up", "card_type", "order_count") == [
        (6, None, 2),
        (6, "Gold", 1),
        (7, None, 2),
    ]


def test_backlog_includes_earlier_orders_and_closes_them_on_ship_date(star):
    orders = [
        make_order(
            1, orderdate="1999-12-31", duedate="2011-01-01 23:00", shipdate="2011-01-03"
        ),
        make_order(2, orderdate="2011-01-02"),
        make_order(3, orderdate="2011-01-02 08:00", shipdate="2011-01-02 20:00"),
    ]
    sales_star = star(
        salesorderheader=orders,
        salesorderdetail=[make_sales_line(n, n) for n in (1, 2, 3)],
    )
    backlog = collect_sorted_rows(
        delivery.daily_backlog(sales_star, date(2011, 1, 1), date(2011, 1, 3))
    )
    assert [row[1:] for row in backlog] == [(1, 10, 0), (2, 20, 1), (1, 10, 0)]


def test_null_quantity_ends_stockout_period(star):
    quantities = {JANUARY: (0, 0), FEBRUARY: (-1, None), MARCH: (4, 0)}
    stock_levels = [
        row
        for day, pair in quantities.items()
        for row in make_extract(day, stock(1, 1, pair[0]), stock(2, 1, pair[1]))
    ]
    assert collect_sorted_rows(
        inventory.stockout_spells(star(productinventory=stock_levels))
    ) == [
        (1, 1, JANUARY, FEBRUARY, 2, MARCH),
        (2, 1, JANUARY, JANUARY, 1, None),
        (2, 1, MARCH, MARCH, 1, None),
    ]


def test_source_rows_get_first_matching_outcome_and_invalid_rows_are_quarantined_once(
    make_sources, warehouse
):
    sources = make_sources(
        **DIMENSION_SOURCES,
        salesorderheader=[
            make_order(1),
            make_order(2, orderdate=None),
            make_order(3, orderdate=None, customerid=99),
        ],
        salesorderdetail=[
            make_sales_line(1),
            *(make_sales_line(10 + n, n, orderqty=None) for n in (1, 1, 2, 3, 4)),
        ],
    )
    outcomes = ["copy", "incomplete", "loaded", "no_customer", "no_header", "undated"]
    assert collect_sorted_rows(
        reconcile_lines(sources, MARCH), "outcome", "line_count"
    ) == [(outcome, 1) for outcome in outcomes]
    check_not_null(sources, warehouse, MARCH)
    assert collect_sorted_rows(
        warehouse.read(SALES.quarantine), "sales_order_line_id", "missing_columns"
    ) == [
        (11, ["order_qty", "line_subtotal"]),
        (12, ["order_date_key", "order_qty", "line_subtotal"]),
    ]


def test_watermark_misses_late_arriving_lines_and_lines_of_late_arriving_customers(
    make_sources,
):
    sources = make_sources(
        salescustomer=make_extract([JANUARY, FEBRUARY], {"customerid": 1})
        + make_extract(FEBRUARY, {"customerid": 2}),
        salesorderheader=[make_order(1), make_order(2, customerid=2)],
        salesorderdetail=[
            make_sales_line(1, landedat="2011-02-01"),
            make_sales_line(2, 2),
            make_sales_line(3),
            make_sales_line(4, 2),
        ],
    )
    missed_lines = collect_sorted_rows(
        find_missed_lines(sources, [JANUARY, FEBRUARY]),
        "sales_order_line_id",
        "passed_on",
        "reason",
    )
    assert missed_lines == [(1, JANUARY, "late"), (2, JANUARY, "no_customer")]


def test_duplicate_customers_match_transitively_but_not_through_non_customers(
    make_sources,
):
    # All email addresses and phone numbers are synthetic.
    contacts = {
        10: [("email", "a@example.com")],
        20: [("email", " A@Example.com"), ("phone", "555")],
        30: [("phone", "555"), ("phone", "556"), ("email", "")],
        99: [("phone", "556"), ("phone", "557")],
        40: [("phone", "557"), ("email", "555"), ("email", "")],
    }
    person_by_customer = {1: 30, 2: 10, 3: 10, 4: 20, 5: 40, 6: None}
    sources = make_sources(
        salescustomer=make_extract(
            MARCH,
            *(
                {"customerid": customer_id, "personid": person_id}
                for customer_id, person_id in person_by_customer.items()
            ),
        ),
        personcontact=make_extract(
            MARCH,
            *(
                make_entity(contact_type, person_id, contact=value)
                for person_id in contacts
                for contact_type, value in contacts[person_id]
            ),
        ),
    )
    assert collect_sorted_rows(duplicate_customers(sources, MARCH)) == [
        (1, 1, 4),
        (2, 1, 4),
        (3, 1, 4),
        (4, 1, 4),
        (5, 5, 1),
    ]


def build_single_line_orders(*sales: tuple[str, dict]) -> dict[str, list[dict]]:
    """Build a header and a detail row per ``(order_date, values)`` pair; ``customerid`` is set on the header."""
    indexed_sales = [
        (order_id, order_date, dict(values))
        for order_id, (order_date, values) in enumerate(sales)
    ]
    orders = [
        make_order(n, orderdate=order_date, customerid=values.pop("customerid", 1))
        for n, order_date, values in indexed_sales
    ]
    return {
        "salesorderheader": orders,
        "salesorderdetail": [
            make_sales_line(n, n, **values) for n, _, values in indexed_sales
        ],
    }


def test_revenue_growth_uses_calendar_month_offsets(star):
    prices = {"2010-01-05": 10, "2010-02-05": 4, "2010-11-05": 5, "2011-01-05": 15}
    sales_tables = build_single_line_orders(
        *((order_date, {"unitprice": price}) for order_date, price in prices.items())
    )
    assert collect_sorted_rows(products.revenue_growth(star(**sales_tables))) == [
        (1, 2010, 1, 10, 0, 0, 10, 10, None),
        (1, 2010, 2, 4, 10, 0, 14, 14, None),
        (1, 2010, 11, 5, 0, 0, 19, 19, None),
        (1, 2011, 1, 15, 0, 10, 15, 24, 0.5),
    ]


def test_top_products_breaks_ties_by_id_and_excludes_unknown_products(star):
    lines = [
        make_sales_line(n, productid=product_id, unitprice=price)
        for n, (product_id, price) in enumerate(
            [(3, 4), (3, 5), (2, 9), (1, 8), (99, 50)]
        )
    ]
    top_products_df = products.top_products(
        star(salesorderheader=[make_order()], salesorderdetail=lines), places=2
    )
    assert collect_sorted_rows(
        top_products_df, "place", "product_nk", "net_sales", "units_sold"
    ) == [(1, 2, 9, 1), (2, 3, 9, 2)]


def test_sales_are_allocated_to_listed_offers_only(make_sources):
    sources = make_sources(
        **DIMENSION_SOURCES,
        codelist=make_extract(
            MARCH, make_code("specialoffer", 1), make_code("specialoffer", 2)
        ),
        specialofferproduct=[
            {"specialofferid": offer_id, "productid": product_id}
            for offer_id, product_id in [(1, 1), (2, 1), (9, 1), (9, 2)]
        ],
        salesorderheader=[make_order()],
        salesorderdetail=[
            make_sales_line(1),
            make_sales_line(2, unitpricediscount=0.5),
            make_sales_line(3, productid=2),
        ],
    )
    by_offer_df = products.compute_promotion_sales(
        SourceStar(sources, MARCH), read_product_offers(sources.on(MARCH))
    )
    assert collect_sorted_rows(by_offer_df) == [
        (2011, None, 1, 0, 10, 10),
        (2011, 1, 2, 1, 15, 7.5),
        (2011, 2, 2, 1, 15, 7.5),
    ]


@pytest.fixture
def trading(star):
    return star(
        product=make_extract(MARCH, {"productid": 1, "standardcost": 2}),
        salesorderheader=[make_order()],
        salesorderdetail=[make_sales_line(1, orderqty=3), make_sales_line(2)],
        purchaseorderheader=[{"purchaseorderid": 1, "orderdate": "2011-01-05"}],
        purchaseorderdetail=[
            make_purchase_line(1, orderqty=5),
            make_purchase_line(2, orderqty=6),
        ],
        productinventory=make_extract(date(2011, 1, 15), stock(1, 1, 6))
        + make_extract(JANUARY, stock(1, 1, 7), stock(1, 2, 3), stock(99, 9, 0))
        + make_extract(FEBRUARY, stock(1, 1, 2), stock(1, 2, None), stock(99, 9, 0)),
    )


def test_drill_across_avoids_join_fanout_and_uses_closing_stock(trading):
    assert collect_sorted_rows(products.drill_across(trading)) == [
        (1, 2011, 1, 4, 11, 10, 2.5),
        (1, 2011, 2, 0, 0, 2, None),
    ]


def test_turnover_divides_by_average_inventory_value(trading):
    assert collect_sorted_rows(inventory.turnover(trading)) == [
        (date(2011, 1, 1), None, 8, 16, 0.5),
        (date(2011, 2, 1), None, 0, 4, 0),
    ]


def test_inventory_movements_handle_unknown_ids_and_null_quantities(trading):
    assert collect_sorted_rows(inventory.movements(trading)) == [
        (JANUARY, 1, 1, 6, 7, 1, "up"),
        (JANUARY, 1, 2, None, 3, 3, "appeared"),
        (JANUARY, 99, 9, None, 0, 0, "appeared"),
        (FEBRUARY, 1, 1, 7, 2, -5, "down"),
        (FEBRUARY, 1, 2, 3, None, -3, "vanished"),
    ]


def test_cohorts_use_calendar_months_and_count_returns_as_activity(star):
    sales_tables = build_single_line_orders(
        ("2010-12-31", {}),
        ("2010-12-01", {"customerid": 2}),
        ("2011-01-01", {"orderqty": -1}),
        ("2011-01-20", {"customerid": 3}),
    )
    assert collect_sorted_rows(customers.cohorts(star(**sales_tables))) == [
        (date(2010, 12, 1), 0, 2, 2, 1, 20),
        (date(2010, 12, 1), 1, 2, 1, 0.5, -10),
        (date(2011, 1, 1), 0, 1, 1, 1, 10),
    ]


@pytest.fixture
def repriced(star):
    return star(
        product=make_extract(JANUARY, {"productid": 1, "standardcost": 1, "color": ""})
        + make_extract(FEBRUARY, {"productid": 1, "standardcost": 4, "listprice": 0}),
        **build_single_line_orders(
            ("2010-06-01", {}),
            ("2011-02-27 23:00", {}),
            ("2011-02-28", {}),
            ("2011-02-28", {"productid": 99}),
        ),
    )


def test_margin_uses_cost_as_of_order_date_and_falls_back_to_earliest_version(repriced):
    assert collect_sorted_rows(history.margin_as_of_order(repriced)) == [
        (2010, 6, 10, 9, 6, 1),
        (2011, 2, 30, 25, 22, 1),
    ]


def test_attribute_changes_ignore_blank_to_null_but_detect_null_to_zero(repriced):
    assert collect_sorted_rows(
        find_attribute_changes(repriced.history(PRODUCT), PRODUCT)
    ) == [
        (1, FEBRUARY, "list_price", None, "0.0000"),
        (1, FEBRUARY, "standard_cost", "1.0000", "4.0000"),
    ]


def test_shipping_percentiles_are_discrete_and_unshipped_lines_count_as_late(star):
    ship_dates = ["2011-01-09 23:00", "2011-01-11", "2011-01-12", "2011-01-19", None]
    orders = [
        make_order(n, duedate="2011-01-12", shipdate=ship_date, shipmethodid=7)
        for n, ship_date in enumerate(ship_dates)
    ]
    sales_star = star(
        salesorderheader=orders,
        salesorderdetail=[make_sales_line(n, n) for n in range(5)],
    )
    assert collect_sorted_rows(delivery.ship_method_delivery(sales_star)) == [
        (2011, None, 5, 4, 0.6, 1, 9)
    ]


def test_constraint_checks_distinguish_duplicates_from_conflicts_and_orphans_from_nulls(
    make_sources,
):
    sources = make_sources(
        **DIMENSION_SOURCES,
        salesorderheader=[
            make_order(1, duedate="2016-01-01"),
            *(
                make_order(n, salesordernumber=order_number)
                for n, order_number in enumerate(["SO1", "so1", None, None], start=2)
            ),
        ],
        salesorderdetail=[
            *[make_sales_line(1)] * 3,
            make_sales_line(2, productid=None),
            make_sales_line(3, productid=99),
            make_sales_line(4, 2, productid=99),
        ],
    )
    assert collect_sorted_rows(check_unique(sources, MARCH)) == [
        ("order_number", "SO1", 2, 2),
        ("sales_line", "1", 3, 1),
    ]
    foreign_key_stats = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(check_foreign_keys(sources, MARCH))
    }
    assert len(foreign_key_stats) == 18 and foreign_key_stats[
        "fact_purchases", "vendor_key"
    ] == (0, 0, 0, 0)
    assert (
        foreign_key_stats["fact_sales", "product_key"],
        foreign_key_stats["fact_sales", "due_date_key"],
    ) == ((1, 1, 2, 1), (1, 0, 3, 1))


def test_fifo_costs_units_in_order_of_purchase(make_sources):
    sources = make_sources(
        **DIMENSION_SOURCES,
        purchaseorderheader=[
            {"purchaseorderid": n, "orderdate": f"2011-0{n}-05"} for n in (1, 2)
        ],
        purchaseorderdetail=[
            make_purchase_line(1, 2, orderqty=4, unitprice=5),
            *[make_purchase_line(2, orderqty=2, unitprice=1)] * 2,
            make_purchase_line(3, orderqty=-9),
            make_purchase_line(4, orderqty=1, unitprice=3),
        ],
        salesorderheader=[
            make_order(1, orderdate="2011-01-10 09:00"),
            make_order(2, orderdate="2011-01-10 08:00"),
        ],
        salesorderdetail=[
            *(
                make_sales_line(n, orderqty=units)
                for n, units in enumerate([3, -1, 4, 1], start=1)
            ),
            make_sales_line(5, 2, orderqty=2),
            make_sales_line(6, productid=None),
            make_sales_line(7, productid=2),
        ],
    )
    assert collect_sorted_rows(compute_fifo_costs(sources, MARCH)) == [
        (1, 3, 0, 2, 13, 17),
        (2, 0, 0, 0, 0, None),
        (3, 2, 2, 1, 10, None),
        (4, 0, 1, 0, 0, None),
        (5, 2, 0, 1, 2, 18),
        (6, 0, 0, 0, 0, None),
        (7, 0, 1, 0, 0, None),
    ]
