"""Tests for merging extracts into dimension tables and loading the calendar."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.operators.scd import MergeCounts, merge_members
from starmart.plans.calendar import load_calendar, extend_calendar
from starmart.plans.dimensions import (
    catch_up_dimensions,
    merge_into_dimension,
    refresh_dimensions,
)
from starmart.sources.extracts import SourceError
from starmart.warehouse.catalog import Warehouse
from starmart.warehouse.schema import (
    CALENDAR,
    CUSTOMER,
    PRODUCT,
    STORE,
    define_dimension,
)
from tests.builders import FEBRUARY, JANUARY, MARCH, make_entity, make_extract
from tests.comparison import make_df, collect_sorted_rows

SCD2_DIMENSION = define_dimension(
    "dim_tracked", "member", {"label": "string", "owner": "bigint"}, keeps_history=True
)
INCOMING_SCHEMA = "member_nk bigint, label string, owner bigint, extract_date date"


def make_store_extract(
    extract_date: date, store_names: dict[int, str | None]
) -> list[dict]:
    return make_extract(
        extract_date,
        *(
            make_entity("store", store_id, name=name)
            for store_id, name in store_names.items()
        ),
    )


def test_scd1_preserves_keys_applies_nulls_and_retains_absent_members(
    make_sources, warehouse
):
    sources = make_sources(
        businessentity=make_store_extract(JANUARY, {10: "A", 20: "B", 30: "C", 35: "E"})
        + make_store_extract(FEBRUARY, {10: "A2", 20: None, 35: "E", 5: "D"})
    )
    refresh_dimensions(sources, warehouse, JANUARY, [STORE])
    counts = refresh_dimensions(sources, warehouse, FEBRUARY, [STORE])
    assert counts == {
        "dim_store": MergeCounts(
            inserted=1, changed=2, unchanged=1, absent=1, row_count=5
        )
    }
    assert collect_sorted_rows(warehouse.read(STORE)) == [
        (1, 10, "A2", JANUARY),
        (2, 20, None, JANUARY),
        (3, 30, "C", JANUARY),
        (4, 35, "E", JANUARY),
        (5, 5, "D", FEBRUARY),
    ]


def test_scd2_creates_product_versions_only_for_tracked_changes(
    make_sources, warehouse
):
    changes = {
        1: ({"color": "Red"}, {"color": "Blue"}),
        2: ({"color": "Red"}, {"color": None}),
        3: ({"color": "Red"}, {"color": "red "}),
        4: ({"standardcost": None}, {"standardcost": 0}),
        5: ({"color": None}, {"color": ""}),
        6: ({"standardcost": "10.5000"}, {"standardcost": "10.5"}),
        7: ({}, {"discontinueddate": "2011-02-01"}),
    }
    products = [
        {"productid": product_id, "extractdate": extract_date, **attributes}
        for product_id, snapshots in changes.items()
        for extract_date, attributes in zip((JANUARY, FEBRUARY), snapshots)
    ]
    sources = make_sources(product=products)
    for extract_date in (JANUARY, FEBRUARY):
        refresh_dimensions(sources, warehouse, extract_date, [PRODUCT])
    expired_df = warehouse.read(PRODUCT).filter("NOT is_current")
    assert collect_sorted_rows(expired_df, "product_nk", "valid_from", "valid_to") == [
        (n, JANUARY, FEBRUARY) for n in (1, 2, 3, 4)
    ]
    assert collect_sorted_rows(
        warehouse.current(PRODUCT),
        "product_key",
        "product_nk",
        "color",
        "standard_cost",
    ) == [
        (5, 5, None, None),
        (6, 6, None, Decimal("10.5")),
        (7, 7, None, None),
        (8, 1, "Blue", None),
        (9, 2, None, None),
        (10, 3, "red ", None),
        (11, 4, None, 0),
    ]


def test_customer_resolves_to_store_with_fallback_to_person(make_sources, warehouse):
    # Names and email addresses are synthetic.
    sources = make_sources(
        salescustomer=make_extract(
            JANUARY,
            {"customerid": 1, "personid": 7, "storeid": 8},
            {"customerid": 2, "personid": 7, "storeid": 99},
            {"customerid": 3, "personid": 99},
        ),
        businessentity=make_extract(
            JANUARY,
            make_entity("person", 7, firstname="Ann", lastname="Lee"),
            make_entity("store", 8),
        ),
        personcontact=make_extract(
            JANUARY,
            *(
                make_entity("email", 7, contact=email)
                for email in (None, "b@example.com", "a@example.com")
            ),
        ),
    )
    refresh_dimensions(sources, warehouse, JANUARY, [CUSTOMER])
    assert collect_sorted_rows(
        warehouse.read(CUSTOMER), "customer_nk", *CUSTOMER.attributes
    ) == [
        (1, "Store", None, 8, None, None, None, None),
        (2, "Individual", 7, None, "Ann Lee", "a@example.com", None, None),
    ]


def test_refresh_is_idempotent_and_rejects_stale_extract(make_sources, warehouse):
    sources = make_sources(
        businessentity=make_store_extract(JANUARY, {1: "A"})
        + make_store_extract(FEBRUARY, {1: "B"})
    )
    refresh_dimensions(sources, warehouse, FEBRUARY, [STORE])
    refresh_dimensions(sources, warehouse, FEBRUARY, [STORE])
    with pytest.raises(SourceError, match="already holds the extract of 2011-02-28"):
        refresh_dimensions(sources, warehouse, JANUARY, [STORE])
    assert warehouse.table(STORE).version == 1


def test_rejects_stale_extract_after_no_op_refresh(make_sources, warehouse):
    store_rows = (
        make_store_extract(JANUARY, {1: "A"})
        + make_store_extract(FEBRUARY, {1: "B"})
        + make_store_extract(MARCH, {1: "A"})
    )
    sources = make_sources(businessentity=store_rows)
    for extract_date in (JANUARY, MARCH):
        refresh_dimensions(sources, warehouse, extract_date, [STORE])
    with pytest.raises(SourceError, match="already holds the extract of 2011-03-31"):
        refresh_dimensions(sources, warehouse, FEBRUARY, [STORE])
    assert collect_sorted_rows(warehouse.read(STORE), "store_name") == [("A",)]


def test_catch_up_resumes_after_last_extract_and_keeps_same_day_versions(
    make_sources, warehouse
):
    colors = {JANUARY: "Red", FEBRUARY: "Blue", MARCH: "Red"}
    sources = make_sources(
        product=[
            {"productid": 1, "color": color, "extractdate": extract_date}
            for extract_date, color in colors.items()
        ]
    )
    catch_up_dimensions(sources, warehouse, [PRODUCT], through=JANUARY)
    for _ in range(2):
        catch_up_dimensions(sources, warehouse, [PRODUCT], load_date=MARCH)
    assert collect_sorted_rows(
        warehouse.read(PRODUCT), "product_key", "color", "valid_from", "valid_to"
    ) == [
        (1, "Red", JANUARY, MARCH),
        (2, "Blue", MARCH, MARCH),
        (3, "Red", MARCH, None),
    ]


def test_merge_optionally_distinguishes_blanks_from_nulls(spark, warehouse):
    incoming_df = make_df(
        spark, INCOMING_SCHEMA, (1, None, None, JANUARY), (1, "", 0, FEBRUARY)
    ).selectExpr("*", "extract_date AS load_date")
    assert (
        merge_members(
            warehouse.read(SCD2_DIMENSION), incoming_df, SCD2_DIMENSION
        ).count()
        == 1
    )
    assert (
        merge_members(
            warehouse.read(SCD2_DIMENSION),
            incoming_df,
            SCD2_DIMENSION,
            blank_is_null=False,
        ).count()
        == 2
    )


def build_expected_scd2_history(rows: list[tuple]) -> list[tuple]:
    versions: list[list] = []
    for member_nk, label, owner, extract_date in sorted(
        rows, key=lambda row: (row[3], row[0])
    ):
        current = next(
            (version for version in versions if version[1] == member_nk and version[6]),
            None,
        )
        if current and (current[2] or "", current[3] or 0) == (label or "", owner or 0):
            continue
        if current:
            current[5:] = [extract_date, False]
        versions.append(
            [len(versions) + 1, member_nk, label, owner, extract_date, None, True]
        )
    return [tuple(version) for version in versions]


ATTRIBUTE_STRATEGY = st.tuples(
    st.sampled_from([None, "", "a"]), st.sampled_from([None, 0, 1])
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.dictionaries(st.integers(0, 9), ATTRIBUTE_STRATEGY, min_size=6),
        min_size=3,
        max_size=3,
    )
)
def test_incremental_and_bulk_merges_match_reference_scd2_history(
    spark, tmp_path_factory, extracts
):
    batches = [
        [
            (member_nk, *attributes, JANUARY + timedelta(days=day_offset))
            for member_nk, attributes in members.items()
        ]
        for day_offset, members in enumerate(extracts)
    ]
    backlog = [row for batch in batches for row in batch]
    for merge_batches in (batches, [backlog]):
        table = Warehouse(spark, str(tmp_path_factory.mktemp("merge"))).table(
            SCD2_DIMENSION
        )
        for rows in merge_batches:
            merge_into_dimension(table, make_df(spark, INCOMING_SCHEMA, *rows))
        assert collect_sorted_rows(table.read()) == build_expected_scd2_history(backlog)


def test_surrogate_keys_follow_natural_key_order_regardless_of_partitioning(
    spark, warehouse, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    backlog = [(member_nk, "a", 1, JANUARY) for member_nk in range(0, 200, 2)]
    backlog += [
        (member_nk, "a", member_nk % 3, extract_date)
        for member_nk in range(200)
        for extract_date in (FEBRUARY, MARCH)
    ]
    table = warehouse.table(SCD2_DIMENSION)
    merge_into_dimension(
        table, make_df(spark, INCOMING_SCHEMA, *backlog).repartition(5)
    )
    assert collect_sorted_rows(table.read()) == build_expected_scd2_history(backlog)


def test_calendar_appends_only_missing_dates_and_extends_without_gaps(warehouse):
    load_calendar(warehouse, FEBRUARY, JANUARY)
    assert warehouse.read(CALENDAR).isEmpty()
    load_calendar(warehouse, JANUARY, JANUARY)
    load_calendar(warehouse, FEBRUARY, FEBRUARY)
    initial_folders = warehouse.table(CALENDAR).folders
    for _ in range(2):
        extend_calendar(warehouse, MARCH, MARCH)
    assert warehouse.table(CALENDAR).folders[:-1] == initial_folders
    assert collect_sorted_rows(warehouse.read(CALENDAR), "full_date") == [
        (JANUARY + timedelta(days=n),) for n in range(60)
    ]
