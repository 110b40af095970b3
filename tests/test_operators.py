"""Test the shared operators against brute-force Python reference implementations."""

from __future__ import annotations

from collections import Counter
from datetime import date
from itertools import combinations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.operators.components import connected_components
from starmart.operators.constraints import (
    ConstraintViolation,
    enforce_constraints,
    foreign_key_violations,
    history_violations,
    null_violations,
    uniqueness_violations,
)
from starmart.operators.cooccurrence import find_frequent_pairs
from starmart.operators.dedup import (
    find_new_rows,
    drop_exact_duplicates,
    compute_id_ranges,
    filter_by_id_ranges,
)
from starmart.operators.joins import fan_out_join, lookup, lookup_as_of, skew_join
from starmart.operators.ordering import (
    RangePartitionedRows,
    number_rows,
    add_rank_and_total,
    add_running_totals,
)
from starmart.runtime import checkpoint, spool
from tests.builders import FEBRUARY, JANUARY, MARCH
from tests.comparison import make_df, collect_sorted_rows


@pytest.fixture
def many_slices(configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "13",
        }
    )


@pytest.mark.parametrize("part_rows", [1, 4])
def test_fan_out_join_matches_left_join(spark, part_rows):
    left_df = make_df(
        spark,
        "k int, a string",
        (0, "x"),
        (0, "x"),
        (1, "y"),
        (2, "z"),
        (3, "miss"),
        (None, "n"),
    )
    right_rows = [
        *((0, n) for n in range(9)),
        *[(1, 5)] * 10,
        (1, None),
        (2, None),
        (4, 1),
        *[(None, 1)] * 5,
    ]
    right_df = make_df(spark, "k int, b int", *right_rows)
    assert collect_sorted_rows(
        fan_out_join(left_df, right_df, ["k"], part_rows)
    ) == collect_sorted_rows(left_df.join(right_df, "k", "left"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, how):
    left_df = make_df(
        spark, "k int, a string", (0, "x"), (0, "y"), (1, "z"), (None, "n")
    )
    right_df = make_df(
        spark, "k bigint, b string", (0, "p"), (0, "q"), (2, "r"), (None, "m")
    )
    assert collect_sorted_rows(
        skew_join(left_df, right_df, "k", how)
    ) == collect_sorted_rows(left_df.join(right_df, "k", how))


def test_lookup_matches_zero_key_but_not_null_key(spark):
    df = make_df(spark, "k bigint", (0,), (1,), (None,))
    lookup_df = make_df(spark, "k bigint, v string", (0, "zero"))
    assert collect_sorted_rows(lookup(df, lookup_df, "k", "v")) == [
        (None, None),
        (0, "zero"),
        (1, None),
    ]


@pytest.mark.parametrize(
    ("backdate_first", "before_history"), [(False, None), (True, "first")]
)
def test_lookup_as_of_uses_half_open_intervals(spark, backdate_first, before_history):
    versions_df = make_df(
        spark,
        "k bigint, v string, valid_from date, valid_to date",
        (1, "first", JANUARY, FEBRUARY),
        (1, "same day", FEBRUARY, FEBRUARY),
        (1, "last", FEBRUARY, None),
    )
    days = [date(2010, 1, 1), JANUARY, FEBRUARY, MARCH]
    df = make_df(spark, "k bigint, day date", *((1, day) for day in days), (2, MARCH))
    actual = collect_sorted_rows(
        lookup_as_of(df, versions_df, "k", "day", ["v"], backdate_first=backdate_first)
    )
    assert [value for _, _, value in actual] == [
        before_history,
        "first",
        "last",
        "last",
        None,
    ]


def test_removes_duplicates_and_already_stored_rows(spark):
    deduplicated_df = drop_exact_duplicates(
        make_df(
            spark, "id bigint, v int", (1, None), (1, None), (2, 5), (2, 5), (9, 1)
        ),
        "id",
    )
    stored_df = make_df(spark, "id bigint", (0,), (2,), (10,))
    in_range_df = filter_by_id_ranges(
        stored_df, "id", compute_id_ranges(deduplicated_df, "id")["id"]
    )
    assert collect_sorted_rows(in_range_df) == [(2,)]
    assert collect_sorted_rows(find_new_rows(deduplicated_df, in_range_df, "id")) == [
        (1, None),
        (9, 1),
    ]
    assert compute_id_ranges(deduplicated_df.limit(0), "id") == {}


def test_id_ranges_exclude_largest_gaps(spark):
    ids_df = make_df(
        spark, "id bigint", *zip([-(2**62), None, *range(100), 5000, 2**62])
    )
    assert compute_id_ranges(ids_df, "id", most=3) == {
        "id": [(-(2**62), -(2**62)), (0, 5000), (2**62, 2**62)]
    }


@pytest.mark.parametrize("store", [checkpoint, spool])
@pytest.mark.parametrize(
    "ids",
    [
        [],
        [5],
        [-(2**62), *range(700), *(2**40 + 3**power for power in range(30)), 2**62],
    ],
)
def test_row_numbers_are_consecutive_across_partitions(spark, many_slices, store, ids):
    shuffled_ids = Random(1).sample(ids, len(ids))
    df = make_df(spark, "id bigint", *zip(shuffled_ids)).repartition(5)
    assert collect_sorted_rows(
        number_rows(df, ["id"], "n", 2**40, store), "n", "id"
    ) == list(enumerate(ids, start=2**40 + 1))


def test_row_numbers_are_correct_after_shuffle_file_loss(spark, many_slices):
    def checkpoint_after_shuffle_loss(df):
        df._jdf.queryExecution().toRdd()
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return checkpoint(df)

    numbered_df = number_rows(
        spark.range(500).repartition(7).distinct(),
        ["id"],
        "n",
        store=checkpoint_after_shuffle_loss,
    )
    assert collect_sorted_rows(numbered_df) == [
        (row_id, row_id + 1) for row_id in range(500)
    ]


def test_row_numbering_follows_tier_order_and_skips_null_tiers(spark, many_slices):
    partitioned_df = spark.range(300).repartitionByRange("id")
    partitions = RangePartitionedRows(
        partitioned_df,
        ["id"],
        tier="nullif(int(id % 3), 1)",
        figures={"total": "sum(id)"},
    )
    assert sum(partitions.figure("total")) == sum(range(300))
    skipped_ids = range(1, 300, 3)
    ordered_ids = [*range(0, 300, 3), *range(2, 300, 3)]
    assert collect_sorted_rows(partitions.numbered("n"), "n", "id") == [
        *((None, n) for n in skipped_ids),
        *enumerate(ordered_ids, start=1),
    ]


def test_running_totals_accumulate_across_partitions_within_each_group(
    spark, many_slices
):
    rng = Random(2)
    data = [
        (rng.choice("aaaaaaabc"), position, rng.randint(-9, 9))
        for position in range(400)
    ]
    totals_df = add_running_totals(
        make_df(spark, "g string, p int, v int", *data),
        [F.desc("p")],
        {"v": "v"},
        ["g"],
    )
    expected = [
        (
            p,
            sum(v for h, q, v in data if h == g and q > p),
            sum(v for h, _, v in data if h == g),
        )
        for g, p, _ in data
    ]
    assert collect_sorted_rows(totals_df, "p", "v_before", "v_total") == expected


def test_tied_values_get_same_rank(spark, many_slices):
    rng = Random(3)
    data = [
        (row_id, row_id % 2, rng.choice([0, 0, 0, rng.randint(-30, 30)]))
        for row_id in range(300)
    ]
    ranked_df = add_rank_and_total(
        make_df(spark, "id int, g int, v int", *data), "v", ["g"]
    )
    expected = [
        (
            row_id,
            1 + sum(h == g and w > v for _, h, w in data),
            sum(w for _, h, w in data if h == g),
        )
        for row_id, g, v in data
    ]
    assert collect_sorted_rows(ranked_df, "id", "place", "v_total") == expected


def brute_force_components(edges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    components: list[set[int]] = []
    for edge in edges:
        connected = [component for component in components if component & set(edge)]
        components = [
            component for component in components if component not in connected
        ] + [set(edge).union(*connected)]
    return sorted(
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), max_size=40))
def test_connected_components_match_brute_force(spark, edges):
    assert collect_sorted_rows(
        connected_components(make_df(spark, "a bigint, b bigint", *edges))
    ) == brute_force_components(edges)


def test_connected_components_handle_long_paths_and_high_degree_nodes(spark):
    shuffled_nodes = Random(4).sample(range(1000, 2000), 1000)
    edges = [
        *zip(range(999), range(1, 1000)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((5000, n) for n in range(2000, 3000)),
    ]
    assert collect_sorted_rows(
        connected_components(make_df(spark, "a bigint, b bigint", *edges))
    ) == brute_force_components(edges)


@pytest.mark.parametrize(
    ("min_support", "block_size"), [(1, 2), (2, 1), (3, 4), (5, 3), (5, 8), (5, 128)]
)
def test_frequent_pairs_are_exact_for_any_block_size(spark, min_support, block_size):
    rng = Random(5)
    baskets = [
        sorted(rng.sample(range(40), rng.choice([1, 2, 3, 5, 9, 14])))
        for _ in range(60)
    ] + [range(45)]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    df = make_df(
        spark,
        "basket int, item int",
        *((b, item) for b, basket in enumerate(baskets) for item in basket),
    )
    actual = collect_sorted_rows(
        find_frequent_pairs(df, min_support, block_size),
        "item_a",
        "item_b",
        "support",
        "support_a",
        "support_b",
    )
    assert actual == sorted(
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_support
    )


def test_large_basket_is_counted_without_generating_all_pairs(spark):
    # Generating every pair in this basket would produce five billion rows.
    items_df = spark.range(100_000)
    small_baskets_df = items_df.selectExpr(
        "explode(array(id div 2 * 2, id div 2 * 2 + 1)) AS basket", "id AS item"
    )
    pairs_df = find_frequent_pairs(
        small_baskets_df.unionByName(
            items_df.selectExpr("-1L AS basket", "id AS item")
        ),
        min_support=3,
    )
    assert collect_sorted_rows(
        pairs_df.groupBy(F.expr("item_b - item_a"), "support").count()
    ) == [(1, 3, 50_000)]


def test_enforce_constraints_reports_every_violated_rule(spark):
    df = make_df(
        spark, "id bigint, qty int, parent int", (1, 1, 7), (1, None, 8), (2, 1, None)
    )
    checks = [
        null_violations(df, ["id", "qty"], "id"),
        uniqueness_violations(df, ["id", "parent"]),
        foreign_key_violations(df, {"parent": make_df(spark, "key bigint", (7,))}),
    ]
    with pytest.raises(ConstraintViolation) as exc_info:
        enforce_constraints("t", *checks)
    assert str(exc_info.value) == (
        "t was not published. null qty: 1 found, such as 1; repeated id: 1 found, such as 1; "
        "unknown parent: 1 found, such as 8"
    )


@pytest.mark.parametrize(
    ("periods", "rules"),
    [
        (
            [
                (JANUARY, FEBRUARY, False),
                (FEBRUARY, FEBRUARY, False),
                (FEBRUARY, None, True),
            ],
            [],
        ),
        (
            [(JANUARY, None, True), (FEBRUARY, None, True)],
            ["not exactly one current version"],
        ),
        ([(JANUARY, FEBRUARY, False)], ["not exactly one current version"]),
        ([(JANUARY, MARCH, False), (FEBRUARY, None, True)], ["overlapping periods"]),
    ],
)
def test_detects_scd2_history_violations(spark, periods, rules):
    versions_df = make_df(
        spark,
        "k int, valid_from date, valid_to date, is_current boolean",
        *((1, *p) for p in periods),
    )
    assert [row.rule for row in history_violations(versions_df, "k").collect()] == rules


def test_pairs_that_cannot_reach_min_support_are_pruned_before_join(spark, monkeypatch):
    join_input_counts = []

    def skew_join_spy(left_df, right_df, on, how="inner"):
        if on == "item_a":
            join_input_counts.append(left_df.count())
        return skew_join(left_df, right_df, on, how)

    monkeypatch.setattr("starmart.operators.cooccurrence.skew_join", skew_join_spy)
    baskets = [*combinations(range(12), 2), (0, 1), (0, 1)]
    df = make_df(
        spark,
        "basket int, item int",
        *((b, item) for b, basket in enumerate(baskets) for item in basket),
    )
    assert collect_sorted_rows(
        find_frequent_pairs(df, min_support=3), "item_a", "item_b", "support"
    ) == [(0, 1, 3)]
    assert join_input_counts == [1]


def test_running_totals_distribute_large_group_across_requested_tasks(spark):
    totals_df = add_running_totals(
        spark.range(400_000).selectExpr("0 AS g", "id"),
        ["id"],
        {"v": "id"},
        ["g"],
        tasks=5,
    )
    is_correct_expr = (
        "v_before = id * (id - 1) div 2 AND v_total = 400000L * 399999 div 2"
    )
    partition_counts = collect_sorted_rows(
        totals_df.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.expr(is_correct_expr))
        )
    )
    assert (
        sum(count for _, count in partition_counts) == 400_000
        and max(count for _, count in partition_counts) < 200_000
    )
