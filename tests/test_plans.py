"""Test the physical plan properties that queries need in order to scale."""

from __future__ import annotations

import inspect
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.dedup import (
    find_new_rows,
    compute_id_ranges,
    filter_by_id_ranges,
)
from starmart.operators.joins import fan_out_join, skew_join
from starmart.operators.ordering import FixedRanges, number_rows
from starmart.plans.dimensions import refresh_dimensions
from starmart.queries import kpis, models, reports
from starmart.queries.periods import RUN_DATE
from starmart.sources.extracts import Sources
from starmart.staging import sales
from starmart.warehouse.schema import PRODUCT
from tests.comparison import make_df, collect_sorted_rows

REPORTS = [
    query
    for _, query in inspect.getmembers(reports, inspect.isfunction)
    if query.__module__ == reports.__name__
]
# These reports broadcast a list of snapshot dates, whose size is bounded by the calendar.
REPORTS_WITH_DATE_BROADCAST = {
    reports.inventory_movement,
    reports.stockout_spells,
    reports.product_drill_across,
}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_largest_partition_fraction(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture(autouse=True)
def as_if_large(configure):
    """Simulate large inputs by disabling auto-broadcast and lowering AQE size thresholds to a few kilobytes."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


@pytest.mark.parametrize("report", REPORTS)
def test_reports_avoid_python_udfs_cross_joins_and_unbounded_broadcasts(
    spark, empty_folder, report
):
    plan = get_executed_plan(report(spark, empty_folder))
    assert not re.search("EvalPython|InPandas|CartesianProduct|NestedLoopJoin", plan)
    assert plan.count("BroadcastExchange") == (report in REPORTS_WITH_DATE_BROADCAST)


def test_kpis_scan_only_required_tables_and_columns(spark, awkward_folder):
    assert sorted(
        re.findall(
            "ReadSchema: struct<(.*)>",
            get_executed_plan(kpis.kpi_total_purchases(spark, awkward_folder)),
        )
    ) == [
        "purchaseorderdetailid:bigint,purchaseorderid:bigint,orderqty:int,unitprice:decimal(18,4)",
        "purchaseorderid:bigint,orderdate:timestamp_ntz",
    ]
    units_sold_plan = get_executed_plan(kpis.kpi_units_sold(spark, awkward_folder))
    assert sorted(re.findall(r"(\w+)\.parquet", units_sold_plan)) == [
        "salescustomer",
        "salesorderdetail",
        "salesorderheader",
    ]
    assert (
        "struct<salesorderid:bigint,orderdate:timestamp_ntz,customerid:bigint>"
        in units_sold_plan
    )
    assert "GreaterThanOrEqual(extractdate,2016-01-31)" in units_sold_plan


@pytest.mark.parametrize("with_store", [False, True])
def test_order_lines_are_never_broadcast(spark, data_folder, configure, with_store):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    extract = Sources(spark, f"{data_folder}/sf0.1").on(RUN_DATE)
    lines_df = sales.priced_lines(extract, with_store=with_store).select(
        "order_date_key", "total_due_line"
    )
    assert not re.search(
        "BroadcastHashJoin .sales_order_id.*BuildLeft", get_executed_plan(lines_df)
    )


def test_watermark_filter_is_pushed_down_to_scan(spark, awkward_folder):
    lines_df = sales.read_deduplicated_lines(
        sales.filter_lines_above_watermark(Sources(spark, awkward_folder), 42)
    )
    assert "GreaterThan(salesorderdetailid,42)" in get_executed_plan(lines_df)


def test_top_products_are_limited_before_the_shuffle(spark, awkward_folder):
    assert re.search(
        "WindowGroupLimit .* 10, Partial",
        get_executed_plan(reports.top_products(spark, awkward_folder)),
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_skew_join_splits_hot_key_when_plain_join_does_not(spark, hot_key):
    skewed_df = spark.range(0, 300_000, numPartitions=16).selectExpr(
        f"if(id % 3 = 0, {hot_key}, nullif(id, -1)) AS k", "id"
    )
    totals_df = spark.range(1000).groupBy(F.expr("nullif(id, -1) AS k")).count()

    def measure_skew(joined_df: DataFrame) -> float:
        return get_largest_partition_fraction(
            joined_df.where("xxhash64(id, count) != 0")
        )

    assert measure_skew(skewed_df.join(totals_df, "k", "left")) > 0.33
    assert measure_skew(skew_join(skewed_df, totals_df, "k", "left")) < 0.1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_non_nullable_hot_key(spark, how):
    skewed_df = spark.range(0, 300_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "id"
    )
    totals_df = spark.range(300_000).groupBy(F.expr("abs(id) AS k")).count()
    joined_df = skew_join(skewed_df, totals_df, "k", how)
    assert not skewed_df.schema["k"].nullable
    # A filter that can't be pushed below the join prevents columns from being pruned from its shuffle.
    assert (
        get_largest_partition_fraction(
            joined_df.where(F.xxhash64(*joined_df.columns, F.spark_partition_id()) != 0)
        )
        < 0.1
    )


@pytest.mark.parametrize("value", ["id", "0"])
def test_fan_out_join_splits_right_side_hot_key_with_distinct_or_duplicate_rows(
    spark, value
):
    left_df = spark.range(60_000).toDF("k")
    right_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", f"{value} AS v"
    )
    assert (
        get_largest_partition_fraction(skew_join(left_df, right_df, "k", "left")) > 0.25
    )
    assert (
        get_largest_partition_fraction(
            fan_out_join(left_df, right_df, ["k"], part_rows=256)
        )
        < 0.1
    )


def test_exploded_top_candidates_are_not_broadcast_at_default_threshold(
    spark, data_folder, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "10m",
            "spark.sql.shuffle.partitions": "4",
        }
    )
    result_df = models.product_recommendations(spark, f"{data_folder}/sf0.001")
    result_df.collect()
    assert "isFinalPlan=true" in get_executed_plan(result_df)
    assert set(
        re.findall(r"(\w+Join)\S* \[position", get_executed_plan(result_df))
    ) == {"SortMergeJoin"}


@pytest.mark.parametrize(
    "query", [kpis.kpi_sales_revenue, reports.sales_category_rollup]
)
def test_lines_are_partially_aggregated_before_shuffle_by_product(
    spark, awkward_folder, query
):
    plan = get_executed_plan(query(spark, awkward_folder))
    plan_above_join = plan[: plan.index("SortMergeJoin [sales_order_id")]
    last_shuffle = plan_above_join[
        plan_above_join.rindex("Exchange hashpartitioning") :
    ].splitlines()
    assert "product_nk" in last_shuffle[0] and "partial_sum" in last_shuffle[1]


def test_id_range_filter_prunes_scan_when_batch_has_one_old_duplicate(spark, tmp_path):
    spark.range(0, 200_000, 2, numPartitions=20).write.parquet(
        str(tmp_path / "history")
    )
    batch_df = make_df(
        spark, "id bigint", (10,), (100_001,), *zip(range(199_998, 200_100))
    )
    in_range_df = filter_by_id_ranges(
        spark.read.parquet(str(tmp_path / "history")),
        "id",
        compute_id_ranges(batch_df, "id", most=3)["id"],
    )
    assert collect_sorted_rows(in_range_df) == [(10,), (199_998,)]
    scan = in_range_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 3 * 5000
    assert collect_sorted_rows(find_new_rows(batch_df, in_range_df, "id")) == [
        (100_001,),
        *zip(range(199_999, 200_100)),
    ]


def test_fixed_ranges_are_balanced_and_ordered_and_detect_hot_keys(spark):
    ids_df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "if(id < 90000, id div 2, id * id * 1000) AS id"
    )
    ranges = FixedRanges.of(ids_df, "id", min_rows=10_000)
    by_partition = ranges.partition(ids_df, drop_copies=True).groupBy(
        F.spark_partition_id()
    )
    _, min_ids, max_ids, sizes = zip(
        *collect_sorted_rows(by_partition.agg(F.min("id"), F.max("id"), F.count("*")))
    )
    assert all(
        max_id < next_min_id for max_id, next_min_id in zip(max_ids, min_ids[1:])
    )
    assert sum(sizes) == 55_000 and max(sizes) < 13_000 and not ranges.has_hot_value
    assert FixedRanges.of(
        ids_df.selectExpr("if(id % 3 = 0, 7, id) AS id"), "id"
    ).has_hot_value


def test_row_numbering_partitions_clustered_ids_evenly(spark):
    ids_df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "if(id < 90000, id, id * id * 1000) AS id"
    )
    assert get_largest_partition_fraction(number_rows(ids_df, ["id"], "n")) < 0.1
