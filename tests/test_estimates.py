"""Tests that approximate aggregates stay within their documented error bounds."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from starmart.queries import kpis
from starmart.queries.shared_sql import with_shared_ctes
from starmart.reports.estimates import frequent_products
from tests.comparison import run_sql


@pytest.fixture(params=["sf0.1", "awkward_folder", "empty_folder"])
def folder(request, data_folder):
    return (
        f"{data_folder}/sf0.1"
        if request.param == "sf0.1"
        else request.getfixturevalue(request.param)
    )


def query_exact_values(
    folder: str, num_key_columns: int, sql: str
) -> dict[tuple, tuple]:
    return {
        row[:num_key_columns]: row[num_key_columns:]
        for row in run_sql(folder, with_shared_ctes(sql))[1]
    }


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate == 0) == (
        exact == 0
    )


def test_approx_order_counts_are_within_tolerance(spark, folder):
    exact_values = query_exact_values(
        folder,
        2,
        "SELECT year, month, sum(total_due), count(DISTINCT salesordernumber) FROM facts GROUP BY ALL",
    )
    for year, month, revenue, order_count, avg_order_value in kpis.kpi_aov_approx(
        spark, folder
    ).collect():
        exact_revenue, exact_order_count = exact_values.pop((year, month))
        assert revenue == exact_revenue and is_within_tolerance(
            order_count, exact_order_count
        )
        assert avg_order_value == (
            pytest.approx(float(revenue) / order_count) if order_count else None
        )
    assert not exact_values


def test_approx_customer_counts_are_within_tolerance_at_every_rollup_level(
    spark, folder
):
    sql = """
        SELECT 3 - bit_count(grouping(territory_nk, year, month)), territory_nk, year, month,
               count(*), count(DISTINCT customer_nk)
        FROM customer_facts LEFT JOIN territory_now ON territory_nk = territoryid
        GROUP BY ROLLUP (territory_nk, year, month) HAVING count(*) > 0"""
    exact_values = query_exact_values(folder, 4, sql)
    for *group_key, line_count, customer_count in kpis.active_customers_approx(
        spark, folder
    ).collect():
        exact_line_count, exact_customer_count = exact_values.pop(tuple(group_key))
        assert line_count == exact_line_count and is_within_tolerance(
            customer_count, exact_customer_count
        )
    assert not exact_values


def test_approx_percentiles_are_order_values_within_rank_error(spark, folder):
    sql = """
        SELECT year, month, list(amount ORDER BY amount)
        FROM (SELECT year, month, salesordernumber, sum(total_due) AS amount FROM facts GROUP BY ALL)
        WHERE salesordernumber IS NOT NULL GROUP BY ALL"""
    exact_values = query_exact_values(folder, 2, sql)
    for year, month, order_count, *percentiles in kpis.order_value_percentiles(
        spark, folder
    ).collect():
        (order_values,) = exact_values.pop((year, month))
        assert order_count == len(order_values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            ranks = [
                rank
                for rank, value in enumerate(order_values, start=1)
                if value == estimate
            ]
            assert (
                min(abs(rank - quantile * order_count) for rank in ranks)
                <= 0.005 * order_count + 1
            )
    assert not exact_values


def test_includes_all_frequent_products_and_excludes_rare_ones(spark, folder):
    sql = """
        SELECT year, month, product_nk, count(*), sum(count(*)) OVER (PARTITION BY year, month)
        FROM product_facts GROUP BY year, month, product_nk"""
    exact_values = query_exact_values(folder, 3, sql)
    for *group_key, monthly_total, line_count in kpis.frequent_products(
        spark, folder
    ).collect():
        exact_line_count, exact_monthly_total = exact_values.pop(tuple(group_key))
        assert monthly_total == exact_monthly_total
        assert (
            exact_line_count >= 0.008 * monthly_total
            and abs(line_count - exact_line_count) <= 0.002 * monthly_total
        )
    assert all(
        100 * line_count < monthly_total
        for line_count, monthly_total in exact_values.values()
    )


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = "CASE WHEN id % 100 < 10 THEN -1 WHEN id % 100 = 10 THEN -2 WHEN id % 200 = 11 THEN -3 ELSE id END"
    sales_df = spark.range(0, 200_000, numPartitions=4).selectExpr(
        "20110110 AS order_date_key", f"{product_expr} product_nk"
    )
    star_stub = SimpleNamespace(sales=lambda: sales_df, known=lambda df, dimension: df)
    estimated_counts = {
        row.product_nk: row.line_count for row in frequent_products(star_stub).collect()
    }
    assert estimated_counts == {
        -1: pytest.approx(20_000, abs=400),
        -2: pytest.approx(2000, abs=400),
    }
