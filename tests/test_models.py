"""Test that models outperform their baselines on held-out orders, with no data leakage from after the cutoff."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from starmart.models.demand import forecast_demand
from starmart.models.late_shipments import (
    score_late_shipments,
    train_late_shipment_model,
)
from starmart.models.recommendations import PRIOR_PURCHASES, recommend_products
from starmart.models.segments import assign_segments, learn_segments
from starmart.queries import models, reports_sql
from starmart.queries.periods import (
    FORECAST_CUTOFF,
    LATE_SHIPMENT_CUTOFF,
    RECOMMENDATION_CUTOFF,
    RUN_DATE,
)
from starmart.queries.shared_sql import with_shared_ctes
from starmart.reports.star import SourceStar
from starmart.sources.extracts import Sources
from tests.comparison import assert_same_rows, make_df, collect_sorted_rows, run_sql


@pytest.fixture
def large_folder(data_folder):
    return f"{data_folder}/sf0.1"


def query(folder: str, sql: str) -> list[tuple]:
    return run_sql(folder, with_shared_ctes(sql))[1]


def build_star_before_cutoff(sources: Sources, cutoff: date) -> SourceStar:
    pre_cutoff_df = sources.table("salesorderheader").where(
        f"date(orderdate) < DATE '{cutoff}'"
    )
    return SourceStar(sources.with_table("salesorderheader", pre_cutoff_df), RUN_DATE)


@pytest.mark.parametrize(
    "model",
    [
        models.late_shipment_model,
        models.demand_forecast,
        models.customer_segments,
        models.product_recommendations,
    ],
)
def test_models_return_no_rows_for_empty_input(spark, empty_folder, model):
    assert model(spark, empty_folder).collect() == []


def test_late_shipment_model_meets_auc_threshold_on_held_out_orders(
    spark, large_folder
):
    scores_pdf = pd.DataFrame(
        collect_sorted_rows(models.late_shipment_model(spark, large_folder).dropna()),
        columns=["id", "late", "p"],
    )
    num_late = scores_pdf.late.sum()
    num_on_time = (~scores_pdf.late).sum()
    auc = (
        scores_pdf.p.rank()[scores_pdf.late].sum() - num_late * (num_late + 1) / 2
    ) / (num_late * num_on_time)
    assert auc >= 0.8


def test_every_dated_order_is_scored_independently_of_ship_date(
    spark, awkward_folder, tmp_path
):
    headers_df = Sources(spark, awkward_folder).table("salesorderheader")
    masked_df = headers_df.withColumn(
        "shipdate",
        F.expr(f"if(date(orderdate) < DATE '{LATE_SHIPMENT_CUTOFF}', shipdate, NULL)"),
    )
    scores = []
    for name, orders_df in (("seen", headers_df), ("hidden", masked_df)):
        train_late_shipment_model(orders_df, LATE_SHIPMENT_CUTOFF, str(tmp_path / name))
        scores.append(
            collect_sorted_rows(
                score_late_shipments(
                    orders_df, LATE_SHIPMENT_CUTOFF, str(tmp_path / name)
                )
            )
        )
    sql = f"""SELECT salesorderid, shipdate > duedate FROM salesorderheader
              WHERE orderdate >= '{LATE_SHIPMENT_CUTOFF}' AND duedate IS NOT NULL"""
    assert_same_rows([row[:2] for row in scores[0]], query(awkward_folder, sql))
    assert [row[2] for row in scores[0]] == [row[2] for row in scores[1]]
    assert all(0 <= row[2] <= 1 for row in scores[0])


def test_forecast_outperforms_yearly_mean_baseline(spark, large_folder):
    errors_df = models.demand_forecast(spark, large_folder).selectExpr(
        "sum(pow(forecast_units - actual_units, 2))",
        "sum(pow(baseline_units - actual_units, 2))",
    )
    forecast_error, baseline_error = errors_df.first()
    assert forecast_error < 0.5 * baseline_error


def test_forecast_covers_all_sold_products_and_ignores_orders_after_cutoff(
    spark, awkward_folder
):
    forecast = collect_sorted_rows(models.demand_forecast(spark, awkward_folder))
    sql = """
        SELECT product_nk, month_start, sum(if(date_trunc('month', orderdate) = month_start, orderqty, 0)),
               sum(if(orderdate >= '2014-11-01' AND orderdate < '2015-11-01', orderqty, 0)) / 12
        FROM (SELECT *, unnest(['2015-11-01', '2015-12-01', '2016-01-01'])::DATE AS month_start FROM product_facts)
        GROUP BY ALL HAVING min(orderdate) < '2015-11-01'"""
    assert_same_rows([row[:4] for row in forecast], query(awkward_folder, sql))
    pre_cutoff_forecast_df = forecast_demand(
        build_star_before_cutoff(Sources(spark, awkward_folder), FORECAST_CUTOFF),
        FORECAST_CUTOFF,
    )
    assert [row[4] for row in collect_sorted_rows(pre_cutoff_forecast_df)] == [
        row[4] for row in forecast
    ]
    assert all(0 <= row[4] < float("inf") for row in forecast)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_have_low_inertia_and_assign_customers_to_nearest_centroid(
    spark, data_folder, scale
):
    rows = models.customer_segments(spark, f"{data_folder}/{scale}").collect()
    profiles = run_sql(f"{data_folder}/{scale}", reports_sql.CUSTOMER_RFM)[1]
    assert_same_rows([row[:4] for row in rows], [row[:4] for row in profiles])
    segments = np.array([row.segment for row in rows])
    log_features = np.log1p(
        np.maximum(np.array([row[1:4] for row in rows], dtype=float), 0)
    )
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_segments = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_segments == segments).mean() >= 0.9
    assert ((points - centroids[segments]) ** 2).sum() <= 0.4 * (points**2).sum()


@pytest.mark.parametrize(
    "profiles", [[(1, 5, 1, 10)], [(1, -3, 1, -10), (2, -3, 1, 0), (3, 400, 1, 99)]]
)
def test_saved_model_reproduces_assignments_with_fewer_customers_than_segments(
    spark, tmp_path, profiles
):
    df = make_df(
        spark,
        "customer_nk int, recency_days int, order_count bigint, net_sales decimal(28,4)",
        *profiles,
    )
    assignments = collect_sorted_rows(learn_segments(df, str(tmp_path / "model")))
    assert len(assignments) == len(profiles)
    assert (
        collect_sorted_rows(
            assign_segments(df, PipelineModel.load(str(tmp_path / "model")))
        )
        == assignments
    )


def purchases(folder: str, comparison: str) -> list[tuple]:
    sql = f"""SELECT DISTINCT customer_nk, product_nk, subcategory
              FROM customer_facts JOIN product_now ON product_nk = productid
              WHERE orderdate {comparison} '{RECOMMENDATION_CUTOFF}'"""
    return query(folder, sql)


def test_recommendations_outperform_popularity_baseline_on_held_out_purchases(
    spark, large_folder
):
    products_by_customer = defaultdict(set)
    for customer, product, _ in purchases(large_folder, "<"):
        products_by_customer[customer].add(product)
    buyer_counts = Counter(
        product for products in products_by_customer.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (customer, product)
        for customer, products in products_by_customer.items()
        for product in [
            p for p in best_sellers[: 10 + len(products)] if p not in products
        ][:10]
    }
    held_out = {row[:2] for row in purchases(large_folder, ">=")}
    recommended = set(
        collect_sorted_rows(
            models.product_recommendations(spark, large_folder),
            "customer_nk",
            "product_nk",
        )
    )
    assert len(recommended) == len(baseline)
    assert len(recommended & held_out) > 1.25 * len(baseline & held_out)


@pytest.mark.parametrize("data", ["awkward", "sf0.001"])
def test_recommendations_match_brute_force_scoring(
    spark, awkward_folder, data_folder, data
):
    folder = awkward_folder if data == "awkward" else f"{data_folder}/{data}"
    history = purchases(folder, "<")
    buyer_counts = Counter((p, s) for _, p, s in history)
    subcategory_counts = Counter(s for _, _, s in history)
    customer_subcategory_counts = Counter((c, s) for c, _, s in history)
    customer_totals = Counter(c for c, _, _ in history)
    actual = defaultdict(list)
    for customer, *recommendation in collect_sorted_rows(
        recommend_products(
            SourceStar(Sources(spark, folder), RUN_DATE), RECOMMENDATION_CUTOFF
        )
    ):
        actual[customer].append(recommendation)
    assert set(actual) <= set(customer_totals)
    for customer, total in customer_totals.items():
        scores = {
            product: count
            * (
                customer_subcategory_counts[customer, s] / subcategory_counts[s]
                + PRIOR_PURCHASES / len(history)
            )
            / (total + PRIOR_PURCHASES)
            for (product, s), count in buyer_counts.items()
            if (customer, product, s) not in history
        }
        top_products = sorted(scores, key=lambda product: (-scores[product], product))[
            :10
        ]
        assert actual[customer] == [
            [rank, product, scores[product]]
            for rank, product in enumerate(top_products, start=1)
        ]
