"""ML queries that train and apply a model in a single call. Saved models are written to scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.models.demand import forecast_demand
from starmart.models.late_shipments import (
    score_late_shipments,
    train_late_shipment_model,
)
from starmart.models.recommendations import recommend_products
from starmart.models.segments import learn_segments
from starmart.queries.inputs import build_source_star
from starmart.queries.periods import (
    FORECAST_CUTOFF,
    LATE_SHIPMENT_CUTOFF,
    RECOMMENDATION_CUTOFF,
    RUN_DATE,
)
from starmart.reports.customers import compute_rfm_metrics
from starmart.runtime import create_scratch_folder
from starmart.sources.extracts import Sources


def late_shipment_model(spark: SparkSession, source_folder: str) -> DataFrame:
    """Train, save and reload a model, then predict late-shipment probability for orders on or after the cutoff."""
    order_headers = Sources(spark, source_folder).table("salesorderheader")
    model_path = f"{create_scratch_folder(spark, 'models')}/late_shipments"
    train_late_shipment_model(order_headers, LATE_SHIPMENT_CUTOFF, model_path)
    return score_late_shipments(order_headers, LATE_SHIPMENT_CUTOFF, model_path)


def demand_forecast(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return a three-month forecast of units per product, with a constant baseline and actual units sold."""
    return forecast_demand(build_source_star(spark, source_folder), FORECAST_CUTOFF)


def customer_segments(spark: SparkSession, source_folder: str) -> DataFrame:
    """Cluster customers into five segments and return each customer's RFM metrics and segment."""
    rfm_metrics = compute_rfm_metrics(build_source_star(spark, source_folder), RUN_DATE)
    return learn_segments(
        rfm_metrics, f"{create_scratch_folder(spark, 'models')}/segments"
    )


def product_recommendations(spark: SparkSession, source_folder: str) -> DataFrame:
    """Recommend ten products per customer, excluding those they purchased before the cutoff."""
    return recommend_products(
        build_source_star(spark, source_folder), RECOMMENDATION_CUTOFF
    )
