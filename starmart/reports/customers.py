"""Customer reports: recency, frequency and monetary value (RFM) scores, and cohort retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_from_key, month_start_from_key
from starmart.functions.money import MONEY_TOTAL, sum_money
from starmart.operators.ordering import add_running_totals
from starmart.reports.star import Star
from starmart.runtime import checkpoint
from starmart.warehouse.schema import CUSTOMER

SCORE_LEVELS = 5

# Ranking expression for each score; higher is better.
_RFM_SCORE_EXPRESSIONS = {
    "recency_score": "-recency_days",
    "frequency_score": "order_count",
    "value_score": "net_sales",
}


def compute_rfm_metrics(star: Star, as_of: date) -> DataFrame:
    """Return days from the latest order to ``as_of``, distinct orders and net sales per known customer with sales."""
    orders = (
        star.sales()
        .groupBy("customer_key", "sales_order_number")
        .agg(
            F.max("order_date_key").alias("order_date_key"),
            F.sum("line_subtotal").alias("net_sales"),
        )
    )
    return (
        star.known(orders, CUSTOMER)
        .groupBy("customer_nk")
        .agg(
            F.datediff(F.lit(as_of), date_from_key("max(order_date_key)")).alias(
                "recency_days"
            ),
            F.count_distinct("sales_order_number").alias("order_count"),
            sum_money("net_sales").alias("net_sales"),
        )
    )


def rfm_scores(star: Star, as_of: date) -> DataFrame:
    """Return each customer's RFM metrics with a quintile score from 1 to 5 for each metric.

    Scores are exact and based on the fraction of customers ranked strictly lower, so ties get the same
    score. The threshold for each score is computed from a histogram of distinct values, and customers
    are then scored against this small set of thresholds.
    """
    metrics = checkpoint(compute_rfm_metrics(star, as_of))
    stack_args = ", ".join(
        f"'{score}', CAST({expr} AS {MONEY_TOTAL})"
        for score, expr in _RFM_SCORE_EXPRESSIONS.items()
    )
    unpivoted = metrics.selectExpr(
        f"stack({len(_RFM_SCORE_EXPRESSIONS)}, {stack_args}) AS (score, merit)"
    )
    histogram = unpivoted.groupBy("score", "merit").count()
    thresholds = (
        add_running_totals(
            histogram, ["merit"], {"customers": "count"}, within=["score"]
        )
        .groupBy(
            "score",
            F.expr(
                f"1 + {SCORE_LEVELS} * customers_before div customers_total AS level"
            ),
        )
        .agg(F.min("merit"))
        .collect()
    )
    level_exprs = {score: ["1"] for score in _RFM_SCORE_EXPRESSIONS}
    for score, level, threshold in thresholds:
        level_exprs[score].append(
            f"if({_RFM_SCORE_EXPRESSIONS[score]} >= {threshold:f}BD, {level}, 1)"
        )
    return metrics.selectExpr(
        "*",
        *(
            f"array_max(array({', '.join(level_exprs[score])})) AS {score}"
            for score in level_exprs
        ),
    )


def cohorts(star: Star) -> DataFrame:
    """Return monthly active customers, retention and net sales for each cohort, defined by first order month."""
    by_version = (
        star.sales()
        .groupBy("customer_key", month_start_from_key("order_date_key"))
        .agg(F.sum("line_subtotal").alias("net_sales"))
    )
    # Both windows have small partitions: one row per month and customer version here, one per month below.
    activity = star.known(by_version, CUSTOMER).selectExpr(
        "*", "min(month_start) OVER (PARTITION BY customer_nk) AS cohort_month"
    )
    return (
        activity.groupBy(
            "cohort_month",
            F.expr("int(months_between(month_start, cohort_month)) AS months_since"),
        )
        .agg(
            F.count_distinct("customer_nk").alias("active_customers"),
            sum_money("net_sales").alias("net_sales"),
        )
        .selectExpr(
            "*", "max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size"
        )
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "active_customers / cohort_size AS retention",
            "net_sales",
        )
    )
