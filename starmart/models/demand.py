"""A top-down forecast of monthly units per product.

Most products have too few sales to estimate their own seasonality. The company total is therefore
forecast first, as the same month of the prior year times year-over-year growth, and then allocated by
each product's exponentially weighted share of historical units.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.reports.star import Star
from starmart.runtime import checkpoint
from starmart.warehouse.schema import PRODUCT

# Monthly decay factor for the weights in a product's share: a half-life of about four months.
MONTHLY_DECAY = 0.85


def forecast_demand(
    star: Star, first_month: date, horizon_months: int = 3
) -> DataFrame:
    """Forecast ``horizon_months`` (1 to 12) from ``first_month`` for every known product with earlier sales.

    ``forecast_units`` uses only earlier orders. The result also includes ``baseline_units``, the mean of
    the previous twelve months, and ``actual_units``, which is 0 for a month with no sales yet.
    """
    if not 1 <= horizon_months <= 12:
        raise ValueError("A forecast covers 1 to 12 months")
    first_month_number = first_month.year * 12 + first_month.month
    offset_sql = f"order_date_key div 10000 * 12 + order_date_key div 100 % 100 - {first_month_number}"
    units_by_version_df = (
        star.sales()
        .groupBy("product_key", F.expr(f"{offset_sql} AS offset"))
        .agg(F.sum("order_qty").alias("units"))
    )
    monthly_df = checkpoint(star.known(units_by_version_df, PRODUCT))

    totals = dict(
        monthly_df.filter("offset < 0").groupBy("offset").agg(F.sum("units")).collect()
    )
    latest_offset = max(totals, default=-1)
    weighted_total = sum(
        units * MONTHLY_DECAY ** (latest_offset - month)
        for month, units in sorted(totals.items())
    )
    scales = [
        (
            _forecast_total_units(totals, month) / weighted_total
            if weighted_total > 0
            else 0.0
        )
        for month in range(horizon_months)
    ]

    # Decimal weights make the sum independent of the order in which tasks finish.
    weight_sql = (
        f"CAST(pow({MONTHLY_DECAY}, {latest_offset} - offset) AS decimal(13,12))"
    )
    products_df = monthly_df.groupBy("product_nk").agg(
        F.expr(f"sum(if(offset < 0, units * {weight_sql}, NULL)) AS weighted_units"),
        F.expr("sum(if(offset BETWEEN -12 AND -1, units, 0)) / 12 AS baseline_units"),
        *(
            F.expr(f"sum(if(offset = {month}, units, 0)) AS actual_{month}")
            for month in range(horizon_months)
        ),
    )
    stack_args = ", ".join(
        f"{month}, actual_{month}, {scale!r}D" for month, scale in enumerate(scales)
    )
    return (
        products_df.filter("weighted_units IS NOT NULL")
        .selectExpr(
            "*",
            f"stack({horizon_months}, {stack_args}) AS (offset, actual_units, scale)",
        )
        .selectExpr(
            "product_nk",
            f"add_months(DATE '{first_month.replace(day=1)}', offset) AS month_start",
            "actual_units",
            "baseline_units",
            "greatest(double(weighted_units), 0) * scale AS forecast_units",
        )
    )


def _forecast_total_units(totals: Mapping[int, int], month_offset: int) -> float:
    """Forecast one month's total units from ``totals`` by month offset. Falls back to the mean for a short history."""
    if month_offset - 12 not in totals:
        return max(sum(totals.values()) / len(totals), 0.0)
    comparable_offsets = [
        offset for offset in range(-12, 0) if offset in totals and offset - 12 in totals
    ]
    prior_year_units = sum(totals[offset - 12] for offset in comparable_offsets)
    yoy_growth = (
        sum(totals[offset] for offset in comparable_offsets) / prior_year_units
        if prior_year_units > 0
        else 1.0
    )
    return max(totals[month_offset - 12], 0) * max(yoy_growth, 0.0)
