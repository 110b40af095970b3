"""Delivery reports: shipping performance, sales by date role and order backlog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import date_from_key, year_from_key
from starmart.functions.money import MONEY_TOTAL, sum_money
from starmart.reports.star import Star
from starmart.staging.calendar import build_calendar
from starmart.warehouse.schema import SHIP_METHOD


def ship_method_delivery(star: Star) -> DataFrame:
    """Return the on-time rate and exact median and 90th percentile shipping days per year and shipping method.

    Percentiles are computed from a histogram of shipping days to avoid sorting individual order lines.
    """
    histogram = (
        star.sales()
        .groupBy(year_from_key("order_date_key"), "ship_method_key", "shipping_days")
        .agg(
            F.count("*").alias("line_count"),
            F.count("shipping_days").alias("shipped"),
            F.count_if("on_time_delivery").alias("on_time"),
        )
    )
    method_window = Window.partitionBy("year", "ship_method_nk")
    return (
        star.describe(histogram, SHIP_METHOD, "ship_method_nk")
        .withColumns(
            {
                "shipped_by_then": F.sum("shipped").over(
                    method_window.orderBy("shipping_days")
                ),
                "all_shipped": F.sum("shipped").over(method_window),
            }
        )
        .groupBy("year", "ship_method_nk")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("shipped").alias("shipped_lines"),
            F.expr("sum(on_time) / sum(line_count) AS on_time_rate"),
            F.expr(
                "min(shipping_days) FILTER (WHERE shipped_by_then * 100 >= all_shipped * 50) AS median_days"
            ),
            F.expr(
                "min(shipping_days) FILTER (WHERE shipped_by_then * 100 >= all_shipped * 90) AS p90_days"
            ),
        )
    )


def sales_by_date_role(star: Star) -> DataFrame:
    """Return net sales per ISO week by order date, due date and ship date, plus net sales ordered on weekends."""
    by_role = _aggregate_sales_by_dates(star).selectExpr(
        "stack(3, 'ordered', ordered_on, 'due', due_on, 'shipped', shipped_on) AS (role, day)",
        "net_sales",
    )
    return (
        by_role.filter("day IS NOT NULL")
        .groupBy(
            F.trunc("day", "week").alias("week_start"),
            F.weekofyear("day").alias("week"),
        )
        .agg(
            sum_money("if(role = 'ordered', net_sales, 0)").alias("ordered_sales"),
            sum_money("if(role = 'ordered' AND weekday(day) >= 5, net_sales, 0)").alias(
                "weekend_sales"
            ),
            sum_money("if(role = 'due', net_sales, 0)").alias("due_sales"),
            sum_money("if(role = 'shipped', net_sales, 0)").alias("shipped_sales"),
        )
    )


def daily_backlog(star: Star, first: date, last: date) -> DataFrame:
    """Return the daily count, value and overdue count of unshipped order lines from ``first`` through ``last``.

    Each line adds a positive delta on the day it is ordered or becomes overdue and a negative delta on the
    day it ships. A running sum of the deltas avoids joining each line to every day that it is open.
    """
    open_intervals = (
        _aggregate_sales_by_dates(star)
        .filter("shipped_on IS NULL OR shipped_on > ordered_on")
        .selectExpr(
            "*",
            "if(due_on < ordered_on, ordered_on, date_add(due_on, 1)) AS overdue_on",
        )
        .selectExpr(
            "*",
            "if(overdue_on IS NULL OR shipped_on <= overdue_on, 0, line_count) AS overdue",
        )
    )
    deltas = open_intervals.selectExpr(
        """stack(3, ordered_on, line_count, net_sales, 0L,
                    overdue_on, 0L, NULL, overdue,
                    shipped_on, -line_count, -net_sales, -overdue) AS (day, open_lines, open_sales, overdue_lines)"""
    )
    measure_types = {
        "open_lines": "bigint",
        "open_sales": MONEY_TOTAL,
        "overdue_lines": "bigint",
    }
    daily_deltas = (
        deltas.filter("day IS NOT NULL")
        .groupBy(F.greatest("day", F.lit(first)).alias("full_date"))
        .agg(*(F.sum(name).alias(name) for name in measure_types))
    )
    # The unpartitioned window only processes one row per report day.
    calendar_deltas = build_calendar(daily_deltas.sparkSession, first, last).join(
        daily_deltas, "full_date", "left"
    )
    return calendar_deltas.selectExpr(
        "full_date",
        *(
            f"CAST(sum(coalesce({name}, 0)) OVER (ORDER BY full_date) AS {data_type}) AS {name}"
            for name, data_type in measure_types.items()
        ),
    )


def _aggregate_sales_by_dates(star: Star) -> DataFrame:
    return (
        star.sales()
        .groupBy("order_date_key", "due_date_key", "ship_date_key")
        .agg(
            F.count("*").alias("line_count"), F.sum("line_subtotal").alias("net_sales")
        )
        .withColumns(
            {
                "ordered_on": date_from_key("order_date_key"),
                "due_on": date_from_key("due_date_key"),
                "shipped_on": date_from_key("ship_date_key"),
            }
        )
    )
