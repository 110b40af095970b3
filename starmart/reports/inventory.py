"""Inventory reports: valuation, stock movements, stockouts and turnover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import month_start_from_key
from starmart.functions.money import ratio, sum_money
from starmart.operators.joins import lookup, lookup_as_of
from starmart.reports.star import Star
from starmart.runtime import create_literal_df, union_all
from starmart.warehouse.schema import LOCATION, PRODUCT

# Each window partition has at most one row per snapshot date.
_PRODUCT_LOCATION_WINDOW = "PARTITION BY product_nk, location_nk ORDER BY snapshot_date"


def valuation(star: Star) -> DataFrame:
    """Return units and stock value per snapshot date and location, using the standard cost as of that date.

    Stock without a cost is valued at 0 and counted in ``uncosted_rows``. Locations not yet loaded
    on the snapshot date are grouped under null.
    """
    stock = star.stock().filter("quantity_on_hand IS NOT NULL")
    by_location = (
        lookup_as_of(
            stock,
            star.history(PRODUCT),
            "product_nk",
            "snapshot_date",
            ["standard_cost"],
        )
        .groupBy("snapshot_date", "location_nk")
        .agg(
            F.sum("quantity_on_hand").alias("units"),
            F.expr("sum(quantity_on_hand * standard_cost) AS stock_value"),
            F.expr("count_if(standard_cost IS NULL) AS uncosted_rows"),
            F.expr("count_if(quantity_on_hand <= 0) AS out_of_stock_rows"),
        )
    )
    return (
        lookup(by_location, star.history(LOCATION), "location_nk", "first_loaded")
        .withColumn(
            "location_nk",
            F.expr("if(first_loaded <= snapshot_date, location_nk, NULL)"),
        )
        .groupBy("snapshot_date", "location_nk")
        .agg(
            F.sum("units").alias("units"),
            sum_money("stock_value").alias("stock_value"),
            F.sum("uncosted_rows").alias("uncosted_rows"),
            F.sum("out_of_stock_rows").alias("out_of_stock_rows"),
        )
    )


def movements(star: Star) -> DataFrame:
    """Return stock changes between consecutive snapshots for each product-location pair.

    The movement is 'appeared' or 'vanished' if only one of the two snapshots has a quantity for the pair,
    and 'up' or 'down' otherwise. Unchanged pairs are excluded.
    """
    over_clause = f"OVER ({_PRODUCT_LOCATION_WINDOW})"
    stock = _with_adjacent_snapshot_dates(star.stock())
    sequenced = stock.selectExpr(
        "*",
        f"if(lag(snapshot_date) {over_clause} = day_before, lag(quantity_on_hand) {over_clause}, NULL) AS held_before",
        f"if(lead(snapshot_date) {over_clause} = day_after, NULL, day_after) AS gone_on",
    )
    transitions = sequenced.selectExpr(
        "product_nk AS productid",
        "location_nk AS locationid",
        """stack(2, if(day_before IS NULL, NULL, snapshot_date), held_before, quantity_on_hand,
                    gone_on, quantity_on_hand, NULL) AS (day, quantity_before, quantity_after)""",
    )
    return transitions.filter(
        "day IS NOT NULL AND NOT quantity_before <=> quantity_after"
    ).selectExpr(
        "day AS snapshot_date",
        "productid",
        "locationid",
        "quantity_before",
        "quantity_after",
        "coalesce(quantity_after, 0L) - coalesce(quantity_before, 0L) AS quantity_change",
        """CASE WHEN quantity_before IS NULL THEN 'appeared'
                WHEN quantity_after IS NULL THEN 'vanished'
                WHEN quantity_after > quantity_before THEN 'up'
                ELSE 'down' END AS movement""",
    )


def stockout_spells(star: Star) -> DataFrame:
    """Return each period of consecutive snapshots in which a product was out of stock at a location.

    ``restocked_on`` is the next snapshot date if that snapshot has a positive quantity. It is null if the
    stockout is ongoing or the next snapshot has no quantity for the product and location.
    """
    over_clause = f"OVER ({_PRODUCT_LOCATION_WINDOW})"
    flagged = _with_adjacent_snapshot_dates(star.stock()).selectExpr(
        "*",
        f"lag(snapshot_date) {over_clause} = day_before AND lag(quantity_on_hand) {over_clause} <= 0 AS continues",
        f"lead(snapshot_date) {over_clause} = day_after AND lead(quantity_on_hand) {over_clause} > 0 AS recovers",
    )
    return (
        flagged.filter("quantity_on_hand <= 0")
        .selectExpr(
            "*", f"max(if(continues, NULL, snapshot_date)) {over_clause} AS first_date"
        )
        .groupBy("product_nk", "location_nk", "first_date")
        .agg(
            F.max("snapshot_date").alias("last_date"),
            F.count("*").alias("snapshots"),
            F.expr("max(if(recovers, day_after, NULL)) AS restocked_on"),
        )
    )


def turnover(star: Star) -> DataFrame:
    """Return cost of goods sold, mean stock value and their ratio per category and month with a snapshot.

    Both are valued at each product's current standard cost, so ``turns`` reflects units and not
    changes in cost. Products without a cost are valued at 0.
    """
    stock = star.stock().selectExpr("*", "trunc(snapshot_date, 'month') AS month_start")
    snapshot_counts = stock.groupBy("month_start").agg(
        F.expr("int(count(DISTINCT snapshot_date)) AS snapshots")
    )
    monthly_stock = stock.groupBy("product_nk", "month_start").agg(
        F.sum("quantity_on_hand").alias("units_held")
    )
    monthly_sales = (
        star.sales()
        .groupBy("product_key", month_start_from_key("order_date_key"))
        .agg(F.sum("order_qty").alias("units_sold"))
    )
    monthly_units = union_all([monthly_stock, star.identify(monthly_sales, PRODUCT)])
    by_category = (
        lookup(
            monthly_units,
            star.members(PRODUCT),
            "product_nk",
            "category",
            "standard_cost",
        )
        .groupBy("month_start", "category")
        .agg(
            sum_money("units_sold * standard_cost").alias("cost_of_sales"),
            sum_money("units_held * standard_cost").alias("held"),
        )
    )
    return by_category.join(snapshot_counts, "month_start").select(
        "month_start",
        "category",
        "cost_of_sales",
        ratio("held", "snapshots").alias("mean_stock_value"),
        ratio("cost_of_sales * snapshots", "held").alias("turns"),
    )


def _with_adjacent_snapshot_dates(stock: DataFrame) -> DataFrame:
    """Add the table's previous and next snapshot dates, dropping stock rows with a null quantity or other field."""
    snapshot_dates = sorted(
        row.snapshot_date for row in stock.select("snapshot_date").distinct().collect()
    )
    adjacent_dates = create_literal_df(
        stock.sparkSession,
        [
            {
                "snapshot_date": snapshot_date,
                "day_before": prev_date,
                "day_after": next_date,
            }
            for prev_date, snapshot_date, next_date in zip(
                [None, *snapshot_dates], snapshot_dates, [*snapshot_dates[1:], None]
            )
        ],
        "snapshot_date date, day_before date, day_after date",
    )
    # Safe to broadcast: one row per snapshot date, regardless of the stock table's size.
    return stock.dropna().join(F.broadcast(adjacent_dates), "snapshot_date")
