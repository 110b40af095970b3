"""Purchasing reports: vendor spend and purchase price variance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_from_key, year_from_key
from starmart.functions.money import ratio, sum_money
from starmart.operators.joins import lookup_as_of
from starmart.operators.ordering import add_rank_and_total
from starmart.reports.star import Star
from starmart.runtime import checkpoint
from starmart.warehouse.schema import PRODUCT, VENDOR


def vendor_spend(star: Star) -> DataFrame:
    """Return yearly spend, rank and share per vendor. Ties share a rank; unknown vendors rank as one null group."""
    by_vendor_key = (
        star.purchases()
        .groupBy(year_from_key("order_date_key"), "vendor_key")
        .agg(
            F.count_distinct("purchase_order_number").alias("order_count"),
            F.sum("order_qty").alias("units"),
            F.sum("line_total").alias("spend"),
        )
    )
    # Each order has one vendor, so distinct order counts are additive across vendor keys.
    yearly = (
        star.describe(by_vendor_key, VENDOR, "vendor_nk", "vendor_name")
        .groupBy("year", "vendor_nk", "vendor_name")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.sum("units").alias("units"),
            sum_money("spend").alias("spend"),
        )
    )
    ranked = add_rank_and_total(checkpoint(yearly), "spend", ["year"])
    return ranked.select(
        *yearly.columns,
        "place",
        ratio("spend", "spend_total", otherwise=0).alias("spend_share"),
    )


def price_variance(star: Star) -> DataFrame:
    """Return purchase price variance per product and year, against the standard cost as of each order date.

    Orders that predate a product's first version use that version. Purchases without a standard cost are excluded.
    """
    daily_purchases = (
        star.purchases()
        .groupBy("product_key", "order_date_key")
        .agg(F.sum("order_qty").alias("units"), F.sum("line_total").alias("paid"))
        .withColumn("order_date", date_from_key("order_date_key"))
    )
    with_standard_cost = lookup_as_of(
        star.identify(daily_purchases, PRODUCT),
        star.history(PRODUCT),
        "product_nk",
        "order_date",
        ["standard_cost"],
        backdate_first=True,
    )
    return (
        with_standard_cost.filter("standard_cost IS NOT NULL")
        .groupBy("product_nk", year_from_key("order_date_key"))
        .agg(
            F.sum("units").alias("units"),
            sum_money("paid").alias("paid_amount"),
            sum_money("units * standard_cost").alias("standard_amount"),
            sum_money("paid - units * standard_cost").alias("price_variance"),
        )
        .withColumn("variance_rate", ratio("price_variance", "standard_amount"))
    )
