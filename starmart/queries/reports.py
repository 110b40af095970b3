"""Analytical reports computed directly from the source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.queries.inputs import build_source_star
from starmart.queries.periods import FIRST_TRADING_DAY, RUN_DATE
from starmart.reports import (
    channels,
    customers,
    delivery,
    fifo,
    history,
    inventory,
    products,
    purchasing,
)
from starmart.sources.extracts import Sources
from starmart.staging.sales import read_product_offers


def sales_category_rollup(spark: SparkSession, source_folder: str) -> DataFrame:
    """Roll up units, net sales and margin over the product hierarchy, with subtotals."""
    return products.category_rollup(build_source_star(spark, source_folder))


def revenue_growth(spark: SparkSession, source_folder: str) -> DataFrame:
    """Compare each product's monthly net sales with prior periods."""
    return products.revenue_growth(build_source_star(spark, source_folder))


def sales_bridge(spark: SparkSession, source_folder: str) -> DataFrame:
    """Split each category's year-over-year change in monthly net sales into volume, price and assortment effects."""
    return products.sales_bridge(build_source_star(spark, source_folder))


def top_products(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the ten best-selling products per month and category."""
    return products.top_products(build_source_star(spark, source_folder))


def product_abc(spark: SparkSession, source_folder: str) -> DataFrame:
    """Classify products as A, B or C by cumulative share of net sales."""
    return products.abc_classes(build_source_star(spark, source_folder))


def product_pairs(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return product pairs that co-occur in at least five orders."""
    return products.product_pairs(build_source_star(spark, source_folder))


def promotion_sales(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return yearly sales per offer, both fully attributed and allocated across each product's offers."""
    product_offers = read_product_offers(Sources(spark, source_folder).on(RUN_DATE))
    return products.compute_promotion_sales(
        build_source_star(spark, source_folder), product_offers
    )


def product_drill_across(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return units sold, units purchased and closing inventory per product and month."""
    return products.drill_across(build_source_star(spark, source_folder))


def sales_channel_cube(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return a cube of net sales and order counts over territory group, customer type and card type."""
    return channels.channel_cube(build_source_star(spark, source_folder))


def salesperson_ranking(spark: SparkSession, source_folder: str) -> DataFrame:
    """Rank salespeople by quarterly net sales."""
    return channels.salesperson_ranking(build_source_star(spark, source_folder))


def customer_rfm(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary (RFM) scores."""
    return customers.rfm_scores(build_source_star(spark, source_folder), RUN_DATE)


def customer_cohorts(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return customer retention and net sales by monthly acquisition cohort."""
    return customers.cohorts(build_source_star(spark, source_folder))


def fifo_cost_of_sales(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return each sales order line's cost and margin using first-in, first-out (FIFO) purchase costs."""
    return fifo.compute_fifo_costs(Sources(spark, source_folder), RUN_DATE)


def margin_as_of_order(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return monthly margin using both the cost as of the order date and the current cost."""
    return history.margin_as_of_order(build_source_star(spark, source_folder))


def revenue_by_customer_history(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return yearly sales by the customer's territory as of the order date and their current territory."""
    return history.revenue_by_customer_history(build_source_star(spark, source_folder))


def ship_method_delivery(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the on-time rate and percentiles of shipping days for each shipping method."""
    return delivery.ship_method_delivery(build_source_star(spark, source_folder))


def sales_by_date_role(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return net sales ordered, due and shipped per ISO week."""
    return delivery.sales_by_date_role(build_source_star(spark, source_folder))


def order_backlog_daily(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the daily backlog of open and overdue order lines from the first trading day to the run date."""
    return delivery.daily_backlog(
        build_source_star(spark, source_folder), FIRST_TRADING_DAY, RUN_DATE
    )


def vendor_spend(spark: SparkSession, source_folder: str) -> DataFrame:
    """Rank vendors by yearly spend."""
    return purchasing.vendor_spend(build_source_star(spark, source_folder))


def purchase_price_variance(spark: SparkSession, source_folder: str) -> DataFrame:
    """Compare each product's purchase price with its standard cost at the time of purchase."""
    return purchasing.price_variance(build_source_star(spark, source_folder))


def inventory_valuation(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return inventory value per snapshot date and location."""
    return inventory.valuation(build_source_star(spark, source_folder))


def inventory_movement(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return inventory movements between consecutive snapshots."""
    return inventory.movements(build_source_star(spark, source_folder))


def stockout_spells(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return stockout periods (consecutive out-of-stock snapshots) per product and location."""
    return inventory.stockout_spells(build_source_star(spark, source_folder))


def inventory_turnover(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return monthly inventory turnover per category."""
    return inventory.turnover(build_source_star(spark, source_folder))
