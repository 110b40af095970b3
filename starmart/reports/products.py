"""Product sales reports: category rollups, trends, rankings and market basket analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_from_key, month_start_from_key, year_from_key
from starmart.functions.money import MONEY_TOTAL, ratio, sum_money
from starmart.operators.cooccurrence import find_frequent_pairs
from starmart.operators.joins import lookup, skew_join
from starmart.operators.ordering import add_running_totals
from starmart.reports.star import Star
from starmart.runtime import checkpoint, spool, union_all
from starmart.warehouse.schema import PRODUCT

# Upper bounds of classes A and B, as cumulative percentages of net sales.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def category_rollup(star: Star) -> DataFrame:
    """Return units, net sales and margin by year, category and subcategory, with subtotals and a grand total.

    ``depth`` is the number of columns that a row is grouped by, which distinguishes subtotals from null names.
    """
    by_product = (
        star.sales_amounts()
        .groupBy(year_from_key("order_date_key"), "product_key")
        .agg(
            F.sum("order_qty").alias("units_sold"),
            F.sum("line_subtotal").alias("net_sales"),
            F.sum("gross_margin_amount").alias("gross_margin"),
        )
    )
    rollup_columns = ("year", "category", "subcategory")
    return (
        star.describe(by_product, PRODUCT, "category", "subcategory")
        .rollup(*rollup_columns)
        .agg(
            F.expr(f"{len(rollup_columns)} - bit_count(grouping_id()) AS depth"),
            F.sum("units_sold").alias("units_sold"),
            sum_money("net_sales").alias("net_sales"),
            sum_money("gross_margin").alias("gross_margin"),
        )
        .select("depth", *rollup_columns, "units_sold", "net_sales", "gross_margin")
    )


def revenue_growth(star: Star) -> DataFrame:
    """Return monthly net sales per product with prior-month, prior-year, year-to-date and trailing-year values.

    Offsets are calendar months, so a month without sales counts as 0 instead of being skipped.
    """

    def sum_trailing_sales(
        max_lag: int, min_lag: int, *partition_columns: str
    ) -> Column:
        month_window = Window.partitionBy("product_nk", *partition_columns).orderBy(
            F.expr("year * 12 + month")
        )
        return F.zeroifnull(
            F.sum("net_sales").over(month_window.rangeBetween(-max_lag, -min_lag))
        ).cast(MONEY_TOTAL)

    monthly = _aggregate_known_product_sales(
        star, year_from_key("order_date_key"), month_from_key("order_date_key")
    )
    return monthly.select(
        "product_nk",
        "year",
        "month",
        "net_sales",
        sum_trailing_sales(1, 1).alias("previous_month"),
        sum_trailing_sales(12, 12).alias("previous_year"),
        sum_trailing_sales(11, 0, "year").alias("year_to_date"),
        sum_trailing_sales(11, 0).alias("trailing_year"),
    ).withColumn("yearly_growth", ratio("net_sales - previous_year", "previous_year"))


def sales_bridge(star: Star) -> DataFrame:
    """Decompose each category's year-over-year change in monthly net sales into volume, price and range effects.

    For a product with units sold in both months, ``volume_effect`` is the change in units at the prior-year
    average price and ``price_effect`` is the remainder. ``range_effect`` covers all other products, including
    unknown products, whose category is null. The three effects sum exactly to the change, and the categories
    sum to total sales. Months after the latest sale are excluded.
    """
    monthly = checkpoint(
        _aggregate_all_product_sales(star, month_start_from_key("order_date_key"))
    )
    (latest_month,) = monthly.agg(F.max("month_start")).first()
    prior_year = monthly.selectExpr(
        "product_nk",
        "add_months(month_start, 12) AS month_start",
        "net_sales AS sales_then",
        "units_sold AS units_then",
    )
    yoy_changes = monthly.join(
        prior_year, ["product_nk", "month_start"], "full"
    ).selectExpr(
        "*",
        "coalesce(net_sales, 0) - coalesce(sales_then, 0) AS change",
        "coalesce(units_sold > 0 AND units_then > 0, false) AS comparable",
    )
    # Truncate each product's effect to four decimal places to keep the sums exact.
    volume_expr = "if(comparable, ((units_sold - units_then) * sales_then div (units_then * 0.0001)) * 0.0001, 0)"
    return (
        lookup(
            yoy_changes.filter(F.col("month_start") <= F.lit(latest_month)),
            star.members(PRODUCT),
            "product_nk",
            "category",
        )
        .groupBy("month_start", "category")
        .agg(
            sum_money("sales_then").alias("previous_sales"),
            sum_money(volume_expr).alias("volume_effect"),
            sum_money(f"if(comparable, change, 0) - {volume_expr}").alias(
                "price_effect"
            ),
            sum_money("if(comparable, 0, change)").alias("range_effect"),
            sum_money("net_sales").alias("net_sales"),
        )
    )


def top_products(star: Star, places: int = 10) -> DataFrame:
    """Return the top ``places`` products by net sales per month and category, breaking ties by lowest product ID.

    Spark applies the limit in every task before the shuffle, so a large category is not shuffled in full.
    """
    monthly = _aggregate_known_product_sales(
        star, year_from_key("order_date_key"), month_from_key("order_date_key")
    )
    rank_window = Window.partitionBy("year", "month", "category").orderBy(
        F.desc("net_sales"), "product_nk"
    )
    return (
        lookup(monthly, star.members(PRODUCT), "product_nk", "product_name", "category")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select(
            "year",
            "month",
            "category",
            "place",
            "product_nk",
            "product_name",
            "net_sales",
            "units_sold",
        )
    )


def abc_classes(star: Star) -> DataFrame:
    """Rank products with positive net sales and assign ABC classes by the sales share of all higher-ranked products."""
    product_sales = (
        _aggregate_known_product_sales(star)
        .filter("net_sales > 0")
        .select("product_nk", "net_sales")
    )
    ranked = add_running_totals(
        product_sales,
        [F.desc("net_sales"), "product_nk"],
        {"products": "1", "sales": "net_sales"},
    )
    abc_class = f"""CASE WHEN sales_before * 100 < sales_total * {CLASS_A_PERCENT} THEN 'A'
                         WHEN sales_before * 100 < sales_total * {CLASS_B_PERCENT} THEN 'B'
                         ELSE 'C' END"""
    return ranked.select(
        "product_nk",
        "net_sales",
        F.expr("products_before + 1 AS place"),
        ratio("sales_before + net_sales", "sales_total").alias("cumulative_share"),
        F.expr(abc_class).alias("abc_class"),
    )


def product_pairs(star: Star, min_orders: int = 5) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    lines = star.known(star.sales().filter("sales_order_number IS NOT NULL"), PRODUCT)
    baskets = spool(
        lines.selectExpr(
            "sales_order_number AS basket", "product_nk AS item"
        ).distinct()
    )
    basket_count = baskets.select("basket").distinct().count()
    pairs = find_frequent_pairs(baskets, min_orders)
    return pairs.selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "support AS pair_orders",
        "support_a AS orders_a",
        "support_b AS orders_b",
        f"double(support) * {basket_count} / (double(support_a) * support_b) AS lift",
    )


def compute_promotion_sales(star: Star, offers: DataFrame) -> DataFrame:
    """Return yearly sales of each offer's products, both in full and allocated evenly across each product's offers.

    ``offers`` maps ``product_nk`` to ``promotion_nk``. Sales without an offer are grouped under null,
    so a year's ``split_sales`` sum to its net sales.
    """
    by_product = (
        star.sales()
        .groupBy(year_from_key("order_date_key"), "product_key")
        .agg(
            F.count("*").alias("line_count"),
            F.expr("count_if(unit_price_discount > 0) AS discounted_lines"),
            F.sum("line_subtotal").alias("net_sales"),
        )
    )
    valid_offers = offers.filter("promotion_nk IS NOT NULL").select(
        "product_nk", "promotion_nk"
    )
    offers_with_counts = skew_join(
        valid_offers,
        valid_offers.groupBy("product_nk").agg(F.expr("int(count(*)) AS offer_count")),
        "product_nk",
    )
    return (
        skew_join(
            star.identify(by_product, PRODUCT), offers_with_counts, "product_nk", "left"
        )
        .groupBy("year", "promotion_nk")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("discounted_lines").alias("discounted_lines"),
            sum_money("net_sales").alias("covered_sales"),
            F.expr(
                "double(sum(CAST(net_sales AS decimal(38,18)) / coalesce(offer_count, 1))) AS split_sales"
            ),
        )
    )


def drill_across(star: Star) -> DataFrame:
    """Return units sold, units purchased, closing stock and months of cover per product and month.

    Fact tables are aggregated separately and then unioned to avoid join fan-out.
    """

    def sum_monthly_units(facts: DataFrame, alias: str) -> DataFrame:
        monthly = facts.groupBy(
            "product_key",
            year_from_key("order_date_key"),
            month_from_key("order_date_key"),
        )
        return monthly.agg(F.sum("order_qty").alias(alias))

    monthly_units = union_all(
        [
            sum_monthly_units(star.sales(), "units_sold"),
            sum_monthly_units(star.purchases(), "units_bought"),
        ]
    )
    stock = star.stock()
    stock_by_month = stock.groupBy(
        F.year("snapshot_date").alias("year"), F.month("snapshot_date").alias("month")
    )
    closing_dates = stock_by_month.agg(F.max("snapshot_date").alias("snapshot_date"))
    # Safe to broadcast: one row per calendar month, regardless of the stock table's size.
    closing_stock = stock.filter("quantity_on_hand IS NOT NULL").join(
        F.broadcast(closing_dates), "snapshot_date"
    )
    return (
        union_all([star.identify(monthly_units, PRODUCT), closing_stock])
        .groupBy("product_nk", "year", "month")
        .agg(
            F.expr("coalesce(sum(units_sold), 0) AS units_sold"),
            F.expr("coalesce(sum(units_bought), 0) AS units_bought"),
            F.sum("quantity_on_hand").alias("closing_stock"),
        )
        .join(star.members(PRODUCT), "product_nk", "left_semi")
        .withColumn("months_of_cover", ratio("closing_stock", "units_sold"))
    )


def _aggregate_known_product_sales(star: Star, *periods: Column) -> DataFrame:
    """Sum net sales and units per known product and period, across all versions of each product."""
    return _aggregate_all_product_sales(star, *periods).filter("product_nk IS NOT NULL")


def _aggregate_all_product_sales(star: Star, *periods: Column) -> DataFrame:
    """Sum net sales and units per product and period, grouping unknown products under null."""
    by_version = (
        star.sales()
        .groupBy("product_key", *periods)
        .agg(
            F.sum("line_subtotal").alias("net_sales"),
            F.sum("order_qty").alias("units_sold"),
        )
    )
    period_names = by_version.drop("product_key", "net_sales", "units_sold").columns
    return (
        star.describe(by_version, PRODUCT, "product_nk")
        .groupBy("product_nk", *period_names)
        .agg(
            sum_money("net_sales").alias("net_sales"),
            F.sum("units_sold").alias("units_sold"),
        )
    )
