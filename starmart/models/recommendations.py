"""Product recommendations based on purchase history.

A customer is modelled as choosing a subcategory by their own preference, smoothed towards a global
prior, and then a product by its share of that subcategory's buyers. The score is that probability.

All customers therefore rank products identically within a subcategory. A customer's exact top
unpurchased products come from the top of a few popularity lists: one per subcategory they have bought
from, plus a global list. The cost scales with purchases, not with customers times products.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import to_date_key
from starmart.operators.joins import lookup, force_shuffle_join, skew_join
from starmart.operators.ordering import add_running_totals
from starmart.reports.star import Star
from starmart.runtime import checkpoint
from starmart.warehouse.schema import CUSTOMER, PRODUCT

# Smoothing strength: the global prior has the same weight as this many of a customer's own purchases.
PRIOR_PURCHASES = 5

# Id of the global popularity list. Each subcategory list uses the hash of its subcategory.
_ALL_PRODUCTS = "0L"
_POSITIONS_PER_ROW = 4096


def recommend_products(star: Star, cutoff: date, top_n: int = 10) -> DataFrame:
    """Return each customer's ``top_n`` products bought only by other customers, using orders before ``cutoff``."""
    pairs_df = (
        star.sales()
        .filter(f"order_date_key < {to_date_key(cutoff)}")
        .select("customer_key", "product_key")
        .distinct()
    )
    known_pairs_df = (
        star.known(star.known(pairs_df, CUSTOMER), PRODUCT)
        .select("customer_nk", "product_nk")
        .distinct()
    )
    purchases_df = checkpoint(
        lookup(
            known_pairs_df,
            star.members(PRODUCT),
            "product_nk",
            "xxhash64(subcategory) AS subcategory",
        )
    )
    list_purchases_df = purchases_df.selectExpr(
        "*", f"explode(array(subcategory, {_ALL_PRODUCTS})) AS list"
    )

    buyer_counts_df = list_purchases_df.groupBy("list", "product_nk").agg(
        F.count("*").alias("buyers")
    )
    popularity_df = add_running_totals(
        buyer_counts_df,
        [F.desc("buyers"), "product_nk"],
        {"products": "1", "buyers": "buyers"},
        ["list"],
    )
    top_positions_df = _generate_top_positions(
        list_purchases_df.groupBy("customer_nk", "list").agg(
            F.count("*").alias("owned")
        ),
        top_n,
    )
    prior = PRIOR_PURCHASES / max(purchases_df.count(), 1)
    candidates_df = (
        skew_join(
            top_positions_df,
            popularity_df.withColumnRenamed("products_before", "position"),
            ["position", "list"],
        )
        .groupBy("customer_nk", "product_nk")
        .agg(
            F.expr(
                f"max(buyers * (taste / buyers_total + {prior!r}D) / (purchases + {PRIOR_PURCHASES})) AS score"
            )
        )
        .join(purchases_df, ["customer_nk", "product_nk"], "left_anti")
    )
    rank_window = Window.partitionBy("customer_nk").orderBy(
        F.desc("score"), "product_nk"
    )
    ranked_df = candidates_df.select(
        "customer_nk",
        F.row_number().over(rank_window).alias("place"),
        "product_nk",
        "score",
    )
    return ranked_df.filter(F.col("place") <= top_n)


def _generate_top_positions(purchase_counts_df: DataFrame, top_n: int) -> DataFrame:
    """Generate enough top positions per customer and list to leave ``top_n`` after excluding past purchases.

    Positions are generated in chunks and repartitioned to avoid skew, since one customer may own most products.
    """
    chunks_df = purchase_counts_df.selectExpr(
        "customer_nk",
        "list",
        f"if(list = {_ALL_PRODUCTS}, 0, owned) AS taste",
        "max(owned) OVER (PARTITION BY customer_nk) AS purchases",
        f"owned + {top_n:d} - 1 AS last",
    ).selectExpr("*", f"explode(sequence(0, last, {_POSITIONS_PER_ROW})) AS first")
    positions_df = chunks_df.repartition("customer_nk", "list", "first").selectExpr(
        "*",
        f"explode(sequence(first, least(first + {_POSITIONS_PER_ROW} - 1, last))) AS position",
    )
    # Spark estimates the size from the rows before the explode, and would otherwise broadcast the result.
    return force_shuffle_join(positions_df)
