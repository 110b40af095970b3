"""Staging of stock on hand, before surrogate key lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.extracts import Sources

# Maps each required fact column to the staged columns it depends on.
MANDATORY = {"quantity_on_hand": ("quantity_on_hand",)}


def read_stock_levels(sources: Sources) -> DataFrame:
    """Read stock levels, one row per snapshot date, product and location. The quantity may be null."""
    return sources.table("productinventory").selectExpr(
        "extractdate AS snapshot_date",
        "productid AS product_nk",
        "locationid AS location_nk",
        "quantity AS quantity_on_hand",
    )


def get_first_location_per_product(sources: Sources) -> DataFrame:
    """Return each product's lowest stock location id.

    This is a convention, because purchases don't record their receiving location.
    """
    return (
        read_stock_levels(sources)
        .groupBy("product_nk")
        .agg(F.expr("min(location_nk) AS location_nk"))
    )
