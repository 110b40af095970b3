"""Fact and dimension access for reports, backed by the stored warehouse or directly by the sources.

Facts carry only dimension keys. Reports aggregate by key before joining dimension attributes, so
a hot key, such as a best-selling product or a dominant customer, adds only a few rows to the join.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_from_key
from starmart.functions.money import MONEY_TOTAL
from starmart.operators.joins import lookup, force_shuffle_join, skew_join
from starmart.operators.scd import merge_members
from starmart.runtime import create_empty_df, union_all
from starmart.sources.extracts import Sources
from starmart.staging import purchases, sales, stock
from starmart.staging.members import members
from starmart.warehouse import schema
from starmart.warehouse.catalog import Warehouse
from starmart.warehouse.schema import INVENTORY, PURCHASES, SALES, Dimension, Fact

EXTRA_SALES_COLUMNS = ("gross_margin_amount", "promotion_key", "store_key")


class Star(ABC):
    """Read-only interface to the star schema, used by reports."""

    @abstractmethod
    def sales(self, *extra_columns: str) -> DataFrame:
        """Return the sales fact's keys and measures.

        ``EXTRA_SALES_COLUMNS`` may require a join, so they must be requested explicitly.
        """

    def sales_amounts(self) -> DataFrame:
        """Return sales quantity, net amount, total due and margin, possibly pre-aggregated.

        Totals per product and order month match the sales fact.
        """
        return self.sales("gross_margin_amount")

    def described_sales(self, columns: Mapping[Dimension, Sequence[str]]) -> DataFrame:
        """Return the sales fact with all extra columns and each dimension's ``columns``, as added by ``describe``."""
        df = self.sales(*EXTRA_SALES_COLUMNS)
        for dimension, dimension_columns in columns.items():
            df = self.describe(df, dimension, *dimension_columns)
        return df

    @abstractmethod
    def purchases(self, *extra_columns: str) -> DataFrame:
        """Return the purchases fact's keys and measures.

        ``location_key`` may require a join, so it must be requested explicitly.
        """

    @abstractmethod
    def stock(self) -> DataFrame:
        """Return ``quantity_on_hand`` per ``snapshot_date``, ``product_nk`` and ``location_nk``."""

    @abstractmethod
    def members(self, dimension: Dimension) -> DataFrame:
        """Return the key, natural key and attributes of each member's current version."""

    @abstractmethod
    def history(self, dimension: Dimension) -> DataFrame:
        """Return the dimension after applying all extracts, including its date columns.

        Its keys may not match those in the facts.
        """

    @abstractmethod
    def describe(self, df: DataFrame, dimension: Dimension, *columns: str) -> DataFrame:
        """Look up and add ``columns`` (names or SQL expressions) by dimension key. Unmatched rows get nulls."""

    def identify(self, df: DataFrame, dimension: Dimension) -> DataFrame:
        """Add the dimension's natural key to each row, where available."""
        return self.describe(df, dimension, dimension.natural_key)

    def known(self, df: DataFrame, dimension: Dimension) -> DataFrame:
        """Filter to rows that match a dimension member and add its natural key."""
        natural_key = dimension.natural_key
        return self.describe(df, dimension, natural_key).filter(
            f"{natural_key} IS NOT NULL"
        )


class StoredStar(Star):
    """Star schema backed by the tables of a loaded warehouse."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def sales(self, *extra_columns: str) -> DataFrame:
        return self._warehouse.read(SALES)

    def purchases(self, *extra_columns: str) -> DataFrame:
        return self._warehouse.read(PURCHASES)

    def stock(self) -> DataFrame:
        renames = {
            "source_product_id": "product_nk",
            "source_location_id": "location_nk",
        }
        inventory = self._warehouse.read(INVENTORY).withColumnsRenamed(renames)
        stock_levels = union_all(
            [inventory, self._warehouse.read(INVENTORY.quarantine)]
        )
        return stock_levels.select(
            date_from_key("snapshot_date_key").alias("snapshot_date"),
            "product_nk",
            "location_nk",
            "quantity_on_hand",
        )

    def members(self, dimension: Dimension) -> DataFrame:
        return self._warehouse.current(dimension)

    def history(self, dimension: Dimension) -> DataFrame:
        return self._warehouse.read(dimension)

    def describe(self, df: DataFrame, dimension: Dimension, *columns: str) -> DataFrame:
        return lookup(df, self.history(dimension), dimension.key, *columns)


class SourceStar(Star):
    """Star schema computed on the fly from the sources, equivalent to an initial full load on ``run_date``.

    Natural keys serve as dimension keys, so dimensions are joined only when a report requests them,
    and a key may have no matching member.
    """

    def __init__(self, sources: Sources, run_date: date):
        self._sources = sources
        self._extract = sources.on(run_date)

    def sales(self, *extra_columns: str) -> DataFrame:
        lines = sales.priced_lines(
            self._extract, with_store="store_key" in extra_columns
        )
        if "gross_margin_amount" in extra_columns:
            lines = sales.with_extract_margin(lines, self._extract)
        if "promotion_key" in extra_columns:
            lines = skew_join(
                lines,
                sales.get_first_offer_per_product(self._extract),
                "product_nk",
                "left",
            )
        return _with_source_ids_as_keys(lines, SALES)

    def sales_amounts(self) -> DataFrame:
        """Aggregate lines by product and order month, then join unit costs to compute the margin.

        Aggregating before the join is safe because quantity times cost needs no rounding.
        """
        monthly_sales = (
            sales.priced_lines(self._extract)
            .groupBy(
                "product_nk",
                F.expr("order_date_key - order_date_key % 100 + 1 AS order_date_key"),
            )
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("order_qty", "line_subtotal", "total_due_line")
                )
            )
        )
        with_costs = skew_join(
            monthly_sales, sales.read_unit_costs(self._extract), "product_nk", "left"
        )
        margin = F.expr(
            f"line_subtotal - CAST(order_qty * coalesce(standard_cost, 0) AS {MONEY_TOTAL})"
        )
        return _with_source_ids_as_keys(
            with_costs.withColumn("gross_margin_amount", margin), SALES
        )

    def described_sales(self, columns: Mapping[Dimension, Sequence[str]]) -> DataFrame:
        """Return the sales fact with all extra columns and the requested dimension attributes.

        Customers, orders and products are enriched first, so the lines go through two joins instead of eleven.
        """

        def join_dimensions(df: DataFrame, *dimensions: Dimension) -> DataFrame:
            for dimension in filter(columns.get, dimensions):
                df = lookup(
                    df,
                    self.members(dimension),
                    dimension.natural_key,
                    *columns[dimension],
                )
            return df

        extract = self._extract
        customers = join_dimensions(
            sales.read_customers(extract), schema.STORE, schema.CUSTOMER
        )
        orders = join_dimensions(
            sales.read_orders(extract), schema.CREDIT_CARD, schema.EMPLOYEE
        )
        orders = join_dimensions(
            skew_join(orders, customers, "customer_nk"),
            schema.TERRITORY,
            schema.SHIP_METHOD,
        )
        offers = join_dimensions(
            sales.get_first_offer_per_product(extract), schema.PROMOTION
        )
        products = join_dimensions(sales.read_unit_costs(extract), schema.PRODUCT).join(
            offers, "product_nk", "full"
        )
        lines = skew_join(
            sales.read_deduplicated_lines(extract), products, "product_nk", "left"
        )
        facts = skew_join(lines, force_shuffle_join(orders), sales.ORDER_ID).filter(
            sales.IS_COMPLETE
        )
        attributes = [
            name
            for dim in columns
            for name in self.members(dim).selectExpr(*columns[dim]).columns
        ]
        return _with_source_ids_as_keys(
            sales.with_margin(sales.with_amounts(facts)), SALES, *attributes
        )

    def purchases(self, *extra_columns: str) -> DataFrame:
        lines = purchases.build_fact_lines(self._extract)
        if "location_key" in extra_columns:
            lines = skew_join(
                lines,
                stock.get_first_location_per_product(self._extract),
                "product_nk",
                "left",
            )
        return _with_source_ids_as_keys(lines, PURCHASES)

    def stock(self) -> DataFrame:
        return stock.read_stock_levels(self._sources)

    def members(self, dimension: Dimension) -> DataFrame:
        return members(self._extract, dimension).selectExpr(
            f"{dimension.natural_key} AS {dimension.key}", "*"
        )

    def history(self, dimension: Dimension) -> DataFrame:
        extracts = members(self._sources, dimension).withColumn(
            "load_date", F.col("extract_date")
        )
        empty_dimension = create_empty_df(self._sources.spark, dimension.columns)
        return merge_members(empty_dimension, extracts, dimension).selectExpr(
            *dimension.columns
        )

    def describe(self, df: DataFrame, dimension: Dimension, *columns: str) -> DataFrame:
        return lookup(df, self.members(dimension), dimension.key, *columns)

    def identify(self, df: DataFrame, dimension: Dimension) -> DataFrame:
        return df.withColumn(dimension.natural_key, F.col(dimension.key))


def _with_source_ids_as_keys(
    lines: DataFrame, fact: Fact, *extra_columns: str
) -> DataFrame:
    renamed = lines.withColumnsRenamed(
        {dimension.natural_key: dimension.key for dimension in fact.dimensions}
    )
    return renamed.selectExpr(
        *(name for name in fact.columns if name in renamed.columns), *extra_columns
    )
