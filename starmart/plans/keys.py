"""Dimension lookups between natural keys and surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.operators.joins import lookup
from starmart.warehouse.catalog import Warehouse
from starmart.warehouse.schema import Dimension


def with_surrogate_keys(
    df: DataFrame, warehouse: Warehouse, *dimensions: Dimension
) -> DataFrame:
    """Add each dimension's surrogate key by looking up the current version of the natural key in ``df``.

    A null or unmatched natural key gives a null surrogate key; 0 is treated as a regular id.
    """
    for dimension in dimensions:
        df = lookup(
            df, warehouse.current(dimension), dimension.natural_key, dimension.key
        )
    return df


def with_natural_keys(
    facts: DataFrame, warehouse: Warehouse, *dimensions: Dimension
) -> DataFrame:
    """Add the natural key for each dimension's surrogate key, plus ``<member>_valid_from`` for SCD2 dimensions."""
    for dimension in dimensions:
        columns = [dimension.natural_key]
        if dimension.keeps_history:
            columns.append(
                f"valid_from AS {dimension.key.removesuffix('_key')}_valid_from"
            )
        facts = lookup(facts, warehouse.read(dimension), dimension.key, *columns)
    return facts
