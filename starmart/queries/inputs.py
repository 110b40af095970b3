"""Source and warehouse setup helpers for the predefined queries."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import SparkSession

from starmart.plans.calendar import load_calendar
from starmart.plans.dimensions import refresh_dimensions
from starmart.queries.periods import RUN_DATE
from starmart.reports.star import SourceStar
from starmart.runtime import run_concurrently, create_scratch_folder
from starmart.sources.extracts import Sources
from starmart.warehouse.catalog import Warehouse
from starmart.warehouse.schema import Dimension


def build_source_star(spark: SparkSession, source_folder: str) -> SourceStar:
    """Build the star schema for the latest run date directly from the sources, without writing any tables."""
    return SourceStar(Sources(spark, source_folder), RUN_DATE)


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in shared scratch storage that lasts until the application ends."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))


def generate_scratch_namespace() -> str:
    """Generate a unique catalog namespace that won't collide with an existing warehouse."""
    return f"starmart_scratch_{uuid4().hex}"


def create_warehouse_with_dimensions(
    sources: Sources, dimensions: Sequence[Dimension]
) -> Warehouse:
    """Create a warehouse with the date dimension and load the given dimensions from the latest run date's extract."""
    warehouse = create_empty_warehouse(sources.spark)
    run_concurrently(
        sources.spark,
        partial(load_calendar, warehouse),
        partial(refresh_dimensions, sources, warehouse, RUN_DATE, dimensions),
    )
    return warehouse
