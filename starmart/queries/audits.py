"""Audit queries for the latest run date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.audits import constraints, sales, sources, watermarks
from starmart.queries.inputs import create_empty_warehouse
from starmart.queries.periods import RUN_DATE, RUN_DATES
from starmart.sources.extracts import Sources


def source_scan(spark: SparkSession, source_folder: str) -> DataFrame:
    """Validate the source schemas and return row and null counts for every column."""
    return sources.count_source_nulls(Sources(spark, source_folder))


def source_deletes(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return dimension members that were deleted from the source."""
    return sources.vanished_members(Sources(spark, source_folder), RUN_DATE)


def customer_duplicates(spark: SparkSession, source_folder: str) -> DataFrame:
    """Group customers transitively linked by a shared person, email address or phone number."""
    return sources.duplicate_customers(Sources(spark, source_folder), RUN_DATE)


def check_unique(spark: SparkSession, source_folder: str) -> DataFrame:
    """Find duplicate line ids, order numbers and customers."""
    return constraints.check_unique(Sources(spark, source_folder), RUN_DATE)


def check_not_null(spark: SparkSession, source_folder: str) -> DataFrame:
    """Count nulls in each mandatory column of the staged facts and quarantine the failing rows."""
    return constraints.check_not_null(
        Sources(spark, source_folder), create_empty_warehouse(spark), RUN_DATE
    )


def check_foreign_keys(spark: SparkSession, source_folder: str) -> DataFrame:
    """Count null, matched and orphaned fact rows for each of the 18 foreign keys."""
    return constraints.check_foreign_keys(Sources(spark, source_folder), RUN_DATE)


def sales_reconciliation(spark: SparkSession, source_folder: str) -> DataFrame:
    """Summarize all source sales rows by landing month and load outcome."""
    return sales.reconcile_lines(Sources(spark, source_folder), RUN_DATE)


def allocation_residuals(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return orders whose line amounts don't sum to the header amounts."""
    return sales.allocation_residuals(Sources(spark, source_folder), RUN_DATE)


def fan_out_inflation(spark: SparkSession, source_folder: str) -> DataFrame:
    """Measure how much join fan-out on offers or stock locations inflates monthly totals."""
    return sales.fan_out_inflation(Sources(spark, source_folder), RUN_DATE)


def watermark_missed_lines(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return sales lines that the incremental runs skipped."""
    return watermarks.find_missed_lines(Sources(spark, source_folder), RUN_DATES)
