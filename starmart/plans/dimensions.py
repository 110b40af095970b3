"""Merge source extracts into the dimension tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.constraints import (
    enforce_constraints,
    history_violations,
    null_violations,
    uniqueness_violations,
)
from starmart.operators.scd import MergeCounts, merge_with_keys
from starmart.runtime import run_concurrently
from starmart.sources.extracts import SourceError, Sources
from starmart.staging.members import members
from starmart.warehouse.catalog import Warehouse
from starmart.warehouse.privacy import redact_erased_pii
from starmart.warehouse.schema import DIMENSIONS, Dimension
from starmart.warehouse.storage import Batch, StoredTable

log = logging.getLogger(__name__)


def refresh_dimensions(
    sources: Sources,
    warehouse: Warehouse,
    run_date: date,
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> dict[str, MergeCounts]:
    """Merge the ``run_date`` extract into the dimensions concurrently, and return counts by dimension name.

    Reapplying an extract is a no-op. An extract older than the last one applied is rejected.
    """

    def refresh(dimension: Dimension) -> MergeCounts:
        table = warehouse.table(dimension)
        if (last_applied_date := last_extract(table)) and run_date < last_applied_date:
            raise SourceError(
                f"{dimension.name} already holds the extract of {last_applied_date}, which is after {run_date}"
            )
        return merge_into_dimension(
            table, stage_redacted_members(sources.on(run_date), warehouse, dimension)
        )

    results = run_concurrently(
        warehouse.spark, *(partial(refresh, dimension) for dimension in dimensions)
    )
    return {dimension.name: counts for dimension, counts in zip(dimensions, results)}


def catch_up_dimensions(
    sources: Sources,
    warehouse: Warehouse,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    *,
    through: date | None = None,
    load_date: date | None = None,
) -> dict[str, MergeCounts]:
    """Merge all pending extracts up to ``through``, in one pass per dimension.

    Produces the same rows and keys as one refresh per extract. Versions are dated by their extract,
    or all by ``load_date`` if given, in which case some may open and close on the same day.
    """

    def catch_up(dimension: Dimension) -> MergeCounts:
        table = warehouse.table(dimension)
        last_applied_date = last_extract(table)
        backlog = sources.between(
            last_applied_date and last_applied_date + timedelta(days=1), through
        )
        return merge_into_dimension(
            table, stage_redacted_members(backlog, warehouse, dimension), load_date
        )

    results = run_concurrently(
        warehouse.spark, *(partial(catch_up, dimension) for dimension in dimensions)
    )
    return {dimension.name: counts for dimension, counts in zip(dimensions, results)}


def stage_redacted_members(
    sources: Sources, warehouse: Warehouse, dimension: Dimension
) -> DataFrame:
    """Return a dimension's members from the extracts, with PII redacted for erased persons."""
    return redact_erased_pii(members(sources, dimension), warehouse, dimension)


def merge_into_dimension(
    table: StoredTable,
    incoming_df: DataFrame,
    load_date: date | None = None,
    **marks: Any,
) -> MergeCounts:
    """Merge staged members into a dimension table, validate the result and publish it with ``marks``.

    If no member is new or changed, no rows are written, and only the extract date is recorded.
    """
    dimension = table.definition
    with_load_date_df = incoming_df.withColumn(
        "load_date", F.lit(load_date) if load_date else F.col("extract_date")
    )
    result = merge_with_keys(table.read(), with_load_date_df, dimension)
    last_applied_date = last_extract(table)
    latest_extract_date = max(
        filter(None, [last_applied_date, result.last_extract]), default=None
    )
    if result.has_changes:
        batch = table.stage(result.rows)
        validate_dimension(table.read_batch(batch), dimension)
        table.replace(batch, last_extract=str(latest_extract_date), **marks)
    elif latest_extract_date != last_applied_date:
        table.append(Batch(), last_extract=str(latest_extract_date), **marks)
    log.info("%s: %s", dimension.name, result.counts)
    return result.counts


def validate_dimension(df: DataFrame, dimension: Dimension) -> None:
    """Raise unless keys are non-null and unique and, for Type 2, each member has one current version."""
    checks = [null_violations(df, dimension.required, dimension.natural_key)]
    if dimension.keeps_history:
        checks += [
            uniqueness_violations(df, [dimension.key]),
            history_violations(df, dimension.natural_key),
        ]
    else:
        checks += [uniqueness_violations(df, [dimension.key, dimension.natural_key])]
    enforce_constraints(dimension.name, *checks)


def last_extract(table: StoredTable) -> date | None:
    """Return the date of the latest extract merged into a dimension."""
    iso_date = table.marks.get("last_extract")
    return iso_date and date.fromisoformat(iso_date)
