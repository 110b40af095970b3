"""Erase PII (names and contact details) from the dimension tables, including historical versions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from starmart.operators.dedup import find_new_rows
from starmart.plans.dimensions import validate_dimension
from starmart.plans.export import SALES_EXPORT, export_sales
from starmart.reports.star import StoredStar
from starmart.runtime import run_concurrently
from starmart.warehouse.catalog import Warehouse
from starmart.warehouse.privacy import (
    ERASED_PERSONS,
    PII_COLUMNS,
    with_erased_flag,
    redact_erased_pii,
)
from starmart.warehouse.schema import Dimension


def erase_persons(warehouse: Warehouse, person_ids_df: DataFrame) -> list[str]:
    """Erase PII for a single-column DataFrame of person ids, and return superseded paths that may still contain it.

    Erasure requests are persisted first, so every later refresh applies them. Keys and validity periods
    are unchanged, and any existing sales export is rebuilt. Erasure is idempotent and safe to restart.

    No job deletes stored files, so the erasure is complete only once the returned paths are deleted.
    """
    requests_table = warehouse.table(ERASED_PERSONS)
    requests_df = (
        requests_table.conform(person_ids_df.toDF(ERASED_PERSONS.key))
        .dropna()
        .distinct()
    )
    new_requests_df = find_new_rows(
        requests_df, requests_table.read(), ERASED_PERSONS.key
    )
    if not new_requests_df.isEmpty():
        requests_table.append(requests_table.stage(new_requests_df))
    run_concurrently(
        warehouse.spark,
        *(
            partial(_erase_from_dimension, warehouse, dimension)
            for dimension in PII_COLUMNS
        ),
    )
    if warehouse.table(SALES_EXPORT).folders:
        export_sales(StoredStar(warehouse), warehouse)
    return [
        path
        for table in (*PII_COLUMNS, SALES_EXPORT)
        for path in warehouse.table(table).retired_paths()
    ]


def _erase_from_dimension(warehouse: Warehouse, dimension: Dimension) -> None:
    table, (_, pii_columns) = warehouse.table(dimension), PII_COLUMNS[dimension]
    flagged_df = with_erased_flag(table.read(), warehouse, dimension)
    if not flagged_df.filter(
        f"erased AND coalesce({', '.join(pii_columns)}) IS NOT NULL"
    ).isEmpty():
        batch = table.stage(redact_erased_pii(table.read(), warehouse, dimension))
        validate_dimension(table.read_batch(batch), dimension)
        table.replace(batch)
