"""Load the append-only calendar dimension."""

from __future__ import annotations

from datetime import date
from threading import Lock

from pyspark.sql import DataFrame

from starmart.functions.dates import parse_date_key
from starmart.operators.constraints import (
    enforce_constraints,
    null_violations,
    uniqueness_violations,
)
from starmart.operators.dedup import find_new_rows
from starmart.staging.calendar import (
    DEFAULT_FIRST_DAY,
    DEFAULT_LAST_DAY,
    build_calendar,
)
from starmart.warehouse.catalog import Warehouse
from starmart.warehouse.schema import CALENDAR

# Fact tables load concurrently, and each may need to extend the shared calendar.
_write_lock = Lock()


def load_calendar(
    warehouse: Warehouse, first: date = DEFAULT_FIRST_DAY, last: date = DEFAULT_LAST_DAY
) -> None:
    """Insert any missing days from ``first`` through ``last``. Reversed bounds are a no-op."""
    with _write_lock:
        missing_days_df = _find_missing_days(warehouse, first, last)
        if not missing_days_df.isEmpty():
            _append_days(warehouse, missing_days_df)


def extend_calendar(warehouse: Warehouse, first: date, last: date) -> None:
    """Extend the calendar just enough to cover ``first`` through ``last`` without leaving gaps."""
    with _write_lock:
        stats_df = warehouse.read(CALENDAR).selectExpr(
            "min(full_date)", "max(full_date)", "count(*)"
        )
        min_date, max_date, day_count = stats_df.first()
        first, last = min(first, min_date or first), max(last, max_date or last)
        if day_count <= (last - first).days:
            _append_days(warehouse, _find_missing_days(warehouse, first, last))


def extend_calendar_to_keys(warehouse: Warehouse, *date_keys: int | None) -> None:
    """Call ``extend_calendar`` to cover the given ``yyyymmdd`` keys, ignoring any that are None."""
    if dates := [parse_date_key(key) for key in date_keys if key is not None]:
        extend_calendar(warehouse, min(dates), max(dates))


def _find_missing_days(warehouse: Warehouse, first: date, last: date) -> DataFrame:
    return find_new_rows(
        build_calendar(warehouse.spark, first, last),
        warehouse.read(CALENDAR),
        CALENDAR.key,
    )


def _append_days(warehouse: Warehouse, days_df: DataFrame) -> None:
    table = warehouse.table(CALENDAR)
    batch = table.stage(days_df)
    staged_df = table.read_batch(batch)
    enforce_constraints(
        CALENDAR.name,
        null_violations(staged_df, CALENDAR.required, CALENDAR.key),
        uniqueness_violations(staged_df, [CALENDAR.key]),
    )
    table.append(batch)
