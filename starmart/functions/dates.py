"""Date keys and calendar arithmetic. String arguments are column names or SQL expressions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(date_expr: str) -> Column:
    """Convert a date or timestamp to a ``yyyymmdd`` key, preserving nulls."""
    return F.expr(
        f"year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr})"
    )


def date_from_key(key: str) -> Column:
    """Convert a ``yyyymmdd`` key to a date."""
    return F.expr(
        f"make_date(int({key} div 10000), int({key} div 100 % 100), {key} % 100)"
    )


def year_from_key(key: str) -> Column:
    """Extract the year from a ``yyyymmdd`` key, aliased as ``year``."""
    return F.expr(f"int({key} div 10000) AS year")


def month_from_key(key: str) -> Column:
    """Extract the month (1-12) from a ``yyyymmdd`` key, aliased as ``month``."""
    return F.expr(f"int({key} div 100 % 100) AS month")


def month_start_from_key(key: str) -> Column:
    """Return the first day of the month for a ``yyyymmdd`` key, aliased as ``month_start``."""
    return F.expr(
        f"make_date(int({key} div 10000), int({key} div 100 % 100), 1) AS month_start"
    )


def elapsed_days(start: str, end: str) -> Column:
    """Count the 24-hour days between two timezone-naive timestamps, rounding down (-2 hours gives -1)."""
    calendar_days = f"datediff({end}, {start})"
    return F.expr(
        f"{calendar_days} - int({start} + make_dt_interval({calendar_days}) > {end})"
    )


def is_on_or_before(timestamp: str, cutoff_date: date) -> Column:
    """Check whether a timezone-naive timestamp falls on or before ``cutoff_date``."""
    return F.expr(f"{timestamp} <= TIMESTAMP_NTZ '{cutoff_date} 23:59:59.999999'")


def to_date_key(day: date) -> int:
    """Convert a Python date to a ``yyyymmdd`` key."""
    return int(day.isoformat().replace("-", ""))


def parse_date_key(key: int) -> date:
    """Convert a ``yyyymmdd`` key to a Python date."""
    return date(key // 10000, key // 100 % 100, key % 100)
