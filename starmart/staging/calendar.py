"""Row generation for the calendar dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.dates import date_key

# Initial date range of a new warehouse's calendar.
DEFAULT_FIRST_DAY = date(2000, 1, 1)
DEFAULT_LAST_DAY = date(2015, 12, 31)


def build_calendar(
    spark: SparkSession, start: date = DEFAULT_FIRST_DAY, end: date = DEFAULT_LAST_DAY
) -> DataFrame:
    """Build one row per day from ``start`` to ``end`` inclusive, or no rows if ``start`` is after ``end``.

    ``week`` is the ISO week, but ``year`` is the calendar year. ``day_of_week`` runs from 1 (Monday) to 7 (Sunday).
    """
    offsets = spark.range(0, max((end - start).days + 1, 0), numPartitions=1)
    dates = offsets.selectExpr(f"date_add(DATE '{start}', int(id)) AS full_date")
    return dates.withColumn("date_key", date_key("full_date")).selectExpr(
        "date_key",
        "full_date",
        "year(full_date) AS year",
        "quarter(full_date) AS quarter",
        "month(full_date) AS month",
        "day(full_date) AS day",
        "weekofyear(full_date) AS week",
        "weekday(full_date) + 1 AS day_of_week",
        "weekday(full_date) >= 5 AS is_weekend",
    )
