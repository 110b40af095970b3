"""Access to landed source tables using their declared schemas.

Tables with an ``extractdate`` hold one full snapshot of the source per date. Tables with a ``landedat``
are append-only feeds that may contain duplicates. All other tables hold only their latest state.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.files import Folder
from starmart.functions.dates import is_on_or_before
from starmart.runtime import run_concurrently, union_all
from starmart.sources.drift import detect_schema_drift
from starmart.sources.schemas import SOURCE_COLUMNS, get_source_schema


class SourceError(ValueError):
    """Raised when the landed sources don't meet the requirements of a load."""


@dataclass(frozen=True)
class Sources:
    """Reader for the tables at ``<folder>/<name>.parquet``, optionally filtered by extract or landing date.

    Each table's file listing is cached, so every step of a run sees the same files even as new ones land.
    """

    spark: SparkSession
    folder: str
    first_extract: date | None = None
    last_extract: date | None = None
    last_landing: date | None = None
    _listed: dict[str, DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )

    def on(self, extract_date: date) -> Sources:
        """Return a copy filtered to the extracts of ``extract_date``."""
        return self.between(extract_date, extract_date)

    def between(self, start: date | None, end: date | None) -> Sources:
        """Return a copy filtered to extracts from ``start`` to ``end`` inclusive. None means unbounded."""
        return replace(self, first_extract=start, last_extract=end)

    def landed_through(self, cutoff_date: date | None) -> Sources:
        """Return a copy filtered to order lines that landed on or before ``cutoff_date``."""
        return replace(self, last_landing=cutoff_date)

    def with_table(self, name: str, df: DataFrame) -> Sources:
        """Return a copy with one table overridden by ``df``, such as a micro-batch or a database read."""
        return replace(self, _listed={**self._listed, name: df})

    def table(self, name: str, kind: str | None = None) -> DataFrame:
        """Read a source table, optionally filtered to one ``kind`` if it holds several record types."""
        if name not in self._listed:
            self._listed.setdefault(
                name,
                self.spark.read.schema(get_source_schema(name)).parquet(
                    self.path(name)
                ),
            )
        df = self._listed[name]
        columns = SOURCE_COLUMNS[name]
        if "extractdate" in columns and (self.first_extract or self.last_extract):
            start = self.first_extract or date.min
            end = self.last_extract or date.max
            df = df.filter(
                f"extractdate >= DATE '{start}' AND extractdate <= DATE '{end}'"
            )
        if "landedat" in columns and self.last_landing:
            df = df.filter(is_on_or_before("landedat", self.last_landing))
        return df if kind is None else df.filter(f"kind = '{kind}'")

    def path(self, name: str) -> str:
        """Return the path of a table's Parquet file or folder."""
        return f"{self.folder}/{name}.parquet"

    def extract_dates(self, *names: str) -> list[date]:
        """Return the distinct extract dates across the named tables, in ascending order."""
        dates = union_all(
            self.table(name).select("extractdate") for name in names
        ).distinct()
        return sorted(row.extractdate for row in dates.collect())

    def verify(self) -> None:
        """Validate the sources, raising ``SourceError`` with any missing tables, missing columns or type mismatches.

        Reading with a declared schema would otherwise silently fill a missing column with nulls. Every
        file of every table is checked.
        """
        results = run_concurrently(
            self.spark, *(partial(self._mismatches, name) for name in SOURCE_COLUMNS)
        )
        errors = [error for table_errors in results for error in table_errors]
        if errors:
            raise SourceError("; ".join(errors))

    def _mismatches(self, name: str) -> list[str]:
        if not Folder(self.spark, self.folder).names(f"{name}.parquet"):
            return [f"{name} is missing"]
        expected = SOURCE_COLUMNS[name]
        drift = detect_schema_drift(self.spark, self.path(name), expected)
        return [
            f"{name}.{column} should be {expected[column]} but is {actual}"
            for column, actual in drift.items()
        ]
