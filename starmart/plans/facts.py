"""Common fact load steps: assign ids, quarantine invalid rows, write, validate and publish."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.constraints import (
    find_columns_with_duplicates,
    enforce_constraints,
    foreign_key_violations,
    missing_columns,
    null_violations,
    uniqueness_violations,
)
from starmart.operators.dedup import find_new_rows
from starmart.operators.ordering import FixedRanges, RangePartitionedRows
from starmart.plans.calendar import extend_calendar_to_keys
from starmart.runtime import run_concurrently, held_in_memory, temporary_spool
from starmart.warehouse.catalog import Warehouse
from starmart.warehouse.schema import CALENDAR, Fact
from starmart.warehouse.storage import Batch

log = logging.getLogger(__name__)

_ACCEPTED_CONDITION = "missing_columns IS NULL"


@dataclass(frozen=True)
class LoadCounts:
    """Loaded and rejected row counts, and the highest source line id across both."""

    loaded: int = 0
    rejected: int = 0
    highest_line_id: int | None = None


class FactLoad:
    """A single load of a fact table.

    Rows missing a ``mandatory`` value go to the fact's quarantine table. Valid rows get consecutive ids
    ordered by ``id_order``, pass through ``derive`` to add their remaining columns, and are published
    only after the staged files pass validation. With ``fan_out``, a source line may have several rows.

    If ``ranges`` is given for the first sort column, rows are written only once, and the range shuffle
    also deduplicates lines, unless ``fan_out`` is set.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        fact: Fact,
        run_date: date,
        *,
        mandatory: Mapping[str, Sequence[str]],
        id_order: Sequence[str],
        derive: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        fan_out: bool = False,
        ranges: FixedRanges | None = None,
    ):
        self.table = warehouse.table(fact)
        self._quarantine = warehouse.table(fact.quarantine)
        self._warehouse = warehouse
        self._fact = fact
        self._run_date = run_date
        self._mandatory = mandatory
        self._id_order = id_order
        self._derive = derive
        self._fan_out = fan_out
        self._ranges = ranges

    def replace(self, rows: DataFrame) -> LoadCounts:
        """Overwrite the whole table with ``rows``, restarting its ids at 1."""
        fact_batch, reject_batch, counts = self._stage(rows, last_id=0)
        self._quarantine.replace(reject_batch)
        self.table.replace(
            fact_batch,
            last_id=counts.loaded,
            last_line_id=counts.highest_line_id,
            fan_out=self._fan_out,
        )
        return counts

    def append(self, rows: DataFrame) -> LoadCounts:
        """Append lines not yet in the table, continuing its id sequence. Existing files are not modified."""
        marks = self.table.marks
        if marks.get("fan_out", self._fan_out) != self._fan_out:
            raise ValueError(
                f"{self._fact.name} was loaded with fan_out={marks['fan_out']}; appends must match"
            )
        last_id = marks.get("last_id", 0)
        fact_batch, reject_batch, counts = self._stage(
            rows, last_id, only_new_rejects=True
        )
        if reject_batch.folders:
            self._quarantine.append(reject_batch)
        if fact_batch.folders:
            last_line_id = max_known_id(
                marks.get("last_line_id"), counts.highest_line_id
            )
            self.table.append(
                fact_batch,
                last_id=last_id + counts.loaded,
                last_line_id=last_line_id,
                fan_out=self._fan_out,
            )
        return counts

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[int]
    ) -> LoadCounts:
        """Overwrite the given partitions with ``rows``, assigning previously unused ids."""
        last_id = self.table.marks.get("last_id", 0)
        fact_batch, reject_batch, counts = self._stage(rows, last_id)
        self._quarantine.replace_partitions(reject_batch, partitions)
        self.table.replace_partitions(
            fact_batch, partitions, last_id=last_id + counts.loaded
        )
        return counts

    def _stage(
        self, rows: DataFrame, last_id: int, only_new_rejects: bool = False
    ) -> tuple[Batch, Batch, LoadCounts]:
        fact, spark = self._fact, self._warehouse.spark
        audit_columns = {
            "missing_columns": missing_columns(self._mandatory),
            "load_date": F.lit(self._run_date),
        }
        if self._ranges:
            partitioned = self._ranges.partition(rows, drop_copies=not self._fan_out)
            storage = held_in_memory()
        else:
            partitioned = rows.repartitionByRange(*self._id_order)
            storage = temporary_spool(spark)
        min_date_sql, max_date_sql = date_key_bounds_sql(fact)
        aggregates = {
            "loaded": f"count_if({_ACCEPTED_CONDITION})",
            "rejected": f"count_if(NOT {_ACCEPTED_CONDITION})",
            "line_id": f"max({fact.line_id or 'NULL'})",
            "first_date": f"{min_date_sql} FILTER (WHERE {_ACCEPTED_CONDITION})",
            "last_date": f"{max_date_sql} FILTER (WHERE {_ACCEPTED_CONDITION})",
        }
        with storage as store:
            # Keep rejected rows without ids, so one source scan feeds both the fact and quarantine tables.
            tier = f"if({_ACCEPTED_CONDITION}, 0, NULL)"
            partitions = RangePartitionedRows(
                partitioned.withColumns(audit_columns),
                self._id_order,
                tier=tier,
                figures=aggregates,
                store=store,
            )
            loaded_count = sum(partitions.figure("loaded"))
            rejected_count = sum(partitions.figure("rejected"))
            numbered = partitions.numbered(fact.key, after=last_id)

            def prepare_parent_keys() -> dict[str, DataFrame]:
                extend_calendar_to_keys(
                    self._warehouse,
                    *partitions.figure("first_date"),
                    *partitions.figure("last_date"),
                )
                return read_parent_keys(self._warehouse, fact)

            fact_batch, reject_batch, parent_keys = run_concurrently(
                spark,
                lambda: (
                    self.table.stage(self._derive(numbered.filter(_ACCEPTED_CONDITION)))
                    if loaded_count
                    else Batch()
                ),
                lambda: (
                    self._stage_rejects(numbered, only_new_rejects)
                    if rejected_count
                    else Batch()
                ),
                prepare_parent_keys,
            )
        if loaded_count:
            validate_facts(
                self.table.read_batch(fact_batch),
                fact,
                parent_keys,
                fan_out=self._fan_out,
            )
        counts = LoadCounts(
            loaded_count,
            rejected_count,
            max(partitions.figure("line_id"), default=None),
        )
        log.info("%s: %s", fact.name, counts)
        return fact_batch, reject_batch, counts

    def _stage_rejects(self, numbered: DataFrame, only_new: bool) -> Batch:
        rejects = self._quarantine.conform(
            numbered.filter(f"NOT {_ACCEPTED_CONDITION}")
        )
        if self._fan_out:
            rejects = rejects.distinct()
        if only_new and self._quarantine.folders:
            rejects = find_new_rows(
                rejects, self._quarantine.read(), self._fact.line_id
            )
            if rejects.isEmpty():
                return Batch()
        return self._quarantine.stage(rejects)


def date_key_bounds_sql(fact: Fact) -> tuple[str, str]:
    """Return SQL aggregates for the minimum and maximum across a fact's date keys."""
    keys = f"array({', '.join(fact.date_keys)})"
    return f"min(array_min({keys}))", f"max(array_max({keys}))"


def read_parent_keys(warehouse: Warehouse, fact: Fact) -> dict[str, DataFrame]:
    """Map each of a fact's foreign key columns to the keys of the table it references."""
    calendar_keys = dict.fromkeys(
        fact.date_keys, warehouse.read(CALENDAR).selectExpr(CALENDAR.key)
    )
    return calendar_keys | {
        dimension.key: warehouse.read(dimension).selectExpr(dimension.key)
        for dimension in fact.dimensions
    }


def validate_facts(
    rows: DataFrame,
    fact: Fact,
    parent_keys: Mapping[str, DataFrame],
    *,
    fan_out: bool = False,
) -> None:
    """Raise on duplicate ids, nulls in required columns or foreign keys missing from ``parent_keys``."""
    unique_columns = (
        [fact.key] if fan_out or fact.line_id is None else [fact.key, fact.line_id]
    )
    checks = [
        null_violations(rows, fact.required, fact.key),
        foreign_key_violations(rows, parent_keys),
    ]
    if columns_with_duplicates := find_columns_with_duplicates(rows, unique_columns):
        checks.append(uniqueness_violations(rows, columns_with_duplicates))
    enforce_constraints(fact.name, *checks)


def max_known_id(*ids: int | None) -> int | None:
    """Return the largest non-null id, or None if there is none."""
    return max((value for value in ids if value is not None), default=None)
