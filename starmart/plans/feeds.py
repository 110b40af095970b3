"""Incremental reads of order lines from an append-only feed, using a landing time watermark."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from starmart.operators.dedup import compute_id_ranges, filter_by_id_ranges
from starmart.operators.joins import skew_join
from starmart.runtime import temporary_spool
from starmart.sources.extracts import Sources
from starmart.sources.schemas import SOURCE_COLUMNS
from starmart.warehouse.catalog import Warehouse
from starmart.warehouse.control import read_landing_watermark, store_watermark
from starmart.warehouse.schema import Table


@dataclass(frozen=True)
class IncrementalFeed:
    """A job's incremental reader for the source table ``lines``, with a control table watermark keyed by ``name``.

    A line can be processed once its order is among the ``usable`` rows of ``headers``. Until then it is
    held in the ``pending`` table, so it isn't lost when the watermark advances past it.
    """

    name: str
    lines: str
    headers: str
    order_id: str
    usable: Callable[[DataFrame, Sources], DataFrame] = lambda headers, sources: headers

    @cached_property
    def pending(self) -> Table:
        """The table of lines that have no usable order header yet."""
        return Table(name=f"pending_{self.name}", columns=SOURCE_COLUMNS[self.lines])

    @contextmanager
    def next_batch(self, sources: Sources, warehouse: Warehouse) -> Iterator[Sources]:
        """Yield the sources filtered to new and pending lines, and to the headers in their order id ranges.

        Progress is committed when the block exits without an error. After a failure the same lines are
        redelivered, so the job must skip those it has already written.
        """
        watermark = read_landing_watermark(warehouse, self.name)
        pending_table = warehouse.table(self.pending)
        new_lines = sources.table(self.lines).filter(
            f"landedat > TIMESTAMP_NTZ '{watermark}'" if watermark else "true"
        )
        (new_watermark,) = new_lines.selectExpr("max(landedat)").first()
        lines = new_lines.unionByName(pending_table.read())
        order_id_ranges = compute_id_ranges(lines, self.order_id).get(self.order_id)
        headers = filter_by_id_ranges(
            sources.table(self.headers), self.order_id, order_id_ranges
        )
        yield sources.with_table(self.lines, lines).with_table(self.headers, headers)
        if order_id_ranges:
            with temporary_spool(sources.spark) as spool:
                # Materialize the missing ids: if they are known to be few, their lines are selected without a shuffle.
                order_ids = lines.select(self.order_id).distinct()
                missing_ids = spool(
                    order_ids.join(
                        self.usable(headers, sources), self.order_id, "left_anti"
                    )
                )
                unmatched = skew_join(lines, missing_ids, self.order_id, "left_semi")
                null_key_lines = lines.filter(f"{self.order_id} IS NULL")
                pending_table.replace(
                    pending_table.stage(
                        unmatched.unionByName(null_key_lines).distinct()
                    )
                )
        if new_watermark:
            store_watermark(warehouse, self.name, new_watermark)

    def rewind(self, warehouse: Warehouse) -> None:
        """Reset the watermark so the next batch reads all lines. Required after reloading the job's table."""
        if read_landing_watermark(warehouse, self.name):
            store_watermark(warehouse, self.name, None)


def sales_feed(name: str) -> IncrementalFeed:
    """Create a feed of sales lines that stay pending until their order and its customer are in the extract."""
    return IncrementalFeed(
        name,
        "salesorderdetail",
        "salesorderheader",
        "salesorderid",
        _filter_known_customers,
    )


def _filter_known_customers(headers: DataFrame, sources: Sources) -> DataFrame:
    return skew_join(headers, sources.table("salescustomer"), "customerid", "left_semi")
