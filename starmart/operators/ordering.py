"""Row numbers, running totals and ranks over a global order, without a single-task sort.

Rows are range-partitioned into slices, each slice is processed by its own task, and only one summary
row per slice is combined. Range boundaries are sampled, so the partitioned rows are materialized
before use: a retried task then reads the same slices that were summarized. ``FixedRanges`` has
fixed boundaries, so it doesn't need materialization.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starmart.operators.joins import skew_join
from starmart.runtime import checkpoint

# Each local running total covers at most 2 ** _RUN_BITS rows.
_RUN_BITS = 15


@dataclass(frozen=True)
class FixedRanges:
    """Ranges of an integer column with roughly equal row counts, computed from one scan of only that column.

    ``has_hot_value`` is true if a single value is frequent enough to fill a range.
    """

    column: str
    cuts: tuple[int, ...]
    has_hot_value: bool

    @classmethod
    def of(cls, df: DataFrame, column: str, min_rows: int = 30_000) -> FixedRanges:
        """Compute one range per shuffle partition, or fewer if each would have under ``min_rows`` rows."""
        max_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        percentiles = ", ".join(f"{i / max_ranges}D" for i in range(max_ranges + 1))
        quantiles_sql = f"approx_percentile({column}, array({percentiles}), {max(1000, 10 * max_ranges)})"
        row_count, quantiles = df.selectExpr(
            "count(*)", f"coalesce({quantiles_sql}, array())"
        ).first()
        step = ceil(max_ranges / max(row_count // min_rows, 1))
        has_hot_value = row_count >= min_rows and len(set(quantiles)) < len(quantiles)
        return cls(column, tuple(sorted(set(quantiles[step:-1:step]))), has_hot_value)

    def partition(self, df: DataFrame, drop_copies: bool = False) -> DataFrame:
        """Repartition into one partition per range, in order, optionally deduplicating on the column in the same shuffle."""
        boundaries_sql = (
            f"CAST(array({', '.join(map(str, self.cuts))}) AS array<bigint>)"
        )
        search_steps = ", ".join(
            str(1 << bit) for bit in reversed(range(len(self.cuts).bit_length() + 1))
        )
        bisect_sql = f"(low, step) -> if(get({boundaries_sql}, low + step - 1) <= {self.column}, low + step, low)"
        with_range_df = df.withColumn(
            "_range", F.expr(f"aggregate(array({search_steps}), 0, {bisect_sql})")
        )
        partitioned_df = with_range_df.repartitionById(len(self.cuts) + 1, "_range")
        if drop_copies:
            row_number = F.row_number().over(
                Window.partitionBy(self.column, "_range").orderBy(self.column)
            )
            partitioned_df = partitioned_df.withColumn("_copy", row_number).filter(
                "_copy = 1"
            )
        return partitioned_df.drop("_range", "_copy")


class RangePartitionedRows:
    """Rows range-partitioned by ``order_by`` and materialized for global numbering.

    Rows are numbered by the integer expression ``tier`` first; those with a null tier get no number.
    The sort key should be unique, which also keeps partitions balanced when values are skewed.
    Named aggregates in ``figures`` are computed in the same pass that counts each partition's rows.
    """

    def __init__(
        self,
        partitioned_df: DataFrame,
        order_by: Sequence[str],
        *,
        tier: str = "0",
        figures: Mapping[str, str] | None = None,
        store: Callable[[DataFrame], DataFrame] = checkpoint,
    ):
        self._rows = store(
            partitioned_df.selectExpr("*", f"{tier} AS _tier")
            .sortWithinPartitions("_tier", *order_by)
            .selectExpr(
                "*",
                "spark_partition_id() AS _slice",
                "monotonically_increasing_id() AS _position",
            )
        )
        aggregates = {
            "_first": "min(_position)",
            "_size": "count(*)",
            **(figures or {}),
        }
        agg_exprs = (
            F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
        )
        self._parts = self._rows.groupBy("_tier", "_slice").agg(*agg_exprs).collect()

    def figure(self, name: str) -> list:
        """Return an aggregate's non-null values, one per partition and tier, for the caller to combine."""
        return [stats[name] for stats in self._parts if stats[name] is not None]

    def numbered(self, output_column: str, after: int = 0) -> DataFrame:
        """Return the rows with consecutive numbers in ``output_column``, starting at ``after + 1``."""
        num_partitions = max(self.figure("_slice"), default=0) + 1
        offsets_by_tier: dict[int, list[int]] = {}
        for tier, partition_id, first_position, row_count in sorted(
            stats[:4] for stats in self._parts if stats[0] is not None
        ):
            offsets_by_tier.setdefault(tier, [0] * num_partitions)[partition_id] = (
                after + 1 - first_position
            )
            after += row_count
        map_entries = ", ".join(
            f"{tier}, array({', '.join(map(str, offsets))})"
            for tier, offsets in offsets_by_tier.items()
        )
        row_number = F.expr(
            f"_position + CAST(map({map_entries}) AS map<int, array<bigint>>)[_tier][_slice]"
        )
        return self._rows.withColumn(output_column, row_number).drop(
            "_tier", "_slice", "_position"
        )


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    output_column: str,
    after: int = 0,
    store: Callable[[DataFrame], DataFrame] = checkpoint,
) -> DataFrame:
    """Add ``output_column`` with consecutive row numbers in the given order, starting at ``after + 1``."""
    return RangePartitionedRows(
        df.repartitionByRange(*order_by), order_by, store=store
    ).numbered(output_column, after)


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[str | Column],
    measures: Mapping[str, str],
    within: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """For each named SQL expression in ``measures``, add ``<name>_before`` and ``<name>_total``.

    These are its sums over the preceding rows and over all rows of the same ``within`` group. The
    sort key must be unique within a group, and ``within`` columns must not be null. Groups can be any
    size: the sorted rows are split into small slices, which spreads a large group evenly across tasks.
    Callers that know the row count can set ``tasks``; otherwise the session's configuration applies.
    """
    sort_columns = (*within, *order_by)
    partition_args = [tasks] if tasks else []
    sorted_df = df.repartitionByRange(
        *partition_args, *sort_columns
    ).sortWithinPartitions(*sort_columns)
    sliced_df = checkpoint(
        sorted_df.withColumn(
            "_slice", F.shiftright(F.monotonically_increasing_id(), _RUN_BITS)
        )
    )
    group_window = Window.partitionBy(*within)
    slice_window = Window.partitionBy("_slice", *within)
    offsets_df = (
        sliced_df.groupBy("_slice", *within)
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in measures.items()))
        .select(
            "_slice",
            *within,
            *(
                _sum_preceding(name, group_window.orderBy("_slice")).alias(
                    f"_{name}_carried"
                )
                for name in measures
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ),
        )
    )
    local_sums = {
        f"_{name}_local": _sum_preceding(expr, slice_window.orderBy(*order_by))
        for name, expr in measures.items()
    }
    joined_df = (
        sliced_df.repartition(*partition_args, "_slice", *within)
        .withColumns(local_sums)
        .join(offsets_df, ["_slice", *within])
    )
    return joined_df.selectExpr(
        *df.columns,
        *(f"_{name}_carried + _{name}_local AS {name}_before" for name in measures),
        *(f"{name}_total" for name in measures),
    )


def add_rank_and_total(
    df: DataFrame, value_column: str, within: Sequence[str]
) -> DataFrame:
    """Add ``place``, the rank within the group by descending ``value_column``, and the group's ``<value_column>_total``.

    Ties share a rank and leave gaps. Equal values are pre-aggregated, so a large tie is ranked as one row.
    """
    value_counts_df = df.groupBy(*within, value_column).agg(F.count("*").alias("_tied"))
    totals_df = add_running_totals(
        value_counts_df,
        [F.desc(value_column)],
        {"_rows": "_tied", "_sum": f"{value_column} * _tied"},
        within,
    )
    ranks_df = totals_df.selectExpr(
        *within,
        value_column,
        "_rows_before + 1 AS place",
        f"_sum_total AS {value_column}_total",
    )
    return skew_join(df, ranks_df, [*within, value_column])


def _sum_preceding(expr: str, window: WindowSpec) -> Column:
    return F.zeroifnull(
        F.sum(F.expr(expr)).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
