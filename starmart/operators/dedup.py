"""Deduplication of feed records, within a batch and against existing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IdRanges = list[tuple[int, int]]

# A filter on many more ranges makes a scan's generated code too long for the JVM to compile.
_COARSE_RANGE_COUNT = 8
# Finer ranges are worth that cost only if they reduce the ids covered by at least this factor.
_MIN_PRUNING_FACTOR = 64


def drop_exact_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate on ``key``, assuming rows with the same key are identical in every column.

    Partial aggregation removes any number of duplicates before the shuffle. ``max`` shuffles half as many
    fields as ``dropDuplicates``, and columns unused downstream are still pruned from the scan.
    """
    return df.groupBy(key).agg(
        *(F.expr(f"max({name}) AS {name}") for name in df.columns if name != key)
    )


def find_new_rows(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` isn't in ``existing_df``, for an insert-if-absent write."""
    return df.join(existing_df.select(key), key, "left_anti")


def compute_id_ranges(
    df: DataFrame, *columns: str, most: int = 128
) -> dict[str, IdRanges]:
    """Return up to ``most`` ascending ranges that tightly cover each id column, omitting columns with no values.

    A batch's ids are clustered, apart from a few outliers. They are grouped into at most a few thousand
    buckets that widen with distance from the median, and the largest gaps between buckets are
    excluded. A single old id therefore adds one narrow range rather than all the history since.
    Widely scattered ids allow little data skipping, so they get only a few ranges.
    """
    medians = df.selectExpr(
        *(f"approx_percentile(double({name}), 0.5, 100)" for name in columns)
    ).first()
    offsets = {
        name: f"{name} - {median}D"
        for name, median in zip(columns, medians)
        if median is not None
    }
    bucket_exprs = [
        f"struct('{name}' AS name, int(64 * sign({offset}) * log1p(abs({offset}))) AS bucket, bigint({name}) AS id)"
        for name, offset in offsets.items()
    ]
    if not bucket_exprs:
        return {}
    ids_df = df.selectExpr(f"inline(array({', '.join(bucket_exprs)}))").filter(
        "id IS NOT NULL"
    )
    bucket_ranges: dict[str, IdRanges] = {}
    for name, _, min_id, max_id in sorted(
        ids_df.groupBy("name", "bucket").agg(F.min("id"), F.max("id")).collect()
    ):
        bucket_ranges.setdefault(name, []).append((min_id, max_id))
    return {
        name: _choose_pruning_ranges(_merge_ranges(ranges, most))
        for name, ranges in bucket_ranges.items()
    }


def filter_by_id_ranges(df: DataFrame, key: str, ranges: IdRanges | None) -> DataFrame:
    """Return the rows whose ``key`` falls within any of ``ranges``, or no rows if there are no ranges.

    Ids increase over time, so Parquet statistics let a small batch skip most row groups of a large table.
    """
    return df.filter(_build_range_predicate(key, ranges) if ranges else "false")


def _build_range_predicate(key: str, ranges: IdRanges) -> str:
    """Build a SQL predicate that binary-searches ascending ranges, using comparisons that push down to Parquet."""
    if len(ranges) <= _COARSE_RANGE_COUNT:
        return " OR ".join(
            f"{key} >= {low} AND {key} <= {high}" for low, high in ranges
        )
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    lower_predicate = f"{key} <= {max(high for _, high in lower)} AND ({_build_range_predicate(key, lower)})"
    return f"{lower_predicate} OR {key} >= {min(low for low, _ in upper)} AND ({_build_range_predicate(key, upper)})"


def _choose_pruning_ranges(ranges: IdRanges) -> IdRanges:
    coarse_ranges = _merge_ranges(ranges, _COARSE_RANGE_COUNT)
    return (
        ranges
        if _total_width(ranges) * _MIN_PRUNING_FACTOR <= _total_width(coarse_ranges)
        else coarse_ranges
    )


def _total_width(ranges: IdRanges) -> int:
    return sum(high - low + 1 for low, high in ranges)


def _merge_ranges(ranges: IdRanges, most: int) -> IdRanges:
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    boundaries = [0, *sorted(indices_by_gap[: most - 1]), len(ranges)]
    return [
        (ranges[start][0], ranges[end - 1][1])
        for start, end in zip(boundaries, boundaries[1:])
    ]
