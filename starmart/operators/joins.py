"""Joins for keys that may be heavily skewed.

None of these forces a broadcast. Spark broadcasts a side once its size is known to be under
``spark.sql.autoBroadcastJoinThreshold``, and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = "_join_tag"


def skew_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames where ``rows`` may be heavily skewed on any key, including null.

    Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if both
    inputs come straight from a shuffle and the next step doesn't rely on the join's partitioning.
    Joining to an aggregate on the same key, or grouping by that key afterwards, silently disables
    this. A redundant join column, one bit of the key's hash, gives the join a distinct partitioning
    that the optimizer can't eliminate, so a hot key can be split regardless of the surrounding plan.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    hash_bit = F.expr(
        f"xxhash64({_cast_to_common_type(join_keys[0], rows, other)}) < 0"
    )
    return (
        rows.withColumn(_TAG, hash_bit)
        .join(other.withColumn(_TAG, hash_bit), [*join_keys, _TAG], how)
        .drop(_TAG)
    )


def fan_out_join(
    rows: DataFrame, other: DataFrame, join_keys: Sequence[str], part_rows: int = 4096
) -> DataFrame:
    """Left-join with salting to also handle skew in ``other``, the side that Spark never splits.

    A key with more than ``part_rows`` rows in ``other`` is salted into buckets of about that size,
    and its ``rows`` are replicated to each bucket. Duplicate rows are run-length encoded, so they
    are spread across buckets too.
    """
    row_counts_df = other.groupBy(*other.columns).agg(F.count("*").alias("_copies"))
    bucket_counts_df = row_counts_df.groupBy(*join_keys).agg(
        F.expr(f"ceil(sum(_copies) / {part_rows}) AS _parts")
    )
    hot_keys_df = bucket_counts_df.filter("_parts > 1")
    runs_df = row_counts_df.selectExpr(
        "*", f"explode(sequence(0L, _copies - 1, {part_rows})) AS _first"
    )
    salted_df = skew_join(runs_df, hot_keys_df, join_keys, "left").select(
        *other.columns,
        F.pmod(
            F.xxhash64(*other.columns, "_first"), F.expr("coalesce(_parts, 1)")
        ).alias("_part"),
        F.expr(f"least(_copies - _first, {part_rows}) AS _run"),
    )
    replicated_df = skew_join(rows, hot_keys_df, join_keys, "left").selectExpr(
        "*", "explode(sequence(0L, nvl(_parts, 1) - 1)) AS _part"
    )
    # A salt bucket can be empty by chance; don't treat that as an unmatched key.
    joined_df = skew_join(
        replicated_df, salted_df, [*join_keys, "_part"], "left"
    ).filter("_parts IS NULL OR _run IS NOT NULL")
    expanded_df = joined_df.selectExpr(
        "*", "explode(sequence(1L, coalesce(_run, 1))) AS _copy"
    )
    return expanded_df.drop("_parts", "_part", "_run", "_copy")


def force_shuffle_join(joined_df: DataFrame) -> DataFrame:
    """Hint that the next join on this join result should be a shuffle sort-merge join.

    Spark estimates a join's size as the product of its input sizes, so it would otherwise prefer
    to broadcast the other side, even if that is the largest table.
    """
    return joined_df.hint("merge")


def lookup(rows: DataFrame, lookup_df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Add ``columns`` (names or SQL expressions) from ``lookup_df`` by ``key``; unmatched rows get nulls."""
    return skew_join(rows, lookup_df.selectExpr(key, *columns), key, "left")


def lookup_as_of(
    rows: DataFrame,
    versions_df: DataFrame,
    key: str,
    date_column: str,
    columns: Sequence[str],
    *,
    backdate_first: bool = False,
) -> DataFrame:
    """Add ``columns`` from the version effective on each row's ``date_column``; unmatched rows get nulls.

    A member's versions are contiguous, each valid from ``valid_from`` (inclusive) to ``valid_to``
    (exclusive). A date before the first version has no match unless ``backdate_first`` is set. A
    member has at most one version per load, which bounds the join's fan-out.
    """
    periods_df = versions_df.filter(
        "valid_to IS NULL OR valid_from < valid_to"
    ).selectExpr(
        key,
        f"struct({', '.join(columns)}) AS _version",
        "valid_from AS _opens",
        "valid_to AS _closes",
        f"valid_from = min(valid_from) OVER (PARTITION BY {key}) AS _is_first",
    )
    matched_df = skew_join(rows, periods_df, key, "left").filter(
        f"_opens IS NULL OR (_is_first OR _opens <= {date_column}) AND (_closes IS NULL OR {date_column} < _closes)"
    )
    is_effective = "true" if backdate_first else f"_opens <= {date_column}"
    return matched_df.selectExpr(
        *rows.columns,
        *(f"if({is_effective}, _version.{name}, NULL) AS {name}" for name in columns),
    )


def _cast_to_common_type(key: str, rows: DataFrame, other: DataFrame) -> str:
    """Return SQL for the join key in both sides' common type, as equal values of different types hash differently."""
    if (
        rows.schema[key].dataType.simpleString()
        == other.schema[key].dataType.simpleString()
    ):
        return key
    ((_, common_type),) = rows.select(key).union(other.select(key)).dtypes
    return f"CAST({key} AS {common_type})"
