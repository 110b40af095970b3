"""Slowly changing dimensions: merge extracts into a dimension as SCD Type 1 or Type 2.

Existing and incoming rows are sorted per member, oldest first, in a single shuffle. An incoming row
is applied only if it differs from the previous row, so one extract and a backlog of extracts use the
same computation. A member has one row per stored version and extract, which bounds every window.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.ordering import RangePartitionedRows
from starmart.warehouse.schema import Dimension

ACTIONS = ("inserted", "changed", "unchanged", "absent")

_MERGE_METADATA_COLUMNS = ("extract_date", "action", "last_extract")

# Values that sources use interchangeably with null, by column type. Money has none: 0 is a valid price.
_BLANK_LITERALS = {"string": "''", "bigint": "0"}


@dataclass(frozen=True)
class MergeCounts:
    """Member counts per merge action, and the dimension's row count after the merge."""

    inserted: int
    changed: int
    unchanged: int
    absent: int
    row_count: int


@dataclass(frozen=True)
class MergeResult:
    """The result of a merge. ``last_extract`` is the date of the latest non-empty extract, even if it changed nothing."""

    rows: DataFrame
    counts: MergeCounts
    has_changes: bool
    last_extract: date | None


def merge_members(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    dimension: Dimension,
    *,
    blank_is_null: bool = True,
) -> DataFrame:
    """Return the merged dimension, with a null surrogate key on rows that need a new one.

    ``incoming_df`` has the natural key, the attributes, ``extract_date`` and ``load_date``, with one
    row per member and extract. Members missing from it are left unchanged.

    In Type 1, a member keeps its key and is overwritten with the latest values, including nulls. In
    Type 2, a change closes the current version on the load date and opens a new one that day; with
    ``blank_is_null``, switching between null and an empty string or id 0 doesn't count as a change.

    Each member's current row has one of ``ACTIONS`` in the ``action`` column.
    """
    combined_df = existing_df.unionByName(incoming_df, allowMissingColumns=True)
    return _apply_scd_merge(combined_df, dimension, blank_is_null).drop("last_extract")


def merge_with_keys(
    existing_df: DataFrame, incoming_df: DataFrame, dimension: Dimension
) -> MergeResult:
    """Merge as in ``merge_members`` and assign new rows the next surrogate keys, by date and then natural key.

    Range-partitioning by natural key lets key assignment reuse the merge's single shuffle.
    """
    surrogate_key = dimension.key
    natural_key = dimension.natural_key
    partitioned_df = existing_df.unionByName(
        incoming_df, allowMissingColumns=True
    ).repartitionByRange(natural_key)
    count_exprs = {
        **{action: f"count_if(action = '{action}')" for action in ACTIONS},
        "row_count": "count(*)",
    }
    date_column = "extract_date" if dimension.keeps_history else "first_loaded"
    max_exprs = {
        "last_key": f"max({surrogate_key})",
        "last_change": "max(extract_date)",
        "last_extract": "max(last_extract)",
    }
    partitions = RangePartitionedRows(
        _apply_scd_merge(partitioned_df, dimension, blank_is_null=True),
        [natural_key],
        tier=f"if({surrogate_key} IS NULL, unix_date({date_column}), NULL)",
        figures=count_exprs | max_exprs,
    )
    numbered_df = partitions.numbered(
        "_new_key", after=max(partitions.figure("last_key"), default=0)
    )
    return MergeResult(
        rows=numbered_df.withColumn(
            surrogate_key, F.expr(f"coalesce({surrogate_key}, _new_key)")
        ).drop("_new_key"),
        counts=MergeCounts(
            **{name: sum(partitions.figure(name)) for name in count_exprs}
        ),
        has_changes=bool(partitions.figure("last_change")),
        last_extract=max(partitions.figure("last_extract"), default=None),
    )


def find_attribute_changes(versions_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per attribute changed between consecutive versions, with old and new values as strings."""
    window_sql = (
        f"PARTITION BY {dimension.natural_key} ORDER BY valid_from, {dimension.key}"
    )
    with_previous_df = versions_df.withColumn(
        "_old",
        F.expr(f"lag(struct({', '.join(dimension.attributes)})) OVER ({window_sql})"),
    )
    comparisons = ", ".join(
        f"'{name}', string(_old.{name}), string({name}), "
        f"{_null_to_blank_sql(dimension, name, f'_old.{name}')} <=> {_null_to_blank_sql(dimension, name, name)}"
        for name in dimension.attributes
    )
    unpivoted_df = with_previous_df.filter("_old IS NOT NULL").selectExpr(
        f"{dimension.natural_key} AS natural_key",
        "valid_from AS changed_on",
        f"stack({len(dimension.attributes)}, {comparisons}) AS (attribute, old_value, new_value, _same)",
    )
    return unpivoted_df.filter("NOT _same").drop("_same")


def _apply_scd_merge(
    combined_df: DataFrame, dimension: Dimension, blank_is_null: bool
) -> DataFrame:
    if dimension.keeps_history:
        return _build_scd2_rows(
            _drop_unchanged_rows(combined_df, dimension, blank_is_null), dimension
        )
    return _build_scd1_rows(
        _drop_unchanged_rows(combined_df, dimension, blank_is_null=False), dimension
    )


def _member_window_sql(dimension: Dimension, frame: str = "") -> str:
    """Return an OVER clause that orders each member's rows chronologically, existing rows first."""
    existing_order = (
        f"valid_from, {dimension.key}" if dimension.keeps_history else dimension.key
    )
    return f"OVER (PARTITION BY {dimension.natural_key} ORDER BY extract_date NULLS FIRST, {existing_order} {frame})"


def _drop_unchanged_rows(
    combined_df: DataFrame, dimension: Dimension, blank_is_null: bool
) -> DataFrame:
    """Drop incoming rows that equal the previous row. ``action`` is only valid on a member's last row."""
    surrogate_key = dimension.key
    window_sql = _member_window_sql(dimension)
    attribute_exprs = (
        _null_to_blank_sql(dimension, name, name) if blank_is_null else name
        for name in dimension.attributes
    )
    attributes_sql = f"struct({', '.join(attribute_exprs)})"
    action = f"""CASE WHEN first({surrogate_key}) {window_sql} IS NULL THEN 'inserted'
                      WHEN {surrogate_key} IS NULL THEN 'changed'
                      WHEN lead(extract_date) {window_sql} IS NULL THEN 'absent'
                      ELSE 'unchanged' END"""
    unbounded_window_sql = _member_window_sql(
        dimension, "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    flagged_df = combined_df.selectExpr(
        "*",
        f"{action} AS action",
        f"max(extract_date) {unbounded_window_sql} AS last_extract",
        f"{attributes_sql} <=> lag({attributes_sql}) {window_sql} AS _repeats",
    )
    return flagged_df.filter(f"{surrogate_key} IS NOT NULL OR NOT _repeats")


def _build_scd2_rows(df: DataFrame, dimension: Dimension) -> DataFrame:
    validity_columns = {
        "valid_from": F.expr("coalesce(valid_from, load_date)"),
        "valid_to": F.expr(
            f"coalesce(valid_to, lead(load_date) {_member_window_sql(dimension)})"
        ),
    }
    status_columns = {
        "is_current": F.expr("valid_to IS NULL"),
        "action": F.expr("if(valid_to IS NULL, action, NULL)"),
    }
    return (
        df.withColumns(validity_columns)
        .withColumns(status_columns)
        .selectExpr(*dimension.columns, *_MERGE_METADATA_COLUMNS)
    )


def _build_scd1_rows(df: DataFrame, dimension: Dimension) -> DataFrame:
    window_sql = _member_window_sql(dimension)
    window_columns = {
        dimension.key: F.expr(f"first({dimension.key}) {window_sql}"),
        "first_loaded": F.expr(
            f"first(coalesce(first_loaded, load_date)) {window_sql}"
        ),
        "_is_latest": F.expr(f"lead(load_date) {window_sql} IS NULL"),
    }
    return (
        df.withColumns(window_columns)
        .filter("_is_latest")
        .selectExpr(*dimension.columns, *_MERGE_METADATA_COLUMNS)
    )


def _null_to_blank_sql(dimension: Dimension, attribute: str, expr: str) -> str:
    blank_literal = _BLANK_LITERALS.get(dimension.columns[attribute])
    return f"coalesce({expr}, {blank_literal})" if blank_literal else expr
