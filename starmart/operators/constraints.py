"""Unique, not-null and foreign key constraints, checked with queries because Parquet enforces none.

The ``*_violations`` functions return rows of ``rule`` and ``offender`` for ``enforce_constraints``.
The other checks return reports.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.runtime import create_literal_df, union_all


class ConstraintViolation(ValueError):
    """Raised when rows violate a table's constraints and are therefore not published."""


def enforce_constraints(table_name: str, *violations: DataFrame) -> None:
    """Run all checks as one query, and raise ``ConstraintViolation`` listing every violated rule."""
    violated_rules = (
        union_all(violations)
        .groupBy("rule")
        .agg(F.count("*"), F.min("offender"))
        .collect()
    )
    if violated_rules:
        details = "; ".join(
            f"{rule}: {count} found, such as {example}"
            for rule, count, example in sorted(violated_rules)
        )
        raise ConstraintViolation(f"{table_name} was not published. {details}")


def null_violations(df: DataFrame, required_cols: Sequence[str], key: str) -> DataFrame:
    """Return one violation per null in a required column, with the row's ``key`` as ``offender``."""
    rules_sql = ", ".join(
        f"if({name} IS NULL, 'null {name}', NULL)" for name in required_cols
    )
    invalid_df = df.filter(" OR ".join(f"{name} IS NULL" for name in required_cols))
    return invalid_df.selectExpr(
        f"explode(array_compact(array({rules_sql}))) AS rule",
        f"string({key}) AS offender",
    )


def uniqueness_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one violation per duplicated non-null value in each integer key column."""
    duplicates_df = _count_values(df, keys).filter("value IS NOT NULL AND count > 1")
    return duplicates_df.selectExpr(
        "concat('repeated ', column_name) AS rule", "string(value) AS offender"
    )


def find_columns_with_duplicates(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the integer key columns with non-null duplicates. Up to 64 adjacent ids shuffle as one bitmap row."""
    values_df = df.selectExpr(
        f"posexplode(array({', '.join(f'bigint({name})' for name in keys)})) AS (position, value)"
    )
    blocks = values_df.filter("value IS NOT NULL").groupBy(
        "position", F.expr("shiftright(value, 6)")
    )
    duplicate_flags_df = blocks.agg(
        F.expr(
            "count(*) > bit_count(bit_or(shiftleft(1L, int(value & 63)))) AS repeats"
        )
    )
    return [
        keys[position]
        for (position,) in sorted(
            duplicate_flags_df.filter("repeats").select("position").distinct().collect()
        )
    ]


def history_violations(versions: DataFrame, natural_key: str) -> DataFrame:
    """Return SCD Type 2 violations: periods must not overlap, and the latest version must be the only current one."""
    window_sql = f"PARTITION BY {natural_key} ORDER BY valid_from, valid_to NULLS LAST"
    rule_sql = """CASE WHEN is_current != (_next IS NULL) OR is_current != (valid_to IS NULL)
                       THEN 'not exactly one current version'
                   WHEN valid_to < valid_from OR _next < valid_to THEN 'overlapping periods' END"""
    return (
        versions.selectExpr("*", f"lead(valid_from) OVER ({window_sql}) AS _next")
        .selectExpr(f"{rule_sql} AS rule", f"string({natural_key}) AS offender")
        .filter("rule IS NOT NULL")
    )


def foreign_key_violations(
    df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one violation per non-null foreign key value missing from its parent, a single-column DataFrame."""
    orphans_df = _join_counts_to_parents(df, parents).filter(
        "value IS NOT NULL AND _known IS NULL"
    )
    return orphans_df.selectExpr(
        "concat('unknown ', column_name) AS rule", "string(value) AS offender"
    )


def foreign_key_report(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Count null, matched and orphaned rows, and distinct orphan values, for each foreign key column."""
    all_columns_df = create_literal_df(
        df.sparkSession,
        [{"column_name": name} for name in parents],
        "column_name string",
    )
    is_orphan = "value IS NOT NULL AND _known IS NULL"
    return (
        union_all(
            [
                _join_counts_to_parents(df, parents),
                all_columns_df.withColumn("count", F.lit(0)),
            ]
        )
        .groupBy("column_name")
        .agg(
            F.expr("sum(if(value IS NULL, count, 0)) AS null_rows"),
            F.expr("sum(if(_known, count, 0)) AS matched_rows"),
            F.expr(f"sum(if({is_orphan}, count, 0)) AS orphan_rows"),
            F.expr(f"count_if({is_orphan}) AS orphan_values"),
        )
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicated non-null key with its total and distinct row counts."""
    return (
        df.filter(f"{key} IS NOT NULL")
        .groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(key)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter("row_count > 1")
    )


def missing_columns(dependencies: Mapping[str, Sequence[str]]) -> Column:
    """Return an array of the names in ``dependencies`` that depend on a null column, or null if there are none."""
    null_checks = {
        name: " OR ".join(f"{column} IS NULL" for column in required_cols)
        for name, required_cols in dependencies.items()
    }
    names_sql = ", ".join(
        f"if({predicate}, array('{name}'), array())"
        for name, predicate in null_checks.items()
    )
    return F.expr(f"if({' OR '.join(null_checks.values())}, concat({names_sql}), NULL)")


def _count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count values of several integer columns in one scan. Partial aggregation reduces a hot key to one row per task."""
    values_sql = ", ".join(f"bigint({name})" for name in columns)
    names_sql = ", ".join(f"'{name}'" for name in columns)
    counts_df = (
        df.selectExpr(f"posexplode(array({values_sql})) AS (position, value)")
        .groupBy("position", "value")
        .count()
    )
    return counts_df.selectExpr(
        f"array({names_sql})[position] AS column_name", "value", "count"
    )


def _join_counts_to_parents(
    df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    parent_keys_df = union_all(
        parent_df.selectExpr(
            f"'{name}' AS column_name",
            f"bigint({parent_df.columns[0]}) AS value",
            "true AS _known",
        )
        for name, parent_df in parents.items()
    )
    return _count_values(df, list(parents)).join(
        parent_keys_df, ["column_name", "value"], "left"
    )
