"""Backfill a late-arriving extract into SCD Type 2 history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.dedup import find_new_rows
from starmart.operators.joins import lookup_as_of
from starmart.operators.ordering import number_rows
from starmart.operators.scd import merge_members
from starmart.plans.dimensions import (
    last_extract,
    refresh_dimensions,
    stage_redacted_members,
    validate_dimension,
)
from starmart.runtime import (
    run_concurrently,
    create_empty_df,
    temporary_spool,
    union_all,
)
from starmart.sources.extracts import SourceError, Sources
from starmart.warehouse.catalog import Warehouse
from starmart.warehouse.schema import CUSTOMER, PRODUCT, Dimension


def backfill_extract(
    sources: Sources,
    warehouse: Warehouse,
    extract_date: date,
    dimensions: Sequence[Dimension] = (PRODUCT, CUSTOMER),
) -> None:
    """Correct Type 2 dimensions as if the extract had arrived in order.

    Only members that are new or different in the late extract are rebuilt, from all their extracts,
    which must still be in ``sources``. Fact foreign keys stay valid: each existing surrogate key moves
    to the version now effective on its original ``valid_from``, and other versions get new keys. Each
    table is published atomically, and the backfill is idempotent. An extract that isn't late is
    merged normally.
    """
    run_concurrently(
        sources.spark,
        *(
            partial(_backfill_dimension, sources, warehouse, extract_date, dimension)
            for dimension in dimensions
        ),
    )


def _backfill_dimension(
    sources: Sources, warehouse: Warehouse, day: date, dimension: Dimension
) -> None:
    table = warehouse.table(dimension)
    surrogate_key = dimension.key
    natural_key = dimension.natural_key
    existing_df = table.read()
    last_applied_date = last_extract(table)
    if last_applied_date is None or last_applied_date < day:
        refresh_dimensions(sources, warehouse, day, [dimension])
        return

    def stage_extracts(extracts: Sources) -> DataFrame:
        return stage_redacted_members(extracts, warehouse, dimension).withColumn(
            "load_date", F.col("extract_date")
        )

    with temporary_spool(sources.spark) as spool:
        as_of_df = merge_members(
            existing_df.filter(F.col("valid_from") <= day),
            stage_extracts(sources.on(day)),
            dimension,
        )
        affected_keys_df = spool(
            as_of_df.filter(f"{surrogate_key} IS NULL").select(natural_key)
        )
        if affected_keys_df.isEmpty():
            return
        extracts_df = stage_extracts(sources.between(None, last_applied_date)).join(
            affected_keys_df, natural_key, "left_semi"
        )
        rebuilt_df = spool(
            merge_members(
                create_empty_df(sources.spark, dimension.columns),
                extracts_df,
                dimension,
            ).drop(surrogate_key)
        )
        keyed_df = rebuilt_df.join(
            _map_old_keys_to_versions(
                existing_df.join(affected_keys_df, natural_key), rebuilt_df, dimension
            ),
            [natural_key, "valid_from"],
            "left",
        )
        (max_key,) = existing_df.selectExpr(
            f"coalesce(max({surrogate_key}), 0)"
        ).first()
        new_versions_df = number_rows(
            keyed_df.filter(f"{surrogate_key} IS NULL"),
            ["valid_from", natural_key],
            surrogate_key,
            max_key,
            spool,
        )
        batch = table.stage(
            union_all(
                [
                    find_new_rows(existing_df, affected_keys_df, natural_key),
                    keyed_df.dropna(subset=surrogate_key),
                    new_versions_df,
                ]
            )
        )
    validate_dimension(table.read_batch(batch), dimension)
    table.replace(batch)


def _map_old_keys_to_versions(
    existing_df: DataFrame, rebuilt_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Map each existing surrogate key to the natural key and ``valid_from`` of the rebuilt version that reuses it."""
    natural_key = dimension.natural_key
    start_dates_df = existing_df.selectExpr(
        dimension.key, natural_key, "valid_from AS opened"
    )
    key_mapping_df = lookup_as_of(
        start_dates_df, rebuilt_df, natural_key, "opened", ["valid_from"]
    ).drop("opened")
    if unmatched_row := key_mapping_df.filter("valid_from IS NULL").first():
        raise SourceError(
            f"{dimension.name} has a version of {unmatched_row[natural_key]} whose extract is no longer there"
        )
    return key_mapping_df
