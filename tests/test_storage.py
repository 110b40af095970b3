"""Tests for publishing stored tables and reading them through the catalog."""

from __future__ import annotations

import re
from contextlib import suppress
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from starmart.operators.constraints import ConstraintViolation
from starmart.plans.compaction import compact
from starmart.plans.facts import read_parent_keys, validate_facts
from starmart.runtime import run_concurrently, create_scratch_folder, get_shared_folder
from starmart.warehouse.catalog import Warehouse
from starmart.warehouse.schema import INVENTORY, PRODUCT, SALES, TABLES, Table
from starmart.warehouse.storage import ConcurrentWriteError
from tests.builders import JANUARY
from tests.comparison import make_df, collect_sorted_rows

NOTES_TABLE = Table(
    name="notes",
    columns={"id": "bigint", "part": "int", "n": "int"},
    defaults={"n": "7"},
    partition="part",
)


def create_notes_df(spark, *rows):
    return make_df(spark, "id int, part int", *rows)


def test_staged_rows_are_invisible_until_published_and_readers_keep_their_snapshot(
    spark, warehouse
):
    table = warehouse.table(NOTES_TABLE)
    batch = table.stage(create_notes_df(spark, (1, 1), (2, 2)))
    assert warehouse.read(NOTES_TABLE).isEmpty()
    table.append(batch)
    snapshot_df = warehouse.read(NOTES_TABLE)
    table.replace_partitions(table.stage(create_notes_df(spark, (3, 2))), {2})
    assert collect_sorted_rows(warehouse.read(NOTES_TABLE)) == [(1, 1, 7), (3, 2, 7)]
    assert collect_sorted_rows(snapshot_df) == [(1, 1, 7), (2, 2, 7)]


def test_retired_paths_lists_paths_unreferenced_by_current_version(spark, warehouse):
    table = warehouse.table(NOTES_TABLE)
    first_batch = table.stage(create_notes_df(spark, (1, 1), (2, 2)))
    table.append(first_batch)
    table.replace_partitions(table.stage(create_notes_df(spark, (3, 2))), {2})
    unpublished_batch = table.stage(create_notes_df(spark, (4, 1)))
    expected = [
        Path(table.path, first_batch.folders[1]),
        Path(table.path, unpublished_batch.folders[0]).parent,
    ]
    assert list(map(Path, table.retired_paths())) == [
        *expected,
        Path(table.path, "_versions/00000001.json"),
    ]


def test_concurrent_write_is_rejected(spark, warehouse):
    first_writer = warehouse.table(NOTES_TABLE)
    second_writer = warehouse.table(NOTES_TABLE)
    first_writer.append(first_writer.stage(create_notes_df(spark, (1, 1))), last_id=1)
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(
            second_writer.stage(create_notes_df(spark, (2, 1))), last_id=2
        )
    assert (
        collect_sorted_rows(warehouse.read(NOTES_TABLE), "id"),
        warehouse.table(NOTES_TABLE).marks,
    ) == ([(1,)], {"last_id": 1})


def test_invalid_facts_are_rejected(spark, warehouse):
    key_schema = "fact_inventory_snapshot_id int, snapshot_date_key int, product_key int, location_key int"
    invalid_df = make_df(
        spark,
        f"{key_schema}, quantity_on_hand int, load_date date",
        *[(1, 20110131, 5, None, None, JANUARY)] * 2,
    )
    invalid_df = invalid_df.selectExpr(
        "*", "1 AS source_product_id", "1 AS source_location_id"
    )
    with pytest.raises(
        ConstraintViolation,
        match="null quantity.*repeated fact.*unknown product.*unknown snapshot",
    ):
        validate_facts(
            warehouse.table(INVENTORY).conform(invalid_df),
            INVENTORY,
            read_parent_keys(warehouse, INVENTORY),
        )


def test_catalog_tables_reflect_every_publish(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path / "it's here"), namespace=f"test_{uuid4().hex}"
    )
    table = warehouse.table(NOTES_TABLE)
    qualified_name = f"{warehouse.namespace}.notes"
    table.append(table.stage(create_notes_df(spark, (1, 1), (2, 2))))
    table.stage(create_notes_df(spark, (9, 1)))
    assert collect_sorted_rows(spark.table(qualified_name), "id") == [(1,), (2,)]
    table.replace_partitions(table.stage(create_notes_df(spark, (3, 2))), {2})
    assert collect_sorted_rows(spark.table(qualified_name), "id") == [(1,), (3,)]
    table.replace(table.stage(create_notes_df(spark)))
    assert spark.table(qualified_name).isEmpty()
    assert len(list(Path(table.path).rglob("*.parquet"))) == 4


@pytest.mark.parametrize("job", ["reload", "compaction"])
def test_publish_is_atomic_for_sql_readers_when_job_is_interrupted(
    spark, tmp_path, job
):
    namespace = f"test_{uuid4().hex}"
    original_sql = SparkSession.sql
    Warehouse(spark, str(tmp_path), namespace).create_tables([NOTES_TABLE])
    spark.sql(f"CREATE VIEW {namespace}.ids AS SELECT id FROM {namespace}.notes")
    path_only_warehouse = Warehouse(spark, str(tmp_path))
    small_files_batch = path_only_warehouse.table(NOTES_TABLE).stage(
        create_notes_df(spark, (1, 1), (2, 1), (3, 1)), max_rows_per_file=1
    )
    old_rows = [(1,), (2,), (3,)]
    new_rows = old_rows if job == "compaction" else [(4,), (5,)]

    def run_job() -> None:
        table = path_only_warehouse.table(NOTES_TABLE)
        if job == "compaction":
            compact(table)
        else:
            table.replace(table.stage(create_notes_df(spark, (4, 1), (5, 2))))

    for ddl_limit in count():
        path_only_warehouse.table(NOTES_TABLE).replace(small_files_batch)
        ddl_commands = []

        def execute_with_ddl_limit(session, statement, **options):
            ddl_commands.extend(re.findall("^(?:CREATE|ALTER|DROP)", statement))
            if len(ddl_commands) > ddl_limit:
                raise InterruptedError
            return original_sql(session, statement, **options)

        with pytest.MonkeyPatch.context() as patch, suppress(InterruptedError):
            patch.setattr(SparkSession, "sql", execute_with_ddl_limit)
            run_job()
        assert collect_sorted_rows(spark.table(f"{namespace}.ids")) in (
            old_rows,
            new_rows,
        )
        run_job()
        assert collect_sorted_rows(spark.table(f"{namespace}.ids")) == new_rows
        catalog_partitions = {
            f"load_batch={row.load_batch}/part={row.part}"
            for row in spark.table(f"{namespace}.notes").collect()
        }
        assert (
            catalog_partitions
            == set(path_only_warehouse.table(NOTES_TABLE).folders)
            != set(small_files_batch.folders)
        )
        if len(ddl_commands) <= ddl_limit:
            break


def test_missing_tables_are_created_with_their_types_and_defaults(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), namespace=f"test_{uuid4().hex}")
    assert warehouse.create_tables([PRODUCT]) == ["dim_product"]
    assert len(warehouse.create_tables()) == 14
    assert warehouse.create_tables() == []
    for table in TABLES:
        assert (
            dict(
                spark.table(f"{warehouse.namespace}.{table.name}")
                .drop("load_batch")
                .dtypes
            )
            == table.columns
        )
    schema = spark.table(f"{warehouse.namespace}.{SALES.name}").schema
    assert {
        field.name: field.metadata["CURRENT_DEFAULT"]
        for field in schema
        if field.metadata
    } == SALES.defaults


def test_catalog_table_at_different_location_is_not_modified(spark, tmp_path):
    namespace = f"test_{uuid4().hex}"
    table = Warehouse(spark, str(tmp_path / "first"), namespace).table(NOTES_TABLE)
    table.append(table.stage(create_notes_df(spark, (1, 1))))
    with pytest.raises(ValueError, match="isn't the table stored in"):
        Warehouse(spark, str(tmp_path / "second"), namespace).create_tables(
            [NOTES_TABLE]
        )
    assert (
        Warehouse(spark, f"file:{tmp_path}/first/", namespace).create_tables(
            [NOTES_TABLE]
        )
        == []
    )
    assert spark.table(f"{namespace}.notes").count() == 1


def test_namespace_must_be_valid_identifier(spark):
    with pytest.raises(ValueError, match="namespace"):
        Warehouse(spark, "anywhere", "dw; DROP")


def test_scratch_space_uses_shared_folder_and_cluster_requires_checkpoint_dir(spark):
    assert get_shared_folder(spark) in create_scratch_folder(spark, "test")
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_concurrent_steps_all_finish_before_a_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
