"""Expose stored tables as SQL views that switch atomically between versions.

Each version is registered as a separate external table whose partitions are that version's folders.
Readers query a view, which is repointed with a single statement. If a job fails before that
statement, readers are unaffected.
"""

from __future__ import annotations

import re
from hashlib import sha256

from pyspark.sql import SparkSession

from starmart.files import Folder
from starmart.warehouse.schema import Table
from starmart.warehouse.storage import BATCH_COLUMN, StoredTable


def create_or_alter_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or alter a view. ``CREATE OR REPLACE`` would drop it first, making it briefly unavailable."""
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
    )


class TableView:
    """A catalog view over a stored table. Raises ``ValueError`` if the name is used by an unrelated object.

    Dropping a database deletes its folder, so ``namespace_folder`` must not contain the table data.
    """

    def __init__(self, table: StoredTable, namespace: str, namespace_folder: str):
        self._table = table
        self._namespace = namespace
        self._namespace_folder = namespace_folder
        self._name = f"{namespace}.{table.definition.name}"
        self._path = Folder(table.spark, table.path).path
        self._prefix = (
            f"{table.definition.name}_{sha256(self._path.encode()).hexdigest()[:8]}_v"
        )
        self._shown = self._shown_version()

    def update(self) -> None:
        """Point the view at the table's version. Its previous target stays registered for in-flight queries."""
        spark = self._table.spark
        definition = self._table.definition
        versioned_name = f"{self._prefix}{self._table.version}"
        if self._shown == versioned_name or not self._table.version:
            return
        qualified_name = f"{self._namespace}.{versioned_name}"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._namespace} LOCATION {_quote_sql_string(self._namespace_folder)}"
        )
        spark.sql(_build_create_table_sql(qualified_name, definition, self._path))
        if partition_clauses := " ".join(
            map(_build_partition_clause, self._table.folders)
        ):
            spark.sql(
                f"ALTER TABLE {qualified_name} ADD IF NOT EXISTS {partition_clauses}"
            )
        create_or_alter_view(spark, self._name, f"SELECT * FROM {qualified_name}")
        for catalog_table in spark.sql(
            f"SHOW TABLES IN {self._namespace} LIKE '{self._prefix}*'"
        ).collect():
            if catalog_table.tableName not in (versioned_name, self._shown):
                spark.sql(f"DROP TABLE {self._namespace}.{catalog_table.tableName}")

    def _shown_version(self) -> str | None:
        spark = self._table.spark
        if not spark.catalog.tableExists(self._name):
            return None
        if version_match := re.search(
            rf"{self._prefix}\d+",
            spark.sql(f"SHOW CREATE TABLE {self._name}").collect()[0][0],
        ):
            return version_match[0]
        raise ValueError(
            f"The catalog's {self._name} isn't the table stored in {self._path}; choose another namespace"
        )


def _build_create_table_sql(name: str, definition: Table, path: str) -> str:
    column_definitions = [
        f"{column} {data_type}"
        + (
            f" DEFAULT {definition.defaults[column]}"
            if column in definition.defaults
            else ""
        )
        for column, data_type in definition.columns.items()
    ]
    partition_columns = (
        [BATCH_COLUMN, definition.partition] if definition.partition else [BATCH_COLUMN]
    )
    return (
        f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(column_definitions)}, {BATCH_COLUMN} string) "
        f"USING parquet PARTITIONED BY ({', '.join(partition_columns)}) LOCATION {_quote_sql_string(path)}"
    )


def _build_partition_clause(folder: str) -> str:
    segments = (segment.partition("=") for segment in folder.split("/"))
    return f"PARTITION ({', '.join(f'{column} = {_quote_sql_string(value)}' for column, _, value in segments)})"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
