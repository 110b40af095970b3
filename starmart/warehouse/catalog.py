"""Manage the tables in a warehouse location and optionally register them in the Spark catalog."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from starmart.files import Folder
from starmart.runtime import run_concurrently
from starmart.warehouse.schema import TABLES, Dimension, Table
from starmart.warehouse.storage import Batch, StoredTable
from starmart.warehouse.views import TableView

# Tables load concurrently and could otherwise race to create the same namespace.
_registration_lock = Lock()


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables under ``location``. All state is stored there, so any session can open it.

    If ``namespace`` is set, tables can also be queried by name in SQL. The namespace is persisted, so
    later jobs keep it up to date even if they don't specify it.
    """

    spark: SparkSession
    location: str
    namespace: str | None = None

    def __post_init__(self) -> None:
        if self.namespace is not None and not re.fullmatch(
            r"\w+", self.namespace, re.ASCII
        ):
            raise ValueError(
                f"A namespace has only letters, digits and underscores, not {self.namespace!r}"
            )

    def table(self, definition: Table) -> StoredTable:
        """Open the latest version of a table for writing. A table that was never published is empty.

        Also updates any catalog views left stale by an interrupted job.
        """
        self._register(definition)
        return self._open(
            definition, lambda published_table: self._register(definition)
        )

    def read(self, definition: Table) -> DataFrame:
        """Read the latest published version of a table."""
        return self._open(definition).read()

    def current(self, dimension: Dimension) -> DataFrame:
        """Return one row per dimension member, using the current version for SCD Type 2 dimensions."""
        members_df = self.read(dimension)
        return (
            members_df.filter("is_current") if dimension.keeps_history else members_df
        )

    def create_tables(self, definitions: Collection[Table] = TABLES) -> list[str]:
        """Create the namespace and any missing tables, and return the names of the created tables.

        Existing tables keep their data; only their catalog entries are updated.
        """
        created_flags = run_concurrently(
            self.spark, *(partial(self._create, table) for table in definitions)
        )
        return [
            table.name for table, is_new in zip(definitions, created_flags) if is_new
        ]

    def _create(self, definition: Table) -> bool:
        table = self.table(definition)
        if table.version:
            return False
        table.replace(Batch())
        return True

    def _open(
        self, definition: Table, on_publish: Callable[[StoredTable], None] | None = None
    ) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.location}/{definition.name}", definition, on_publish
        )

    def _register(self, definition: Table) -> None:
        """Point the table's view at its latest version in every namespace the warehouse has used."""
        folder = Folder(self.spark, f"{self.location}/_namespaces")
        with _registration_lock:
            known_namespaces = folder.names("[!.]*")
            for namespace in {*known_namespaces, self.namespace} - {None}:
                view = TableView(
                    self._open(definition), namespace, f"{self.location}/catalog"
                )
                if namespace not in known_namespaces:
                    with suppress(FileExistsError):
                        folder.create_text(namespace, "")
                view.update()
