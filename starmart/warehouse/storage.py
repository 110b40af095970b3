"""Write-audit-publish on plain Parquet.

Spark can't overwrite a Parquet table atomically, or while reading from it. Data is therefore always
staged in a new ``load_batch=...`` folder, validated there, and then published by writing a small
manifest that lists the table's active folders. A job that fails before publishing leaves the table
unchanged, and existing files are never modified or deleted.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starmart.files import Folder
from starmart.runtime import create_empty_df
from starmart.warehouse.schema import Table

BATCH_COLUMN = "load_batch"
MAX_ROWS_PER_FILE = 5_000_000

_VERSION_FILE_GLOB = "[0-9]*.json"


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has published a new version since this job opened the table."""


@dataclass(frozen=True)
class Batch:
    """Staged folders, relative to the table path, that are invisible to readers until published."""

    folders: tuple[str, ...] = ()


class StoredTable:
    """A snapshot of a table taken when it is opened, plus any changes published through this instance.

    ``marks`` holds commit metadata, such as the last assigned ID. It is published atomically with
    the data, so the two are always consistent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        definition: Table,
        on_publish: Callable[[StoredTable], None] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.definition = definition
        self._on_publish = on_publish
        self._versions = Folder(spark, f"{path}/_versions")
        latest_file = self._versions.last_name(_VERSION_FILE_GLOB)
        manifest = (
            json.loads(self._versions.read_text(latest_file)) if latest_file else {}
        )
        self.version: int = manifest.get("version", 0)
        self.folders: list[str] = manifest.get("folders", [])
        self.marks: dict[str, Any] = manifest.get("marks", {})

    def partitions(self) -> dict[int | None, list[str]]:
        """Return the active folders grouped by partition value, or under None for an unpartitioned table."""
        folders_by_partition: dict[int | None, list[str]] = {}
        for folder in self.folders:
            folders_by_partition.setdefault(_parse_partition_value(folder), []).append(
                folder
            )
        return folders_by_partition

    def retired_paths(self) -> list[str]:
        """List unreferenced folders and old manifests, which can be deleted while no job or query is running."""
        retired, active_folders = [], set(self.folders)
        for name in Folder(self.spark, self.path).names(f"{BATCH_COLUMN}=*"):
            batch_folders = self._written(name).folders
            unreferenced_folders = [
                folder for folder in batch_folders if folder not in active_folders
            ]
            retired += (
                unreferenced_folders
                if len(unreferenced_folders) < len(batch_folders)
                else [name]
            )
        retired += [
            f"_versions/{name}"
            for name in self._versions.names(_VERSION_FILE_GLOB)[:-1]
        ]
        return [f"{self.path}/{name}" for name in retired]

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the published rows, optionally limited to the given partitions."""
        if partitions is None:
            return self._scan(self.folders)
        return self._scan(
            [
                folder
                for folder in self.folders
                if _parse_partition_value(folder) in partitions
            ]
        )

    def read_batch(self, batch: Batch) -> DataFrame:
        """Read a batch's rows, whether or not it has been published."""
        return self._scan(batch.folders)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema, applying defaults for missing columns."""
        defaults = {
            name: value
            for name, value in self.definition.defaults.items()
            if name not in df.columns
        }
        columns = self.definition.columns.items()
        return df.selectExpr(
            *(
                f"CAST({defaults.get(name, name)} AS {data_type}) AS {name}"
                for name, data_type in columns
            )
        )

    def stage(self, df: DataFrame, max_rows_per_file: int = MAX_ROWS_PER_FILE) -> Batch:
        """Write ``df`` to a new batch folder without publishing it."""
        batch_folder = f"{BATCH_COLUMN}={self.version + 1:08d}-{uuid4().hex[:12]}"
        df = self.conform(df)
        if self.definition.sort_by:
            df = df.sortWithinPartitions(*self.definition.sort_by)
        writer = df.write.options(
            maxRecordsPerFile=max_rows_per_file, compression="zstd"
        )
        writer.parquet(
            f"{self.path}/{batch_folder}", partitionBy=self.definition.partition
        )
        return self._written(batch_folder)

    def append(self, batch: Batch, **marks: Any) -> None:
        """Publish a batch, appending it to the existing rows."""
        self._publish([*self.folders, *batch.folders], marks)

    def replace(self, batch: Batch, **marks: Any) -> None:
        """Publish a batch, replacing all existing rows."""
        self._publish(list(batch.folders), marks)

    def replace_partitions(
        self, batch: Batch, partitions: Collection[int | None], **marks: Any
    ) -> None:
        """Publish a batch, replacing the existing rows in the given partitions."""
        retained_folders = [
            folder
            for folder in self.folders
            if _parse_partition_value(folder) not in partitions
        ]
        self._publish([*retained_folders, *batch.folders], marks)

    def _publish(self, folders: list[str], marks: dict[str, Any]) -> None:
        version = self.version + 1
        marks = {**self.marks, **marks}
        manifest_json = json.dumps(
            {"version": version, "folders": folders, "marks": marks}, indent=1
        )
        try:
            self._versions.create_text(f"{version:08d}.json", manifest_json)
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.definition.name} changed during this job; rerun it"
            ) from exc
        self.version, self.folders, self.marks = version, folders, marks
        if self._on_publish:
            self._on_publish(self)

    def _written(self, batch_folder: str) -> Batch:
        if self.definition.partition is None:
            return Batch((batch_folder,))
        partitions = Folder(self.spark, f"{self.path}/{batch_folder}").names(
            f"{self.definition.partition}=*"
        )
        return Batch(tuple(f"{batch_folder}/{partition}" for partition in partitions))

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        columns = self.definition.columns
        if not folders:
            return create_empty_df(self.spark, columns)
        reader = self.spark.read.schema(
            f"{self.definition.schema}, {BATCH_COLUMN} string"
        )
        paths = [f"{self.path}/{folder}" for folder in folders]
        return reader.option("basePath", self.path).parquet(*paths).selectExpr(*columns)


def _parse_partition_value(folder: str) -> int | None:
    return int(folder.rpartition("=")[2]) if "/" in folder else None
