"""Helpers for scratch storage, lineage truncation and concurrent job submission.

Intermediate results are written to the shared folder set by ``spark.checkpoint.dir``, so they
survive executor loss.
"""

from __future__ import annotations

import json
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from functools import partial, reduce
from typing import Any
from uuid import uuid4

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from starmart.files import Folder


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors, setting it on the context if needed.

    It may be left unconfigured only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="starmart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder in shared storage that lasts until the application ends."""
    return Folder(spark, get_shared_folder(spark)).temporary_subfolder(
        f"starmart-{purpose}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def spool(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table and read it back.

    This is slower to write than a checkpoint, but downstream plans get accurate size statistics,
    column pruning and row group skipping.
    """
    return _spool_into(create_scratch_folder(rows.sparkSession, "spool"), rows)


@contextmanager
def temporary_spool(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``spool`` function whose tables are deleted when the context exits."""
    with Folder(spark, get_shared_folder(spark)).borrowed_subfolder(
        "starmart-spool"
    ) as folder:
        yield partial(_spool_into, folder)


@contextmanager
def held_in_memory() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that caches DataFrames in memory for reuse across actions until the context exits.

    Partitions that don't fit are reread from the last shuffle, and lost partitions are recomputed,
    so both the rows and their partitioning must be deterministic.
    """
    with ExitStack() as stack:

        def cache(rows: DataFrame) -> DataFrame:
            stack.callback(rows.unpersist)
            return rows.persist(StorageLevel.MEMORY_ONLY)

        yield cache


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, wait for all of them, and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as a run log, without using a Python worker."""
    rows_json = json.dumps(list(rows), default=str)
    parse_expr = f"from_json(:text, 'array<struct<{schema}>>', map('mode', 'FAILFAST'))"
    return spark.sql(f"SELECT inline({parse_expr})", args={"text": rows_json})


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame with the given column types that the optimizer recognizes as empty."""
    null_columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items()
    )
    return spark.sql(f"SELECT {null_columns} WHERE false")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _spool_into(folder: str, rows: DataFrame) -> DataFrame:
    path = f"{folder}/{uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
