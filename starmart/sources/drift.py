"""Schema drift detection that compares a table's Parquet footers with its declared columns.

Both checks run on the executors using Spark's built-in readers, so they work on any file system.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

_MISSING = "missing"

# One sentinel per source data type, chosen to be far outside the range of real data.
_SENTINEL_VALUES = {
    "bigint": "-9223372036854775783L",
    "int": "-2147483629",
    "string": "'\U0010fffd'",
    "date": "DATE '9876-05-04'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9876-05-04 03:02:01'",
    "decimal(18,4)": "-99999999999999.9871BD",
    "decimal(18,6)": "-999999999999.999871BD",
    "decimal(9,6)": "-999.999871BD",
}


def detect_schema_drift(
    spark: SparkSession, path: str, expected: Mapping[str, str]
) -> dict[str, str]:
    """Return expected columns that are absent or mistyped in some file, mapped to 'missing' or the actual type."""
    schema = StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in expected.items())
    )
    files = sorted(map(unquote, spark.read.schema(schema).parquet(path).inputFiles()))
    for actual in _iter_merged_schemas(spark, path, files):
        if drift := {
            name: actual.get(name, _MISSING)
            for name, dtype in expected.items()
            if actual.get(name) != dtype
        }:
            return drift
    return dict.fromkeys(
        _find_partially_missing_columns(spark, path, schema) if len(files) > 1 else (),
        _MISSING,
    )


def _iter_merged_schemas(
    spark: SparkSession, path: str, files: Sequence[str], whole: bool = True
) -> Iterator[dict]:
    """Yield the merged schema of ``files``, recursively bisecting the list if column types conflict."""
    try:
        reader = spark.read.option("mergeSchema", True)
        merged = (
            reader.parquet(path)
            if whole
            else reader.option("basePath", path).parquet(*files)
        )
    except Py4JJavaError as exc:
        if len(files) == 1 or "CANNOT_MERGE" not in str(exc):
            raise
        for half in (files[: len(files) // 2], files[len(files) // 2 :]):
            yield from _iter_merged_schemas(spark, path, half, whole=False)
    else:
        yield {name.lower(): dtype for name, dtype in merged.dtypes}


def _find_partially_missing_columns(
    spark: SparkSession, path: str, schema: StructType
) -> list[str]:
    """Return columns that are missing from only some files, which schema merging hides.

    Spark fills a column missing from a file with its default value, set here to a sentinel. For files
    that have every column, only the footer is read, because its statistics rule out the sentinels.
    """
    sentinels = {
        field.name: _SENTINEL_VALUES[field.dataType.simpleString()] for field in schema
    }
    schema_with_defaults = StructType()
    for field in schema:
        schema_with_defaults.add(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": sentinels[field.name]},
        )
    predicates = [f"{name} = {sentinel}" for name, sentinel in sentinels.items()]
    sentinel_rows = (
        spark.read.schema(schema_with_defaults)
        .parquet(path)
        .filter(" OR ".join(predicates))
    )
    counts = sentinel_rows.selectExpr(
        *(f"count_if({predicate})" for predicate in predicates)
    ).first()
    return [name for name, count in zip(sentinels, counts) if count]
