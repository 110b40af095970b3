"""Shared helpers for building document keys and materializing intermediate results.

A corpus is a DataFrame with an integer ``doc_id``, a ``text`` and any other columns. Null text is
treated as empty. Ids may be duplicated or null, so documents are identified by ``doc``, a composite
key of the id and a hash of the text. Rows that share an id are each evaluated on their own text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.runtime import spool, temporary_spool

Materializer = Callable[[DataFrame], DataFrame]

DOC_FIELD = "doc struct<id: bigint, version: bigint>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key() -> Column:
    """Build the composite ``doc`` key from a row's id and text hash."""
    return F.expr(
        "named_struct('id', CAST(doc_id AS bigint), 'version', xxhash64(coalesce(text, '')))"
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the ``doc`` key and ``text``, replacing null text with an empty string."""
    return docs.select(
        document_key().alias("doc"), F.expr("coalesce(text, '') AS text")
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def settle(rows: DataFrame, store: Materializer = spool) -> DataFrame:
    """Materialize ``rows`` to shared storage and clean up the resulting shuffle files.

    A multi-step job then only needs enough disk for its largest step, rather than for all steps combined.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return store(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``settle`` function that materializes to temporary tables, which are deleted on exit."""
    with temporary_spool(spark) as store:
        yield lambda rows: settle(rows, store)
