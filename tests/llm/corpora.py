"""Helpers for small test corpora. All words and texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "doc",
    "_doc",
    "lines",
    "kept",
    "copy",
    "fingerprint",
    "position",
    "word",
    "score",
    "count",
    "odd.name",
)

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n "),
    (903, "alone"),
    (903, "alone"),
    (903, "other"),
    (None, "no id"),
]


def words(seed: int, num_words: int) -> list[str]:
    """Generate seeded random words, nearly all distinct."""
    rng = Random(seed)
    return [
        "".join(rng.choices("bcdfghjklmnpqrstvwxzaeiou", k=rng.randint(4, 9)))
        for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    """Return the output of ``words`` as a single space-separated line."""
    return " ".join(words(seed, num_words))


def replace_random_words(tokens: list[str], rng: Random, num_edits: int) -> list[str]:
    """Return a copy of ``tokens`` with ``num_edits`` randomly chosen words replaced."""
    result = list(tokens)
    for position in rng.sample(range(len(tokens)), num_edits):
        result[position] = f"edit{rng.randrange(10**6)}"
    return result


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], id_column: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame from (id, text) rows, adding columns that collide with the operators' internal names."""
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node index in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        if min_label != max_label:
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def run_sql(source_dir: str, sql: str) -> list[tuple]:
    """Query a directory's Parquet tables with DuckDB and return the sorted rows."""
    with duckdb.connect() as conn:
        for path in Path(source_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return sort_rows(conn.sql(sql).fetchall())
