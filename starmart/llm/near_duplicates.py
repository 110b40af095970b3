"""Near-duplicate document detection using SimHash (Charikar, 2002).

Text is split on ASCII whitespace, and only A to Z are lower-cased. Every word shingle, including
repeats, is hashed with XXH64, and a fingerprint bit is set if it is set in over half of the hashes.
Documents match if their fingerprints are within a small Hamming distance, and each connected
component of matches forms a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starmart.llm.batches import Batches, frees_memory, rebatch_by_bytes
from starmart.llm.corpus import (
    DOC_FIELD,
    document_key,
    select_keyed_texts,
    settle,
    unique_column_name,
)
from starmart.llm.hamming_join import find_spanning_edges
from starmart.operators.components import connected_components
from starmart.operators.joins import skew_join

_SEED = 42

# The largest chunk size that can't overflow the 16-bit counters.
_SHINGLES_PER_CHUNK = 65535


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc`` and the signed 64-bit SimHash ``fingerprint`` for each row."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    return select_keyed_texts(docs).mapInArrow(
        partial(_fingerprint_batches, shingle_words), f"{DOC_FIELD}, fingerprint bigint"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in the group) for each row.

    A text with fewer than ``shingle_words`` words is treated as a single shingle. Null texts and texts
    without words get fingerprint 0 and are matched like any other. Texts are never truncated, and duplicate
    rows are preserved. Rows with a null id are grouped as usual; ``component_id`` is null only if every id
    in the group is null. Other columns are ignored, and empty input produces empty output.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    component_ids = members.groupBy("root").agg(F.min("doc.id").alias("component_id"))
    return skew_join(members, component_ids, "root").selectExpr(
        "doc.id AS doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id (nulls last), unchanged, from each ``find_near_duplicate_groups`` group.

    Ties on id are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    key_col = unique_column_name(docs, "doc")
    row_number_col = unique_column_name(docs, "copy")
    first_doc = F.expr(f"min(struct(doc.id IS NULL, doc)).doc AS {key_col}")
    canonical_keys = settle(
        _assign_components(docs, shingle_words, max_distance)
        .groupBy("root")
        .agg(first_doc)
        .select(key_col)
    )
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy("doc_id"))
    deduplicated = (
        docs.withColumn(key_col, document_key())
        .withColumn(row_number_col, row_number)
        .filter(f"{row_number_col} = 1")
    )
    return deduplicated.join(canonical_keys, key_col, "semi").drop(
        key_col, row_number_col
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc``, ``fingerprint`` and ``root``, the representative fingerprint of its component."""
    fingerprints = settle(compute_fingerprints(docs, shingle_words))
    roots = connected_components(
        find_spanning_edges(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return skew_join(fingerprints, roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


@frees_memory
def _fingerprint_batches(
    shingle_words: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        bits = np.array(
            [
                _compute_simhash_bits(text.lower().split(), shingle_words)
                for text in texts
            ]
        )
        fingerprints = np.packbits(bits, axis=1).view("<i8").ravel()
        yield pa.record_batch(
            [batch["doc"], fingerprints], names=["doc", "fingerprint"]
        )


def _compute_simhash_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    """Return the 64 SimHash bits in little-endian byte order, each set if over half of the shingle hashes set it."""
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(hashes)
