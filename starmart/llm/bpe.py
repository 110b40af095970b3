"""Byte-pair encoding (BPE) and decoding using joins against word and token lookup tables.

Spark splits the texts into words and counts them, and each distinct word is encoded once. Its token
ids, packed into bytes, are then joined back to the word's positions in two steps:

- The most frequent words, which are the hot keys and cover nearly all occurrences, are broadcast in a
  size-limited lookup table. This gives each document a compressed partial encoding with placeholders.
- The remaining words go through a shuffle join, and their ids replace the placeholders in position order.

Decoding joins the ids to a token lookup table, whose size is bounded by the tokenizer's vocabulary.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from zstandard import ZstdCompressor, ZstdDecompressor

from starmart.llm.batches import (
    Batches,
    frees_memory,
    join_words,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_bytes,
)
from starmart.llm.corpus import DOC_FIELD, select_keyed_texts, settle, working_tables
from starmart.operators.joins import skew_join

# Other whitespace is left inside the word for the tokenizer to handle.
_WORDS_SQL = r"split(replace(text, '\n', ' '), ' ')"

# Serializing a row to Python costs far more than probing a broadcast table, so pack several keys into each row.
_KEYS_PER_ROW = 8
_BATCHES_PER_CHUNK = 4

# Without codegen, Spark copies an array into every exploded row, so long arrays are split into sections first.
_SECTION_SIZE = 256 * _KEYS_PER_ROW

# Below this count, a word takes more space in one copy of the broadcast table than all its occurrences do in a shuffle.
_BROADCAST_BENEFIT_THRESHOLD = 8


@dataclass(frozen=True)
class Vocabulary:
    """A BPE tokenizer that drops white space, so that a text's ids are its words' ids one after the other.

    ``gap`` is an id that no piece has.
    """

    definition: str
    gap: int

    @classmethod
    def load(cls, path: str | os.PathLike) -> Vocabulary:
        """Load a ``tokenizers`` JSON file with truncation and padding disabled.

        The file is only required on the machine that submits the job.
        """
        config = json.loads(Path(path).read_text(encoding="utf-8")) | {
            "truncation": None,
            "padding": None,
        }
        model = config["model"]
        if (
            model["type"] != "BPE"
            or model["dropout"]
            or config["decoder"]
            or _encodes_white_space(config)
        ):
            raise ValueError(
                f"{path} is not a deterministic BPE that drops white space and has no decoder."
            )
        ids = [
            *model["vocab"].values(),
            *(token["id"] for token in config["added_tokens"]),
        ]
        return cls(json.dumps(config), max(ids) + 1)

    @property
    def id_type(self) -> np.dtype:
        """The smallest unsigned dtype that fits every token id and the placeholder id."""
        return np.min_scalar_type(self.gap)


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, broadcast_bytes: int = 64 << 20
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, without adding special tokens.

    Null or empty text produces no ids. Texts and words are never truncated. Duplicate rows and rows
    with a null or non-unique id are each encoded from their own text. Other columns are ignored, and
    empty input returns an empty DataFrame. ``broadcast_bytes`` limits the size of the frequent-word
    lookup table and doesn't affect the result.
    """
    texts_df = select_keyed_texts(docs_df)
    words_df = texts_df.selectExpr(
        "doc.*", f"posexplode({_WORDS_SQL}) AS (position, word)"
    )
    with working_tables(docs_df.sparkSession) as materialize:
        counts_df = words_df.groupBy("word").count()
        lookup_df = materialize(
            counts_df.mapInArrow(
                partial(_encode_words, vocabulary),
                "word string, count bigint, ids binary",
            )
        )
        is_frequent = _build_frequent_word_filter(lookup_df, broadcast_bytes)
        frequent_df = F.broadcast(settle(lookup_df.filter(is_frequent).drop("count")))

        rare_words_df = words_df.join(frequent_df, "word", "anti")
        rare_ids_df = materialize(
            skew_join(
                rare_words_df, lookup_df.filter(f"NOT {is_frequent}"), "word"
            ).drop("word", "count")
        )
        # This is a sort-based aggregation, and sorting by flat columns is much faster than by a struct.
        sorted_ids = F.expr("sort_array(collect_set(struct(position, ids))).ids AS ids")
        missing_ids_df = settle(
            rare_ids_df.groupBy("version", "id")
            .agg(sorted_ids)
            .selectExpr("struct(id, version) AS doc", "ids")
        )

    # Spark only releases the anti-join's broadcast after garbage collection. Trigger GC to avoid holding both copies.
    docs_df.sparkSession._jvm.System.gc()
    joined_df = _broadcast_join_elements(
        texts_df.selectExpr("doc AS head", f"{_WORDS_SQL} AS keys"), frequent_df
    )
    gap = vocabulary.id_type.type(vocabulary.gap)
    ids_sql = ", ".join(
        f"coalesce(value{n}, if(key{n} IS NULL, X'', X'{gap.tobytes().hex()}'))"
        for n in range(_KEYS_PER_ROW)
    )
    partial_ids_df = joined_df.selectExpr(
        "head.*", "position", f"concat({ids_sql}) AS item"
    )
    partial_encodings_df = partial_ids_df.mapInArrow(
        _build_partial_encodings, f"{DOC_FIELD}, draft binary"
    )
    return partial_encodings_df.join(missing_ids_df, "doc", "left").mapInArrow(
        partial(_fill_missing_token_ids, gap), "doc_id bigint, ids array<int>"
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``ids`` and any existing ``text`` column with a ``text`` column of space-separated tokens.

    Special tokens are kept. Null and unknown ids are skipped, and a null or empty array decodes to an empty
    string. Other columns and duplicate rows are preserved, and empty input returns an empty DataFrame.
    No shuffle is required.
    """
    single_row_df = encoded_df.sparkSession.range(0, 1, numPartitions=1)
    tokens_df = F.broadcast(
        settle(
            single_row_df.mapInArrow(
                partial(_pieces, vocabulary.definition), "id int, item string"
            )
        )
    )
    passthrough_schema = encoded_df.drop("ids", "text").schema
    head = F.struct(
        *(
            F.col(f"`{name}`").alias(f"head{n}")
            for n, name in enumerate(passthrough_schema.names)
        )
    ).alias("head")
    joined_df = _broadcast_join_elements(
        encoded_df.select(head, F.col("ids").alias("keys")), tokens_df
    )
    values_sql = ", ".join(f"value{n}" for n in range(_KEYS_PER_ROW))
    text_sql = f"if(coalesce({values_sql}) IS NULL, NULL, concat_ws(' ', {values_sql}))"
    decoded_df = joined_df.selectExpr("head.*", "position", f"{text_sql} AS item")
    return decoded_df.mapInArrow(
        partial(_concat_pieces, passthrough_schema.names),
        StructType(list(passthrough_schema)).add("text", "string"),
    )


def _encodes_white_space(config: dict) -> bool:
    """Check whether the tokenizer emits tokens for whitespace, using a single-token model that is cheap to load."""
    model = {"type": "WordLevel", "vocab": {"?": 0}, "unk_token": "?"}
    tokenizer = Tokenizer.from_str(
        json.dumps(config | {"model": model, "added_tokens": []})
    )
    return bool(tokenizer.encode(" \n ", add_special_tokens=False).ids)


@frees_memory
def _pieces(tokenizer_json: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    for _ in batches:
        token_to_id = Tokenizer.from_str(tokenizer_json).get_vocab()
        yield pa.record_batch(
            {
                "id": pa.array(list(token_to_id.values()), pa.int32()),
                "item": list(token_to_id),
            }
        )


def _broadcast_join_elements(arrays_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left join each element of the ``keys`` array to a broadcast lookup table with unique keys.

    Each array produces at least one row. The row at ``position`` p contains ``key<n>`` and ``value<n>`` for the
    nth element of the pth group of keys, or nulls past the end of the array. Only the first row retains ``head``.
    """
    slices_sql = f"transform(sequence(1, size(keys), {_SECTION_SIZE}), first -> slice(keys, first, {_SECTION_SIZE}))"
    sections_sql = f"if(size(keys) > {_SECTION_SIZE}, {slices_sql}, array(keys))"
    sections_df = arrays_df.selectExpr(
        "head", f"posexplode({sections_sql}) AS (section, keys)"
    )
    # Spark evaluates lambdas without codegen, so avoid them in the step that processes every element.
    exploded_df = sections_df.selectExpr(
        "*",
        f"explode(sequence(0, greatest(size(keys) - 1, 0), {_KEYS_PER_ROW})) AS first",
    )
    joined_df = exploded_df.selectExpr(
        "if(section = 0 AND first = 0, head, NULL) AS head",
        f"int((section * {_SECTION_SIZE} + first) DIV {_KEYS_PER_ROW}) AS position",
        *(f"get(keys, first + {n}) AS key{n}" for n in range(_KEYS_PER_ROW)),
    )
    for n in range(_KEYS_PER_ROW):
        joined_df = joined_df.join(
            lookup_df.toDF(f"key{n}", f"value{n}"), f"key{n}", "left"
        )
    return joined_df


def _build_frequent_word_filter(lookup_df: DataFrame, broadcast_bytes: int) -> str:
    """Build a SQL predicate selecting the most frequent words that fit within ``broadcast_bytes``.

    The cutoff is computed from a frequency histogram with fewer than 500 buckets.
    """
    bucket_sql = "floor(8 * log2(count))"
    # A hash table stores the word twice (as the key and in the row), plus headers, padding and empty slots.
    row_bytes_sql = "116 + 2 * octet_length(word) + octet_length(ids)"
    histogram = sorted(
        lookup_df.groupBy(F.expr(bucket_sql))
        .agg(F.expr(f"sum({row_bytes_sql})"))
        .collect(),
        reverse=True,
    )
    cumulative_sizes = accumulate(size for _, size in histogram)
    cutoff = next(
        (
            bucket
            for (bucket, _), size in zip(histogram, cumulative_sizes)
            if size > broadcast_bytes
        ),
        -1,
    )
    return f"({bucket_sql} > {cutoff} AND count >= {_BROADCAST_BENEFIT_THRESHOLD})"


@frees_memory
def _encode_words(vocabulary: Vocabulary, batches: Batches) -> Iterator[pa.RecordBatch]:
    # Spark allocates one core to this task, but tokenizers would start a thread for every core on the machine.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    type_code = vocabulary.id_type.char
    for batch in rebatch_by_bytes(batches, "word"):
        encodings = tokenizer.encode_batch_fast(
            batch["word"].to_pylist(), add_special_tokens=False
        )
        packed_ids = [
            array(type_code, encoding.ids).tobytes() for encoding in encodings
        ]
        yield batch.append_column("ids", pa.array(packed_ids, pa.binary()))


def _regroup_exploded_rows(
    batches: Batches,
) -> Iterator[tuple[list[pa.Array], pa.Array, np.ndarray]]:
    """Regroup exploded rows, yielding each array's head fields, the flattened items and the array offsets.

    A broadcast join keeps each array's rows contiguous and ordered, so no shuffle or sort is needed.
    Head fields arrive as separate columns because a struct is slow to serialize to Python even when null.
    """
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        if len(buffer) >= _BATCHES_PER_CHUNK and len(
            starts := np.flatnonzero(batch["position"].to_numpy() == 0)
        ):
            yield _batches_to_lists([*buffer, batch.slice(0, starts[-1])])
            buffer, batch = [], batch.slice(starts[-1])
        buffer.append(batch)
    if buffer:
        yield _batches_to_lists(buffer)


def _batches_to_lists(
    batches: list[pa.RecordBatch],
) -> tuple[list[pa.Array], pa.Array, np.ndarray]:
    rows = pa.concat_batches(batches)
    positions = rows["position"].to_numpy()
    offsets = np.append(np.flatnonzero(positions == 0), len(positions))
    if not np.array_equal(
        positions, concat_ranges(np.zeros(len(offsets) - 1, np.int64), np.diff(offsets))
    ):
        raise RuntimeError("The rows of a list arrived out of order.")
    head_columns = [
        column.take(offsets[:-1])
        for column in rows.drop_columns(["position", "item"]).columns
    ]
    return head_columns, rows["item"], offsets


def _concat_item_bytes(items: pa.Array, offsets: np.ndarray) -> list[bytes]:
    """Concatenate the bytes of the items in each offset range."""
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, items.cast(pa.binary())), b""
    ).to_pylist()


@frees_memory
def _build_partial_encodings(batches: Batches) -> Iterator[pa.RecordBatch]:
    compressor = ZstdCompressor()
    for head_columns, packed_ids, offsets in _regroup_exploded_rows(batches):
        doc_keys = pa.StructArray.from_arrays(head_columns, ["id", "version"])
        partial_encodings = [
            compressor.compress(ids) for ids in _concat_item_bytes(packed_ids, offsets)
        ]
        yield pa.record_batch(
            [doc_keys, pa.array(partial_encodings, pa.binary())], names=["doc", "draft"]
        )


@frees_memory
def _fill_missing_token_ids(
    gap: np.unsignedinteger, batches: Batches
) -> Iterator[pa.RecordBatch]:
    decompressor = ZstdDecompressor()
    for batch in rebatch_by_bytes(batches, "draft"):
        partial_encodings = [
            np.frombuffer(decompressor.decompress(encoding), gap.dtype)
            for encoding in batch["draft"].to_pylist()
        ]
        partial_ids = np.concatenate(
            partial_encodings, dtype=np.int32, casting="unsafe"
        )
        missing_ids = batch["ids"].flatten()
        token_counts = np.ones(len(partial_ids), np.int32)
        token_counts[partial_ids == gap] = (
            pc.binary_length(missing_ids).to_numpy() // gap.itemsize
        )
        ids = np.repeat(partial_ids, token_counts)
        (missing_id_bytes,) = _concat_item_bytes(
            missing_ids, np.array([0, len(missing_ids)])
        )
        ids[ids == gap] = np.frombuffer(missing_id_bytes, gap.dtype)
        offsets = lengths_to_offsets(token_counts)[
            lengths_to_offsets(
                np.array([len(encoding) for encoding in partial_encodings])
            )
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc"].field("id"),
                "ids": pa.ListArray.from_arrays(offsets, ids),
            }
        )


@frees_memory
def _concat_pieces(names: list[str], batches: Batches) -> Iterator[pa.RecordBatch]:
    for head_columns, fragments, offsets in _regroup_exploded_rows(batches):
        non_null_offsets = lengths_to_offsets(
            fragments.is_valid().to_numpy(zero_copy_only=False)
        )[offsets]
        yield pa.record_batch(
            [*head_columns, join_words(fragments.drop_null(), non_null_offsets)],
            names=[*names, "text"],
        )
