"""Exact substring deduplication across documents, using seed-and-extend matching.

1. Winnowing (Schleimer et al., 2003) selects as an anchor the word n-gram with the smallest hash
   in every window of the minimum match length. Identical windows select the same anchor, so no
   duplicate is missed, even though only about a fifth of all positions are shuffled.
2. Seeds are occurrences of anchors shared by multiple documents. Each seed carries its surrounding
   words and is bucketed by anchor. The ``meeting`` column holds the bucket id.
3. A seed's matches with earlier documents are extended left and right, word by word, and those that
   reach the minimum length are kept. For each window around its anchor, a seed is compared with
   the earliest candidate only, so the work is linear in the number of seeds.
4. Overlapping matches in a document are merged into maximal duplicate spans, which are removed.

To handle skew, the seeds of a frequent anchor are salted across many tasks. The earliest occurrences
of each window within each task are then compared across tasks in a second, much smaller pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starmart.llm.batches import (
    Batches,
    group_ids_from_starts,
    join_words,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    rebatch_by_bytes,
    rebatch_by_group,
)
from starmart.llm.corpus import DOC_FIELD, select_keyed_texts, settle, working_tables
from starmart.operators.joins import skew_join

_SEED_SCHEMA = f"{DOC_FIELD}, position bigint, meeting bigint, context string"
_MATCH_SCHEMA = f"{DOC_FIELD}, position bigint, start bigint, end bigint, unmatched array<bigint>, context string"
_CLEANED_SCHEMA = "doc_id bigint, text string, n_words bigint, n_removed bigint, repeats array<struct<start: bigint, end: bigint>>"

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class _WindowConfig:
    """Window and anchor lengths, in words. A seed's context covers every window that contains its anchor."""

    window: int
    anchor: int

    @property
    def reach(self) -> int:
        return self.window - self.anchor

    @property
    def context(self) -> int:
        return self.window + self.reach


def dedup_substrings(
    docs: DataFrame,
    min_words: int = 13,
    anchor_words: int = 5,
    seeds_per_meeting: int = 1024,
) -> DataFrame:
    """Remove every span of at least ``min_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared verbatim, always against the original input. Each
    output row has ``doc_id``, ``text`` (the remaining words joined by single spaces), ``n_words``,
    ``n_removed`` and ``repeats``, the maximal removed spans as zero-based, half-open word ranges.

    Null text is treated as empty, and texts are never truncated. Duplicates within a document or between
    rows with the same id are kept, so duplicate rows get the same result. Rows with a null id are
    excluded from matching. Other columns are ignored, and empty input gives empty output.
    ``anchor_words`` and ``seeds_per_meeting`` (the target bucket size) don't affect the result.
    """
    if min(min_words, anchor_words, seeds_per_meeting) < 1:
        raise ValueError(
            "min_words, anchor_words and seeds_per_meeting must be positive."
        )
    config = _WindowConfig(min_words, min(anchor_words, min_words))
    texts = select_keyed_texts(docs)
    with working_tables(docs.sparkSession) as materialize:
        texts_with_seeds = texts.join(
            _find_seeds(texts, config, seeds_per_meeting), "doc"
        )
        first_pass = materialize(
            _extend_seeds(
                texts_with_seeds.mapInArrow(
                    partial(_extract_seed_contexts, config), _SEED_SCHEMA
                ),
                config,
            )
        )
        window_sql = f"slice(split(context, ' '), int(window) + 1, {config.window})"
        unmatched_seeds = first_pass.selectExpr(
            "doc", "position", "context", "explode(unmatched) AS window"
        ).selectExpr(
            "doc",
            "position",
            f"{_bucket_id_sql(window_sql, salted='false')} AS meeting",
            "context",
        )
        matches = first_pass.union(_extend_seeds(unmatched_seeds, config)).filter(
            "start < end"
        )
        matches_by_doc = settle(
            matches.groupBy("doc").agg(
                F.expr("collect_set(struct(start, end)) AS matches")
            )
        )
    return texts.join(matches_by_doc, "doc", "left").mapInArrow(
        _remove_matched_spans, _CLEANED_SCHEMA
    )


def _bucket_id_sql(key: str, salted: str) -> str:
    """Build the SQL for a seed's bucket id. Odd ids mark salted buckets, which hold a subset of an anchor's seeds."""
    return f"shiftleft(xxhash64({key}), 1) | bigint({salted})"


def _find_seeds(
    texts: DataFrame, config: _WindowConfig, seeds_per_bucket: int
) -> DataFrame:
    """Collect, per document, the position and bucket id of each anchor that also occurs under another document id."""
    with working_tables(texts.sparkSession) as materialize:
        texts_with_id = texts.filter("doc.id IS NOT NULL")
        anchors = materialize(
            texts_with_id.mapInArrow(
                partial(_select_anchors, config),
                f"{DOC_FIELD}, position bigint, anchor bigint",
            )
        )
        # Capping the salt count at sqrt(count) balances the bucket sizes of the first and second passes.
        n_salts = F.expr(
            f"ceil(count(*) / greatest({seeds_per_bucket}, sqrt(count(*)))) AS salts"
        )
        anchor_stats = anchors.groupBy("anchor").agg(
            n_salts, F.expr("min(doc.id) < max(doc.id) AS shared")
        )
        seeds = skew_join(
            anchors, materialize(anchor_stats.filter("shared").drop("shared")), "anchor"
        )
        bucket_sql = _bucket_id_sql(
            "anchor, pmod(xxhash64(doc, position), salts)", salted="salts > 1"
        )
        seeds_agg = F.expr(
            f"collect_set(struct(position, {bucket_sql} AS meeting)) AS seeds"
        )
        return settle(seeds.groupBy("doc").agg(seeds_agg))


def _extend_seeds(seeds: DataFrame, config: _WindowConfig) -> DataFrame:
    partitioned = seeds.repartition("meeting").sortWithinPartitions("meeting", "doc.id")
    return partitioned.mapInArrow(partial(_extend_seed_batches, config), _MATCH_SCHEMA)


def _select_anchors(
    config: _WindowConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        words, offsets = split_words(batch["text"])
        window_starts = concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - config.window + 1, 0)
        )
        if not len(window_starts):
            continue
        ngram_hashes = _hash_ngrams(_hash_words(words), config.anchor)
        # Pack the position into the low bits, so the minimum breaks hash ties by leftmost position.
        sort_keys = ngram_hashes >> 32 << 32 | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        window_minima = reduce(
            np.minimum, _iter_shifted_slices(sort_keys, config.reach + 1)
        )
        anchor_positions = (window_minima[window_starts] & 0xFFFFFFFF).astype(np.int64)
        anchor_positions = anchor_positions[np.diff(anchor_positions, prepend=-1) > 0]
        row_ids = np.searchsorted(offsets, anchor_positions, side="right") - 1
        columns = [
            batch["doc"].take(row_ids),
            anchor_positions - offsets[row_ids],
            ngram_hashes[anchor_positions].view(np.int64),
        ]
        yield pa.record_batch(columns, names=["doc", "position", "anchor"])


def _extract_seed_contexts(
    config: _WindowConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Emit one row per seed with its surrounding words, padded with empty strings beyond the document's bounds."""
    for batch in rebatch_by_bytes(batches):
        words, offsets = split_words(batch["text"])
        row_ids = np.repeat(
            np.arange(batch.num_rows), batch["seeds"].value_lengths().to_numpy()
        )
        positions, bucket_ids = batch["seeds"].flatten().flatten()
        word_indices = (offsets[row_ids] + positions.to_numpy())[:, None] + np.arange(
            -config.reach, config.window
        )
        out_of_bounds = (word_indices < offsets[row_ids, None]) | (
            word_indices >= offsets[row_ids + 1, None]
        )
        context_words = words.take(
            pa.array(word_indices.ravel(), mask=out_of_bounds.ravel())
        ).fill_null("")
        contexts = join_words(
            context_words, np.arange(len(row_ids) + 1) * config.context
        )
        yield pa.record_batch(
            [batch["doc"].take(row_ids), positions, bucket_ids, contexts],
            names=["doc", "position", "meeting", "context"],
        )


def _extend_seed_batches(
    config: _WindowConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Emit the span covered by each seed's matches and, for salted seeds, the windows unmatched in their bucket."""
    for seeds, group_starts in rebatch_by_group(batches, ["meeting"]):
        encoded = pc.split_pattern(seeds["context"], " ").flatten().dictionary_encode()
        word_ids = encoded.indices.to_numpy().reshape(-1, config.context)
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[word_ids]
        group_ids = group_ids_from_starts(group_starts, seeds.num_rows).astype(
            np.uint64
        )
        signatures = (
            _hash_ngrams(_hash_words(encoded).reshape(word_ids.shape).T, config.window)
            + group_ids
        )
        doc_ids = seeds["doc"].field("id").to_numpy()

        max_left, max_right = np.zeros((2, seeds.num_rows), np.int64)
        unmatched = reduce(
            np.logical_and, _iter_shifted_slices(is_word.T, config.window)
        ) & (seeds["meeting"].to_numpy() % 2 == 1)
        for window_idx, signature in enumerate(signatures):
            _, first_rows, inverse = np.unique(
                signature, return_index=True, return_inverse=True
            )
            candidates = np.flatnonzero(doc_ids[first_rows[inverse]] < doc_ids)
            is_equal = (
                word_ids[candidates] == word_ids[first_rows[inverse[candidates]]]
            ) & is_word[candidates]
            left_len = _count_leading_true(is_equal[:, : config.reach][:, ::-1])
            right_len = _count_leading_true(is_equal[:, config.reach :])
            meets_min_length = left_len + right_len >= config.window
            matched = candidates[meets_min_length]
            max_left[matched] = np.maximum(
                max_left[matched], left_len[meets_min_length]
            )
            max_right[matched] = np.maximum(
                max_right[matched], right_len[meets_min_length]
            )
            unmatched[window_idx, matched] = False

        positions = seeds["position"].to_numpy()
        n_unmatched = unmatched.sum(axis=0)
        matches = {
            "doc": seeds["doc"],
            "position": positions,
            "start": positions - max_left,
            "end": positions + max_right,
            "unmatched": pa.ListArray.from_arrays(
                lengths_to_offsets(n_unmatched), np.nonzero(unmatched.T)[1]
            ),
            "context": seeds["context"].take(
                pa.array(np.arange(seeds.num_rows), mask=n_unmatched == 0)
            ),
        }
        yield pa.record_batch(matches).filter((max_right > 0) | (n_unmatched > 0))


def _remove_matched_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        words, offsets = split_words(batch["text"])
        doc_starts = np.repeat(
            offsets[:-1], batch["matches"].value_lengths().fill_null(0).to_numpy()
        )
        start_counts, end_counts = (
            np.bincount(doc_starts + boundary.to_numpy(), minlength=len(words) + 1)
            for boundary in batch["matches"].flatten().flatten()
        )
        is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
        removed_offsets = lengths_to_offsets(is_removed)[offsets]
        cleaned = {
            "doc_id": batch["doc"].field("id"),
            "text": join_words(words.filter(~is_removed), offsets - removed_offsets),
            "n_words": np.diff(offsets),
            "n_removed": np.diff(removed_offsets),
            "repeats": _find_removed_spans(is_removed, offsets),
        }
        yield pa.record_batch(cleaned)


def _find_removed_spans(is_removed: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the spans of consecutive removed words in each document."""
    prev_removed = np.append(False, is_removed)
    next_removed = np.append(is_removed, False)
    inside_span = prev_removed & next_removed
    inside_span[offsets] = False
    starts = np.flatnonzero(next_removed & ~inside_span)
    ends = np.flatnonzero(prev_removed & ~inside_span)
    span_offsets = np.searchsorted(starts, offsets)
    doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(span_offsets, spans)


def _hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    return np.fromiter(map(xxh64_intdigest, vocabulary), np.uint64, len(vocabulary))[
        encoded.indices.to_numpy()
    ]


def _iter_shifted_slices(values: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Yield shifted slices, where slice i holds the i-th value of every sliding window of size ``length``."""
    return (values[start : len(values) - length + 1 + start] for start in range(length))


def _hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    return reduce(
        lambda acc, x: (acc ^ acc >> 29) * _HASH_MULTIPLIER + x,
        _iter_shifted_slices(hashes, length),
    )


def _count_leading_true(mask: np.ndarray) -> np.ndarray:
    """Count the true values before the first false value in each row."""
    return np.logical_and.accumulate(mask, axis=1).sum(axis=1)
