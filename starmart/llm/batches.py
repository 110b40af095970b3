"""Helpers for tasks that stream Arrow batches in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

BLOCK_BYTES = 2 << 20


def frees_memory(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Decorate a task to release unused Arrow memory to the OS when it finishes.

    Spark keeps idle Python workers alive. Their allocators would otherwise retain their peak memory
    on top of the next stage's heap.
    """

    @wraps(task)
    def wrapper(*args: object) -> Iterator:
        yield from task(*args)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return wrapper


def block_bounds(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[int, int]]:
    """Return the (start, end) indices of consecutive blocks, each at most ``block_bytes`` plus one text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    block_ids = (np.cumsum(lengths) - lengths) // block_bytes
    return pairwise(
        [*np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist(), len(texts)]
    )


def rebatch_by_bytes(
    batches: Batches, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding up to roughly ``BLOCK_BYTES`` of ``column`` each."""
    for batch in batches:
        for start, end in block_bounds(batch[column]):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by ``keys`` so that no group spans two batches.

    Yields each batch with the start indices of its groups. The caller must limit the group size.
    """
    pending = None
    for batch in batches:
        if not batch.num_rows:
            continue
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        group_starts = _find_group_starts(combined, keys)
        if len(group_starts) > 1:
            yield combined.slice(0, group_starts[-1]), group_starts[:-1]
        pending = combined.slice(group_starts[-1])
    if pending is not None:
        yield pending, np.zeros(1, np.int64)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return a flat word array with per-text offsets."""
    token_lists = pc.ascii_split_whitespace(texts)
    words = token_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_word),
        lengths_to_offsets(is_word)[
            lengths_to_offsets(token_lists.value_lengths().to_numpy())
        ],
    )


def join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Join the words in each range of ``offsets`` into a space-separated string."""
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, words.cast(pa.string())), " "
    )


def group_ids_from_starts(group_starts: np.ndarray, num_rows: int) -> np.ndarray:
    """Return each row's group id, given the start index of each group."""
    return np.repeat(
        np.arange(len(group_starts)), np.diff(group_starts, append=num_rows)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def _find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    is_group_start = np.zeros(batch.num_rows, bool)
    is_group_start[0] = True
    for key in keys:
        previous = batch[key][:-1]
        current = batch[key][1:]
        key_changed = pc.coalesce(
            pc.not_equal(previous, current),
            pc.xor(previous.is_null(), current.is_null()),
        )
        is_group_start[1:] |= key_changed.to_numpy(zero_copy_only=False)
    return np.flatnonzero(is_group_start)
