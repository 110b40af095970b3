"""Gap-weighted subsequence kernel (Lodhi et al., 2002) between words and a set of landmarks.

Two words are similar if they share three-character subsequences. A subsequence may have gaps, and its
weight decays with each skipped character, so "stxupid" and "stupd" stay close to "stupid". Both word
boundaries count as characters. At most two characters are skipped in total, which keeps the cost linear
in word length. The kernel is normalised and raised to a power to suppress chance similarities.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.batches import lengths_to_offsets, concat_ranges

# Allowed offsets of a subsequence's second and third characters from its first.
_SUBSEQUENCE_OFFSETS = ((1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4))

# Each occurrence is packed into one integer for sorting: word index, three UTF-16 code units, skip count.
_SUBSEQUENCE_BITS, _SKIP_BITS = 48, 2
_WORDS_PER_BATCH = 2048

# Small enough for a block of the kernel matrix to fit in the CPU cache.
_ROWS_PER_BATCH = 128


class SubsequenceKernel:
    """Kernel against landmarks, backed by an inverted index of their subsequences. Words must not contain spaces."""

    def __init__(self, landmarks: Sequence[str], decay: float = 0.8, degree: int = 3):
        self.landmarks = list(landmarks)
        self._decay = decay
        self._degree = degree
        landmark_ids, subsequences, weights = self._features(self.landmarks)
        order = np.argsort(subsequences, kind="stable")
        self._subsequences, counts = np.unique(subsequences, return_counts=True)
        self._postings = lengths_to_offsets(counts)
        self._owners = landmark_ids[order]
        self._weights = weights[order]

    def rows(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the kernel matrix in row blocks, with one row per word and one column per landmark."""
        index_keys = pa.array(self._subsequences)
        for start in range(0, len(words), _WORDS_PER_BATCH):
            batch = words[start : start + _WORDS_PER_BATCH]
            word_ids, subsequences, weights = self._features(batch)
            feature_ids = pc.index_in(subsequences, index_keys).fill_null(-1).to_numpy()
            matched = np.flatnonzero(feature_ids >= 0)
            word_ids = word_ids[matched]
            feature_ids = feature_ids[matched]
            weights = weights[matched]
            for row_start in range(0, len(batch), _ROWS_PER_BATCH):
                block = slice(
                    *np.searchsorted(word_ids, [row_start, row_start + _ROWS_PER_BATCH])
                )
                n_rows = min(_ROWS_PER_BATCH, len(batch) - row_start)
                yield self._matrix(
                    n_rows,
                    word_ids[block] - row_start,
                    feature_ids[block],
                    weights[block],
                )

    def nystrom_map(self) -> np.ndarray:
        """Return the projection from kernel rows to features whose inner products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.vstack(list(self.rows(self.landmarks))).astype(np.float64)
        )
        above_tolerance = eigenvalues > 1e-5
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])

    def _matrix(
        self,
        n_rows: int,
        row_ids: np.ndarray,
        feature_ids: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Multiply sparse rows by the landmark vectors, using each feature's posting list."""
        n_cols = len(self.landmarks)
        posting_starts = self._postings[feature_ids]
        counts = self._postings[feature_ids + 1] - posting_starts
        postings = concat_ranges(posting_starts, counts)
        flat_indices = np.repeat(row_ids * n_cols, counts) + self._owners[postings]
        cosines = np.bincount(
            flat_indices,
            np.repeat(weights, counts) * self._weights[postings],
            n_rows * n_cols,
        )
        return reduce(np.multiply, [cosines.astype(np.float32)] * self._degree).reshape(
            n_rows, n_cols
        )

    def _features(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalised feature vectors in sparse COO form: word index, subsequence and weight."""
        if len(words) >> (64 - _SUBSEQUENCE_BITS - _SKIP_BITS):
            raise ValueError("Too many landmarks.")
        code_units = np.frombuffer(
            "  ".join(["", *words, ""])[1:-1].encode("utf-16-le"), "<u2"
        ).astype(np.uint64)
        # Each word is padded with its own leading and trailing space.
        unit_word_ids = (np.cumsum(code_units == ord(" "), dtype=np.uint64) - 1) // 2
        first_bits = (
            unit_word_ids << _SUBSEQUENCE_BITS | code_units << 32
        ) << _SKIP_BITS
        second_bits = code_units << 16 + _SKIP_BITS
        third_bits = code_units << _SKIP_BITS
        occurrences = []
        for second, third in _SUBSEQUENCE_OFFSETS:
            codes = (
                first_bits[:-third]
                | second_bits[second : second - third]
                | third_bits[third:]
                | third - 2
            )
            occurrences.append(codes[unit_word_ids[:-third] == unit_word_ids[third:]])
        sorted_codes = np.sort(np.concatenate(occurrences))
        keys = sorted_codes >> _SKIP_BITS
        skip_counts = sorted_codes.view(np.int64) & (1 << _SKIP_BITS) - 1
        is_first = np.ones(len(keys), bool)
        is_first[1:] = keys[1:] != keys[:-1]
        weights = np.bincount(
            np.cumsum(is_first),
            (self._decay ** np.arange(1 << _SKIP_BITS))[skip_counts],
        )[1:]
        keys = keys[is_first]
        word_ids = (keys >> _SUBSEQUENCE_BITS).view(np.int64)
        norms = np.sqrt(np.bincount(word_ids, weights**2))
        return word_ids, keys & (1 << _SUBSEQUENCE_BITS) - 1, weights / norms[word_ids]
