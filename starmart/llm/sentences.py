"""Columnar tokenization of texts into sentences of normalised words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.batches import group_ids_from_starts, lengths_to_offsets, split_words

# Minimum number of consecutive single characters treated as one spaced-out word, e.g. "s p a c e d".
_MIN_SPACED_LETTERS = 4


@dataclass(frozen=True)
class TokenizedSentences:
    """``tokens`` index the vocabulary ``words``; the offsets group tokens into sentences and sentences into texts."""

    words: np.ndarray
    tokens: np.ndarray
    sentence_offsets: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedSentences:
        """Split texts at newlines and after ``.``, ``!`` and ``?``. Every text, even an empty one, yields a sentence.

        Words are lower-cased and stripped of non-alphanumerics, so "I.d.i.o.t" becomes "idiot". They are
        deduplicated within each sentence, so repeating a non-toxic word can't inflate its score.
        """
        terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "\n", "")
        raw_words, text_starts = split_words(
            pc.replace_substring(terminated, "\n", " . ")
        )
        encoded = raw_words.dictionary_encode()
        ends_sentence = pc.is_in(
            pc.utf8_slice_codeunits(encoded.dictionary, -1), pa.array([".", "!", "?"])
        )
        cleaned = pc.replace_substring_regex(
            pc.utf8_lower(encoded.dictionary), r"[^\pL\pN]+", ""
        ).dictionary_encode()
        raw_word_ids = encoded.indices.to_numpy()
        words, tokens = _merge_spaced_letters(
            cleaned.dictionary, cleaned.indices.to_numpy()[raw_word_ids]
        )
        sentence_offsets = np.append(
            0,
            np.flatnonzero(ends_sentence.to_numpy(zero_copy_only=False)[raw_word_ids])
            + 1,
        )
        dedup_keys = np.sort(
            group_ids_from_starts(sentence_offsets[:-1], len(tokens)) << 32 | tokens
        )
        is_first = np.diff(dedup_keys, prepend=-1) > 0
        text_offsets = np.searchsorted(sentence_offsets, text_starts)
        return cls(
            words,
            dedup_keys[is_first] & 0xFFFFFFFF,
            lengths_to_offsets(is_first)[sentence_offsets],
            text_offsets,
        )

    @property
    def text_token_offsets(self) -> np.ndarray:
        """Offsets of the text boundaries in ``tokens``."""
        return self.sentence_offsets[self.text_offsets]

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which has one value per vocabulary word, over each sentence."""
        return np.add.reduceat(word_values[self.tokens], self.sentence_offsets[:-1])


def _merge_spaced_letters(
    words: pa.Array, tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace the first token in each run of single characters with the word that the run spells."""
    is_single_char = (pc.utf8_length(words).to_numpy() == 1)[tokens]
    runs = np.flatnonzero(np.diff(is_single_char, prepend=False, append=False)).reshape(
        -1, 2
    )
    runs = runs[runs[:, 1] - runs[:, 0] >= _MIN_SPACED_LETTERS]
    vocabulary = words.to_numpy(zero_copy_only=False)
    merged_words = np.array(
        ["".join(vocabulary[tokens[start:end]]) for start, end in runs], object
    )
    tokens[runs[:, 0]] = len(vocabulary) + np.arange(len(runs))
    return np.concatenate([vocabulary, merged_words]), tokens
