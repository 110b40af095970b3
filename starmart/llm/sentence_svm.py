"""Sentence-level support vector machine (SVM) with a subsequence kernel and Nyström landmarks.

The kernel of two sentences is the sum of the subsequence kernel over all pairs of their distinct
words. Landmarks are single words, so a sentence's margin is a sum over its words, and scoring a
corpus evaluates the kernel only once per distinct word.

Labels apply to whole texts, and most sentences in a toxic text are non-toxic. As in
multiple-instance learning (Andrews et al., 2002), the top-scoring sentences of a toxic text are
labelled positive, and any sentence of a non-toxic text is negative. Candidates are scored by word
statistics in the first pass and by the SVM itself in the second.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.batches import block_bounds, group_ids_from_starts
from starmart.llm.sentences import TokenizedSentences
from starmart.llm.string_kernel import SubsequenceKernel

_BASELINE_SUSPICION = 0.75
_CANDIDATES_PER_TEXT = 2
_STEM_LENGTHS = (4, 5, 6, 7, None)
_WORD_CACHE_SIZE = 400_000


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. A sentence's margin is ``bias`` plus its word scores; ``head`` holds text-level weights."""

    kernel: SubsequenceKernel
    landmark_weights: np.ndarray
    bias: float
    head: np.ndarray

    @classmethod
    def harmless(cls) -> ToxicityModel:
        """Return an untrained model that gives every text the same low score."""
        return cls(
            SubsequenceKernel([]), np.zeros(0), -1.0, np.array([0.0, 0.0, 0.0, -1.0])
        )

    def word_values(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's contribution to a sentence's margin."""
        return np.concatenate(
            [
                np.zeros(0),
                *(rows @ self.landmark_weights for rows in self.kernel.rows(words)),
            ]
        )

    def evidence(self, texts: pa.Array, word_cache: dict[str, float]) -> np.ndarray:
        """Compute each text's features: maximum, total and per-word sentence toxicity, then maximum margin.

        ``word_cache`` is updated with word scores, so the kernel is evaluated only for uncached words.
        """
        blocks = (
            self._evidence(TokenizedSentences.of(texts[start:end]), word_cache)
            for start, end in block_bounds(texts)
        )
        return np.vstack([np.zeros((0, 4)), *blocks])

    def scores(self, texts: pa.Array, word_cache: dict[str, float]) -> np.ndarray:
        """Return a toxicity score from 0 to 1 for each text, with the decision threshold at 0.5."""
        features = self.evidence(texts, word_cache)
        # Use the maximum margin to break ties between texts that have no toxic sentence.
        return (
            1
            + np.tanh(
                features[:, :-1] @ self.head[:-1]
                + self.head[-1]
                + 0.01 * np.tanh(features[:, -1])
            )
        ) / 2

    def _evidence(
        self, sentences: TokenizedSentences, word_cache: dict[str, float]
    ) -> np.ndarray:
        word_scores = np.array(list(map(word_cache.get, sentences.words)), float)
        is_uncached = np.isnan(word_scores)
        word_scores[is_uncached] = self.word_values(sentences.words[is_uncached])
        if len(word_cache) < _WORD_CACHE_SIZE:
            word_cache.update(
                zip(sentences.words[is_uncached], word_scores[is_uncached].tolist())
            )
        margins = sentences.sums(word_scores) + self.bias
        text_starts = sentences.text_offsets[:-1]
        toxicity = np.clip(margins + 0.5, 0, 1)
        max_toxicity = np.maximum.reduceat(toxicity, text_starts)
        total_toxicity = np.add.reduceat(toxicity, text_starts)
        per_word = np.tanh(100 * total_toxicity / np.diff(sentences.text_token_offsets))
        return np.column_stack(
            [
                max_toxicity,
                np.tanh(total_toxicity / 2),
                per_word,
                np.maximum.reduceat(margins, text_starts),
            ]
        )


def fit(
    texts: pa.Array, is_toxic: np.ndarray, max_landmarks: int, seed: int = 0
) -> ToxicityModel:
    """Fit a model to texts and boolean labels. Return an untrained model unless both classes contain words.

    Half of the non-toxic texts are held out from the sentence SVM, so the text-level head is fitted
    to false positives as they occur in unseen texts.
    """
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel.harmless()
    rng = np.random.default_rng(seed)
    is_train = is_toxic | (np.cumsum(~is_toxic) % 2 == 1)
    sentences = TokenizedSentences.of(texts.filter(is_train))
    model = _fit_sentence_model(
        sentences,
        is_toxic[is_train],
        _compute_stem_precision(sentences, is_toxic[is_train]),
        max_landmarks,
        rng,
    )
    model = _fit_sentence_model(
        sentences,
        is_toxic[is_train],
        model.word_values(sentences.words),
        max_landmarks,
        rng,
    )
    if not model.kernel.landmarks:
        return model
    return replace(
        model,
        head=fit_linear_svm(model.evidence(texts, {})[:, :-1], is_toxic, cost=1.0),
    )


def fit_linear_svm(
    features: np.ndarray, is_positive: np.ndarray, cost: float
) -> np.ndarray:
    """Minimise the squared hinge loss with damped Newton steps and return the weights followed by the bias."""
    signed_features = np.column_stack(
        [features, np.ones(len(features), features.dtype)]
    )
    signed_features[~is_positive] *= -1

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + cost
            * np.square(
                np.maximum(
                    1 - signed_features @ weights.astype(signed_features.dtype), 0
                )
            ).sum()
        )

    weights = np.zeros(signed_features.shape[1])
    while True:
        support = signed_features[
            signed_features @ weights.astype(signed_features.dtype) < 1
        ]
        newton_weights = np.linalg.solve(
            support.T @ support + np.eye(len(weights)) / cost,
            support.sum(axis=0, dtype=float),
        )
        best_weights = min(
            (
                weights + (newton_weights - weights) / 2**halvings
                for halvings in range(5)
            ),
            key=loss,
        )
        if loss(best_weights) > 0.999 * loss(weights):
            return min(best_weights, weights, key=loss)
        weights = best_weights


def _compute_stem_precision(
    sentences: TokenizedSentences, is_toxic: np.ndarray
) -> np.ndarray:
    """Return each word's highest stem precision (the toxic fraction of texts with the stem), smoothed for rare stems."""
    token_text_ids = group_ids_from_starts(
        sentences.text_token_offsets[:-1], len(sentences.tokens)
    )
    words = pa.array(sentences.words, pa.string())
    max_precision = np.zeros(len(sentences.words))
    for length in _STEM_LENGTHS:
        word_stems = (
            pc.utf8_slice_codeunits(words, 0, length)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
        pairs = np.sort(word_stems[sentences.tokens] * len(is_toxic) + token_text_ids)
        stem_ids, text_ids = np.divmod(
            pairs[np.diff(pairs, prepend=-1) > 0], len(is_toxic)
        )
        max_precision = np.maximum(
            max_precision,
            (np.bincount(stem_ids, is_toxic[text_ids]) / (np.bincount(stem_ids) + 3))[
                word_stems
            ],
        )
    return max_precision


def _find_candidate_positions(
    sentences: TokenizedSentences, word_scores: np.ndarray
) -> np.ndarray:
    """Return the token positions of each text's top-scoring words."""
    is_word = (sentences.words != "")[sentences.tokens]
    sort_keys = np.where(is_word, -word_scores[sentences.tokens], np.inf)
    text_bounds = pairwise(sentences.text_token_offsets)
    positions = np.concatenate(
        [
            start
            + np.argsort(sort_keys[start:end], kind="stable")[:_CANDIDATES_PER_TEXT]
            for start, end in text_bounds
        ]
    )
    return positions[is_word[positions]]


def _fit_sentence_model(
    sentences: TokenizedSentences,
    is_toxic: np.ndarray,
    word_scores: np.ndarray,
    max_landmarks: int,
    rng: np.random.Generator,
) -> ToxicityModel:
    """Train on the sentences containing candidate words from both classes, plus random non-toxic sentences.

    Each positive example is augmented with a copy that has a random letter inserted into its candidate word.
    """
    candidates = _find_candidate_positions(sentences, word_scores)
    in_toxic_text = is_toxic[
        np.searchsorted(sentences.text_token_offsets, candidates, side="right") - 1
    ]
    candidate_scores = word_scores[sentences.tokens[candidates]]
    # Labels may be noisy, so a candidate is positive only if it outscores most candidates from non-toxic texts.
    threshold = (
        np.inf
        if in_toxic_text.all()
        else np.quantile(candidate_scores[~in_toxic_text], _BASELINE_SUSPICION)
    )
    positives = candidates[in_toxic_text & (candidate_scores > threshold)]
    hard_negatives = candidates[~in_toxic_text]
    if not len(positives):
        return ToxicityModel.harmless()

    non_toxic_positions = np.flatnonzero(
        np.repeat(~is_toxic, np.diff(sentences.text_token_offsets))
    )
    negatives = np.concatenate(
        [hard_negatives, rng.choice(non_toxic_positions, 2 * len(hard_negatives))]
    )
    examples = [_get_sentence_at(sentences, position) for position in positives]
    examples += [
        _get_sentence_at(sentences, position, disguise=rng) for position in positives
    ]
    examples += [_get_sentence_at(sentences, position) for position in negatives]

    landmark_words = _rank_words_by_frequency(sentences, positives)[
        : max_landmarks * 2 // 3
    ] + _rank_words_by_frequency(sentences, hard_negatives)
    kernel = SubsequenceKernel(list(dict.fromkeys(landmark_words))[:max_landmarks])
    projection = kernel.nystrom_map()
    features = _compute_sentence_kernel(kernel, examples) @ projection.astype(
        np.float32
    )
    weights = fit_linear_svm(
        features, np.arange(len(examples)) < 2 * len(positives), cost=1.0
    )
    return ToxicityModel(
        kernel, projection @ weights[:-1], weights[-1], ToxicityModel.harmless().head
    )


def _get_sentence_at(
    sentences: TokenizedSentences,
    position: int,
    disguise: np.random.Generator | None = None,
) -> list[str]:
    end_idx = np.searchsorted(sentences.sentence_offsets, position, side="right")
    start, end = sentences.sentence_offsets[end_idx - 1 : end_idx + 1]
    words = sentences.words[sentences.tokens[start:end]].tolist()
    if disguise is not None:
        word = words[position - start]
        insert_at = disguise.integers(1, max(len(word), 2))
        words[position - start] = (
            word[:insert_at]
            + ascii_lowercase[disguise.integers(len(ascii_lowercase))]
            + word[insert_at:]
        )
    return words


def _rank_words_by_frequency(
    sentences: TokenizedSentences, positions: np.ndarray
) -> list[str]:
    tokens, counts = np.unique(sentences.tokens[positions], return_counts=True)
    return sentences.words[tokens[np.argsort(-counts, kind="stable")]].tolist()


def _compute_sentence_kernel(
    kernel: SubsequenceKernel, examples: list[list[str]]
) -> np.ndarray:
    """Compute the kernel matrix between sentences and landmarks."""
    words = [word for example in examples for word in example]
    encoded = pa.array(words, pa.string()).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    order = np.argsort(word_ids, kind="stable")
    example_ids = np.repeat(np.arange(len(examples)), list(map(len, examples)))[order]
    word_ids = word_ids[order]
    sums = np.zeros((len(examples), len(kernel.landmarks)), np.float32)
    offset = 0
    for rows in kernel.rows(encoded.dictionary.to_pylist()):
        occurrences = slice(
            *np.searchsorted(
                word_ids, np.array([offset, offset + len(rows)], word_ids.dtype)
            )
        )
        for example_id, word_id in zip(
            example_ids[occurrences].tolist(), word_ids[occurrences].tolist()
        ):
            sums[example_id] += rows[word_id - offset]
        offset += len(rows)
    return sums
