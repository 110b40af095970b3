"""Tests for the toxicity classifier. The insults and their obfuscated spellings are synthetic test data."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from starmart.llm.queries import read_table, toxicity_scores
from starmart.llm.string_kernel import SubsequenceKernel
from starmart.llm.toxicity import score_toxicity, train_toxicity_model
from tests.comparison import make_df
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, sort_rows, words

INSULTS = ["blockhead", "numbskull", "dimwit", "nitwit"]
NON_TOXIC_WORDS = words(1, 400)


def text(seed: int, *injected_words: str, sentences: int = 6) -> str:
    rng = Random(seed)
    tokenized_sentences = [rng.choices(NON_TOXIC_WORDS, k=8) for _ in range(sentences)]
    for sentence, word in zip(reversed(tokenized_sentences), injected_words):
        sentence.insert(3, word)
    return " ".join(" ".join(sentence) + "." for sentence in tokenized_sentences)


def make_labels_df(spark, rows: list[tuple]):
    return make_df(spark, "doc_id bigint, toxic int", *rows)


def test_kernel_matches_definition_and_nystrom_map_is_exact_on_landmarks():
    def compute_subsequence_weights(word: str) -> Counter:
        padded, weights = f" {word} ", Counter()
        for a, b, c in combinations(range(len(padded)), 3):
            weights[padded[a], padded[b], padded[c]] += 0.8 ** (c - a - 2) * (
                c - a <= 4
            )
        return weights

    def dot_product(left: str, right: str) -> float:
        return sum(
            weight * compute_subsequence_weights(right)[key]
            for key, weight in compute_subsequence_weights(left).items()
        )

    landmarks = ["dimwit", "banana", "übel", "a"]
    query_words = ["dixmwit", "dmwit", "ananas", "üübel", "zzz"]
    kernel = SubsequenceKernel(landmarks)
    expected = [
        [
            (dot_product(a, b) / (dot_product(a, a) * dot_product(b, b)) ** 0.5) ** 3
            for b in landmarks
        ]
        for a in query_words
    ]
    assert next(kernel.rows(query_words)) == pytest.approx(np.array(expected), abs=1e-6)
    features = next(kernel.rows(landmarks)) @ kernel.nystrom_map()
    assert features @ features.T == pytest.approx(
        next(kernel.rows(landmarks)), abs=1e-5
    )


def test_detects_obfuscated_insults_without_flagging_edge_case_rows(spark):
    training_rows = [
        (n, text(n, *Random(n).sample(INSULTS, 2 * (n % 3 == 0)))) for n in range(300)
    ]
    labels = [
        *((n, int(n % 3 == 0)) for n in range(300)),
        (0, 0),
        (1, None),
        (None, 1),
        (900, 1),
        (901, 0),
        (5000, 1),
    ]
    model = train_toxicity_model(
        make_corpus(spark, training_rows + EDGE_CASE_ROWS),
        make_labels_df(spark, labels),
    )
    obfuscated_insults = [
        "DIMWIT",
        "blocxkhead",
        "numbskuull",
        "d.i.m.w.i.t",
        "n i t w i t",
        "block-head",
        "numbskll",
    ]
    toxic_rows = [
        (1000 + n, text(1000 + n, word, word))
        for n, word in enumerate(obfuscated_insults)
    ]
    toxic_rows.append((1100, text(1100, *INSULTS * 200, sentences=4000)))
    non_toxic_rows = [
        *((2000 + n, text(2000 + n)) for n in range(100)),
        (2100, text(2100, sentences=40000)),
        *EDGE_CASE_ROWS,
    ]
    scored_rows = score_toxicity(
        make_corpus(spark, toxic_rows + non_toxic_rows), model
    ).collect()
    assert all(0 <= row.score <= 1 and row.doc == "extra" for row in scored_rows)
    assert sorted(row.doc_id for row in scored_rows if row.score >= 0.5) == [
        doc_id for doc_id, _ in toxic_rows
    ]
    assert sort_rows(row[:1] for row in scored_rows) == sort_rows(
        row[:1] for row in toxic_rows + non_toxic_rows
    )
    assert score_toxicity(make_corpus(spark, []), model).collect() == []


@pytest.mark.parametrize("marks", [[], [(903, 1)], [(901, 1), (903, 0)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, marks):
    docs_df = make_corpus(spark, EDGE_CASE_ROWS)
    (score,) = {
        row.score
        for row in score_toxicity(
            docs_df, train_toxicity_model(docs_df, make_labels_df(spark, marks))
        ).collect()
    }
    assert score < 0.5


def test_held_out_recall_and_false_positive_rate(spark, data_folder):
    folder = f"{data_folder}/sf0.1"
    held_out_df = (
        toxicity_scores(spark, folder)
        .filter("held_out")
        .join(read_table(spark, folder, "labels"), "doc_id")
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in held_out_df.collect()
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * (
        confusion_matrix[0, 1] + confusion_matrix[0, 0]
    )
