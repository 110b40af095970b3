from __future__ import annotations

import re
from itertools import groupby
from random import Random

import pytest

from starmart.llm.queries import unrepeated_passages
from starmart.llm.queries_sql import UNREPEATED_PASSAGES
from starmart.llm.substrings import dedup_substrings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    replace_random_words,
    sort_rows,
    generate_text,
    run_sql,
    words,
)


def brute_force_deduplicate_substrings(
    rows: list[tuple], min_words: int
) -> list[tuple]:
    tokenized_docs = [
        (doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows
    ]
    ngrams_by_doc = [
        [
            tuple(tokens[start : start + min_words])
            for start in range(len(tokens) - min_words + 1)
        ]
        for _, tokens in tokenized_docs
    ]
    min_doc_ids = {}
    for (doc_id, _), ngrams in zip(tokenized_docs, ngrams_by_doc):
        if doc_id is not None:
            min_doc_ids |= {
                ngram: min(doc_id, min_doc_ids.get(ngram, doc_id)) for ngram in ngrams
            }
    results = []
    for (doc_id, tokens), ngrams in zip(tokenized_docs, ngrams_by_doc):
        duplicate_starts = [
            start
            for start, ngram in enumerate(ngrams)
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(min_words)
        }
        removed_spans = [
            list(span)
            for is_removed, span in groupby(
                range(len(tokens)), removed_positions.__contains__
            )
            if is_removed
        ]
        deduplicated_text = " ".join(
            token
            for position, token in enumerate(tokens)
            if position not in removed_positions
        )
        results.append(
            (
                doc_id,
                deduplicated_text,
                len(tokens),
                len(removed_positions),
                [(span[0], span[-1] + 1) for span in removed_spans],
            )
        )
    return sort_rows(results)


def make_overlapping_rows() -> list[tuple]:
    rng, passage = Random(1), words(1, 60)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(80)]
    texts += [
        " ".join(
            [*words(n, n % 7), *replace_random_words(passage, rng, n % 3)[n % 11 :]]
        )
        for n in range(2, 60)
    ]
    texts += [
        f"{generate_text(n, 5)}\x0b{generate_text(99, length)}\r\n{generate_text(n, 3)}"
        for n, length in [(70, 12), (71, 13)]
    ]
    texts += [
        generate_text(99, 14),
        generate_text(99, 14).upper(),
        generate_text(99, 14).replace(" ", " "),
        generate_text(99, 14).replace(" ", "\x1c"),
    ]
    texts += [
        f"{generate_text(80, 20)} " * 3,
        "la " * 400,
        "la " * 13,
        generate_text(81, 20000),
        generate_text(81, 300),
    ]
    rows = list(zip(rng.sample(range(-100, 800), len(texts)), texts))
    return [
        *rows,
        *EDGE_CASE_ROWS,
        (None, generate_text(81, 50)),
        *[(950, generate_text(82, 30))] * 2,
        (950, generate_text(82, 40)),
        *rows[90:95],
    ]


@pytest.mark.parametrize(
    ("min_words", "anchor_words", "seeds_per_meeting"),
    [(13, 5, 1024), (13, 3, 2), (4, 5, 8)],
)
def test_substring_deduplication_matches_brute_force(
    spark, min_words, anchor_words, seeds_per_meeting
):
    rows = make_overlapping_rows()
    actual = dedup_substrings(
        make_corpus(spark, rows), min_words, anchor_words, seeds_per_meeting
    ).collect()
    assert sort_rows(
        (*row[:4], list(map(tuple, row.repeats))) for row in actual
    ) == brute_force_deduplicate_substrings(rows, min_words)


def test_empty_corpus_returns_no_rows(spark):
    assert dedup_substrings(make_corpus(spark, [])).collect() == []


def test_matches_reference_sql_on_sample_corpus(spark, sample_folder):
    assert sort_rows(unrepeated_passages(spark, sample_folder).collect()) == run_sql(
        sample_folder, UNREPEATED_PASSAGES
    )
