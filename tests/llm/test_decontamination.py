from __future__ import annotations

import math
import re

import pytest

from starmart.llm import decontamination
from starmart.llm.decontamination import decontaminate, detect_contamination
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    generate_text,
    words,
)


def find_contaminated_docs(spark, docs: list[tuple], items: list[tuple]) -> dict:
    results = detect_contamination(
        make_corpus(spark, docs).repartition(2), make_corpus(spark, items, "item_id")
    ).collect()
    assert sort_rows((row.doc_id,) for row in results) == sort_rows(
        row[:1] for row in docs
    )
    return {
        row.doc_id: (row.item_ids, row.similarity)
        for row in results
        if row.contaminated
    }


def test_detects_exact_copies_across_lengths_and_offsets_without_python_udfs(
    spark, stored_plans
):
    items = [
        (length, generate_text(length, length)) for length in [*range(5, 66), 127, 200]
    ]
    docs = [
        (
            100 * length + offset,
            f"{generate_text(-1000 - offset, offset)} {text} {generate_text(2000, offset % 2 * 9)}",
        )
        for length, text in items
        for offset in range(17)
    ]
    assert find_contaminated_docs(spark, docs, items) == {
        doc_id: ([doc_id // 100], 1.0) for doc_id, _ in docs
    }
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", "".join(stored_plans)
    )
    (scan_plan,) = (plan for plan in stored_plans if "collect_set(hit" in plan)
    # Documents must be tokenized only once, without re-evaluating the expression in a filter.
    assert len(re.findall(r"\bregexp_extract_all\(", scan_plan)) == 1


def test_detects_all_copies_with_single_word_substitution(spark):
    items = [(length, words(length, length)) for length in [*range(31, 41), 54]]
    edited_copies = [
        (
            length,
            [
                *words(-1000 - offset, offset),
                *item[:position],
                f"changed{offset}",
                *item[position + 1 :],
            ],
        )
        for length, item in items
        for position in range(length)
        for offset in range(8)
    ]
    docs = [
        (doc_id, " ".join(tokens)) for doc_id, (_, tokens) in enumerate(edited_copies)
    ]
    matches = find_contaminated_docs(
        spark, docs, [(length, " ".join(item)) for length, item in items]
    )
    assert len(matches) == len(edited_copies)
    assert all(
        item_ids == [edited_copies[doc_id][0]]
        for doc_id, (item_ids, _) in matches.items()
    )


def test_weighted_similarity_flags_edited_copies_without_false_positives(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(decontamination, "_MAX_BROADCAST_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    item = words(1, 54)
    template = generate_text(2, 44)
    items = [
        (1, " ".join(item)),
        (2, " ".join(item)),
        (3, "Straße eins zwei drei vier"),
        (4, None),
        (5, "alone"),
    ]
    items += [(10 + n, f"{template} {generate_text(10 + n, 6)}") for n in range(8)]
    docs = [
        (1, f"{generate_text(3, 30000)} " + "!!\n".join(item).upper()),
        (2, "STRASSE, EINS (ZWEI) DREI-VIER"),
        (3, " ".join(reversed(item))),
        (4, " ".join(item[:40])),
        (5, f"{template} {generate_text(4, 6)}"),
        (6, f"{template} {generate_text(10, 5)}"),
        *(
            (
                100 + n,
                " ".join([*words(n + 50, n), *item[:n], "changed", *item[n + 1 :]]),
            )
            for n in range(4, 50)
        ),
        *EDGE_CASE_ROWS,
    ]
    matches = find_contaminated_docs(spark, docs, items)
    edited_matches = [
        matches.pop(doc_id) for doc_id in range(104, 150) if doc_id in matches
    ]
    assert len(edited_matches) >= 0.9 * 46 and all(
        match == ([1, 2], pytest.approx(45 / 50)) for match in edited_matches
    )
    template_weight = 40 * math.log1p(10 / 8)
    unique_weight = math.log1p(10)
    assert matches == {
        1: ([1, 2], 1.0),
        2: ([3], 1.0),
        6: (
            [10],
            pytest.approx(
                (template_weight + 5 * unique_weight)
                / (template_weight + 6 * unique_weight)
            ),
        ),
    }


def test_long_line_matches_parent_items_without_changing_weights(spark):
    first_line_words = words(1, 38)
    second_line = generate_text(2, 13)
    short_line = generate_text(3, 12)
    shared_line = generate_text(4, 14)
    trailing_lines = [generate_text(n, 12) for n in range(10, 14)]
    items = [
        (1, f"{' '.join(first_line_words)}\r\n{second_line}\n\n{short_line}"),
        (2, "\n".join([shared_line, *trailing_lines])),
        (3, f"why\n{shared_line}"),
    ]
    docs = [
        (
            1,
            f"{generate_text(5, 7)} {' '.join(first_line_words)} {generate_text(6, 7)}",
        ),
        (2, " ".join([*first_line_words[:20], "changed", *first_line_words[21:]])),
        (3, second_line),
        (4, short_line),
        (5, " ".join(first_line_words[:25])),
        (6, shared_line),
        (
            7,
            " ".join(
                [
                    *shared_line.split()[:7],
                    "changed",
                    *shared_line.split()[8:],
                    *trailing_lines,
                ]
            ),
        ),
    ]
    shared_weight = math.log1p(3 / 2)
    unique_weight = math.log1p(3)
    assert find_contaminated_docs(spark, docs, items) == {
        1: ([1], 1.0),
        2: ([1], pytest.approx(29 / 34)),
        3: ([1], 1.0),
        6: ([2, 3], 1.0),
        7: (
            [2],
            pytest.approx(
                (5 * shared_weight + 48 * unique_weight)
                / (10 * shared_weight + 48 * unique_weight)
            ),
        ),
    }


def test_decontaminate_preserves_clean_rows(spark):
    docs_df = make_corpus(
        spark,
        [*EDGE_CASE_ROWS, (903, generate_text(1, 20)), (None, generate_text(1, 30))],
    )
    clean_df = decontaminate(
        docs_df, make_corpus(spark, [(None, generate_text(1, 20))], "item_id")
    )
    assert clean_df.columns == docs_df.columns and sort_rows(
        clean_df.collect()
    ) == sort_rows(make_corpus(spark, EDGE_CASE_ROWS).collect())


def test_empty_inputs_return_no_matches(spark):
    assert find_contaminated_docs(spark, [(1, generate_text(1, 20))], []) == {}
    assert find_contaminated_docs(spark, [], [(1, generate_text(1, 20))]) == {}
