from __future__ import annotations

import re
from fractions import Fraction
from functools import cache
from itertools import combinations
from random import Random

import pytest
import regex

from starmart.llm import lines
from starmart.llm.lines import LineDedupConfig, dedup_lines
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_corpus,
    replace_random_words,
    find_connected_components,
    sort_rows,
    generate_text,
    words,
)


@cache
def edit_distance(left: tuple, right: tuple) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_word != right_word),
                )
            )
    return row[-1]


def brute_force_deduplicate_lines(
    rows: list[tuple], config: LineDedupConfig
) -> list[tuple]:
    def normalize(line: str) -> tuple[str, ...]:
        return tuple(regex.findall(r"[\p{L}\p{N}\p{M}]+", line.upper()))

    distinct_lines = list(
        dict.fromkeys(normalize(line) for _, text in rows for line in text.split("\n"))
    )
    max_edit_ratio = 1 - Fraction(str(config.min_similarity))

    def is_near_duplicate(i: int, j: int) -> bool:
        a, b = distinct_lines[i], distinct_lines[j]
        return edit_distance(a, b) <= max_edit_ratio * max(len(a), len(b))

    pairs = (
        pair
        for pair in combinations(range(len(distinct_lines)), 2)
        if is_near_duplicate(*pair)
    )
    cluster_by_line = dict(
        zip(distinct_lines, find_connected_components(len(distinct_lines), pairs))
    )
    seen_clusters = set()
    results = []
    for doc_id, text in rows:
        retained_lines = []
        for line in text.split("\n"):
            if (
                not normalize(line)
                or cluster_by_line[normalize(line)] not in seen_clusters
            ):
                retained_lines.append(line)
            seen_clusters.add(cluster_by_line[normalize(line)])
        results.append((doc_id, "\n".join(retained_lines)))
    return sort_rows(results)


def make_near_duplicate_groups() -> list[tuple]:
    """Build documents with near-duplicate lines. Two base lines differ only in word order, so their parities match."""
    rng = Random(3)
    base_lines = [words(1, 30), words(1, 30)[::-1], words(2, 12), words(3, 40)]
    variants = [
        " ".join(
            replace_random_words(
                rng.choice(base_lines), rng, rng.choice([0, 1, 1, 2, 4])
            )
        )
        for _ in range(240)
    ]
    variants += [generate_text(n, rng.randint(1, 30)) for n in range(100, 160)] + [
        "",
        "---",
        "}",
    ] * 4
    rng.shuffle(variants)
    return [
        (doc_id, "\n".join(variants[3 * doc_id : 3 * doc_id + 3]))
        for doc_id in range(len(variants) // 3)
    ]


@pytest.mark.parametrize("matching", [LineDedupConfig(), LineDedupConfig(crowded=1)])
def test_dedup_matches_brute_force_without_python_udfs(spark, stored_plans, matching):
    deduped_df = dedup_lines(make_corpus(spark, make_near_duplicate_groups()), matching)
    assert sort_rows(
        deduped_df.select("doc_id", "text").collect()
    ) == brute_force_deduplicate_lines(make_near_duplicate_groups(), matching)
    assert stored_plans and not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", "".join(stored_plans)
    )


def test_removes_lines_at_max_edit_distance_and_keeps_lines_beyond_it(spark):
    rows = []
    for size in [*range(4, 42), 97]:
        line, edit_positions = words(size, size), range(2, size // 5 * 5, 5)
        with_substitutions = [
            "changed" if n in edit_positions else word for n, word in enumerate(line)
        ]
        with_deletions = [
            word for n, word in enumerate(line) if n not in edit_positions
        ]
        with_insertions = [
            f"added {word}" if n % 4 == 3 else word for n, word in enumerate(line)
        ]
        over_max_distance = [
            "other" if n <= size // 5 else word for n, word in enumerate(line)
        ]
        rows.append(
            (
                size,
                [
                    " ".join(variant)
                    for variant in (
                        line,
                        over_max_distance,
                        with_substitutions,
                        with_deletions,
                        with_insertions,
                    )
                ],
            )
        )
    deduped_df = dedup_lines(
        make_corpus(
            spark, [(doc_id, "\n".join(doc_lines)) for doc_id, doc_lines in rows]
        )
    )
    expected = [(doc_id, "\n".join(doc_lines[:2])) for doc_id, doc_lines in rows]
    assert sort_rows(deduped_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    ("min_similarity", "vocabulary"), [(0.4, 60), (0.5, 16), (0.7, 4), (0.8, 3), (1, 2)]
)
def test_dedup_matches_brute_force_with_small_vocabulary(
    spark, min_similarity, vocabulary
):
    rng = Random(5)
    config = LineDedupConfig(min_similarity)
    rows = [
        (n, " ".join(rng.choices(words(7, vocabulary), k=rng.randint(1, 12))))
        for n in range(150)
    ]
    deduped_df = dedup_lines(make_corpus(spark, rows), config)
    assert sort_rows(
        deduped_df.select("doc_id", "text").collect()
    ) == brute_force_deduplicate_lines(rows, config)


def test_handles_edge_case_rows_and_large_cluster(spark, monkeypatch):
    comparison_counts = []
    original_verify = lines._verified

    def verify_spy(pairs_df, *args):
        comparison_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(lines, "_verified", verify_spy)
    rng, long_line = Random(4), words(5, 30000)
    variants = [
        (100 + n, " ".join(replace_random_words(words(6, 400), rng, 1)))
        for n in range(300)
    ]
    rows = [
        (1, "Hello, Straße!\n\n***\nhello   STRASSE\nlast one"),
        (2, "  HELLO strasse.\r\n***\nwithout id"),
        (3, "last one"),
        (None, "Without id"),
        (4, None),
        (5, ""),
        *[(6, "twice\nlast one")] * 2,
        (6, "another text"),
        (7, " ".join(long_line)),
        (8, " ".join(["inserted", *replace_random_words(long_line, rng, 20)])),
    ]
    deduped_df = dedup_lines(make_corpus(spark, [*rows, *variants]))
    assert deduped_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_lines",
        "n_lines_removed",
    ]
    assert sort_rows(
        deduped_df.select("doc_id", "text", "n_lines", "n_lines_removed").collect()
    ) == sort_rows(
        [
            (1, "Hello, Straße!\n\n***\nlast one", 5, 1),
            (2, "***", 3, 2),
            (3, "", 1, 1),
            (None, "Without id", 1, 0),
            (4, None, 0, 0),
            (5, "", 0, 0),
            *[(6, "twice", 2, 1)] * 2,
            (6, "another text", 1, 0),
            (7, " ".join(long_line), 1, 0),
            (8, "", 1, 1),
            (*variants[0], 1, 0),
            *((doc_id, "", 1, 1) for doc_id, _ in variants[1:]),
        ]
    )
    assert sum(comparison_counts) < 15 * len(variants)


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_corpus(spark, [])).collect() == []


def test_large_cluster_is_not_replicated_per_small_cluster_in_join_input(
    spark, monkeypatch
):
    join_input_counts = []
    original_skew_join = lines.skew_join

    def skew_join_spy(left_df, right_df, on, how="inner"):
        if on == ["shingle", "rival"]:
            join_input_counts.append(left_df.count())
        return original_skew_join(left_df, right_df, on, how)

    monkeypatch.setattr(lines, "skew_join", skew_join_spy)
    lines_df = spark.range(1004).selectExpr("struct(id) AS line", "id AS place")
    bucket_members_df = lines_df.selectExpr(
        "line", "7L AS shingle", "9 AS rank", "if(place = 1003, 10, 9) AS needs"
    )
    components_df = spark.range(1, 1000).selectExpr("id AS node", "0L AS root")
    pairs_df = lines._across_families(
        bucket_members_df, lines_df, components_df, ["shingle"], lambda df: df
    )
    assert pairs_df.count() == 3 * 1000 + 3
    assert join_input_counts == [6]


def make_lines_with_shared_passage(
    num_lines: int, unique_word_counts: range
) -> list[tuple]:
    """Build lines of unique words with a shared 40-word passage inserted at a random position."""
    rng, rows = Random(8), []
    for doc_id in range(num_lines):
        unique_words = [
            f"own{doc_id}x{position}"
            for position in range(rng.choice(unique_word_counts))
        ]
        offset = rng.randint(0, len(unique_words))
        rows.append(
            (
                doc_id,
                " ".join(
                    [*unique_words[:offset], *words(8, 40), *unique_words[offset:]]
                ),
            )
        )
    return rows


def test_shared_passage_alone_produces_no_candidate_pairs(spark, monkeypatch):
    pair_counts = []
    original_generate_pairs = lines._across_families

    def generate_pairs_spy(*args):
        pairs_df = original_generate_pairs(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(lines, "_across_families", generate_pairs_spy)
    rows = make_lines_with_shared_passage(200, range(20, 30))
    assert sort_rows(
        dedup_lines(make_corpus(spark, rows)).select("doc_id", "text").collect()
    ) == sort_rows(rows)
    assert pair_counts == [0]


def test_dedup_matches_brute_force_for_shared_passages_near_threshold(spark):
    rows = make_lines_with_shared_passage(70, range(6, 14))
    expected = brute_force_deduplicate_lines(rows, LineDedupConfig())
    assert 10 < sum(text == "" for _, text in expected) < 60
    assert (
        sort_rows(
            dedup_lines(make_corpus(spark, rows)).select("doc_id", "text").collect()
        )
        == expected
    )


def test_minority_cluster_in_bucket_needs_few_comparisons_per_line(spark, monkeypatch):
    comparison_counts = []
    original_verify = lines._verified

    def verify_spy(pairs_df, *args):
        comparison_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    def make_passage_row(doc_id: int, num_unique_words: int, repeats: int = 1) -> tuple:
        return doc_id, " ".join(
            [
                *(f"own{doc_id}x{position}" for position in range(num_unique_words)),
                *words(8, 40) * repeats,
            ]
        )

    monkeypatch.setattr(lines, "_verified", verify_spy)
    cluster_rows = [make_passage_row(doc_id, 1 + doc_id % 10) for doc_id in range(150)]
    unrelated_rows = [
        *(make_passage_row(doc_id, 20 + doc_id % 20) for doc_id in range(150, 1500)),
        make_passage_row(1500, 1, repeats=2),
    ]
    deduped_df = dedup_lines(make_corpus(spark, [*cluster_rows, *unrelated_rows]))
    expected = [
        cluster_rows[0],
        *((doc_id, "") for doc_id, _ in cluster_rows[1:]),
        *unrelated_rows,
    ]
    assert sort_rows(deduped_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )
    assert sum(comparison_counts) < 5 * len(cluster_rows)


def test_prunes_long_lines_with_low_word_overlap_without_full_edit_distance(
    spark, monkeypatch
):
    original_chunked_distance = lines._distance_in_pieces

    def fail_unless_short_chunk(chunk_size):
        return (
            original_chunked_distance(chunk_size)
            if chunk_size == lines._SHORT_PIECE
            else "int(raise_error(string(one.id)))"
        )

    monkeypatch.setattr(lines, "_distance_in_pieces", fail_unless_short_chunk)
    tokenized_df = spark.range(2).selectExpr(
        "struct(id, 4000 AS size) AS line",
        "id AS place",
        "concat(array_repeat(7, 3000), array_repeat(int(id), 1000)) AS words",
    )
    pairs_df = spark.range(1).selectExpr(
        "struct(id, 4000 AS size) AS one", "struct(id + 1 AS id, 4000 AS size) AS other"
    )
    assert (
        lines._verified(
            pairs_df, lines._encode_words_as_chars(tokenized_df), LineDedupConfig()
        ).collect()
        == []
    )
