from __future__ import annotations

import re
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from starmart.llm.hamming_join import find_spanning_edges
from starmart.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from starmart.llm.pigeonhole import pigeonhole_masks
from tests.comparison import make_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    replace_random_words,
    find_connected_components,
    sort_rows,
    generate_text,
    words,
)

ALL_BITS = 2**64 - 1


def fingerprint(text: str | None) -> int:
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def cluster_by_hamming_distance(
    fingerprints: list[int], max_distance: int
) -> list[int]:
    pairs = combinations(range(len(fingerprints)), 2)
    edges = (
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) & ALL_BITS).bit_count() <= max_distance
    )
    return find_connected_components(len(fingerprints), edges)


@pytest.mark.parametrize(("blocks", "unit"), [(4, 1), (5, 1), (7, 2)])
def test_at_least_one_mask_excludes_any_three_flipped_bits(blocks, unit):
    masks = pigeonhole_masks(blocks, 3, unit)
    bit_flips = map(sum, combinations([1 << bit for bit in range(64)], 3))
    assert all(
        any(not mask & flipped_bits for mask in masks) for flipped_bits in bit_flips
    )


@pytest.mark.parametrize(("distance", "tile_size"), [(3, 1024), (3, 16), (5, 1024)])
def test_spanning_edge_components_match_brute_force(spark, distance, tile_size):
    rng = Random(1)
    values = [rng.getrandbits(64) for _ in range(20)] + [0, ALL_BITS]
    for _ in range(500):
        base_value = rng.choice(values[-3:] + values[:2])
        values.append(
            base_value
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    signed_values = sorted({value - 2**64 * (value >> 63) for value in values})
    edges = find_spanning_edges(
        make_df(spark, "fingerprint bigint", *zip(signed_values)), distance, tile_size
    ).collect()
    assert find_connected_components(
        len(signed_values), (map(signed_values.index, edge) for edge in edges)
    ) == cluster_by_hamming_distance(signed_values, distance)


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    fingerprints = [
        sum(bits) for bits in combinations([1 << bit for bit in range(63)], 2)
    ]
    edge_count = find_spanning_edges(
        make_df(spark, "fingerprint bigint", *zip(fingerprints)), 3
    ).count()
    assert len(fingerprints) - 1 <= edge_count < 10 * len(fingerprints)


def test_groups_match_brute_force(spark):
    rng = Random(2)
    texts = [
        " ".join(replace_random_words(words(n % 4, 300), rng, n % 5)) for n in range(60)
    ]
    texts += [
        "Two\x0bWORDS",
        "two words",
        "É a b",
        "é a b",
        "a b c",
        "a b c d",
        generate_text(9, 70000),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (None, "two words")]
    fingerprints = [fingerprint(text) for _, text in rows]
    group_ids = cluster_by_hamming_distance(fingerprints, 3)
    member_ids = [
        [
            row[0]
            for row, row_group_id in zip(rows, group_ids)
            if row_group_id == group_id and row[0] is not None
        ]
        for group_id in group_ids
    ]
    expected = [
        (row[0], value, min(ids, default=None))
        for row, value, ids in zip(rows, fingerprints, member_ids)
    ]
    actual = find_near_duplicate_groups(make_corpus(spark, rows)).collect()
    assert sort_rows(
        (row.doc_id, row.fingerprint & ALL_BITS, row.component_id) for row in actual
    ) == sort_rows(expected)


def test_keeps_one_row_per_near_duplicate_group(spark):
    deduplicated_df = drop_near_duplicates(
        make_corpus(
            spark, [(7, "a b c"), (None, "A b c"), (5, "a  B c"), *EDGE_CASE_ROWS]
        )
    )
    expected_df = make_corpus(
        spark,
        [(5, "a  B c"), (900, None), (903, "alone"), (903, "other"), (None, "no id")],
    )
    assert deduplicated_df.columns == expected_df.columns and sort_rows(
        deduplicated_df.collect()
    ) == sort_rows(expected_df.collect())


def test_empty_corpus_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_corpus(spark, [])).collect() == []
