from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from starmart.llm.queries import nearest_vectors
from starmart.llm.queries_sql import NEAREST_VECTORS
from starmart.llm.top_k import quantize, top_k
from tests.comparison import make_df
from tests.llm.corpora import sort_rows, run_sql


def make_vectors_df(spark, rows: list[tuple]):
    return make_df(spark, "vec_id bigint, vector array<bigint>", *rows).withColumns(
        {"query": F.lit(0), "rank": F.lit(0)}
    )


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    def get_valid_vectors(rows: list[tuple]) -> set[tuple]:
        return {
            (vec_id, tuple(vector))
            for vec_id, vector in rows
            if vec_id is not None and vector is not None and None not in vector
        }

    results = []
    for query_id, query in get_valid_vectors(queries):
        ranked_candidates = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in get_valid_vectors(candidates)
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(ranked_candidates[:k], 1)
        ]
    return sort_rows(results)


@pytest.mark.parametrize(
    ("slices", "queries_per_block", "peak"), [(2, 1000, 3), (3, 40, 10**8)]
)
def test_results_match_brute_force(spark, slices, queries_per_block, peak):
    rng = Random(slices)
    rows = [(n, [rng.randint(-peak, peak) for _ in range(7)]) for n in range(-20, 200)]
    rows += [(n, [peak] * 7) for n in range(200, 300)]
    edge_case_rows = [
        (300, [0] * 7),
        (301, []),
        (302, [1, -2]),
        (303, None),
        (304, [1, None]),
        (None, [9] * 7),
        *rows[:3],
    ]
    queries = rows[::7] + edge_case_rows
    candidates = rows + edge_case_rows
    actual_df = top_k(
        make_vectors_df(spark, queries),
        make_vectors_df(spark, candidates),
        5,
        slices,
        queries_per_block,
    )
    assert sort_rows(actual_df.collect()) == brute_force_top_k(queries, candidates, 5)


def test_returns_all_candidates_when_fewer_than_k(spark):
    rows = [(-1, [1, 2]), (0, [-3, -4]), (1, [5, 6])]
    actual_df = top_k(
        make_vectors_df(spark, rows), make_vectors_df(spark, rows), slices=1
    )
    assert sort_rows(actual_df.collect()) == brute_force_top_k(rows, rows, 5)


def test_empty_queries_or_candidates_return_no_rows(spark):
    assert (
        top_k(make_vectors_df(spark, []), make_vectors_df(spark, [(1, [1])])).collect()
        == []
    )
    assert (
        top_k(make_vectors_df(spark, [(1, [1])]), make_vectors_df(spark, [])).collect()
        == []
    )


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    arrays = ["0.999F, -0.001F", "1F, NULL", "float('nan')", "float('-inf')"]
    row = (
        spark.range(1)
        .select(*(quantize(F.expr(f"array({values})")) for values in arrays))
        .first()
    )
    assert list(row) == [[255, -1], None, None, None]


def test_matches_reference_sql_on_sample_embeddings(spark, sample_folder):
    assert sort_rows(nearest_vectors(spark, sample_folder).collect()) == run_sql(
        sample_folder, NEAREST_VECTORS
    )
