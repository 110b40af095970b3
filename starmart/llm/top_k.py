"""Exact top-k search using the three-phase uniform threshold algorithm (Cao and Wang, 2004).

Vector dimensions are split into slices. For each query, every slice ranks all candidates by partial
inner product, and a candidate's full score is the sum of its partial scores.

1. Each task emits its local top-k per slice. Their k-th best full score is a safe cutoff.
2. The cutoff is broadcast. A full score can reach it only if at least one partial score reaches
   ``cutoff / slices``, so tasks emit only those entries.
3. A join computes the full scores of the remaining candidates, and the top k are kept.

Queries are processed in blocks of bounded size, and only one block and its cutoffs are broadcast at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.batches import Batches
from starmart.llm.corpus import settle, working_tables
from starmart.runtime import union_all

_ENTRY_SCHEMA = "query bigint, slice bigint, candidate bigint, partial bigint"
_MISSING_SCORE = np.iinfo(np.int64).min
_NO_CUTOFF = (_MISSING_SCORE + 1, 0)
_SCORES_PER_BATCH = 1 << 21


def quantize(vector: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any component is null or non-finite."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    slices: int = 2,
    queries_per_block: int = 16384,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the
    smaller id, and a query never matches its own id. With fewer than ``k`` candidates, all are returned.
    Rows with a null id, vector or component are dropped. Exact duplicates count once, different
    vectors with the same id count separately, and short vectors are zero-padded. If either input is
    empty, so is the result. Raises ``ValueError`` if the scores could overflow 64 bits.

    ``slices`` and ``queries_per_block`` don't affect the result.
    """
    if min(k, slices, queries_per_block) < 1:
        raise ValueError("k, slices and queries_per_block must be positive.")
    with working_tables(queries.sparkSession) as materialize:
        query_df = materialize(
            _filter_valid_vectors(queries).selectExpr(
                "*", "monotonically_increasing_id() AS query"
            )
        )
        # Among identical vectors, only the k smallest ids can rank. Keep one more in case a self-match is excluded.
        pruned_df = _top_n_per_group(
            _filter_valid_vectors(candidates), ["vector"], [F.col("vec_id")], k + 1
        )
        candidate_df = materialize(
            pruned_df.selectExpr(
                "vec_id", "vector", "monotonically_increasing_id() AS candidate"
            )
        )
        num_queries, query_dim, query_max_abs = _compute_vector_stats(query_df)
        _, candidate_dim, candidate_max_abs = _compute_vector_stats(candidate_df)
        dim = max(query_dim, candidate_dim, slices)
        if slices * dim * query_max_abs * candidate_max_abs >= 2**63:
            raise ValueError(
                "The vectors' components are too large for exact 64-bit scores."
            )
        padded = F.expr(f"concat(vector, array_repeat(0L, {dim} - size(vector)))")
        query_df, candidate_df = query_df.withColumn(
            "vector", padded
        ), candidate_df.withColumn("vector", padded)
        num_blocks = max(math.ceil(num_queries / queries_per_block), 1)
        return union_all(
            _search_query_block(
                query_df.filter(f"pmod(xxhash64(query), {num_blocks}) = {block}"),
                candidate_df,
                dim,
                k,
                slices,
            )
            for block in range(num_blocks)
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr(
        "CAST(vec_id AS bigint) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    return typed_df.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    ).distinct()


def _compute_vector_stats(df: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum absolute component value."""
    max_abs_sql = "max(greatest(double(array_max(vector)), -double(array_min(vector))))"
    return df.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 0)", f"coalesce({max_abs_sql}, 0)"
    ).first()


def _top_n_per_group(
    df: DataFrame, partition_by: list[str], order_by: list[Column], n: int
) -> DataFrame:
    ranked_df = df.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by)),
    )
    return ranked_df.filter(F.col("rank") <= n)


@contextmanager
def _scoped_broadcast(sc: SparkContext, value: object) -> Iterator[Broadcast]:
    """Broadcast ``value`` and destroy it on exit, so broadcasts from completed blocks don't accumulate."""
    shared = sc.broadcast(value)
    try:
        yield shared
    finally:
        shared.destroy()


def _search_query_block(
    query_df: DataFrame, candidate_df: DataFrame, dim: int, k: int, slices: int
) -> DataFrame:
    """Run all three phases for one block of queries and materialize the result."""
    sc = query_df.sparkSession.sparkContext
    query_table = query_df.toArrow()
    query_keys = query_table["query"].to_numpy()
    query_matrix = (
        query_table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dim)
    )

    def score_and_rank(entries_df: DataFrame) -> DataFrame:
        query_lookup_df = F.broadcast(
            query_df.selectExpr("query", "vec_id AS query_id", "vector AS query_vector")
        )
        pairs_df = (
            entries_df.select("query", "candidate")
            .distinct()
            .join(candidate_df, "candidate")
            .join(query_lookup_df, "query")
        )
        score_sql = "aggregate(zip_with(vector, query_vector, (x, y) -> x * y), 0L, (total, x) -> total + x) AS score"
        scored_df = pairs_df.selectExpr("query", "query_id", "vec_id", score_sql)
        return _top_n_per_group(
            scored_df, ["query"], [F.desc("score"), F.col("vec_id")], k
        )

    with _scoped_broadcast(
        sc, (query_keys, query_table["vec_id"].to_numpy(), query_matrix)
    ) as shared:
        # Any k entries give a safe cutoff, but scoring a few more per slice gives a much tighter one.
        local_top_k_df = candidate_df.mapInArrow(
            partial(_select_local_top_k, shared, slices, k), _ENTRY_SCHEMA
        )
        initial_top_k_df = score_and_rank(
            _top_n_per_group(
                local_top_k_df, ["query", "slice"], [F.desc("partial")], 8 * k
            )
        )
        cutoff_by_query = {
            row.query: (row.score, row.vec_id)
            for row in initial_top_k_df.filter(F.col("rank") == k).collect()
        }
        cutoffs = np.array(
            [cutoff_by_query.get(key, _NO_CUTOFF) for key in query_keys.tolist()],
            np.int64,
        ).reshape(-1, 2)
        with _scoped_broadcast(sc, cutoffs) as broadcast_cutoffs:
            entries_df = candidate_df.mapInArrow(
                partial(_filter_above_cutoff, shared, broadcast_cutoffs, slices),
                _ENTRY_SCHEMA,
            )
            return settle(
                score_and_rank(entries_df).select("query_id", "rank", "vec_id", "score")
            )


def _compute_partial_scores(
    shared: Broadcast, slices: int, batches: Batches
) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Yield partial scores per slice and candidate chunk: one row per query, ``_MISSING_SCORE`` for self-matches."""
    _, query_ids, queries = shared.value
    chunk_size = max(_SCORES_PER_BATCH // max(len(queries), 1), 1)
    for chunk in (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, batch.num_rows, chunk_size)
    ):
        vectors = chunk["vector"].flatten().to_numpy().reshape(chunk.num_rows, -1)
        is_self_match = query_ids[:, None] == chunk["vec_id"].to_numpy()
        # Floating-point products are much faster, and exact while every sum stays below 2^53.
        score_bound = (
            queries.shape[1]
            * float(np.abs(queries).max(initial=0))
            * float(np.abs(vectors).max())
        )
        dtype = np.float64 if score_bound < 2**53 else np.int64
        for slice_idx, columns in enumerate(
            np.array_split(np.arange(queries.shape[1]), slices)
        ):
            scores = (
                queries[:, columns].astype(dtype) @ vectors[:, columns].astype(dtype).T
            ).astype(np.int64)
            scores[is_self_match] = _MISSING_SCORE
            yield slice_idx, chunk, scores


def _select_local_top_k(
    shared: Broadcast, slices: int, k: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Phase 1: yield this partition's top ``k`` entries per query and slice."""
    query_keys = shared.value[0]
    top_scores = np.full((slices, len(query_keys), k), _MISSING_SCORE)
    top_candidates = np.zeros_like(top_scores)
    for slice_idx, chunk, scores in _compute_partial_scores(shared, slices, batches):
        merged_scores = np.hstack([top_scores[slice_idx], scores])
        candidates = np.hstack(
            [
                top_candidates[slice_idx],
                np.broadcast_to(chunk["candidate"].to_numpy(), scores.shape),
            ]
        )
        top_indices = np.argpartition(merged_scores, -k, axis=1)[:, -k:]
        top_scores[slice_idx], top_candidates[slice_idx] = np.take_along_axis(
            merged_scores, top_indices, 1
        ), np.take_along_axis(candidates, top_indices, 1)
    has_score = top_scores != _MISSING_SCORE
    slice_indices, query_indices, _ = np.nonzero(has_score)
    yield _build_entry_batch(
        query_keys[query_indices],
        slice_indices,
        top_candidates[has_score],
        top_scores[has_score],
    )


def _filter_above_cutoff(
    shared: Broadcast, cutoffs: Broadcast, slices: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Phase 2: yield entries above the per-slice threshold, or equal to it with an id that could win the tie."""
    threshold = cutoffs.value[:, :1] // slices
    cutoff_id = cutoffs.value[:, 1:]
    for slice_idx, chunk, scores in _compute_partial_scores(shared, slices, batches):
        rows, columns = np.nonzero(
            (scores > threshold)
            | (scores == threshold) & (chunk["vec_id"].to_numpy() <= cutoff_id)
        )
        candidates = chunk["candidate"].to_numpy()[columns]
        yield _build_entry_batch(
            shared.value[0][rows],
            np.full(len(rows), slice_idx),
            candidates,
            scores[rows, columns],
        )


def _build_entry_batch(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        list(columns), names=["query", "slice", "candidate", "partial"]
    )
