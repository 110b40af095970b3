"""Benchmark decontamination with weighted word shingles, using only DataFrame and SQL functions.

1. Index each item by its highest-weight shingles, keeping enough that the rest cannot reach the
   similarity threshold alone (prefix filtering, Chaudhuri et al., 2006). Long lines within an item
   are also indexed as items.
2. Probe the index with the shingle at every word position of every document.
3. Use each hit to locate where the item would start in the document, then compute the exact
   weighted shingle similarity between that passage and the full item.

Every passage that meets the threshold produces a hit, regardless of where it was edited or of its
case, spacing and punctuation. Shingles are hashed and probed during the scan, so only hits are
shuffled unless the benchmark is too large to broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.corpus import (
    document_key,
    select_keyed_texts,
    settle,
    unique_column_name,
    working_tables,
)
from starmart.llm.words import normalised_words_sql
from starmart.operators.joins import skew_join

_MAX_BROADCAST_BYTES = 64 << 20


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for matching a passage to a benchmark item.

    Similarity is the fraction of the item's total shingle weight contained in the passage. Shingles
    have the IDF weight ``ln(1 + items / items containing the shingle)``, which downweights shared
    boilerplate. Lines with at least ``min_line_words`` words are also compared individually, and a
    matching line counts as a match for its item.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    min_line_words: int = 13

    def __post_init__(self) -> None:
        if self.shingle_words < 3 or not 0 < self.min_similarity <= 1:
            raise ValueError("Need shingle_words >= 3 and 0 < min_similarity <= 1.")


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Flag documents that contain a benchmark item.

    Returns ``doc_id``, ``contaminated``, the highest ``similarity`` (0 if nothing matches) and the
    matching ``item_ids`` in ascending order, for each input row.

    ``benchmark`` must have ``item_id`` and ``text``. Items that are null or shorter than one shingle
    cannot indicate contamination and never match; identical items are all reported. Null or empty
    texts are never flagged, and an empty benchmark flags nothing. Texts are never truncated.
    Duplicate rows and rows with null ids are preserved. Other columns are ignored, and empty input
    produces empty output.
    """
    joined = docs.select(document_key().alias("doc")).join(
        _find_contaminated_docs(docs, benchmark, config), "doc", "left"
    )
    return joined.selectExpr(
        "doc.id AS doc_id",
        "similarity IS NOT NULL AS contaminated",
        "coalesce(similarity, 0) AS similarity",
        "coalesce(item_ids, array()) AS item_ids",
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows flagged by ``detect_contamination`` and return the rest unchanged."""
    join_key = unique_column_name(docs, "doc")
    contaminated_keys = _find_contaminated_docs(docs, benchmark, config).select(
        F.col("doc").alias(join_key)
    )
    return (
        docs.withColumn(join_key, document_key())
        .join(contaminated_keys, join_key, "anti")
        .drop(join_key)
    )


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return ``doc``, ``similarity`` and ``item_ids`` for each contaminated document."""
    texts = select_keyed_texts(docs)
    with working_tables(docs.sparkSession) as materialize:
        tokenized_benchmark = materialize(_tokenize_benchmark(benchmark, config))
        items = materialize(
            tokenized_benchmark.groupBy("item", "words").agg(
                F.bool_or("whole").alias("whole")
            )
        )
        weights = materialize(_weights(items, config))

        index = _broadcast_if_small(
            materialize(_build_shingle_index(items, weights, config)), row_bytes="64"
        )
        matched_shingles = skew_join(_build_probe_shingles(texts, config), index, "key")
        hits = matched_shingles.selectExpr(
            "doc", "struct(item, start - offset AS start, length) AS hit"
        )
        candidates = materialize(
            hits.groupBy("doc").agg(F.collect_set("hit").alias("hits"))
        )

        weights = _broadcast_if_small(
            weights, row_bytes="2 * octet_length(to_json(weights))"
        )
        matches = _score_candidates(texts.join(candidates, "doc"), weights, config)
        matches_by_doc = skew_join(
            matches, tokenized_benchmark.select("item", "item_id"), "item"
        ).groupBy("doc")
        item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
        return settle(
            matches_by_doc.agg(F.max("similarity").alias("similarity"), item_ids)
        )


def _tokenize_benchmark(benchmark: DataFrame, config: ContaminationConfig) -> DataFrame:
    """Tokenize each benchmark item and each of its long lines.

    Returns ``item_id``, ``whole`` (false for a single line), ``words`` and their hash, ``item``.
    """
    lines = benchmark.selectExpr(
        "item_id", r"explode(split(text, '\n')) AS text", "false AS whole"
    )
    texts = benchmark.selectExpr("item_id", "text", "true AS whole").union(lines)
    tokenized = texts.selectExpr(
        "item_id", "whole", f"{normalised_words_sql('text')} AS words"
    )
    meets_min_length = f"size(words) >= {config.shingle_words} AND (whole OR size(words) >= {config.min_line_words})"
    return tokenized.filter(meets_min_length).withColumn("item", F.xxhash64("words"))


def _part(array: str, start: str, end: str) -> str:
    """Build SQL for ``array[start:end]``. Avoids ``slice``, which copies the whole array on each call in a lambda."""
    return f"transform(sequence({start}, {end} - 1), place -> {array}[place])"


def _explode_shingle_keys(tokenized: DataFrame, shingle_size: int) -> DataFrame:
    """Explode ``words`` into one row per shingle, with its ``start`` position and hash ``key``."""
    starts_sql = f"explode(if(size(words) >= {shingle_size}, sequence(0, size(words) - {shingle_size}), NULL)) AS start"
    key_sql = f"xxhash64({', '.join(f'words[start + {offset}]' for offset in range(shingle_size))}) AS key"
    return tokenized.selectExpr("*", starts_sql).selectExpr("*", key_sql)


def _build_probe_shingles(texts: DataFrame, config: ContaminationConfig) -> DataFrame:
    """Return ``doc``, ``start`` and ``key`` for every shingle in each text."""
    tokenized = texts.selectExpr("doc", f"{normalised_words_sql('text')} AS words")
    return _explode_shingle_keys(tokenized, config.shingle_words).select(
        "doc", "start", "key"
    )


def _build_shingle_index(
    items: DataFrame, weights: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Build an inverted index from each shingle key to every item and ``offset`` where it occurs.

    Prefix filtering drops each item's lowest-weight shingles, which together fall below the similarity threshold.
    """
    shingles = weights.selectExpr(
        "item", "total", "explode(weights) AS (shingle, weight)"
    )
    cumulative_share_sql = "sum(weight) OVER (PARTITION BY item ORDER BY weight, xxhash64(shingle)) / total AS share"
    prefix_shingles = shingles.selectExpr(
        "item", "shingle", cumulative_share_sql
    ).filter(F.col("share") >= config.min_similarity)
    shingle_sql = f"array_join({_part('words', 'start', f'start + {config.shingle_words}')}, ' ') AS shingle"
    shingle_keys = _explode_shingle_keys(items, config.shingle_words)
    postings = shingle_keys.selectExpr(
        "key", "item", "size(words) AS length", "start AS offset", shingle_sql
    )
    return postings.join(prefix_shingles, ["item", "shingle"], "semi").drop("shingle")


def _shingles_sql(words: str, shingle_size: int) -> str:
    """Build SQL for the distinct shingles of a word array.

    An array shorter than ``shingle_size`` produces one string that cannot match a full shingle.
    """
    starts_sql = f"sequence(1, greatest(size({words}) - {shingle_size - 1}, 1))"
    return f"array_distinct(transform({starts_sql}, first -> array_join(slice({words}, first, {shingle_size}), ' ')))"


def _weights(items: DataFrame, config: ContaminationConfig) -> DataFrame:
    """Compute each item's shingle IDF ``weights`` and their ``total``, as integers scaled by 1e6 for exact sums."""
    shingles = items.selectExpr(
        "item",
        "whole",
        f"explode({_shingles_sql('words', config.shingle_words)}) AS shingle",
    )
    # Compute IDF over full items only; including their lines would inflate document frequencies.
    weight = F.expr(
        f"bigint(1e6 * log1p({items.filter('whole').count()} / count(*))) AS weight"
    )
    idf = shingles.filter("whole").groupBy("shingle").agg(weight)
    weights = F.expr(
        "map_from_entries(collect_list(struct(shingle, weight))) AS weights"
    )
    return (
        skew_join(shingles, idf, "shingle")
        .groupBy("item")
        .agg(weights, F.sum("weight").alias("total"))
    )


def _score_candidates(
    candidates: DataFrame, weights: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return ``doc``, ``item`` and ``similarity`` for candidates that meet the similarity threshold.

    Each passage is extended by a margin to allow for inserted words.
    """
    margin = "int(hit.length / 5)"
    start = f"greatest(hit.start - {margin}, 0)"
    end = f"least(hit.start + hit.length + {margin}, size(words))"
    passage_sql = _part("words", start, end)
    passages = candidates.selectExpr(
        "doc", "hits", f"{normalised_words_sql('text')} AS words"
    ).selectExpr(
        "doc",
        f"inline_outer(transform(hits, hit -> struct(hit.item, {passage_sql} AS passage)))",
    )
    overlap_sql = f"aggregate({_shingles_sql('passage', config.shingle_words)}, 0L, (sum, s) -> sum + coalesce(weights[s], 0))"
    weighted_passages = skew_join(passages, weights, "item")
    max_scores = weighted_passages.groupBy("doc", "item").agg(
        F.expr(f"max({overlap_sql} / total) AS similarity")
    )
    return max_scores.filter(F.col("similarity") >= config.min_similarity)


def _broadcast_if_small(rows: DataFrame, row_bytes: str) -> DataFrame:
    """Add a broadcast hint to a materialized table if its estimated size is within ``_MAX_BROADCAST_BYTES``."""
    estimated_bytes = rows.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
    return F.broadcast(rows) if estimated_bytes <= _MAX_BROADCAST_BYTES else rows
