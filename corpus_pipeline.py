"""Corpus pipeline: filter toxic documents, deduplicate lines and near-duplicates, decontaminate, then tokenize.

Each stage takes a session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.corpus import settle, unique_column_name
from starmart.llm.decontamination import decontaminate
from starmart.llm.lines import dedup_lines
from starmart.llm.near_duplicates import drop_near_duplicates
from starmart.llm.queries import read_table, compute_token_digests, toxicity_model
from starmart.llm.toxicity import score_toxicity


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with a toxicity score below 0.5, using a model trained on the ``labels`` table."""
    score_col = unique_column_name(docs, "score")
    return (
        score_toxicity(docs, toxicity_model(spark, sf_dir), score_col)
        .filter(F.col(score_col) < 0.5)
        .drop(score_col)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and update ``n_chars`` if present. Documents that lose all their lines are retained."""
    deduplicated = dedup_lines(docs, with_counts=False)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return compute_token_digests(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encode_decode", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet in the shared directory.

    Edge-case rows are handled as each operator defines. Empty input produces an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = settle(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
