"""Toxicity scoring with a string-kernel support vector machine; see ``sentence_svm`` for the model.

Spark draws a bounded sample of the labelled documents, and a single executor fits the model to it. The
model, whose size is fixed by its landmarks, then scores every full text in one scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.batches import Batches, frees_memory
from starmart.llm.sentence_svm import ToxicityModel, fit
from starmart.llm.string_kernel import SubsequenceKernel

_MODEL_SCHEMA = (
    "words array<string>, weights array<double>, bias double, head array<double>"
)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_class: int = 2000,
    bytes_per_class: int = 16 << 20,
    num_landmarks: int = 512,
) -> ToxicityModel:
    """Train a model on ``docs`` joined to ``labels`` on ``doc_id``, where ``toxic`` is 1 (toxic) or 0 (clean).

    Samples up to ``texts_per_class`` distinct texts per class by hash, dropping the longest if the class
    exceeds ``bytes_per_class``. Null labels and null ids are ignored, and an id or text with conflicting
    labels is treated as toxic. If either class has no examples, the model classifies everything as clean.
    """
    doc_labels_df = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("max(boolean(toxic)) AS toxic"))
    )
    sampled_labels_df = _sample_per_class(
        doc_labels_df.join(docs.select("doc_id"), "doc_id", "semi"),
        "doc_id",
        texts_per_class,
    )
    labelled_df = (
        docs.select("doc_id", "text")
        .filter("text IS NOT NULL")
        .join(F.broadcast(sampled_labels_df), "doc_id")
    )
    deduped_df = _sample_per_class(
        labelled_df.groupBy("text").agg(F.max("toxic").alias("toxic")),
        "text",
        texts_per_class,
    )
    text_bytes = F.octet_length("text")
    cumulative_df = deduped_df.withColumn(
        "bytes",
        F.sum(text_bytes).over(Window.partitionBy("toxic").orderBy(text_bytes, "text")),
    )
    training_df = (
        cumulative_df.filter(F.col("bytes") <= bytes_per_class)
        .select("text", "toxic")
        .repartition(1)
    )
    model_rows = training_df.mapInArrow(
        partial(_fit_from_batches, num_landmarks), _MODEL_SCHEMA
    ).collect()
    if not model_rows:
        return ToxicityModel.harmless()
    ((words, weights, bias, head),) = model_rows
    return ToxicityModel(
        SubsequenceKernel(words), np.array(weights), bias, np.array(head)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with a toxicity score from 0 to 1; 0.5 and above is toxic.

    The score depends only on ``text``, which is never truncated. Null text is scored as an empty
    string. Other columns and duplicate rows are preserved, and empty input gives an empty result.
    """

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _score_batches(model, batches)

    return docs.withColumn(output_col, toxicity(F.coalesce("text", F.lit(""))))


def _sample_per_class(df: DataFrame, key: str, n: int) -> DataFrame:
    """Sample the ``n`` rows per class with the smallest ``key`` hashes. Each task emits at most that many."""
    clean_df, toxic_df = (
        df.filter(predicate).orderBy(F.xxhash64(key), key).limit(n)
        for predicate in ("NOT toxic", "toxic")
    )
    return clean_df.union(toxic_df)


@frees_memory
def _score_batches(
    model: ToxicityModel, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    score_cache: dict[str, float] = {}
    for texts in batches:
        yield pa.array(model.scores(texts, score_cache))


@frees_memory
def _fit_from_batches(num_landmarks: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    if non_empty_batches := [batch for batch in batches if batch.num_rows]:
        sample = pa.concat_batches(non_empty_batches).sort_by("text")
        non_empty_batches.clear()
        model = fit(
            sample["text"],
            sample["toxic"].to_numpy(zero_copy_only=False),
            num_landmarks,
        )
        words = pa.array([model.kernel.landmarks], pa.list_(pa.string()))
        weights = pa.array([model.landmark_weights], pa.list_(pa.float64()))
        yield pa.record_batch(
            {
                "words": words,
                "weights": weights,
                "bias": [model.bias],
                "head": [model.head],
            }
        )
