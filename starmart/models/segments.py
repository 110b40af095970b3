"""Customer segmentation: k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.runtime import checkpoint

_MEASURES = ("recency_days", "order_count", "net_sales")


def learn_segments(
    profiles: DataFrame, model_path: str, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster customer profiles, save the scaler and centroids to a new directory, and add ``segment``.

    Measures are log-transformed and standardised, so that neither a few very large customers nor the
    scale of a measure dominates the clustering. If ``profiles`` is empty, no model is trained or saved.
    """
    profiles = checkpoint(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    stages = [
        StandardScaler(inputCol="logged", outputCol="features", withMean=True),
        # The block solver fails when there are fewer distinct profiles than segments.
        KMeans(
            k=num_segments,
            seed=seed,
            maxIter=50,
            tol=0.01,
            solver="row",
            predictionCol="segment",
        ),
    ]
    model = Pipeline(stages=stages).fit(_with_log_features(profiles))
    model.save(model_path)
    return assign_segments(profiles, model)


def assign_segments(profiles: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the ``segment`` of the nearest centroid, using a fitted model such as ``PipelineModel.load(model_path)``."""
    return model.transform(_with_log_features(profiles)).select(
        *profiles.columns, "segment"
    )


def _with_log_features(profiles: DataFrame) -> DataFrame:
    log_features_sql = ", ".join(
        f"log1p(greatest({measure}, 0))" for measure in _MEASURES
    )
    return profiles.withColumn(
        "logged", array_to_vector(F.expr(f"array({log_features_sql})"))
    )
