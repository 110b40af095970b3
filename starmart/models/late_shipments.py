"""Late shipment prediction: logistic regression on features available at order time."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from starmart.runtime import create_literal_df, union_all

_DAYS_ALLOWED = "datediff(duedate, orderdate)"

# String features are categorical. Feature hashing needs no vocabulary, so it handles null and unseen values.
_FEATURES = {
    "ship_method": "string(shipmethodid)",
    "territory": "string(territoryid)",
    "order_month": "string(month(orderdate))",
    "order_weekday": "string(weekday(orderdate))",
    "channel": "if(salespersonid IS NULL, 'web', 'trade')",
    "log_days_allowed": f"sign({_DAYS_ALLOWED}) * log1p(abs({_DAYS_ALLOWED}))",
    # Placeholder dates produce multi-year lead times. An indicator keeps these outliers from biasing the slope.
    "allows_years": f"string({_DAYS_ALLOWED} > 365)",
    "log_subtotal": "log1p(abs(subtotal))",
    "has_subtotal": "string(coalesce(subtotal != 0, false))",
}


def train_late_shipment_model(
    headers: DataFrame, cutoff: date, model_path: str
) -> None:
    """Train on orders both placed and shipped before ``cutoff``, and save the model to a new directory."""
    shipped_df = _build_examples(
        headers.filter(
            f"date(orderdate) < DATE '{cutoff}' AND date(shipdate) < DATE '{cutoff}'"
        )
    )
    # One example per class with null features acts as a prior, so a model can be fitted for any history.
    prior_df = create_literal_df(
        headers.sparkSession, [{"is_late": True}, {"is_late": False}], "is_late boolean"
    )
    training_df = union_all([shipped_df, prior_df]).selectExpr(
        "double(is_late) AS label", *_FEATURES
    )
    stages = [
        FeatureHasher(
            inputCols=list(_FEATURES), outputCol="features", numFeatures=4096
        ),
        LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-4),
    ]
    Pipeline(stages=stages).fit(training_df).save(model_path)


def score_late_shipments(headers: DataFrame, since: date, model_path: str) -> DataFrame:
    """Predict ``late_probability`` for orders placed on or after ``since``. ``is_late`` is null until they ship."""
    scored_df = PipelineModel.load(model_path).transform(
        _build_examples(headers.filter(f"date(orderdate) >= DATE '{since}'"))
    )
    return scored_df.select(
        "salesorderid",
        "is_late",
        vector_to_array(scored_df.probability)[1].alias("late_probability"),
    )


def _build_examples(headers: DataFrame) -> DataFrame:
    feature_exprs = (f"{sql} AS {name}" for name, sql in _FEATURES.items())
    return headers.filter("duedate IS NOT NULL").selectExpr(
        "salesorderid", "shipdate > duedate AS is_late", *feature_exprs
    )
