"""Train, persist and apply binary classifiers.

Logistic regression is used because its probabilities are calibrated: they sum to the expected
number of positives, which is needed to size a watchlist.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.sources.scratch import materialize
from ledgerwatch.sources.warehouse import Warehouse

L2_PENALTY = 0.001
TOLERANCE = 1e-4


def _as_vector(features: Sequence[Column]) -> Column:
    return array_to_vector(F.array(*(feature.cast("double") for feature in features)))


def fit_classifier(
    warehouse: Warehouse,
    model_name: str,
    df: DataFrame,
    features: Sequence[Column],
    label_col: str,
) -> None:
    """Fit a classifier on all rows and register it in the next warehouse version."""
    feature_array = F.array(*(feature.cast("double") for feature in features))
    examples = df.select(
        feature_array.alias("values"), F.col(label_col).cast("long").alias("label")
    )
    # Add one all-zero example per class so the model is defined even if the data lacks a class.
    dummy_examples = warehouse.spark.range(2, numPartitions=1).select(
        F.lit([0.0] * len(features)), "id"
    )
    train_df = materialize(examples.union(dummy_examples)).withColumn(
        "features", array_to_vector("values")
    )
    model = LogisticRegression(regParam=L2_PENALTY, tol=TOLERANCE).fit(train_df)
    path = f"{warehouse.root}/{model_name}/{uuid4().hex}"
    model.save(path)
    warehouse.state.setdefault("models", {})[model_name] = path


def with_score(
    warehouse: Warehouse, model_name: str, df: DataFrame, features: Sequence[Column]
) -> DataFrame:
    """Add a ``score`` column with the positive-class probability from a saved model."""
    model = LogisticRegressionModel.load(warehouse.state["models"][model_name])
    scored = model.transform(df.withColumn("features", _as_vector(features)))
    return scored.select(*df.columns, vector_to_array("probability")[1].alias("score"))
