"""Segment cards by usage pattern for peer-group comparison."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.fraud.sequences import on_a_card
from ledgerwatch.functions.times import is_at_night
from ledgerwatch.model import WITHDRAW
from ledgerwatch.session import run_in_parallel
from ledgerwatch.sources.scratch import materialize
from ledgerwatch.sources.warehouse import Warehouse

# K-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost model.
NUM_INITS = 3
# A feature with a standard deviation below this is constant apart from rounding error.
MIN_SPREAD = 1e-9
TOLERANCE = 1e-3


def card_segments(spark: SparkSession, data_dir: str, segments: int = 4) -> DataFrame:
    """Cluster cards by transaction count, amount, cash withdrawal share and night-time share.

    The four features are scaled to unit variance and clustered with k-means.
    """
    spending = on_a_card(Warehouse(spark, data_dir)["fact_transactions"]).filter(
        F.col("amt") > 0
    )
    cards = materialize(
        spending.groupBy("card_num").agg(
            F.log(F.count("*")).alias("log_uses"),
            F.avg(F.log("amt")).alias("mean_log_amt"),
            F.avg(F.col("oper_type").eqNullSafe(WITHDRAW).cast("int")).alias(
                "cash_share"
            ),
            F.avg(is_at_night("trans_date").cast("int")).alias("night_share"),
        )
    )
    stddevs = cards.agg(
        *(F.stddev_pop(name).alias(name) for name in cards.columns[1:])
    ).first()
    scaled_features = [
        F.col(name) / stddev
        for name, stddev in stddevs.asDict().items()
        if stddev and stddev > MIN_SPREAD
    ]
    if not scaled_features:
        return cards.withColumn("segment", F.lit(0))
    features_df = cards.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    estimators = [
        KMeans(
            k=segments, seed=seed, tol=TOLERANCE, maxIter=50, predictionCol="segment"
        )
        for seed in range(NUM_INITS)
    ]
    models = run_in_parallel(
        spark, (partial(estimator.fit, features_df) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
