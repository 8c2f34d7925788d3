"""Score how anomalous each transaction is for its card, to detect fraud that the four rules miss.

Card profiles consist of counts and sums, so a single aggregation computes them. Each transaction is
scored against its card's *other* transactions (leave-one-out), smoothed with a global prior so that
cards with little history do not get inflated scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.fraud.sequences import on_a_card
from ledgerwatch.history.terminals import terminal_cities, with_city
from ledgerwatch.operators.joins import lookup
from ledgerwatch.operators.skew import sample_table
from ledgerwatch.sources.scratch import materialize
from ledgerwatch.sources.warehouse import Warehouse

# Weight of the global prior, as a pseudo-count of the card's own transactions.
PRIOR_COUNT = 5
HOURS_PER_DAYPART = 6
DAYPART_COLUMNS = [f"part_{part}" for part in range(24 // HOURS_PER_DAYPART)]
# Variance floor for log amounts, so cards with a constant amount still have nonzero variance.
MIN_VARIANCE = 0.01


def _profile_aggregates() -> dict[str, Column]:
    log_amt = F.col("size")
    by_daypart = {
        name: F.count_if(F.col("part") == i) for i, name in enumerate(DAYPART_COLUMNS)
    }
    return by_daypart | {
        "uses": F.count("*"),
        "placed": F.count("city"),
        "sized": F.count(log_amt),
        "sizes": F.sum(log_amt),
        "squares": F.sum(log_amt * log_amt),
    }


def _amount_anomaly_score(global_stats: dict) -> Column:
    """Return half the squared z-score of the log amount, or zero if it is not above the mean."""
    log_amt = F.col("size")

    def smoothed_mean(sum_col: str, row_value: Column) -> Column:
        prior = (
            PRIOR_COUNT * (global_stats[sum_col] or 0) / (global_stats["sized"] or 1)
        )
        return (F.col(sum_col) - row_value + prior) / (F.col("sized") - 1 + PRIOR_COUNT)

    mean = smoothed_mean("sizes", log_amt)
    variance = F.greatest(
        smoothed_mean("squares", log_amt * log_amt) - mean * mean, F.lit(MIN_VARIANCE)
    )
    return F.when(log_amt > mean, (log_amt - mean) ** 2 / (2 * variance)).otherwise(0.0)


def _hour_anomaly_score(global_stats: dict) -> Column:
    priors = [
        ((global_stats[name] or 0) + 1) / ((global_stats["uses"] or 0) + 1)
        for name in DAYPART_COLUMNS
    ]
    smoothed_count = (
        F.get(F.array(*DAYPART_COLUMNS), "part")
        - 1
        + PRIOR_COUNT * F.get(F.lit(priors), "part")
    )
    return F.log((F.col("uses") - 1 + PRIOR_COUNT) / smoothed_count)


def _city_anomaly_score() -> Column:
    return F.when(
        F.isnotnull("city"), F.log(F.col("placed") / F.col("in_city"))
    ).otherwise(0.0)


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every transaction by how unusual its amount, hour and city are for its card.

    The three component scores are negative log-likelihoods, so they can be summed into ``score``.
    ``main_reason`` identifies the largest component.
    """
    warehouse = Warehouse(spark, data_dir)
    transactions = on_a_card(warehouse["fact_transactions"]).drop(
        "oper_type", "oper_result"
    )
    cities = terminal_cities(warehouse)
    sample = sample_table(transactions)

    def add_features(df: DataFrame) -> DataFrame:
        daypart = (F.hour("trans_date") / HOURS_PER_DAYPART).cast("int")
        # Use a null-safe join key so that rows with an unknown city still match.
        city_key = F.coalesce(F.concat(F.lit("in "), "city"), F.lit("unknown"))
        feature_cols = {"size": F.log("amt"), "part": daypart, "place": city_key}
        return with_city(df, cities, sample).drop("terminal").withColumns(feature_cols)

    features = add_features(transactions)
    aggs = _profile_aggregates()
    totals = [F.sum(name).alias(name) for name in aggs]
    city_stats = materialize(
        features.groupBy("card_num", "place").agg(
            *(agg.alias(name) for name, agg in aggs.items())
        )
    )
    global_stats = city_stats.agg(*totals).first().asDict()
    city_counts = city_stats.selectExpr("card_num", "place", "uses AS in_city")
    profiles = materialize(
        lookup(city_counts, city_stats.groupBy("card_num").agg(*totals), "card_num")
    )
    scores = {
        "amount_surprise": _amount_anomaly_score(global_stats),
        "hour_surprise": _hour_anomaly_score(global_stats),
        "place_surprise": _city_anomaly_score(),
    }
    reasons = [
        F.struct(
            F.col(name).alias("surprise"), F.lit(name.split("_")[0]).alias("reason")
        )
        for name in scores
    ]
    return (
        lookup(
            features,
            profiles,
            ["card_num", "place"],
            "inner",
            like=sample.transform(add_features),
        )
        .withColumns(scores)
        .select("trans_id", "card_num", "trans_date", "amt", "city", *scores)
        .withColumn("score", F.expr(" + ".join(scores)))
        .withColumn("main_reason", F.greatest(*reasons)["reason"])
    )
