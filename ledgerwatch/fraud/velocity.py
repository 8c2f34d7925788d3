"""Velocity features: per-card aggregates over time windows around each transaction."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.fraud.sequences import sample_card_transactions, on_a_card
from ledgerwatch.functions.rules import TRAVEL_WINDOW
from ledgerwatch.functions.values import MONEY_TOTAL_TYPE, is_rejected
from ledgerwatch.history.terminals import terminal_cities
from ledgerwatch.operators.joins import lookup
from ledgerwatch.operators.windows import WindowSum, with_window_sums
from ledgerwatch.sources.warehouse import Warehouse

TRANSACTION_KEY = ("trans_id", "card_num", "trans_date")


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the card's rolling rejection count, usage count and spend at each transaction.

    Each window ends at the transaction and includes it and any others with the same timestamp.
    These are common input features for other fraud rules and models.
    """
    transactions = Warehouse(spark, data_dir)["fact_transactions"]
    window_sums = {
        "rejects_20m": WindowSum(
            is_rejected().cast("int"), before=timedelta(minutes=20)
        ),
        "uses_1h": WindowSum(F.lit(1), before=timedelta(hours=1)),
        "amount_24h": WindowSum(F.col("amt"), before=timedelta(hours=24)),
    }
    df = on_a_card(transactions).select(*TRANSACTION_KEY, "amt", "oper_result")
    return with_window_sums(
        df,
        "card_num",
        "trans_date",
        window_sums,
        sample_card_transactions(transactions),
    ).select(
        *TRANSACTION_KEY,
        "rejects_20m",
        "uses_1h",
        F.col("amount_24h").cast(MONEY_TOTAL_TYPE),
    )


def other_city_uses(
    spark: SparkSession, data_dir: str, limit: timedelta = TRAVEL_WINDOW
) -> DataFrame:
    """Find transactions whose card is used in another city within ``limit`` before or after.

    The default limit is an hour. ``conflicts`` is the number of such uses, computed as all uses in
    the window minus those in the same city, which avoids a self-join.
    """
    warehouse = Warehouse(spark, data_dir)
    transactions = warehouse["fact_transactions"]
    cities = terminal_cities(warehouse)
    sample = sample_card_transactions(transactions)

    def join_city(df: DataFrame) -> DataFrame:
        card_txns = on_a_card(df).select(*TRANSACTION_KEY, "terminal")
        return lookup(card_txns, cities, "terminal", "inner", like=sample).drop(
            "terminal"
        )

    window_sums = {
        "anywhere": WindowSum(F.lit(1), before=limit, after=limit),
        "same_city": WindowSum(F.lit(1), before=limit, after=limit, within=("city",)),
    }
    enriched = join_city(transactions)
    return (
        with_window_sums(
            enriched, "card_num", "trans_date", window_sums, sample.transform(join_city)
        )
        .select(
            *TRANSACTION_KEY,
            "city",
            (F.col("anywhere") - F.col("same_city")).alias("conflicts"),
        )
        .filter(F.col("conflicts") > 0)
    )
