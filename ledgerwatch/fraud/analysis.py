"""Alert analysis: rule overlap, fraud hotspots, and grouping of alerts into cases.

In this module, an alert is a transaction labelled by the point-in-time report.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.fraud.screening import labelled, past_verdicts
from ledgerwatch.fraud.sequences import find_city_changes
from ledgerwatch.functions.rules import RULE_LABELS
from ledgerwatch.functions.times import time_bucket
from ledgerwatch.functions.values import MONEY_TOTAL_TYPE, all_not_null, money_total
from ledgerwatch.history.terminals import terminal_cities, with_city
from ledgerwatch.operators.frames import count_occurrences
from ledgerwatch.operators.joins import lookup
from ledgerwatch.operators.spans import merge_spans
from ledgerwatch.sources.scratch import materialize
from ledgerwatch.sources.warehouse import Warehouse

# The label each grouping column adds to the grain name, and the summary's grouping sets.
GRAIN_LABELS = {"event_day": "day", "city": "city", "event_type": "type"}
GRAINS = (
    ("event_day", "city", "event_type"),
    ("event_day", "event_type"),
    ("city", "event_type"),
    ("event_type",),
    (),
)


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count overlaps between the four rules, which the report's single label per row hides."""
    return (
        past_verdicts(Warehouse(spark, data_dir))
        .groupBy(*RULE_LABELS)
        .agg(
            F.count("*").alias("transactions"),
            F.count_distinct("card_num").alias("cards"),
            money_total("amt").alias("amount"),
        )
    )


def fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alerts by day, city and type, with subtotals and a grand total, for monitoring.

    ``grain`` identifies each row's grouping set, which distinguishes a subtotal from an unknown
    city. The grand total, 'all', is returned even if there are no alerts.
    """
    warehouse = Warehouse(spark, data_dir)
    alerts = labelled(past_verdicts(warehouse)).selectExpr(
        "CAST(trans_date AS DATE) AS event_day",
        "event_type",
        "card_num",
        "amt",
        "terminal",
    )
    enriched = with_city(
        alerts, terminal_cities(warehouse), like=warehouse["fact_transactions"]
    )
    # A row with a null card_num guarantees a grand total without affecting the counts.
    dummy_row = spark.range(1).select(F.lit(None).cast("string").alias("card_num"))
    grain_parts = (
        F.when(F.grouping(column) == 0, label) for column, label in GRAIN_LABELS.items()
    )
    grain = F.when(F.grouping("event_type") == 1, "all").otherwise(
        F.concat_ws("_", *grain_parts)
    )
    return (
        enriched.unionByName(dummy_row, allowMissingColumns=True)
        .groupingSets(GRAINS, *GRAIN_LABELS)
        .agg(
            grain.alias("grain"),
            F.count("card_num").alias("alerts"),
            F.count_distinct("card_num").alias("cards"),
            money_total("amt").alias("amount"),
        )
        .filter("alerts > 0 OR grain = 'all'")
        .select("grain", *GRAIN_LABELS, "alerts", "cards", "amount")
    )


def fraud_cases(
    spark: SparkSession, data_dir: str, quiet: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Sessionize each card's alerts into cases, so that analysts can review them together.

    A new case starts when the gap between alerts exceeds ``quiet`` (24 hours by default).
    """
    labels = dict(sorted(RULE_LABELS.items(), key=lambda item: item[1]))
    alerts = labelled(past_verdicts(Warehouse(spark, data_dir))).select(
        "card_num",
        F.col("trans_date").alias("opened"),
        F.col("trans_date").alias("last_alert"),
        F.lit(1).alias("alerts"),
        "amt",
        *((F.col("event_type") == label).alias(rule) for rule, label in labels.items()),
    )
    cases = merge_spans(
        alerts,
        ["card_num"],
        "opened",
        "last_alert",
        continues=lambda start, max_end: start - max_end <= F.lit(quiet),
        totals={"alerts": F.sum, "amt": F.sum} | dict.fromkeys(labels, F.max),
        slot=time_bucket("opened", quiet),
    )
    matched_labels = (F.when(F.col(rule), label) for rule, label in labels.items())
    return cases.select(
        "card_num",
        "opened",
        "last_alert",
        "alerts",
        F.coalesce("amt", F.lit(0)).cast(MONEY_TOTAL_TYPE).alias("amount"),
        F.concat_ws(",", *matched_labels).alias("event_types"),
    )


def riskiest_terminals(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return each city's top terminals by alert count, with their alert rates."""
    warehouse = Warehouse(spark, data_dir)
    alert_counts = count_occurrences(
        labelled(past_verdicts(warehouse)).select("terminal"), "alerts"
    )
    txn_counts = count_occurrences(
        warehouse["fact_transactions"].select("terminal"), "transactions"
    )
    # Spark also applies the rank limit before the shuffle, so no task receives all of a city's rows.
    rank_window = Window.partitionBy("city").orderBy(F.desc("alerts"), "terminal")
    return (
        alert_counts.join(txn_counts, "terminal")
        .join(terminal_cities(warehouse), "terminal")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .withColumn("alert_share", F.col("alerts") / F.col("transactions"))
        .select("city", "place", "terminal", "alerts", "transactions", "alert_share")
    )


def common_points_of_use(
    spark: SparkSession, data_dir: str, lookback: timedelta = timedelta(days=14)
) -> DataFrame:
    """Find terminals where cards may have been skimmed (common point of purchase analysis).

    A cloned card soon triggers the impossible-travel rule. For each terminal, compare the number
    of cards used there within ``lookback`` before their first hit with all cards ever used there.
    """
    warehouse = Warehouse(spark, data_dir)
    transactions = warehouse["fact_transactions"]
    hits = find_city_changes(transactions, terminal_cities(warehouse))
    first_hits = materialize(
        hits.groupBy("card_num").agg(F.min("trans_date").alias("first_hit"))
    )
    columns = ("terminal", "card_num", "trans_date")
    ts = F.col("trans_date")
    first_hit = F.col("first_hit")
    return (
        lookup(
            transactions.filter(all_not_null(*columns)).select(*columns),
            first_hits,
            "card_num",
        )
        .groupBy("terminal", "card_num")
        .agg(
            F.bool_or((ts < first_hit) & (ts >= first_hit - F.lit(lookback))).alias(
                "hit"
            )
        )
        .groupBy("terminal")
        .agg(F.count("*").alias("cards"), F.count_if("hit").alias("hit_cards"))
        .filter(F.col("hit_cards") > 0)
        .withColumn("hit_share", F.col("hit_cards") / F.col("cards"))
    )
