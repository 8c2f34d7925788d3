"""Approximate transaction statistics: distinct cards, amount quantiles and heavy hitters."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.fraud.sequences import on_a_card
from ledgerwatch.functions.times import day_of
from ledgerwatch.history.terminals import terminal_cities, with_city
from ledgerwatch.operators.frames import union_all
from ledgerwatch.sketches.summaries import get_or_build_summary
from ledgerwatch.sources.warehouse import Warehouse, writing

# 2 ** 13 HyperLogLog registers use 4 KB and give a standard error of about 1.2%.
REGISTER_BITS = 13
# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of its group's row count.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# Tracking this many values keeps the error of each count within 0.03% of the total row count.
TRACKED_VALUES = 10_000
# Partial sketches are first merged in this many groups, so no single task merges them all.
MERGE_GROUPS = 256


def _build_daily_card_sketches(tables: Warehouse) -> DataFrame:
    transactions_df = tables["fact_transactions"].select(
        "card_num", "trans_date", "terminal"
    )
    return (
        with_city(on_a_card(transactions_df), terminal_cities(tables))
        .groupBy("city", day_of("trans_date").alias("trans_day"))
        .agg(
            F.count("*").alias("transactions"),
            F.hll_sketch_agg(F.xxhash64("card_num"), REGISTER_BITS).alias("cards"),
        )
    )


def approx_active_cards(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct cards used in each city per day and over a trailing 7-day window.

    One HyperLogLog sketch per city and day is stored as ``card_sketches``. Sketches are mergeable,
    so a week or any other date range can be estimated without rescanning the transactions.
    """
    with writing(spark, data_dir, target_dir) as warehouse:
        source_tables = ["fact_transactions", "terminal_hist"]
        build_sketches = partial(_build_daily_card_sketches, warehouse)
        sketches_df = get_or_build_summary(
            warehouse, "card_sketches", source_tables, build_sketches
        )
    window_7d = (
        Window.partitionBy("city").orderBy(F.unix_date("trans_day")).rangeBetween(-6, 0)
    )
    return sketches_df.select(
        "city",
        "trans_day",
        "transactions",
        F.hll_sketch_estimate("cards").alias("cards_1d"),
        F.hll_sketch_estimate(F.hll_union_agg("cards").over(window_7d)).alias(
            "cards_7d"
        ),
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 amounts per city and operation type, for setting limits."""
    warehouse = Warehouse(spark, data_dir)
    amounts_df = warehouse["fact_transactions"].select("terminal", "oper_type", "amt")
    estimates = F.percentile_approx("amt", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        with_city(amounts_df.filter(F.isnotnull("amt")), terminal_cities(warehouse))
        .groupBy("city", "oper_type")
        .agg(
            F.count("*").alias("amounts"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.0015
) -> DataFrame:
    """Find cards and terminals that account for more than a given share of all transactions.

    Pooled cards and online terminals at that volume trigger excessive fraud alerts. They are
    detected with a frequent-items sketch, which avoids shuffling the raw keys.
    """
    if share * TRACKED_VALUES < 10:
        raise ValueError(
            f"shares below {10 / TRACKED_VALUES} are lost in the sketch's error"
        )
    transactions_df = Warehouse(spark, data_dir)["fact_transactions"]

    def find_heavy_hitters(column: str) -> DataFrame:
        top_k = F.inline(F.expr(f"approx_top_k_estimate(sketch, {round(2 / share)})"))
        return (
            transactions_df.filter(F.isnotnull(column))
            .groupBy(F.spark_partition_id() % MERGE_GROUPS)
            .agg(
                F.expr(
                    f"approx_top_k_accumulate({column}, {TRACKED_VALUES}) AS sketch"
                ),
                F.count("*").alias("total_rows"),
            )
            .groupBy(F.lit(column).alias("column_name"))
            .agg(
                F.expr(f"approx_top_k_combine(sketch, {TRACKED_VALUES}) AS sketch"),
                F.sum("total_rows").alias("total_rows"),
            )
            .select(
                "column_name", top_k.alias("key_value", "estimated_rows"), "total_rows"
            )
            .filter(F.col("estimated_rows") > share * F.col("total_rows"))
        )

    return union_all(map(find_heavy_hitters, ("card_num", "terminal")))
