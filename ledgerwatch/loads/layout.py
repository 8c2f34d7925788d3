"""Partition the transaction fact table by day so that loads and queries can prune partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.times import day_of
from ledgerwatch.functions.values import is_rejected, money_total
from ledgerwatch.loads.transactions import FACT, append_lines
from ledgerwatch.sources.warehouse import writing


def partition_fact_by_day(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Partition the fact table by day, append the staged lines, and return daily control totals.

    Only unpartitioned rows are rewritten. A late-arriving line adds a file to its own partition
    without touching existing data. Totals are computed from the persisted table.
    """
    with writing(spark, data_dir, target_dir) as warehouse:
        warehouse.split_by_day(FACT, "trans_date")
        appended = append_lines(warehouse, warehouse["transaction_lines"])
    day = day_of("trans_date")
    totals = (
        warehouse[FACT]
        .groupBy(day.alias("trans_day"))
        .agg(
            F.count("*").alias("transactions"),
            F.count_distinct("card_num").alias("cards"),
            F.count_if(is_rejected()).alias("rejects"),
            money_total("amt").alias("amount"),
        )
    )
    appended_counts = appended.groupBy(day.alias("added_on")).agg(
        F.count("*").alias("added")
    )
    return (
        totals.join(
            appended_counts, F.col("trans_day").eqNullSafe(F.col("added_on")), "left"
        )
        .fillna(0, "added")
        .select("trans_day", "transactions", "added", "cards", "rejects", "amount")
    )
