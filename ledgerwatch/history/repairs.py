"""Repair and compaction of history tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.values import null_as_false
from ledgerwatch.functions.versions import end_before
from ledgerwatch.loads.watermarks import watermark
from ledgerwatch.model import (
    CARDS,
    CLIENTS,
    DEFAULT_RUN_DATE,
    INITIAL_WATERMARK,
    OPEN_END,
)
from ledgerwatch.operators.spans import merge_periods
from ledgerwatch.sources.scratch import materialize
from ledgerwatch.sources.warehouse import writing


def repair_card_history(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    repair_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Rebuild the card history so that each card's versions have no gaps or overlaps.

    A null start date becomes ``INITIAL_WATERMARK``, and a start date of ``OPEN_END`` becomes
    ``repair_date``. Versions with the same start date are deduplicated, preferring tombstones and
    then the highest account number. Each version ends the day before the next starts. Dropped
    rows are quarantined in ``card_hist_set_aside`` with their original values and a row count.
    """
    with writing(spark, data_dir, target_dir) as warehouse:
        # Pin the watermark first so that changing start dates does not affect it.
        watermark(warehouse, CARDS.name)
        history = warehouse[CARDS.history]
        filled_start = F.coalesce("effective_from", F.lit(INITIAL_WATERMARK))
        start = F.when(filled_start == OPEN_END, repair_date).otherwise(filled_start)
        version = F.struct(
            "deleted_flg", "account_num", "effective_from", "effective_to"
        )
        card_window = Window.partitionBy("card_num").orderBy("start")
        contiguous_versions = (
            history.filter(F.isnotnull("card_num"))
            .groupBy("card_num", start.alias("start"))
            .agg(F.max(version).alias("original"))
            .select(
                "card_num",
                "original.account_num",
                F.col("start").alias("effective_from"),
                end_before(F.lead("start").over(card_window)).alias("effective_to"),
                "original.deleted_flg",
                "original",
            )
        )
        repaired = materialize(contiguous_versions)
        warehouse.replace(CARDS.history, repaired)
        retained_rows = repaired.select(
            "card_num", "original.*", F.lit(-1).alias("copies")
        )
        quarantined_rows = (
            history.withColumn("copies", F.lit(1))
            .unionByName(retained_rows)
            .groupBy(*history.columns)
            .agg(F.sum("copies").alias("copies"))
            .filter(F.col("copies") > 0)
            .withColumn(
                "reason", F.when(F.isnull("card_num"), "no key").otherwise("same start")
            )
        )
        warehouse.append("card_hist_set_aside", quarantined_rows)
        return warehouse[CARDS.history]


def compact_client_history(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Merge overlapping or adjacent client versions that have identical attributes.

    Point-in-time results are unaffected. Rows with a null key or an invalid period pass through
    unchanged. Returns the compacted history, with each row's source row count in ``merged_rows``.
    """
    with writing(spark, data_dir, target_dir) as warehouse:
        # Pin the watermark first so that removing start dates does not affect it.
        watermark(warehouse, CLIENTS.name)
        history = warehouse[CLIENTS.history]
        is_valid = F.isnotnull(CLIENTS.key) & (
            F.col("effective_from") <= F.col("effective_to")
        )
        merged = merge_periods(
            history.filter(is_valid), [*CLIENTS.columns, "deleted_flg"]
        )
        invalid_rows = history.filter(~null_as_false(is_valid)).withColumn(
            "merged_rows", F.lit(1)
        )
        compacted = materialize(invalid_rows.unionByName(merged), lasting=True)
        warehouse.replace(CLIENTS.history, compacted)
        return compacted
