"""Input feed checks for constraint violations, late data and changes skipped by watermarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.times import day_literal, day_of, time_literal
from ledgerwatch.functions.values import money_total
from ledgerwatch.functions.versions import change_date, is_not_deleted
from ledgerwatch.loads.transactions import get_existing_ids, get_valid_transactions
from ledgerwatch.loads.watermarks import get_watermarks
from ledgerwatch.model import BANK_DIMENSIONS, DIMENSIONS, TERMINALS, TEXT, Dimension
from ledgerwatch.operators.frames import (
    max_value,
    get_latest_snapshot,
    union_all,
    without_rows,
)
from ledgerwatch.operators.joins import flag_matched, materialize_for_join
from ledgerwatch.sources.scratch import materialize
from ledgerwatch.sources.warehouse import Warehouse

# Maximum length of the warehouse's string columns. Unlisted columns use DEFAULT_WIDTH.
COLUMN_WIDTHS = {
    "passport_num": 15,
    "card_num": 20,
    "account": 20,
    "client": 20,
    "client_id": 20,
    "phone": 20,
    "terminal_id": 50,
}
DEFAULT_WIDTH = 100


def _count_quality_issues(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Count all data quality issues of a feed in a single scan."""
    key = dimension.source_key
    is_key_missing = F.coalesce(key, F.lit("")) == ""
    checks = {
        (field.name, "too long"): F.length(field.name)
        > COLUMN_WIDTHS.get(field.name, DEFAULT_WIDTH)
        for field in df.schema
        if field.dataType == TEXT
    }
    checks[key, "missing key"] = is_key_missing
    if dimension is not TERMINALS:
        checks["update_dt", "no change date"] = change_date().isNull()
    issue_counts = {issue: F.count_if(check) for issue, check in checks.items()}
    issue_counts[key, "repeated key"] = F.when(
        ~is_key_missing & (F.count("*") > 1), F.count("*")
    )
    issue_structs = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(issue).alias("problem"),
            count.alias("n"),
        )
        for (column, issue), count in issue_counts.items()
    ]
    return (
        df.groupBy([key, "file_dt"] if dimension is TERMINALS else key)
        .agg(F.inline(F.array(*issue_structs)))
        .filter(F.col("n") > 0)
        .select(
            F.lit(dimension.source).alias("table_name"), "column_name", "problem", "n"
        )
    )


def validate_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source and terminal rows that violate the warehouse's length or key constraints.

    Reported problems are 'missing key', 'repeated key', 'no change date' and 'too long'.
    """
    warehouse = Warehouse(spark, data_dir)
    issues_df = union_all(
        _count_quality_issues(warehouse[dimension.source], dimension)
        for dimension in DIMENSIONS
    )
    return issues_df.groupBy("table_name", "column_name", "problem").agg(
        F.sum("n").alias("bad_rows")
    )


def late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late staged transactions are and how many a strict time watermark would drop.

    ``behind_mark`` counts transactions at or before the latest loaded timestamp, and
    ``would_be_lost`` counts the subset whose ID has not been loaded.
    """
    warehouse = Warehouse(spark, data_dir)
    fact_df = warehouse["fact_transactions"]
    is_behind_watermark = F.col("trans_date") <= time_literal(
        max_value(fact_df, "trans_date")
    )
    staged_df = materialize(
        get_valid_transactions(warehouse["transaction_lines"], "file_dt")
        .filter(F.isnotnull("trans_date"))
        .select(
            "file_dt",
            "trans_id",
            "trans_date",
            "amt",
            is_behind_watermark.alias("behind"),
        )
    )
    existing_ids = materialize_for_join(
        get_existing_ids(fact_df, staged_df.filter("behind"))
    )
    return (
        flag_matched(staged_df, existing_ids, "trans_id", "loaded")
        .groupBy(
            "file_dt", F.datediff("file_dt", day_of("trans_date")).alias("days_late")
        )
        .agg(
            F.count("*").alias("transactions"),
            money_total("amt").alias("amount"),
            F.count_if("behind").alias("behind_mark"),
            F.count_if(F.col("behind") & ~F.col("loaded")).alias("would_be_lost"),
        )
    )


def missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source changes and blacklist entries that incremental loads will never pick up.

    These are missing from the warehouse and either undated or at or before their feed's watermark.
    """
    warehouse = Warehouse(spark, data_dir)
    source_target_pairs = {
        dimension.name: (
            warehouse[dimension.source].select(dimension.source_key, change_date()),
            warehouse[dimension.history]
            .filter(is_not_deleted())
            .select(dimension.key, "effective_from"),
        )
        for dimension in BANK_DIMENSIONS
    }
    source_target_pairs["blacklist"] = (
        get_latest_snapshot(warehouse["blacklist_sheets"]).select(
            "passport_num", "entry_dt"
        ),
        warehouse["fact_blacklist"].select("passport_num", "entry_dt"),
    )
    watermarks = get_watermarks(warehouse, list(source_target_pairs))

    def find_missed_changes(feed: str) -> DataFrame:
        source_df, target_df = (
            df.toDF("entity_id", "change_dt") for df in source_target_pairs[feed]
        )
        watermark = day_literal(watermarks[feed])
        change_dt = F.col("change_dt")
        skipped_df = source_df.filter(
            F.isnotnull("entity_id") & (change_dt.isNull() | (change_dt <= watermark))
        )
        return without_rows(skipped_df, target_df).select(
            F.lit(feed).alias("feed"),
            "*",
            F.datediff(watermark, change_dt).alias("days_behind"),
        )

    return union_all(map(find_missed_changes, source_target_pairs))
