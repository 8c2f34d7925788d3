"""Blacklist checks for issues that append-only loading and exact matching cannot detect."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.text import extract_digits
from ledgerwatch.functions.times import day_literal
from ledgerwatch.functions.values import all_not_null, null_as_false
from ledgerwatch.model import DAY, build_schema
from ledgerwatch.operators.frames import distinct_days
from ledgerwatch.operators.joins import lookup, filter_unmatched
from ledgerwatch.session import create_local_df
from ledgerwatch.sources.warehouse import Warehouse


def blacklist_sheet_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the history of each blacklist entry across the daily sheets.

    An entry is ``withdrawn`` if it is missing from the latest sheet, and ``backdated`` if a sheet
    issued on or after its entry date precedes its first appearance.
    """
    sheets_df = Warehouse(spark, data_dir)["blacklist_sheets"]
    sheet_dates = distinct_days(sheets_df, "file_dt")
    previous_dates_df = create_local_df(
        spark, pairwise(sheet_dates), build_schema(sheet_before=DAY, first_seen=DAY)
    )
    entries_df = (
        sheets_df.filter(F.isnotnull("passport_num"))
        .groupBy("passport_num", "entry_dt")
        .agg(
            F.min("file_dt").alias("first_seen"),
            F.max("file_dt").alias("last_seen"),
            F.count_distinct("file_dt").alias("sheets"),
        )
    )
    # Safe to broadcast: the lookup has at most one row per sheet date.
    return entries_df.join(F.broadcast(previous_dates_df), "first_seen", "left").select(
        *entries_df.columns,
        (F.col("last_seen") < day_literal(max(sheet_dates, default=None))).alias(
            "withdrawn"
        ),
        null_as_false(F.col("sheet_before") >= F.col("entry_dt")).alias("backdated"),
    )


def blacklist_format_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blacklisted clients that the fraud rules miss due to passport formatting differences.

    Passport numbers are matched on their digits only.
    """
    warehouse = Warehouse(spark, data_dir)
    blacklist_df = warehouse["fact_blacklist"]
    digits = extract_digits("passport_num").alias("digits")
    client_passports_df = (
        warehouse["client_hist"]
        .filter(all_not_null("client_id", "passport_num"))
        .select("client_id", "passport_num", digits)
    )
    listed_passports_df = blacklist_df.groupBy(
        digits, F.col("passport_num").alias("listed_passport")
    ).agg(F.min("entry_dt").alias("entry_dt"))
    unmatched_df = filter_unmatched(
        client_passports_df, blacklist_df, "passport_num"
    ).distinct()
    return lookup(
        unmatched_df,
        listed_passports_df,
        "digits",
        "inner",
        like=client_passports_df,
        fan_out=True,
    ).select(
        "client_id",
        F.col("passport_num").alias("client_passport"),
        "listed_passport",
        "entry_dt",
    )
