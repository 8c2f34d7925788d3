"""Document validity rules: blacklisted or expired passports, and expired accounts.

Each job filters the card validity periods down to a few candidates before joining to transactions.
These are usually small enough to broadcast, so the fact table is scanned but not shuffled.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.rules import (
    account_expired,
    passport_blacklisted,
    passport_expired,
)
from ledgerwatch.functions.times import day_literal, day_of
from ledgerwatch.functions.values import unpivot_values, money_total
from ledgerwatch.history.holders import (
    build_account_periods,
    build_holder_periods,
    get_loaded_span,
    join_point_in_time,
    materialize_periods,
    with_blacklist_date,
)
from ledgerwatch.model import DEFAULT_REPORT_DATE, SUCCESS
from ledgerwatch.operators.frames import get_latest_snapshot
from ledgerwatch.operators.joins import lookup, materialize_for_join
from ledgerwatch.operators.timeline import DaySpan
from ledgerwatch.sources.warehouse import Warehouse


def last_day_of_period() -> Column:
    """Return the period's last day. A document still valid on that day was valid throughout."""
    return F.date_sub("stop", 1)


def rule_invalid_passport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions made while the cardholder's passport was blacklisted or expired."""
    warehouse = Warehouse(spark, data_dir)
    transactions = warehouse["fact_transactions"].select(
        "trans_id", "card_num", "trans_date"
    )
    holders = build_holder_periods(warehouse, get_loaded_span(warehouse))
    last_day = last_day_of_period()
    day = day_of("trans_date")
    invalid_holders = with_blacklist_date(holders, warehouse["fact_blacklist"]).filter(
        passport_blacklisted(last_day) | passport_expired(last_day)
    )
    date_cols = ("passport_valid_to", "barred_since")
    periods = materialize_periods(
        invalid_holders, "client_id", "passport_num", *date_cols
    )
    return (
        join_point_in_time(transactions, periods, "inner")
        .withColumns(
            {"blacklisted": passport_blacklisted(day), "expired": passport_expired(day)}
        )
        .filter("blacklisted OR expired")
        .drop(*date_cols)
    )


def rule_invalid_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions made after the last valid day of the card's account."""
    warehouse = Warehouse(spark, data_dir)
    transactions = warehouse["fact_transactions"].select(
        "trans_id", "card_num", "trans_date", "amt"
    )
    accounts = build_account_periods(warehouse, get_loaded_span(warehouse))
    expired = accounts.filter(account_expired(last_day_of_period()))
    day = day_of("trans_date")
    return (
        join_point_in_time(
            transactions,
            materialize_periods(expired, "account_num", "valid_to"),
            "inner",
        )
        .filter(account_expired(day))
        .withColumn("days_expired", F.datediff(day, "valid_to"))
    )


def blacklist_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the loaded transactions for each newly blacklisted passport.

    A passport is newly blacklisted if it is in the latest sheet but not in the warehouse. Each one
    gets a row, even if it has no transactions.
    """
    warehouse = Warehouse(spark, data_dir)
    transactions = warehouse["fact_transactions"].drop(
        "trans_id", "oper_type", "terminal"
    )
    newly_blacklisted = materialize_for_join(
        get_latest_snapshot(warehouse["blacklist_sheets"])
        .filter(F.isnotnull("passport_num"))
        .groupBy("passport_num")
        .agg(F.min("entry_dt").alias("entry_dt"))
        .join(
            warehouse["fact_blacklist"].select("passport_num").distinct(),
            "passport_num",
            "anti",
        )
    )
    holders = build_holder_periods(warehouse, get_loaded_span(warehouse))
    periods = holders.select("card_num", "start", "stop", "passport_num")
    affected = lookup(periods, newly_blacklisted, "passport_num", "semi", costly=True)
    usage_stats = (
        join_point_in_time(
            transactions, materialize_periods(affected, "passport_num"), "inner"
        )
        .groupBy("passport_num")
        .agg(
            F.count("*").alias("transactions"),
            F.count_distinct("card_num").alias("cards"),
            money_total(F.when(F.col("oper_result") == SUCCESS, F.col("amt"))).alias(
                "success_amt"
            ),
            F.max("trans_date").alias("last_used"),
        )
    )
    totals = newly_blacklisted.join(usage_stats, "passport_num", "left")
    return totals.fillna(0, ["transactions", "cards", "success_amt"])


def expiry_watchlist(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_REPORT_DATE,
    notice_days: int = 30,
) -> DataFrame:
    """List cards whose account or holder's passport expires soon, with a contact phone number.

    Clients who renew in time do not appear in the fraud report.
    """
    holders = build_holder_periods(Warehouse(spark, data_dir), DaySpan(day, day))
    expiry_dates = {
        "account": F.col("valid_to"),
        "passport": F.col("passport_valid_to"),
    }
    days_left = F.datediff("expires_on", day_literal(day)).alias("days_left")
    return (
        holders.select("*", unpivot_values("document", "expires_on", expiry_dates))
        .select("card_num", "document", "expires_on", days_left, "client_id", "phone")
        .filter(F.col("days_left").between(0, notice_days))
    )
