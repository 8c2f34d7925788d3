"""Point-in-time lookups of each card's account, cardholder and passport.

The card, account and client histories are small, so they are joined to each other first.
Transactions can then be enriched with one join instead of three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.text import full_name, trimmed_card_num
from ledgerwatch.functions.times import day_of
from ledgerwatch.functions.values import all_not_null
from ledgerwatch.functions.versions import is_active, is_not_deleted
from ledgerwatch.history.terminals import build_city_periods
from ledgerwatch.model import ACCOUNTS, CARDS, CLIENTS, Dimension
from ledgerwatch.operators.joins import flag_matched, lookup
from ledgerwatch.operators.skew import FrameOrSample, sample_table
from ledgerwatch.operators.timeline import (
    DaySpan,
    in_period,
    build_effective_periods,
    refine_periods,
)
from ledgerwatch.session import run_in_parallel
from ledgerwatch.sources.scratch import materialize
from ledgerwatch.sources.warehouse import Warehouse

HOLDER_HISTORIES = ("card_hist", "account_hist", "client_hist")


def get_loaded_span(warehouse: Warehouse) -> DaySpan:
    """Return the date range of loaded transactions, avoiding a scan if partitioned by day."""
    if warehouse.is_split("fact_transactions") and (
        days := warehouse.days("fact_transactions")
    ):
        return DaySpan(days[0], days[-1])
    return DaySpan.of(warehouse["fact_transactions"])


def trim_card_numbers(warehouse: Warehouse) -> DataFrame:
    """Return the card history with card numbers trimmed to match those in transactions."""
    return warehouse["card_hist"].withColumn("card_num", trimmed_card_num())


def build_account_periods(warehouse: Warehouse, span: DaySpan) -> DataFrame:
    """Build each card's effective periods, joined to the matching account version, if any."""
    cards = build_effective_periods(trim_card_numbers(warehouse), CARDS, span).filter(
        "in_force"
    )
    accounts = build_effective_periods(warehouse["account_hist"], ACCOUNTS, span)
    return refine_periods(
        cards.drop("in_force"), accounts.drop("in_force"), "account_num"
    )


def build_holder_periods(
    warehouse: Warehouse, span: DaySpan, include_blacklist: bool = False
) -> DataFrame:
    """Join client versions to :func:`build_account_periods`; ``client_id`` is null if unmatched.

    ``include_blacklist`` applies :func:`with_blacklist_date` to the client history, which has
    fewer rows than the resulting periods.
    """
    history, extra_cols = warehouse["client_hist"], []
    if include_blacklist:
        history = with_blacklist_date(
            history, warehouse["fact_blacklist"], costly=False
        )
        extra_cols = ["barred_since"]
    clients = (
        build_effective_periods(history, CLIENTS, span, *extra_cols)
        .withColumnRenamed("client_id", "client")
        .withColumn("client_id", F.when(F.col("in_force"), F.col("client")))
        .drop("in_force", "date_of_birth")
    )
    return refine_periods(
        build_account_periods(warehouse, span), clients, "client"
    ).drop("client")


def with_blacklist_date(
    holders: DataFrame, blacklist: DataFrame, costly: bool = True
) -> DataFrame:
    """Add ``barred_since``, the earliest date the cardholder's passport was blacklisted."""
    blacklist_dates = blacklist.groupBy("passport_num").agg(
        F.min("entry_dt").alias("barred_since")
    )
    return lookup(holders, blacklist_dates, "passport_num", costly=costly)


def materialize_periods(periods: DataFrame, *columns: str) -> DataFrame:
    """Materialize selected card period columns so their actual size drives the join strategy."""
    return materialize(periods.select("card_num", "start", "stop", *columns))


def join_point_in_time(
    transactions: DataFrame,
    periods: DataFrame,
    how: str = "left",
    like: FrameOrSample | None = None,
) -> DataFrame:
    """Join each transaction to the materialized card period that covers its date."""
    period_condition = in_period(day_of("trans_date"))
    joined = lookup(
        transactions, periods, "card_num", how, where=period_condition, like=like
    )
    return joined.drop("start", "stop")


def transactions_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich transactions with the account, client and terminal city as of the transaction date.

    Returns exactly one row per transaction. If a lookup has no matching version, its columns and
    those of any dependent lookups are null.
    """
    warehouse = Warehouse(spark, data_dir)
    transaction_cols = ("trans_id", "trans_date", "card_num", "amt")
    holder_cols = (
        "account_num",
        "valid_to",
        "client_id",
        "passport_num",
        "passport_valid_to",
    )
    transactions = warehouse["fact_transactions"].select(*transaction_cols, "terminal")
    span = get_loaded_span(warehouse)
    holders, cities, sample = run_in_parallel(
        spark,
        [
            lambda: materialize_periods(
                build_holder_periods(warehouse, span), *holder_cols
            ),
            lambda: build_city_periods(warehouse, span),
            lambda: sample_table(transactions, "card_num", "terminal"),
        ],
    )
    joined = join_point_in_time(transactions, holders, like=sample)
    enriched = lookup(
        joined, cities, "terminal", where=in_period(day_of("trans_date")), like=sample
    )
    return enriched.select(
        *transaction_cols, *holder_cols, F.col("city").alias("terminal_city")
    )


def current_card_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active card with its active account, cardholder and blacklist flag.

    Cards with no matching account or client are kept, with nulls. Keys with multiple active
    versions produce one row per version, so the data quality issue stays visible.
    """
    warehouse = Warehouse(spark, data_dir)
    cards = (
        trim_card_numbers(warehouse)
        .filter(is_active())
        .select("card_num", "account_num")
    )
    accounts = (
        warehouse["account_hist"]
        .filter(is_active())
        .select("account_num", "valid_to", "client")
    )
    clients = (
        warehouse["client_hist"]
        .filter(is_active())
        .select(
            F.expr("client_id AS client"),
            "client_id",
            full_name(),
            "passport_num",
            "phone",
        )
    )
    card_accounts = lookup(cards, accounts, "account_num", fan_out=True)
    holders = lookup(card_accounts, clients, "client", fan_out=True, costly=True).drop(
        "client"
    )
    return flag_matched(
        holders, warehouse["fact_blacklist"], "passport_num", "blacklisted", costly=True
    )


def card_ownership_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intersect the effective periods of each card, its account and that account's client.

    Periods follow the stored versions: adjacent ones are not merged and overlaps are not resolved.
    """
    warehouse = Warehouse(spark, data_dir)

    def get_links(
        history: DataFrame, dimension: Dimension, *output_cols: str
    ) -> DataFrame:
        has_valid_period = F.col("effective_from") <= F.col("effective_to")
        valid_rows = history.filter(
            is_not_deleted() & all_not_null(dimension.key) & has_valid_period
        )
        versions = valid_rows.select(
            dimension.key, dimension.link, "effective_from", "effective_to"
        )
        return versions.distinct().toDF(*output_cols)

    def intersect_periods(
        periods: DataFrame, versions: DataFrame, join_key: str
    ) -> DataFrame:
        overlaps = F.expr("since <= held_to AND held_from <= until")
        return (
            lookup(
                periods,
                versions,
                join_key,
                "inner",
                where=overlaps,
                fan_out=True,
                costly=True,
            )
            .withColumn("held_from", F.greatest("held_from", "since"))
            .withColumn("held_to", F.least("held_to", "until"))
            .drop("since", "until")
        )

    cards = get_links(
        trim_card_numbers(warehouse),
        CARDS,
        "card_num",
        "account_num",
        "held_from",
        "held_to",
    )
    accounts = get_links(
        warehouse["account_hist"],
        ACCOUNTS,
        "account_num",
        "client_id",
        "since",
        "until",
    )
    clients = get_links(
        warehouse["client_hist"], CLIENTS, "client_id", "passport_num", "since", "until"
    )
    return (
        intersect_periods(
            intersect_periods(cards, accounts, "account_num"), clients, "client_id"
        )
        .select(
            "card_num",
            "account_num",
            "client_id",
            "passport_num",
            "held_from",
            "held_to",
        )
        .distinct()
    )
