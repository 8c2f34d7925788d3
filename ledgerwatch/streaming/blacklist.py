"""Join a transaction stream with a stream of blacklist entries."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.fraud.sequences import on_a_card
from ledgerwatch.functions.times import day_of
from ledgerwatch.functions.values import all_not_null
from ledgerwatch.history.holders import (
    HOLDER_HISTORIES,
    build_holder_periods,
    join_point_in_time,
)
from ledgerwatch.operators.frames import union_all, without_rows
from ledgerwatch.operators.joins import lookup
from ledgerwatch.operators.timeline import DaySpan
from ledgerwatch.sources.scratch import materialize
from ledgerwatch.sources.warehouse import Warehouse
from ledgerwatch.streaming.batches import (
    Arrivals,
    TableSink,
    read_arrivals_stream,
    prepare_periods,
)
from ledgerwatch.streaming.touched import AffectedKeys

MATCHES_TABLE = "blacklist_matches"
ENTRIES_TABLE = "blacklist_entries_seen"
PASSPORT_USES_TABLE = "passport_uses_seen"
PERIODS_TABLE = "passport_periods"


def _append_new_entries(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Append and return the batch's blacklist entries that are not already stored."""
    key_cols = ("passport_num", "entry_dt")
    entries = batch.filter(all_not_null(*key_cols)).select(*key_cols)
    warehouse.declare(ENTRIES_TABLE, entries.schema)
    return warehouse.append(
        ENTRIES_TABLE, without_rows(entries, warehouse[ENTRIES_TABLE])
    )


def _enrich_with_passports(
    warehouse: Warehouse, static_tables: Warehouse, batch: DataFrame
) -> DataFrame:
    """Add the cardholder's client ID and passport number as of each transaction's date."""

    def build_periods(span: DaySpan) -> dict[str, DataFrame]:
        holders = build_holder_periods(static_tables, span).filter(
            F.isnotnull("passport_num")
        )
        return {
            PERIODS_TABLE: holders.select(
                "card_num", "start", "stop", "client_id", "passport_num"
            )
        }

    transactions = on_a_card(batch).select("trans_id", "card_num", "trans_date", "amt")
    fingerprint = static_tables.fingerprint(*HOLDER_HISTORIES)
    prepare_periods(
        warehouse, PERIODS_TABLE, fingerprint, DaySpan.of(transactions), build_periods
    )
    return join_point_in_time(transactions, warehouse[PERIODS_TABLE], "inner")


def _match_blacklist(transactions: DataFrame, entries: DataFrame) -> DataFrame:
    is_blacklisted = day_of("trans_date") >= F.col("entry_dt")
    return lookup(transactions, entries, "passport_num", "inner", where=is_blacklisted)


def _merge(data_dir: str, warehouse: Warehouse, batch: DataFrame) -> None:
    """Append matches of past transactions to new entries and new transactions to all entries."""
    new_txns = _enrich_with_passports(
        warehouse, Warehouse(warehouse.spark, data_dir), batch
    )
    warehouse.declare(
        PASSPORT_USES_TABLE,
        new_txns.schema,
        by_day="trans_date",
        order=["passport_num"],
    )
    new_entries = _append_new_entries(warehouse, batch)
    min_entry_dt = new_entries.agg(F.min("entry_dt")).first()[0]
    affected_days = [
        day
        for day in warehouse.days(PASSPORT_USES_TABLE)
        if min_entry_dt and day >= min_entry_dt
    ]
    past_txns = AffectedKeys(new_entries, "passport_num").among(
        warehouse.read_days(PASSPORT_USES_TABLE, affected_days)
    )
    past_txn_matches = _match_blacklist(materialize(past_txns), new_entries)
    new_txn_matches = _match_blacklist(
        warehouse.append(PASSPORT_USES_TABLE, new_txns), warehouse[ENTRIES_TABLE]
    )
    warehouse.append(MATCHES_TABLE, past_txn_matches.union(new_txn_matches))


def stream_blacklist_matches(
    spark: SparkSession,
    arrivals: Arrivals,
    sheets: Arrivals,
    data_dir: str,
    target_dir: str,
    every: timedelta | None = None,
) -> DataFrame:
    """Match transactions with blacklist entries, regardless of arrival order.

    ``blacklist_matches`` gets one row per transaction and entry where the cardholder's passport was
    blacklisted on or before the transaction date. Entries repeated across sheets are deduplicated.
    """
    transactions = read_arrivals_stream(spark, arrivals, "fact_transactions")
    combined = union_all(
        [transactions, read_arrivals_stream(spark, sheets, "blacklist_sheets")]
    )
    return TableSink(target_dir, MATCHES_TABLE, partial(_merge, data_dir)).follow(
        combined, every
    )
