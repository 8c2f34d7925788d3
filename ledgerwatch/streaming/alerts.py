"""Generate fraud alerts from a transaction stream.

Rules are evaluated in event-time order, not arrival order. A late transaction can fall between two
previously consecutive ones, so a batch may retract or relabel existing alerts as well as add more.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.fraud.incremental import IncrementalScope
from ledgerwatch.fraud.screening import SCREENED_AGAINST, Screening, report_rows
from ledgerwatch.fraud.sequences import find_amount_probes, find_city_changes, on_a_card
from ledgerwatch.history.terminals import terminal_cities
from ledgerwatch.operators.timeline import DaySpan, clip_periods
from ledgerwatch.sources.warehouse import Warehouse
from ledgerwatch.streaming.batches import (
    Arrivals,
    TableSink,
    read_arrivals_stream,
    prepare_periods,
)

Detector = Callable[[Warehouse, DataFrame], DataFrame]


def _alert_sink(
    target_dir: str, alerts_table: str, time_col: str, detect: Detector
) -> TableSink:
    state_table = f"{alerts_table}_transactions"

    def merge_batch(warehouse: Warehouse, batch: DataFrame) -> None:
        warehouse.declare(state_table, batch.schema, by_day="trans_date")
        snapshot = warehouse.snapshot()
        scope = IncrementalScope.of(
            warehouse.append(state_table, on_a_card(batch)), snapshot, state_table
        )
        scope.revise(
            warehouse, alerts_table, time_col, detect(warehouse, scope.transactions)
        )

    return TableSink(target_dir, alerts_table, merge_batch)


def stream_different_cities(
    spark: SparkSession,
    arrivals: Arrivals,
    data_dir: str,
    target_dir: str,
    every: timedelta | None = None,
) -> DataFrame:
    """Apply the city-change rule to a transaction stream and update ``city_alerts``."""

    def detect(_: Warehouse, transactions: DataFrame) -> DataFrame:
        return find_city_changes(
            transactions, terminal_cities(Warehouse(spark, data_dir))
        )

    stream = read_arrivals_stream(spark, arrivals, "fact_transactions")
    return _alert_sink(target_dir, "city_alerts", "trans_date", detect).follow(
        stream, every
    )


def stream_selection_amount(
    spark: SparkSession,
    arrivals: Arrivals,
    target_dir: str,
    every: timedelta | None = None,
) -> DataFrame:
    """Apply the amount-probing rule to a transaction stream and update ``probing_alerts``."""

    def detect(_: Warehouse, transactions: DataFrame) -> DataFrame:
        return find_amount_probes(transactions)

    stream = read_arrivals_stream(spark, arrivals, "fact_transactions")
    return _alert_sink(target_dir, "probing_alerts", "trans_date", detect).follow(
        stream, every
    )


def stream_fraud_report(
    spark: SparkSession,
    arrivals: Arrivals,
    data_dir: str,
    target_dir: str,
    every: timedelta | None = None,
) -> DataFrame:
    """Incrementally update the point-in-time fraud report in ``rep_fraud_streamed``."""

    def detect(warehouse: Warehouse, transactions: DataFrame) -> DataFrame:
        static_tables = Warehouse(spark, data_dir)

        def build_periods(span: DaySpan) -> dict[str, DataFrame]:
            screening = Screening.over(static_tables, span)
            return {
                "holder_periods": screening.holders,
                "city_periods": screening.cities,
            }

        fingerprint = static_tables.fingerprint(*SCREENED_AGAINST)
        required_span = DaySpan.of(transactions)
        prepare_periods(
            warehouse, "screening", fingerprint, required_span, build_periods
        )
        holders = clip_periods(warehouse["holder_periods"], required_span)
        cached_screening = Screening(holders, warehouse["city_periods"])
        return report_rows(cached_screening.alerts(transactions))

    stream = read_arrivals_stream(spark, arrivals, "fact_transactions")
    return _alert_sink(target_dir, "rep_fraud_streamed", "event_dt", detect).follow(
        stream, every
    )
