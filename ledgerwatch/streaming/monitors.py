"""Streaming monitors that aggregate transactions by city, terminal and card."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.fraud.sequences import on_a_card
from ledgerwatch.functions.times import HOUR, time_bucket, bucket_start
from ledgerwatch.functions.values import is_rejected, money_total
from ledgerwatch.history.terminals import terminal_cities, with_city
from ledgerwatch.operators.frames import distinct_days, with_adjacent_days
from ledgerwatch.operators.spans import merge_spans
from ledgerwatch.sources.scratch import materialize
from ledgerwatch.sources.warehouse import Warehouse
from ledgerwatch.streaming.batches import Arrivals, TableSink, read_arrivals_stream
from ledgerwatch.streaming.touched import AffectedKeys

CITY_HOURS_TABLE = "city_hours"
TERMINAL_HOURS_TABLE = "terminal_hours"
ALL_BURSTS_TABLE = "card_bursts"
REJECTED_BURSTS_TABLE = "card_bursts_rejected"

# The inactivity gap that ends a burst, and the minimum number of rejections to report one.
BURST_GAP = timedelta(minutes=20)
MIN_REJECTS = 2
# Bursts are partitioned by start day. Those at least this long go to the null partition,
# because an adjacent-day lookup could miss them.
LONG_BURST = timedelta(hours=23)


def _with_count_columns(transactions: DataFrame) -> DataFrame:
    counts = {
        "transactions": F.lit(1).cast("long"),
        "rejects": is_rejected().cast("long"),
    }
    return transactions.withColumns(counts)


def _update_hourly_totals(
    warehouse: Warehouse, table: str, key: str, batch: DataFrame
) -> None:
    """Upsert hourly totals per key, including null keys. Skip rows with a null ``trans_date``."""

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(key, "hour_start").agg(
            F.sum("transactions").alias("transactions"),
            F.sum("rejects").alias("rejects"),
            money_total("amount").alias("amount"),
        )

    hour = bucket_start(time_bucket("trans_date", HOUR), HOUR)
    dated_df = _with_count_columns(batch.filter(F.isnotnull("trans_date")))
    batch_totals = materialize(
        aggregate_totals(
            dated_df.withColumns({"hour_start": hour, "amount": F.col("amt")})
        )
    )
    warehouse.declare(table, batch_totals.schema, by_day="hour_start", order=[key])
    AffectedKeys(batch_totals, key, "hour_start").revise(
        warehouse,
        table,
        lambda existing_df: aggregate_totals(existing_df.unionByName(batch_totals)),
        distinct_days(batch_totals, "hour_start"),
    )


def stream_city_traffic(
    spark: SparkSession,
    arrivals: Arrivals,
    data_dir: str,
    target_dir: str,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain hourly transaction, rejection and amount totals per city in ``city_hours``.

    Outages and rejection spikes show up here long before the daily run. Each micro-batch updates
    only the hours in which it has transactions.
    """

    def merge_batch(warehouse: Warehouse, batch: DataFrame) -> None:
        enriched_df = with_city(batch, terminal_cities(Warehouse(spark, data_dir)))
        _update_hourly_totals(warehouse, CITY_HOURS_TABLE, "city", enriched_df)

    transactions = read_arrivals_stream(spark, arrivals, "fact_transactions")
    return TableSink(target_dir, CITY_HOURS_TABLE, merge_batch).follow(
        transactions, every
    )


def stream_terminal_rejects(
    spark: SparkSession,
    arrivals: Arrivals,
    target_dir: str,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain hourly transaction, rejection and amount totals per terminal in ``terminal_hours``.

    There is no watermark: a transaction is added to its hour no matter how late it arrives.
    """

    def merge_batch(warehouse: Warehouse, batch: DataFrame) -> None:
        _update_hourly_totals(
            warehouse,
            TERMINAL_HOURS_TABLE,
            "terminal",
            batch.filter(F.isnotnull("terminal")),
        )

    transactions = read_arrivals_stream(spark, arrivals, "fact_transactions")
    return TableSink(target_dir, TERMINAL_HOURS_TABLE, merge_batch).follow(
        transactions, every
    )


def _update_bursts(warehouse: Warehouse, batch: DataFrame) -> None:
    incoming_df = _with_count_columns(on_a_card(batch)).selectExpr(
        "card_num",
        "trans_date AS first_date",
        "trans_date AS last_date",
        "transactions",
        "rejects",
        "trans_date AS filed_under",
    )
    for table in (ALL_BURSTS_TABLE, REJECTED_BURSTS_TABLE):
        warehouse.declare(
            table, incoming_df.schema, by_day="filed_under", order=["card_num"]
        )
    days = {None, *with_adjacent_days(distinct_days(incoming_df, "first_date"))}
    is_short = F.col("last_date") - F.col("first_date") < F.lit(LONG_BURST)
    max_rows = (
        warehouse.read_days(ALL_BURSTS_TABLE, days).unionByName(incoming_df).count()
    )

    def merge_bursts(existing_df: DataFrame) -> DataFrame:
        return merge_spans(
            existing_df.unionByName(incoming_df),
            ["card_num"],
            "first_date",
            "last_date",
            continues=lambda start, max_end: start - max_end < F.lit(BURST_GAP),
            totals={"transactions": F.sum, "rejects": F.sum},
            slot=time_bucket("first_date", BURST_GAP),
            expected_rows=max_rows,
        ).withColumn("filed_under", F.when(is_short, F.col("first_date")))

    affected_cards = AffectedKeys(incoming_df, "card_num")
    bursts = affected_cards.revise(warehouse, ALL_BURSTS_TABLE, merge_bursts, days)
    rejected_bursts = affected_cards.among(
        bursts.filter(F.col("rejects") >= MIN_REJECTS)
    )
    affected_cards.revise(
        warehouse, REJECTED_BURSTS_TABLE, lambda _: rejected_bursts, days
    )


def stream_card_bursts(
    spark: SparkSession,
    arrivals: Arrivals,
    target_dir: str,
    every: timedelta | None = None,
) -> DataFrame:
    """Report bursts of activity on a card with repeated rejections, regardless of amount.

    All bursts are stored in ``card_bursts``, because a late transaction can extend one or merge
    two. Those with enough rejections are written to ``card_bursts_rejected``, even if still open.
    """
    transactions = read_arrivals_stream(spark, arrivals, "fact_transactions")
    sink = TableSink(target_dir, REJECTED_BURSTS_TABLE, _update_bursts)
    return sink.follow(transactions, every).drop("filed_under")
