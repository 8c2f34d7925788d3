"""Sequence rules that compare a transaction with the previous and next ones on the same card.

A card's transactions are ordered by timestamp, with the other columns as tie-breakers, so results
are deterministic. Transactions with a null card number or timestamp are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.rules import (
    DIFFERENT_CITIES,
    PROBING_WINDOW,
    SELECTION_AMOUNT,
    TRAVEL_WINDOW,
    is_impossible_travel,
    is_amount_probing,
)
from ledgerwatch.functions.times import day_of, seconds_between
from ledgerwatch.functions.values import (
    all_not_null,
    null_as_false,
    is_rejected,
    unpivot_values,
)
from ledgerwatch.history.holders import (
    build_holder_periods,
    get_loaded_span,
    materialize_periods,
)
from ledgerwatch.history.terminals import terminal_cities, with_city
from ledgerwatch.model import SUCCESS, TRANSACTION_COLUMNS
from ledgerwatch.operators.joins import lookup
from ledgerwatch.operators.sequence import with_neighbours, with_next_marked
from ledgerwatch.operators.skew import SliceSample, sample_table
from ledgerwatch.operators.timeline import in_period
from ledgerwatch.sources.scratch import materialize
from ledgerwatch.sources.warehouse import Warehouse

TIME_ORDER = (
    "trans_date",
    *(name for name in TRANSACTION_COLUMNS if name != "trans_date"),
)
CARD_ORDER = tuple(name for name in TIME_ORDER if name != "card_num")

# Output column -> (source column, row offset). Positive offsets are leads, negative ones are lags.
LAG_LEAD_COLUMNS = {
    "next_trans_id": ("trans_id", 1),
    "next_card_num": ("card_num", 1),
    "next_city": ("city", 1),
    "next_date": ("trans_date", 1),
    "next_amt": ("amt", 1),
    "prev_date": ("trans_date", -1),
    "prev_amt": ("amt", -1),
    "prev_result": ("oper_result", -1),
    "prevprev_date": ("trans_date", -2),
    "prevprev_amt": ("amt", -2),
    "prevprev_result": ("oper_result", -2),
}
TRAVEL_COLUMNS = ("next_city", "next_date")
PROBING_COLUMNS = (
    "prev_amt",
    "prev_result",
    "prevprev_date",
    "prevprev_amt",
    "prevprev_result",
)

SWEEP_MINUTES = (5, 10, 20, 30, 60, 120)


def on_a_card(transactions: DataFrame) -> DataFrame:
    """Filter to transactions with a non-null card number and timestamp."""
    return transactions.filter(all_not_null("card_num", "trans_date"))


def sample_card_transactions(transactions: DataFrame) -> SliceSample:
    """Sample stored transactions and filter the sample with :func:`on_a_card`."""
    return sample_table(transactions).transform(on_a_card)


def with_lag_lead(
    df: DataFrame,
    columns: Sequence[str],
    sample: SliceSample,
    attach: tuple[DataFrame, Column] | None = None,
) -> DataFrame:
    """Add the requested ``LAG_LEAD_COLUMNS`` to transactions with a non-null card and timestamp."""
    specs = {name: LAG_LEAD_COLUMNS[name] for name in columns}
    return with_neighbours(df, "card_num", CARD_ORDER, specs, sample, attach)


def with_city_and_lag_lead(
    transactions: DataFrame, cities: DataFrame, *columns: str
) -> DataFrame:
    """Add each transaction's ``city`` and the requested ``LAG_LEAD_COLUMNS``."""
    sample = sample_card_transactions(transactions)
    return with_lag_lead(
        with_city(on_a_card(transactions), cities, sample), columns, sample
    )


def find_city_changes(
    transactions: DataFrame, cities: DataFrame, limit: timedelta = TRAVEL_WINDOW
) -> DataFrame:
    """Return transactions whose card is next used in another city less than ``limit`` later."""
    gap = seconds_between("trans_date", "next_date").alias("gap_seconds")
    return (
        with_city_and_lag_lead(transactions, cities, "next_trans_id", *TRAVEL_COLUMNS)
        .filter(is_impossible_travel(limit))
        .select(
            "trans_id",
            "card_num",
            "trans_date",
            "city",
            "next_trans_id",
            "next_city",
            gap,
        )
    )


def find_amount_probes(
    transactions: DataFrame, limit: timedelta = PROBING_WINDOW
) -> DataFrame:
    """Return successes directly after two rejections, with decreasing amounts, within ``limit``."""
    span = seconds_between("prevprev_date", "trans_date").alias("span_seconds")
    return (
        with_lag_lead(
            on_a_card(transactions),
            PROBING_COLUMNS,
            sample_card_transactions(transactions),
        )
        .filter(is_amount_probing(limit))
        .select(
            "trans_id",
            "card_num",
            "trans_date",
            "amt",
            "prev_amt",
            "prevprev_amt",
            span,
        )
    )


def card_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with its card's next city and timestamp and two previous operations.

    Use the result to prototype new sequence rules in plain SQL.
    """
    warehouse = Warehouse(spark, data_dir)
    columns = (*TRAVEL_COLUMNS, "prev_date", *PROBING_COLUMNS)
    df = with_city_and_lag_lead(
        warehouse["fact_transactions"], terminal_cities(warehouse), *columns
    )
    return df.select(
        "trans_id", "card_num", "trans_date", "amt", "oper_result", "city", *columns
    )


def rule_different_cities(
    spark: SparkSession, data_dir: str, limit: timedelta = TRAVEL_WINDOW
) -> DataFrame:
    """Flag a transaction when its card is next used in another city less than ``limit`` later.

    Impossible travel suggests that one of the two used a cloned card. The default limit is an hour.
    """
    warehouse = Warehouse(spark, data_dir)
    return find_city_changes(
        warehouse["fact_transactions"], terminal_cities(warehouse), limit
    )


def rule_selection_amount(
    spark: SparkSession, data_dir: str, limit: timedelta = PROBING_WINDOW
) -> DataFrame:
    """Flag a success directly after two rejections, with decreasing amounts, within ``limit``.

    This suggests someone is probing the card's available balance. The default limit is 20 minutes.
    """
    return find_amount_probes(Warehouse(spark, data_dir)["fact_transactions"], limit)


def rule_threshold_sweep(
    spark: SparkSession, data_dir: str, minutes: Sequence[int] = SWEEP_MINUTES
) -> DataFrame:
    """Backtest the two time-based rules by counting their hits at several thresholds.

    Transactions are sorted once for all thresholds. Every rule and threshold pair gets a row, even
    if it has no hits.
    """
    warehouse = Warehouse(spark, data_dir)
    max_limit = timedelta(minutes=max(minutes))
    elapsed = {
        DIFFERENT_CITIES: F.when(
            is_impossible_travel(max_limit), seconds_between("trans_date", "next_date")
        ),
        SELECTION_AMOUNT: F.when(
            is_amount_probing(max_limit), seconds_between("prevprev_date", "trans_date")
        ),
    }
    thresholds = F.explode(F.lit(sorted(set(minutes))))
    transactions = warehouse["fact_transactions"]
    cities = terminal_cities(warehouse)
    hits = (
        with_city_and_lag_lead(transactions, cities, *TRAVEL_COLUMNS, *PROBING_COLUMNS)
        .filter(is_impossible_travel(max_limit) | is_amount_probing(max_limit))
        .select("card_num", unpivot_values("rule_name", "seconds", elapsed))
        .withColumn("limit_minutes", thresholds)
        .filter(F.col("seconds") < F.col("limit_minutes") * 60)
    )
    rules = spark.range(1).select(F.explode(F.lit(list(elapsed))).alias("rule_name"))
    return (
        hits.unionByName(
            rules.withColumn("limit_minutes", thresholds), allowMissingColumns=True
        )
        .groupBy("rule_name", "limit_minutes")
        .agg(
            F.count("card_num").alias("hits"),
            F.count_distinct("card_num").alias("cards"),
        )
    )


def amount_probing_runs(
    spark: SparkSession, data_dir: str, limit: timedelta = PROBING_WINDOW
) -> DataFrame:
    """Reconstruct complete amount-probing attacks: two or more rejections followed by a success.

    A rejection continues a run (``leads_on``) if the card's next transaction is for a lower amount
    and within ``limit``. Each rejection is matched to the last transaction of its run, and a run
    that ends in a success is an attack.
    """
    transactions = Warehouse(spark, data_dir)["fact_transactions"]
    columns = ("next_date", "next_amt", "prev_date", "prev_amt", "prev_result")
    amount, ts = F.col("amt"), F.col("trans_date")
    next_in_window = F.col("next_date") - ts < F.lit(limit)
    continues_run = null_as_false(
        is_rejected() & (F.col("next_amt") < amount) & next_in_window
    )
    prev_in_window = ts - F.col("prev_date") < F.lit(limit)
    follows_probe = (
        is_rejected("prev_result") & (amount < F.col("prev_amt")) & prev_in_window
    )
    run_rows = materialize(
        with_lag_lead(
            on_a_card(transactions), columns, sample_card_transactions(transactions)
        )
        .filter(continues_run | follows_probe)
        .select(*transactions.columns, continues_run.alias("leads_on"))
    )
    # Tie-breaker for exact duplicates: a row that ends a run sorts before one that continues a run.
    order_cols = (*CARD_ORDER, "leads_on")
    run_end = F.col("end")
    return (
        with_next_marked(run_rows, "card_num", order_cols, ~F.col("leads_on"), "end")
        .filter(F.col("leads_on") & (run_end.oper_result == SUCCESS))
        .filter(run_end.trans_date - ts < F.lit(limit))
        .groupBy("card_num", "end")
        .agg(
            F.count("*").alias("rejects"),
            F.min(ts).alias("first_date"),
            F.max(amount).alias("first_amt"),
        )
        .filter(F.col("rejects") >= 2)
        .select("*", "end.trans_id", "end.trans_date", "end.amt")
        .select(
            "trans_id",
            "card_num",
            "trans_date",
            "amt",
            "rejects",
            "first_date",
            "first_amt",
        )
    )


def client_different_cities(
    spark: SparkSession, data_dir: str, limit: timedelta = TRAVEL_WINDOW
) -> DataFrame:
    """Detect impossible travel across all of a client's cards, which the per-card rule misses.

    Each transaction is attributed to the client who held the card on the transaction date.
    """
    warehouse = Warehouse(spark, data_dir)
    transactions = warehouse["fact_transactions"]
    periods = build_holder_periods(warehouse, get_loaded_span(warehouse))
    clients = materialize_periods(periods.filter(F.isnotnull("client_id")), "client_id")
    sample = sample_table(transactions)

    def with_client(df: DataFrame) -> DataFrame:
        join_condition = in_period(day_of("trans_date"))
        joined = lookup(
            df, clients, "card_num", "inner", where=join_condition, like=sample
        )
        return joined.drop("start", "stop")

    enriched = with_client(with_city(transactions, terminal_cities(warehouse), sample))
    specs = {
        name: LAG_LEAD_COLUMNS[name]
        for name in ("next_card_num", "next_date", "next_city")
    }
    return (
        with_neighbours(
            enriched, "client_id", TIME_ORDER, specs, sample.transform(with_client)
        )
        .filter(is_impossible_travel(limit))
        .select("client_id", "trans_id", "card_num", "trans_date", "city", *specs)
    )
