"""Join coverage of the daily report's six tables, computed without running the full join.

Working from the blacklist towards the transactions, each table is pre-aggregated into *weights*:
the joined row count per join key and combination of matched tables. Each key has at most a few
weights, so the cost stays linear regardless of the fan-out caused by versioned rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.history.holders import trim_card_numbers
from ledgerwatch.operators.frames import count_occurrences, union_all
from ledgerwatch.operators.joins import lookup, filter_unmatched
from ledgerwatch.operators.skew import sample_slices
from ledgerwatch.sources.scratch import materialize
from ledgerwatch.sources.warehouse import Warehouse

JOINED_ENTITIES = ("transaction", "card", "account", "client", "blacklist", "terminal")
MATCH_FLAGS = [f"has_{entity}" for entity in JOINED_ENTITIES]


def _propagate_weights(
    join_keys: DataFrame, parent_weights: DataFrame, flag_col: str
) -> DataFrame:
    """Compute a table's weights per ``key`` from those of the table that ``link`` references."""
    joined = lookup(join_keys, parent_weights, "link").withColumn(flag_col, F.lit(True))
    flags = [name for name in joined.columns if name in MATCH_FLAGS]
    weight = F.expr("sum(coalesce(weight, 1)) AS weight")
    return materialize(joined.groupBy(F.col("key").alias("link"), *flags).agg(weight))


def report_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure unmatched rows and fan-out in the daily report's outer join.

    Returns counts of joined rows and distinct transaction ids per combination of matched tables.
    """
    warehouse = Warehouse(spark, data_dir)
    clients = warehouse["client_hist"].selectExpr(
        "client_id AS key", "passport_num AS link"
    )
    accounts = warehouse["account_hist"].selectExpr(
        "account_num AS key", "client AS link"
    )
    cards = trim_card_numbers(warehouse).selectExpr(
        "card_num AS key", "account_num AS link"
    )
    transactions = warehouse["fact_transactions"].selectExpr(
        "trans_id", "card_num AS link", "terminal"
    )
    blacklist = warehouse["fact_blacklist"].selectExpr(
        "passport_num AS link", "true AS has_blacklist"
    )
    terminals = warehouse["terminal_hist"].selectExpr(
        "terminal_id AS terminal", "true AS has_terminal"
    )

    client_weights = _propagate_weights(
        clients, count_occurrences(blacklist, "weight"), "has_client"
    )
    account_weights = _propagate_weights(accounts, client_weights, "has_account")
    card_weights = _propagate_weights(cards, account_weights, "has_card")
    terminal_weights = count_occurrences(terminals, "versions")
    sample = sample_slices(transactions)
    with_card = lookup(transactions, card_weights, "link", like=sample)
    with_terminal = lookup(with_card, terminal_weights, "terminal", like=sample)
    parts = [
        with_terminal.withColumn("has_transaction", F.lit(True)),
        filter_unmatched(card_weights, transactions, "link"),
        filter_unmatched(account_weights, cards, "link"),
        filter_unmatched(client_weights, accounts, "link"),
        filter_unmatched(terminal_weights, transactions, "terminal"),
    ]
    return (
        union_all(parts)
        .fillna(False, MATCH_FLAGS)
        .groupBy(*MATCH_FLAGS)
        .agg(
            F.expr("sum(coalesce(weight, 1) * coalesce(versions, 1)) AS joined_rows"),
            F.count_distinct("trans_id").alias("distinct_ids"),
        )
    )
