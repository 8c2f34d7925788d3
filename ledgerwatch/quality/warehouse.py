"""Warehouse checks for referential integrity, duplicate transactions and drift from the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.text import trimmed_card_num
from ledgerwatch.functions.times import day_of
from ledgerwatch.functions.values import MONEY_TOTAL_TYPE, null_as_false
from ledgerwatch.functions.versions import changed_after, is_active
from ledgerwatch.history.holders import get_loaded_span, trim_card_numbers
from ledgerwatch.loads.watermarks import watermark
from ledgerwatch.model import CARDS, CLIENTS, TERMINALS, Dimension
from ledgerwatch.operators.frames import count_occurrences, union_all
from ledgerwatch.operators.joins import lookup, materialize_for_join
from ledgerwatch.operators.timeline import in_period, build_effective_periods
from ledgerwatch.sources.scratch import materialize
from ledgerwatch.sources.warehouse import Warehouse


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced cards, terminals, accounts and clients missing from their history tables.

    Rows with a null foreign key are counted under a null ``missing_id``.
    """
    warehouse = Warehouse(spark, data_dir)
    fact_df = warehouse["fact_transactions"]
    cards_df = warehouse["card_hist"]
    accounts_df = warehouse["account_hist"]
    terminals_df = warehouse["terminal_hist"]
    clients_df = warehouse["client_hist"]
    relationships = {
        "transaction-card": (
            fact_df.select("card_num"),
            cards_df.select(trimmed_card_num()),
        ),
        "transaction-terminal": (
            fact_df.select("terminal"),
            terminals_df.select("terminal_id"),
        ),
        "card-account": (
            cards_df.select("account_num"),
            accounts_df.select("account_num"),
        ),
        "account-client": (
            accounts_df.select("client"),
            clients_df.select("client_id"),
        ),
    }
    return union_all(
        count_occurrences(child_keys_df.toDF("missing_id"), "referring_rows")
        .join(parent_keys_df.toDF("missing_id").distinct(), "missing_id", "anti")
        .select(F.lit(relationship).alias("link"), "*")
        for relationship, (child_keys_df, parent_keys_df) in relationships.items()
    )


def uses_out_of_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions on a known card or terminal that had no effective version on that day.

    Either a closed card or a removed terminal is still in use, or the history has a gap. The
    point-in-time rules cannot resolve the cardholder or city for these transactions. ``dimension``
    indicates whether the card or the terminal was inactive.
    """
    warehouse = Warehouse(spark, data_dir)
    transactions_df = warehouse["fact_transactions"].drop("oper_type", "oper_result")
    loaded_span = get_loaded_span(warehouse)

    def find_inactive_usage(
        history_df: DataFrame, dimension: Dimension, join_key: str
    ) -> DataFrame:
        keys_df = history_df.select(dimension.key).distinct()
        periods_df = keys_df.join(
            build_effective_periods(history_df, dimension, loaded_span),
            dimension.key,
            "left",
        )
        inactive_df = periods_df.filter(~null_as_false(F.col("in_force"))).select(
            dimension.key, "start", "stop"
        )
        lookup_df = materialize(inactive_df.withColumnRenamed(dimension.key, join_key))
        in_inactive_period = F.isnotnull("trans_date") & (
            F.isnull("start") | in_period(day_of("trans_date"))
        )
        matched_df = lookup(
            transactions_df, lookup_df, join_key, "semi", where=in_inactive_period
        )
        return matched_df.withColumn("dimension", F.lit(dimension.name))

    card_usage_df = find_inactive_usage(trim_card_numbers(warehouse), CARDS, "card_num")
    return card_usage_df.union(
        find_inactive_usage(warehouse["terminal_hist"], TERMINALS, "terminal")
    )


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction IDs and the overcounted amount for each.

    ``variants`` is 1 for exact duplicates and higher when rows with the same ID conflict.
    """
    fact_df = Warehouse(spark, data_dir)["fact_transactions"].filter(
        F.isnotnull("trans_id")
    )
    # Duplicates are rare, so find them using only the ID column before comparing full rows.
    duplicate_ids_df = (
        count_occurrences(fact_df.select("trans_id"))
        .filter(F.col("copies") > 1)
        .drop("copies")
    )
    excess_amount = F.coalesce(F.sum("total") - F.max("amt"), F.lit(0))
    return (
        lookup(fact_df, materialize_for_join(duplicate_ids_df), "trans_id", "semi")
        .groupBy(*fact_df.columns)
        .agg(F.count("*").alias("copies"), F.sum("amt").alias("total"))
        .groupBy("trans_id")
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("variants"),
            F.min("trans_date").alias("first_date"),
            F.max("trans_date").alias("last_date"),
            excess_amount.cast(MONEY_TOTAL_TYPE).alias("excess_amt"),
        )
    )


def reconcile_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source clients with their active versions to detect drift that change dates miss.

    The status is 'only source', 'only warehouse', 'ambiguous', 'differs' or 'equal'. ``pending``
    indicates that the next incremental load will pick up the client anyway.
    """
    warehouse = Warehouse(spark, data_dir)
    attributes = F.struct(*CLIENTS.attributes)
    is_pending = changed_after(watermark(warehouse, CLIENTS.name)).alias("pending")
    source_df = warehouse[CLIENTS.source].select(
        "client_id", attributes.alias("source"), is_pending
    )
    active_df = (
        warehouse[CLIENTS.history]
        .filter(is_active())
        .select("client_id", attributes.alias("live"))
    )
    source_attrs = F.col("source")
    active_attrs = F.col("live")
    status = (
        F.when(active_attrs.isNull(), "only source")
        .when(source_attrs.isNull(), "only warehouse")
        .when(F.col("ambiguous"), "ambiguous")
        .when(source_attrs != active_attrs, "differs")
        .otherwise("equal")
    )
    mismatched_columns = [
        F.when(~source_attrs[name].eqNullSafe(active_attrs[name]), name)
        for name in CLIENTS.attributes
    ]
    return (
        union_all([source_df, active_df])
        .filter(F.isnotnull("client_id"))
        .groupBy("client_id")
        .agg(
            F.max(source_attrs).alias("source"),
            F.max(active_attrs).alias("live"),
            (
                (F.min(source_attrs) != F.max(source_attrs))
                | (F.min(active_attrs) != F.max(active_attrs))
            ).alias("ambiguous"),
            null_as_false(F.bool_or("pending")).alias("pending"),
        )
        .withColumn("status", status)
        .withColumn(
            "differing",
            F.when(F.col("status") == "differs", F.concat_ws(",", *mismatched_columns)),
        )
        .select("client_id", "status", "differing", "pending")
    )
