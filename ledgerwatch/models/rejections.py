"""Predict each transaction's rejection probability to help detect anomalous results."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.times import day_literal, is_at_night
from ledgerwatch.functions.values import null_as_false, is_rejected
from ledgerwatch.model import DEFAULT_REPORT_DATE, OPERATION_TYPES, REJECT, SUCCESS
from ledgerwatch.models.chances import fit_classifier, with_score
from ledgerwatch.operators.joins import lookup
from ledgerwatch.session import run_in_parallel
from ledgerwatch.sources.warehouse import Warehouse, writing

MODEL = "reject_model"
# Tables of historical statistics per card and per terminal, by join key.
STATS_TABLES = {"card_num": "reject_model_cards", "terminal": "reject_model_terminals"}
# Pseudo-count of transactions used to smooth each entity's rejection rate towards the global rate.
PRIOR_COUNT = 20


def _labelled_transactions(transactions: DataFrame) -> DataFrame:
    """Keep dated transactions that succeeded or were rejected, adding the label and log amount."""
    return transactions.filter(
        F.isnotnull("trans_date") & F.col("oper_result").isin(SUCCESS, REJECT)
    ).withColumns(
        {"rejected": is_rejected(), "size": F.log1p(F.greatest("amt", F.lit(0)))}
    )


def _write_entity_stats(warehouse: Warehouse, past: DataFrame, key: str) -> DataFrame:
    stats = past.groupBy(key).agg(
        F.count("*").alias(f"{key}_uses"),
        F.count_if("rejected").alias(f"{key}_rejects"),
        F.sum("size").alias(f"{key}_sizes"),
    )
    return warehouse.replace(STATS_TABLES[key], stats)


def _with_entity_stats(warehouse: Warehouse, transactions: DataFrame) -> DataFrame:
    df = transactions
    for key, table in STATS_TABLES.items():
        df = lookup(df, warehouse[table], key, like=transactions)
    return df.fillna(
        0, [name for name in df.columns if name not in transactions.columns]
    )


def _leave_one_out(df: DataFrame) -> DataFrame:
    """Subtract each transaction from its own entity statistics to prevent target leakage.

    Nothing is subtracted for a null card or terminal, since a null key matches no statistics.
    """
    contributions = {
        "uses": F.lit(1),
        "rejects": F.col("rejected").cast("int"),
        "sizes": F.col("size"),
    }
    return df.withColumns(
        {
            f"{key}_{stat}": F.col(f"{key}_{stat}")
            - F.when(F.isnull(key), 0).otherwise(contribution)
            for key in STATS_TABLES
            for stat, contribution in contributions.items()
        }
    )


def _build_features(warehouse: Warehouse) -> list[Column]:
    log_amount = F.col("size")

    def smoothed_log_odds(key: str) -> Column:
        smoothed_rejects = (
            F.col(f"{key}_rejects") + PRIOR_COUNT * warehouse.state["rejected_share"]
        )
        reject_rate = smoothed_rejects / (F.col(f"{key}_uses") + PRIOR_COUNT)
        return F.log(reject_rate / (1 - reject_rate))

    mean_log_amount = F.try_divide("card_num_sizes", "card_num_uses")
    return [
        log_amount,
        log_amount == 0,
        F.coalesce(F.when(log_amount > 0, log_amount - mean_log_amount), F.lit(0)),
        is_at_night("trans_date"),
        *map(smoothed_log_odds, STATS_TABLES),
        *(
            null_as_false(F.col("oper_type") == oper_type)
            for oper_type in OPERATION_TYPES
        ),
    ]


def score_rejections(warehouse: Warehouse, transactions: DataFrame) -> DataFrame:
    """Score transactions that came after the saved model's training cutoff."""
    df = _with_entity_stats(warehouse, _labelled_transactions(transactions))
    scored = with_score(warehouse, MODEL, df, _build_features(warehouse))
    return scored.select("trans_id", "card_num", "trans_date", "rejected", "score")


def reject_model(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    cutoff: date = DEFAULT_REPORT_DATE - timedelta(13),
) -> DataFrame:
    """Train a rejection model on transactions before ``cutoff`` and score those on or after it.

    The features are the log amount, its deviation from the card's mean, the operation type, the
    time of day, and the card and terminal rejection rates before the cutoff.
    """
    before_cutoff = F.col("trans_date") < day_literal(cutoff)
    with writing(spark, data_dir, target_dir) as warehouse:
        history = _labelled_transactions(
            warehouse["fact_transactions"].filter(before_cutoff)
        )
        entity_stats = run_in_parallel(
            spark,
            (
                partial(_write_entity_stats, warehouse, history, key)
                for key in STATS_TABLES
            ),
        )
        global_reject_rate = F.expr(
            "(nvl(sum(terminal_rejects), 0) + 1) / (nvl(sum(terminal_uses), 0) + 2)"
        )
        warehouse.state["rejected_share"] = (
            entity_stats[-1].agg(global_reject_rate).first()[0]
        )
        train_df = _leave_one_out(_with_entity_stats(warehouse, history))
        fit_classifier(
            warehouse, MODEL, train_df, _build_features(warehouse), "rejected"
        )
    return score_rejections(
        warehouse, warehouse["fact_transactions"].filter(~before_cutoff)
    )
