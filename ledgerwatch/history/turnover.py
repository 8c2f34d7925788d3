"""Daily account inflows and outflows from card transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.times import day_of
from ledgerwatch.functions.values import (
    MONEY_TOTAL_TYPE,
    all_not_null,
    null_as_false,
    money_total,
)
from ledgerwatch.history.holders import (
    get_loaded_span,
    materialize_periods,
    trim_card_numbers,
)
from ledgerwatch.model import CARDS, DEPOSIT, OPERATION_TYPES, SUCCESS
from ledgerwatch.operators.timeline import in_period, build_effective_periods
from ledgerwatch.sources.warehouse import writing

TURNOVER = "account_turnover"


def account_turnover(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Aggregate daily inflows and outflows per account, with a running net total.

    Successful transactions are attributed to the card's account as of the transaction date.
    Unmatched ones are grouped under a null account so totals reconcile with the transactions.
    Pre-aggregating by card and day limits skew in the history join to one row per key per day.
    """
    oper_type = F.col("oper_type")
    directions = {
        "paid_in": oper_type == DEPOSIT,
        "paid_out": oper_type.isin(*OPERATION_TYPES) & (oper_type != DEPOSIT),
        "other_amt": ~null_as_false(oper_type.isin(*OPERATION_TYPES)),
    }
    amounts = (
        F.sum(F.when(cond, F.col("amt"))).alias(name)
        for name, cond in directions.items()
    )
    running_window = Window.partitionBy("account_num").orderBy("trans_day")
    net = (
        F.sum(F.col("paid_in") - F.col("paid_out"))
        .over(running_window)
        .cast(MONEY_TOTAL_TYPE)
    )
    with writing(spark, data_dir, target_dir) as warehouse:
        periods = build_effective_periods(
            trim_card_numbers(warehouse), CARDS, get_loaded_span(warehouse)
        )
        accounts = materialize_periods(periods.filter("in_force"), "account_num")
        join_condition = (F.col("card") == F.col("card_num")) & in_period(
            F.col("trans_day")
        )
        turnover = (
            warehouse["fact_transactions"]
            .filter(
                all_not_null("trans_date", "amt") & (F.col("oper_result") == SUCCESS)
            )
            .groupBy(
                F.col("card_num").alias("card"), day_of("trans_date").alias("trans_day")
            )
            .agg(F.count("*").alias("transactions"), *amounts)
            .join(accounts, join_condition, "left")
            .groupBy("account_num", "trans_day")
            .agg(
                F.sum("transactions").alias("transactions"),
                *(money_total(name).alias(name) for name in directions),
            )
        )
        return warehouse.replace(TURNOVER, turnover.withColumn("running_net", net))
