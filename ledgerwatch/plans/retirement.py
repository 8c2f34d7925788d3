"""Archive old warehouse rows to cold storage, which is a separate warehouse.

The two cannot be committed atomically, so cold storage commits first and each keeps a move
counter. If cold storage is one move ahead, the job failed between the commits and the warehouse
still has those rows. The next run then restarts from the cold storage version before that move.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.times import day_literal, day_of
from ledgerwatch.functions.values import MONEY_TOTAL_TYPE, null_as_false, money_total
from ledgerwatch.loads.transactions import FACT
from ledgerwatch.loads.watermarks import get_watermarks
from ledgerwatch.model import (
    BANK_DIMENSIONS,
    DEFAULT_REPORT_DATE,
    DIMENSIONS,
    DAY_PARTITION_COLUMNS,
)
from ledgerwatch.operators.frames import union_all
from ledgerwatch.session import run_in_parallel
from ledgerwatch.sources.scratch import temporary_path
from ledgerwatch.sources.warehouse import Warehouse, writing

log = logging.getLogger(__name__)

COLD_PUBLISHED = "cold storage published"
# The date column of each table that is compared with the retention cutoff.
RETENTION_DATE_COLUMNS = {FACT: "trans_date"} | {
    dimension.history: "effective_to" for dimension in DIMENSIONS
}


def _open_for_move(warehouse: Warehouse, cold_dir: str) -> Warehouse:
    """Open cold storage at the version consistent with the warehouse and start a new move."""
    cold = Warehouse(warehouse.spark, cold_dir)
    latest_version = base_version = cold.version
    completed_moves = warehouse.state.get("moves_to_cold", 0)
    last_move = cold.state.get("last_move", {"number": 0, "from": warehouse.root})
    belongs_to_warehouse = last_move["from"] == warehouse.root != cold.root
    if not belongs_to_warehouse or last_move["number"] not in (
        completed_moves,
        completed_moves + 1,
    ):
        raise ValueError(f"{cold.root} is not the cold storage of {warehouse.root}")
    if last_move["number"] > completed_moves:
        base_version = last_move["base"]
        cold = Warehouse(warehouse.spark, cold_dir, version=base_version)
        cold.version = latest_version
    warehouse.state["moves_to_cold"] = completed_moves + 1
    cold.state["last_move"] = {
        "number": completed_moves + 1,
        "from": warehouse.root,
        "base": base_version,
    }
    return cold


def _move_to_cold_storage(
    warehouse: Warehouse, cold: Warehouse, table: str, cutoff: date
) -> None:
    """Archive expired rows. Day-partitioned tables scan only old partitions and need no rewrite."""
    df = warehouse[table]
    is_expired = F.col(RETENTION_DATE_COLUMNS[table]) < day_literal(cutoff)
    warehouse.declare(table, df.schema)
    cold.declare(table, df.schema, DAY_PARTITION_COLUMNS.get(table))
    if warehouse.is_split(table):
        expired_days = [day for day in warehouse.days(table) if day < cutoff]
        cold.append(table, warehouse.read_days(table, expired_days))
        warehouse.replace_days(
            table, df.limit(0), RETENTION_DATE_COLUMNS[table], expired_days
        )
    elif not df.filter(is_expired).isEmpty():
        cold.append(table, df.filter(is_expired))
        warehouse.replace(table, df.filter(~null_as_false(is_expired)))


def _daily_tier_totals(warehouse: Warehouse, table: str, tier: str) -> DataFrame:
    df = warehouse[table]
    amount = money_total("amt") if table == FACT else F.lit(None).cast(MONEY_TOTAL_TYPE)
    return df.groupBy(
        F.lit(table).alias("table_name"),
        day_of(RETENTION_DATE_COLUMNS[table]).alias("last_day"),
        F.lit(tier).alias("tier"),
    ).agg(
        F.count("*").alias("stored_rows"),
        F.count_distinct(df.columns[0]).alias("distinct_ids"),
        amount.alias("amount"),
    )


def retire_old_rows(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    cold_dir: str | None = None,
    cutoff: date = DEFAULT_REPORT_DATE.replace(day=1),
    *,
    progress: Callable[[str], None] = log.info,
) -> DataFrame:
    """Move transactions and dimension versions that ended before ``cutoff`` to cold storage.

    Watermarks and all versions effective on or after the cutoff are retained. Safe to rerun after
    a failure. Returns control totals per table and day, read back from both storage tiers.
    """
    if bool(target_dir) != bool(cold_dir):
        raise ValueError(
            "give both the warehouse to change and its cold storage, or neither"
        )
    with writing(spark, data_dir, target_dir) as warehouse:
        # Persist any watermarks still derived from table contents before rows are removed.
        get_watermarks(
            warehouse,
            ["transactions", *(dimension.name for dimension in BANK_DIMENSIONS)],
        )
        if not cold_dir:
            warehouse.state.pop("moves_to_cold", None)
        cold = _open_for_move(warehouse, cold_dir or temporary_path(spark))
        run_in_parallel(
            spark,
            (
                partial(_move_to_cold_storage, warehouse, cold, table, cutoff)
                for table in RETENTION_DATE_COLUMNS
            ),
        )
        cold.publish()
        progress(COLD_PUBLISHED)
    tiers = {"cold": cold, "warehouse": warehouse}
    return union_all(
        _daily_tier_totals(tiers[tier], table, tier)
        for table in RETENTION_DATE_COLUMNS
        for tier in tiers
    )
