"""Load transaction file lines into the fact table.

Duplicate IDs are handled by one of three strategies: append all, keep the first, or upsert the
latest. In each case, invalid lines are written to the quarantine table with their source location
and rejection reason, and the load continues.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.lines import (
    is_data_line,
    line_fault,
    split_line,
    typed_fields,
)
from ledgerwatch.functions.times import day_of
from ledgerwatch.loads.watermarks import set_watermark
from ledgerwatch.model import TRANSACTION_COLUMNS
from ledgerwatch.operators.frames import distinct_days, max_value
from ledgerwatch.operators.joins import lookup, materialize_for_join
from ledgerwatch.session import run_in_parallel
from ledgerwatch.sources.inbox import TRANSACTION_FILES, Inbox
from ledgerwatch.sources.line_files import read_lines
from ledgerwatch.sources.scratch import materialize
from ledgerwatch.sources.warehouse import Warehouse, writing

FACT = "fact_transactions"
QUARANTINE_TABLE = "quarantined_lines"
# Sort key that orders lines by arrival.
ARRIVAL_ORDER = ("file_dt", "file_name", "line_no")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse non-header lines into typed fields and set ``reason`` on those that fail validation."""
    split = lines.filter(is_data_line()).select("*", split_line())
    return split.select(*lines.columns, *typed_fields(), line_fault().alias("reason"))


def get_valid_transactions(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``extra_cols`` followed by the typed transaction fields for each valid line."""
    return (
        validate_lines(lines)
        .filter(F.isnull("reason"))
        .select(*extra_cols, *TRANSACTION_COLUMNS)
    )


def get_invalid_lines(lines: DataFrame, need_id: bool = False) -> DataFrame:
    """Return invalid lines with their source location and first applicable rejection reason."""
    reason = F.coalesce("reason", F.when(F.isnull("trans_id") & need_id, "missing id"))
    return (
        validate_lines(lines)
        .select("file_name", "line_no", "line_text", reason.alias("reason"))
        .filter(F.isnotnull("reason"))
    )


def get_existing_ids(fact: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the distinct IDs in ``incoming`` that already exist in the fact table.

    When there are few incoming IDs, Spark uses them to filter the scan and avoids a fact shuffle.
    """
    incoming_ids = incoming.select("trans_id").distinct()
    return fact.select("trans_id").distinct().join(incoming_ids, "trans_id", "semi")


def _deduplicate_by_id(
    warehouse: Warehouse, agg_func: Callable[[Column], Column]
) -> DataFrame:
    """Keep one staged line per ID, selected by applying ``agg_func`` to the arrival order.

    Also quarantines lines that are invalid or have no ID.
    """
    lines = warehouse["transaction_lines"]
    deduplicated = (
        get_valid_transactions(lines, *ARRIVAL_ORDER)
        .filter(F.isnotnull("trans_id"))
        .groupBy("trans_id")
        .agg(agg_func(F.struct(*ARRIVAL_ORDER, *TRANSACTION_COLUMNS[1:])).alias("line"))
        .select("trans_id", "line.*")
        .select(*TRANSACTION_COLUMNS, "file_name")
    )
    materialized, _ = run_in_parallel(
        warehouse.spark,
        [
            lambda: materialize(deduplicated),
            lambda: warehouse.append(
                QUARANTINE_TABLE, get_invalid_lines(lines, need_id=True)
            ),
        ],
    )
    return materialized


def append_transactions(warehouse: Warehouse, transactions: DataFrame) -> DataFrame:
    """Append transactions to daily partitions, update the watermark and return the written rows."""
    appended = warehouse.append(FACT, transactions, by_day="trans_date")
    set_watermark(warehouse, "transactions", max_value(appended, day_of("trans_date")))
    return appended


def append_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Append valid lines, quarantine invalid ones, and return the appended transactions."""
    appended, _ = run_in_parallel(
        warehouse.spark,
        [
            lambda: append_transactions(warehouse, get_valid_transactions(lines)),
            lambda: warehouse.append(QUARANTINE_TABLE, get_invalid_lines(lines)),
        ],
    )
    return appended


def load_transactions(
    spark: SparkSession, data_dir: str, inbox_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Append all valid lines from pending transaction files to the fact table.

    Fields are mapped by position. Late-arriving, duplicate and previously loaded transactions are
    all appended. Files remain in the inbox; use ``daily_run`` to archive them as well.
    Returns the full fact table after the load.
    """
    inbox = Inbox(spark, inbox_dir)
    with writing(spark, data_dir, target_dir) as warehouse:
        append_lines(warehouse, read_lines(inbox, inbox.waiting(TRANSACTION_FILES)))
        return warehouse[FACT]


def load_new_transactions_only(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Append the first staged line for each ID that is not already in the fact table.

    The fact load is idempotent, so files can safely be resent or reloaded. Returns the appended
    transactions with their source file names.
    """
    with writing(spark, data_dir, target_dir) as warehouse:
        earliest = _deduplicate_by_id(warehouse, F.min)
        existing_ids = materialize_for_join(get_existing_ids(warehouse[FACT], earliest))
        new_rows = materialize(
            earliest.join(existing_ids, "trans_id", "anti"), lasting=True
        )
        append_transactions(warehouse, new_rows)
        return new_rows


def upsert_transactions(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Upsert staged lines into the fact table by ID, so corrections replace the original rows.

    The last line received for an ID replaces all existing rows with that ID. If the table is
    partitioned by day, only the affected partitions are rewritten. Returns the full table with an
    ``action`` column of 'kept', 'replaced' or 'inserted'.
    """
    with writing(spark, data_dir, target_dir) as warehouse:
        latest = _deduplicate_by_id(warehouse, F.max).drop("file_name")
        set_watermark(
            warehouse, "transactions", max_value(latest, day_of("trans_date"))
        )
        existing = warehouse[FACT].select("trans_id", day_of("trans_date").alias("day"))
        matched = materialize(
            lookup(existing, latest[["trans_id"]], "trans_id", "semi").distinct()
        )
        matched_ids = materialize_for_join(matched.select("trans_id").distinct())
        tagged = latest.join(
            matched_ids.withColumn("action", F.lit("replaced")), "trans_id", "left"
        )
        upserts = materialize(tagged.fillna("inserted", "action"), lasting=True)

        def drop_matched(df: DataFrame) -> DataFrame:
            return lookup(df, matched_ids, "trans_id", "anti")

        if warehouse.is_split(FACT):
            affected_days = distinct_days(matched, "day")
            retained = drop_matched(warehouse.read_days(FACT, affected_days))
            warehouse.replace_days(FACT, retained, "trans_date", affected_days)
        else:
            warehouse.replace(FACT, drop_matched(warehouse[FACT]))
        # Unchanged and upserted rows are in separate files, so distinguishing them needs no join.
        unchanged = warehouse[FACT].withColumn("action", F.lit("kept"))
        warehouse.append(FACT, upserts)
        return unchanged.unionByName(upserts)


def quarantine_transaction_lines(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid staged lines so that they can be corrected upstream.

    The reason is 'field count', 'time' or 'amount'. Returns the newly quarantined rows.
    """
    with writing(spark, data_dir, target_dir) as warehouse:
        return warehouse.append(
            QUARANTINE_TABLE, get_invalid_lines(warehouse["transaction_lines"])
        )
