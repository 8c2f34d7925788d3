"""Streaming loads: transaction file ingestion, deduplication and card history updates."""

from __future__ import annotations

from dataclasses import astuple
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.loads.transactions import (
    QUARANTINE_TABLE,
    get_invalid_lines,
    get_valid_transactions,
)
from ledgerwatch.model import CARDS
from ledgerwatch.operators.frames import distinct_days, union_all, without_rows
from ledgerwatch.operators.joins import materialize_for_join
from ledgerwatch.operators.versioning import splice_changes
from ledgerwatch.session import run_in_parallel
from ledgerwatch.sources.inbox import TRANSACTION_FILES, ClaimedFiles, Delivery, Inbox
from ledgerwatch.sources.line_files import number_lines, scan_lines
from ledgerwatch.sources.scratch import materialize
from ledgerwatch.sources.warehouse import Warehouse
from ledgerwatch.streaming.batches import (
    Arrivals,
    TableSink,
    read_arrivals_stream,
    file_stream_reader,
)
from ledgerwatch.streaming.touched import AffectedKeys

DROPPED_TABLE = "dropped_transactions"
UNIQUE_TABLE = "unique_transactions"
STREAMED_CARDS_TABLE = "card_hist_streamed"
# Archive subfolder where claimed files are staged until they are loaded.
CLAIMED = "claimed"


def stream_file_drop(
    spark: SparkSession,
    inbox_dir: str,
    target_dir: str,
    archive_dir: str,
    pattern: str = TRANSACTION_FILES,
    every: timedelta | None = None,
) -> DataFrame:
    """Watch an inbox and load each transaction file exactly once, across restarts.

    Valid lines are appended to ``dropped_transactions`` with their file name, and invalid lines are
    quarantined. A file is archived once its lines are committed. File names can be reused because
    each file is first moved to a unique staging path.
    """
    inbox = Inbox(spark, inbox_dir)
    staging = ClaimedFiles(spark, f"{archive_dir}/{CLAIMED}")

    def load_batch(warehouse: Warehouse, raw_lines: DataFrame) -> None:
        staged_lines = number_lines(raw_lines)
        original_name = F.regexp_replace("file_name", ClaimedFiles.ADDED_TO_NAMES, "")
        lines = staged_lines.withColumn("file_name", original_name)
        valid_txns = get_valid_transactions(lines, "file_name")
        staged_names, _, _ = run_in_parallel(
            spark,
            [
                lambda: {
                    name
                    for name, in staged_lines.select("file_name").distinct().collect()
                },
                lambda: warehouse.append(
                    DROPPED_TABLE, valid_txns, by_day="trans_date"
                ),
                lambda: warehouse.append(QUARANTINE_TABLE, get_invalid_lines(lines)),
            ],
        )
        loaded = [
            file
            for file in staging.waiting()
            if file.name in staged_names or not file.size
        ]
        warehouse.state["files_to_archive"] = list(map(astuple, loaded))

    def archive_files(warehouse: Warehouse) -> None:
        loaded = [Delivery(*file) for file in warehouse.state["files_to_archive"]]
        staging.archive(loaded, archive_dir)

    sink = TableSink(
        target_dir,
        DROPPED_TABLE,
        load_batch,
        archive_files,
        partial(staging.take_from, inbox, pattern),
    )
    return sink.follow(scan_lines(file_stream_reader(spark), staging.folder), every)


def _append_deduplicated(warehouse: Warehouse, batch: DataFrame) -> None:
    warehouse.declare(UNIQUE_TABLE, batch.schema, by_day="trans_date")
    row_hash = F.xxhash64(*batch.columns).alias("content")
    existing = warehouse.read_days(
        UNIQUE_TABLE, distinct_days(batch, "trans_date")
    ).select("*", row_hash)
    hash_matches = existing.join(
        materialize_for_join(batch.select(row_hash).distinct()), "content", "semi"
    )
    warehouse.append(UNIQUE_TABLE, without_rows(batch, hash_matches.drop("content")))


def stream_unique_transactions(
    spark: SparkSession,
    arrivals: Arrivals,
    target_dir: str,
    every: timedelta | None = None,
) -> DataFrame:
    """Deduplicate transactions into ``unique_transactions``, however late duplicates arrive.

    Duplicates match on every column, so they share a date partition. Only the batch's partitions
    are scanned, and only rows whose hash appears in the batch are compared.
    """
    transactions = read_arrivals_stream(spark, arrivals, "fact_transactions")
    return TableSink(target_dir, UNIQUE_TABLE, _append_deduplicated).follow(
        transactions, every
    )


def _apply_card_changes(changes: DataFrame, versions: DataFrame) -> DataFrame:
    """Apply the changes and return the full version history of the affected cards."""
    previous_changes = versions.filter("streamed").selectExpr(
        "card_num", "account_num AS account", "effective_from AS update_dt"
    )
    merged = splice_changes(
        versions.filter("NOT streamed"), union_all([changes, previous_changes]), CARDS
    )
    return merged.fillna(True, "streamed")


def _merge_cards(data_dir: str, warehouse: Warehouse, changes: DataFrame) -> None:
    if STREAMED_CARDS_TABLE not in warehouse:
        initial_history = Warehouse(warehouse.spark, data_dir)[CARDS.history]
        initial_history = initial_history.withColumn("streamed", F.lit(False))
        warehouse.declare(
            STREAMED_CARDS_TABLE, initial_history.schema, order=["card_num"]
        )
        warehouse.append(STREAMED_CARDS_TABLE, initial_history)
    AffectedKeys(changes, "card_num").revise(
        warehouse,
        STREAMED_CARDS_TABLE,
        lambda versions: _apply_card_changes(changes, materialize(versions)),
    )


def stream_card_history(
    spark: SparkSession,
    arrivals: Arrivals,
    data_dir: str,
    target_dir: str,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain the SCD Type 2 card history from source changes that may arrive out of order.

    The stream bootstraps from the stored history and merges each change at its effective date.
    Versions it creates are flagged as ``streamed`` because another change on the same day may still
    supersede them; this makes the result independent of arrival order. ``card_hist_streamed`` is
    complete and up to date after every batch. Its files are hash-partitioned by card number, and
    each batch rewrites only the files that contain an affected card.
    """
    changes = read_arrivals_stream(spark, arrivals, CARDS.source)
    sink = TableSink(target_dir, STREAMED_CARDS_TABLE, partial(_merge_cards, data_dir))
    return sink.follow(changes, every).drop("streamed")
