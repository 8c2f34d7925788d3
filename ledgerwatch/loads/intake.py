"""Ingest incoming feed files into the staging tables read by downstream jobs."""

from __future__ import annotations

from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.times import day_of
from ledgerwatch.loads.transactions import validate_lines
from ledgerwatch.model import SCHEMAS, TEXT, build_schema
from ledgerwatch.operators.frames import union_all
from ledgerwatch.session import run_in_parallel, create_local_df
from ledgerwatch.sources.inbox import TRANSACTION_FILES, Delivery, Inbox
from ledgerwatch.sources.line_files import read_lines
from ledgerwatch.sources.scratch import scratch_scope
from ledgerwatch.sources.sheets import SHEET_FEEDS, SheetFeed
from ledgerwatch.sources.warehouse import Warehouse, writing


def _file_totals(lines: DataFrame) -> DataFrame:
    is_valid = F.isnull("reason")
    return (
        validate_lines(lines)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("data_lines"),
            F.count_if(is_valid).alias("valid_lines"),
            F.max(F.when(is_valid, day_of("trans_date"))).alias("run_dt"),
        )
        .withColumn("prev_dt", F.date_sub("run_dt", 1))
    )


def file_intake_and_archive(
    spark: SparkSession, inbox_dir: str, warehouse_dir: str, archive_dir: str
) -> DataFrame:
    """Stage pending transaction files in ``transaction_lines``, then move them to the archive.

    Overwrites previously staged data. If an earlier run was interrupted while archiving, it is
    resumed and newer files are deferred to the next run. Returns one row per archived file with its
    line counts and business date (the date of its latest transaction).
    """
    inbox = Inbox(spark, inbox_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.declare("transaction_lines", SCHEMAS["transaction_lines"])
    pending = inbox.waiting(TRANSACTION_FILES)
    staged = {
        Delivery(*file) for file in warehouse.state.get("staged_files", [])
    } & set(pending)
    if pending and not staged:
        with scratch_scope():
            warehouse.replace("transaction_lines", read_lines(inbox, pending))
        warehouse.state["staged_files"] = [astuple(file) for file in pending]
        warehouse.publish()
    archived = inbox.archive(staged or pending, archive_dir)
    file_names = create_local_df(
        spark, archived.items(), build_schema(file_name=TEXT, archived_name=TEXT)
    )
    totals = _file_totals(warehouse["transaction_lines"])
    return file_names.join(totals, "file_name", "left").fillna(
        0, ["data_lines", "valid_lines"]
    )


def read_spreadsheet_feeds(
    spark: SparkSession, inbox_dir: str, warehouse_dir: str
) -> DataFrame:
    """Stage all pending terminal and blacklist spreadsheets and return the union of their rows.

    Overwrites ``terminal_sheets`` and ``blacklist_sheets``. Columns are mapped by position, and
    each row is tagged with the date from its file name.
    """
    inbox = Inbox(spark, inbox_dir)
    with writing(spark, warehouse_dir, warehouse_dir) as warehouse:

        def stage_feed(feed: SheetFeed) -> DataFrame:
            staged = warehouse.replace(
                feed.table, feed.read(inbox, feed.waiting(inbox))
            )
            return staged.select(
                F.lit(feed.name).alias("feed"), "file_dt", *staged.columns[:-1]
            )

        return union_all(
            run_in_parallel(spark, (partial(stage_feed, feed) for feed in SHEET_FEEDS))
        )
