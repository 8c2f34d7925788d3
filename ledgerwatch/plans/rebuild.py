"""Rebuild a lost warehouse from the source system and the archive of delivered files."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.fraud.classic_report import REPORT
from ledgerwatch.plans.daily import DailyRun, RunNote
from ledgerwatch.plans.setup import create_warehouse
from ledgerwatch.sources.bank import Bank, open_bank
from ledgerwatch.sources.inbox import TRANSACTION_FILES, ArchivedInbox
from ledgerwatch.sources.sheets import SHEET_FEEDS
from ledgerwatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def rebuild_from_archive(
    spark: SparkSession,
    archive_dir: str,
    source: str | Bank,
    warehouse_dir: str,
    *,
    progress: Callable[[str], None] = log.info,
) -> DataFrame:
    """Create a warehouse with an initial load, then replay the daily run for each archived day.

    The archive is not modified. The source holds only its current state, so earlier versions of
    cards, accounts and clients are not recovered. An interrupted rebuild resumes where it stopped;
    any other existing warehouse is rejected. Returns the full report table.
    """
    archive = ArchivedInbox(spark, archive_dir)
    bank = open_bank(spark, source)
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse.state.get("rebuilt_from") != archive.folder:
        warehouse.state["rebuilt_from"] = archive.folder
        create_warehouse(warehouse, bank)
    DailyRun(archive, bank, warehouse, archive_dir, progress).finish()

    patterns = [TRANSACTION_FILES, *(feed.pattern for feed in SHEET_FEEDS)]
    days = {
        archive.days.of(file)
        for pattern in patterns
        for file in archive.waiting(pattern)
    }
    last_run = RunNote.read(warehouse)
    for day in sorted(
        day for day in days if last_run is None or day > last_run.run_date
    ):
        inbox = ArchivedInbox(spark, archive_dir, day)
        DailyRun(inbox, bank, warehouse, archive_dir, progress).complete(day)
    return warehouse[REPORT]
