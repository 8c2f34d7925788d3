"""Backfill several days of staged files as if each daily load had run on schedule."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.times import day_literal
from ledgerwatch.functions.versions import is_not_deleted
from ledgerwatch.loads.blacklist import append_blacklist
from ledgerwatch.loads.dimensions import merge_terminals
from ledgerwatch.loads.transactions import append_lines
from ledgerwatch.model import COUNT, DAY, TEXT, build_schema
from ledgerwatch.session import run_in_parallel, create_local_df
from ledgerwatch.sources.warehouse import Warehouse, open_target

log = logging.getLogger(__name__)

RUN_LOG = "backlog_log"
RUN_LOG_SCHEMA = build_schema(
    run_dt=DAY, table_name=TEXT, rows_added=COUNT, rows_closed=COUNT, rows_after=COUNT
)


def _load_lines(warehouse: Warehouse, lines: DataFrame, _: date) -> tuple[int, int]:
    return append_lines(warehouse, lines).count(), 0


def _load_blacklist(warehouse: Warehouse, sheet: DataFrame, _: date) -> tuple[int, int]:
    return append_blacklist(warehouse, sheet).count(), 0


def _load_terminals(
    warehouse: Warehouse, sheet: DataFrame, day: date
) -> tuple[int, int]:
    """Merge a terminal snapshot and count rows added and closed (one closed per new tombstone)."""
    before_df = warehouse["terminal_hist"].withColumn("sign", F.lit(-1))
    after_df = merge_terminals(warehouse, sheet, day).withColumn("sign", F.lit(1))
    tombstone_delta = F.sum(F.when(is_not_deleted(), 0).otherwise(F.col("sign")))
    return before_df.union(after_df).agg(F.sum("sign"), tombstone_delta).first()


# (staging table, target table, loader). Each loader returns the counts of rows added and closed.
FEED_LOADERS = (
    ("transaction_lines", "fact_transactions", _load_lines),
    ("blacklist_sheets", "fact_blacklist", _load_blacklist),
    ("terminal_sheets", "terminal_hist", _load_terminals),
)


class _StagedFeed:
    """A staged feed and its target table, whose row count is tracked to avoid recounting.

    Each file or daily sheet is identified by a checksum of its rows. Loaded checksums are recorded
    in the warehouse state, and ``pending`` holds the rest by day, each mapped to its file name.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        staging_table: str,
        target_table: str,
        loader: Callable,
    ):
        self._staged = warehouse[staging_table]
        self._table = target_table
        self._load = partial(loader, warehouse)
        self._size = warehouse[target_table].count()
        self._name = (
            F.col("file_name") if "file_name" in self._staged.columns else F.lit("")
        )
        self.loaded = warehouse.state.setdefault("caught_up", {}).setdefault(
            staging_table, {}
        )
        self.pending: dict[date, dict[str, str]] = {}
        checksum_expr = F.sum(
            F.xxhash64(*self._staged.columns).cast("decimal(38,0)")
        ).cast("string")
        for day, file_name, checksum in (
            self._staged.groupBy("file_dt", self._name).agg(checksum_expr).collect()
        ):
            if checksum not in self.loaded.get(day.isoformat(), []):
                self.pending.setdefault(day, {})[checksum] = file_name

    def run(self, day: date) -> tuple:
        """Load any pending files for ``day`` and return the run log entry."""
        rows_added = rows_closed = 0
        if files := self.pending.get(day):
            is_pending = (F.col("file_dt") == day_literal(day)) & self._name.isin(
                *files.values()
            )
            rows_added, rows_closed = self._load(self._staged.filter(is_pending), day)
            self.loaded.setdefault(day.isoformat(), []).extend(files)
        self._size += rows_added
        return day, self._table, rows_added, rows_closed, self._size


def backlog_catch_up(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    *,
    progress: Callable[[str], None] = log.info,
) -> DataFrame:
    """Load the staged transactions, blacklists and terminal snapshots in date order.

    Tables, watermarks and the run log are published after each day. A rerun loads anything not yet
    loaded, including late-arriving files. The exception is a terminal snapshot older than one
    already applied: the job then raises an error with its date and loads nothing. Returns the run
    log, with the number of rows added and closed per day and table.
    """
    warehouse = open_target(spark, data_dir, target_dir)
    warehouse.declare(RUN_LOG, RUN_LOG_SCHEMA)
    *_, terminal_feed = feeds = run_in_parallel(
        spark, (partial(_StagedFeed, warehouse, *spec) for spec in FEED_LOADERS)
    )
    last_applied = max(terminal_feed.loaded, default="")
    if late_days := sorted(
        str(day) for day in terminal_feed.pending if str(day) < last_applied
    ):
        raise ValueError(
            f"the terminal lists of {late_days} cannot follow that of {last_applied}"
        )
    for day in sorted({day for feed in feeds for day in feed.pending}):
        log_entries = run_in_parallel(spark, (partial(feed.run, day) for feed in feeds))
        warehouse.append(RUN_LOG, create_local_df(spark, log_entries, RUN_LOG_SCHEMA))
        warehouse.publish()
        progress(f"{day} published")
    return warehouse[RUN_LOG]
