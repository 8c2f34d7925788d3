"""Terminal locations from the history table and daily snapshots, and drift between the two."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.values import null_as_false
from ledgerwatch.functions.versions import end_before, is_active
from ledgerwatch.model import DAY, TERMINALS, build_schema
from ledgerwatch.operators.frames import (
    distinct_days,
    get_latest_snapshot,
    without_rows,
)
from ledgerwatch.operators.joins import lookup, materialize_for_join
from ledgerwatch.operators.skew import FrameOrSample
from ledgerwatch.operators.timeline import DaySpan, build_effective_periods
from ledgerwatch.session import create_local_df
from ledgerwatch.sources.scratch import materialize
from ledgerwatch.sources.warehouse import Warehouse, writing


def terminal_cities(warehouse: Warehouse) -> DataFrame:
    """Return the maximum ``city`` across all versions for each ``terminal`` that has one."""
    locations = warehouse["terminal_hist"].filter(
        "terminal_id IS NOT NULL AND terminal_city IS NOT NULL"
    )
    by_terminal = locations.groupBy(F.col("terminal_id").alias("terminal"))
    return materialize_for_join(by_terminal.agg(F.max("terminal_city").alias("city")))


def with_city(
    df: DataFrame, cities: DataFrame, like: FrameOrSample | None = None
) -> DataFrame:
    """Add the terminal's ``city`` from :func:`terminal_cities`, or null if unmatched."""
    return lookup(df, cities, "terminal", like=like)


def build_city_periods(warehouse: Warehouse, span: DaySpan) -> DataFrame:
    """Materialize the effective periods in which each ``terminal`` has a non-null ``city``."""
    periods = build_effective_periods(warehouse["terminal_hist"], TERMINALS, span)
    locations = periods.selectExpr(
        "terminal_id AS terminal", "terminal_city AS city", "start", "stop"
    )
    return materialize(locations.filter(F.isnotnull("city")))


def terminal_history_from_snapshots(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build a full terminal history from daily snapshots, tracking updates, deletes and reinserts.

    A new version starts whenever a terminal differs from the previous snapshot, and a tombstone
    is added when it disappears. The result is written to ``terminal_hist_full``.
    """
    with writing(spark, data_dir, target_dir) as warehouse:
        snapshots = warehouse["terminal_sheets"]
        date_pairs = pairwise(distinct_days(snapshots, "file_dt"))
        next_dates = create_local_df(
            spark, date_pairs, build_schema(file_dt=DAY, next_sheet=DAY)
        )
        snapshot_window = Window.partitionBy("terminal_id").orderBy("file_dt")
        version_window = Window.partitionBy("terminal_id").orderBy("effective_from")
        in_prev_snapshot = F.lag("next_sheet").over(snapshot_window) == F.col("file_dt")
        is_unchanged = null_as_false(
            in_prev_snapshot
            & (F.lag("listed").over(snapshot_window) == F.col("listed"))
        )
        in_next_snapshot = null_as_false(
            F.lead("file_dt").over(snapshot_window) == F.col("next_sheet")
        )
        # Ordered as [version start, tombstone start] so the array position doubles as deleted_flg.
        start_dates = F.array(
            F.when(~is_unchanged, F.col("file_dt")),
            F.when(~in_next_snapshot, F.col("next_sheet")),
        )
        history = (
            lookup(snapshots.filter(F.isnotnull("terminal_id")), next_dates, "file_dt")
            .groupBy("terminal_id", "file_dt", "next_sheet")
            .agg(F.max(F.struct(*TERMINALS.attributes)).alias("listed"))
            .withColumn("starts", start_dates)
            .select("*", F.posexplode("starts").alias("deleted_flg", "effective_from"))
            .filter(F.isnotnull("effective_from"))
            .withColumn(
                "effective_to",
                end_before(F.lead("effective_from").over(version_window)),
            )
            .select(
                "terminal_id",
                "listed.*",
                "effective_from",
                "effective_to",
                "deleted_flg",
            )
        )
        return warehouse.replace("terminal_hist_full", history)


def terminal_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find existing terminals that have 'changed' or 'returned' in the latest snapshot.

    The daily load ignores both cases, and a stale city causes false negatives or false positives
    in the impossible travel rule.
    """
    warehouse = Warehouse(spark, data_dir)
    history = warehouse["terminal_hist"]
    snapshot = get_latest_snapshot(warehouse["terminal_sheets"]).select(
        *TERMINALS.columns
    )
    active_terminals = history.filter(is_active()).select(*TERMINALS.columns)
    known_terminals = history.groupBy("terminal_id").agg(
        F.when(F.bool_or(is_active()), "changed").otherwise("returned").alias("status"),
        F.max("terminal_city").alias("warehouse_city"),
    )
    unmatched = without_rows(snapshot, active_terminals)
    return lookup(
        unmatched, known_terminals, "terminal_id", "inner", like=snapshot
    ).withColumn("city_differs", ~F.equal_null("warehouse_city", "terminal_city"))
