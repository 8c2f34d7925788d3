"""Incremental updates of stored alerts for new transactions, however late they arrive.

No rule looks further than ``MAX_RULE_WINDOW`` in a card's history. A new transaction can therefore
only affect alerts within that window, and those can be recomputed from the transactions within
twice the window. Transactions and alerts are both partitioned by day, so only the relevant
partitions are read.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.fraud.screening import SCREENED_AGAINST, Screening
from ledgerwatch.fraud.sequences import on_a_card
from ledgerwatch.functions.rules import MAX_RULE_WINDOW
from ledgerwatch.functions.times import day_of, time_literal
from ledgerwatch.functions.values import null_as_false
from ledgerwatch.loads.transactions import FACT, append_lines
from ledgerwatch.model import SCHEMAS
from ledgerwatch.operators.frames import (
    distinct_days,
    max_value,
    union_all,
    with_adjacent_days,
)
from ledgerwatch.operators.joins import fits_broadcast, lookup, materialize_for_join
from ledgerwatch.operators.sieve import flag_maybe_matched, should_prefilter
from ledgerwatch.operators.timeline import DaySpan
from ledgerwatch.sources.scratch import materialize
from ledgerwatch.sources.warehouse import Warehouse, writing

ALERTS = "fraud_alerts"
ALERT_CHANGES = "fraud_alert_changes"
ALERT_SOURCES = (FACT, *SCREENED_AGAINST)


@dataclass(frozen=True)
class IncrementalScope:
    """New transactions, plus the existing ones whose alerts they can affect.

    ``stretches`` holds, per card and day, the time range of the new transactions relevant to that
    day. ``horizon`` is the latest existing timestamp in the partitions read. New transactions more
    than ``MAX_RULE_WINDOW`` after it cannot affect existing ones and are left out of the ranges.
    """

    days: set[date]
    horizon: datetime | None
    stretches: DataFrame
    transactions: DataFrame

    @classmethod
    def of(
        cls, new_rows: DataFrame, snapshot: Warehouse, table: str
    ) -> IncrementalScope:
        """Build the scope from a day-partitioned table that does not yet contain ``new_rows``."""
        days = with_adjacent_days(distinct_days(new_rows, "trans_date"))
        existing = snapshot.read_days(table, days)
        watermark = max_value(existing, "trans_date")
        ts = F.col("trans_date")
        margin = F.lit(2 * MAX_RULE_WINDOW)
        affected_days = F.array_distinct(
            F.array(day_of(ts - margin), day_of(ts + margin))
        )
        ranges = materialize_for_join(
            on_a_card(new_rows)
            .filter(ts <= time_literal(watermark) + F.lit(MAX_RULE_WINDOW))
            .select("card_num", ts, F.explode(affected_days).alias("_day"))
            .groupBy("card_num", "_day")
            .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
        )
        if watermark is None:
            return cls(days, watermark, ranges, new_rows)
        if should_prefilter(existing) and not fits_broadcast(ranges):
            # Rows outside the window are harmless here, since ``revise`` ignores their alerts.
            with_day = existing.withColumn("_day", day_of(ts))
            flagged = flag_maybe_matched(
                with_day, ranges, ["card_num", "_day"], "_touched"
            )
            context = flagged.filter("_touched").select(existing.columns)
        else:
            context = _join_nearby_ranges(
                existing, "trans_date", ranges, 2 * MAX_RULE_WINDOW, "semi"
            )
        return cls(days, watermark, ranges, new_rows.unionByName(materialize(context)))

    def revise(
        self, warehouse: Warehouse, table: str, ts_col: str, alerts: DataFrame
    ) -> None:
        """Replace the stored alerts in scope with those recomputed from ``transactions``.

        Each alert has its transaction's ``card_num``, and its timestamp in ``ts_col``.
        """
        warehouse.declare(table, alerts.schema, by_day=ts_col)
        unaffected = _join_nearby_ranges(
            warehouse.read_days(table, self.days),
            ts_col,
            self.stretches,
            MAX_RULE_WINDOW,
            "anti",
        )
        in_scope = F.isnotnull("_first") | ~null_as_false(
            F.col(ts_col) <= time_literal(self.horizon)
        )
        recomputed = _join_nearby_ranges(
            alerts, ts_col, self.stretches, MAX_RULE_WINDOW, "left", costly=True
        ).filter(in_scope)
        warehouse.replace_days(
            table,
            unaffected.union(recomputed.select(unaffected.columns)),
            ts_col,
            self.days,
        )


def _join_nearby_ranges(
    df: DataFrame,
    ts_col: str,
    ranges: DataFrame,
    margin: timedelta,
    how: str,
    **options,
) -> DataFrame:
    in_range = F.col(ts_col).between(
        F.col("_first") - F.lit(margin), F.col("_last") + F.lit(margin)
    )
    with_day = df.withColumn("_day", day_of(ts_col))
    return lookup(
        with_day, ranges, ["card_num", "_day"], how, where=in_range, **options
    ).drop("_day")


def fraud_report_delta(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the staged transactions and return only the point-in-time alerts that changed.

    A new transaction can raise, relabel or remove an alert on one loaded much earlier. The
    ``fraud_alerts`` table is fully rebuilt on the first run, or after another job has written
    transactions, a history table or the blacklist. Otherwise it is updated incrementally. Each
    alert whose count changed is returned with its old and new counts, and also written to
    ``fraud_alert_changes``.
    """
    with writing(spark, data_dir, target_dir) as warehouse:
        warehouse.declare(FACT, SCHEMAS[FACT], by_day="trans_date")
        snapshot = warehouse.snapshot()
        is_current = warehouse.state.get("alerts_of") == snapshot.fingerprint(
            *ALERT_SOURCES
        )
        new_rows = append_lines(warehouse, warehouse["transaction_lines"])
        scope = IncrementalScope.of(new_rows, snapshot, FACT)
        to_screen = scope.transactions if is_current else warehouse[FACT]
        screening = Screening.over(warehouse, DaySpan.of(to_screen), contacts=False)

        def compute_alerts(transactions: DataFrame) -> DataFrame:
            alerts = screening.alerts(transactions)
            return alerts.selectExpr(
                "trans_id", "card_num", "trans_date AS event_dt", "event_type"
            )

        if not is_current:
            warehouse.replace(ALERTS, compute_alerts(snapshot[FACT]), by_day="event_dt")
        before = warehouse.read_days(ALERTS, scope.days)
        scope.revise(warehouse, ALERTS, "event_dt", compute_alerts(scope.transactions))
        warehouse.state["alerts_of"] = warehouse.fingerprint(*ALERT_SOURCES)
        after = warehouse.read_days(ALERTS, scope.days)
        changes = (
            union_all(
                [before.withColumn("old", F.lit(1)), after.withColumn("new", F.lit(1))]
            )
            .groupBy(*before.columns)
            .agg(F.count("old").alias("old_alerts"), F.count("new").alias("new_alerts"))
            .filter("old_alerts != new_alerts")
        )
        return warehouse.replace(ALERT_CHANGES, changes)
