"""Merge overlapping or nearby intervals per key (gaps and islands): periods, sessions, bursts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.sources.scratch import materialize

# A task sorts its spans and buffers their aggregates twice, using many times their shuffle size.
SPANS_PER_TASK = 200_000


def merge_spans(
    spans_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    continues: Callable[[Column, Column], Column],
    totals: Mapping[str, Callable[[str], Column]],
    slot: Column | None = None,
    expected_rows: int | None = None,
) -> DataFrame:
    """Merge spans transitively and return the keys, start, end and totals of each merged span.

    Spans are first pre-aggregated per slot, map-side. The window that merges them then sees one
    row per key and slot, so its input is bounded by the time range, not by the key's row count.
    The number of window tasks scales with the number of spans to keep per-task memory bounded.

    Args:
        continues: given a span's start and the maximum preceding end, returns whether they merge.
        totals: maps each column to keep to an aggregate that can be reapplied to partial results.
        slot: a bucket shared only by spans that are guaranteed to merge. Defaults to the start.
        expected_rows: the approximate span count. If omitted, slots are materialized and counted.
    """
    agg_exprs = [F.min(start_col).alias(start_col), F.max(end_col).alias(end_col)]
    agg_exprs += [agg_func(name).alias(name) for name, agg_func in totals.items()]
    window = Window.partitionBy(*keys).orderBy(start_col)
    max_prev_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    slot = F.col(start_col) if slot is None else slot
    slots_df = (
        spans_df.groupBy(*keys, slot.alias("_slot")).agg(*agg_exprs).drop("_slot")
    )
    if expected_rows is None:
        slots_df = materialize(slots_df)
        expected_rows = slots_df.count()
    parallelism = spans_df.sparkSession.sparkContext.defaultParallelism
    return (
        slots_df.repartition(max(parallelism, expected_rows // SPANS_PER_TASK), *keys)
        .withColumn(
            "_opens", F.when(continues(F.col(start_col), max_prev_end), 0).otherwise(1)
        )
        .withColumn("_span", F.sum("_opens").over(window))
        .groupBy(*keys, "_span")
        .agg(*agg_exprs)
        .drop("_span")
    )


def merge_periods(versions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent validity periods, counting input rows in ``merged_rows``."""
    return merge_spans(
        versions_df.withColumn("merged_rows", F.lit(1)),
        keys,
        "effective_from",
        "effective_to",
        continues=lambda start, max_prev_end: F.datediff(start, max_prev_end) <= 1,
        totals={"merged_rows": F.sum},
    )
