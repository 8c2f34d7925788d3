"""Test that span merging scales by adding partitions while keeping their size bounded."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerwatch.operators.spans import merge_periods


def test_spans_per_partition_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(
        "ledgerwatch.operators.spans.SPANS_PER_TASK", 100, raising=False
    )
    days_df = spark.range(4000).selectExpr(
        "id DIV 2 AS key", "DATE '2024-03-01' + int(id % 2) AS day"
    )
    periods_df = days_df.selectExpr(
        "key", "day AS effective_from", "day AS effective_to"
    )
    by_partition = merge_periods(periods_df, ["key"]).groupBy(F.spark_partition_id())
    counts_df = by_partition.agg(
        F.count("*").alias("merged"), F.sum("merged_rows").alias("given")
    )
    counts = counts_df.collect()
    assert (
        sum(row.merged for row in counts) == 2000
        and sum(row.given for row in counts) == 4000
    )
    assert max(row.given for row in counts) <= 200
