"""DataFrame helpers for set operations, duplicate counts and date coverage."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.times import day_literal, day_of
from ledgerwatch.operators.skew import shuffle_partitions

# Maximum number of copies of a row generated by a single explode.
COPIES_PER_BLOCK = 20_000
ROWS_PER_TASK = 5_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def without_rows(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Return the distinct rows that are not in ``others``, using null-safe equality.

    Unlike ``subtract``, this needs a single shuffle, with duplicates combined map-side first.
    """
    combined = union_all([rows, others.withColumn("_other", F.lit(True))])
    flagged = combined.groupBy(*rows.columns).agg(F.max("_other").alias("_other"))
    return flagged.filter(F.isnull("_other")).drop("_other")


def max_value(rows: DataFrame, value: Column | str) -> Any:
    """Return the maximum of an expression, or None if it has no non-null values."""
    return rows.agg(F.max(value)).collect()[0][0]


def distinct_days(rows: DataFrame, time: Column | str) -> list[date | None]:
    """Return the sorted distinct dates, None last. Their low cardinality makes collecting safe."""
    days = [row[0] for row in rows.select(day_of(time)).distinct().collect()]
    return sorted(days, key=lambda day: (day is None, day))


def with_adjacent_days(days: Iterable[date | None]) -> set[date]:
    """Return the given days plus the day before and the day after each."""
    ordinals = {
        day.toordinal() + offset for day in days if day for offset in (-1, 0, 1)
    }
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 0 < ordinal <= date.max.toordinal()
    }


def get_latest_snapshot(sheets: DataFrame) -> DataFrame:
    """Return the rows of the daily snapshot with the latest ``file_dt``."""
    return sheets.filter(F.col("file_dt") == day_literal(max_value(sheets, "file_dt")))


def count_occurrences(rows: DataFrame, name: str = "copies") -> DataFrame:
    """Return each distinct row with its occurrence count."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias(name))


def repartition_evenly(rows: DataFrame, expected_rows: float = 0) -> DataFrame:
    """Repartition round-robin before a fan-out, since sizing by input would use too few tasks."""
    return rows.repartition(
        max(shuffle_partitions(rows), int(expected_rows / ROWS_PER_TASK))
    )


def repeat_rows(rows: DataFrame, count_col: str = "copies") -> DataFrame:
    """Invert :func:`count_occurrences`, spreading the copies of a high-count row across tasks."""
    columns = [name for name in rows.columns if name != count_col]
    offsets = F.sequence(
        F.lit(0).cast("long"), F.col(count_col) - 1, F.lit(COPIES_PER_BLOCK)
    )
    blocks = rows.filter(F.col(count_col) > 0).withColumn("_offset", F.explode(offsets))
    block_size = F.least(F.col(count_col) - F.col("_offset"), F.lit(COPIES_PER_BLOCK))
    return (
        repartition_evenly(blocks)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), block_size.cast("int"))))
        .select(*columns)
    )
