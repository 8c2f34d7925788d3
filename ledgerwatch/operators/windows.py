"""Sliding time-window sums, computed in linear time.

Spark recomputes a sliding frame for every row, which is quadratic for a hot key. Each sum is
instead computed as the difference of two running sums, which Spark updates incrementally.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.times import MICROSECOND, to_microseconds, time_bucket
from ledgerwatch.operators.joins import lookup, materialize_for_join
from ledgerwatch.operators.skew import SliceSample, find_hot_keys, sample_slices
from ledgerwatch.sources.scratch import materialize


@dataclass(frozen=True)
class WindowSum:
    """A per-key sum of ``value`` over a time window around each row.

    The window includes rows with the same timestamp, those strictly less than ``before`` earlier
    and those strictly less than ``after`` later. ``within`` lists additional partition columns.
    """

    value: Column
    before: timedelta
    after: timedelta = MICROSECOND
    within: tuple[str, ...] = ()


def _add_window_sums(
    df: DataFrame,
    partition_cols: list[str],
    time_col: str,
    specs: Mapping[str, WindowSum],
) -> DataFrame:
    def running_sum(name: str, upper_bound: timedelta) -> Column:
        window = Window.partitionBy(*partition_cols, *specs[name].within).orderBy(
            "_instant"
        )
        frame = window.rangeBetween(
            Window.unboundedPreceding, upper_bound // MICROSECOND
        )
        return F.coalesce(F.sum(name).over(frame), F.lit(0))

    values = {name: spec.value for name, spec in specs.items()}
    window_sums = {
        name: running_sum(name, spec.after - MICROSECOND)
        - running_sum(name, -spec.before)
        for name, spec in specs.items()
    }
    prepared_df = df.withColumns(values | {"_instant": to_microseconds(time_col)})
    return prepared_df.withColumns(window_sums).drop("_instant")


def with_window_sums(
    df: DataFrame,
    key: str,
    time_col: str,
    specs: Mapping[str, WindowSum],
    sample: SliceSample | None = None,
) -> DataFrame:
    """Add one column per window sum, defaulting to 0 where the window has no values.

    Non-skewed keys need one shuffle. Rows of a hot key are pre-aggregated per timestamp, summed in
    time blocks padded with the overlap the windows need, and the results joined back to the rows.
    ``key``, ``time_col`` and the ``within`` columns must not be null. ``sample`` is a sample of the
    rows, if one is available more cheaply than by sampling ``df``.
    """
    sample = sample_slices(df) if sample is None else sample
    hot_keys = find_hot_keys(sample, [key])
    if not hot_keys:
        return _add_window_sums(df, [key], time_col, specs)
    hot_df = materialize(df.filter(hot_keys.contain([key])))
    group_cols = [
        key,
        time_col,
        *sorted({name for spec in specs.values() for name in spec.within}),
    ]
    before = max(spec.before for spec in specs.values())
    after = max(spec.after for spec in specs.values())
    width = max(before, after, timedelta(seconds=1))
    target_blocks = F.sequence(
        time_bucket(F.col(time_col) - F.lit(after), width),
        time_bucket(F.col(time_col) + F.lit(before), width),
    )
    blocks_df = (
        hot_df.groupBy(*group_cols)
        .agg(*(F.sum(spec.value).alias(name) for name, spec in specs.items()))
        .withColumn("_block", F.explode(target_blocks))
    )
    block_specs = {
        name: replace(spec, value=F.col(name)) for name, spec in specs.items()
    }
    hot_sums_df = (
        _add_window_sums(blocks_df, [key, "_block"], time_col, block_specs)
        .filter(F.col("_block") == time_bucket(time_col, width))
        .drop("_block")
    )
    non_hot_df = _add_window_sums(
        df.filter(~hot_keys.contain([key])), [key], time_col, specs
    )
    return non_hot_df.unionByName(
        lookup(hot_df, materialize_for_join(hot_sums_df), group_cols, like=sample)
    )
