"""Skew detection: find the keys that have too many rows for one task.

A table is modelled as a number of equal-sized *slices*, a few per shuffle partition. A key is *hot*
if it fills a slice by itself and is large enough to be worth splitting. Hot keys are detected in a
sample whose size depends on the number of slices, not on the table size. The sample only affects
partitioning: every row is processed, and results never depend on which rows were sampled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.values import all_not_null
from ledgerwatch.sources.scratch import materialize

# Session config key for the row count below which a key is never split.
MIN_HOT_SETTING = "spark.ledgerwatch.minHotRows"
MIN_HOT_ROWS = 50_000
SLICES_PER_PARTITION = 4
MAX_SLICES = 32_768
SAMPLED_PER_SLICE = 32
ESTIMATED_ROW_BYTES = 32


def min_hot_rows(df: DataFrame) -> int:
    """Return the row count up to which a key can always be processed by a single task."""
    return int(df.sparkSession.conf.get(MIN_HOT_SETTING, str(MIN_HOT_ROWS)))


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. For a stored table, this is the size of its files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


@dataclass(frozen=True)
class SliceSample:
    """A table sample with fraction ``share``, in which ``per_slice`` rows represent one slice.

    A key is hot if it occurs at least ``hot_from`` times in the sample. If the table is too small
    to have a hot key, the sample has no rows and is falsy.
    """

    rows: DataFrame | None = None
    per_slice: int = 1
    hot_from: float = 1
    share: float = 1
    found: dict[tuple[str, ...], HotKeys] = field(default_factory=dict, init=False)

    def __bool__(self) -> bool:
        return self.rows is not None

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> SliceSample:
        """Apply a row-wise transformation to the sample without running it on the full table."""
        return replace(self, rows=func(self.rows)) if self else self


# Input for hot key detection: a DataFrame with the same keys as the table, or a sample.
FrameOrSample = DataFrame | SliceSample


def _num_slices(df: DataFrame) -> int:
    return min(SLICES_PER_PARTITION * shuffle_partitions(df), MAX_SLICES)


def _draw_sample(
    df: DataFrame, total_rows: float, input_fraction: float = 1
) -> SliceSample:
    """Sample a table of ``total_rows`` rows, given that ``df`` holds ``input_fraction`` of them."""
    if total_rows <= (min_rows := min_hot_rows(df)):
        return SliceSample()
    slice_rows = math.ceil(
        max(total_rows / _num_slices(df), min_rows / SLICES_PER_PARTITION)
    )
    fraction = min(input_fraction, SAMPLED_PER_SLICE / slice_rows)
    per_slice = max(1, round(fraction * slice_rows))
    sampled_df = df.sample(fraction / input_fraction, seed=0)
    return SliceSample(
        sampled_df, per_slice, max(per_slice, min_rows * fraction), fraction
    )


def sample_slices(df: DataFrame) -> SliceSample:
    """Return a single-use sample of about ``SAMPLED_PER_SLICE`` rows per slice."""
    return _draw_sample(df, df.count())


def sample_table(df: DataFrame, *keys: str) -> SliceSample:
    """Sample a stored table in one pass and materialize the sample for reuse.

    A large table is not counted. Its row count is estimated from its size, erring on the side of
    oversampling. One aggregation of the sample then gives the row count and each key's hot values.
    """
    estimated_rows = estimated_bytes(df) / ESTIMATED_ROW_BYTES
    if not (initial := _draw_sample(df, estimated_rows) or sample_slices(df)):
        return initial
    # The sample is small, so coalesce it to one partition to group it without a shuffle.
    sampled_df = materialize(initial.rows).coalesce(1)
    hashes_df = sampled_df.select(
        F.posexplode(F.array(*map(F.xxhash64, keys), F.lit(0)))
    )
    counts_df = hashes_df.groupBy("pos", "col").count().orderBy(F.desc("count"))
    top_counts = counts_df.take(len(keys) * _num_slices(df) + 1)
    sample = _draw_sample(
        sampled_df,
        (top_counts[0]["count"] if top_counts else 0) / initial.share,
        initial.share,
    )
    for i, key in enumerate(keys):
        hash_counts = {
            key_hash: n * sample.share / initial.share
            for pos, key_hash, n in top_counts
            if pos == i
        }
        sample.found[(key,)] = HotKeys.among(hash_counts, sample)
    return sample


@dataclass(frozen=True)
class HotKeys:
    """The hashes of a table's hot keys (at most about one per slice) and the number of salts."""

    hashes: tuple[int, ...] = ()
    salts: int = 1
    with_nulls: bool = True

    @classmethod
    def among(cls, hash_counts: Mapping[int, float], sample: SliceSample) -> HotKeys:
        """Select the hot keys, given the frequency of each key hash in a sample."""
        hashes = sorted(
            key_hash for key_hash, n in hash_counts.items() if n >= sample.hot_from
        )
        return cls(
            tuple(hashes),
            math.ceil(max(hash_counts.values(), default=1) / sample.per_slice),
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def contain(self, keys: Sequence[str]) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        is_hot = F.xxhash64(*keys).isin(*self.hashes)
        return is_hot if self.with_nulls else is_hot & all_not_null(*keys)

    def salt(self, keys: Sequence[str], columns: Sequence[str]) -> Column:
        """Return a salt for rows with a hot key, and 0 for all other rows.

        The salt hashes the row's values and its partition ID, which also spreads exact duplicates.
        Neither depends on row order, so a retried task assigns each row the same salt.
        """
        salt_value = F.pmod(
            F.xxhash64(F.spark_partition_id(), *columns), F.lit(self.salts)
        )
        return F.when(self.contain(keys), salt_value.cast("int")).otherwise(0)

    def every_salt(self, keys: Sequence[str]) -> Column:
        """Return a generator that replicates a row on the other join side for each possible salt."""
        max_salt = F.when(self.contain(keys), self.salts - 1).otherwise(0)
        return F.explode(F.sequence(F.lit(0), max_salt))


def find_hot_keys(source: FrameOrSample, keys: Sequence[str]) -> HotKeys:
    """Find a table's hot keys, including null keys, from the table or a sample of it."""
    sample = (
        source
        if isinstance(source, SliceSample)
        else sample_slices(source.select(*keys))
    )
    if not sample:
        return HotKeys()
    if tuple(keys) not in sample.found:
        counts_df = sample.rows.groupBy(F.xxhash64(*keys)).count()
        hot_counts = dict(counts_df.filter(F.col("count") >= sample.hot_from).collect())
        sample.found[tuple(keys)] = HotKeys.among(hot_counts, sample)
    return sample.found[tuple(keys)]
