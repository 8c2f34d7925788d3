"""Bloom filter prefiltering, to identify irrelevant rows before a table is shuffled.

The filter is bounded in size and broadcast, so probing it needs no shuffle. It has no false
negatives, but its false positive rate grows as it fills up, so an exact check must follow.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.times import time_bucket
from ledgerwatch.functions.values import null_as_false
from ledgerwatch.operators.skew import (
    ESTIMATED_ROW_BYTES,
    estimated_bytes,
    min_hot_rows,
)
from ledgerwatch.sources.scratch import materialize

# Each key sets four bits in one 64-bit word, and the filter's bit array is capped at 16 MB.
NUM_HASHES = 4
KEYS_PER_WORD = 4
MOST_WORDS = 2**21
# A table that a few tasks can sort is not worth the extra jobs; a huge one saturates the filter.
MIN_TASKS = 8
MAX_ROWS = 2**28

_BITMASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_code, {6 * n}) & 63))" for n in range(NUM_HASHES)
)
# Within a block of 64 consecutive time buckets of a key, flag the occupied buckets that have
# multiple rows or an occupied neighbour. The first and last border other blocks, so they are always
# flagged if occupied. If any bucket has more than two rows, all occupied buckets are flagged.
_COLLISION_MASK_SQL = """
    IF(total > bit_count(used) + bit_count(used ^ odd), used, used & (
        ~odd | shiftleft(used, 1) | shiftrightunsigned(used, 1) | 1L | shiftleft(1L, 63)))
"""


def should_prefilter(df: DataFrame) -> bool:
    """Return whether a stored table is in the size range where prefiltering can pay off."""
    estimated_rows = estimated_bytes(df) / ESTIMATED_ROW_BYTES
    return MIN_TASKS * min_hot_rows(df) < estimated_rows <= MAX_ROWS


def flag_maybe_matched(
    rows: DataFrame, wanted: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag the rows whose ``on`` columns match a row of ``wanted``, with rare false positives."""
    key_hash = F.xxhash64(
        *(F.col(name).cast(rows.schema[name].dataType) for name in on)
    )
    hashes_df = materialize(wanted.select(key_hash.alias("_code")))
    num_words = min(hashes_df.count() // KEYS_PER_WORD + 1, MOST_WORDS)
    word_index = F.pmod(F.shiftright("_code", 6 * NUM_HASHES), num_words)
    mask = F.expr(_BITMASK_SQL)
    bloom_filter_df = hashes_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_set")
    )
    return (
        rows.withColumn("_code", key_hash)
        .join(F.broadcast(bloom_filter_df), word_index == F.col("_word"), "left")
        .select(
            *rows.columns,
            null_as_false(F.col("_set").bitwiseAND(mask) == mask).alias(flag_col),
        )
    )


def flag_maybe_within_interval(
    rows: DataFrame, key: str, time: str, reach: timedelta, flag_col: str
) -> DataFrame:
    """Flag the rows whose key has another row within ``reach``, with occasional false positives.

    Time is split into buckets of length ``reach``, which must be whole seconds. Only a few numbers
    per key and block of 64 buckets are shuffled, and those of a hot key are combined map-side.
    """
    bucket = F.col("_slot")
    bucketed_df = rows.withColumn("_slot", time_bucket(time, reach)).withColumns(
        {
            "_run": F.xxhash64(key, F.shiftright(bucket, 6)),
            "_place": bucket.bitwiseAND(63).cast("int"),
        }
    )
    bit = F.expr("shiftleft(1L, _place)")
    collisions_df = (
        bucketed_df.groupBy("_run")
        .agg(
            F.bit_or(bit).alias("used"),
            F.bit_xor(bit).alias("odd"),
            F.count("*").alias("total"),
        )
        .withColumn("crowded", F.expr(_COLLISION_MASK_SQL))
        .filter("crowded != 0")
        .withColumn("_place", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter("getbit(crowded, _place) = 1")
    )
    return flag_maybe_matched(
        bucketed_df, collisions_df, ["_run", "_place"], flag_col
    ).select(*rows.columns, flag_col)
