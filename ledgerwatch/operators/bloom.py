"""A blocked Bloom filter stored as a table, so it can scale beyond a single machine.

Each row holds one 4 KB block. All bits for a value fall in the same block, so a membership test is
an equi-join on the block ID.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.joins import lookup
from ledgerwatch.operators.skew import find_hot_keys

# Each block is a Spark bitmap of 2 ** 15 bits. With 12 bits per value and 4 hashes, the false
# positive rate is about 0.65%.
BIT_INDEX_WIDTH = 15
BITS_PER_VALUE = 12
NUM_HASHES = 4
# Up to this many blocks, each task can build its own partial filter, so no input rows are shuffled.
FEW_BLOCKS = 1_024


def _hash_columns(column: str, blocks: int) -> dict[str, Column]:
    return {
        "block": F.pmod(F.xxhash64(column), blocks),
        "_bits": F.xxhash64(F.lit(1), column),
    }


def _bit_positions() -> list[Column]:
    shifted = (F.shiftright("_bits", i * BIT_INDEX_WIDTH) for i in range(NUM_HASHES))
    return [bits.bitwiseAND(2**BIT_INDEX_WIDTH - 1) for bits in shifted]


def bloom_filter(rows: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter from a column's non-null values.

    Each row has a ``block`` ID, its ``bitmap`` and the total number of ``blocks``.
    """
    values = rows.select(column).filter(F.isnotnull(column))
    num_blocks = max(1, math.ceil(rows.count() * BITS_PER_VALUE / 2**BIT_INDEX_WIDTH))
    hashes = values.withColumns(_hash_columns(column, num_blocks)).drop(column)
    if num_blocks > FEW_BLOCKS:
        if hot_keys := find_hot_keys(hashes, ["_bits"]):
            is_hot = hot_keys.contain(["_bits"])
            hashes = hashes.filter(~is_hot).union(hashes.filter(is_hot).distinct())
        hashes = hashes.repartition("block")
    return (
        hashes.select("block", F.explode(F.array(*_bit_positions())).alias("place"))
        .groupBy("block")
        .agg(F.bitmap_construct_agg("place").alias("bitmap"))
        .withColumn("blocks", F.lit(num_blocks).cast("long"))
    )


def flag_maybe_known(
    rows: DataFrame, bloom: DataFrame, column: str, flag_col: str
) -> DataFrame:
    """Add a Bloom filter membership flag, with rare false positives and no false negatives."""
    first_block = bloom.select("blocks").first()
    hashed = rows.withColumns(
        _hash_columns(column, first_block.blocks if first_block else 1)
    )
    all_bits_set = F.isnotnull("bitmap")
    for bit_pos in _bit_positions():
        byte = F.substring("bitmap", F.shiftright(bit_pos, 3).cast("int") + 1, 1)
        all_bits_set &= (
            F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (bit_pos % 8).cast("int"))
            == 1
        )
    return lookup(hashed, bloom, "block", costly=True).select(
        *rows.columns, all_bits_set.alias(flag_col)
    )
