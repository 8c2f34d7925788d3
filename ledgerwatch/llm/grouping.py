"""Shared operator helpers for connected components, tiling, and sampling or filtering by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.components import connected_components
from ledgerwatch.sources.scratch import materialize

# Maximum number of 64-bit words in a Bloom filter, which bounds its broadcast size.
FILTER_WORDS = 1 << 21


def with_component_min(
    df: DataFrame, links: DataFrame, value_col: Column | str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the minimum of ``value_col`` in each row's connected component.

    Rows are connected if they share a ``fingerprint``, or through ``links`` from a
    ``fingerprint`` to a ``root``. Both sides of each join are materialized, so adaptive query
    execution can split the skewed partition of a very large group.
    """
    edges = links.filter("fingerprint != root").select("fingerprint", "root").distinct()
    components = connected_components(edges.toDF("node", "other")).toDF(
        "fingerprint", "group"
    )
    joined = df.join(components, "fingerprint", "left")
    labeled = materialize(
        joined.withColumn("group", F.coalesce("group", "fingerprint")).drop(
            "fingerprint"
        )
    )
    component_mins = materialize(
        labeled.groupBy("group").agg(F.min(value_col).alias(output_col))
    )
    return labeled.join(component_mins, "group").drop("group")


def with_link_counts(
    df: DataFrame, distinct_df: DataFrame, links: DataFrame
) -> DataFrame:
    """Add ``n_links``: a row's exact duplicates (``copies`` - 1) plus its fingerprint's ``links``."""
    duplicate_counts = distinct_df.filter("copies > 1").selectExpr(
        "fingerprint", "copies - 1 AS links"
    )
    link_counts = duplicate_counts.union(links.select("fingerprint", "links"))
    totals = materialize(
        link_counts.groupBy("fingerprint").agg(F.sum("links").alias("n_links"))
    )
    return df.join(totals, "fingerprint", "left").fillna(0, "n_links")


def replicate_to_tiles(df: DataFrame, chunk_key: Column) -> DataFrame:
    """Bucket a group's rows into ``chunks`` and replicate each chunk to all its (low, high) tiles."""
    return (
        df.withColumn("chunk", F.pmod(chunk_key, "chunks"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .withColumns(
            {"low": F.least("chunk", "partner"), "high": F.greatest("chunk", "partner")}
        )
        .drop("chunks", "partner")
    )


def repartition_by_tile(
    df: DataFrame, tile_cols: list[str], *sort_cols: Column | str
) -> DataFrame:
    """Repartition and sort by tile.

    Tiles are compute-heavy for their size, so an explicit partition count prevents coalescing.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n_partitions, *tile_cols).sortWithinPartitions(
        *tile_cols, *sort_cols
    )


def sample_by_hash(df: DataFrame, key: str, sample_size: int, n_rows: int) -> DataFrame:
    """Deterministically sample up to ``sample_size`` of ``n_rows`` rows with distinct keys."""
    bucket = F.pmod(F.xxhash64(key), F.lit(max(n_rows, 1)))
    return (
        df.filter(bucket < 2 * sample_size + 32).orderBy(bucket, key).limit(sample_size)
    )


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``lookup_df`` and the rest.

    Only the first DataFrame needs an exact join. Once the keys exceed the Bloom filter's capacity,
    it includes more false positives, but no match is ever missed.
    """
    word_index = F.pmod(F.xxhash64(key), F.lit(FILTER_WORDS))
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
        for shift in (40, 48, 56)
    )
    bitmask = F.expr(" | ".join(bit_exprs))
    bloom_filter = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    joined = df.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_contain = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined.filter(might_contain).select(df.columns), joined.filter(
        ~might_contain
    ).select(df.columns)
