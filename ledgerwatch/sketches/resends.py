"""Distinguish new transaction IDs from redelivered ones without scanning the fact table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.loads.transactions import FACT, get_valid_transactions
from ledgerwatch.operators.bloom import bloom_filter, flag_maybe_known
from ledgerwatch.operators.frames import count_occurrences
from ledgerwatch.sketches.summaries import get_or_build_summary
from ledgerwatch.sources.warehouse import writing

ID_FILTER = "loaded_id_filter"


def screen_ids(lines_df: DataFrame, bloom_filter_df: DataFrame) -> DataFrame:
    """Count deliveries per transaction ID and flag the IDs that may be in the Bloom filter."""
    ids_df = (
        get_valid_transactions(lines_df)
        .select("trans_id")
        .filter(F.isnotnull("trans_id"))
    )
    return flag_maybe_known(
        count_occurrences(ids_df, "deliveries"),
        bloom_filter_df,
        "trans_id",
        "maybe_loaded",
    )


def approx_seen_transactions(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Check staged transaction IDs against a Bloom filter of all loaded IDs.

    The filter uses 1.5 bytes per ID and is stored as ``loaded_id_filter``. It has no false
    negatives, so only IDs flagged ``maybe_loaded`` need an exact check.
    """
    with writing(spark, data_dir, target_dir) as warehouse:
        build_filter = partial(bloom_filter, warehouse[FACT], "trans_id")
        bloom_filter_df = get_or_build_summary(
            warehouse, ID_FILTER, [FACT], build_filter
        )
    return screen_ids(warehouse["transaction_lines"], bloom_filter_df)
