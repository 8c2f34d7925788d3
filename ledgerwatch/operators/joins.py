"""Equi-joins that handle key skew on either side.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. That
excludes the typical lookup against a table that was just grouped by the join key. These joins
therefore broadcast the table if it passes a size check, and salt the hot keys otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.values import all_not_null
from ledgerwatch.operators.skew import FrameOrSample, estimated_bytes, find_hot_keys
from ledgerwatch.sources.scratch import materialize


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size for a frame is within ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless it is broadcastable, so the join is planned on its actual size."""
    return df if fits_broadcast(df) else materialize(df)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    like: FrameOrSample | None = None,
    costly: bool = False,
    fan_out: bool = False,
    table_like: FrameOrSample | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table`` on equal, non-null values of the ``on`` columns.

    Args:
        how: 'left', 'inner', 'semi' or 'anti'.
        where: an additional join condition. Apart from ``on``, the column names must differ.
        like: a cheaper DataFrame or a sample with the same key distribution as ``rows``, used to
            detect hot keys.
        costly: materialize ``rows`` before detecting hot keys, to avoid recomputing it.
        fan_out: ``table`` may have hot keys too. A left join then cannot take ``where``.
        table_like: the equivalent of ``like`` for ``table``, used with ``fan_out``.
    """
    if fan_out and not (how == "inner" or (how == "left" and where is None)):
        raise ValueError(
            "fan_out needs an inner join, or a left join without a further condition"
        )
    left_keys = [on] if isinstance(on, str) else list(on)
    right_keys = [f"_matched_{key}" for key in left_keys]
    temp_cols = list(right_keys)
    conditions = [
        F.col(left) == F.col(right) for left, right in zip(left_keys, right_keys)
    ]
    conditions += [] if where is None else [where]
    can_broadcast = fits_broadcast(table)
    table_like = table if table_like is None else table_like
    table = table.withColumnsRenamed(dict(zip(left_keys, right_keys)))
    if can_broadcast:
        return rows.join(F.broadcast(table), reduce(and_, conditions), how).drop(
            *temp_cols
        )

    rows = materialize(rows) if costly else rows
    table = table.filter(all_not_null(*right_keys))
    left_hot_keys = find_hot_keys(rows if like is None else like, left_keys)
    right_hot_keys = fan_out and replace(
        find_hot_keys(table_like, left_keys), with_nulls=False
    )
    if left_hot_keys:
        rows = rows.withColumn("_row_salt", left_hot_keys.salt(left_keys, rows.columns))
        table = table.withColumn("_for_row_salt", left_hot_keys.every_salt(right_keys))
        conditions.append(F.col("_row_salt") == F.col("_for_row_salt"))
        temp_cols += ["_row_salt", "_for_row_salt"]
    if right_hot_keys:
        table = table.withColumn(
            "_table_salt", right_hot_keys.salt(right_keys, table.columns)
        )
        rows = rows.withColumn("_for_table_salt", right_hot_keys.every_salt(left_keys))
        conditions.append(F.col("_table_salt") == F.col("_for_table_salt"))
        temp_cols += ["_table_salt", "_for_table_salt"]
    joined_df = rows.join(table, reduce(and_, conditions), how)
    if right_hot_keys and how == "left":
        # A right-side hot key always has matches, so drop the unmatched rows from its empty salts.
        joined_df = joined_df.filter(
            F.isnotnull(right_keys[0]) | ~right_hot_keys.contain(left_keys)
        )
    return joined_df.drop(*temp_cols)


def flag_matched(
    rows: DataFrame,
    reference_df: DataFrame,
    on: str,
    flag_col: str,
    costly: bool = False,
) -> DataFrame:
    """Add a boolean column for whether the key exists in ``reference_df``. Nulls never match."""
    keys_df = reference_df.select(on).distinct().withColumn(flag_col, F.lit(True))
    return lookup(rows, keys_df, on, costly=costly).withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def filter_unmatched(
    rows: DataFrame, reference_df: DataFrame, on: str, like: FrameOrSample | None = None
) -> DataFrame:
    """Return the rows whose key is null or missing from ``reference_df``."""
    return lookup(rows, reference_df.select(on).distinct(), on, "anti", like=like)
