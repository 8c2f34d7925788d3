"""Skew-tolerant window operations over the ordered rows of each key.

A plain window sorts all rows of a key in one task. Here a hot key is range-partitioned into slices
that are sorted independently, while other keys keep one slice. The table is still shuffled once.

Slice boundaries are chosen from *markers*: sorted sample rows of the hot key. The rows from one
marker up to the next form a *cell*. A marker is a real row, so no cell is empty, and the n-th
neighbour of any row is at most n cells away. It is therefore enough to replicate the few cells next
to a boundary to the slices on both sides as context. Rows are assigned to cells by binary search.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from ledgerwatch.functions.values import sort_key
from ledgerwatch.model import build_schema
from ledgerwatch.operators.frames import count_occurrences, repeat_rows
from ledgerwatch.operators.joins import fits_broadcast, lookup
from ledgerwatch.operators.skew import SliceSample, sample_slices
from ledgerwatch.session import create_local_df
from ledgerwatch.sources.scratch import materialize


@dataclass(frozen=True)
class _SliceBoundaries:
    """The range boundaries that split a table's hot keys into slices.

    ``by_key`` has one row per hot key: the markers next to its boundaries (``_marks``), the routes
    for the rows from each marker on (``_routes``), and the rows whose duplicates alone would be hot
    (``_repeated``). There are a few entries per slice and at most ``skew.MAX_SLICES`` slices
    regardless of table size, so the DataFrame can be broadcast.
    """

    key: str
    order: Sequence[str]
    by_key: DataFrame
    most_marks: int
    has_repeated_rows: bool

    def into_slices(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every ``_slice`` that needs it. ``_own`` is its owning slice."""
        search_df = df.join(F.broadcast(self.by_key), self.key, "left").withColumns(
            {
                "_at": F.when(F.isnotnull("_marks"), sort_key(self.order)),
                "_cell": F.lit(0),
            }
        )
        for bit in reversed(range((self.most_marks - 1).bit_length())):
            probe = f"_cell + {1 << bit}"
            next_cell = F.expr(f"IF(get(_marks, {probe}) <= _at, {probe}, _cell)")
            search_df = search_df.withColumn("_cell", next_cell)
        route = F.expr("coalesce(get(_routes, _cell), array(0, 0, 0))")
        return search_df.withColumn("_route", route).select(
            *df.columns,
            F.expr("_route[1] AS _own"),
            F.expr("explode(sequence(_route[0], _route[2])) AS _slice"),
        )

    def for_every_slice(self, df: DataFrame) -> DataFrame:
        """Replicate each row of another table to every ``_slice`` of its key."""
        slices_sql = (
            "explode(sequence(0, coalesce(element_at(_routes, -1)[2], 0))) AS _slice"
        )
        routed_df = df.join(F.broadcast(self.by_key), self.key, "left")
        return routed_df.select(*df.columns, F.expr(slices_sql))

    def thin_copies(self, df: DataFrame, keep: int) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into the rows to sort and the excess copies of heavily duplicated rows.

        A boundary cannot fall between exact duplicates. However, all but ``keep`` of them have only
        other duplicates as neighbours, so they need no sorting.
        """
        repeated_df = F.broadcast(
            self.by_key.select(
                F.col(self.key).alias("_key"), F.explode("_repeated").alias("_at")
            )
        )
        is_copy = (F.col(self.key) == F.col("_key")) & (
            sort_key(self.order) == F.col("_at")
        )
        counts_df = materialize(
            count_occurrences(df.join(repeated_df, is_copy, "semi"), "_copies")
        )
        capped_df = counts_df.withColumn("_copies", F.least("_copies", F.lit(keep)))
        excess_df = counts_df.withColumn("_copies", F.col("_copies") - keep)
        other_df = df.join(repeated_df, is_copy, "anti")
        return other_df.unionByName(repeat_rows(capped_df, "_copies")), repeat_rows(
            excess_df, "_copies"
        )


def _compute_slice_routes(
    marker_counts: Sequence[int], sample: SliceSample, behind: int, ahead: int
) -> list[list[int]]:
    """Return the first, owning and last slice that each marker's cell is sent to."""
    weights = (1 if count >= sample.hot_from else count for count in marker_counts)
    owners = [
        running_total // sample.per_slice for running_total in accumulate(weights)
    ]
    last = len(owners) - 1
    return [
        [owners[max(i - ahead, 0)], owners[i], owners[min(i + behind, last)]]
        for i in range(last + 1)
    ]


def _find_slice_boundaries(
    sample: SliceSample,
    key: str,
    order_by: Sequence[str],
    behind: int = 0,
    ahead: int = 0,
) -> _SliceBoundaries | None:
    """Compute the slice boundaries eagerly, so that task retries use the same ones."""
    if not sample:
        return None
    positions_df = sample.rows.select(key, sort_key(order_by).alias("at"))
    key_counts_df = positions_df.withColumn(
        "of_key", F.count("*").over(Window.partitionBy(key))
    )
    hot_df = key_counts_df.filter(F.col("of_key") >= sample.hot_from)
    markers_df = count_occurrences(hot_df, "times").sortWithinPartitions(key, "at")
    boundary_rows = []
    for key_value, key_rows in groupby(markers_df.collect(), itemgetter(0)):
        markers = list(key_rows)
        routes = _compute_slice_routes(
            [marker.times for marker in markers], sample, behind, ahead
        )
        change_indices = [
            i for i, route in enumerate(routes) if i == 0 or route != routes[i - 1]
        ]
        duplicates = [
            marker.at.asDict() for marker in markers if marker.times >= sample.hot_from
        ]
        change_markers = [markers[i].at.asDict() for i in change_indices]
        boundary_rows.append(
            (key_value, change_markers, [routes[i] for i in change_indices], duplicates)
        )
    if not boundary_rows:
        return None
    key_type, position_type = (field.dataType for field in positions_df.schema)
    schema = build_schema(
        **{key: key_type},
        _marks=ArrayType(position_type),
        _routes=ArrayType(ArrayType(IntegerType())),
        _repeated=ArrayType(position_type),
    )
    return _SliceBoundaries(
        key,
        order_by,
        by_key=create_local_df(positions_df.sparkSession, boundary_rows, schema),
        most_marks=max(len(markers) for _, markers, _, _ in boundary_rows),
        has_repeated_rows=any(duplicates for *_, duplicates in boundary_rows),
    )


def with_neighbours(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    neighbours: Mapping[str, tuple[str, int]],
    sample: SliceSample | None = None,
    lookup_join: tuple[DataFrame, Column] | None = None,
) -> DataFrame:
    """Add values from preceding and following rows of the same key, like ``lag`` and ``lead``.

    Args:
        key: a non-null column to partition by.
        order_by: columns to sort by, ascending with nulls last. Ties must be exact duplicates.
        neighbours: maps each new column to its source column and row offset, negative for a lag.
        sample: a sample of the rows, if one is available more cheaply than by sampling ``df``.
        lookup_join: a table with few rows per key and a join condition, to left-join on the key.
            The join reuses the shuffle of ``df``.
    """
    offsets = [offset for _, offset in neighbours.values()]
    behind = max(0, -min(offsets))
    ahead = max(0, max(offsets))
    sample = sample_slices(df) if sample is None else sample
    boundaries = _find_slice_boundaries(sample, key, order_by, behind, ahead)

    def apply_window(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(F.asc_nulls_last, order_by)
        )
        return input_df.withColumns(
            {
                name: F.lead(*lead_args).over(window)
                for name, lead_args in neighbours.items()
            }
        )

    def apply_sliced_window(input_df: DataFrame) -> DataFrame:
        return (
            apply_window(boundaries.into_slices(input_df), key, "_slice")
            .filter("_own = _slice")
            .drop("_own")
        )

    if boundaries is None:
        result = apply_window(df, key)
    elif boundaries.has_repeated_rows:
        capped_df, excess_df = boundaries.thin_copies(df, keep=behind + ahead)
        own_values = {
            name: F.col(source_col) for name, (source_col, _) in neighbours.items()
        }
        result = (
            apply_sliced_window(capped_df)
            .drop("_slice")
            .unionByName(excess_df.withColumns(own_values))
        )
    elif lookup_join and not fits_broadcast(lookup_join[0]):
        return _join_by_slice(apply_sliced_window(df), boundaries, *lookup_join)
    else:
        result = apply_sliced_window(df).drop("_slice")
    return (
        lookup(result, lookup_join[0], key, where=lookup_join[1], like=sample)
        if lookup_join
        else result
    )


def _join_by_slice(
    sliced_df: DataFrame,
    boundaries: _SliceBoundaries,
    lookup_df: DataFrame,
    condition: Column,
) -> DataFrame:
    replicated_df = boundaries.for_every_slice(lookup_df).withColumnsRenamed(
        {boundaries.key: "_key", "_slice": "_for"}
    )
    same_slice = (F.col(boundaries.key) == F.col("_key")) & (
        F.col("_slice") == F.col("_for")
    )
    return sliced_df.join(replicated_df, same_slice & condition, "left").drop(
        "_slice", "_key", "_for"
    )


def with_next_marked(
    df: DataFrame, key: str, order_by: Sequence[str], is_marked: Column, output_col: str
) -> DataFrame:
    """Add a struct of the ``order_by`` columns of the first marked row at or after each row.

    The marked row may be any distance away. Rows must be unique on ``key`` and ``order_by``, and
    ``df`` must be cheap to read more than once.
    """
    candidate = F.when(is_marked, sort_key(order_by))

    def find_next_marked(*partition_cols: str) -> Column:
        desc_window = Window.partitionBy(*partition_cols).orderBy(
            *map(F.desc_nulls_first, order_by)
        )
        return F.min(candidate).over(
            desc_window.rowsBetween(Window.unboundedPreceding, 0)
        )

    boundaries = _find_slice_boundaries(sample_slices(df), key, order_by)
    if boundaries is None:
        return df.withColumn(output_col, find_next_marked(key))
    sliced_df = boundaries.into_slices(df)
    later_slices_window = Window.partitionBy(key).orderBy(F.desc("_slice"))
    # One row per boundary: the first marked row after it, keyed by the preceding slice.
    next_marked_df = (
        sliced_df.filter(F.col("_slice") > 0)
        .groupBy(key, (F.col("_slice") - 1).alias("_slice"))
        .agg(F.min(candidate).alias("_beyond"))
        .withColumn("_beyond", F.min("_beyond").over(later_slices_window))
    )
    return (
        sliced_df.withColumn(output_col, find_next_marked(key, "_slice"))
        .join(F.broadcast(next_marked_df), [key, "_slice"], "left")
        .select(*df.columns, F.coalesce(output_col, "_beyond").alias(output_col))
    )
