"""Resolve a dimension history with overlapping versions into at most one version per key and day.

A key's *effective version* on a day is the non-deleted version that covers the day. If several do,
the latest start wins, then the greatest attributes. Resolving this once on the history means that
a fact row matches exactly one period, so joins never fan out and need no further ranking.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.times import day_literal, day_of
from ledgerwatch.functions.values import all_not_null
from ledgerwatch.functions.versions import is_not_deleted
from ledgerwatch.model import INITIAL_WATERMARK, Dimension
from ledgerwatch.operators.joins import lookup

# Sparse table for range-maximum queries. For runs of 1, 2, 4, ... of a key's versions, longest
# first, it holds the maximum stop in the run that begins at each index.
_RUNS_SQL = """
    aggregate(
        sequence(0, int(log2(size(versions)))),
        array(struct(1 AS length, versions.stop AS stops)),
        (runs, level) -> array_prepend(runs, struct(
            2 * runs[0].length AS length,
            transform(runs[0].stops, (stop, at) ->
                greatest(stop, get(runs[0].stops, at + runs[0].length))) AS stops)))
"""
# Versions are sorted by priority, so their starts are descending. One binary search skips those
# that start after the day, and a second skips those that have ended by then.
_BEST_INDEX_SQL = """
    aggregate(
        runs,
        aggregate(runs, 0, (at, run) ->
            IF(get(versions, at + run.length - 1).start > day, at + run.length, at)),
        (at, run) -> IF(get(run.stops, at) <= day, at + run.length, at))
"""
# The periods between consecutive version boundaries (starts and stops), each with the
# highest-priority version that covers it.
_PERIODS_SQL = f"""
    transform(slice(borders, 1, size(borders) - 1), (day, place) -> struct(
        day AS start,
        borders[place + 1] AS stop,
        get(versions, {_BEST_INDEX_SQL}).version AS version
    ))
"""
# Fast path: most keys have a single version, so their periods (some may be empty) need no search.
_SINGLE_VERSION_PERIODS_SQL = """
    array(
        struct(first AS start, best.start AS stop, NULL AS version),
        struct(best.start AS start, best.stop AS stop, best.version AS version),
        struct(best.stop AS start, beyond AS stop, NULL AS version))
"""


@dataclass(frozen=True)
class DaySpan:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self):
        if self.last < self.first:
            raise ValueError(f"the days from {self.first} to {self.last} run backwards")

    @classmethod
    def of(cls, df: DataFrame, time_col: str = "trans_date") -> DaySpan:
        """Return the date range of ``time_col``, or just ``INITIAL_WATERMARK`` if it has no values."""
        first, last = df.agg(day_of(F.min(time_col)), day_of(F.max(time_col))).first()
        return cls(first or INITIAL_WATERMARK, last or INITIAL_WATERMARK)

    def covers(self, other: DaySpan) -> bool:
        return self.first <= other.first and other.last <= self.last

    def widened(self, days: int) -> DaySpan:
        """Return the span extended by ``days`` at both ends, clamped to the valid date range."""
        first = max(self.first.toordinal() - days, date.min.toordinal())
        last = min(self.last.toordinal() + days, date.max.toordinal())
        return DaySpan(date.fromordinal(first), date.fromordinal(last))

    def days(self) -> list[date]:
        return [
            self.first + timedelta(n) for n in range((self.last - self.first).days + 1)
        ]


def build_effective_periods(
    history_df: DataFrame, dimension: Dimension, span: DaySpan, *derived_cols: str
) -> DataFrame:
    """Split the span, for each key, into periods with one effective version or none.

    Returns the key, the attributes, ``in_force``, and the period from ``start`` (inclusive) to
    ``stop`` (exclusive). Versions are clipped to the span, and those with equal periods are
    deduplicated map-side. A key's array then holds only its distinct periods, regardless of its row
    count, and n periods are resolved in O(n log n) time. ``derived_cols`` are carried along with
    the attributes and must be functionally dependent on them.
    """
    key = dimension.key
    attributes = [*dimension.attributes, *derived_cols]
    span_start = day_literal(span.first)
    span_stop = F.date_add(day_literal(span.last), 1)
    clipped_bounds = {
        "start": F.greatest("effective_from", span_start),
        "stop": F.least(F.date_add("effective_to", 1), span_stop),
    }
    boundaries = F.concat(
        F.array(span_start, span_stop), "versions.start", "versions.stop"
    )
    is_multi_version = F.size("versions") > 1
    return (
        history_df.filter(
            is_not_deleted() & all_not_null(key, "effective_from", "effective_to")
        )
        .withColumns(clipped_bounds)
        .filter("start < stop")
        .groupBy(key, "start", "stop")
        .agg(F.max(F.struct("effective_from", *attributes)).alias("version"))
        .groupBy(key)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(version, start, stop)), false) AS versions"
            )
        )
        .withColumns(
            {
                "first": span_start,
                "beyond": span_stop,
                "best": F.col("versions")[0],
                "borders": F.when(
                    is_multi_version, F.sort_array(F.array_distinct(boundaries))
                ),
                "runs": F.when(is_multi_version, F.expr(_RUNS_SQL)),
            }
        )
        .select(
            key,
            F.when(is_multi_version, F.expr(_PERIODS_SQL))
            .otherwise(F.expr(_SINGLE_VERSION_PERIODS_SQL))
            .alias("cut"),
        )
        # The arrays are never empty, and plain ``inline`` would evaluate each twice to check that.
        .select(key, F.inline_outer("cut"))
        .filter("start < stop")
        .selectExpr(
            key,
            *(f"version.{name}" for name in attributes),
            "version IS NOT NULL AS in_force",
            "start",
            "stop",
        )
    )


def in_period(day: Column) -> Column:
    """Return a predicate that is true if ``day`` is in the row's ``[start, stop)`` period."""
    return (F.col("start") <= day) & (day < F.col("stop"))


def clip_periods(periods_df: DataFrame, span: DaySpan) -> DataFrame:
    """Clip periods to ``span``, dropping those that fall outside it."""
    start = F.greatest("start", day_literal(span.first))
    stop = F.least("stop", F.date_add(day_literal(span.last), 1))
    return periods_df.withColumns({"start": start, "stop": stop}).filter("start < stop")


def refine_periods(periods_df: DataFrame, details_df: DataFrame, on: str) -> DataFrame:
    """Join the columns of ``details_df`` onto the periods, splitting a period where they change.

    ``details_df`` must cover the whole span for each of its keys, as the output of
    :func:`build_effective_periods` does.
    """
    details_df = details_df.withColumnsRenamed({"start": "_start", "stop": "_stop"})
    overlaps = F.expr("_start < stop AND start < _stop")
    intersection = {
        "start": F.greatest("start", "_start"),
        "stop": F.least("stop", "_stop"),
    }
    joined_df = lookup(periods_df, details_df, on, where=overlaps, costly=True)
    return joined_df.withColumns(intersection).drop("_start", "_stop")
