"""Column expressions for SCD Type 2 history tables and their source rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwatch.functions.times import day_literal
from ledgerwatch.model import OPEN_END


def change_date() -> Column:
    """Return a source row's update date, falling back to its creation date."""
    return F.coalesce("update_dt", "create_dt")


def changed_after(watermark: date) -> Column:
    """Match rows changed after ``watermark``, in a form that supports file and JDBC pushdown."""
    updated = F.col("update_dt")
    created = F.col("create_dt")
    cutoff = day_literal(watermark)
    return (updated > cutoff) | (updated.isNull() & (created > cutoff))


def is_open() -> Column:
    """Check whether a version is open-ended."""
    return F.col("effective_to") == F.lit(OPEN_END)


def is_not_deleted() -> Column:
    """Check that a version is not a tombstone."""
    return F.col("deleted_flg") == 0


def is_active() -> Column:
    """Check whether a version is open-ended and not deleted."""
    return is_open() & is_not_deleted()


def end_before(next_start: Column) -> Column:
    """Return a version's end date: the day before ``next_start``, or ``OPEN_END`` if it is null."""
    return F.coalesce(F.date_sub(next_start, 1), F.lit(OPEN_END))


def first_start_after(start_dates: Column | str) -> Column:
    """Return the earliest date in the array that is after the row's ``effective_from``."""
    return F.array_min(F.filter(start_dates, lambda day: day > F.col("effective_from")))
