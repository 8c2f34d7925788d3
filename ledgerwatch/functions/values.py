"""Aggregates, sort keys and predicates that follow the warehouse's null semantics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwatch.model import REJECT

MONEY_TOTAL_TYPE = "decimal(20,2)"


def money_total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this allows predicate pushdown."""
    return reduce(and_, map(F.isnotnull, columns))


def is_rejected(result_col: str = "oper_result") -> Column:
    """Check whether the operation result equals ``REJECT``, using null-safe equality."""
    return F.col(result_col).eqNullSafe(REJECT)


def sort_key(columns: Sequence[str]) -> Column:
    """Build a struct that sorts by the given columns in ascending order, nulls last."""
    fields = []
    for name in columns:
        fields += [F.isnull(name).alias(f"no_{name}"), F.col(name)]
    return F.struct(*fields)


def unpivot_values(
    label_col: str, value_col: str, values: Mapping[str, Column]
) -> Column:
    """Unpivot to one row per entry, with its name in ``label_col`` and value in ``value_col``."""
    entries = [
        F.struct(F.lit(name).alias(label_col), col.alias(value_col))
        for name, col in values.items()
    ]
    return F.inline(F.array(*entries))
