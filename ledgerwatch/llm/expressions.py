"""Helpers for building Spark SQL expressions over array columns."""

from __future__ import annotations


def let(body: str, **bindings: str) -> str:
    """Bind names to SQL expressions in ``body``. Each binding may reference earlier ones.

    Spark does not eliminate common subexpressions inside lambdas; a binding is evaluated only once.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def prefix_scan(array_name: str, combine: str = "{} + {}") -> str:
    """Build SQL for an inclusive prefix scan of ``array_name`` in O(log n) passes."""
    combine_sql = combine.format("totals[place - shiftleft(1, step)]", "total")
    return f"""aggregate(
        sequence(0, int(log2(size({array_name}) + 1))),
        {array_name},
        (totals, step) -> transform(
            totals, (total, place) -> IF(place < shiftleft(1, step), total, {combine_sql})))"""


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
