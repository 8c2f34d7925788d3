"""String expressions for card numbers, names and passport numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_PARTS = ("last_name", "first_name", "patronymic")
# Result of full_name() when all three parts are missing: only the two separators remain.
EMPTY_FULL_NAME = "  "


def trimmed_card_num() -> Column:
    """Strip the source system's trailing spaces so card numbers match those in transactions."""
    return F.rtrim("card_num").alias("card_num")


def full_name() -> Column:
    """Concatenate last name, first name and patronymic, keeping separators for null parts."""
    return F.concat_ws(
        " ", *(F.coalesce(part, F.lit("")) for part in NAME_PARTS)
    ).alias("fio")


def extract_digits(column: str) -> Column:
    """Remove all characters except 0-9, returning null if no digits remain."""
    return F.nullif(F.regexp_replace(column, "[^0-9]", ""), F.lit(""))
