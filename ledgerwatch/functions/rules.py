"""Column expressions for the four fraud rules, based on transaction and cardholder data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwatch.functions.values import null_as_false, is_rejected
from ledgerwatch.model import SUCCESS

# Time windows for the two rules that compare consecutive transactions.
TRAVEL_WINDOW = timedelta(hours=1)
PROBING_WINDOW = timedelta(minutes=20)
MAX_RULE_WINDOW = max(TRAVEL_WINDOW, PROBING_WINDOW)

# Report labels, in priority order.
DIFFERENT_CITIES = "different cities"
INVALID_PASSPORT = "invalid passport"
INVALID_ACCOUNT = "invalid account"
SELECTION_AMOUNT = "selection amount"

# Maps each rule's flag column to its report label.
RULE_LABELS = {
    "different_cities": DIFFERENT_CITIES,
    "invalid_passport": INVALID_PASSPORT,
    "invalid_account": INVALID_ACCOUNT,
    "selection_amount": SELECTION_AMOUNT,
}


def is_impossible_travel(time_window: timedelta = TRAVEL_WINDOW) -> Column:
    """Check whether the next transaction occurs in a different city within ``time_window``."""
    within_window = F.col("next_date") - F.col("trans_date") < F.lit(time_window)
    return null_as_false((F.col("city") != F.col("next_city")) & within_window)


def is_amount_probing(time_window: timedelta = PROBING_WINDOW) -> Column:
    """Check for two rejections and then a success, with decreasing amounts, in ``time_window``."""
    return null_as_false(
        (F.col("oper_result") == SUCCESS)
        & is_rejected("prev_result")
        & is_rejected("prevprev_result")
        & (F.col("amt") < F.col("prev_amt"))
        & (F.col("prev_amt") < F.col("prevprev_amt"))
        & (F.col("trans_date") - F.col("prevprev_date") < F.lit(time_window))
    )


def passport_blacklisted(as_of_date: Column) -> Column:
    """Check whether the cardholder's passport was blacklisted on or before ``as_of_date``."""
    return null_as_false(F.col("barred_since") <= as_of_date)


def passport_expired(as_of_date: Column) -> Column:
    """Check whether the passport's last valid date is before ``as_of_date``."""
    return null_as_false(F.col("passport_valid_to") < as_of_date)


def account_expired(as_of_date: Column) -> Column:
    """Check whether the account's last valid date is before ``as_of_date``."""
    return null_as_false(F.col("valid_to") < as_of_date)


def event_type() -> Column:
    """Return the label of the highest-priority triggered rule, or null if none triggered."""
    labels = (F.when(F.col(flag_col), label) for flag_col, label in RULE_LABELS.items())
    return F.coalesce(*labels).alias("event_type")
