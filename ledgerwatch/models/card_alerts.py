"""Predict which cards will soon trigger a timing rule, so they can be monitored or reissued."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.fraud.sequences import (
    PROBING_COLUMNS,
    TRAVEL_COLUMNS,
    with_city_and_lag_lead,
)
from ledgerwatch.functions.rules import is_impossible_travel, is_amount_probing
from ledgerwatch.functions.times import day_literal
from ledgerwatch.functions.values import is_rejected
from ledgerwatch.history.terminals import terminal_cities
from ledgerwatch.model import DEFAULT_REPORT_DATE
from ledgerwatch.models.chances import fit_classifier, with_score
from ledgerwatch.sources.warehouse import writing

MODEL = "card_alert_model"
PROFILE_COUNTS = ("uses", "rejects", "moves", "city_alerts", "probes")


def _card_profile_before(day: date) -> Column:
    """Count a card's events before ``day``. Both transactions of a city change must precede it."""
    is_before, next_is_before = (
        F.col(time_col) < day_literal(day) for time_col in ("trans_date", "next_date")
    )
    conditions = (
        is_before,
        is_before & is_rejected(),
        next_is_before & (F.col("city") != F.col("next_city")),
        next_is_before & is_impossible_travel(),
        is_before & is_amount_probing(),
    )
    return F.struct(
        *(
            F.count_if(condition).alias(name)
            for name, condition in zip(PROFILE_COUNTS, conditions)
        )
    )


def _build_features(profile_col: str, scale: float = 1.0) -> list[Column]:
    return [F.log1p(F.col(f"{profile_col}.{name}") * scale) for name in PROFILE_COUNTS]


def card_alert_model(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    cutoff: date = DEFAULT_REPORT_DATE - timedelta(13),
    horizon_days: int = 14,
) -> DataFrame:
    """Predict each card's probability of an impossible-travel or amount-probing alert.

    The prediction window covers ``horizon_days`` from ``cutoff``. The model is trained on the
    preceding window, whose labels are known by the cutoff. ``alerted`` holds the actual outcome in
    the data loaded so far, for evaluating the scores.
    """
    train_cutoff = cutoff - timedelta(horizon_days)
    horizon_end = cutoff + timedelta(horizon_days)
    event_time = F.col("trans_date")
    before_cutoff = event_time < day_literal(cutoff)
    next_before_cutoff = F.col("next_date") < day_literal(cutoff)
    is_known_alert = (next_before_cutoff & is_impossible_travel()) | (
        before_cutoff & is_amount_probing()
    )
    is_future_alert = (
        ~before_cutoff
        & (event_time < day_literal(horizon_end))
        & (is_impossible_travel() | is_amount_probing())
    )
    with writing(spark, data_dir, target_dir) as warehouse:
        transactions = warehouse["fact_transactions"]
        cities = terminal_cities(warehouse)
        profiles = (
            with_city_and_lag_lead(
                transactions, cities, *TRAVEL_COLUMNS, *PROBING_COLUMNS
            )
            .groupBy("card_num")
            .agg(
                _card_profile_before(train_cutoff).alias("earlier"),
                F.bool_or(
                    is_known_alert & (event_time >= day_literal(train_cutoff))
                ).alias("alerted_earlier"),
                _card_profile_before(cutoff).alias("present"),
                F.bool_or(is_future_alert).alias("alerted"),
            )
            .filter("present.uses > 0")
        )
        cards = warehouse.replace("card_alert_profiles", profiles)
        train_df = cards.filter("earlier.uses > 0")
        fit_classifier(
            warehouse, MODEL, train_df, _build_features("earlier"), "alerted_earlier"
        )
    # Scale the counts down because they cover a longer history than the training counts.
    scale = cards.selectExpr("sum(earlier.uses) / sum(present.uses)").first()[0] or 1.0
    scored = with_score(warehouse, MODEL, cards, _build_features("present", scale))
    return scored.select("card_num", "alerted", "score")
