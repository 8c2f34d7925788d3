"""Forecast transaction volume per city to detect missing or duplicate files.

A small city's counts are mostly noise. Weekly seasonality and trend are therefore estimated once
across all cities, and the total forecast is allocated by each city's share of the volume.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.times import day_literal, day_of
from ledgerwatch.history.terminals import terminal_cities
from ledgerwatch.model import DEFAULT_REPORT_DATE
from ledgerwatch.sources.scratch import materialize
from ledgerwatch.sources.warehouse import Warehouse

DAYS_PER_WEEK = 7
# Half-life of the exponential decay weights, which are applied to the full history.
HALF_LIFE_DAYS = 28
# Trend damping: each week keeps this fraction of the previous week's growth, bounding the trend.
DAMPING = 0.95


def _recency_weighted_median(
    values_by_day: Mapping[int, float], default: float
) -> float:
    """Return the weighted median of daily values, with weights decaying exponentially by age."""
    latest_day = max(values_by_day, default=0)
    days = sorted(values_by_day, key=values_by_day.get)
    cum_weights = list(
        accumulate(2 ** ((day - latest_day) / HALF_LIFE_DAYS) for day in days)
    )
    return (
        float(values_by_day[days[bisect_left(cum_weights, cum_weights[-1] / 2)]])
        if days
        else default
    )


def forecast_daily_totals(totals: Mapping[int, int]) -> list[float]:
    """Forecast totals for day offsets 0 to 6 from historical totals keyed by negative offsets.

    Each forecast is the weighted median of the same weekday in past weeks, extrapolated at the
    median weekly growth rate. Medians keep it robust to the anomalies it is meant to detect.
    """
    ratios = {
        day: totals[day] / totals[day - DAYS_PER_WEEK]
        for day in totals
        if day - DAYS_PER_WEEK in totals
    }
    weekly_growth = _recency_weighted_median(ratios, 1.0)

    def apply_damped_trend(total: int, weeks: int) -> float:
        return total * weekly_growth ** ((1 - DAMPING**weeks) / (1 - DAMPING))

    forecast = []
    for days_ahead in range(DAYS_PER_WEEK):
        same_weekday = (
            day for day in totals if (days_ahead - day) % DAYS_PER_WEEK == 0
        )
        estimates = {
            day: apply_damped_trend(totals[day], (days_ahead - day) // DAYS_PER_WEEK)
            for day in same_weekday
        }
        forecast.append(_recency_weighted_median(estimates, 0.0))
    return forecast


def city_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_REPORT_DATE - timedelta(6),
) -> DataFrame:
    """Forecast each city's daily transaction count for the week starting at ``cutoff``.

    ``actual`` holds the loaded count for comparison. The forecast uses only days before the cutoff.
    """
    warehouse = Warehouse(spark, data_dir)
    day, count = F.col("day"), F.col("count")
    daily_counts = materialize(
        warehouse["fact_transactions"]
        .filter(F.col("trans_date") < day_literal(cutoff + timedelta(DAYS_PER_WEEK)))
        .groupBy(
            "terminal",
            F.datediff(day_of("trans_date"), day_literal(cutoff)).alias("day"),
        )
        .count()
        .join(terminal_cities(warehouse), "terminal")
        .groupBy("city", "day")
        .agg(F.sum(count).alias("count"))
    )
    totals = dict(
        daily_counts.filter(day < 0).groupBy("day").agg(F.sum(count)).collect()
    )
    latest_day = max(totals, default=0)
    total_weight = sum(
        n * 2 ** ((past_day - latest_day) / HALF_LIFE_DAYS)
        for past_day, n in totals.items()
    )
    city_weight = F.sum(
        F.when(
            day < 0, count * F.pow(2, (day - latest_day) / HALF_LIFE_DAYS)
        ).otherwise(0)
    )
    daily_forecasts = [
        F.struct(
            day_literal(cutoff + timedelta(days_ahead)).alias("trans_day"),
            F.sum(F.when(day == days_ahead, count).otherwise(0)).alias("actual"),
            (city_weight * (forecast_total / (total_weight or 1))).alias("forecast"),
        )
        for days_ahead, forecast_total in enumerate(forecast_daily_totals(totals))
    ]
    cities = daily_counts.groupBy("city").agg(
        F.min(day).alias("since"), F.array(*daily_forecasts).alias("week")
    )
    return cities.filter(F.col("since") < 0).select("city", F.inline("week"))
