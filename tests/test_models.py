"""Test model accuracy on held-out data and check for leakage of future data."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from itertools import product
from random import Random

import numpy as np
import pandas as pd
import pytest

from ledgerwatch.definitions import load_definitions
from ledgerwatch.models.anomalies import transaction_anomaly_scores
from ledgerwatch.models.card_alerts import card_alert_model
from ledgerwatch.models.chances import fit_classifier, with_score
from ledgerwatch.models.rejections import reject_model, score_rejections
from ledgerwatch.models.segments import card_segments
from ledgerwatch.models.volumes import city_volume_forecast, forecast_daily_totals
from ledgerwatch.session import run_in_parallel
from ledgerwatch.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_open_version,
    to_rows,
    run_sql,
    sample_dir,
    make_payment,
    write_tables,
)

STATEMENTS = load_definitions()
CUTOFF = datetime(2024, 3, 18)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


@pytest.fixture(scope="module")
def other_future_dir(awkward_dir, tmp_path_factory):
    """Build a variant of the edge-case dataset with results flipped from the cutoff onward."""
    flipped = {"SUCCESS": "REJECT", "REJECT": "SUCCESS"}
    transactions = [
        (
            (*row[:5], flipped.get(row[5]), row[6])
            if not row[1] or row[1] >= CUTOFF
            else row
        )
        for row in to_rows(run_sql("FROM fact_transactions", awkward_dir))
    ]
    extra_payments = [
        make_payment("moved", str(CUTOFF), f"K{n}", 1, None, f"T{n % 9}")
        for n in range(26)
    ]
    return write_tables(
        tmp_path_factory.mktemp("other_future"),
        fact_transactions=transactions + extra_payments,
        terminal_hist=to_rows(run_sql("FROM terminal_hist", awkward_dir)),
    )


def test_reject_model_outperforms_amount_baseline(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    result_df = reject_model(spark, data_dir, tmp_path)
    assert_matches_sql(
        result_df.drop("score"), STATEMENTS["held_out_results"], data_dir
    )
    scored = result_df.toPandas()
    amounts = run_sql(
        "SELECT oper_result = 'REJECT' AS rejected, coalesce(amt::DOUBLE, -1e9) AS amt"
        f" FROM fact_transactions WHERE trans_date >= '{CUTOFF}' AND rejected IS NOT NULL",
        data_dir,
    ).to_pandas()
    baseline_auc = area_under_curve(amounts.rejected, amounts.amt)
    assert area_under_curve(scored.rejected, scored.score) > max(0.75, baseline_auc)
    assert scored.score.mean() == pytest.approx(scored.rejected.mean(), abs=0.01)
    holdout_df = Warehouse(spark, data_dir)["fact_transactions"].where(
        f"trans_date >= '{CUTOFF}'"
    )
    rescored = score_rejections(Warehouse(spark, tmp_path), holdout_df).toPandas()
    assert sorted(rescored.score) == pytest.approx(sorted(scored.score))


def test_card_alert_model_ranks_alerted_cards_higher(spark):
    result_df = card_alert_model(spark, sample_dir("sf0.01"))
    assert_matches_sql(
        result_df.drop("score"), STATEMENTS["alerted_cards"], sample_dir("sf0.01")
    )
    cards = result_df.toPandas()
    assert area_under_curve(cards.alerted, cards.score) > 0.75
    assert cards.score.mean() == pytest.approx(cards.alerted.mean(), abs=0.01)


@pytest.mark.parametrize("model", [reject_model, card_alert_model])
def test_scores_do_not_leak_future_data(spark, awkward_dir, other_future_dir, model):
    original, modified = run_in_parallel(
        spark,
        [
            lambda: model(spark, awkward_dir).toPandas().score,
            lambda: model(spark, other_future_dir).toPandas().score,
        ],
    )
    assert original.between(0, 1).all()
    assert sorted(original) == pytest.approx(sorted(modified), abs=1e-6)


def test_segments_are_compact_and_assign_cards_to_nearest_centroid(spark):
    result_df = card_segments(spark, sample_dir("sf0.01"))
    assert_matches_sql(
        result_df.drop("segment"), STATEMENTS["card_usage"], sample_dir("sf0.01")
    )
    cards = result_df.toPandas().set_index("card_num")
    segment = cards.pop("segment")
    scaled_features = (cards - cards.mean()) / cards.std(ddof=0)
    centroids = scaled_features.groupby(segment).mean()
    distances = ((scaled_features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.mean(distances.argmin(axis=1) == segment) > 0.98
    assert distances.min(axis=1).sum() < 0.55 * (scaled_features.values**2).sum()


def test_fewer_cards_than_segments(spark, tmp_path):
    payments = [
        make_payment("1", "10:00", "a", 0.1),
        make_payment("2", "10:00", "b", 0.1),
        make_payment("3", "10:00", "b", 0.1),
    ]
    payments += [
        make_payment("4", "10:00", "c", 0),
        make_payment("5", None, "d"),
        make_payment("6", "10:00", None),
    ]
    cards = card_segments(
        spark, write_tables(tmp_path, fact_transactions=payments)
    ).toPandas()
    assert sorted(cards.card_num) == ["a", "b"] and cards.segment.is_unique


def test_forecast_outperforms_seasonal_naive_baseline(spark):
    data_dir = sample_dir("sf0.01")
    result_df = city_volume_forecast(spark, data_dir)
    volumes_sql = STATEMENTS["city_volumes"]
    actuals_sql = f"SELECT * EXCLUDE week_ago FROM ({volumes_sql})"
    assert_matches_sql(result_df.drop("forecast"), actuals_sql, data_dir)
    forecast = result_df.toPandas()
    baseline = run_sql(volumes_sql, data_dir).to_pandas()
    assert (forecast.forecast >= 0).all()
    error = (forecast.forecast - forecast.actual).abs().sum()
    assert error < 0.9 * (baseline.week_ago - baseline.actual).abs().sum()


def test_forecast_does_not_leak_target_week_data(spark, awkward_dir, other_future_dir):
    original, modified = (
        city_volume_forecast(spark, data_dir, CUTOFF.date()).toPandas()
        for data_dir in (awkward_dir, other_future_dir)
    )
    assert original.actual.sum() < modified.actual.sum()
    assert sorted(original.forecast) == pytest.approx(sorted(modified.forecast))


def test_forecast_is_robust_to_doubled_and_missing_days():
    totals = {day: 100 + day % 7 for day in range(-42, 0)}
    totals[-7] *= 2
    del totals[-5]
    assert forecast_daily_totals(totals) == [100, 101, 102, 103, 104, 105, 106]


def test_forecast_falls_back_to_older_history(spark, tmp_path):
    days = [date(2023, 10, 1) + timedelta(day) for day in range(50)]
    payments = [make_payment("1", f"{day} 10:00") for day in [date.min, *days * 3]]
    terminals = [make_open_version("A", "POS", "Omsk", "x")]
    data_dir = write_tables(
        tmp_path, fact_transactions=payments, terminal_hist=terminals
    )
    assert_rows(city_volume_forecast(spark, data_dir).select("forecast"), [(3.0,)] * 7)


def test_reject_model_handles_rare_rejections_with_null_card_or_terminal(
    spark, tmp_path
):
    results = (["REJECT"] + ["SUCCESS"] * 49) * 20
    payments = [
        make_payment("", "10:00", f"K{n % 9}", result=result)
        for n, result in enumerate(results)
    ]
    for time, card, terminal in product(
        ("10:00", "2024-03-20 10:00"), ("K1", None), ("A", None)
    ):
        payments.append(make_payment("", time, card, 5, "REJECT", terminal))
    scores = (
        reject_model(spark, write_tables(tmp_path, fact_transactions=payments))
        .toPandas()
        .score
    )
    assert len(scores) == 4 and scores.between(0, 1).all()


def test_classifier_learns_from_small_feature_differences(spark, tmp_path):
    df = spark.range(400).selectExpr("id % 2 / 100 AS feature", "id % 2 = 1 AS outcome")
    warehouse = Warehouse(spark, tmp_path)
    fit_classifier(warehouse, "model", df, [df.feature], "outcome")
    scored = with_score(warehouse, "model", df, [df.feature]).toPandas()
    assert (scored.score - scored.outcome).abs().max() < 0.1


def test_injected_anomalies_score_highest_with_expected_reasons(strained, tmp_path):
    rng, start = Random(2), date(2024, 2, 1)
    card_profiles = {
        "early": (3, 20, "A"),
        "rich": (14, 5000, "B"),
        "plain": (14, 20, "A"),
    }
    payments = [
        make_payment(
            "usual",
            f"{start + timedelta(day)} {hour:02d}:00",
            card,
            amount,
            terminal=terminal,
        )
        for card, (hour, typical_amount, terminal) in card_profiles.items()
        for day in range(200)
        for amount in [int(typical_amount * rng.uniform(0.7, 1.4))]
    ]
    payments += [
        make_payment("amount", "14:30", "plain", 5000),
        make_payment("hour", "03:30", "plain", 20),
        make_payment("place", "14:40", "plain", 20, terminal="B"),
        make_payment("odd", "14:50", "plain", None, terminal=None),
        make_payment("odd", "14:55", "plain", -5, terminal="unknown"),
        make_payment("odd", "14:00", "only once", 0),
    ]
    terminals = [
        make_open_version("A", "POS", "Omsk", "x"),
        make_open_version("B", "POS", "Perm", "y"),
    ]
    data_dir = write_tables(
        tmp_path, fact_transactions=payments, terminal_hist=terminals
    )
    scored = transaction_anomaly_scores(strained, data_dir).toPandas()
    assert len(scored) == len(payments) and np.isfinite(scored.score).all()
    top_anomalies = scored.nlargest(3, "score")
    assert sorted(top_anomalies.trans_id) == ["amount", "hour", "place"]
    assert list(top_anomalies.main_reason) == list(top_anomalies.trans_id)


def test_models_return_no_rows_for_empty_input(spark, empty_dir):
    models = reject_model, card_alert_model, card_segments, city_volume_forecast
    jobs = (lambda model=model: model(spark, empty_dir).count() for model in models)
    assert not any(run_in_parallel(spark, jobs))
    assert transaction_anomaly_scores(spark, empty_dir).isEmpty()
