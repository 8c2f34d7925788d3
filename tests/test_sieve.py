"""Test that pre-shuffle filters exclude irrelevant rows without false negatives."""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

import pytest
from ledgerwatch.functions.times import HOUR
from ledgerwatch.model import COUNT, TEXT, TIME, build_schema
from ledgerwatch.operators import sieve
from ledgerwatch.session import create_local_df
from ledgerwatch.streaming.alerts import stream_fraud_report
from tests.support import to_rows, write_table


@pytest.mark.parametrize(
    ("words", "most_flagged"), [(sieve.MOST_WORDS, 1_200), (2, 10_000)]
)
def test_key_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_flagged
):
    monkeypatch.setattr(sieve, "MOST_WORDS", words)
    keys_df = spark.range(0, 10_000, 10).selectExpr("int(id) AS id")
    flagged_df = sieve.flag_maybe_matched(spark.range(10_000), keys_df, ["id"], "maybe")
    flagged_keys = {key for key, is_flagged in to_rows(flagged_df) if is_flagged}
    assert (
        flagged_keys >= set(range(0, 10_000, 10)) and len(flagged_keys) <= most_flagged
    )


def test_interval_filter_has_no_false_negatives_and_few_false_positives(spark):
    rng, events = Random(0), []
    for card in range(3_000):
        start = datetime(rng.choice([1, 1969, 2024, 9999]), 3, 1) + card * HOUR
        offsets = rng.choices(range(rng.choice([4, 30, 3_000])), k=rng.randint(1, 6))
        times = [start + offset * timedelta(minutes=15) for offset in offsets]
        for time in times:
            events.append(
                (str(card), time, sum(abs(time - other) <= HOUR for other in times) - 1)
            )
    df = create_local_df(
        spark, events, build_schema(card=TEXT, time=TIME, others=COUNT)
    )
    rows = to_rows(sieve.flag_maybe_within_interval(df, "card", "time", HOUR, "maybe"))
    isolated_flags = [
        is_flagged for *_, neighbour_count, is_flagged in rows if not neighbour_count
    ]
    assert len(rows) == len(events)
    assert all(
        is_flagged for *_, neighbour_count, is_flagged in rows if neighbour_count
    )
    assert sum(isolated_flags) < len(isolated_flags) / 4
