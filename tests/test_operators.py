"""Test that skew-aware operators split hot keys and match their standard equivalents."""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerwatch.model import COUNT, TEXT, TIME, build_schema
from ledgerwatch.operators import frames, sequence
from ledgerwatch.operators.joins import lookup
from ledgerwatch.operators.skew import find_hot_keys, sample_slices
from ledgerwatch.operators.windows import WindowSum, with_window_sums
from ledgerwatch.session import create_local_df
from ledgerwatch.sources.scratch import materialize
from tests.support import assert_rows, to_rows

ORDER = ("time", "value")
START = datetime(2024, 3, 9, 22)
SIZE = 3_000


def make_skewed_events(session, shape: str):
    """Generate events in which about a third of the rows share one hot key.

    Depending on ``shape``, most hot rows also share a timestamp, or a timestamp and a value.
    """
    rng, rows = Random(shape), []
    for _ in range(SIZE):
        time = START + timedelta(minutes=rng.randrange(600))
        value = None if rng.random() < 0.02 else rng.randrange(500)
        if rng.random() > 1 / 3:
            rows.append((str(rng.randrange(300)), time, value))
        elif shape == "spread" or rng.random() < 0.2:
            rows.append(("hot", time, value))
        else:
            rows.append(
                ("hot", START + timedelta(hours=4), value if shape == "instant" else 7)
            )
    return materialize(
        create_local_df(session, rows, build_schema(key=TEXT, time=TIME, value=COUNT))
    )


@pytest.mark.parametrize("shape", ["spread", "instant", "copies"])
def test_with_neighbours_matches_standard_window(strained, shape):
    df = make_skewed_events(strained, shape)
    specs = {"next": ("value", 1), "last": ("time", -1), "third_last": ("value", -3)}
    window = Window.partitionBy("key").orderBy(*map(F.asc_nulls_last, ORDER))
    expected_df = df.withColumns(
        {name: F.lead(*spec).over(window) for name, spec in specs.items()}
    )
    assert_rows(sequence.with_neighbours(df, "key", ORDER, specs), to_rows(expected_df))


@pytest.mark.parametrize("shape", ["spread", "instant", "copies"])
def test_hot_key_slice_size_is_bounded(strained, shape):
    df = make_skewed_events(strained, shape)
    boundaries = sequence._find_slice_boundaries(
        sample_slices(df), "key", ORDER, behind=2, ahead=1
    )
    assert boundaries.has_repeated_rows == (shape == "copies")
    retained_df, _ = boundaries.thin_copies(df, keep=3)
    sizes_df = boundaries.into_slices(retained_df).groupBy("key", "_slice").count()
    max_size, total_rows = sizes_df.agg(F.max("count"), F.sum("count")).first()
    assert max_size < SIZE / 10 and total_rows < 1.1 * SIZE


def test_finds_next_marked_row_across_slices(strained):
    df = materialize(make_skewed_events(strained, "spread").distinct())
    is_marked = F.col("value") < 2
    result_df = sequence.with_next_marked(df, "key", ORDER, is_marked, "next")
    window = Window.partitionBy("key").orderBy(*map(F.asc_nulls_last, ORDER))
    first_marked = F.first(F.when(is_marked, F.col("time")), ignorenulls=True)
    expected = first_marked.over(window.rowsBetween(0, Window.unboundedFollowing))
    assert_rows(
        result_df.select(*df.columns, "next.time"), to_rows(df.select("*", expected))
    )


@pytest.mark.parametrize("shape", ["spread", "copies"])
def test_window_sums_match_brute_force(strained, shape):
    df = make_skewed_events(strained, shape)
    before = timedelta(minutes=45)
    after = timedelta(minutes=10)
    rows = to_rows(df)

    def sum_in_window(key, time):
        window_rows = (
            row for row in rows if row[0] == key and -before < row[1] - time < after
        )
        return sum(value or 0 for _, _, value in window_rows)

    expected = [
        (key, time, value, sum_in_window(key, time)) for key, time, value in rows
    ]
    window_sums = {"near": WindowSum(F.col("value"), before, after)}
    assert_rows(with_window_sums(df, "key", "time", window_sums), expected)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_standard_join(strained, how):
    left = (
        ["hot here"] * 60
        + ["hot in both"] * 40
        + [None] * 40
        + ["hot there", "a", "only here"]
    )
    right = (
        ["hot there"] * 50
        + ["hot in both"] * 30
        + [None] * 20
        + ["hot here", "a", "a", "b"]
    )
    left_df = create_local_df(
        strained, enumerate(left), build_schema(number=COUNT, key=TEXT)
    )
    right_df = create_local_df(
        strained, ((key, 1) for key in right), build_schema(key=TEXT, value=COUNT)
    )
    joined_df = lookup(left_df, right_df, "key", how, fan_out=how in ("left", "inner"))
    assert_rows(
        joined_df, to_rows(left_df.join(right_df, "key", how).select(joined_df.columns))
    )


def test_salting_splits_only_hot_keys(strained):
    df = make_skewed_events(strained, "spread")
    hot_keys = find_hot_keys(df, ["key"])
    counts_df = df.groupBy(
        "key", hot_keys.salt(["key"], df.columns).alias("salt")
    ).count()
    assert_rows(counts_df.filter("salt > 0").select("key").distinct(), [("hot",)])
    assert counts_df.agg(F.max("count")).first()[0] < SIZE / 10


def test_repeat_rows_restores_counted_duplicates(spark, monkeypatch):
    monkeypatch.setattr(frames, "COPIES_PER_BLOCK", 7)
    df = make_skewed_events(spark, "copies")
    assert_rows(frames.repeat_rows(frames.count_occurrences(df)), to_rows(df))
