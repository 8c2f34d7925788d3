"""Effective periods match a brute-force lookup of the version in effect on each day."""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

from ledgerwatch.model import CARDS, SCHEMAS
from ledgerwatch.operators.timeline import DaySpan, build_effective_periods
from ledgerwatch.session import create_local_df
from tests.support import assert_rows


def day(offset: int) -> date:
    return date(2000, 1, 1) + timedelta(offset)


def build_card_periods(spark, versions: list[tuple], span: DaySpan):
    return build_effective_periods(
        create_local_df(spark, versions, SCHEMAS["card_hist"]), CARDS, span
    )


def test_each_day_resolves_to_latest_effective_version(spark):
    rng = Random(0)
    span = DaySpan(day(0), day(59))
    versions_by_card = {}
    for version_count in range(1, 70):
        versions_by_card[str(version_count)] = [(day(30), "always", day(30))]
        for start in rng.choices(range(-10, 70), k=version_count - 1):
            length = rng.choice([-1, 0, 0, 1, 2, 5, 40])
            versions_by_card[str(version_count)].append(
                (day(start), rng.choice("abc"), day(start + length))
            )

    def get_effective_account(card: str, as_of: date) -> str | None:
        valid_versions = (
            version
            for version in versions_by_card[card]
            if version[0] <= as_of <= version[2]
        )
        return max(valid_versions, default=(None, None))[1]

    versions = [
        (card, account, start, end, 0)
        for card in versions_by_card
        for start, account, end in versions_by_card[card]
    ]
    actual_df = build_card_periods(spark, versions, span).selectExpr(
        "card_num", "explode(sequence(start, date_sub(stop, 1)))", "account_num"
    )
    assert_rows(
        actual_df,
        [
            (card, as_of, get_effective_account(card, as_of))
            for card in versions_by_card
            for as_of in span.days()
        ],
    )


def test_deeply_nested_versions_fall_back_to_enclosing_version(spark):
    version_count = 50_000
    last_offset = 2 * (version_count - 1)
    versions = [
        ("K", str(n), day(n), day(last_offset - n), 0) for n in range(version_count)
    ]
    expected = [
        ("K", str(min(n, last_offset - n)), True, day(n), day(n + 1))
        for n in range(last_offset + 1)
    ]
    assert_rows(
        build_card_periods(spark, versions, DaySpan(day(0), day(last_offset))), expected
    )
