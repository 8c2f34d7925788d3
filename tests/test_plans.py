"""Check physical plans for the pushdown and shuffle behaviour needed on large tables."""

from __future__ import annotations

import re
from datetime import date

import pytest

from ledgerwatch.fraud.documents import rule_invalid_account
from ledgerwatch.fraud.sequences import card_sequence
from ledgerwatch.model import CARDS
from ledgerwatch.sources.bank import ExportedBank
from tests.support import sample_dir


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def shuffle_keys(plan: str) -> list[str]:
    matches = re.findall(r"Arguments: hashpartitioning\((.*?), \d+\)", plan)
    return [re.sub(r"#\d+L?", "", keys) for keys in matches]


def test_extract_pushes_down_watermark_filter_and_prunes_columns(spark, plan_of):
    extract = ExportedBank(spark, sample_dir("sf0.001")).extract(
        {CARDS: date(2024, 3, 31)}
    )[CARDS]
    assert "GreaterThan(update_dt,2024-03-31)" in plan_of(extract.changes)
    assert "ReadSchema: struct<card_num:string>" in plan_of(extract.keys)


def test_neighbour_columns_share_one_shuffle_and_window(spark, plan_of):
    plan = plan_of(card_sequence(spark, sample_dir("sf0.001")))
    assert shuffle_keys(plan) == ["terminal_id", "card_num"]
    assert len(re.findall(r"\(\d+\) Window", plan)) == 1


def test_invalid_account_rule_does_not_shuffle_transactions(spark, plan_of):
    assert (
        shuffle_keys(plan_of(rule_invalid_account(spark, sample_dir("sf0.001")))) == []
    )
