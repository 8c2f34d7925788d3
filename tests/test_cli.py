"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from ledgerwatch.catalog import JOBS
from ledgerwatch.cli import build_parser, main
from ledgerwatch.model import TERMINALS
from tests.support import assert_rows


def parse(line: str) -> dict:
    return vars(build_parser().parse_args(line.split()))


def test_every_job_is_listed_in_help_and_documented():
    help_text = build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in JOBS.items())


def test_parses_options_into_typed_arguments():
    backfill_args = parse(
        "report_backfill --data-dir d --ranges 2024-01-01..2024-01-03 2024-02-01"
    )
    assert [len(date_range.days()) for date_range in backfill_args["ranges"]] == [3, 1]
    assert parse("load_cards --data-dir d --run-date 2024-01-03")["run_date"] == date(
        2024, 1, 3
    )
    assert parse("rule_different_cities --data-dir d --limit 90m")[
        "limit"
    ] == timedelta(hours=1.5)
    delete_marking_args = parse(
        "legacy_delete_marking --data-dir d --dimension terminals"
    )
    assert delete_marking_args["dimension"] is TERMINALS


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("load_cards --data-dir d", "--run-date"),
        ("fraud_cases --data-dir d --quiet 3", "duration"),
    ],
)
def test_rejects_missing_dates_and_invalid_values(capsys, line, complaint):
    with pytest.raises(SystemExit):
        parse(line)
    assert complaint in capsys.readouterr().err.splitlines()[-1]


def test_writes_result_to_output_path_or_stdout(spark, awkward_dir, tmp_path, capsys):
    output_path = str(tmp_path / "sweep")
    command = ["rule_threshold_sweep", "--data-dir", awkward_dir, "--minutes", "1", "7"]
    main([*command, "--output", output_path], spark)
    assert_rows(
        spark.read.parquet(output_path).select("limit_minutes"),
        [(1,), (1,), (7,), (7,)],
    )
    main(command, spark)
    assert "different cities" in capsys.readouterr().out
