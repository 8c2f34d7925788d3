"""End-to-end tests for setup, daily runs and crash recovery."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from functools import partial
from pathlib import Path

import pytest

from ledgerwatch.definitions import load_definitions
from ledgerwatch.loads.watermarks import get_watermarks
from ledgerwatch.plans.backlog import RUN_LOG, backlog_catch_up
from ledgerwatch.plans.rebuild import rebuild_from_archive
from ledgerwatch.plans.retirement import COLD_PUBLISHED, retire_old_rows
from ledgerwatch.sources.warehouse import Warehouse, writing
from tests.support import (
    HEADER,
    OPEN_END_ISO,
    assert_matches_sql,
    assert_rows,
    assert_table,
    make_open_version,
    to_rows,
    run_sql,
    write_table,
    write_tables,
)
from tests.test_files import write_workbook

STATEMENTS = load_definitions()


class SimulatedCrash(Exception):
    pass


def crash_at(event_prefix: str):
    def on_progress(event: str) -> None:
        if event.startswith(event_prefix):
            raise SimulatedCrash

    return on_progress


def deliver_feeds(data_dir: str, inbox: Path) -> None:
    prefixes = {
        "terminal_sheets": "terminals",
        "blacklist_sheets": "passport_blacklist",
    }
    for table, prefix in prefixes.items():
        rows_by_day = defaultdict(list)
        for row in to_rows(run_sql(f"FROM {table}", data_dir)):
            rows_by_day[row[-1]].append(row)
        for day, rows in rows_by_day.items():
            write_table(inbox / f"{prefix}_{day}.parquet", table, rows)
    for name, _, _, text in to_rows(
        run_sql("FROM transaction_lines ORDER BY line_no", data_dir)
    ):
        with (inbox / name).open("a", encoding="utf-8") as file:
            print(text, file=file)


def test_backlog_loads_by_day_and_resumes_after_crash(spark, tmp_path):
    first_day, second_day, third_day = (date(2024, 4, day) for day in (1, 2, 4))
    raw_lines = [HEADER, "1;;;;;;", "made-up noise"]
    data_dir = write_tables(
        tmp_path,
        terminal_hist=[make_open_version("A", "POS", "Omsk", "x")],
        terminal_sheets=[
            *((name, "POS", "Omsk", "x", first_day) for name in "AB"),
            ("A", "POS", "Perm", "x", third_day),
        ],
        blacklist_sheets=[
            (first_day, "on time", first_day),
            (first_day, "on time", second_day),
            (first_day, "shown late", second_day),
            (second_day, "new", second_day),
        ],
        transaction_lines=[
            ("f", second_day, *line) for line in enumerate(raw_lines, 1)
        ],
    )
    with pytest.raises(SimulatedCrash):
        backlog_catch_up(
            spark, data_dir, data_dir, progress=crash_at(f"{second_day} published")
        )
    assert Warehouse(spark, data_dir)[RUN_LOG].count() == 6
    expected = {
        "fact_transactions": [(0, 0, 0), (1, 0, 1), (0, 0, 1)],
        "fact_blacklist": [(1, 0, 1), (1, 0, 2), (0, 0, 2)],
        "terminal_hist": [(1, 0, 2), (0, 0, 2), (1, 1, 3)],
    }
    assert_rows(
        backlog_catch_up(spark, data_dir, data_dir),
        [
            (day, table, *counts)
            for table, daily_counts in expected.items()
            for day, counts in zip((first_day, second_day, third_day), daily_counts)
        ],
    )
    expected_history = [
        make_open_version("A", "POS", "Omsk", "x"),
        ("B", "POS", "Omsk", "x", first_day, "2024-04-03", 0),
        ("B", "POS", "Omsk", "x", third_day, OPEN_END_ISO, 1),
    ]
    assert_table(
        Warehouse(spark, data_dir)["terminal_hist"], "terminal_hist", expected_history
    )


def test_backlog_loads_late_arrivals_and_rejects_out_of_order_snapshot(spark, tmp_path):
    def catch_up(files: list[tuple[str, int]], snapshot_day: int):
        lines = [(name, date(2024, 4, day), 2, f"{name};;;;;;") for name, day in files]
        snapshot = [("A", "POS", "Omsk", "x", date(2024, 4, snapshot_day))]
        staging_dir = write_tables(
            tmp_path / "staged", transaction_lines=lines, terminal_sheets=snapshot
        )
        backlog_catch_up(spark, staging_dir, tmp_path / "warehouse")
        return Warehouse(spark, tmp_path / "warehouse")["fact_transactions"][
            ["trans_id"]
        ]

    catch_up([("a", 1), ("c", 3)], snapshot_day=3)
    assert_rows(
        catch_up([("a", 1), ("b", 2), ("c", 3), ("d", 3)], snapshot_day=3), zip("abcd")
    )
    with pytest.raises(
        ValueError, match="2024-04-02.* cannot follow that of 2024-04-03"
    ):
        catch_up([], snapshot_day=2)


def write_sheet(path: Path, rows: list[tuple]) -> None:
    format_cell = '<c t="inlineStr"><is><t>{}</t></is></c>'.format
    write_workbook(path, ["".join(map(format_cell, row)) for row in rows])


@pytest.fixture
def one_client(tmp_path) -> str:
    """Write source system tables for a single synthetic client."""
    return write_tables(
        tmp_path / "bank",
        bank_cards=[("K", "a", "2024-01-01", None)],
        bank_accounts=[("a", None, "c", "2024-01-01", None)],
        bank_clients=[
            ("c", "Roe", "Jo", None, None, "00 1", None, "+0", "2024-01-01", None)
        ],
    )


def test_archival_does_not_lose_or_duplicate_rows_after_crash(
    spark, awkward_dir, tmp_path
):
    warehouse_dir = tmp_path / "warehouse"
    cold_dir = tmp_path / "cold"
    with writing(spark, awkward_dir, warehouse_dir) as warehouse:
        warehouse.split_by_day("fact_transactions", "trans_date")
        watermarks = get_watermarks(warehouse)
    run_archival = partial(retire_old_rows, spark, awkward_dir, warehouse_dir, cold_dir)
    with pytest.raises(SimulatedCrash):
        run_archival(date(2024, 3, 20), progress=crash_at(COLD_PUBLISHED))
    for _ in range(2):
        assert_matches_sql(run_archival(), STATEMENTS["retire_old_rows"], awkward_dir)
    for table in ("fact_transactions", "client_hist"):
        combined_df = Warehouse(spark, warehouse_dir)[table].union(
            Warehouse(spark, cold_dir)[table]
        )
        assert_matches_sql(combined_df, f"FROM {table}", awkward_dir)
    assert get_watermarks(Warehouse(spark, warehouse_dir)) == watermarks
    with pytest.raises(ValueError, match="not the cold storage of"):
        retire_old_rows(spark, awkward_dir, tmp_path / "another", cold_dir)
