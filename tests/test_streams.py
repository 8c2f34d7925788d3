"""Streaming results match batch results regardless of arrival order or restarts."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import partial
from itertools import count
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from ledgerwatch.definitions import load_definitions
from ledgerwatch.loads.transactions import FACT, QUARANTINE_TABLE
from ledgerwatch.model import SCHEMAS
from ledgerwatch.operators.frames import without_rows
from ledgerwatch.plans.upkeep import obsolete_folders
from ledgerwatch.sources.inbox import Inbox
from ledgerwatch.sources.warehouse import Warehouse
from ledgerwatch.streaming import alerts, loads, monitors
from ledgerwatch.streaming.batches import TableSink, read_arrivals_stream
from ledgerwatch.streaming.touched import AffectedKeys
from tests.support import (
    HEADER,
    assert_rows,
    make_payment,
    write_table,
)

STATEMENTS = load_definitions()


@pytest.mark.parametrize("published", [False, True])
def test_batch_is_written_exactly_once_after_crash(spark, tmp_path, published):
    write_table(tmp_path / "in" / "1.parquet", FACT, [make_payment("1", "10:00")])
    stream = read_arrivals_stream(spark, tmp_path / "in", FACT)
    target = str(tmp_path / "warehouse")

    def append(warehouse, batch_df):
        warehouse.append("rows", batch_df)

    def crash(warehouse, batch_df=None):
        if batch_df is not None:
            append(warehouse, batch_df)
        raise RuntimeError("the machine is lost")

    failing_sink = TableSink(
        target, "rows", *((append, crash) if published else (crash,))
    )
    with pytest.raises(StreamingQueryException, match="the machine is lost"):
        failing_sink.follow(stream)
    assert ("rows" in Warehouse(spark, target)) == published
    assert TableSink(target, "rows", append).follow(stream).count() == 1


def test_stream_without_input_returns_empty_table(spark, tmp_path):
    (tmp_path / "in").mkdir()
    hourly_df = monitors.stream_terminal_rejects(
        spark, tmp_path / "in", tmp_path / "warehouse"
    )
    assert hourly_df.isEmpty() and "hour_start" in hourly_df.columns


def test_late_transaction_merges_two_multi_day_bursts(spark, tmp_path):
    results = ["REJECT", *["SUCCESS"] * 400, "REJECT"]
    timestamps = (
        datetime(2024, 3, 1) + timedelta(minutes=15 * step) for step in count()
    )
    payments = [
        make_payment("1", str(ts), result=result)
        for result, ts in zip(results, timestamps)
    ]
    run_stream = partial(
        monitors.stream_card_bursts, spark, tmp_path / "in", tmp_path / "warehouse"
    )
    late_payment = payments.pop(300)
    write_table(tmp_path / "in" / "1.parquet", FACT, payments)
    assert run_stream().isEmpty()
    write_table(tmp_path / "in" / "2.parquet", FACT, [late_payment])
    assert_rows(run_stream().select("transactions", "rejects"), [(len(results), 2)])


@pytest.fixture
def many_files(spark):
    """Return a session that splits small tables into many files to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", "20")
    return session


def list_table_files(spark, warehouse_dir, table: str) -> set[str]:
    return set(Warehouse(spark, warehouse_dir)[table].inputFiles())


def make_rejected_payments() -> list[tuple]:
    return [
        make_payment(str(n), "10:00", f"K{n}", result="REJECT", terminal=f"T{n}")
        for n in range(200)
    ]


def test_deduplication_compares_late_rows_only_with_candidate_matches(
    spark, tmp_path, monkeypatch
):
    compared_counts = []

    def spy_without_rows(batch_df, stored_df):
        compared_counts.append(stored_df.count())
        return without_rows(batch_df, stored_df)

    monkeypatch.setattr(loads, "without_rows", spy_without_rows)
    for batch_number, batch in enumerate(
        [
            make_rejected_payments(),
            [make_rejected_payments()[7], make_payment("late", "10:05")],
        ]
    ):
        write_table(tmp_path / "in" / f"{batch_number}.parquet", FACT, batch)
        stored_df = loads.stream_unique_transactions(
            spark, tmp_path / "in", tmp_path / "out"
        )
    assert compared_counts == [0, 1] and stored_df.count() == 201


def test_small_affected_key_set_is_pushed_down_to_scan(spark, awkward_dir, capsys):
    transactions_df = Warehouse(spark, awkward_dir)[FACT]
    AffectedKeys(transactions_df.filter("card_num IN ('K1', 'K2')"), "card_num").among(
        transactions_df
    ).explain("formatted")
    assert "PushedFilters: [In(card_num, [K1,K2])" in capsys.readouterr().out


def test_inbox_files_are_loaded_once_and_archived(spark, tmp_path):
    inbox, target, archive = (
        tmp_path / name for name in ("inbox", "warehouse", "archive")
    )
    inbox.mkdir()
    run_stream = partial(loads.stream_file_drop, spark, inbox, target, archive)
    (inbox / "notes.csv").write_text(f"{HEADER}\n9;;;;;;")
    (inbox / "transactions 1.csv").write_text(
        f"{HEADER}\n1;;;;;;\nmade-up noise\n1;;;;;;"
    )
    assert run_stream().count() == 2
    (inbox / "transactions 2.csv").write_text(f"{HEADER}\n2;;;;;;")
    (inbox / "transactions 3.csv").write_text(HEADER)
    run_stream()
    expected = [("transactions 1.csv", "1")] * 2 + [("transactions 2.csv", "2")]
    assert_rows(run_stream().select("file_name", "trans_id"), expected)
    assert_rows(
        Warehouse(spark, target)[QUARANTINE_TABLE][["line_no", "reason"]],
        [(3, "field count")],
    )
    assert [file.name for file in inbox.iterdir()] == ["notes.csv"]
    assert len(list(archive.glob("transactions ?.csv.backup"))) == 3


@pytest.mark.parametrize("moved", [False, True])
def test_file_name_reused_after_crash_is_loaded_and_archived_once(
    spark, tmp_path, monkeypatch, moved
):
    inbox, target, archive = (
        tmp_path / name for name in ("inbox", "warehouse", "archive")
    )
    inbox.mkdir()
    (inbox / "transactions.csv").write_text(f"{HEADER}\n1;;;;;;")
    original_archive = Inbox.archive

    def crash(*args):
        if moved:
            original_archive(*args)
        raise RuntimeError("the machine is lost")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Inbox, "archive", crash)
        loads.stream_file_drop(spark, inbox, target, archive)
    (inbox / "transactions.csv").write_text(f"{HEADER}\n2;;;;;;")
    stored_df = loads.stream_file_drop(spark, inbox, target, archive)
    assert_rows(
        stored_df[["file_name", "trans_id"]],
        [("transactions.csv", trans_id) for trans_id in "12"],
    )
    archived_ids = {file.name: file.read_text()[-7] for file in archive.rglob("*.*")}
    assert archived_ids == {
        "transactions.csv.backup": "1",
        "transactions.csv.1.backup": "2",
    }
    assert not list(inbox.iterdir())


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    session = spark.newSession()
    target = tmp_path / "warehouse"
    (tmp_path / "in").mkdir()
    stream = session.readStream.schema(SCHEMAS[FACT]).parquet(str(tmp_path / "in"))
    job = partial(loads.stream_unique_transactions, every=timedelta(seconds=0.2))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, session, stream, target)
        deadline = time.monotonic() + 120
        for batch_number in (1, 2):
            write_table(
                tmp_path / "draft",
                FACT,
                [make_payment("1", "10:00"), make_payment(str(batch_number), "11:00")],
            )
            (tmp_path / "draft").rename(tmp_path / "in" / f"{batch_number}.parquet")
            while (
                Warehouse(session, target).version < batch_number
                and time.monotonic() < deadline
            ):
                time.sleep(0.2)
        for query in session.streams.active:
            query.processAllAvailable()
            query.stop()
        assert future.result().count() == 3
