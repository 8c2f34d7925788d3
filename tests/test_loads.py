"""Tests for the warehouse output and idempotency of load jobs."""

from __future__ import annotations

from datetime import date

import pytest

from ledgerwatch.definitions import load_definitions
from ledgerwatch.history.audits import audit_history
from ledgerwatch.history.repairs import compact_client_history, repair_card_history
from ledgerwatch.history.terminals import terminal_drift
from ledgerwatch.loads import transactions
from ledgerwatch.loads.layout import partition_fact_by_day
from ledgerwatch.loads.transactions import FACT, QUARANTINE_TABLE
from ledgerwatch.sources.warehouse import Warehouse, writing
from tests.support import (
    HEADER,
    assert_matches_sql,
    assert_rows,
    to_rows,
    make_payment,
    write_tables,
)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (transactions.load_new_transactions_only, FACT),
        (transactions.upsert_transactions, FACT),
        (repair_card_history, "card_hist"),
        (compact_client_history, "client_hist"),
    ],
)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, job, table):
    job(spark, awkward_dir, str(tmp_path))
    first_run_rows = to_rows(Warehouse(spark, tmp_path)[table])
    assert len(first_run_rows) != Warehouse(spark, awkward_dir)[table].count()
    job(spark, awkward_dir, str(tmp_path))
    assert_rows(Warehouse(spark, tmp_path)[table], first_run_rows)


def test_repaired_history_passes_audit_and_accounts_for_all_rows(
    spark, awkward_dir, tmp_path
):
    input_rows = to_rows(Warehouse(spark, awkward_dir)["card_hist"])
    data_dir = write_tables(tmp_path, card_hist=input_rows)
    repaired_df = repair_card_history(spark, data_dir, data_dir)
    quarantined_count = (
        Warehouse(spark, data_dir)["card_hist_set_aside"]
        .groupBy()
        .sum("copies")
        .first()[0]
    )
    assert repaired_df.count() + quarantined_count == len(input_rows)
    assert audit_history(spark, data_dir).isEmpty()


def test_upsert_into_partitioned_fact_matches_reference_sql(
    spark, awkward_dir, tmp_path
):
    with writing(spark, awkward_dir, str(tmp_path)) as warehouse:
        warehouse.split_by_day(FACT, "trans_date")
    merged_df = transactions.upsert_transactions(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        merged_df, load_definitions()["upsert_transactions"], awkward_dir
    )
    assert_rows(Warehouse(spark, tmp_path)[FACT], to_rows(merged_df.drop("action")))
    reasons_df = (
        Warehouse(spark, tmp_path)[QUARANTINE_TABLE].select("reason").distinct()
    )
    assert_rows(reasons_df, [("field count",), ("time",), ("amount",), ("missing id",)])


@pytest.mark.parametrize(
    "job", [partition_fact_by_day, transactions.upsert_transactions]
)
def test_load_does_not_rewrite_unaffected_partitions(spark, tmp_path, job):
    lines = [HEADER, "2;2024-03-03 09:00:00;5;K;PAYMENT;SUCCESS;A"]
    data_dir = write_tables(
        tmp_path,
        fact_transactions=[
            make_payment("1", "2024-03-01 10:00"),
            make_payment("2", "2024-03-02 10:00"),
        ],
        transaction_lines=[("f", "2024-03-09", *line) for line in enumerate(lines, 1)],
    )
    with writing(spark, data_dir, data_dir) as before:
        before.split_by_day(FACT, "trans_date")
    job(spark, data_dir, data_dir)
    after = Warehouse(spark, data_dir)
    unaffected_dates = [date(2024, 3, 1)]
    files = before.read_days(FACT, unaffected_dates).inputFiles()
    assert files and after.read_days(FACT, unaffected_dates).inputFiles() == files
    assert_rows(after.read_days(FACT, [date(2024, 3, 3)]).select("trans_id"), [("2",)])
