"""Test the state that jobs persist in the warehouse and how reruns reuse it."""

from __future__ import annotations

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from ledgerwatch.definitions import load_definitions
from ledgerwatch.fraud.incremental import fraud_report_delta
from ledgerwatch.history.repairs import compact_client_history, repair_card_history
from ledgerwatch.loads.transactions import (
    FACT,
    load_new_transactions_only,
    upsert_transactions,
)
from ledgerwatch.model import SCHEMAS
from ledgerwatch.sketches.resends import ID_FILTER, approx_seen_transactions
from ledgerwatch.sources.warehouse import Warehouse
from tests.support import write_tables

STATEMENTS = load_definitions()


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (upsert_transactions, FACT),
        (load_new_transactions_only, FACT),
        (repair_card_history, "card_hist"),
        (compact_client_history, "client_hist"),
    ],
)
def test_output_files_contain_only_schema_columns(
    spark, awkward_dir, tmp_path, job, table
):
    job(spark, awkward_dir, tmp_path)
    for file in Warehouse(spark, tmp_path)[table].inputFiles():
        assert pq.read_schema(urlparse(file).path).names == SCHEMAS[table].names


def test_bloom_filter_is_rebuilt_only_after_load(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, transaction_lines=[("f", "2024-04-01", 2, "1;;;;;;")]
    )

    def probe_filter() -> tuple[bool, set[str]]:
        maybe_loaded = (
            approx_seen_transactions(spark, data_dir, data_dir).first().maybe_loaded
        )
        return maybe_loaded, Warehouse(spark, data_dir).folders(ID_FILTER)

    before_load = probe_filter()
    assert not before_load[0] and probe_filter() == before_load
    load_new_transactions_only(spark, data_dir, data_dir)
    assert probe_filter()[0]
