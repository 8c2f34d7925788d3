"""Upserting by transaction ID does not shuffle the existing fact table."""

from __future__ import annotations

from ledgerwatch.definitions import load_definitions
from ledgerwatch.loads.transactions import upsert_transactions
from ledgerwatch.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, make_payment, write_tables


def test_large_upsert_does_not_shuffle_fact_table(spark, tmp_path, monkeypatch, capsys):
    session = spark.newSession()
    original_replace = Warehouse.replace
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    data_dir = write_tables(
        tmp_path,
        fact_transactions=[
            make_payment(trans_id, "10:00")
            for trans_id in ("2", "2", "kept", "kept", None)
        ],
        transaction_lines=[
            ("f", "2024-04-01", n, f"{n};;;;;;") for n in range(2, 30_000)
        ],
    )

    def explain_and_replace(warehouse, name, df):
        df.explain()
        return original_replace(warehouse, name, df)

    monkeypatch.setattr(Warehouse, "replace", explain_and_replace)
    merged_df = upsert_transactions(session, data_dir)
    merged_df.explain()
    plans = capsys.readouterr().out
    assert "BroadcastHashJoin" in plans and "SortMergeJoin" not in plans
    assert_matches_sql(merged_df, load_definitions()["upsert_transactions"], data_dir)
