"""Tests for JDBC extraction, using an in-memory Derby database in the Spark JVM."""

from __future__ import annotations

from datetime import date
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from ledgerwatch.model import CARDS
from ledgerwatch.sources import bank
from ledgerwatch.sources.bank import LiveBank, InconsistentSnapshotError, open_bank
from ledgerwatch.sources.scratch import materialize
from tests.support import assert_rows, to_rows

WATERMARKS = {CARDS: date(2024, 3, 31)}
KEYS = [f"K'{number:02d} " for number in range(40)] + ["K'10 ", None]


@pytest.fixture
def database(spark):
    """Seed synthetic cards, two changed since the watermark. Yield the URL and a SQL runner."""
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:{uuid4().hex}"
    connection = java.sql.DriverManager.getConnection(f"{url};create=true")
    execute = connection.createStatement().execute
    execute(
        "CREATE TABLE bank.cards (card_num VARCHAR(20), account VARCHAR(20),"
        " create_dt DATE DEFAULT '2024-03-31', update_dt DATE)"
    )
    insert = connection.prepareStatement("INSERT INTO bank.cards (card_num) VALUES (?)")
    for key in KEYS:
        insert.setString(1, key)
        insert.execute()
    execute("UPDATE bank.cards SET update_dt = '2024-04-01' WHERE card_num LIKE '%07%'")
    execute("UPDATE bank.cards SET create_dt = '2024-04-02' WHERE card_num IS NULL")
    yield url, execute
    connection.close()


def edit_after_each_read(monkeypatch, execute, statements):
    def materialize_then_modify_source(df):
        materialized_df = materialize(df)
        if statements:
            execute(statements.pop())
        return materialized_df

    monkeypatch.setattr(bank, "materialize", materialize_then_modify_source)


def test_extracts_changes_and_all_keys_over_multiple_connections(spark, database):
    extract = open_bank(spark, database[0]).extract(WATERMARKS)[CARDS]
    assert_rows(extract.keys, zip(KEYS))
    assert_rows(extract.changes.select("card_num"), [("K'07 ",), (None,)])
    partition_counts_df = extract.keys.groupBy(F.input_file_name()).count()
    assert max(count for _, count in to_rows(partition_counts_df)) <= 7


def test_extract_retries_on_concurrent_source_changes(spark, database, monkeypatch):
    url, execute = database
    same_day_update_sql = (
        "UPDATE bank.cards SET account = 'later' WHERE card_num LIKE '%07%'"
    )
    delete_sql = "DELETE FROM bank.cards WHERE card_num LIKE '%00%'"
    edit_after_each_read(monkeypatch, execute, [same_day_update_sql, delete_sql])
    extract = LiveBank(spark, url, connections=2).extract(WATERMARKS)[CARDS]
    assert_rows(extract.changes.select("account"), [("later",), (None,)])
    assert_rows(extract.keys, zip(KEYS[1:]))


def test_extract_raises_if_source_changes_on_every_attempt(
    spark, database, monkeypatch
):
    url, execute = database
    edit_after_each_read(
        monkeypatch, execute, ["INSERT INTO bank.cards (card_num) VALUES 'N'"]
    )
    with pytest.raises(InconsistentSnapshotError):
        LiveBank(spark, url, connections=1, attempts=1).extract(WATERMARKS)


def test_point_in_time_extract_skips_consistency_check(spark, database, monkeypatch):
    url, execute = database
    edit_after_each_read(monkeypatch, execute, ["DELETE FROM bank.cards"])
    # Derby has no time travel queries, so use a table alias in place of the AS OF clause.
    session = spark.newSession()
    for field, value in {
        "as_of": "AS moment",
        "attempts": "1",
        "connections": "3",
    }.items():
        session.conf.set(bank.BANK_SETTINGS[field], value)
    source = open_bank(session, url)
    assert source == LiveBank(
        session, url, connections=3, as_of="AS moment", attempts=1
    )
    assert_rows(source.extract(WATERMARKS)[CARDS].keys, zip(KEYS))
