"""Tests for warehouse publishing, day partitions and scratch tables."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from ledgerwatch.model import DAY, TEXT, build_schema
from ledgerwatch.plans.upkeep import compact_days, obsolete_folders
from ledgerwatch.session import create_local_df
from ledgerwatch.sources.scratch import materialize, materialized, scratch_scope
from ledgerwatch.sources.warehouse import Warehouse, writing
from tests.support import assert_rows

MONDAY = date(2024, 4, 1)
TUESDAY = date(2024, 4, 2)


@pytest.fixture
def notes(spark):
    return lambda *rows: create_local_df(
        spark, rows, build_schema(note=TEXT, noted=DAY)
    )


def test_publish_is_atomic(spark, notes, tmp_path):
    warehouse_dir = tmp_path / "a folder [with] odd {signs}"
    writer = Warehouse(spark, warehouse_dir)
    writer.append("first", notes(("a", MONDAY)))
    writer.append("second", notes(("b", MONDAY)))
    writer.state["mark"] = 1
    reader_before = Warehouse(spark, warehouse_dir)
    writer.publish()
    reader_after = Warehouse(spark, warehouse_dir)
    assert "first" not in reader_before and not reader_before.state
    assert reader_after.state == {"mark": 1}
    assert_rows(
        reader_after["first"].union(reader_after["second"]),
        [("a", MONDAY), ("b", MONDAY)],
    )


def test_failed_job_publishes_nothing(spark, notes, tmp_path):
    with pytest.raises(ZeroDivisionError), writing(
        spark, tmp_path, tmp_path
    ) as warehouse:
        warehouse.append("notes", notes(("a", MONDAY)))
        raise ZeroDivisionError
    with pytest.raises(KeyError, match="no table notes"):
        Warehouse(spark, tmp_path)["notes"]


def test_second_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = Warehouse(spark, tmp_path)
    second_writer = Warehouse(spark, tmp_path)
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()


def test_replace_days_preserves_other_partitions(spark, notes, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.append(
        "notes", notes(("a", MONDAY), ("b", TUESDAY), ("c", None), ("d", date.min))
    )
    snapshot_before = warehouse.snapshot()
    warehouse.replace_days("notes", notes(("e", None)), "noted", [TUESDAY, None])
    assert_rows(warehouse["notes"], [("a", MONDAY), ("e", None), ("d", date.min)])
    assert_rows(
        warehouse.read_days("notes", [None, date.min]), [("e", None), ("d", date.min)]
    )
    assert warehouse.days("notes") == [date.min, MONDAY]
    assert snapshot_before["notes"].count() == 4
    with pytest.raises(ValueError, match="outside the replaced days"):
        warehouse.replace_days("notes", notes(("f", MONDAY)), "noted", [TUESDAY])


def test_compaction_merges_only_fragmented_partitions(spark, notes, tmp_path):
    rows = [("a", MONDAY), ("a", MONDAY), ("b", MONDAY), ("c", TUESDAY), ("d", TUESDAY)]
    with writing(spark, tmp_path, tmp_path) as warehouse:
        for row in rows:
            warehouse.append("notes", notes(row), by_day="noted")
    assert_rows(compact_days(spark, tmp_path, "notes", least_folders=3), [(MONDAY,)])
    compacted_df = Warehouse(spark, tmp_path)["notes"]
    assert_rows(compacted_df, rows)
    assert len(compacted_df.inputFiles()) == 3


def test_unpartitioned_table_is_fully_compacted_and_latest_version_is_resolved(
    spark, notes, tmp_path
):
    for version in range(1, 6):
        with writing(spark, tmp_path, tmp_path) as warehouse:
            warehouse.append("notes", notes(("a", MONDAY)))
        assert Warehouse(spark, tmp_path).version == version
    assert_rows(compact_days(spark, tmp_path, "notes", least_folders=5), [(None,)])
    compacted_df = Warehouse(spark, tmp_path)["notes"]
    assert compacted_df.count() == 5 and len(compacted_df.inputFiles()) == 1


def test_only_folders_unreferenced_by_retained_versions_are_obsolete(
    spark, notes, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.replace("notes", notes(("old", MONDAY)))
    replaced_folders = warehouse.folders()
    warehouse.append("days", notes(("a", MONDAY), ("b", TUESDAY)), by_day="noted")
    warehouse.publish()
    warehouse.replace("notes", notes(("new", MONDAY)))
    warehouse.replace_days("days", notes(("c", MONDAY)), "noted", [MONDAY])
    warehouse.publish()
    assert_rows(Warehouse(spark, tmp_path, version=1)["notes"], [("old", MONDAY)])
    assert obsolete_folders(spark, tmp_path, keep_versions=2).isEmpty()
    assert_rows(
        obsolete_folders(spark, tmp_path, keep_versions=1), zip(replaced_folders)
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark, notes):
    with scratch_scope():
        scratch_file = Path(
            urlparse(materialize(notes(("a", MONDAY))).inputFiles()[0]).path
        )
        assert scratch_file.exists() and scratch_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scratch_file.exists()


def test_materialized_table_is_deleted_on_exit_and_derived_table_remains(spark, notes):
    with materialized(notes(("a", MONDAY))) as temp_df:
        temp_file = Path(urlparse(temp_df.inputFiles()[0]).path)
        derived_df = materialize(temp_df)
    assert not temp_file.exists() and derived_df.count() == 1
