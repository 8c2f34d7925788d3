"""Warehouse maintenance: compact small files and list unreferenced data directories."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.model import DAY, TEXT, build_schema
from ledgerwatch.session import create_local_df
from ledgerwatch.sources.files import Files
from ledgerwatch.sources.warehouse import Warehouse, writing

DATA_FOLDER_PATTERN = re.compile("[0-9a-f]{32}")
PARTITION_SUFFIX_PATTERN = re.compile("(/day=[^/]+)?(/part-[^/]+)?$")


def compact_days(
    spark: SparkSession,
    warehouse_dir: str,
    table: str = "fact_transactions",
    least_folders: int = 8,
) -> DataFrame:
    """Compact the day partitions where late-arriving data has added many small files.

    An unpartitioned table is rewritten in full. The data is unchanged. Returns the compacted days,
    with null representing an unpartitioned table.
    """
    with writing(spark, warehouse_dir, warehouse_dir) as warehouse:
        if days := warehouse.days(table, least_folders):
            rebalanced_df = warehouse.read_days(table, days).hint("rebalance")
            warehouse.replace_days(
                table, rebalanced_df, warehouse.day_column(table), days
            )
        elif (
            not warehouse.day_column(table)
            and len(warehouse.folders(table)) >= least_folders
        ):
            warehouse.replace(table, warehouse[table].hint("rebalance"))
            days = [None]
    return create_local_df(spark, zip(days), build_schema(day=DAY))


def obsolete_folders(
    spark: SparkSession, warehouse_dir: str, keep_versions: int = 10
) -> DataFrame:
    """List directories that no retained version references: overwritten data and failed writes.

    The library never deletes warehouse files, so cleanup is left to the operator. Delete them only
    while no job is writing, and only if no other warehouse was built on top of this one.
    """
    if keep_versions < 1:
        raise ValueError("the latest version is always needed")
    files = Files(spark)
    warehouse = Warehouse(spark, warehouse_dir)
    referenced_dirs = set()
    for version in warehouse.versions()[-keep_versions:]:
        snapshot = Warehouse(spark, warehouse_dir, version=version)
        referenced_dirs |= {
            PARTITION_SUFFIX_PATTERN.sub("", path) for path in snapshot.folders()
        }
        referenced_dirs |= set(snapshot.state.get("models", {}).values())
    existing_dirs = {
        f"{warehouse.root}/{table}/{name}"
        for table in files.names(warehouse.root)
        for name in files.names(f"{warehouse.root}/{table}")
        if DATA_FOLDER_PATTERN.fullmatch(name)
    }
    return create_local_df(
        spark, zip(sorted(existing_dirs - referenced_dirs)), build_schema(folder=TEXT)
    )
