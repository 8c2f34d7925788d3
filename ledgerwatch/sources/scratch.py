"""Materialize intermediate DataFrames to the cluster's shared folder.

A materialized table survives executor loss, truncates the lineage of iterative jobs, supports
column pruning, and has a known size that can be used to choose a join strategy.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.sources.files import Files, TemporaryFolder, escape_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all nodes. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerwatch-"))
    return sc.getCheckpointDir()


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    return Files(spark).temporary_folder(shared_folder(spark))


def _materialize_to(folder: TemporaryFolder, rows: DataFrame) -> DataFrame:
    path = f"{folder.path}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def temporary_path(spark: SparkSession) -> str:
    """Create an empty subfolder of the shared folder that is kept until the application exits."""
    return _create_temp_folder(spark).path


def materialize(rows: DataFrame, lasting: bool = False) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back, so it is computed only once.

    The table is deleted when the enclosing :func:`scratch_scope` exits. Outside any scope, or with
    ``lasting`` set, it is kept until the application exits, so a job's result can depend on it.
    """
    folder = _create_temp_folder(rows.sparkSession)
    if (scope := _scope.get()) is not None and not lasting:
        scope.append(folder)
    return _materialize_to(folder, rows)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table on exit. Intended for large tables."""
    folder = _create_temp_folder(rows.sparkSession)
    try:
        yield _materialize_to(folder, rows)
    finally:
        folder.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete tables materialized in the block on exit, so long-running jobs do not leak storage."""
    temp_folders: list[TemporaryFolder] = []
    token = _scope.set(temp_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in temp_folders:
            folder.remove()
