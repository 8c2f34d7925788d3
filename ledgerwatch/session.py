"""SparkSession setup and related utilities."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextvars import copy_context
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# These settings do not affect results; the jobs also run in an externally created session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming and iterative jobs rerun the same plans, so cache more generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    # A task holds one sketch per city and day; past this limit it uses sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Cancellation is retried at this interval to catch actions that were between two Spark jobs.
CANCEL_INTERVAL_SECONDS = 0.1


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from ``spark-submit``."""
    spark_conf = SETTINGS | dict(settings or {})
    return (
        SparkSession.builder.appName("ledgerwatch").config(map=spark_conf).getOrCreate()
    )


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before returning or raising. The first failure cancels the
    Spark jobs of the remaining actions, since their results would be discarded.
    """
    sc, job_tag = spark.sparkContext, uuid4().hex

    def run_with_tag(action: Callable[[], Any]) -> Any:
        sc.addJobTag(job_tag)
        return action()

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run,
                inheritable_thread_target(spark)(run_with_tag),
                action,
            )
            for action in actions
        ]
        done, running = wait(futures, return_when=FIRST_EXCEPTION)
        while running:
            sc.cancelJobsWithTag(job_tag)
            running = wait(running, CANCEL_INTERVAL_SECONDS).not_done
    return [future.result() for future in futures if future in done]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value, so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small metadata DataFrame that has size statistics and needs no Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
