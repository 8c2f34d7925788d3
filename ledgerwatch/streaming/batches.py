"""Write micro-batches to a warehouse with exactly-once semantics.

Transactions can arrive weeks late and must not be lost. A watermark would drop them, and Spark's
state store grows unbounded without one. State that grows with transaction volume is therefore kept
in date-partitioned warehouse tables, and each batch reads only the partitions it affects.
These tables are committed atomically with the batch ID, so a committed batch that is replayed
after a crash is skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from ledgerwatch.model import SCHEMAS
from ledgerwatch.operators.timeline import DaySpan
from ledgerwatch.session import create_local_df
from ledgerwatch.sources.scratch import scratch_scope
from ledgerwatch.sources.warehouse import Warehouse

# Spark config key for the maximum input size of a micro-batch, in bytes.
BATCH_BYTES_SETTING = "spark.ledgerwatch.maxBatchBytes"
BATCH_BYTES = 64 * 2**30
# By default, Spark ignores files that are more than a week older than the newest one.
MAX_FILE_AGE = "36500d"
# Days of padding around a batch when precomputing periods, so later batches can reuse them.
PREPARED_DAYS = 60

# A folder of incoming Parquet files, or a streaming DataFrame from any replayable source.
Arrivals = str | DataFrame


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that limits batch size and accepts files of any age."""
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    return spark.readStream.options(
        maxFileAge=MAX_FILE_AGE, maxBytesPerTrigger=batch_bytes
    )


def read_arrivals_stream(
    spark: SparkSession, arrivals: Arrivals, table: str
) -> DataFrame:
    """Return ``arrivals`` as a streaming DataFrame with the schema of ``table``."""
    if isinstance(arrivals, DataFrame):
        return arrivals.to(SCHEMAS[table])
    reader = file_stream_reader(spark).schema(SCHEMAS[table])
    return reader.parquet(str(arrivals), recursiveFileLookup=True)


@dataclass(frozen=True)
class TableSink:
    """Merges micro-batches into the warehouse table ``table`` and its supporting tables.

    The ``before`` hook runs before the query starts and then once per trigger interval. The
    ``after`` hook runs once a batch is committed, and again if that batch is replayed.
    """

    target_dir: str
    table: str
    merge: Callable[[Warehouse, DataFrame], object]
    after: Callable[[Warehouse], object] | None = None
    before: Callable[[], object] = lambda: None

    def _take(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        warehouse = Warehouse(spark, self.target_dir)
        last_batch_ids = warehouse.state.setdefault("merged_batches", {})
        if self.table not in last_batch_ids or batch_id > last_batch_ids[self.table]:
            with scratch_scope():
                self.merge(warehouse, batch)
            last_batch_ids[self.table] = batch_id
            warehouse.publish()
        if self.after:
            self.after(warehouse)

    def follow(self, stream: DataFrame, every: timedelta | None = None) -> DataFrame:
        """Process all data that has arrived since the last run and return the target table.

        If ``every`` is set, keep running at that trigger interval until the query is stopped.
        """
        spark = stream.sparkSession
        root = Warehouse(spark, self.target_dir).root
        writer = stream.writeStream.option(
            "checkpointLocation", f"{root}/_streams/{self.table}"
        )
        if every:
            writer = writer.trigger(processingTime=f"{every.total_seconds()} seconds")
        else:
            writer = writer.trigger(availableNow=True)
        self.before()
        query = writer.foreachBatch(partial(self._take, spark)).start()
        try:
            while every and not query.awaitTermination(every.total_seconds()):
                self.before()
            query.awaitTermination()
        finally:
            query.stop()
        if self.table not in Warehouse(spark, root):
            self._take(spark, create_local_df(spark, [], stream.schema), -1)
        return Warehouse(spark, root)[self.table]


def prepare_periods(
    warehouse: Warehouse,
    cache_key: str,
    fingerprint: str,
    required_span: DaySpan,
    build_periods: Callable[[DaySpan], Mapping[str, DataFrame]],
) -> None:
    """Cache period tables that cover ``required_span`` in the warehouse.

    They are rebuilt only if the cached span does not cover it or the source fingerprint changes.
    """
    cache = warehouse.state.setdefault("prepared_periods", {})
    if cache_key in cache:
        cached_fingerprint, *bounds = cache[cache_key]
        if cached_fingerprint == fingerprint and DaySpan(
            *map(date.fromisoformat, bounds)
        ).covers(required_span):
            return
    span = required_span.widened(PREPARED_DAYS)
    for table, periods in build_periods(span).items():
        warehouse.replace(table, periods)
    cache[cache_key] = [fingerprint, span.first.isoformat(), span.last.isoformat()]
