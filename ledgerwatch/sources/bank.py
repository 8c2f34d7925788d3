"""Readers for the bank's source system, which holds the current cards, accounts and clients.

An incremental load needs two things from each table: the rows changed after the watermark, and
the full key set, which is used to detect hard deletes. Both are read from a directory of exported
tables or from the live database.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.versions import changed_after
from ledgerwatch.model import SCHEMAS, Dimension
from ledgerwatch.session import run_in_parallel
from ledgerwatch.sources.scratch import materialize
from ledgerwatch.sources.warehouse import Warehouse

# Spark configs with this prefix, such as user and password, become JDBC connection properties.
JDBC_SETTINGS = "spark.ledgerwatch.jdbc."
# Spark config keys that populate the fields of a ``LiveBank`` opened from just a JDBC URL.
BANK_SETTINGS = {
    "table_name": "spark.ledgerwatch.bank.tableName",
    "connections": "spark.ledgerwatch.bank.connections",
    "as_of": "spark.ledgerwatch.bank.asOf",
    "attempts": "spark.ledgerwatch.bank.attempts",
}
FETCH_SIZE = 10_000

# The watermark of each table to extract; None requests a full extract.
Watermarks = Mapping[Dimension, date | None]


@dataclass(frozen=True)
class Extract:
    """The changed rows and the full key set of a source table."""

    changes: DataFrame
    keys: DataFrame

    @classmethod
    def of(
        cls, source_df: DataFrame, dimension: Dimension, mark: date | None
    ) -> Extract:
        changes_df = (
            source_df if mark is None else source_df.filter(changed_after(mark))
        )
        return cls(changes_df, source_df.select(dimension.source_key))


class ExportedBank:
    """Reader for source tables exported to a directory as Parquet."""

    def __init__(self, spark: SparkSession, folder: str):
        self._tables = Warehouse(spark, folder)

    def extract(self, watermarks: Watermarks) -> dict[Dimension, Extract]:
        return {
            dim: Extract.of(self._tables[dim.source], dim, watermark)
            for dim, watermark in watermarks.items()
        }


class InconsistentSnapshotError(RuntimeError):
    """Raised when concurrent changes to the database prevent reading a consistent snapshot."""


@dataclass(frozen=True)
class LiveBank:
    """Reader for a live database, using parallel JDBC connections partitioned by key range.

    The connections do not share a transaction. If the database supports point-in-time queries,
    pass the clause as ``as_of``, such as ``AS OF SCN 1234``. Otherwise all tables are reread after
    the last one is materialized. If the two reads match, the materialized rows form a consistent
    snapshot. If they differ, the extract is retried.
    """

    spark: SparkSession
    url: str
    table_name: str = "bank.{name}"
    connections: int = 8
    as_of: str = ""
    attempts: int = 3

    def extract(self, watermarks: Watermarks) -> dict[Dimension, Extract]:
        source_dfs = run_in_parallel(
            self.spark, (partial(self._wanted, *item) for item in watermarks.items())
        )
        for _ in range(self.attempts):
            snapshot_dfs = run_in_parallel(
                self.spark, (partial(materialize, df) for df in source_dfs)
            )
            comparisons = (
                partial(_checksums_match, *pair)
                for pair in zip(snapshot_dfs, source_dfs)
            )
            if self.as_of or all(run_in_parallel(self.spark, comparisons)):
                return {
                    dimension: Extract(
                        changes=df.filter("is_change").drop("is_change"),
                        keys=df.filter("NOT is_change").select(dimension.source_key),
                    )
                    for dimension, df in zip(watermarks, snapshot_dfs)
                }
        raise InconsistentSnapshotError(
            f"the source changed during each of {self.attempts} extracts"
        )

    def _wanted(self, dimension: Dimension, mark: date | None) -> DataFrame:
        """Union the changed rows and all keys, read with predicate pushdown and column pruning."""
        source = f"{self.table_name.format(name=dimension.name)} {self.as_of}".strip()
        raw_df = self._read(source, self._key_ranges(source, dimension.source_key))
        schema = SCHEMAS[dimension.source]
        typed_df = raw_df.select(
            *(F.col(field.name).cast(field.dataType) for field in schema)
        )
        extract = Extract.of(typed_df.toDF(*schema.names), dimension, mark)
        return extract.changes.withColumn("is_change", F.lit(True)).unionByName(
            extract.keys.withColumn("is_change", F.lit(False)), allowMissingColumns=True
        )

    def _key_ranges(self, source: str, key: str) -> list[str]:
        """Build JDBC partition predicates for equal-sized key ranges, in database sort order."""
        key_count = int(
            self._read(f"(SELECT COUNT({key}) AS total FROM {source}) counted").first()[
                0
            ]
        )
        offsets = {
            key_count * partition // self.connections
            for partition in range(self.connections)
        } - {0}
        keys_query = f"SELECT {key} FROM {source} WHERE {key} IS NOT NULL"
        order_by = f"ORDER BY {key}"
        if self.url.startswith("jdbc:derby"):
            # Derby does not support ORDER BY in a window, but numbers rows in subquery order.
            keys_query = f"{keys_query} {order_by}"
            order_by = ""
        numbered_query = f"SELECT ROW_NUMBER() OVER ({order_by}) - 1 AS place, {key} FROM ({keys_query}) listed"
        offsets_sql = ", ".join(map(str, offsets))
        bounds_query = (
            f"SELECT * FROM ({numbered_query}) numbered WHERE place IN ({offsets_sql})"
        )
        boundary_rows = (
            sorted(self._read(f"({bounds_query}) borders").collect()) if offsets else []
        )
        if not boundary_rows:
            return ["1 = 1"]
        bounds = ["'" + bound.replace("'", "''") + "'" for _, bound in boundary_rows]
        range_predicates = [
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
        ]
        return [
            f"{key} IS NULL",
            f"{key} < {bounds[0]}",
            *range_predicates,
            f"{key} >= {bounds[-1]}",
        ]

    def _read(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        properties = {"fetchsize": str(FETCH_SIZE)} | {
            name.removeprefix(JDBC_SETTINGS): value
            for name, value in self.spark.conf.getAll.items()
            if name.startswith(JDBC_SETTINGS)
        }
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )


def _checksums_match(first: DataFrame, second: DataFrame) -> bool:
    """Compare two DataFrames by the sums of their row hashes, which avoids shuffling rows."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38,0)")
    signed_hashes_df = first.select(row_hash.alias("digest")).union(
        second.select(-row_hash)
    )
    return not signed_hashes_df.agg(F.sum("digest")).first()[0]


Bank = ExportedBank | LiveBank


def open_bank(spark: SparkSession, source: str | Bank) -> Bank:
    """Create a reader for a JDBC URL or a directory. An existing reader is returned unchanged."""
    if isinstance(source, Bank):
        return source
    if not str(source).startswith("jdbc:"):
        return ExportedBank(spark, str(source))
    options = {
        field: type(getattr(LiveBank, field))(value)
        for field, config_key in BANK_SETTINGS.items()
        if (value := spark.conf.get(config_key, None))
    }
    return LiveBank(spark, source, **options)
