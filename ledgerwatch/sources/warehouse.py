"""A folder of Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, and a daily load updates six tables and five watermarks. All rows
are therefore written to new folders, and a small numbered manifest under ``_versions`` then lists
the folders or individual files in each table. Readers use the latest manifest. Nothing is
overwritten or deleted, so a run that fails before it commits leaves the warehouse unchanged.

A declared table that is not in the manifest is read from ``<folder>/<table>.parquet``, so any
folder of exported tables can be opened as a warehouse.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import copy, deepcopy
from dataclasses import asdict, dataclass, field
from datetime import date
from hashlib import sha256
from itertools import chain, count
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwatch.functions.times import day_literal, day_of
from ledgerwatch.model import SCHEMAS
from ledgerwatch.session import create_local_df
from ledgerwatch.sources.files import Files, escape_glob
from ledgerwatch.sources.scratch import scratch_scope, temporary_path

Days = Collection[date | None]
Folders = dict[str, list[str]]

# The partition value for unpartitioned data, and Spark's partition value for null dates.
ANY_DAY = "*"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass
class _TableMetadata:
    """A table's schema, date partition column, folders per partition and sort columns."""

    schema: dict
    by_day: str | None = None
    folders: Folders = field(default_factory=dict)
    order: Sequence[str] = ()


def _partition_value(day: date | None) -> str:
    return day.isoformat() if day else NULL_PARTITION


def _day_predicate(column: str, days: Days) -> Column:
    matches_day = day_of(column).isin([day_literal(day) for day in days if day])
    return F.when(F.isnull(column), None in days).otherwise(matches_day)


class Warehouse:
    """A warehouse version plus any uncommitted writes.

    Writes are visible to this instance immediately, and to other readers after :meth:`publish`.
    ``state`` holds metadata such as watermarks and is committed with the tables. Missing tables
    are read from ``base`` without being copied; the base is never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: Warehouse | None = None,
        version: int | None = None,
    ):
        self.spark = spark
        self._files = Files(spark)
        self.root = self._files.absolute(str(root))
        self._base = base
        self.version = len(self.versions()) if version is None else version
        self._tables: dict[str, _TableMetadata] = {}
        self.state: dict = deepcopy(base.state) if base else {}
        if self.version:
            manifest = json.loads(
                self._files.read_text(self._version_file(self.version))
            )
            self._tables = {
                name: _TableMetadata(**table)
                for name, table in manifest["tables"].items()
            }
            self.state = manifest["state"]

    def versions(self) -> range:
        """Return the committed versions, any of which can be opened.

        Uses exponential search instead of a directory listing.
        """

        def is_missing(number: int) -> bool:
            return not self._files.exists(self._version_file(number))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        return range(
            1,
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing),
        )

    def __contains__(self, name: str) -> bool:
        return self._find(name) is not None

    def __getitem__(self, name: str) -> DataFrame:
        """Read all rows of a table."""
        table = self._require(name)
        return self._scan(StructType.fromJson(table.schema), table.folders.values())

    def read_days(self, name: str, days: Days) -> DataFrame:
        """Read the given days from a date-partitioned table, pruning the other date partitions."""
        table = self._require(name)
        if table.by_day is None:
            raise ValueError(f"{name} is not split by day")
        schema = StructType.fromJson(table.schema)
        rows = self._scan(
            schema, (table.folders.get(_partition_value(day), []) for day in set(days))
        )
        if unpartitioned := table.folders.get(ANY_DAY):
            rows = rows.union(
                self._scan(schema, [unpartitioned]).filter(
                    _day_predicate(table.by_day, days)
                )
            )
        return rows

    def days(self, name: str, min_folders: int = 1) -> list[date]:
        """List the partition dates with at least ``min_folders`` folders. Each append adds one."""
        return sorted(
            date.fromisoformat(partition)
            for partition, folders in self._require(name).folders.items()
            if partition not in (ANY_DAY, NULL_PARTITION)
            and len(folders) >= min_folders
        )

    def day_column(self, name: str) -> str | None:
        """Return the table's date partition column, or ``None`` if it is unpartitioned."""
        return self._require(name).by_day

    def is_split(self, name: str) -> bool:
        """Return whether all of the table's data is partitioned by day."""
        table = self._require(name)
        return table.by_day is not None and ANY_DAY not in table.folders

    def folders(self, *names: str) -> set[str]:
        """Return the absolute data paths of the given tables, or of all tables by default."""
        folder_lists = chain(
            *(self._require(name).folders.values() for name in names or self._tables)
        )
        return {self._path(folder) for folder in chain(*folder_lists)}

    def fingerprint(self, *names: str) -> str:
        """Return a hash of the tables' data paths, which changes whenever a table is written."""
        return sha256(" ".join(sorted(self.folders(*names))).encode()).hexdigest()

    def snapshot(self) -> Warehouse:
        """Return a snapshot of the tables that is isolated from later writes to this instance."""
        snapshot = copy(self)
        snapshot._tables = deepcopy(self._tables)
        return snapshot

    def declare(
        self,
        name: str,
        schema: StructType,
        by_day: str | None = None,
        order: Sequence[str] = (),
    ) -> None:
        """Register a table, creating an empty one if it does not exist.

        Later writes are partitioned by the date of ``by_day``, with files sorted by ``order``.
        """
        table = self._find(name) or _TableMetadata(schema.toNullable().jsonValue())
        table.by_day, table.order = table.by_day or by_day, table.order or order
        self._tables[name] = table

    def append(
        self, name: str, rows: DataFrame, by_day: str | None = None
    ) -> DataFrame:
        """Append rows without rewriting existing data. Return the written rows."""
        written, schema = self._write(name, rows, by_day)
        for partition, folders in written.items():
            self._tables[name].folders.setdefault(partition, []).extend(folders)
        return self._scan(schema, written.values())

    def replace(
        self, name: str, rows: DataFrame, by_day: str | None = None
    ) -> DataFrame:
        """Overwrite a table with rows that may be derived from it. Return the written rows."""
        written, schema = self._write(name, rows, by_day)
        self._tables[name].folders = written
        return self._scan(schema, written.values())

    def replace_days(
        self, name: str, rows: DataFrame, by_day: str, days: Days
    ) -> DataFrame:
        """Overwrite the ``days`` partitions, which must cover all rows. Return the written rows."""
        self.declare(name, rows.schema, by_day)
        self.split_by_day(name, by_day)
        table = self._tables[name]
        replaced = {_partition_value(day) for day in days}
        written, schema = self._write(name, rows, by_day)
        if unexpected := written.keys() - replaced:
            raise ValueError(
                f"rows for {name} lie outside the replaced days: {sorted(unexpected)}"
            )
        unchanged = {
            day: folders
            for day, folders in table.folders.items()
            if day not in replaced
        }
        table.folders = unchanged | written
        return self._scan(schema, written.values())

    def file_under(
        self, name: str, rows: DataFrame, by_day: str, day: date
    ) -> DataFrame:
        """Set ``by_day`` to ``day`` and overwrite that partition without shuffling by date."""
        dated_rows = rows.withColumn(by_day, day_literal(day))
        self.declare(name, dated_rows.schema, by_day)
        self.split_by_day(name, by_day)
        written, schema = self._write(name, dated_rows, by_day, day)
        self._tables[name].folders |= written
        return self._scan(schema, written.values())

    def take_out(self, name: str, files: Collection[str]) -> DataFrame:
        """Remove files (root-relative paths) from a table's metadata and return their rows."""
        table = self._tables[name]
        parents = {file.rpartition("/")[0] for file in files}
        for paths in table.folders.values():
            for folder in parents & set(paths):
                paths.remove(folder)
                file_names = self._files.names(self._path(folder))
                paths.extend(
                    f"{folder}/{file}"
                    for file in file_names
                    if file.endswith(".parquet")
                )
            paths[:] = [path for path in paths if path not in files]
        return self._scan(StructType.fromJson(table.schema), [list(files)])

    def split_by_day(self, name: str, by_day: str) -> None:
        """Rewrite a table's unpartitioned data into date partitions."""
        table = self._tables[name] = self._require(name)
        if unpartitioned := table.folders.pop(ANY_DAY, None):
            self.append(
                name,
                self._scan(StructType.fromJson(table.schema), [unpartitioned]),
                by_day,
            )

    def publish(self) -> None:
        """Atomically commit all writes and ``state``, making them visible to readers.

        Raises ``FileExistsError`` if another writer has committed since this instance was opened.
        """
        tables = {name: asdict(table) for name, table in self._tables.items()}
        manifest_json = json.dumps(
            {"tables": tables, "state": self.state}, sort_keys=True
        )
        self._files.create_text(self._version_file(self.version + 1), manifest_json)
        self.version += 1

    def _version_file(self, number: int) -> str:
        return f"{self.root}/_versions/{number:010d}.json"

    def _path(self, folder: str) -> str:
        return folder if ":/" in folder else f"{self.root}/{folder}"

    def _find(self, name: str) -> _TableMetadata | None:
        if name in self._tables:
            return self._tables[name]
        export_path = f"{name}.parquet"
        if name in SCHEMAS and self._files.exists(self._path(export_path)):
            return _TableMetadata(
                SCHEMAS[name].jsonValue(), folders={ANY_DAY: [export_path]}
            )
        if self._base and (table := self._base._find(name)):
            paths = {
                day: [*map(self._base._path, folders)]
                for day, folders in table.folders.items()
            }
            return _TableMetadata(table.schema, table.by_day, paths, table.order)
        return None

    def _require(self, name: str) -> _TableMetadata:
        if table := self._find(name):
            return table
        raise KeyError(f"there is no table {name} in {self.root}")

    def _scan(self, schema: StructType, folders: Iterable[list[str]]) -> DataFrame:
        paths = sorted(escape_glob(self._path(folder)) for folder in chain(*folders))
        if not paths:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(
        self, name: str, rows: DataFrame, by_day: str | None, day: date | None = None
    ) -> tuple[Folders, StructType]:
        """Write only the table's declared columns to a new folder."""
        self.declare(name, SCHEMAS.get(name, rows.schema), by_day)
        table = self._tables[name]
        schema = StructType.fromJson(table.schema)
        rows = rows.to(schema)
        folder = f"{name}/{uuid4().hex}" + (f"/day={day}" if day else "")
        if day or table.by_day is None:
            if table.order:
                rows = rows.hint("rebalance", *table.order).sortWithinPartitions(
                    *table.order
                )
            rows.write.parquet(self._path(folder))
            return {_partition_value(day) if day else ANY_DAY: [folder]}, schema
        # Rebalance to write one file per small partition and split large partitions across tasks.
        dated_rows = rows.withColumn("day", day_of(table.by_day)).hint(
            "rebalance", "day"
        )
        writer = dated_rows.sortWithinPartitions("day", *table.order).write
        writer.partitionBy("day").parquet(self._path(folder))
        partition_dirs = [
            d for d in self._files.names(self._path(folder)) if d.startswith("day=")
        ]
        return {
            d.removeprefix("day="): [f"{folder}/{d}"] for d in partition_dirs
        }, schema


def open_target(
    spark: SparkSession, data_dir: str, target_dir: str | None
) -> Warehouse:
    """Open a job's target warehouse, using the tables in ``data_dir`` as its base.

    If ``target_dir`` equals ``data_dir``, the job updates that warehouse in place. Without
    ``target_dir`` it is a dry run, and its tables are deleted when the application exits.
    """
    return Warehouse(
        spark, target_dir or temporary_path(spark), base=Warehouse(spark, data_dir)
    )


@contextmanager
def writing(
    spark: SparkSession, data_dir: str, target_dir: str | None
) -> Iterator[Warehouse]:
    """Open a job's target warehouse and commit its writes if the block succeeds."""
    warehouse = open_target(spark, data_dir, target_dir)
    with scratch_scope():
        yield warehouse
    warehouse.publish()
