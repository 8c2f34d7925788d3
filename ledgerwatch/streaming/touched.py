"""Key lookups and copy-on-write upserts whose cost scales with the size of the batch.

Each file in the target tables is sorted by key, so Parquet statistics allow data skipping for
small key sets. Only files that contain an affected key are rewritten.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.sources.scratch import materialize
from ledgerwatch.sources.warehouse import Days, Warehouse

# Up to this many keys are pushed down as an IN filter, so scans can skip non-matching pages.
SMALL_KEY_SET_LIMIT = 500
# Matches a data file's path relative to its table directory.
RELATIVE_FILE_PATTERN = "[0-9a-f]{32}(/day=[^/]+)?/[^/]+$"


class AffectedKeys:
    """A batch's distinct keys, with null-safe matching. The first key column must be a string."""

    def __init__(self, batch: DataFrame, *key_cols: str):
        self._key = F.struct(*key_cols).alias("_key")
        self._keys = materialize(batch.select(*key_cols).distinct()).select(self._key)
        values = [key[0] for key, in self._keys.take(SMALL_KEY_SET_LIMIT + 1)]
        first_col = F.col(key_cols[0])
        key_filter = first_col.isin(list(set(values) - {None})) | (
            first_col.isNull() & (None in values)
        )
        self._likely = key_filter if len(values) <= SMALL_KEY_SET_LIMIT else F.lit(True)

    def _matched(self, df: DataFrame, how: str) -> DataFrame:
        return df.select("*", self._key).join(self._keys, "_key", how).drop("_key")

    def among(self, df: DataFrame) -> DataFrame:
        """Return the rows that match an affected key."""
        return self._matched(df.filter(self._likely), "semi")

    def revise(
        self,
        warehouse: Warehouse,
        table: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        days: Days | None = None,
    ) -> DataFrame:
        """Replace the rows for the affected keys with the result of ``merge_fn``.

        For a table partitioned by day, ``days`` selects the partitions. Returns all rows in the
        new files: the merged rows and the unchanged rows copied from the rewritten files.
        """
        existing_df = (
            warehouse[table] if days is None else warehouse.read_days(table, days)
        )
        candidates_df = existing_df.filter(self._likely).withColumn(
            "file", F.input_file_name()
        )
        files_df = self._matched(candidates_df, "semi").select("file").distinct()
        paths = files_df.select(
            F.regexp_extract("file", RELATIVE_FILE_PATTERN, 0)
        ).collect()
        removed_df = warehouse.take_out(table, {f"{table}/{path}" for path, in paths})
        updated_df = self._matched(removed_df, "anti").unionByName(
            merge_fn(self.among(removed_df))
        )
        return warehouse.append(table, updated_df)
