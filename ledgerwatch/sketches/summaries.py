"""Cache summary tables until their source tables change."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ledgerwatch.sources.warehouse import Warehouse


def get_or_build_summary(
    warehouse: Warehouse,
    table: str,
    source_tables: Sequence[str],
    build_summary: Callable[[], DataFrame],
) -> DataFrame:
    """Return a summary table, rebuilding it only if any of ``source_tables`` has new writes."""
    fingerprints = warehouse.state.setdefault("summaries", {})
    if fingerprints.get(table) != warehouse.fingerprint(*source_tables):
        warehouse.replace(table, build_summary())
        fingerprints[table] = warehouse.fingerprint(*source_tables)
    return warehouse[table]
