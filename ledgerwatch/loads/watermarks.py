"""Track each feed's watermark: the latest date loaded from that feed.

Watermarks are stored in the warehouse state and published together with its tables. If none are
stored, as in a directory of exported tables, they are derived from the table contents.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from ledgerwatch.functions.times import day_of
from ledgerwatch.functions.versions import is_not_deleted
from ledgerwatch.model import BANK_DIMENSIONS, INITIAL_WATERMARK, Dimension
from ledgerwatch.operators.frames import max_value
from ledgerwatch.session import run_in_parallel
from ledgerwatch.sources.warehouse import Warehouse

# Feeds that have a watermark. Terminals have none because each delivery is a full snapshot.
FEEDS = ("cards", "accounts", "clients", "blacklist", "transactions")


def _get_latest_loaded_date(warehouse: Warehouse, feed: str) -> date | None:
    if feed == "transactions":
        return max_value(warehouse["fact_transactions"], day_of("trans_date"))
    if feed == "blacklist":
        return max_value(warehouse["fact_blacklist"], "entry_dt")
    history_tables = {
        dimension.name: dimension.history for dimension in BANK_DIMENSIONS
    }
    return max_value(
        warehouse[history_tables[feed]].filter(is_not_deleted()), "effective_from"
    )


def watermark(warehouse: Warehouse, feed: str) -> date:
    """Return a feed's watermark. Call this before modifying the feed's table."""
    if feed not in warehouse.state.get("watermarks", {}):
        set_watermark(
            warehouse,
            feed,
            _get_latest_loaded_date(warehouse, feed) or INITIAL_WATERMARK,
        )
    return date.fromisoformat(warehouse.state["watermarks"][feed])


def get_watermarks(
    warehouse: Warehouse, feeds: Sequence[str] = FEEDS
) -> dict[str, date]:
    """Return the watermarks for the given feeds, keyed by feed name."""
    dates = run_in_parallel(
        warehouse.spark, (partial(watermark, warehouse, feed) for feed in feeds)
    )
    return dict(zip(feeds, dates))


def get_source_watermarks(warehouse: Warehouse) -> dict[Dimension, date]:
    """Return the watermarks for the three source system tables, keyed by dimension."""
    watermarks = get_watermarks(
        warehouse, [dimension.name for dimension in BANK_DIMENSIONS]
    )
    return {dimension: watermarks[dimension.name] for dimension in BANK_DIMENSIONS}


def set_watermark(warehouse: Warehouse, feed: str, latest_staged: date | None) -> None:
    """Set a feed's watermark to the latest staged date. Does nothing if that date is None."""
    if latest_staged:
        warehouse.state.setdefault("watermarks", {})[feed] = latest_staged.isoformat()
