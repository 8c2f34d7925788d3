"""Audit reports for the history tables: data quality, attribute changes and active key counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.values import all_not_null, null_as_false, unpivot_values
from ledgerwatch.functions.versions import is_open, is_not_deleted
from ledgerwatch.model import CLIENTS, DIMENSIONS, OPEN_END
from ledgerwatch.operators.frames import union_all
from ledgerwatch.operators.spans import merge_periods
from ledgerwatch.sources.warehouse import Warehouse

ENTITY_KEY = ("dimension", "entity_id")


def _union_histories(warehouse: Warehouse) -> DataFrame:
    """Union the effective periods and deletion flags of all four histories, dropping null keys."""
    versions = union_all(
        warehouse[dimension.history].select(
            F.lit(dimension.name).alias("dimension"),
            F.col(dimension.key).alias("entity_id"),
            "effective_from",
            "effective_to",
            "deleted_flg",
        )
        for dimension in DIMENSIONS
    )
    return versions.filter(F.isnotnull("entity_id"))


def audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the versions that fail each data quality check, per key in the four history tables.

    The checks are 'undated', 'inverted', 'starts at open end', 'several open', 'overlap' and
    'gap'. A valid history produces no rows.
    """
    start = F.col("effective_from")
    end = F.col("effective_to")
    version_count = F.col("versions")
    valid_count = F.col("sound")
    preceding_window = (
        Window.partitionBy(*ENTITY_KEY)
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # One row per key and start date is enough: among valid versions with the same start date, all
    # but the first always overlap, and only the first can follow a gap.
    start_date_stats = (
        _union_histories(Warehouse(spark, data_dir))
        .groupBy(*ENTITY_KEY, start)
        .agg(
            F.count("*").alias("versions"),
            F.count_if(start <= end).alias("sound"),
            F.count_if(end < start).alias("inverted"),
            F.count_if(is_open()).alias("open"),
            F.max(F.when(start <= end, end)).alias("reach"),
        )
        .withColumn(
            "past_reach", F.datediff(start, F.max("reach").over(preceding_window))
        )
    )
    first_overlaps = null_as_false(F.col("past_reach") <= 0).cast("int")
    checks = {
        "undated": F.sum(F.when(start.isNull(), version_count)),
        "inverted": F.sum("inverted"),
        "starts at open end": F.sum(F.when(start == OPEN_END, version_count)),
        "several open": F.when(F.sum("open") > 1, F.sum("open")),
        "overlap": F.sum(F.when(valid_count > 0, valid_count - 1 + first_overlaps)),
        "gap": F.count_if((valid_count > 0) & (F.col("past_reach") > 1)),
    }
    counts = start_date_stats.groupBy(*ENTITY_KEY).agg(
        unpivot_values("problem", "findings", checks)
    )
    return counts.filter(F.col("findings") > 0)


def client_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change log of client attributes, with each change's date, old value and new value.

    Versions with the same start date are deduplicated by taking the maximum attribute struct.
    """
    history = Warehouse(spark, data_dir)["client_hist"]
    client_window = Window.partitionBy("client_id").orderBy("changed_on")
    change_structs = [
        F.struct(
            F.lit(name).alias("attribute"),
            F.col(f"old.{name}").cast("string").alias("old_value"),
            F.col(f"new.{name}").cast("string").alias("new_value"),
        )
        for name in CLIENTS.attributes
    ]
    return (
        history.filter(is_not_deleted() & all_not_null("client_id", "effective_from"))
        .groupBy("client_id", F.col("effective_from").alias("changed_on"))
        .agg(F.max(F.struct(*CLIENTS.attributes)).alias("new"))
        .withColumn("old", F.lag("new").over(client_window))
        .filter(F.isnotnull("old"))
        .select("client_id", "changed_on", F.inline(F.array(*change_structs)))
        .filter(~F.equal_null("old_value", "new_value"))
    )


def active_keys_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running count of active keys per dimension, with daily gains and losses.

    Overlapping and adjacent versions are merged first, so each key counts once and attribute
    changes do not count as gains or losses. Dates with no change are omitted.
    """
    versions = _union_histories(Warehouse(spark, data_dir))
    valid_versions = versions.filter(
        is_not_deleted() & (F.col("effective_from") <= F.col("effective_to"))
    )
    boundaries = {
        "gain": F.col("effective_from"),
        "loss": F.date_add("effective_to", 1),
    }
    kind = F.col("kind")
    running_window = Window.partitionBy("dimension").orderBy("change_dt")
    return (
        merge_periods(valid_versions, ENTITY_KEY)
        .select("dimension", unpivot_values("kind", "change_dt", boundaries))
        .filter(F.col("change_dt") < OPEN_END)
        .groupBy("dimension", "change_dt")
        .agg(
            F.count_if(kind == "gain").alias("gained"),
            F.count_if(kind == "loss").alias("lost"),
        )
        .withColumn(
            "active", F.sum(F.col("gained") - F.col("lost")).over(running_window)
        )
    )
