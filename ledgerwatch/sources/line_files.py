"""Read transaction files as numbered lines.

Spark reads a large text file as parallel blocks and does not provide line numbers, which are needed
to drop the header and locate invalid lines. They are derived from each line's position in its block
and the line counts of the preceding blocks, so no file has to be processed by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from ledgerwatch.model import SCHEMAS, TEXT, build_schema
from ledgerwatch.operators.joins import lookup, materialize_for_join
from ledgerwatch.session import create_local_df
from ledgerwatch.sources.inbox import (
    Delivery,
    FileDateResolver,
    Inbox,
    decode_file_name,
)
from ledgerwatch.sources.scratch import materialize

# Spark config key to strip the trailing carriage return from CRLF lines. Disabled by default.
WINDOWS_LINES_SETTING = "spark.ledgerwatch.windowsLineEnds"


def scan_lines(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Read lines of text with their file and block metadata, in batch or streaming mode."""
    lines = reader.schema(build_schema(line_text=TEXT)).text(paths, lineSep="\n")
    return lines.select(
        "_metadata.file_name",
        "_metadata.file_modification_time",
        "_metadata.file_block_start",
        "line_text",
    )


def number_lines(raw_lines: DataFrame) -> DataFrame:
    """Convert the unshuffled output of :func:`scan_lines` to ``transaction_lines`` rows.

    The lines are materialized first, so line numbers are stable and the source files can be moved.
    """
    spark = raw_lines.sparkSession
    lines = materialize(raw_lines.withColumn("place", F.monotonically_increasing_id()))
    block_keys = ["file_name", "file_block_start"]
    name = decode_file_name("file_name")
    file_window = Window.partitionBy("file_name").orderBy("file_block_start")
    block_offsets = (
        lines.groupBy(*block_keys, "file_modification_time")
        .agg(F.count("*").alias("lines"), F.max("place").alias("last_place"))
        .select(
            *block_keys,
            name.alias("plain_name"),
            FileDateResolver(spark)
            .of_row(name, F.col("file_modification_time"))
            .alias("file_dt"),
            (F.sum("lines").over(file_window) - F.col("last_place")).alias("offset"),
        )
    )
    if spark.conf.get(WINDOWS_LINES_SETTING, "false").lower() == "true":
        lines = lines.withColumn(
            "line_text", F.regexp_replace("line_text", r"\r\z", "")
        )
    return lookup(
        lines, materialize_for_join(block_offsets), block_keys, "inner"
    ).select(
        F.col("plain_name").alias("file_name"),
        "file_dt",
        (F.col("place") + F.col("offset")).alias("line_no"),
        "line_text",
    )


def read_lines(inbox: Inbox, deliveries: Sequence[Delivery]) -> DataFrame:
    """Read pending files as numbered lines with the ``transaction_lines`` schema."""
    if not deliveries:
        return create_local_df(inbox.spark, [], SCHEMAS["transaction_lines"])
    return number_lines(scan_lines(inbox.spark.read, inbox.paths(deliveries)))
