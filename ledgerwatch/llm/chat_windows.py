"""Format conversations as training windows that fit a token budget.

Spans of whole turns are selected using prefix sums of token counts. Each subsequent window repeats
the system turn and some recent history. The loss mask includes only its new assistant turns, so
each response is trained on exactly once. Long conversations are split into sections that are
formatted by separate tasks.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerwatch.llm.batches import (
    CHUNK_ROWS,
    WorkerCached,
    iter_row_chunks,
    iter_group_batches,
    sanitize_text,
)
from ledgerwatch.llm.byte_bpe import load_codec
from ledgerwatch.llm.chat_template import ChatTemplate
from ledgerwatch.sources.scratch import materialize

SYSTEM, ASSISTANT = "system", "assistant"
# Why a row is included in a section. The values also define the sort order within the section.
OPENING, HISTORY, OWN = range(3)

WINDOW_SCHEMA = """conv_id long, first_turn long, repeated_turns int, new_turns int, n_tokens long,
    over_budget boolean, text string, loss_spans array<struct<start: int, end: int>>"""
DIGEST_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, n_windows long"""


@dataclass(frozen=True)
class WindowBudget:
    """Token budget and history limits for a window. Each section starts a new window."""

    tokens: int = 2048
    history_tokens: int = 512
    history_turns: int = 2
    section_turns: int = 128

    def __post_init__(self):
        if not 0 <= self.history_turns < self.section_turns:
            raise ValueError("a section must have more turns than the history")

    def spans(
        self,
        roles: Sequence[str],
        token_counts: Sequence[int],
        start: int,
        has_system: bool,
    ) -> Iterator[tuple[list[int], range]]:
        """Yield the repeated and new turn indices of each window, beginning at turn ``start``."""
        prefix_sums = list(accumulate(token_counts, initial=0))
        while start < len(token_counts):
            n_system = int(has_system and start > 0)
            available_tokens = self.tokens - prefix_sums[n_system]
            history_budget = max(
                0, min(self.history_tokens, available_tokens - token_counts[start])
            )
            history_start = max(
                n_system,
                start - self.history_turns,
                bisect_left(prefix_sums, prefix_sums[start] - history_budget),
            )
            end = max(
                start + 1,
                bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens)
                - 1,
            )
            # End on an assistant turn where possible, to keep each prompt with its response.
            assistant_turns = [
                turn for turn in range(start, end) if roles[turn] == ASSISTANT
            ]
            end = (
                assistant_turns[-1] + 1
                if assistant_turns and end < len(token_counts)
                else end
            )
            yield [*range(n_system), *range(history_start, start)], range(start, end)
            start = end


def _turn_order() -> list[Column]:
    return [
        F.asc_nulls_last("turn"),
        F.col("role"),
        F.substring("text", 1, 64),
        F.xxhash64("text"),
    ]


def _with_turn_position(turns: DataFrame) -> DataFrame:
    """Add each turn's zero-based ``position``, range partitioning to sort a conversation in parallel."""
    sort_cols = [F.col("conversation"), *_turn_order()]
    sorted_turns = materialize(
        turns.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*sort_cols, "origin")
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"range": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    running_count = F.sum("rows").over(
        Window.partitionBy("conversation").orderBy("range")
    )
    partition_offsets = materialize(
        sorted_turns.groupBy("conversation", "range")
        .agg(F.count("*").alias("rows"), F.max("serial").alias("last"))
        .select(
            "conversation", "range", (running_count - 1 - F.col("last")).alias("shift")
        )
    )
    joined = sorted_turns.join(partition_offsets, ["conversation", "range"])
    return joined.withColumn("position", F.col("serial") + F.col("shift"))


def _assign_sections(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Add each turn's ``section`` and ``reason``, replicating context turns to later sections."""
    section_size = budget.section_turns
    turn_counts = turns.groupBy("conversation").agg(F.count("*").alias("length"))
    long_conversations = materialize(turn_counts.where(F.col("length") > section_size))
    single_section_turns = turns.join(
        long_conversations, "conversation", "anti"
    ).selectExpr("*", "0L section", f"{OWN} reason")
    assignments_sql = f"""concat(
        array(struct(position DIV {section_size} AS section, {OWN} AS reason)),
        CASE
            WHEN position = 0 AND role = '{SYSTEM}' THEN transform(
                sequence(1L, (length - 1) DIV {section_size}),
                n -> struct(n AS section, {OPENING} AS reason))
            WHEN position % {section_size} >= {section_size - budget.history_turns}
                THEN array(struct(position DIV {section_size} + 1 AS section, {HISTORY} AS reason))
            ELSE array() END)"""
    multi_section_turns = _with_turn_position(
        turns.join(long_conversations, "conversation")
    )
    return single_section_turns.unionByName(
        multi_section_turns.selectExpr(*turns.columns, f"inline({assignments_sql})")
    )


def _build_windows(
    rows: list[dict],
    rendered: list[tuple[str, int, int]],
    token_counts: list[int],
    budget: WindowBudget,
) -> Iterator[dict]:
    """Yield the window records for one section."""
    roles = [row["role"] for row in rows]
    first_row = rows[0]
    n_context_turns = sum(row["reason"] != OWN for row in rows)
    has_system = first_row["reason"] == OPENING or (
        first_row["section"] == 0 and roles[0] == SYSTEM
    )
    for repeated_turns, new_turns in budget.spans(
        roles, token_counts, n_context_turns, has_system
    ):
        turns = [*repeated_turns, *new_turns]
        offsets = accumulate((len(rendered[turn][0]) for turn in turns), initial=0)
        n_tokens = sum(token_counts[turn] for turn in turns)
        yield {
            "conv_id": first_row["conv_id"],
            "first_turn": first_row["section"] * budget.section_turns
            + new_turns.start
            - n_context_turns,
            "repeated_turns": len(repeated_turns),
            "new_turns": len(new_turns),
            "n_tokens": n_tokens,
            "over_budget": n_tokens > budget.tokens,
            "text": "".join(rendered[turn][0] for turn in turns),
            "loss_spans": [
                {"start": offset + rendered[turn][1], "end": offset + rendered[turn][2]}
                for turn, offset in zip(turns, offsets)
                if turn in new_turns and roles[turn] == ASSISTANT
            ],
        }


def format_conversations(
    turns: DataFrame,
    ranks_path: str,
    budget: WindowBudget = WindowBudget(),
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Format turns (``conv_id``, ``turn``, ``role``, ``text``) into one row per training window.

    A window's ``text`` contains its ``repeated_turns`` followed by its ``new_turns``, which start
    at position ``first_turn`` in the conversation. ``loss_spans`` are code point offsets, and
    ``n_tokens`` is the token count using the given rank file. Turns are never truncated: one that
    does not fit gets its own window, after the system turn, flagged as ``over_budget``.

    Null roles and texts are treated as empty, rows with a null ``conv_id`` form one conversation,
    and rows with a null ``turn`` sort last. Ties are broken by role and text prefix, and duplicate
    rows count as separate turns. Other columns are ignored, and empty input produces no windows.
    """
    codec = WorkerCached(turns.sparkSession, load_codec(ranks_path))
    schema = to_arrow_schema(StructType.fromDDL(WINDOW_SCHEMA))

    def format_sections(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sections in iter_group_batches(
            iter_row_chunks(batches, "text"), ["conv_id", "section"]
        ):
            rows = batch.to_pylist()
            rendered = [template.render(row["role"], row["text"]) for row in rows]
            encoded = codec.value.encode(pa.array(text for text, _, _ in rendered))
            token_counts = encoded["n_tokens"].to_pylist()
            section_windows = (
                _build_windows(
                    rows[section], rendered[section], token_counts[section], budget
                )
                for section in sections
            )
            yield pa.RecordBatch.from_pylist(
                [row for windows in section_windows for row in windows], schema
            )

    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    text_cols = [sanitize_text(name).alias(name) for name in ("role", "text")]
    # Wrap the id in a struct to get a null-safe join key.
    turns = turns.select(F.struct(conv_id).alias("conversation"), "turn", *text_cols)
    return (
        _assign_sections(turns, budget)
        .select("conversation.conv_id", "section", "reason", "turn", "role", "text")
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "reason", *_turn_order())
        .mapInArrow(format_sections, WINDOW_SCHEMA)
    )


def digest_windows(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the windows and compute checksums of each conversation's turns and loss span text.

    Partial SHA-256 digests cannot be combined, so a single task streams all of a conversation's
    windows through the hash, holding only a few megabytes in memory at a time.
    """
    schema = to_arrow_schema(StructType.fromDDL(DIGEST_SCHEMA))

    def digest_conversation(conv_id: int | None, conv_windows: Iterable[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = Counter()
        for window in conv_windows:
            text = window["text"]
            turns = template.parse(text)[window["repeated_turns"] :]
            span_texts = (
                text[span["start"] : span["end"]] for span in window["loss_spans"]
            )
            loss_text = "".join(map(template.unescape, span_texts))
            turns_hash.update(
                "".join(f"{role}\n{content}\n" for role, content in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            totals.update(
                n_turns=len(turns),
                loss_chars=len(loss_text),
                formatted_chars=len(text),
                n_windows=1,
            )
        digests = {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        return {"conv_id": conv_id, **totals, **digests}

    def digest_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in iter_row_chunks(batches, "text")
            for row in batch.to_pylist()
        )
        digests = (
            digest_conversation(*group)
            for group in groupby(rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(digests, CHUNK_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    sorted_windows = windows.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return sorted_windows.mapInArrow(digest_partition, DIGEST_SCHEMA)
