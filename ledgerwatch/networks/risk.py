"""Propagate risk scores over the card-terminal graph with personalised PageRank.

The graph is bipartite, so even-step and odd-step scores never mix. Both are computed together,
which lets each step traverse the edges in one direction only. Each side's nodes are
hash-partitioned into blocks, whose edges are packed once and cached. A step shuffles only one array
of partial sums per pair of blocks.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.fraud.sequences import find_amount_probes
from ledgerwatch.functions.values import all_not_null
from ledgerwatch.networks.blocks import (
    BLOCK_SCHEMA,
    MESSAGE_SCHEMA,
    SCORES_SCHEMA,
    compute_node_scores,
    pack_block,
    compute_messages,
)
from ledgerwatch.operators.frames import count_occurrences
from ledgerwatch.operators.joins import flag_matched
from ledgerwatch.operators.skew import SLICES_PER_PARTITION, find_hot_keys, min_hot_rows
from ledgerwatch.session import run_in_parallel
from ledgerwatch.sources.scratch import materialize
from ledgerwatch.sources.warehouse import Warehouse

# Steps between message checkpoints, which bounds recomputation after an executor is lost.
CHECKPOINT_INTERVAL = 6
# Spark cannot auto-coalesce a cached table's small partitions, so set their number explicitly.
EDGES_PER_PARTITION = 1_000_000
ENDPOINT_COLUMNS = ("card_num", "terminal")


def _find_hubs(edges: DataFrame, end: str) -> dict[str, int]:
    """Return the total edge weight of each of the few nodes with too many edges for one block."""
    if not (hot_keys := find_hot_keys(edges, [end])):
        return {}
    return dict(
        edges.filter(hot_keys.contain([end])).groupBy(end).sum("weight").collect()
    )


class _BipartiteSide:
    """One side of the bipartite graph, partitioned into blocks. Hubs are salted across blocks."""

    def __init__(
        self, edges: DataFrame, size: int, hubs: dict[str, dict], end: str, other: str
    ):
        num_blocks = size // (SLICES_PER_PARTITION * max(min_hot_rows(edges), 1)) + 1
        parallelism = edges.sparkSession.sparkContext.defaultParallelism
        self._partitions = min(
            num_blocks, max(parallelism, size // EDGES_PER_PARTITION)
        )

        def assign_block(column: str) -> Column:
            salted_hash = F.when(
                F.col(column).isin(list(hubs[column])), F.xxhash64(*ENDPOINT_COLUMNS)
            )
            return F.pmod(
                F.coalesce(salted_hash, F.xxhash64(column)), F.lit(num_blocks)
            )

        block_edges = edges.select(
            assign_block(end).alias("block"),
            assign_block(other).alias("other_block"),
            F.col(end).alias("node"),
            F.col(other).alias("other"),
            "weight",
            "base",
        )
        packed = (
            self._dealt(block_edges)
            .groupBy("block")
            .applyInArrow(
                lambda rows: pack_block(rows, num_blocks, hubs[end], hubs[other]),
                BLOCK_SCHEMA,
            )
        )
        self.blocks = self._dealt(materialize(packed)).persist()
        self.blocks.count()

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self._partitions, "block")

    def _with_mail(self, blocks: DataFrame, messages: DataFrame):
        return blocks.groupBy("block").cogroup(self._dealt(messages).groupBy("block"))

    def spread(self, messages: DataFrame | None, damping: float) -> DataFrame:
        """Aggregate incoming messages, if any, and split each node's score among its neighbours."""
        blocks = self.blocks.drop("names")
        if messages is None:
            grouped = blocks.groupBy("block")
            return grouped.applyInArrow(
                lambda block: compute_messages(block, None, damping), MESSAGE_SCHEMA
            )
        cogrouped = self._with_mail(blocks, messages)
        return cogrouped.applyInArrow(
            lambda block, incoming: compute_messages(block, incoming, damping),
            MESSAGE_SCHEMA,
        )

    def scores(self, messages: DataFrame, damping: float) -> DataFrame:
        """Compute each node's even- and odd-step scores, deduplicating a hub's identical rows."""
        cogrouped = self._with_mail(self.blocks, messages)
        node_scores = cogrouped.applyInArrow(
            lambda block, incoming: compute_node_scores(block, incoming, damping),
            SCORES_SCHEMA,
        )
        return node_scores.dropDuplicates(["node"])


def card_terminal_risk_spread(
    spark: SparkSession, data_dir: str, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score cards and terminals by their proximity to cards flagged for amount probing.

    The flagged cards are the seeds and share an initial score of 1. At each step, every node sends
    a ``damping`` fraction of its score along its edges, weighted by transaction count, and the rest
    teleports back to the seeds.
    """
    if steps < 2 or steps % 2:
        raise ValueError("the number of steps must be even and positive")
    transactions = Warehouse(spark, data_dir)["fact_transactions"]
    endpoint_pairs = transactions.filter(all_not_null(*ENDPOINT_COLUMNS)).select(
        *ENDPOINT_COLUMNS
    )
    edges, seed_cards = run_in_parallel(
        spark,
        [
            lambda: materialize(count_occurrences(endpoint_pairs, "weight")),
            lambda: materialize(
                find_amount_probes(transactions).select("card_num").distinct()
            ),
        ],
    )
    num_edges = edges.count()
    hubs = dict(
        zip(
            ENDPOINT_COLUMNS,
            run_in_parallel(
                spark,
                (partial(_find_hubs, edges, column) for column in ENDPOINT_COLUMNS),
            ),
        )
    )
    card_edges = flag_matched(edges, seed_cards, "card_num", "base")
    cards, terminals, num_seeds = run_in_parallel(
        spark,
        [
            lambda: _BipartiteSide(card_edges, num_edges, hubs, *ENDPOINT_COLUMNS),
            lambda: _BipartiteSide(
                edges.withColumn("base", F.lit(False)),
                num_edges,
                hubs,
                *reversed(ENDPOINT_COLUMNS),
            ),
            lambda: card_edges.filter("base").select("card_num").distinct().count(),
        ],
    )
    try:
        messages = None
        for step in range(2, steps, 2):
            messages = terminals.spread(cards.spread(messages, damping), damping)
            messages = (
                materialize(messages) if step % CHECKPOINT_INTERVAL == 0 else messages
            )
        messages = materialize(cards.spread(messages, damping))
        card_scores = cards.scores(terminals.spread(messages, damping), damping)
        # The final terminal scores are derived from the cards' last odd-step scores.
        terminal_scores = terminals.scores(messages, damping).select(
            F.lit("terminal"), "node", "odd"
        )
        scores = materialize(
            card_scores.select(F.lit("card"), "node", "even").union(terminal_scores)
        )
    finally:
        cards.blocks.unpersist()
        terminals.blocks.unpersist()
    node_scores = scores.toDF("node_kind", "node_id", "score")
    return node_scores.withColumn("score", F.col("score") / max(num_seeds, 1))
