"""Multi-source shortest paths: find each node's nearest source, with no limit on distance.

A distributed breadth-first search needs one shuffle per hop. Instead, this module partitions the
graph into connected subgraphs, which tasks search exhaustively in each iteration. A path therefore
needs one iteration per subgraph it crosses rather than one per hop. Most components fit in a single
subgraph. The partitioning affects only the number of iterations, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.components import (
    BATCHES_PER_CHUNK,
    symmetrize_edges,
    connected_components,
)
from ledgerwatch.operators.frames import union_all
from ledgerwatch.operators.joins import lookup
from ledgerwatch.operators.skew import min_hot_rows, sample_table
from ledgerwatch.session import register_pickle_by_value
from ledgerwatch.sources.scratch import materialize

# Target maximum subgraph size as a multiple of ``min_hot_rows``: one million nodes by default.
IN_TASK_FACTOR = 20
# Edges cut from an oversized subgraph for each subgraph it should split into. If it is still too
# large, the number of cuts grows by this same factor.
CUTS = 16

register_pickle_by_value(__name__)


def _partition_graph(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a subgraph ID (``piece``), omitting nodes isolated by edge cuts."""
    max_nodes = IN_TASK_FACTOR * min_hot_rows(edges)
    assignments, num_cuts = [], CUTS
    while True:
        nodes = connected_components(edges).toDF("node", "piece")
        oversized = materialize(
            nodes.groupBy("piece").count().filter(F.col("count") > max_nodes)
        )
        if oversized.isEmpty() or num_cuts > max_nodes / 4:
            return union_all([*assignments, nodes])
        assignments.append(lookup(nodes, oversized, "piece", "anti"))
        remaining_edges = edges.filter(
            F.pmod(F.xxhash64("node", "other"), F.lit(max_nodes)) >= num_cuts
        )
        edges = materialize(
            lookup(
                remaining_edges,
                lookup(nodes, oversized, "piece", "semi"),
                "node",
                "semi",
            )
        )
        num_cuts *= CUTS


def _relax_edges(
    src: np.ndarray, dst: np.ndarray, labels: np.ndarray, hop_cost: int
) -> None:
    """Relax edges one frontier at a time, updating ``labels`` in place until convergence."""
    dst = dst[np.argsort(src)]
    degrees = np.bincount(src, minlength=len(labels))
    end_offsets = np.cumsum(degrees)
    frontier = np.flatnonzero(labels < np.iinfo(np.int64).max)
    while len(frontier):
        counts = degrees[frontier]
        shifts = (end_offsets[frontier] - counts.cumsum()).repeat(counts)
        neighbours = dst[np.arange(len(shifts)) + shifts]
        candidate_labels = labels[frontier].repeat(counts) + hop_cost
        frontier = np.unique(neighbours[candidate_labels < labels[neighbours]])
        np.minimum.at(labels, neighbours, candidate_labels)


def _search_shortest_paths(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Per chunk, yield the best distance and source of nodes reachable from any with ``hops``."""
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        edges = pa.concat_batches(chunk)
        nodes = pa.concat_arrays([edges["node"], edges["other"]]).dictionary_encode()
        src, dst = nodes.indices.to_numpy().reshape(2, -1)
        is_frontier = edges["hops"].is_valid().to_numpy(zero_copy_only=False)
        frontier_edges = edges.filter(is_frontier)
        sources = frontier_edges["source"].unique().sort()
        # Encode each path as an integer label that sorts by hop count, then by source.
        hop_cost = len(sources) + 1
        labels = np.full(len(nodes.dictionary), np.iinfo(np.int64).max)
        source_ranks = pc.index_in(frontier_edges["source"], sources).to_numpy()
        labels[src[is_frontier]] = (
            frontier_edges["hops"].to_numpy() * hop_cost + source_ranks
        )
        _relax_edges(src, dst, labels, hop_cost)
        reached = np.flatnonzero(labels < np.iinfo(np.int64).max)
        hops, source_ranks = np.divmod(labels[reached], hop_cost)
        yield pa.record_batch(
            {
                "node": nodes.dictionary.take(reached),
                "hops": hops,
                "source": sources.take(source_ranks),
            }
        )


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its distance in ``hops`` for each reachable ``node``.

    Ties are broken by the lowest source ID. ``edges`` has the string columns ``node`` and
    ``other``, and ``sources`` has distinct ``node`` values. Both should be cheap to re-read.
    """
    directed_edges = lookup(symmetrize_edges(edges), _partition_graph(edges), "node")
    directed_edges = materialize(
        directed_edges.withColumn("piece", F.coalesce("piece", "node"))
    )
    sample = sample_table(directed_edges)
    best_paths = sources.selectExpr(
        "node", "0L AS hops", "node AS source", "true AS is_new"
    )
    while not (frontier := best_paths.filter("is_new").drop("is_new")).isEmpty():
        labelled_edges = lookup(directed_edges, frontier, "node", like=sample)
        active_subgraphs = materialize(
            labelled_edges.filter(F.isnotnull("hops")).select("piece").distinct()
        )
        new_paths = (
            lookup(labelled_edges, active_subgraphs, "piece", "semi", like=sample)
            .hint("rebalance", "piece")
            .sortWithinPartitions("piece")
            .mapInArrow(_search_shortest_paths, "node string, hops long, source string")
        )
        candidate_paths = union_all(
            [best_paths.withColumn("is_new", F.lit(False)), new_paths]
        ).fillna(True, "is_new")
        shortest = candidate_paths.groupBy("node").agg(
            F.expr("min(struct(hops, source, is_new)) AS way")
        )
        best_paths = materialize(shortest.select("node", "way.*"))
    return best_paths.select("node", "source", "hops")
