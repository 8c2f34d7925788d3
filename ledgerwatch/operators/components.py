"""Distributed connected components for graphs of any size and topology.

Each iteration contracts every task's local subgraph into stars and keeps only the edges between
star centres. Centres are chosen by a hash that is reseeded per iteration, so even a long chain
shrinks by a constant factor each time and the iteration count is logarithmic in its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.joins import lookup
from ledgerwatch.session import register_pickle_by_value
from ledgerwatch.sources.scratch import materialize

# Number of Arrow batches a task processes at a time, which bounds its memory usage.
BATCHES_PER_CHUNK = 200

register_pickle_by_value(__name__)


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge between ``node`` and ``other`` in both directions."""
    both_directions = "struct(node, other), struct(other AS node, node AS other)"
    return edges.selectExpr(f"inline(array({both_directions}))")


def min_component_labels(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each zero-indexed node with the minimum node index in its connected component."""
    labels = np.arange(num_nodes)
    while ((endpoint_labels := labels[endpoints])[0] != endpoint_labels[1]).any():
        np.minimum.at(labels, endpoint_labels.max(axis=0), endpoint_labels.min(axis=0))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
    return labels


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        endpoints = chain(edges["node"].chunks, edges["other"].chunks)
        encoded = pa.concat_arrays(endpoints).dictionary_encode()
        codes = encoded.indices.to_numpy()
        ranks = np.empty(len(encoded.dictionary), np.int64)
        ranks[codes] = np.concatenate([edges["node_rank"], edges["other_rank"]])
        rank_order = np.argsort(ranks)
        nodes = encoded.dictionary.take(rank_order)
        centres = min_component_labels(
            np.argsort(rank_order)[codes].reshape(2, -1), len(nodes)
        )
        yield pa.record_batch({"node": nodes, "centre": nodes.take(centres)})


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by one representative node.

    ``edges`` is undirected and has the string columns ``node`` and ``other``.
    """
    levels = []
    while not levels or not edges.isEmpty():
        ranks = {
            f"{column}_rank": F.xxhash64(column, F.lit(len(levels)))
            for column in ("node", "other")
        }
        # Co-locate each node's edges in one partition, unless rebalancing splits it due to skew.
        directed_edges = (
            symmetrize_edges(edges).hint("rebalance", "node").withColumns(ranks)
        )
        stars = materialize(
            directed_edges.mapInArrow(_contract_to_stars, "node string, centre string")
        )
        min_rank_centre = F.min_by("centre", F.xxhash64("centre", F.lit(len(levels))))
        levels.append(
            materialize(stars.groupBy("node").agg(min_rank_centre.alias("component")))
        )
        centre_edges = stars.join(levels[-1], "node").filter("centre != component")
        edges = materialize(
            centre_edges.selectExpr("centre AS node", "component AS other").distinct()
        )
    components = levels.pop()
    for level in reversed(levels):
        merged = lookup(level, components.toDF("component", "merged"), "component")
        components = materialize(
            merged.selectExpr("node", "nvl(merged, component) AS component")
        )
    return components
