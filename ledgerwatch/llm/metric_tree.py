"""M-tree index for maximum inner product search over the integer vectors of one shard.

An extra coordinate maps a shard's vectors onto a sphere centered at the origin. Queries use zero
for that coordinate, so distance decreases as the inner product increases, and the triangle
inequality applies. The tree is a table of entries. Each belongs to a ``page`` and stores its
distance to the page's routing vector; a routing entry's ``radius`` covers its ``child`` page.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from ledgerwatch.llm.batches import to_matrix, sizes_to_offsets, matrix_to_list_array

ENTRY_SCHEMA = "page long, child long, vec_id long, vector array<long>, radius double, to_parent double"
LEAF_CAPACITY = 128
FAN_OUT = 32
NO_CHILD = -1
NO_SCORE = -np.iinfo(np.int64).max
# Slack on pruning bounds, relative to the vector norms and well above any rounding error.
TOLERANCE = 1e-6


def _squares(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> pa.Table:
    """Bulk-load a tree by sampling pivots from each page and assigning vectors to the nearest."""
    sq_norms = _squares(vectors)
    points = np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)])
    rng = np.random.default_rng(0)
    pages = [(np.arange(len(ids)), np.zeros(points.shape[1]))]
    entries = []
    for page, (members, parent) in enumerate(pages):
        children = np.full(len(members), NO_CHILD)
        radii = np.zeros(len(members))
        if len(members) > LEAF_CAPACITY:
            num_pivots = min(FAN_OUT, math.ceil(2 * len(members) / LEAF_CAPACITY))
            pivots = rng.choice(len(members), num_pivots, replace=False)
            scores = points[members] @ points[members[pivots]].T
            # Break ties randomly to spread duplicate vectors across pages.
            nearest = (
                scores >= scores.max(axis=1, keepdims=True) - 1e-12 * sq_norms.max()
            )
            labels = (nearest * (1 + rng.random(nearest.shape))).argmax(axis=1)
            labels[pivots] = np.arange(num_pivots)
            child_pages = [
                (members[labels == i], points[members[pivot]])
                for i, pivot in enumerate(pivots)
            ]
            radii = np.sqrt(
                [_squares(points[idx] - routing).max() for idx, routing in child_pages]
            )
            members, children = members[pivots], len(pages) + np.arange(num_pivots)
            pages.extend(child_pages)
        to_parent = np.sqrt(_squares(points[members] - parent))
        entries.append(
            (np.full(len(members), page), children, members, radii, to_parent)
        )
    page, child, members, radius, to_parent = map(np.concatenate, zip(*entries))
    columns = [
        page,
        child,
        ids[members],
        matrix_to_list_array(vectors[members]),
        radius,
        to_parent,
    ]
    return pa.table(columns, [column.split()[0] for column in ENTRY_SCHEMA.split(",")])


class TreeSearch:
    """Best-first search of one tree for a batch of queries.

    Each query has a priority queue of pages ordered by lower bound, and visits twice as many pages
    on each iteration. Queries that visit the same page share one matrix multiplication.
    ``products`` counts the inner products computed.
    """

    def __init__(
        self, tree: pa.Table, query_ids: np.ndarray, queries: pa.ChunkedArray, k: int
    ):
        tree = tree.sort_by("page")
        self._pages = sizes_to_offsets(np.bincount(tree["page"]))
        self._children, self._ids, self._radii, self._to_parent = (
            tree[name].to_numpy() for name in ("child", "vec_id", "radius", "to_parent")
        )
        vectors = to_matrix(tree["vector"])
        queries = to_matrix(queries, vectors.shape[1])
        max_sq_norm = _squares(vectors).max()
        query_sq_norms = _squares(queries)
        # Floating point is faster, and exact as long as every sum stays below 2 ** 53.
        dtype = (
            np.float64 if max_sq_norm * query_sq_norms.max() < 2.0**104 else np.int64
        )
        self._vectors = vectors.astype(dtype)
        self._queries = queries.astype(dtype)
        self._query_ids = query_ids
        self._offsets = query_sq_norms + max_sq_norm

        self._queue = np.full((len(queries), len(self._pages) - 1), np.inf)
        self._to_routing = np.zeros_like(self._queue)
        self._queue[:, 0], self._to_routing[:, 0] = 0, np.sqrt(query_sq_norms)
        self._reach = np.full(len(queries), np.inf)
        self._scores = np.full((len(queries), k), NO_SCORE)
        self._found = np.zeros_like(self._scores)
        self.products = 0

    def _distances(self, query_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._offsets[query_idx, None] - 2.0 * scores, 0))

    def _open(self, page: int, query_idx: np.ndarray) -> None:
        entries = np.arange(*self._pages[page : page + 2])
        lower_bounds = np.abs(
            self._to_routing[query_idx, page, None] - self._to_parent[entries]
        )
        in_range = lower_bounds - self._radii[entries] <= self._reach[query_idx, None]
        query_idx = query_idx[in_range.any(axis=1)]
        entries = entries[in_range.any(axis=0)]
        if not len(query_idx):
            return
        scores = (self._queries[query_idx] @ self._vectors[entries].T).astype(np.int64)
        self.products += scores.size
        if self._children[entries[0]] == NO_CHILD:
            self._offer(query_idx, self._ids[entries], scores)
        else:
            child_idx = np.ix_(query_idx, self._children[entries])
            self._to_routing[child_idx] = self._distances(query_idx, scores)
            self._queue[child_idx] = self._to_routing[child_idx] - self._radii[entries]

    def _offer(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        scores[self._query_ids[query_idx, None] == ids] = NO_SCORE
        can_improve = scores.max(axis=1) >= self._scores[query_idx, -1]
        query_idx = query_idx[can_improve]
        scores = scores[can_improve]
        ids = np.hstack([self._found[query_idx], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self._scores[query_idx], scores])
        top_k = np.lexsort((ids, -scores))[:, : self._scores.shape[1]]
        self._found[query_idx] = np.take_along_axis(ids, top_k, axis=1)
        self._scores[query_idx] = np.take_along_axis(scores, top_k, axis=1)
        kth_distance = self._distances(query_idx, self._scores[query_idx, -1:])[:, 0]
        self._reach[query_idx] = kth_distance + TOLERANCE * np.sqrt(
            self._offsets[query_idx]
        )

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, vector id and score of each top-k hit."""
        pages_per_step = 1
        while (self._queue < np.inf).any():
            selected = np.argpartition(self._queue, pages_per_step - 1, axis=1)[
                :, :pages_per_step
            ]
            query_idx, slots = np.nonzero(
                np.take_along_axis(self._queue, selected, axis=1) < np.inf
            )
            pages = selected[query_idx, slots]
            self._queue[query_idx, pages] = np.inf
            order = np.argsort(pages)
            unique_pages, starts = np.unique(pages[order], return_index=True)
            for page, page_queries in zip(
                unique_pages, np.split(query_idx[order], starts[1:])
            ):
                self._open(page, page_queries)
            self._queue[self._queue > self._reach[:, None]] = np.inf
            pages_per_step = min(2 * pages_per_step, self._queue.shape[1])
        hits = self._scores != NO_SCORE
        return np.nonzero(hits)[0], self._found[hits], self._scores[hits]
