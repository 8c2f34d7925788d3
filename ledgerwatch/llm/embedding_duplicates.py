"""Near-duplicate embedding search using inverted lists, with no false positives or negatives.

Each distinct vector is indexed in the list of its nearest pivot. If two linked (similar) vectors
are in different lists, the boundary between the two pivots separates them, so one of them lies
within half the maximum link distance of it. Each vector therefore probes its own list and every
list whose boundary is within that radius, with no cap on the number of probes, and is compared in
double precision with the vectors indexed there. Lists are packed into chunks and split into tiles,
which return link counts and component labels rather than pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.batches import (
    WorkerCached,
    to_list_array,
    to_matrix,
    sizes_to_offsets,
    iter_group_batches,
)
from ledgerwatch.llm.grouping import (
    sample_by_hash,
    with_component_min,
    repartition_by_tile,
    with_link_counts,
)
from ledgerwatch.operators.components import min_component_labels
from ledgerwatch.sources.scratch import materialize

Batches = Iterator[pa.RecordBatch]

TILE_KEY = ["chunk", "part"]
ASSIGN_BATCH_SIZE = 128
INDEX_BATCH_SIZE = 256
PROBE_BATCH_SIZE = 4096
# Approximate limits on vector elements per chunk, and on probes per indexed row in a tile.
CHUNK_VALUES = 1 << 21
PROBES_PER_INDEXED_ROW = 4
# Dot products of unit vectors quantized to this step are exact, so all tasks agree on which lists
# a vector probes.
QUANTIZATION_STEP = 2.0**-24


@dataclass(frozen=True)
class PivotIndex:
    """Index tuning parameters. They affect the cost of the search, but never its result.

    Attributes:
        max_pivots: cap on the pivot candidate sample size, which is about 4 * sqrt(n) for n rows.
        chunk_rows: cap on the rows per chunk of lists, which is about 32 * sqrt(n) for n rows.
    """

    max_pivots: int = 16_384
    chunk_rows: int = 32_768


class _InvertedLists:
    """Assigns each vector to an inverted list and selects the lists it probes."""

    def __init__(self, pivots: np.ndarray, threshold: float):
        self._width = pivots.shape[1]
        self._pivots = self._on_grid(pivots)
        self._squares = np.square(self._pivots).sum(axis=1)
        # Probe radius: half the maximum link distance, plus a margin for quantization error.
        self._reach = (
            math.sqrt(max(1 - threshold, 0) / 2)
            + math.sqrt(self._width) * QUANTIZATION_STEP
        )

    def _on_grid(self, unit_vectors: np.ndarray) -> np.ndarray:
        points = np.zeros((len(unit_vectors), self._width))
        points[:, : unit_vectors.shape[1]] = unit_vectors[:, : self._width]
        return np.rint(points / QUANTIZATION_STEP) * QUANTIZATION_STEP

    def homes(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (self._on_grid(unit_vectors) @ self._pivots.T).argmax(axis=1)

    def visits(
        self,
        unit_vectors: np.ndarray,
        list_ids: np.ndarray,
        candidate_lists: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        """Return a per-vector mask of ``candidate_lists`` whose boundary is within the probe radius."""
        points = self._on_grid(unit_vectors)
        assigned_pivots = self._pivots[list_ids]
        candidate_pivots = self._pivots[candidate_lists]
        margins = (points * assigned_pivots).sum(
            axis=1, keepdims=True
        ) - points @ candidate_pivots.T
        pivot_distances = np.sqrt(
            self._squares[list_ids, None]
            + self._squares[candidate_lists]
            - 2 * assigned_pivots @ candidate_pivots.T
        )
        return margins <= self._reach * pivot_distances


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = to_matrix(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    # Sum sequentially so that zero-padding a short vector cannot change the rounding.
    return matrix / np.sqrt(np.square(matrix).cumsum(axis=1)[:, -1:])


def _choose_pivots(
    vectors: DataFrame, threshold: float, index: PivotIndex
) -> np.ndarray:
    """Sample well-separated pivots. Multiple pivots in one cluster would split it across lists."""
    n_rows = vectors.count()
    sample_size = min(index.max_pivots, math.ceil(4 * math.sqrt(n_rows)))
    sample = _normalize_vectors(
        sample_by_hash(vectors, "fingerprint", sample_size, n_rows).toArrow()["vector"]
    )
    sample, is_pivot = sample.astype(np.float32), np.ones(len(sample), bool)
    for i, pivot in enumerate(sample):
        if is_pivot[i]:
            is_pivot[i + 1 :] &= sample[i + 1 :] @ pivot < min(
                2 * threshold**2 - 1, 0.9
            )
    return sample[is_pivot]


def _with_nearest_pivot(vectors: DataFrame, inverted_lists: WorkerCached) -> DataFrame:
    """Add ``home``, the index of the nearest pivot, which is also the vector's list id."""

    @F.arrow_udf("long")
    def find_nearest_pivot(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for start in range(0, len(array), ASSIGN_BATCH_SIZE):
                unit_vectors = _normalize_vectors(
                    array[start : start + ASSIGN_BATCH_SIZE]
                )
                yield pa.array(inverted_lists.value.homes(unit_vectors))

    return vectors.withColumn("home", find_nearest_pivot("vector"))


def _with_chunks(
    assigned: DataFrame, inverted_lists: WorkerCached, sizes: np.ndarray, rows: int
) -> DataFrame:
    """Split the concatenated lists into chunks of about ``rows`` rows.

    Adds each vector's assigned ``chunk`` and, as ``visited``, the chunks it probes.
    """
    list_offsets = sizes_to_offsets(sizes)
    chunk_starts = np.arange(0, list_offsets[-1], rows)
    first_lists = np.searchsorted(list_offsets, chunk_starts, "right") - 1
    last_lists = (
        np.searchsorted(list_offsets, np.minimum(chunk_starts + rows, list_offsets[-1]))
        - 1
    )

    @F.arrow_udf("array<long>")
    def find_probed_chunks(
        columns: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for vectors, list_ids in columns:
            for start in range(0, len(vectors), ASSIGN_BATCH_SIZE):
                batch_slice = slice(start, start + ASSIGN_BATCH_SIZE)
                probe_mask = inverted_lists.value.visits(
                    _normalize_vectors(vectors[batch_slice]),
                    list_ids[batch_slice].to_numpy(),
                )
                chunk_mask = (
                    np.logical_or.reduceat(probe_mask, first_lists, axis=1)
                    | probe_mask[:, last_lists]
                )
                yield to_list_array(
                    np.nonzero(chunk_mask)[1], sizes_to_offsets(chunk_mask.sum(axis=1))
                )

    list_ranges = pa.table(
        {"home": np.arange(len(sizes)), "start": list_offsets[:-1], "size": sizes}
    )
    joined = assigned.join(
        F.broadcast(assigned.sparkSession.createDataFrame(list_ranges)), "home"
    )
    chunk = F.expr(f"(start + pmod(xxhash64(fingerprint), size)) div {rows}")
    new_cols = {"chunk": chunk, "visited": find_probed_chunks("vector", "home")}
    return joined.withColumns(new_cols).drop("start", "size")


def _assign_tiles(placed: DataFrame, probes_per_tile: int) -> DataFrame:
    """Salt each chunk's probes across as many tiles as needed; replicate its indexed rows to each."""
    probes = placed.withColumn("chunk", F.explode("visited")).withColumn(
        "guest", F.lit(True)
    )
    tile_counts = probes.groupBy("chunk").agg(
        F.ceil(F.count("*") / probes_per_tile).alias("parts")
    )
    part_ids_sql = "if(guest, array(pmod(xxhash64(chunk, fingerprint), parts)), sequence(0, parts - 1))"
    return (
        probes.unionByName(placed.withColumn("guest", F.lit(False)))
        .join(F.broadcast(tile_counts), "chunk")
        .withColumn("part", F.explode(F.expr(part_ids_sql)))
        .drop("visited", "parts")
    )


def _find_similar_pairs(
    rows: pa.RecordBatch, inverted_lists: _InvertedLists, threshold: float
) -> Iterator[np.ndarray]:
    """Yield a tile's similar pairs as row indices. Indexed rows must come first, sorted by list."""
    list_ids = rows["home"].to_numpy()
    n_indexed = rows["guest"].false_count
    ranks = pc.rank(rows["fingerprint"], tiebreaker="dense").to_numpy()
    indexed_vectors = _normalize_vectors(rows["vector"][:n_indexed])
    indexed_lists, starts, sizes = np.unique(
        list_ids[:n_indexed], return_index=True, return_counts=True
    )
    index_batches = [
        (column, np.arange(offset, min(offset + INDEX_BATCH_SIZE, end)))
        for column, (start, end) in enumerate(zip(starts, starts + sizes))
        for offset in range(start, end, INDEX_BATCH_SIZE)
    ]
    for start in range(n_indexed, len(rows), PROBE_BATCH_SIZE):
        probe_vectors = _normalize_vectors(
            rows["vector"][start : start + PROBE_BATCH_SIZE]
        )
        probe_mask = inverted_lists.visits(
            probe_vectors, list_ids[start : start + PROBE_BATCH_SIZE], indexed_lists
        )
        dim = min(probe_vectors.shape[1], indexed_vectors.shape[1])
        for column, right in index_batches:
            left = np.flatnonzero(probe_mask[:, column])
            is_similar = (
                probe_vectors[left, :dim] @ indexed_vectors[right, :dim].T >= threshold
            )
            if not is_similar.any():
                continue
            left_matched = is_similar.any(axis=1)
            right_matched = is_similar.any(axis=0)
            left = start + left[left_matched]
            right = right[right_matched]
            # Vectors that probe each other's lists match twice. Deduplicate by keeping the probe
            # with the smaller fingerprint.
            source_lists, inverse = np.unique(list_ids[left], return_inverse=True)
            is_mutual = inverted_lists.visits(
                indexed_vectors[right], list_ids[right], source_lists
            ).T[inverse]
            keep_mask = ~is_mutual | (ranks[left, None] < ranks[right])
            left_indices, right_indices = np.nonzero(
                is_similar[left_matched][:, right_matched] & keep_mask
            )
            yield np.stack([left[left_indices], right[right_indices]])


def _batch_pairs(pairs: Iterable[np.ndarray], min_size: int) -> Iterator[np.ndarray]:
    """Combine pairs into batches of at least ``min_size``. The last batch may be smaller."""
    buffer, count = [], 0
    for edges in pairs:
        buffer.append(edges)
        count += edges.shape[1]
        if count >= min_size:
            yield np.hstack(buffer)
            buffer, count = [], 0
    if count:
        yield np.hstack(buffer)


def _link_tiles(
    batches: Batches, inverted_lists: WorkerCached, threshold: float
) -> Batches:
    """Yield the linked row count and local component root of each linked vector in each tile."""
    for batch, tiles in iter_group_batches(batches, TILE_KEY):
        for rows in (batch[tile] for tile in tiles):
            copies = rows["copies"].to_numpy()
            link_counts = np.zeros(len(rows), int)
            labels = np.arange(len(rows))
            for edges in _batch_pairs(
                _find_similar_pairs(rows, inverted_lists.value, threshold), len(rows)
            ):
                np.add.at(link_counts, edges.ravel(), copies[edges[::-1].ravel()])
                labels = min_component_labels(labels[edges], len(rows))[labels]
            roots = rows["fingerprint"].take(labels)
            columns = {
                "fingerprint": rows["fingerprint"],
                "root": roots,
                "links": link_counts,
            }
            if link_counts.any():
                yield pa.record_batch(columns).filter(link_counts > 0)


def _find_links(
    distinct_vectors: DataFrame, threshold: float, index: PivotIndex
) -> DataFrame:
    pivots = _choose_pivots(distinct_vectors, threshold, index)
    inverted_lists = WorkerCached(
        distinct_vectors.sparkSession, _InvertedLists(pivots, threshold)
    )
    assigned = materialize(_with_nearest_pivot(distinct_vectors, inverted_lists))
    # The collect is bounded: it returns at most one row per pivot.
    list_stats = (
        assigned.groupBy("home").agg(F.count("*"), F.max(F.size("vector"))).collect()
    )
    sizes = np.zeros(len(pivots), np.int64)
    max_dim = 1
    for list_id, size, dim in list_stats:
        sizes[list_id], max_dim = size, max(max_dim, dim)
    chunk_rows = max(
        1, min(index.chunk_rows, CHUNK_VALUES // max_dim, 32 * math.isqrt(sizes.sum()))
    )
    chunked = materialize(_with_chunks(assigned, inverted_lists, sizes, chunk_rows))
    tiles = _assign_tiles(chunked, PROBES_PER_INDEXED_ROW * chunk_rows)
    return repartition_by_tile(tiles, TILE_KEY, "guest", "home").mapInArrow(
        lambda batches: _link_tiles(batches, inverted_lists, threshold),
        "fingerprint string, root string, links long",
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.95, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    ``n_links`` counts the other rows, including duplicates, whose ``embedding`` has a cosine
    similarity of at least ``threshold``. ``component_id`` is the minimum id in the row's connected
    component. Vectors that are null, empty or all zero, or contain a null or non-finite element,
    have no links; shorter vectors are zero-padded. Rows with a null id are linked as usual but
    never kept. Other columns are ignored, and empty input produces empty output.
    """
    is_valid = F.expr(
        "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )
    content_hash = F.concat_ws(
        " ", *(F.hex(F.xxhash64(F.lit(seed), "embedding")) for seed in (0, 1))
    )
    fallback_key = F.concat_ws(" ", F.lit("unusable"), "vec_id")
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.when(is_valid, content_hash).otherwise(fallback_key).alias("fingerprint"),
    )
    distinct_vectors = materialize(
        embeddings.filter(is_valid)
        .groupBy(content_hash.alias("fingerprint"), F.col("embedding").alias("vector"))
        .agg(F.count("*").alias("copies"))
    )
    links = materialize(_find_links(distinct_vectors, threshold, index))
    rows = with_component_min(
        with_link_counts(rows, distinct_vectors, links), links, "vec_id", "component_id"
    )
    return rows.withColumn("kept", F.expr("nvl(vec_id = component_id, false)"))
