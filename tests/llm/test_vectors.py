"""Tests for exact top-k search and near-duplicate detection against brute-force results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from ledgerwatch.llm import embedding_duplicates, queries
from ledgerwatch.llm.batches import BATCH_BYTES_SETTING
from ledgerwatch.llm.embedding_duplicates import PivotIndex, find_near_duplicate_vectors
from ledgerwatch.llm.metric_tree import TreeSearch, build_tree
from ledgerwatch.llm.top_k import ForestIndex, quantize
from tests.llm.support import (
    VECTORS_SCHEMA,
    assert_matches_reference_sql,
    reference_components,
    table,
)
from tests.support import assert_rows

INVALID_VECTORS = [
    (20, None),
    (21, [1.0, None]),
    (22, [float("nan"), 1.0]),
    (23, [float("-inf"), 1.0]),
]


def generate_clustered_vectors(count: int, scale: int) -> np.ndarray:
    """Generate clustered integer vectors with varying norms, a third of them identical."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, 8))[rng.integers(40, size=count)]
    vectors += rng.normal(0, 0.05, (count, 8))
    vectors[::3] = vectors[0]
    return (vectors * scale).astype(np.int64)


def brute_force_top_k(
    vectors: np.ndarray, query_id: int, k: int
) -> list[tuple[int, int]]:
    scores = (vectors @ vectors[query_id]).tolist()
    order = sorted(
        (n for n in range(len(vectors)) if n != query_id), key=lambda n: (-scores[n], n)
    )
    return [(n, scores[n]) for n in order[:k]]


@pytest.mark.parametrize("scale", [3, 1000, 10**8])
def test_tree_search_finds_top_k_and_prunes_most_dot_products(scale):
    vectors = generate_clustered_vectors(6000, scale)
    query_ids = np.arange(0, 6000, 100)
    tree = build_tree(np.arange(len(vectors)), vectors)
    search = TreeSearch(tree, query_ids, pa.array(vectors[query_ids].tolist()), 10)
    expected = [
        (n, *hit)
        for n, query_id in enumerate(query_ids)
        for hit in brute_force_top_k(vectors, query_id, 10)
    ]
    assert list(zip(*search.run())) == expected
    assert search.products < len(vectors) * len(query_ids) / 2


def test_search_matches_brute_force_across_shards_blocks_and_batches(spark):
    session = spark.newSession()
    vectors = generate_clustered_vectors(1500, 1000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BATCH_BYTES_SETTING, "4000")
    df = table(session, "vec_id long, vector array<long>", enumerate(vectors.tolist()))
    result_df = ForestIndex.build(df, shard_rows=400).search(
        df.filter("vec_id % 20 = 0"), 5, 30
    )
    hits = {
        query_id: brute_force_top_k(vectors, query_id, 5)
        for query_id in range(0, 1500, 20)
    }
    assert_rows(
        result_df,
        [(q, rank, *hit) for q in hits for rank, hit in enumerate(hits[q], 1)],
    )


def test_search_handles_edge_case_rows(spark):
    rows = [(0, [1.0, 1.0])] * 2 + [(1, [0.5, -0.0001])] * 2
    rows += [(2, [0.0, 0.0]), (3, []), (4, [-1.0])]
    rows += [*INVALID_VECTORS, (None, [9.0, 9.0]), (24, [1e30, 0.0]), (5, [1.0] * 5000)]
    vectors_df = quantize(
        table(spark, f"{VECTORS_SCHEMA}, vector int", [(*row, 1) for row in rows])
    )
    hits = [(5, 2 << 20), (1, 511 << 10), (1, 511 << 10), (2, 0), (3, 0), (4, -1 << 20)]
    index = ForestIndex.build(vectors_df)
    result_df = index.search(vectors_df.filter("vec_id IN (0, 21)"), 10)
    assert_rows(result_df, [(0, rank, *hit) for rank, hit in enumerate(hits, 1)])
    assert_rows(index.search(vectors_df.limit(0), 10), [])
    assert_rows(ForestIndex.build(vectors_df.limit(0)).search(vectors_df, 10), [])


def test_sample_search_matches_reference_sql(spark):
    assert_matches_reference_sql(spark, queries.nearest_vectors, "sf0.1")


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_no_false_positives_and_high_recall_near_threshold_and_in_large_cluster(
    strained,
):
    rng = np.random.default_rng(0)
    originals = normalize(rng.normal(size=(1500, 64)))
    above_threshold = rotate_vectors(originals[:500], 0.9501, rng)
    below_threshold = rotate_vectors(originals[500:700], 0.9499, rng)
    cluster = rotate_vectors(originals[[1000] * 1000], 0.976, rng)
    vectors = np.vstack(
        [originals, above_threshold, below_threshold, cluster, cluster[:50]]
    ).astype(np.float32)
    unit_vectors = normalize(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )

    df = table(strained, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    result = find_near_duplicate_vectors(df, index=PivotIndex(chunk_rows=200)).toArrow()
    result = result.sort_by("vec_id")
    link_counts = result["n_links"].to_numpy()
    components = result["component_id"].to_numpy()
    assert (link_counts <= adjacency.sum(axis=1)).all()
    for subset in (slice(1500, 2000), slice(2200, None)):
        assert link_counts[subset].sum() >= 0.95 * adjacency[subset].sum()
    expected_components = reference_components(
        range(len(vectors)), zip(*np.nonzero(np.triu(adjacency)))
    )
    assert components.tolist() == [
        expected_components[n] if link_counts[n] else n for n in expected_components
    ]


def assert_all_links_are_found(
    spark, vectors: np.ndarray, threshold: float, chunk_rows: int
):
    vectors = vectors.astype(np.float32)
    unit_vectors = normalize(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(vectors), dtype=bool
    )
    expected_components = reference_components(
        range(len(vectors)), zip(*np.nonzero(np.triu(adjacency)))
    )

    df = table(
        spark,
        VECTORS_SCHEMA,
        enumerate(np.trim_zeros(row, "b").tolist() for row in vectors),
    )
    result = find_near_duplicate_vectors(
        df, threshold, PivotIndex(chunk_rows=chunk_rows)
    ).toArrow()
    result = result.sort_by("vec_id")
    assert result["n_links"].to_numpy().sum() == adjacency.sum() > 0
    assert result["n_links"].to_pylist() == adjacency.sum(axis=1).tolist()
    assert result["component_id"].to_pylist() == list(expected_components.values())


def test_finds_all_links_in_dense_cluster_with_thousands_of_pivots(
    strained, monkeypatch
):
    rng = np.random.default_rng(0)
    cluster = rotate_vectors(
        normalize(rng.normal(size=(1, 64)))[[0] * 6000], np.sqrt(0.6), rng
    )
    # Simulate the number of pivots this cluster would have in a table with millions of rows.
    originals = cluster[:1000]
    pivots = cluster[1000:].astype(np.float32)
    monkeypatch.setattr(embedding_duplicates, "_choose_pivots", lambda *_: pivots)
    neighbors = [rotate_vectors(originals, cosine, rng) for cosine in (0.9501, 0.9499)]
    assert_all_links_are_found(strained, np.vstack([originals, *neighbors]), 0.95, 200)


@pytest.mark.parametrize("threshold", [0.61, 0.95])
def test_counts_each_link_once_with_ties_and_lists_spanning_chunks(strained, threshold):
    lattice = np.random.default_rng(0).integers(-3, 4, (1500, 4))
    assert_all_links_are_found(
        strained, lattice[lattice.any(axis=1)], threshold + 1e-9, 20
    )


def test_near_duplicate_detection_handles_edge_case_rows(spark):
    rows = [(1, [1.0, 0.0])] * 2 + [(2, [3e38]), (None, [1.0, 0.01])]
    rows.append((3, [0.0, 1.0] + [0.0] * 5000))
    invalid_rows = [*INVALID_VECTORS, (24, [0.0, 0.0]), (25, [0.0, 0.0]), (26, [])]
    df = table(
        spark,
        f"{VECTORS_SCHEMA}, fingerprint int",
        [(*row, 1) for row in rows + invalid_rows],
    )
    expected_valid = [(1, 3, 1, True)] * 2 + [
        (2, 3, 1, False),
        (None, 3, 1, False),
        (3, 0, 3, True),
    ]
    assert_rows(
        find_near_duplicate_vectors(df),
        expected_valid + [(n, 0, n, True) for n, _ in invalid_rows],
    )
    assert_rows(find_near_duplicate_vectors(table(spark, VECTORS_SCHEMA)), [])
