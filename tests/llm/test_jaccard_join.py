"""Test that the parity-sketch join finds the same components as a brute-force comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgerwatch.llm import queries
from ledgerwatch.llm.jaccard_join import (
    drop_near_duplicates,
    find_jaccard_components,
    count_jaccard_links,
)
from ledgerwatch.llm.parity_sketches import LinkVerifier, ShingleSets, Similarity
from tests.llm.support import (
    TEXTS_SCHEMA,
    assert_matches_reference_sql,
    reference_components,
    generate_words,
    table,
)
from tests.support import assert_rows


def shingles(text: str, width: int) -> set[tuple]:
    words = text.encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(
    texts: list[str], similarity: Similarity
) -> list[tuple[int, int]]:
    shingle_sets = [shingles(text, similarity.width) for text in texts]
    threshold_pct = 100 * similarity.threshold
    return [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= round(threshold_pct) * len(a | b)
    ]


def generate_near_duplicates() -> list[str]:
    """Generate variants above and below any threshold: star clusters, a chain, a shared prefix."""
    rng, texts = random.Random(1), []

    def apply_edits(words: list[str], num_edits: int) -> list[str]:
        words = list(words)
        for _ in range(num_edits):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = generate_words(
                rng.random(), rng.randrange(3)
            )
        return words

    for seed, length in enumerate([1, 3, 5, 9, 14, 22, 31, 45, 66, 97, 144, 400]):
        original = generate_words(seed, length)
        texts += [
            apply_edits(original, rng.randrange(2 + length // 20)) for _ in range(8)
        ]
    texts += [
        apply_edits(generate_words(50, 90), rng.randrange(1, 6)) for _ in range(120)
    ]
    texts += [
        generate_words(51, 400)[start : start + 100] for start in range(0, 300, 6)
    ]
    texts += [
        generate_words(52, 60) + generate_words(100 + n, n % 30) for n in range(60)
    ]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    "similarity", [Similarity(4, 0.85), Similarity(1, 0.5), Similarity(2, 1)]
)
def test_similar_sets_share_required_blocks_and_merge_into_one_component(similarity):
    texts = generate_near_duplicates()
    shingle_sets = ShingleSets.of(pa.array(texts), similarity.width)
    links = brute_force_similar_pairs(texts, similarity)
    assert shingle_sets.sizes.tolist() == [
        len(shingles(text, similarity.width)) for text in texts
    ]

    sketches = [[] for _ in texts]
    for doc_id, min_shared, blocks in zip(*similarity.sketch(shingle_sets)):
        sketches[doc_id].append((min_shared, set(blocks.as_py())))
    for left_id, right_id in links:
        pairs = [(a, b) for a in sketches[left_id] for b in sketches[right_id]]
        assert any(len(a[1] & b[1]) >= max(a[0], b[0], 1) for a, b in pairs)

    components = np.arange(len(texts))
    LinkVerifier(shingle_sets, similarity).merge_classes(components)
    assert dict(enumerate(components)) == reference_components(range(len(texts)), links)


def test_components_are_exact_when_candidate_groups_span_many_tiles(strained):
    texts = generate_near_duplicates()
    similarity = Similarity(5, 0.8)
    components = reference_components(
        range(len(texts)), brute_force_similar_pairs(texts, similarity)
    )
    actual = find_jaccard_components(
        table(strained, TEXTS_SCHEMA, enumerate(texts)), similarity, chunk_bytes=9000
    )
    assert_rows(
        actual,
        [(n, len(shingles(text, 5)), components[n]) for n, text in enumerate(texts)],
    )


def test_counts_each_link_once(spark):
    texts = [*generate_near_duplicates(), "", ""]
    similarity = Similarity(3, 0.7)
    links = brute_force_similar_pairs(texts, similarity)
    counts = Counter(chain(*links))
    components = reference_components(range(len(texts)), links)
    actual = count_jaccard_links(
        table(spark, TEXTS_SCHEMA, enumerate(texts)), similarity, chunk_bytes=20_000
    )
    assert_rows(
        actual.drop("n_shingles"), [(n, counts[n], components[n]) for n in components]
    )


WORDS = [f"w{number}" for number in range(200_000)]
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "b"),
    (3, " \t\n", None),
    (4, "Two\x0bWORDS", "c"),
    (5, " two words ", "d"),
    (5, " two words ", "d"),
    (None, "two  words", "e"),
    (None, "without an id", "f"),
    (6, "É\xa0a", "g"),
    (7, "é\xa0a", "h"),
    (8, " ".join(WORDS[:23]), "i"),
    (9, " ".join(WORDS[:20]), "exactly at the threshold"),
    (10, " ".join(WORDS[4:23]), "just below it"),
    (11, " ".join(WORDS), "j"),
    (12, " ".join(WORDS[:-9]), "k"),
    (12, "another text under the same id", "l"),
]


def test_assigns_components_to_edge_case_rows(spark):
    actual = find_jaccard_components(
        table(spark, f"{TEXTS_SCHEMA}, owner string", EDGE_CASE_ROWS),
        Similarity(4, 0.85),
    )
    shingle_counts = [0, 0, 0, 1, 1, 1, 1, 1, 1, 1, 20, 17, 16, 199_997, 199_988, 3]
    components = [1, 2, 3, 4, 4, 4, 4, None, 6, 7, 8, 8, 10, 11, 11, 12]
    assert_rows(
        actual, zip((row[0] for row in EDGE_CASE_ROWS), shingle_counts, components)
    )


def test_deduplication_keeps_one_row_per_component_with_all_columns(spark):
    deduplicated_df = drop_near_duplicates(
        table(spark, f"{TEXTS_SCHEMA}, row string", EDGE_CASE_ROWS), Similarity(4, 0.85)
    )
    assert_rows(
        deduplicated_df,
        [EDGE_CASE_ROWS[i] for i in (0, 1, 2, 3, 7, 8, 9, 10, 12, 13, 15)],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(drop_near_duplicates(table(spark, TEXTS_SCHEMA)), [])


def test_sample_corpus_matches_reference_sql(spark):
    assert_matches_reference_sql(spark, queries.similar_documents)
