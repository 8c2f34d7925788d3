"""Test that k-NN quality scores match a reference implementation and predict held-out labels."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from ledgerwatch.llm import queries
from ledgerwatch.llm.quality import (
    fit_quality,
    filter_by_quality,
    score_quality,
    term_vectors,
)
from tests.llm.support import TEXTS_SCHEMA, generate_words, table
from tests.support import assert_rows, sample_dir

LABELS_SCHEMA = "doc_id long, quality int"


def prose(seed: int, count: int = 200) -> str:
    return " ".join(generate_words(seed, count))


def junk(seed: int, count: int = 200) -> str:
    """Generate deliberately corrupted synthetic text."""
    return "!! ".join(generate_words(seed, count)).upper()


@pytest.fixture(scope="module")
def model(spark):
    docs = [(n, (junk, prose)[n % 2](n)) for n in range(60)]
    docs += [(0, junk(0)), (60, None), (None, "x")]
    labels = [(n, n % 2) for n in range(62)] + [(0, 0), (None, 1), (1, None)]
    return fit_quality(
        table(spark, TEXTS_SCHEMA, docs),
        table(spark, LABELS_SCHEMA, labels),
        max_labelled=50,
    )


def test_training_sample_respects_max_labelled(model):
    assert 49 <= len(model.labels) <= 50


def test_score_is_weighted_knn_vote_independent_of_batch(model):
    texts = pa.array(
        [f"{prose(100 + n, n)} {junk(n, 200 - n)}" for n in range(0, 200, 5)]
    )
    latent = term_vectors(texts) @ model.projection
    latent = (
        np.round(2048 * latent / np.linalg.norm(latent, axis=1, keepdims=True)) / 2048
    )
    scores = model.score(texts)
    for i, cosines in enumerate(latent @ model.vectors.T):
        is_neighbour = cosines >= sorted(cosines)[-model.neighbours]
        assert scores[i] == pytest.approx(
            np.average(model.labels, weights=cosines * is_neighbour)
        )
        assert scores[i] == model.score(texts[i : i + 1])[0]


def test_handles_edge_case_rows(spark, model):
    high_quality = [(None, prose(99), "a"), (1, prose(98), None), (1, prose(98), None)]
    low_quality = [
        (2, None, "b"),
        (3, "", "c"),
        (4, " \n", "d"),
        (5, prose(7) + junk(7, 200_000), "e"),
    ]
    docs = table(spark, f"{TEXTS_SCHEMA}, score string", high_quality + low_quality)
    expected = [
        (*row[:2], float(row in high_quality)) for row in high_quality + low_quality
    ]
    assert_rows(score_quality(docs, model), expected)
    assert_rows(filter_by_quality(docs, model), high_quality)
    assert_rows(filter_by_quality(table(spark, TEXTS_SCHEMA), model), [])
    assert model.score(pa.array([""])).tolist() == [0]


def test_non_empty_text_gets_neutral_score_without_labels(spark):
    docs = table(spark, TEXTS_SCHEMA, [(1, "some words"), (2, "")])
    scored_df = score_quality(docs, fit_quality(docs, table(spark, LABELS_SCHEMA)))
    assert_rows(scored_df.select("doc_id", "score"), [(1, 0.5), (2, 0.0)])


def test_predicts_held_out_labels_for_both_classes(spark):
    data_dir = sample_dir("sf0.1")
    labels = queries.read_table(spark, data_dir, "labels")
    rows = queries.quality_scores(spark, data_dir).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    for label in (0, 1):
        correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.quality == label
        ]
        assert np.mean(correct) > 0.98
