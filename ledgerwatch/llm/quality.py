"""Score text quality with a k-nearest-neighbours (k-NN) model over labelled documents.

Each text is a bag of hashed terms covering words, word shapes and repetition. Latent semantic
analysis (LSA) reduces a bounded sample of labelled texts to low-dimensional vectors, which are
broadcast. Documents are compared with all of them in batches, so scoring takes a single scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.batches import (
    WorkerCached,
    TokenizedTexts,
    to_matrix,
    flatten_bytes,
    matrix_to_list_array,
    mix_hashes,
    iter_text_chunks,
    sanitize_text,
)
from ledgerwatch.llm.grouping import sample_by_hash
from ledgerwatch.sources.scratch import materialize

# Number of buckets per feature group.
WORD_TERMS = 384
SHAPE_TERMS = 256
REPEAT_TERMS = 4
LENGTH_TERMS = 16
NUM_TERMS = WORD_TERMS + SHAPE_TERMS + REPEAT_TERMS + LENGTH_TERMS
# Quantizing unit vectors at this scale makes their dot products exact in float32, so a score does
# not depend on the other texts in its batch.
QUANTIZATION_SCALE = 2048


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash each word's case, character type, trailing punctuation and log-scaled length."""
    data, offsets = flatten_bytes(words)
    is_punctuation = np.array(
        [byte < 128 and not chr(byte).isalnum() for byte in range(256)]
    )
    shapes = np.log2(np.diff(offsets).clip(1, 32)).astype(np.uint64)
    if len(data):
        last_bytes = data[offsets[1:] - 1]
        shapes = shapes << 8 | last_bytes * is_punctuation[last_bytes]
    for predicate in (
        pc.utf8_is_upper,
        pc.utf8_is_lower,
        pc.utf8_is_alpha,
        pc.utf8_is_numeric,
    ):
        shapes = shapes << 1 | predicate(words).to_numpy(zero_copy_only=False)
    return mix_hashes(shapes)


def term_vectors(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's term frequencies, normalized per feature group."""
    words = TokenizedTexts.of(texts)
    hashes = words.hashes()
    text_word_keys = words.owners << 32 | words.codes

    # Flag words that repeat the previous word or end a trigram already seen in the same text.
    trigram_hashes = mix_hashes(text_word_keys.view(np.uint64))
    for lag in (1, 2):
        same_text = words.owners[lag:] == words.owners[:-lag]
        trigram_hashes[lag:] += hashes[:-lag] * (2 * lag + 1) * same_text
    repeat_flags = np.ones(len(text_word_keys), np.int64)
    repeat_flags[np.unique(trigram_hashes, return_index=True)[1]] = 0
    repeat_flags[1:] += 2 * (text_word_keys[1:] == text_word_keys[:-1])

    def term_frequencies(terms: np.ndarray, num_buckets: int) -> np.ndarray:
        indices = words.owners * num_buckets + (terms % num_buckets).astype(np.int64)
        counts = np.bincount(indices, minlength=len(texts) * num_buckets).reshape(
            -1, num_buckets
        )
        return counts / np.maximum(words.counts, 1)[:, None]

    log_lengths = np.log2(np.maximum(words.counts, 0.5)).clip(max=LENGTH_TERMS - 1)
    length_features = (
        np.maximum(0, 1 - np.abs(log_lengths[:, None] - np.arange(LENGTH_TERMS)))
        / LENGTH_TERMS
    )
    feature_groups = [
        term_frequencies(hashes, WORD_TERMS),
        term_frequencies(_hash_word_shapes(words.distinct)[words.codes], SHAPE_TERMS),
        term_frequencies(repeat_flags, REPEAT_TERMS),
        length_features,
    ]
    return np.sqrt(np.hstack(feature_groups), dtype=np.float32)


def _project_to_latent(terms: np.ndarray, projection: np.ndarray) -> np.ndarray:
    vectors = terms @ projection
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        np.round(QUANTIZATION_SCALE * vectors / np.maximum(norms, 1e-12))
        / QUANTIZATION_SCALE
    ).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """An LSA projection and the labelled latent vectors used for k-NN scoring."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def score(self, texts: pa.Array) -> np.ndarray:
        terms = term_vectors(texts)
        scores = np.full(len(texts), 0.5)
        if k := min(self.neighbours, len(self.labels)):
            cosines = _project_to_latent(terms, self.projection) @ self.vectors.T
            cutoffs = np.partition(cosines, -k, axis=1)[:, -k].clip(
                1 / QUANTIZATION_SCALE
            )
            rows, neighbour_indices = np.divmod(
                np.flatnonzero(cosines >= cutoffs[:, None]), len(self.labels)
            )
            weights = cosines[rows, neighbour_indices]
            total_weights = np.bincount(rows, weights, len(texts))
            weighted_votes = np.bincount(
                rows, weights * self.labels[neighbour_indices], len(texts)
            )
            np.divide(
                weighted_votes, total_weights, out=scores, where=total_weights > 0
            )
        return scores * terms.any(axis=1)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 6000,
    num_components: int = 32,
    num_neighbours: int = 9,
) -> QualityModel:
    """Fit a quality model on at most ``max_labelled`` labelled documents, sampled by id hash.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Label rows are ignored if they
    contain a null or their document is missing or has no words. Duplicate labels for an id are
    averaged, and if an id has several texts the lexicographically greatest is used.
    """
    mean_labels = materialize(
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = sample_by_hash(
        mean_labels, "doc_id", max_labelled, mean_labels.count()
    )

    @F.arrow_udf("array<float>")
    def vectorize(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            matrix_to_list_array(term_vectors(texts))
            for texts in iter_text_chunks(arrays)
        )

    sample = (
        docs.select("doc_id", sanitize_text("text").alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select("doc_id", "label", vectorize("text").alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    terms = to_matrix(sample["terms"], NUM_TERMS)
    train_labels = sample["label"].to_numpy()[terms.any(axis=1)]
    terms = terms[terms.any(axis=1)]
    idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
    _, eigenvectors = np.linalg.eigh((terms.T @ terms) * np.outer(idf, idf))
    projection = idf[:, None] * eigenvectors[:, -num_components:]
    return QualityModel(
        projection, _project_to_latent(terms, projection), train_labels, num_neighbours
    )


def score_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add ``output_col`` with the nearest neighbours' mean label, weighted by cosine similarity.

    Only ``text`` is used, without truncation. All neighbours tied at the k-th rank are included.
    Texts that are null or have no words score 0, and texts with no similar labelled text score 0.5.
    All rows (including duplicates) and columns are preserved, except that an existing
    ``output_col`` is replaced.
    """
    cached_model = WorkerCached(docs.sparkSession, model)

    @F.arrow_udf("double")
    def score(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(cached_model.value.score(texts))
            for texts in iter_text_chunks(arrays)
        )

    return docs.withColumn(output_col, score(sanitize_text("text")))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, that score at least ``min_score`` in :func:`score_quality`."""
    scored = score_quality(docs.select("text", F.struct("*").alias("row")), model)
    return scored.filter(F.col("score") >= min_score).select("row.*")
