"""Helpers for processing Arrow batches as NumPy arrays, in chunks that limit task memory usage."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, starmap
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Intermediate arrays take roughly 20 times as much memory as the input text.
CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 512
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to two chunks' worth of bytes, unless the session already sets a limit.

    Several copies of each batch are held off-heap, and that memory is rarely released.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(2 * CHUNK_BYTES))


class WorkerCached:
    """A broadcast object of bounded size, deserialized once per Python worker and then reused.

    Anything the object caches is therefore shared by all tasks on that worker.
    """

    def __init__(self, spark: SparkSession, value: Any):
        use_small_batches(spark)
        self._shared = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Any:
        cache = self._shared.value
        if "packed" in cache:
            cache["value"] = cloudpickle.loads(cache.pop("packed"))
        return cache["value"]


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _iter_chunk_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().clip(CHUNK_BYTES // CHUNK_ROWS)
    )
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // CHUNK_BYTES, prepend=-1)
    )
    yield from pairwise([*starts.tolist(), len(texts)])
    # Workers are reused across tasks and would otherwise retain freed memory that the JVM needs.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_text_chunks(arrays: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield texts in order, in chunks of about 1 MB. Individual texts are never split."""
    for texts in arrays:
        yield from (texts[start:end] for start, end in _iter_chunk_bounds(texts))


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch], column: str | int
) -> Iterator[pa.RecordBatch]:
    """Yield rows in order, in chunks that hold about 1 MB of ``column`` data."""
    for batch in batches:
        yield from (
            batch[start:end] for start, end in _iter_chunk_bounds(batch[column])
        )


def iter_group_batches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rebatch sorted rows on group boundaries, yielding each batch with one slice per group.

    Groups are buffered in memory, so their size must be bounded.
    """
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        codes = [
            rows[key].dictionary_encode(null_encoding="encode").indices for key in keys
        ]
        starts = [0, *(np.flatnonzero(np.diff(codes).any(axis=0)) + 1).tolist()]
        if starts[-1]:
            yield rows[: starts[-1]], list(starmap(slice, pairwise(starts)))
        pending = [rows[starts[-1] :]]
    yield from ((rows, [slice(0, len(rows))]) for rows in pending if len(rows))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array; the zero-copy inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_object_array(values: pa.Array) -> np.ndarray:
    """Bulk-convert Arrow strings or bytes to a NumPy array of Python objects."""
    return values.to_numpy(zero_copy_only=False)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flattened values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert lists to matrix rows, truncated or zero-padded to ``width`` (default: max length)."""
    sizes = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=width or 0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix[:, :width]


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    hashes = (hashes ^ (hashes >> 30)) * 0xBF58476D1CE4E5B9
    hashes = (hashes ^ (hashes >> 27)) * 0x94D049BB133111EB
    return hashes ^ (hashes >> 31)


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened tokens of a batch of texts, dictionary-encoded as ``codes`` into ``distinct``.

    Texts are split on ASCII whitespace (space and U+0009 to U+000D). ``owners`` holds the index
    of each token's source text, and ``counts`` holds the number of tokens per text.
    """

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        text_ids = pc.list_parent_indices(tokens).to_numpy()[non_empty]
        return cls(
            encoded.dictionary,
            codes[non_empty],
            text_ids,
            np.bincount(text_ids, minlength=len(texts)),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        vocab = to_object_array(self.distinct.cast(pa.large_binary()))
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        return vocab_hashes[self.codes]
