"""Byte-level BPE encoding and decoding in a single scan, without a shuffle.

Each task pre-tokenizes megabytes of text into pieces at once (see :mod:`splitting`), runs
vectorized BPE merges on the distinct pieces missing from the worker's cache, and gathers the ids
with array operations. Only the vocabulary is broadcast.

Ids are packed as little-endian unsigned 32-bit integers, the format that training data loaders
memory-map. Every input row produces one output row, regardless of its id or of duplicates. Null
text is treated as empty, long text is never truncated, and strings that look like special tokens
are encoded as ordinary text. Columns other than ``keep`` are ignored.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwatch.llm.batches import (
    WorkerCached,
    to_list_array,
    to_object_array,
    sizes_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    iter_row_chunks,
    sanitize_text,
)
from ledgerwatch.llm.pair_merging import (
    NOT_FOUND,
    hash_table_get,
    merge_pairs,
    create_hash_table,
    hash_table_put,
)
from ledgerwatch.llm.splitting import Splitter

TOKEN_ID_DTYPE = np.dtype("<u4")
ENCODED_SCHEMA = "n_tokens long, token_ids binary, token_ends array<int>"
DECODED_SCHEMA = "decoded binary"

# Each worker caches the ids of about this many recurring pieces before resetting its cache.
CACHED_PIECES = 100_000
# Vectorized merging takes one pass per merge, so longer pieces are merged individually.
SHORT_PIECE_BYTES = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a BPE rank file with one base64-encoded token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Codec:
    """Byte-level BPE encoder and decoder for Arrow arrays."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._splitter = Splitter.compile(leading_space=True, whole_numbers=True)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 2)), pa.large_binary()
        )
        self._sizes = (
            pc.binary_length(self._tokens).fill_null(0).to_numpy().astype(np.int32)
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pairs = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs = create_hash_table(len(pairs))
        hash_table_put(self._pairs, *np.array(pairs, np.int64).reshape(-1, 2).T)
        # A piece in the vocabulary encodes to a single token, even if merging would not produce it.
        ids = np.flatnonzero(self._sizes).astype(TOKEN_ID_DTYPE)
        merged = self._merge_short(self._tokens.take(ids))
        ids = ids[pc.binary_length(merged).to_numpy() > TOKEN_ID_DTYPE.itemsize]
        self._whole = self._tokens.take(ids), unflatten_bytes(
            ids, np.arange(len(ids) + 1) * TOKEN_ID_DTYPE.itemsize
        )
        self._cached_pieces, self._cached_ids = self._whole

    def _merge_short(self, pieces: pa.Array) -> pa.Array:
        """Return packed ids per piece. Each pass merges every active piece's lowest-rank pair."""
        data, offsets = flatten_bytes(pieces)
        ids = np.append(self._byte_ids[data], 0)
        is_piece_start = np.zeros(len(ids), bool)
        is_piece_start[offsets] = True
        # A merge candidate packs the pair's rank into the high bits and its left token's position
        # into the low bits, so the minimum is the next pair to merge.
        candidates = np.empty(len(ids), np.uint64)

        def update_candidates(left: np.ndarray) -> None:
            right = left + self._sizes[ids[left]]
            ranks = hash_table_get(self._pairs, ids[left] << 32 | ids[right])
            ranks[is_piece_start[right]] = NOT_FOUND
            candidates[left] = (ranks << 32 | left).view(np.uint64)

        positions = np.arange(len(data))
        update_candidates(positions)
        prev_positions = np.arange(-1, len(data))
        while len(positions):
            starts = np.flatnonzero(is_piece_start[positions])
            best = np.minimum.reduceat(candidates[positions], starts).view(np.int64)
            is_active = best >= 0
            left = best[is_active] & 0xFFFFFFFF
            ids[left + self._sizes[ids[left]]] = NOT_FOUND
            ids[left] = best[is_active] >> 32
            prev_positions[left + self._sizes[ids[left]]] = left
            update_candidates(
                np.concatenate([left, prev_positions[left[~is_piece_start[left]]]])
            )
            sizes = np.diff(starts, append=len(positions))
            positions = positions[
                np.repeat(is_active, sizes) & (ids[positions] != NOT_FOUND)
            ]
        is_token = ids[:-1] != NOT_FOUND
        return unflatten_bytes(
            ids[:-1][is_token].astype(TOKEN_ID_DTYPE),
            sizes_to_offsets(is_token)[offsets] * TOKEN_ID_DTYPE.itemsize,
        )

    def _merge_long(self, piece: bytes) -> bytes:
        parts = [piece[i : i + 1] for i in range(len(piece))]
        tokens = merge_pairs(parts, lambda left, right: self._ranks.get(left + right))
        return np.array(
            [self._ranks[token] for token in tokens], TOKEN_ID_DTYPE
        ).tobytes()

    def _merge(self, pieces: pa.Array, is_recurring: np.ndarray) -> pa.Array:
        """Return packed ids for distinct pieces. Merge cache misses; cache short recurring ones."""
        if len(self._cached_pieces) > CACHED_PIECES:
            self._cached_pieces, self._cached_ids = self._whole
        indices = (
            pc.index_in(pieces, self._cached_pieces)
            .fill_null(NOT_FOUND)
            .to_numpy()
            .copy()
        )
        is_long_miss = (indices == NOT_FOUND) & (
            pc.binary_length(pieces).to_numpy() > SHORT_PIECE_BYTES
        )
        is_short_miss = (indices == NOT_FOUND) & ~is_long_miss
        long_ids = pa.array(
            map(self._merge_long, to_object_array(pieces.filter(is_long_miss))),
            pieces.type,
        )
        short_ids = self._merge_short(pieces.filter(is_short_miss))
        ids = pa.concat_arrays([self._cached_ids, short_ids, long_ids])
        miss_positions = np.concatenate(
            [np.flatnonzero(is_short_miss), np.flatnonzero(is_long_miss)]
        )
        indices[miss_positions] = np.arange(len(self._cached_ids), len(ids))
        should_cache = is_short_miss & is_recurring
        self._cached_pieces = pa.concat_arrays(
            [self._cached_pieces, pieces.filter(should_cache)]
        )
        self._cached_ids = pa.concat_arrays(
            [self._cached_ids, ids.take(indices[should_cache])]
        )
        return ids.take(indices)

    def _packed_ids(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_bytes(texts)
        piece_offsets, _ = self._splitter.split(data, text_offsets)
        pieces = unflatten_bytes(data, piece_offsets).dictionary_encode()
        merged = self._merge(
            pieces.dictionary, np.bincount(pieces.indices.to_numpy()) > 1
        )
        packed, packed_offsets = flatten_bytes(merged.take(pieces.indices))
        return unflatten_bytes(
            packed, packed_offsets[np.searchsorted(piece_offsets, text_offsets)]
        )

    def encode(self, texts: pa.Array) -> dict[str, pa.Array]:
        segment_batches, segment_offsets = self._splitter.stretches(texts)
        packed, packed_offsets = flatten_bytes(
            pa.concat_arrays(map(self._packed_ids, segment_batches))
        )
        packed_offsets, (_, text_offsets) = packed_offsets[
            segment_offsets
        ], flatten_bytes(texts)
        token_counts = np.diff(packed_offsets) // TOKEN_ID_DTYPE.itemsize
        token_ends = np.cumsum(self._sizes[packed.view(TOKEN_ID_DTYPE)], dtype=np.int32)
        token_ends -= np.repeat(text_offsets[:-1].astype(np.int32), token_counts)
        return {
            "n_tokens": pa.array(token_counts),
            "token_ids": unflatten_bytes(packed, packed_offsets).cast(pa.binary()),
            "token_ends": to_list_array(
                token_ends, packed_offsets // TOKEN_ID_DTYPE.itemsize
            ),
        }

    def decode(self, packed: pa.Array) -> dict[str, pa.Array]:
        is_valid = (
            pc.binary_length(packed).fill_null(1).to_numpy() % TOKEN_ID_DTYPE.itemsize
            == 0
        )
        data, offsets = flatten_bytes(pc.if_else(is_valid, packed, b""))
        ids = np.minimum(data.view(TOKEN_ID_DTYPE), len(self._tokens) - 1)
        offsets = offsets // TOKEN_ID_DTYPE.itemsize
        unknown_positions = np.flatnonzero(self._sizes.take(ids) == 0)
        is_valid[np.searchsorted(offsets, unknown_positions, side="right") - 1] = False
        text, token_offsets = flatten_bytes(self._tokens.take(ids))
        decoded = unflatten_bytes(text, token_offsets[offsets]).cast(pa.binary())
        return {"decoded": pc.if_else(is_valid, decoded, None)}

    def encode_and_decode(self, texts: pa.Array) -> dict[str, pa.Array]:
        encoded = self.encode(texts)
        return encoded | self.decode(encoded["token_ids"])


@lru_cache(2)
def load_codec(ranks_path: str) -> Codec:
    return Codec(read_ranks(ranks_path))


def _apply_codec(
    rows: DataFrame,
    ranks_path: str,
    keep: Sequence[str],
    input_col: Column,
    codec_fn: Callable,
    output_ddl: str,
) -> DataFrame:
    output_fields = StructType.fromDDL(output_ddl)
    keep = [name for name in keep if name.lower() not in output_fields.names]
    codec = WorkerCached(rows.sparkSession, load_codec(ranks_path))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_chunks(batches, len(keep)):
            results = codec_fn(codec.value, batch[len(keep)])
            yield pa.record_batch(dict(zip(keep, batch.columns)) | results)

    schema = StructType([*rows.select(*keep).schema, *output_fields])
    return rows.select(*keep, input_col).mapInArrow(process_batches, schema)


def encode(
    docs: DataFrame,
    ranks_path: str,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Tokenize each text, returning ``keep``, ``n_tokens``, packed ``token_ids`` and ``token_ends``.

    ``token_ends`` holds the end byte offset of each token, so any token range can be mapped back
    to its span in the text.
    """
    return _apply_codec(
        docs, ranks_path, keep, sanitize_text(text), Codec.encode, ENCODED_SCHEMA
    )


def decode(
    rows: DataFrame,
    ranks_path: str,
    keep: Sequence[str] = ("doc_id",),
    ids: str = "token_ids",
) -> DataFrame:
    """Return ``keep`` and the ``decoded`` bytes, which are null for null, truncated or unknown ids."""
    return _apply_codec(
        rows, ranks_path, keep, F.col(ids), Codec.decode, DECODED_SCHEMA
    )


def encode_and_decode(
    docs: DataFrame,
    ranks_path: str,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Return the :func:`encode` columns plus ``decoded``, round-tripping in one Python worker."""
    output_ddl = f"{ENCODED_SCHEMA}, {DECODED_SCHEMA}"
    return _apply_codec(
        docs, ranks_path, keep, sanitize_text(text), Codec.encode_and_decode, output_ddl
    )
