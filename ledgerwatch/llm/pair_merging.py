"""Shared tokenizer utilities for resolving vocabulary paths and merging pairs by rank."""

from __future__ import annotations

import os
from collections.abc import Callable
from heapq import heappop, heappush
from pathlib import Path
from typing import AnyStr

import numpy as np

NOT_FOUND = -1


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def merge_pairs(
    tokens: list[AnyStr], get_rank: Callable[[AnyStr, AnyStr], int | None]
) -> list[AnyStr]:
    """Merge the lowest-ranked adjacent pair, leftmost first, until no ranked pair remains.

    A heap keeps this O(n log n), so a very long word cannot stall a task.
    """
    tokens = [*tokens, None]
    next_idx = list(range(1, len(tokens) + 1))
    prev_idx = list(range(-1, len(tokens) - 1))
    heap = []

    def push_pair(left: int) -> None:
        if tokens[left] and (second := tokens[next_idx[left]]):
            if (rank := get_rank(tokens[left], second)) is not None:
                heappush(heap, (rank, left, tokens[left], second))

    for left in range(len(tokens) - 2):
        push_pair(left)
    while heap:
        _, left, first, second = heappop(heap)
        right = next_idx[left]
        if tokens[left] == first and tokens[right] == second:
            tokens[left], tokens[right] = first + second, None
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            push_pair(prev_idx[left])
            push_pair(left)
    return [token for token in tokens if token]


def create_hash_table(capacity: int) -> np.ndarray:
    """Create an empty vectorized hash table for non-negative integer keys and values."""
    return np.full((2, 1 << (2 * capacity).bit_length()), NOT_FOUND, np.int64)


def _find_slots(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot_mask = table.shape[1] - 1
    slots = (keys * 0x2545F4914F6CDD1D >> 40) & slot_mask
    stored_keys = table[0].take(slots)
    collisions = np.flatnonzero((stored_keys != keys) & (stored_keys != NOT_FOUND))
    while len(collisions):
        slots[collisions] = (slots[collisions] + 1) & slot_mask
        stored_keys = table[0].take(slots[collisions])
        collisions = collisions[
            (stored_keys != keys[collisions]) & (stored_keys != NOT_FOUND)
        ]
    return slots


def hash_table_get(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the value for each key, or ``NOT_FOUND`` if the key is missing."""
    return table[1].take(_find_slots(table, keys))


def hash_table_put(table: np.ndarray, keys: np.ndarray, values: np.ndarray) -> None:
    while len(keys):
        slots = _find_slots(table, keys)
        table[0, slots] = keys
        inserted = table[0, slots] == keys
        table[1, slots[inserted]] = values[inserted]
        keys, values = keys[~inserted], values[~inserted]
