"""Shingle sets and parity sketches for the texts within a single task.

Each shingle flips one bit of its text's sketch. Shared shingles cancel out, so the Hamming distance
between two sketches is at most the size of the sets' symmetric difference. A sketch's blocks are
too wide to materialize, so they are stored in two compact forms: the XOR of each block's set bit
positions for joins, and each block folded to 64 bits for comparisons.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ledgerwatch.llm.batches import (
    TokenizedTexts,
    to_list_array,
    sizes_to_offsets,
    mix_hashes,
)

# Wider size bands need more blocks per set; narrower ones put more sets into two bands.
BAND_GROWTH = 1.5
FOLDED_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class ShingleSets:
    """Sorted 64-bit hashes of each text's distinct shingles, with offsets delimiting the texts."""

    hashes: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build ASCII-lowercased shingles of ``width`` words. A shorter text yields one shingle."""
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        padded = np.zeros(len(words.codes) + width * (len(texts) + 1), np.uint64)
        padded[np.arange(len(words.codes)) + width * words.owners] = words.hashes()
        rolling = padded[:-width].copy()
        for step in range(1, width):
            rolling *= 0x9E3779B97F4A7C15
            rolling += padded[step : step - width]

        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        offsets = sizes_to_offsets(counts)
        shifts = np.repeat(
            sizes_to_offsets(words.counts + width)[:-1] - offsets[:-1], counts
        )
        hashes = mix_hashes(rolling[np.arange(offsets[-1]) + shifts])
        for segment in np.split(hashes, offsets[1:-1]):
            segment.sort()
        is_distinct = hashes != np.roll(hashes, 1)
        is_distinct[offsets[:-1][counts > 0]] = True
        return cls(hashes[is_distinct], sizes_to_offsets(is_distinct)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.ends)

    def take(self, indices: np.ndarray) -> ShingleSets:
        sizes = self.ends[indices + 1] - self.ends[indices]
        offsets = sizes_to_offsets(sizes)
        shifts = np.repeat(self.ends[indices] - offsets[:-1], sizes)
        return ShingleSets(self.hashes[np.arange(offsets[-1]) + shifts], offsets)

    def __getitem__(self, text_slice: slice) -> ShingleSets:
        offsets = self.ends[text_slice.start : text_slice.stop + 1]
        return ShingleSets(self.hashes[offsets[0] : offsets[-1]], offsets - offsets[0])

    def fingerprints(self) -> list[str]:
        return [
            xxhash.xxh3_128_hexdigest(segment)
            for segment in np.split(self.hashes, self.ends[1:-1])
        ]

    def parities(self, num_blocks: np.ndarray, values: np.ndarray) -> np.ndarray:
        """XOR the shingles' values within each block, given the number of blocks in each set."""
        offsets = sizes_to_offsets(num_blocks)
        sizes = self.sizes
        block_idx = (self.hashes >> 32).view(np.int64) * np.repeat(
            num_blocks, sizes
        ) >> 32
        counts = np.bincount(
            block_idx + np.repeat(offsets[:-1], sizes), minlength=offsets[-1]
        )
        prefix_xor = np.bitwise_xor.accumulate(np.insert(values, 0, 0))[
            sizes_to_offsets(counts)
        ]
        return prefix_xor[1:] ^ prefix_xor[:-1]


@dataclass(frozen=True)
class Similarity:
    """Link criterion: the Jaccard similarity of ``width``-word shingles is at least ``threshold``."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def sketch(self, sets: ShingleSets) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the set index, minimum shared block count and blocks for each set and size band.

        A pair is compared in the band of its larger set, so a set is also sketched in the next band
        if that band could contain a match; those sketches come last. There are more blocks than a
        linked pair has differences, so by the pigeonhole principle the surplus blocks are equal.
        Each block's value also encodes its band and position.
        """
        numer, denom = self.ratio
        band_limits = [8]
        while band_limits[-1] < sets.sizes.max(initial=0) * denom // numer:
            band_limits.append(
                math.ceil(band_limits[-1] * max(BAND_GROWTH, denom / numer))
            )
        band_limits = np.array(band_limits)
        max_match_sizes = sets.sizes * denom // numer
        bands = band_limits.searchsorted(sets.sizes)
        upper_bands = band_limits.searchsorted(max_match_sizes)
        base_idx = np.arange(len(bands))
        upper_idx = np.flatnonzero(upper_bands > bands)
        set_idx = np.append(base_idx, upper_idx)
        size_limits = band_limits[np.append(bands[base_idx], upper_bands[upper_idx])]

        max_diff = (denom - numer) * 2 * size_limits // (denom + numer)
        num_blocks = max_diff + max_diff // 8 + 3
        pair_sizes = sets.sizes[set_idx] + np.minimum(
            max_match_sizes[set_idx], size_limits
        )
        selected = sets.take(set_idx)
        offsets = sizes_to_offsets(num_blocks)
        block_ids = np.arange(offsets[-1]) + np.repeat(
            (size_limits << 32) - offsets[:-1], num_blocks
        )
        values = selected.parities(num_blocks, selected.hashes) ^ mix_hashes(
            block_ids.view(np.uint64)
        )
        min_shared = num_blocks - (denom - numer) * pair_sizes // (denom + numer)
        return set_idx, min_shared, to_list_array(values.view(np.int64), offsets)


class LinkVerifier:
    """Verifies links among a bounded number of sets.

    Two sets are intersected only if the Hamming distance of their folded sketches allows a link.
    """

    def __init__(self, sets: ShingleSets, similarity: Similarity):
        self._sets = sets
        self._sizes = sets.sizes
        self._ratio = similarity.ratio
        num_blocks = np.full(
            len(self._sizes), self._sizes.max() * FOLDED_BITS_PER_SHINGLE // 64 + 1
        )
        bits = np.uint64(1) << (sets.hashes & 63)
        self._folded = sets.parities(num_blocks, bits).reshape(len(num_blocks), -1)

    def partners(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Return the indices in ``candidates`` whose sets link to the set at ``index``."""
        (numer, denom), pair_sizes = (
            self._ratio,
            self._sizes[candidates] + self._sizes[index],
        )
        distances = np.bitwise_count(
            self._folded[candidates] ^ self._folded[index]
        ).sum(1, np.int64)
        in_range = (denom + numer) * distances <= (denom - numer) * pair_sizes
        if not (self._sizes[index] and in_range.any()):
            return candidates[:0]
        hashes = self._sets[index : index + 1].hashes
        other_sets = self._sets.take(candidates[in_range])
        is_shared = (
            hashes.take(hashes.searchsorted(other_sets.hashes), mode="clip")
            == other_sets.hashes
        )
        overlap = np.diff(sizes_to_offsets(is_shared)[other_sets.ends])
        return candidates[in_range][
            denom * overlap >= numer * (pair_sizes[in_range] - overlap)
        ]

    def merge_classes(self, labels: np.ndarray) -> None:
        """Merge the ``labels`` of linked sets in place, skipping pairs in the same component."""
        for i in range(len(labels)):
            candidates = i + np.flatnonzero(labels[i:] != labels[i])
            if not len(candidates):
                break
            merge_components(labels, i, self.partners(i, candidates))


def merge_components(labels: np.ndarray, index: int, matches: np.ndarray) -> None:
    """Merge the components of ``index`` and ``matches`` in place, keeping the lowest label."""
    if len(matches):
        merged_labels = labels[np.append(matches, index)]
        labels[np.isin(labels, merged_labels)] = merged_labels.min()
