"""Pre-tokenize texts with a deterministic finite automaton (DFA) instead of a regex.

Each character defines a state transition map, and a chunk of text defines the composition of its
characters' maps. Composition is associative, so a parallel prefix scan over chunks of 1, 2, 4 and
more characters computes the state at every position in a logarithmic number of array operations.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from ledgerwatch.llm.batches import CHUNK_BYTES, unflatten_bytes, flatten_bytes

# Character classes. The last four are the letters in the contractions 's 't 'm 'd, 're 've and 'll.
SPACE, WHITE, DIGIT, SIGN, APOSTROPHE, LETTER, STMD, RV, E, L = CLASSES = range(10)

# DFA states after reading a character. From NEW_WORD on, that character always starts a pre-token.
(
    AFTER_SPACE,
    AFTER_WHITE,
    AFTER_SUFFIX,
    IN_WORD,
    IN_NUMBER,
    IN_SIGNS,
    WANTS_E,
    WANTS_L,
    NEW_WORD,
    NEW_NUMBER,
    NEW_SIGNS,
    NEW_APOSTROPHE,
) = STATES = range(12)

# Higher code points contain only tags, variation selectors and private use areas.
SCRIPT_PLANES_END = 0x34000
# Longer texts are processed in segments of one to two times this size.
STRETCH_BYTES = CHUNK_BYTES // 2

_NAMED_CHARACTERS = {
    SPACE: " ",
    WHITE: "\t\n\v\f\r\x85",
    APOSTROPHE: "'",
    STMD: "stmd",
    RV: "rv",
    E: "e",
    L: "l",
}
_SUFFIX_STEPS = {
    (NEW_APOSTROPHE, STMD): AFTER_SUFFIX,
    (NEW_APOSTROPHE, RV): WANTS_E,
    (NEW_APOSTROPHE, L): WANTS_L,
    (WANTS_E, E): AFTER_SUFFIX,
    (WANTS_L, L): AFTER_SUFFIX,
}


def unknown_characters() -> str:
    """Return characters unassigned in Python's Unicode tables, which lag the tokenizer libraries."""
    characters = map(chr, range(SCRIPT_PLANES_END))
    return "".join(char for char in characters if unicodedata.category(char) == "Cn")


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    classes = np.full(sys.maxunicode + 1, SIGN, np.uint8)
    unassigned = unknown_characters()
    categories = np.array(
        list(map(unicodedata.category, map(chr, range(SCRIPT_PLANES_END)))), "U1"
    )
    for kind, category in ((LETTER, "L"), (DIGIT, "N"), (WHITE, "Z")):
        classes[np.flatnonzero(categories == category)] = kind
        matcher = Split(Regex(rf"\p{{{category}}}+"), "removed", invert=True)
        for run, _ in matcher.pre_tokenize_str(unassigned):
            classes[list(map(ord, run))] = kind
    for kind, characters in _NAMED_CHARACTERS.items():
        classes[list(map(ord, characters))] = kind
    return classes


def _next_state(state: int, kind: int, leading_space: bool, whole_numbers: bool) -> int:
    if kind in (SPACE, WHITE):
        return AFTER_SPACE if kind == SPACE and leading_space else AFTER_WHITE
    if (state, kind) in _SUFFIX_STEPS:
        return _SUFFIX_STEPS[state, kind]
    if kind >= LETTER:
        return (
            IN_WORD
            if state in (AFTER_SPACE, NEW_WORD, IN_WORD, WANTS_E, WANTS_L)
            else NEW_WORD
        )
    if kind == DIGIT:
        is_continuation = state == AFTER_SPACE or (
            whole_numbers and state in (NEW_NUMBER, IN_NUMBER)
        )
        return IN_NUMBER if is_continuation else NEW_NUMBER
    if state in (AFTER_SPACE, NEW_SIGNS, IN_SIGNS, NEW_APOSTROPHE):
        return IN_SIGNS
    return NEW_APOSTROPHE if kind == APOSTROPHE else NEW_SIGNS


@dataclass(frozen=True)
class Splitter:
    """A DFA pre-tokenizer whose transition maps have ids, so composing two is a single lookup.

    Pre-tokens are English contractions and runs of letters, digits, symbols or whitespace.
    ``inner`` and ``opening`` hold each character class's map id within a text and at its start.
    """

    classes: np.ndarray
    inner: np.ndarray
    opening: np.ndarray
    composed: np.ndarray
    outcome: np.ndarray

    @classmethod
    def compile(cls, *, leading_space: bool, whole_numbers: bool) -> Splitter:
        """Build the DFA's lookup tables.

        ``leading_space`` attaches the preceding space to a run. ``whole_numbers`` keeps consecutive
        digits together instead of splitting them individually.
        """
        inner = [
            tuple(
                _next_state(state, kind, leading_space, whole_numbers)
                for state in STATES
            )
            for kind in CLASSES
        ]
        opening = [(state_map[AFTER_WHITE],) * len(STATES) for state_map in inner]
        maps = list(dict.fromkeys(inner + opening))
        for first in maps:
            compositions = (tuple(second[state] for state in first) for second in inner)
            maps.extend(
                state_map for state_map in compositions if state_map not in maps
            )
        map_to_id = {state_map: index for index, state_map in enumerate(maps)}
        composed = np.zeros((len(maps), 256), np.uint8)
        composed[:, : len(maps)] = [
            [map_to_id[tuple(second[state] for state in first)] for second in maps]
            for first in maps
        ]
        return cls(
            character_classes(),
            np.array([map_to_id[state_map] for state_map in inner], np.uint8),
            np.array([map_to_id[state_map] for state_map in opening], np.uint8),
            composed.ravel(),
            np.array([state_map[AFTER_WHITE] for state_map in maps], np.uint8),
        )

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self.composed.take(first.astype(np.uint16) << 8 | second)

    def _scan(self, map_ids: np.ndarray) -> np.ndarray:
        """Run an inclusive prefix scan: compose adjacent pairs, recurse, then fill even indices."""
        if len(map_ids) < 2:
            return map_ids
        prefixes = map_ids.copy()
        prefixes[1::2] = self._scan(self._compose(map_ids[:-1:2], map_ids[1::2]))
        prefixes[2::2] = self._compose(prefixes[1:-1:2], map_ids[2::2])
        return prefixes

    def _word_ends(self, text: np.ndarray) -> Iterator[int]:
        """Yield the offset of each window's first space or newline after a visible character."""
        for start in range(STRETCH_BYTES, len(text), STRETCH_BYTES):
            window = text[start - 1 : start + STRETCH_BYTES]
            is_boundary = np.isin(window[1:], list(b" \n")) & (window[:-1] > ord(" "))
            for offset in start + np.flatnonzero(is_boundary):
                prev_char = str(text[max(offset - 4, 0) : offset], "utf-8", "ignore")[
                    -1
                ]
                if self.classes[ord(prev_char)] > WHITE:
                    yield offset
                    break

    def stretches(self, texts: pa.Array) -> tuple[list[pa.Array], np.ndarray]:
        """Return small arrays of text segments, and the text boundaries as global segment indices.

        Long texts are split only at word ends, which are pre-token boundaries in any context. The
        segments therefore yield the same pre-tokens as the full text, with segment-sized buffers.
        """
        data, ends = flatten_bytes(texts)
        long_rows = np.flatnonzero(np.diff(ends) > STRETCH_BYTES)
        split_offsets = [
            ends[i] + offset
            for i in long_rows
            for offset in self._word_ends(data[ends[i] : ends[i + 1]])
        ]
        segment_ends = np.insert(ends, ends.searchsorted(split_offsets), split_offsets)
        segments = unflatten_bytes(data, segment_ends).view(pa.large_string())
        split_indices = segment_ends.searchsorted(split_offsets).tolist()
        arrays = [
            segments[start:end]
            for start, end in zip([0, *split_indices], [*split_indices, None])
        ]
        return arrays, np.arange(len(ends)) + np.searchsorted(split_offsets, ends)

    def split(
        self, data: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return pre-token byte offsets and a mask of the pre-tokens that start with whitespace.

        ``data`` holds the concatenated UTF-8 texts and ``ends`` their boundary offsets. Pre-tokens
        never cross a text boundary.
        """
        kinds = self.classes.take(
            np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        )
        char_offsets = np.flatnonzero((data & 0xC0) != 0x80)
        text_starts = np.searchsorted(char_offsets, ends[ends < len(data)])
        map_ids = self.inner.take(kinds)
        map_ids[text_starts] = self.opening[kinds[text_starts]]
        states = self.outcome.take(self._scan(map_ids))

        # Two cases need one character of lookahead: an incomplete contraction, and the last
        # whitespace character before non-whitespace, which is split from its run.
        next_states = np.roll(states, -1)
        next_states[text_starts - 1] = AFTER_WHITE
        is_whitespace = states <= AFTER_WHITE
        is_start = (states >= NEW_WORD) | (
            (states >= WANTS_E) & (next_states != AFTER_SUFFIX)
        )
        is_start |= is_whitespace & (
            ~np.roll(is_whitespace, 1) | (next_states > AFTER_WHITE)
        )
        is_start[text_starts] = True
        starts = np.flatnonzero(is_start)
        return np.append(char_offsets[starts], len(data)), is_whitespace[starts]
