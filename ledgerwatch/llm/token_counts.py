"""Count tokens without materializing them, using a tokenizer compiled to two transducers.

The first transducer splits text into words. It has twelve states, so the state maps of text chunks
are composed with a parallel prefix scan (see :mod:`splitting`). The second reads a word byte by
byte, and each transition emits the number of tokens finalized by that byte. It resets after every
word, so a word's state map is constant and composition reduces to a cumulative sum of counts.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.normalizers import NFC, Lowercase

from ledgerwatch.llm.batches import (
    WorkerCached,
    to_object_array,
    sizes_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    iter_text_chunks,
    sanitize_text,
)
from ledgerwatch.llm.pair_merging import (
    NOT_FOUND,
    hash_table_get,
    merge_pairs,
    create_hash_table,
    hash_table_put,
)
from ledgerwatch.llm.splitting import Splitter, unknown_characters

# Normalization and pre-tokenization are hard-coded, so the tokenizer file must declare these steps.
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Input symbols are bytes, with END_OF_WORD added to the last byte of each word.
END_OF_WORD = 256
# State IDs are multiplied by this, leaving the low bits free for a symbol or a token count.
STATE = 1 << 16
# Approximate number of compiled transitions a worker caches before resetting the cache.
KEPT_TRANSITIONS = 1_000_000
MAX_CACHED_SPLITS = 200_000
# Below this many words, the overhead of vectorization outweighs the benefit.
FEW_WORDS = 8


def _unicode_to_bytes() -> dict[int, int]:
    """Map code points to bytes. Printable bytes encode as themselves, others from U+0100 up."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return dict(zip(printable, printable)) | dict(enumerate(non_printable, 256))


def read_tokenizer(path: str) -> tuple[dict[tuple[str, str], int], list[str]]:
    """Read the BPE merge ranks, encoded in the transducer's alphabet, and the special tokens."""
    config = json.loads(Path(path).read_text("utf-8"))
    suffix = config["model"].get("end_of_word_suffix")
    byte_decoder = _unicode_to_bytes()
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    special_tokens = [token["content"] for token in config.get("added_tokens", [])]
    if any(set(token) & set(" \n") for token in special_tokens):
        raise ValueError(f"{path} has special strings of several words")
    if not (
        suffix
        and (config["normalizer"] or {}).get("normalizers") == NORMALIZERS
        and pre_tokenizers[0].get("pattern") == {"Regex": WORD_PATTERN}
    ):
        raise ValueError(f"{path} is no lower-casing byte BPE with word ends")

    def encode(token: str) -> str:
        chars = token.removesuffix(suffix).translate(byte_decoder)
        return (
            chars[:-1] + chr(END_OF_WORD + ord(chars[-1]))
            if token.endswith(suffix)
            else chars
        )

    merges = (
        pair.split() if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    )
    ranks = {
        (encode(left), encode(right)): rank for rank, (left, right) in enumerate(merges)
    }
    return ranks, special_tokens


class CountingTransducer:
    """A deterministic transducer that maps the bytes of a word to its token count.

    Each state is the pending suffix of the word, starting at the last token boundary that further
    input cannot change. A corpus reaches only a small fraction of the possible states, so
    transitions are compiled lazily on first use.
    """

    def __init__(self, ranks: dict[tuple[str, str], int]):
        self._ranks = ranks
        tokens = [left + right for left, right in ranks]
        self._openings = {
            "",
            *(token[:end] for token in tokens for end in range(len(token))),
        }
        self._start_afresh(0)

    def _start_afresh(self, capacity: int) -> None:
        self._steps, self._room = create_hash_table(capacity), capacity
        self._pending, self._states = [""], {"": 0}
        self._borders: dict[str, tuple[int, ...]] = {}

    def _token_borders(self, symbols: str) -> tuple[int, ...]:
        if (offsets := self._borders.get(symbols)) is None:
            if len(self._borders) > MAX_CACHED_SPLITS:
                self._borders.clear()
            tokens = merge_pairs(list(symbols), lambda *pair: self._ranks.get(pair))
            offsets = self._borders[symbols] = tuple(
                accumulate(map(len, tokens), initial=0)
            )
        return offsets

    def _compile(self, key: int) -> int:
        """Compile the transition from a packed (state, symbol) to a packed (next state, count)."""
        state, symbol = divmod(key, STATE)
        buffer = self._pending[state] + chr(symbol)
        # The token containing the next byte can only start where the suffix is a token prefix.
        # Boundaries shared by all such splits are final, regardless of the remaining input.
        splits = [i for i in range(len(buffer) + 1) if buffer[i:] in self._openings]
        final_boundaries = commonprefix(
            [self._token_borders(buffer[:i]) for i in splits]
        )
        suffix = buffer[final_boundaries[-1] :]
        if suffix not in self._states:
            self._states[suffix] = len(self._pending)
            self._pending.append(suffix)
        return self._states[suffix] * STATE + len(final_boundaries) - 1

    def _take(self, keys: np.ndarray) -> np.ndarray:
        transitions = hash_table_get(self._steps, keys)
        if len(misses := np.flatnonzero(transitions == NOT_FOUND)):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            compiled = np.array([self._compile(key) for key in new_keys.tolist()])
            hash_table_put(self._steps, new_keys[: self._room], compiled[: self._room])
            self._room = max(0, self._room - len(new_keys))
            transitions[misses] = compiled[inverse]
        return transitions

    def count(self, words: pa.Array) -> np.ndarray:
        """Count tokens per word, vectorized across words with a scalar loop for the longest few."""
        if not self._room or len(self._pending) > KEPT_TRANSITIONS:
            self._start_afresh(KEPT_TRANSITIONS)
        data, offsets = flatten_bytes(words)
        symbols = data.astype(np.int64)
        symbols[offsets[1:] - 1] += END_OF_WORD
        emitted = np.zeros(len(symbols), np.int64)
        positions = offsets[:-1]
        states = np.zeros(len(words), np.int64)
        while len(positions) > FEW_WORDS:
            transitions = self._take(states + (inputs := symbols[positions]))
            emitted[positions] = counts = transitions & (STATE - 1)
            positions = (positions + 1)[inputs < END_OF_WORD]
            states = (transitions - counts)[inputs < END_OF_WORD]
        get_transition = lru_cache(MAX_CACHED_SPLITS)(self._compile)
        for pos, state in zip(positions.tolist(), states.tolist()):
            for symbol in symbols[
                pos : offsets[offsets.searchsorted(pos, "right")]
            ].tolist():
                transition = get_transition(state + symbol)
                emitted[pos] += transition % STATE
                state = transition - transition % STATE
        return np.diff(sizes_to_offsets(emitted)[offsets])


class TokenCounter:
    """Counts tokens by normalizing arrays of text and running them through both transducers."""

    def __init__(self, ranks: dict[tuple[str, str], int], special_tokens: list[str]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        # The tokenizer lowercases each character independently, so it has no final-sigma rule.
        override_chars = "Σ" + unknown_characters()
        pairs = zip(
            override_chars, Lowercase().normalize_str(override_chars), strict=True
        )
        self._lower = {upper: lower for upper, lower in pairs if upper != lower}
        self._splitter = Splitter.compile(leading_space=False, whole_numbers=False)
        self._transducer = CountingTransducer(ranks)

    def _normalised(self, text: str) -> tuple[str, int]:
        """Return the normalized text with special tokens removed, and the number removed."""
        cleaned, num_special = self._special.subn(" ", text)
        if not unicodedata.is_normalized("NFC", cleaned):
            cleaned = NFC().normalize_str(cleaned)
        if any(map(cleaned.__contains__, self._lower)):
            cleaned = cleaned.translate(str.maketrans(self._lower))
        return cleaned.lower(), num_special

    def count(self, texts: pa.Array) -> np.ndarray:
        batches, text_offsets = self._splitter.stretches(texts)
        counts = np.concatenate([self._count_short(batch) for batch in batches])
        return np.diff(sizes_to_offsets(counts)[text_offsets])

    def _count_short(self, texts: pa.Array) -> np.ndarray:
        normalized, num_special = zip(*map(self._normalised, to_object_array(texts)))
        data, text_offsets = flatten_bytes(pa.array(normalized, pa.large_string()))
        piece_offsets, is_space = self._splitter.split(data, text_offsets)
        words = (
            unflatten_bytes(data, piece_offsets).filter(~is_space).dictionary_encode()
        )
        cum_counts = sizes_to_offsets(
            self._transducer.count(words.dictionary)[words.indices.to_numpy()]
        )
        return (
            np.diff(
                cum_counts[np.searchsorted(piece_offsets[:-1][~is_space], text_offsets)]
            )
            + num_special
        )


@lru_cache(2)
def load_counter(tokenizer_path: str) -> TokenCounter:
    return TokenCounter(*read_tokenizer(tokenizer_path))


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, each text's token count under a lowercasing BPE with end-of-word suffixes.

    No BOS/EOS tokens are added, and each special token in the text counts as one. Null or empty
    text has zero tokens, and long text is not truncated. All rows (including duplicates) and
    columns are preserved, except that an existing ``n_tokens`` is overwritten. Does not shuffle.
    """
    counter = WorkerCached(docs.sparkSession, load_counter(tokenizer_path))

    @F.arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(counter.value.count(texts)) for texts in iter_text_chunks(batches)
        )

    return docs.withColumn("n_tokens", n_tokens(sanitize_text(text)))
