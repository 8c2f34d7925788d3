"""Tests that encoding and token counting match the reference tokenizer libraries."""

from __future__ import annotations

import hashlib
import json
import random
import subprocess
import sys
import tracemalloc
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark import cloudpickle
from tokenizers import Tokenizer

from ledgerwatch.llm import byte_bpe, queries, splitting, token_counts
from ledgerwatch.llm.batches import unflatten_bytes, flatten_bytes
from ledgerwatch.llm.pair_merging import resolve_tokenizer_path
from ledgerwatch.llm.splitting import Splitter
from tests.llm.support import TEXTS_SCHEMA, table
from tests.support import assert_rows, to_rows, sample_dir

# Pre-tokenization regex used with the BPE rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS = resolve_tokenizer_path(queries.BYTE_RANKS)
WORD_TOKENIZER = resolve_tokenizer_path(queries.WORD_TOKENIZER)

EDGE_CASE_ROWS = [
    (1, None, "x"),
    (2, "", "x"),
    (3, " \n ", None),
    (None, "We'll see <|endoftext|> ΟΔΟΣ İ 2024", "x"),
    (5, "twice", "x"),
    (5, "twice", "x"),
    (6, "a very long text, " * 150_000, "x"),
    (7, "ab" * 5_000, "x"),
]


def generate_edge_case_texts() -> list[str]:
    """Generate short random texts that exercise the split rules, plus Unicode up to U+1FFFF."""
    rng = random.Random(0)
    fragments = [
        *"  \n\t''''stmdrvellaZ19.!é́İΣ中😀\x1c\x85\xa0",
        "<|endoftext|>",
        "</w>",
        "a" * 70,
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(4000)
    ]
    code_points = [*range(0x3410), *range(0x9FF0, 0xAC10), *range(0xF900, 0x20000)]
    chunks = [
        code_points[start : start + 50] for start in range(0, len(code_points), 50)
    ]
    return [
        "",
        *random_texts,
        *("".join(f"{chr(cp)}'s" for cp in chunk) for chunk in chunks),
        "",
    ]


def reference_encoder(path: str = RANKS):
    ranks = byte_bpe.read_ranks(path)
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_token_counts(texts: list[str]) -> list[int]:
    encoded = Tokenizer.from_file(WORD_TOKENIZER).encode_batch_fast(
        texts, add_special_tokens=False
    )
    return [len(tokens) for tokens in encoded]


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_splitter_matches_reference_regex():
    texts = generate_edge_case_texts()[:4000]
    data, text_ends = flatten_bytes(pa.array(texts))
    piece_ends, _ = Splitter.compile(leading_space=True, whole_numbers=True).split(
        data, text_ends
    )
    expected = [
        piece.encode() for text in texts for piece in regex.findall(SPLIT_PATTERN, text)
    ]
    assert unflatten_bytes(data, piece_ends).to_pylist() == expected


@pytest.mark.parametrize("name", [queries.BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_codec_matches_tiktoken_with_cold_warm_and_full_cache(name, monkeypatch):
    texts = generate_edge_case_texts()
    reference = reference_encoder(resolve_tokenizer_path(name))
    expected = [packed(reference.encode_ordinary(text)) for text in texts]
    codec = byte_bpe.Codec(byte_bpe.read_ranks(resolve_tokenizer_path(name)))
    for capacity in (10**6, 10**6, 0):
        monkeypatch.setattr(byte_bpe, "CACHED_PIECES", capacity)
        result = codec.encode_and_decode(pa.array(texts))
        assert result["token_ids"].to_pylist() == expected
        assert result["decoded"].to_pylist() == [text.encode() for text in texts]


def test_codec_encodes_vocabulary_match_as_one_token_without_merge_path():
    codec = byte_bpe.Codec({bytes([byte]): byte for byte in range(256)} | {b"abc": 256})
    assert codec.encode(pa.array(["abc"]))["token_ids"].to_pylist() == [packed([256])]


@pytest.mark.parametrize("capacity", [token_counts.KEPT_TRANSITIONS, 50])
def test_counter_matches_reference_regardless_of_transition_cache_size(
    capacity, monkeypatch
):
    monkeypatch.setattr(token_counts, "KEPT_TRANSITIONS", capacity)
    texts = generate_edge_case_texts()[: capacity * 10]
    counter = token_counts.TokenCounter(*token_counts.read_tokenizer(WORD_TOKENIZER))
    expected = reference_token_counts(texts)
    assert counter.count(pa.array(texts)).tolist() == expected
    assert [counter.count(pa.array([text]))[0] for text in texts[:300]] == expected[
        :300
    ]


@pytest.mark.parametrize("size", [1, 7])
def test_chunking_does_not_change_tokens(size, monkeypatch):
    monkeypatch.setattr(splitting, "STRETCH_BYTES", size)
    short_texts = generate_edge_case_texts()[:1000]
    reference = reference_encoder()
    texts = [
        *short_texts,
        "".join(short_texts[:300]),
        "a\xa0 \n b\u3000\n\nc\x85  d",
        "中文。\n中文",
        "",
    ]
    encoded = byte_bpe.load_codec(RANKS).encode(pa.array(texts))
    expected = [reference.encode_ordinary(text) for text in texts]
    offsets = [
        list(accumulate(map(len, reference.decode_tokens_bytes(ids))))
        for ids in expected
    ]
    assert encoded["token_ids"].to_pylist() == list(map(packed, expected))
    assert encoded["token_ends"].to_pylist() == offsets
    counts = token_counts.load_counter(WORD_TOKENIZER).count(pa.array(texts))
    assert counts.tolist() == reference_token_counts(texts)


def test_counting_long_text_keeps_peak_memory_below_input_size():
    counter = token_counts.load_counter(WORD_TOKENIZER)
    phrase = "a very long text, "
    (tokens_per_phrase,), texts = counter.count(pa.array([phrase])), pa.array(
        [phrase * 2_000_000]
    )
    tracemalloc.start()
    try:
        assert counter.count(texts).tolist() == [tokens_per_phrase * 2_000_000]
        assert tracemalloc.get_traced_memory()[1] < texts.nbytes
    finally:
        tracemalloc.stop()


def test_edge_case_rows_round_trip_with_offsets(spark):
    reference = reference_encoder()
    docs_df = table(spark, f"{TEXTS_SCHEMA}, token_ids string", EDGE_CASE_ROWS)
    encoded_df = byte_bpe.encode(docs_df, RANKS, keep=docs_df.columns)
    for (_, text, _), row in zip(
        EDGE_CASE_ROWS, encoded_df.toArrow().to_pylist(), strict=True
    ):
        ids = reference.encode_ordinary(text or "")
        offsets = list(accumulate(map(len, reference.decode_tokens_bytes(ids))))
        assert list(row.values())[2:] == [len(ids), packed(ids), offsets]
    expected = [(doc_id, (text or "").encode()) for doc_id, text, _ in EDGE_CASE_ROWS]
    assert_rows(byte_bpe.decode(encoded_df, RANKS), expected)


def test_invalid_token_ids_decode_to_null(spark):
    rows = [
        (1, None),
        (2, b"\0\0\0"),
        (3, packed([64, 10**6])),
        (4, packed([64])),
        (5, b""),
    ]
    decoded_df = byte_bpe.decode(
        table(spark, "doc_id long, token_ids binary", rows), RANKS
    )
    assert_rows(decoded_df, [(1, None), (2, None), (3, None), (4, b"a"), (5, b"")])


def test_count_tokens_handles_edge_case_rows(spark):
    docs_df = table(spark, f"{TEXTS_SCHEMA}, n_tokens string", EDGE_CASE_ROWS)
    counts = reference_token_counts([text or "" for _, text, _ in EDGE_CASE_ROWS])
    expected = [(*row[:2], count) for row, count in zip(EDGE_CASE_ROWS, counts)]
    assert_rows(token_counts.count_tokens(docs_df, WORD_TOKENIZER), expected)


def test_empty_input_returns_no_rows(spark):
    assert_rows(byte_bpe.encode_and_decode(table(spark, TEXTS_SCHEMA), RANKS), [])
    assert_rows(
        token_counts.count_tokens(table(spark, TEXTS_SCHEMA), WORD_TOKENIZER), []
    )


def test_tokenizers_unpickle_on_workers_without_ledgerwatch_installed():
    tokenizers = byte_bpe.load_codec(RANKS), token_counts.load_counter(WORD_TOKENIZER)
    code = "import pickle, sys; sys.modules['ledgerwatch'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", code], input=cloudpickle.dumps(tokenizers), check=True
    )


def test_rejects_unsupported_tokenizer(tmp_path):
    path = tmp_path / "other.json"
    path.write_text(
        json.dumps({"model": {}, "normalizer": None, "pre_tokenizer": None})
    )
    with pytest.raises(ValueError, match="word ends"):
        token_counts.read_tokenizer(str(path))


def test_reports_match_reference_on_sample_corpus(spark):
    data_dir = sample_dir("sf0.001")
    reference = reference_encoder()
    docs = to_rows(
        queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    counts = reference_token_counts([text for _, text in docs])
    assert_rows(
        queries.token_counts(spark, data_dir),
        [
            (doc_id, len(text.encode()), n, n > 2048)
            for (doc_id, text), n in zip(docs, counts)
        ],
    )

    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = reference.encode_ordinary(text)
        hashes = (
            hashlib.sha256(data).hexdigest() for data in (packed(ids), text.encode())
        )
        return doc_id, len(ids), *hashes

    assert_rows(
        queries.bpe_round_trip(spark, data_dir),
        [build_expected_row(*doc) for doc in docs],
    )
