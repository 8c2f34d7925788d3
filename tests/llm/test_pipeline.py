"""Test that each corpus pipeline stage transforms the output of the previous stage."""

from __future__ import annotations

import hashlib
from collections import Counter

import corpus_pipeline
from ledgerwatch.llm.queries import read_table
from ledgerwatch.sources.scratch import materialize
from tests.llm.support import table
from tests.llm.test_quality import LABELS_SCHEMA, junk, prose
from tests.llm.test_tokenizers import reference_encoder, packed
from tests.support import assert_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, data_dir, texts: list[tuple], labels: list[tuple]) -> str:
    rows = [
        (doc_id, text, None, "web" if doc_id else None, 0, "extra")
        for doc_id, text in texts
    ]
    table(spark, f"{DOCUMENTS_SCHEMA}, row string", rows).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, LABELS_SCHEMA, labels).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    texts = [(n, (junk, prose)[n % 2](n)) for n in range(40)]
    texts += [
        (1, prose(1)),
        (41, prose(3)),
        (43, prose(5) + " more"),
        (44, None),
        (45, ""),
    ]
    # The email address is synthetic.
    texts += [
        (47, prose(47) + " jo@example.org"),
        (49, prose(49, 50_000)),
        (None, prose(51)),
    ]
    data_dir = write_corpus(spark, tmp_path, texts, [(n, n % 2) for n in range(40)])

    docs = read_table(spark, data_dir, "documents")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == read_table(spark, data_dir, "documents").dtypes
        docs = materialize(stage(spark, docs, data_dir))
        outputs[name] = docs.collect()
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in outputs.items()
    }
    assert id_counts["quality"] == Counter([*range(1, 44, 2), 1, 47, 49, None])
    assert id_counts["near_duplicates"] == Counter([*range(1, 40, 2), 47, 49, None])
    assert id_counts["personal_data"] == id_counts["near_duplicates"]
    assert (
        id_counts["mix"] == id_counts["tokens"] and max(id_counts["mix"].values()) == 2
    )

    redacted = dict(texts) | {47: prose(47) + " [EMAIL]"}
    encoder = reference_encoder()
    for row in outputs["personal_data"] + outputs["mix"]:
        assert (row.text, row.n_chars, row.row) == (
            redacted[row.doc_id],
            len(row.text),
            "extra",
        )
    for row in outputs["tokens"]:
        assert row.token_ids == packed(encoder.encode_ordinary(redacted[row.doc_id]))
        assert (
            row.decoded_sha256
            == hashlib.sha256(redacted[row.doc_id].encode()).hexdigest()
        )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert_rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])), [])
