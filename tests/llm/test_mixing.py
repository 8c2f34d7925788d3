"""Test that mixing meets source targets and tree-based sharding behaves like a global shuffle."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm import queries
from ledgerwatch.llm.mixing import Mixture, mix_sources, plan_mix, split_quotas
from tests.llm.support import TEXTS_SCHEMA, table
from tests.support import assert_rows, to_rows, sample_dir

DOCS_SCHEMA = f"{TEXTS_SCHEMA}, source string"


def reference_targets(sizes: dict) -> dict:
    """Allocate 150% of the corpus by weights 5, 2, 1, redistributing any excess over two epochs."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if scale * uncapped[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_split_quotas_assigns_each_block_once_with_hypergeometric_variance(spark):
    quotas = [30_000, 0, 12_000, 1, 18_000]
    num_shards = 601
    assignments = to_rows(
        split_quotas(
            table(spark, "number int, quota long", enumerate(quotas)), num_shards
        )
    )
    blocks = [
        (source_id, block)
        for source_id, quota in enumerate(quotas)
        for block in range(quota)
    ]
    assert sorted(row[:2] for row in assignments) == blocks
    assert set(
        np.bincount([shard for *_, shard in assignments], minlength=num_shards)
    ) == {99, 100}
    for source, share in ((0, 0.5), (2, 0.2), (4, 0.3)):
        counts = np.bincount(
            [shard for source_id, _, shard in assignments if source_id == source]
        )
        assert counts.var() == pytest.approx(100 * share * (1 - share), rel=0.2)


def test_sample_corpus_meets_source_targets(spark):
    data_dir = sample_dir("sf0.01")
    docs = queries.read_table(spark, data_dir, "documents").collect()
    mixed = {
        row.doc_id: row
        for row in queries.mixture_word_counts(spark, data_dir).collect()
    }
    sizes = Counter()
    for doc in docs:
        row = mixed[doc.doc_id]
        assert row.size == len(doc.text.encode().split())
        assert row.taken in (0, row.size, 2 * row.size)
        sizes[doc.source] += row.size
    for source, target in reference_targets(sizes).items():
        source_rows = [mixed[doc.doc_id] for doc in docs if doc.source == source]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_mixing_edge_case_rows_is_independent_of_input_partitioning(strained):
    rows = [(n, "w " * (n % 7 + 1), "aZé"[n % 3], n) for n in range(300)]
    rows += [(7, "the same row", "hot", 0)] * 200 + [
        (None, "no id, no source", None, None)
    ] * 3
    rows += [(1, None, "void", 1), (2, " ", "a", 2), (3, "long " * 1000, "long", 3)]
    docs = table(strained, f"{DOCS_SCHEMA}, key int", rows)
    mixture = Mixture((5, 2, 1), 1.5, 2, block_words=20, shard_blocks=40)
    mixed, mixed_repartitioned = (
        to_rows(
            mix_sources(input_df, mixture).withColumn("shard", F.spark_partition_id())
        )
        for input_df in (docs, docs.repartition(5))
    )
    assert mixed == mixed_repartitioned and len({row[-1] for row in mixed}) == 6
    assert not Counter(row[:-1] for row in mixed) - Counter(rows * 2)

    def count_words(records: list[tuple], source: str | None) -> list[int]:
        return [len((row[1] or "").split()) for row in records if row[2] == source]

    sizes = {row[2]: sum(count_words(rows, row[2])) for row in rows}
    for source, target in reference_targets(sizes).items():
        assert (
            abs(sum(count_words(mixed, source)) - target)
            <= max(count_words(rows, source)) / 2
        )
        assert 0 not in count_words(mixed, source)


def test_named_weights_exclude_unlisted_sources_and_respect_max_epochs(spark):
    docs = table(
        spark, DOCS_SCHEMA, [(1, "a b", "x"), (2, "c", None), (3, "d", "other")]
    )
    plan = plan_mix(docs, Mixture({"x": 1, None: 3}, share=10, max_epochs=2))
    expected = [(1, 4.0, 0), (1, 4.0, 1), (2, 2.0, 0), (2, 2.0, 1), (3, 0.0, None)]
    assert_rows(plan.select("doc_id", "target", "epoch"), expected)


def test_empty_input_returns_no_rows(spark):
    assert_rows(mix_sources(table(spark, DOCS_SCHEMA), queries.MIXTURE), [])
