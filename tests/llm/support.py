"""Test data helpers and reference implementations for the corpus operator tests."""

from __future__ import annotations

import random
from collections.abc import Callable, Hashable, Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerwatch.definitions import load_definitions
from ledgerwatch.session import create_local_df
from tests.support import assert_rows, sample_dir

TEXTS_SCHEMA = "doc_id long, text string"
VECTORS_SCHEMA = "vec_id long, embedding array<float>"
SYLLABLES = "ba ke ri mo tu len sar do vi nu pe sto al en ing".split()


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()) -> DataFrame:
    return create_local_df(spark, rows, StructType.fromDDL(schema)).coalesce(2)


def generate_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def assert_matches_reference_sql(
    spark: SparkSession, query: Callable, scale: str = "sf0.01"
) -> None:
    """Assert that the query matches the reference SQL of the same name on a sample corpus."""
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.read_parquet(f"{sample_dir(scale)}/{name}.parquet").create_view(name)
        expected = conn.sql(load_definitions()[query.__name__]).fetchall()
    assert expected
    assert_rows(query(spark, sample_dir(scale)), expected)
