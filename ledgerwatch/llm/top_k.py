"""Exact top-k maximum inner product search over integer vectors, using a forest of M-trees.

Vectors are hash-partitioned into bounded-size shards with one tree each (see :mod:`metric_tree`).
Query blocks are shuffled to every shard, so neither side needs to be small enough to broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.batches import to_matrix
from ledgerwatch.llm.metric_tree import ENTRY_SCHEMA, TreeSearch, build_tree
from ledgerwatch.sources.scratch import materialize

SHARD_ROWS = 8192
QUERY_BLOCK_SIZE = 4096


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each x in ``embedding`` to floor(scale * x).

    Rows are dropped if the ID or vector is null, a component is null or non-finite, or the norm is
    large enough that scores could overflow a long. Other columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    return embeddings.filter(F.isnotnull("vec_id") & (squared_norm < 2.0**62)).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


@dataclass(frozen=True)
class ForestIndex:
    """A sharded M-tree index: all tree entries, tagged by ``shard``, and the shard count."""

    entries: DataFrame
    shards: int

    @classmethod
    def build(cls, vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> ForestIndex:
        """Build an index over all rows returned by :func:`quantize`."""

        def build_shard(key: tuple, rows: pa.Table) -> pa.Table:
            rows = rows.sort_by([("vec_id", "ascending"), ("content", "ascending")])
            tree = build_tree(rows["vec_id"].to_numpy(), to_matrix(rows["vector"]))
            return tree.append_column("shard", pa.repeat(key[0], len(tree)))

        num_shards = max(1, math.ceil(vectors.count() / shard_rows))
        # Salt with the partition ID, which spreads duplicate rows and is stable across task retries.
        shard = F.pmod(
            F.xxhash64("vec_id", "vector", F.spark_partition_id()), F.lit(num_shards)
        )
        sharded = vectors.withColumns({"shard": shard, "content": F.xxhash64("vector")})
        trees = sharded.groupBy("shard").applyInArrow(
            build_shard, f"{ENTRY_SCHEMA}, shard long"
        )
        return cls(materialize(trees), num_shards)

    def search(
        self, queries: DataFrame, k: int, block_size: int = QUERY_BLOCK_SIZE
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top k vectors.

        Queries must have the output schema of :func:`quantize`. Vectors with the query's own ID are
        excluded, and ties are broken by ascending ID. Queries are deduplicated, but duplicate
        vectors can each be returned. Shorter vectors are zero-padded. If there are fewer than k
        candidates, all are returned, so an empty index or query set yields no rows.
        """
        if k < 1:
            raise ValueError("k must be positive")

        def search_shard(tree: pa.Table, block: pa.Table) -> pa.Table:
            hits = [pa.array([], pa.int64())] * 3
            if len(tree) and len(block):
                hits = TreeSearch(
                    tree, block["query_id"].to_numpy(), block["query"], k
                ).run()
            columns = [
                *block.select(["query_id", "content"]).take(hits[0]).columns,
                *hits[1:],
            ]
            return pa.table(columns, ["query_id", "content", "vec_id", "score"])

        def explode_range(count: int):
            return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))

        query_rows = materialize(
            queries.selectExpr("vec_id AS query_id", "vector AS query").distinct()
        )
        num_blocks = max(1, math.ceil(query_rows.count() / block_size))
        query_rows = query_rows.withColumn("content", F.xxhash64("query_id", "query"))
        query_rows = query_rows.withColumn(
            "block", F.pmod("content", F.lit(num_blocks))
        )
        query_rows = query_rows.withColumn("shard", explode_range(self.shards)).groupBy(
            "shard", "block"
        )
        trees = self.entries.withColumn("block", explode_range(num_blocks)).groupBy(
            "shard", "block"
        )
        schema = "query_id long, content long, vec_id long, score long"
        window = Window.partitionBy("query_id", "content").orderBy(
            F.desc("score"), "vec_id"
        )
        return (
            trees.cogroup(query_rows)
            .applyInArrow(search_shard, schema)
            .select(
                "query_id", F.row_number().over(window).alias("rank"), "vec_id", "score"
            )
            .filter(F.col("rank") <= k)
        )
