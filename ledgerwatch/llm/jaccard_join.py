"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Count block frequencies across all parity sketches (see :mod:`parity_sketches`). A document with
   too many unique blocks cannot have a match, so its text is never shuffled.
2. Deduplicate the remaining candidates by shingle set and apply a prefix filter: each keeps only
   its rarest blocks, just enough to still share one with every match.
3. Map each block to a *cell*, so matching documents share a cell. The blocks of a near-duplicate
   cluster almost all map to the same cell, which limits text replication.
4. Verify cells in bounded-size tiles that emit components rather than pairs. A few anchors resolve
   a large cluster in linear time; only the leftovers are compared with every cell member.

No step produces false negatives, so the components match those of an all-pairs comparison, barring
collisions of 64-bit shingle hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.batches import (
    iter_row_chunks,
    use_small_batches,
    iter_group_batches,
    sanitize_text,
)
from ledgerwatch.llm.grouping import (
    replicate_to_tiles,
    with_component_min,
    split_by_bloom_filter,
    repartition_by_tile,
    with_link_counts,
)
from ledgerwatch.llm.parity_sketches import (
    LinkVerifier,
    ShingleSets,
    Similarity,
    merge_components,
)
from ledgerwatch.operators.frames import union_all
from ledgerwatch.sources.scratch import materialize, materialized

Batches = Iterator[pa.RecordBatch]

SKETCH_SCHEMA = """n_shingles long, fingerprint string, guest boolean, shared long, n_blocks int,
    blocks array<long>"""
# Aggregation needs over ten times a block's stored size, so blocks are counted in separate parts.
COUNTING_PARTS = 3
# Target bytes of text per chunk of a cell. Each text counts as at least MIN_TEXT_BYTES, which
# also bounds the number of rows per chunk.
CHUNK_BYTES = 512 << 10
MIN_TEXT_BYTES = 4 << 10
NUM_ANCHORS = 8
# Chunk size multiplier for comparing members that the anchors leave unresolved.
LEFTOVER_FACTOR = 8


def _prepare_texts(docs: DataFrame) -> DataFrame:
    """Sanitize texts and add ``owner``, a compact row key. Key collisions only reduce pruning."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("owner"),
        sanitize_text("text").alias("text"),
        F.struct("*").alias("row"),
    )


def _build_sketches(
    texts: DataFrame, keys: list[str], similarity: Similarity
) -> DataFrame:
    """Sketch each text in its own size band and, if needed, in the next band as a ``guest`` row."""

    def sketch_batches(batches: Batches) -> Batches:
        for batch in iter_row_chunks(batches, "text"):
            sets = ShingleSets.of(batch["text"], similarity.width)
            row_indices, min_shared, blocks = similarity.sketch(sets)
            columns = {
                "n_shingles": sets.sizes[row_indices],
                "fingerprint": pa.array(sets.fingerprints()).take(row_indices),
                "guest": np.arange(len(row_indices)) >= len(batch),
                "shared": min_shared,
                "n_blocks": blocks.value_lengths(),
                "blocks": blocks,
            }
            yield pa.record_batch(
                {key: batch[key].take(row_indices) for key in keys} | columns
            )

    use_small_batches(texts.sparkSession)
    schema = ", ".join([*(f"{key} long" for key in keys), SKETCH_SCHEMA])
    return texts.select(*keys, "text").mapInArrow(sketch_batches, schema)


def _select_candidate_texts(texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """Select one text per distinct shingle set that shares enough blocks in a band to match."""
    sketches = sketches.filter("n_shingles > 0")
    sketches = sketches.withColumn("sketch", F.expr("shiftleft(owner, 1) | int(guest)"))
    blocks = sketches.select("sketch", F.explode("blocks").alias("block"))
    block_counts = union_all(
        blocks.filter(F.pmod("block", F.lit(COUNTING_PARTS)) == part)
        .groupBy("block")
        .agg(F.min("sketch").alias("sketch"), F.count("*").alias("holders"))
        for part in range(COUNTING_PARTS)
    )
    unique_counts = (
        block_counts.filter("holders = 1")
        .groupBy("sketch")
        .agg(F.count("*").alias("lone"))
    )
    unique_limits = sketches.groupBy("sketch").agg(
        F.expr("sum(n_blocks) - min(shared) AS spare")
    )
    eligible = unique_limits.join(unique_counts, "sketch", "left").filter(
        "nvl(lone, 0) <= spare"
    )
    min_key = F.min(F.struct("owner", "text_hash")).alias("first")
    representatives = materialize(
        sketches.groupBy("sketch", "guest", "owner", "text_hash", "fingerprint")
        .count()
        .join(eligible, "sketch", "semi")
        .groupBy("fingerprint")
        .agg(min_key, F.expr("greatest(1, sum(IF(guest, 0, count))) AS copies"))
        .select("fingerprint", "copies", "first.*")
    )
    candidates, _ = split_by_bloom_filter(
        texts.select("owner", "text_hash", "text"), representatives, "owner"
    )
    return (
        candidates.dropDuplicates(["owner", "text_hash"])
        .join(representatives, ["owner", "text_hash"])
        .select("fingerprint", "copies", "text")
        .withColumn("bytes", F.greatest(F.octet_length("text"), F.lit(MIN_TEXT_BYTES)))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _assign_cells(candidates: DataFrame, sketches: DataFrame) -> DataFrame:
    """Assign each ``node`` to the ``cell`` of each of its rarest shared blocks (prefix filter)."""
    blocks = sketches.select(
        "node", "guest", "shared", F.explode("blocks").alias("block")
    )
    shared_blocks = materialize(
        blocks.groupBy("block")
        .agg(F.count("*").alias("holders"), F.min("node").alias("leader"))
        .filter("holders > 1")
    )
    # Matches share at least `shared` blocks, so dropping the `shared` - 1 most frequent leaves one.
    leaders = materialize(
        blocks.join(shared_blocks, "block")
        .groupBy("node", "guest", "shared")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "block", "leader"))).alias(
                "blocks"
            )
        )
        .filter("size(blocks) >= shared")
        .selectExpr(
            "node", "slice(blocks.leader, 1, int(size(blocks) - shared + 1)) AS rarest"
        )
        .groupBy("node")
        .agg(
            F.expr(
                "array_distinct(flatten(collect_list(array_distinct(rarest)))) AS leaders"
            )
        )
    )
    leader_cells = leaders.selectExpr("node AS leader", "array_min(leaders) AS home")
    return (
        leaders.select("node", F.explode("leaders").alias("leader"))
        .join(leader_cells, "leader", "left")
        .select(F.coalesce("home", "leader").alias("cell"), "node")
        .distinct()
        .join(candidates.select("node", "bytes"), "node")
    )


def _verify_links(
    members: DataFrame, similarity: Similarity, *sort_cols: str
) -> DataFrame:
    """Merge linked members within each ``tile`` of a cell, using the first member's ``root``."""

    def merge_tile_components(batches: Batches) -> Batches:
        for batch, tiles in iter_group_batches(
            iter_row_chunks(batches, "text"), ["cell", "tile"]
        ):
            sets = ShingleSets.of(batch["text"], similarity.width)
            codes = batch["root"].dictionary_encode().indices.to_numpy()
            root_indices = np.empty(len(batch), np.int64)
            for tile in tiles:
                _, first, inverse = np.unique(
                    codes[tile], return_index=True, return_inverse=True
                )
                root_indices[tile] = tile.start + first[inverse]
                LinkVerifier(sets[tile], similarity).merge_classes(root_indices[tile])
            output = batch.select(["cell", "node", "bytes", "fingerprint"])
            yield output.append_column("root", batch["root"].take(root_indices))

    schema = "cell long, node long, bytes int, fingerprint string, root string"
    return repartition_by_tile(
        members, ["cell", "tile"], *sort_cols, "node"
    ).mapInArrow(merge_tile_components, schema)


def _assign_anchored_chunks(cells: DataFrame, chunk_bytes: int) -> DataFrame:
    """Hash-partition each cell into chunks, copying about ``NUM_ANCHORS`` members to every chunk."""
    sizes = materialize(
        cells.groupBy("cell")
        .agg(
            F.count("*").alias("members"),
            F.ceil(F.sum("bytes") / chunk_bytes).alias("chunks"),
        )
        .filter("members > 1")
    )
    tiles = "IF(ordinary, array(pmod(xxhash64(node), chunks)), sequence(0, chunks - 1))"
    return (
        cells.join(sizes, "cell")
        .withColumn(
            "ordinary", F.pmod(F.xxhash64("cell", "node"), "members") >= NUM_ANCHORS
        )
        .selectExpr("cell", "node", "ordinary", f"explode({tiles}) AS tile")
    )


def _build_leftover_tiles(components: DataFrame, chunk_bytes: int) -> DataFrame:
    """Tile multi-chunk cells to compare members outside the largest component with all members."""
    members = components.groupBy("cell", "node", "bytes").agg(
        F.min("root").alias("root")
    )
    leftover_chunk_bytes = chunk_bytes * LEFTOVER_FACTOR
    sizes = materialize(
        members.groupBy("cell", "root")
        .agg(F.sum("bytes").alias("bytes"))
        .groupBy("cell")
        .agg(
            F.sum("bytes").alias("total"),
            F.max(F.struct("bytes", "root")).alias("main"),
        )
        .filter(f"total > greatest({chunk_bytes}, main.bytes)")
        .selectExpr(
            "cell",
            "main.root AS main",
            f"ceil((total - main.bytes) / {leftover_chunk_bytes}) AS loose",
            f"ceil(main.bytes / {leftover_chunk_bytes}) AS settled",
        )
    )
    chunk = "IF(root = main, loose + pmod(xxhash64(node), settled), pmod(xxhash64(node), loose))"
    partners = "sequence(0, IF(root = main, loose, loose + settled) - 1)"
    tile = "shiftleft(least(chunk, partner), 32) + greatest(chunk, partner)"
    return (
        members.join(sizes, "cell")
        .selectExpr(
            "cell",
            "node",
            "root",
            f"{chunk} AS chunk",
            f"explode({partners}) AS partner",
        )
        .selectExpr("cell", "node", "root", f"{tile} AS tile")
    )


def _count_links(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the linked row count and tile-local ``root`` of each set with links in a tile."""
    tile_key = ["cell", "low", "high"]

    def count_tile_links(batches: Batches) -> Batches:
        for batch, tiles in iter_group_batches(
            iter_row_chunks(batches, "text"), tile_key
        ):
            sets = ShingleSets.of(batch["text"], similarity.width)
            roots = np.arange(len(batch))
            link_counts = np.zeros(len(batch), np.int64)
            for tile in tiles:
                rows = batch[tile]
                verifier = LinkVerifier(sets[tile], similarity)
                chunks = rows["chunk"].to_numpy()
                copies = rows["copies"].to_numpy()
                prior_cells = rows["earlier"].flatten().to_numpy()
                row_indices = rows["earlier"].value_parent_indices().to_numpy()
                for i in range(len(rows) - 1):
                    mask = (chunks != chunks[i]) | rows["low"][0].equals(
                        rows["high"][0]
                    )
                    mask[: i + 1] = False
                    # Count a pair that shares several cells only in the first one.
                    mask[
                        row_indices[np.isin(prior_cells, prior_cells[row_indices == i])]
                    ] = False
                    matches = verifier.partners(i, np.flatnonzero(mask))
                    link_counts[tile][matches] += copies[i]
                    link_counts[tile][i] += copies[matches].sum()
                    merge_components(roots[tile], i, matches)
            columns = {
                "fingerprint": batch["fingerprint"],
                "root": batch["fingerprint"].take(roots),
            }
            yield pa.record_batch(columns | {"links": link_counts}).filter(
                link_counts > 0
            )

    tiles = repartition_by_tile(members, tile_key, "node")
    return tiles.mapInArrow(
        count_tile_links, "fingerprint string, root string, links long"
    )


def _generate_candidates(
    texts: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialize and return document metadata, candidate texts and their cell assignments."""
    keys = ["doc_id", "text_hash", "owner"]
    fingerprint = (
        "IF(n_shingles > 0, fingerprint, concat('empty ', owner)) AS fingerprint"
    )
    with materialized(_build_sketches(texts, keys, similarity)) as sketches:
        rows = materialize(
            sketches.filter("NOT guest").selectExpr(*keys, "n_shingles", fingerprint)
        )
        candidates = materialize(_select_candidate_texts(texts, sketches))
    with materialized(_build_sketches(candidates, ["node"], similarity)) as sketches:
        return rows, candidates, materialize(_assign_cells(candidates, sketches))


def _build_similarity_graph(
    texts: DataFrame, similarity: Similarity, chunk_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return document metadata and links between fingerprints that span every component."""
    rows, candidates, cells = _generate_candidates(texts, similarity)
    members = _assign_anchored_chunks(cells, chunk_bytes).join(candidates, "node")
    members = members.withColumn("root", F.col("fingerprint"))
    components = materialize(_verify_links(members, similarity, "ordinary"))
    leftovers = _build_leftover_tiles(components, chunk_bytes).join(candidates, "node")
    return rows, components.union(_verify_links(leftovers, similarity))


def find_jaccard_components(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its component's min id).

    Null or wordless texts have no shingles and never link. Long texts are not truncated. The
    threshold is inclusive, and duplicate rows are preserved. Rows with a null id link normally;
    ``component_id`` is null only if all ids in the component are null. Other columns are ignored,
    and empty input produces empty output. ``chunk_bytes`` does not affect the result.
    """
    rows, links = _build_similarity_graph(_prepare_texts(docs), similarity, chunk_bytes)
    rows = rows.select("doc_id", "n_shingles", "fingerprint")
    return with_component_min(rows, links, "doc_id", "component_id")


def count_jaccard_links(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Extend :func:`find_jaccard_components` with ``n_links``, the count of other matching rows.

    Pairs are never materialized, but every link between different texts must be verified. Runtime
    is therefore quadratic in the size of a near-duplicate cluster, distributed over many tiles.
    """
    rows, candidates, cells = _generate_candidates(_prepare_texts(docs), similarity)
    num_chunks = F.ceil(F.sum("bytes") / (chunk_bytes * LEFTOVER_FACTOR)).alias(
        "chunks"
    )
    node_cells = cells.groupBy("node").agg(F.collect_list("cell").alias("cells"))
    members = (
        node_cells.withColumn("cell", F.explode("cells"))
        .selectExpr("cell", "node", "filter(cells, other -> other < cell) AS earlier")
        .join(materialize(cells.groupBy("cell").agg(num_chunks)), "cell")
    )
    tiles = replicate_to_tiles(members, F.xxhash64("node")).join(candidates, "node")
    links = materialize(_count_links(tiles, similarity))
    rows = with_link_counts(
        rows.select("doc_id", "n_shingles", "fingerprint"), candidates, links
    )
    return with_component_min(rows, links, "doc_id", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Keep one row, with all its columns, per component of :func:`find_jaccard_components`.

    The row with the lowest id is kept (nulls last), with ties broken by the lowest text hash.
    Rows with the same id and text are deduplicated, even if the text is empty.
    """
    texts = _prepare_texts(docs)
    rows, links = _build_similarity_graph(texts, similarity, chunk_bytes)
    rank = F.struct(F.isnull("doc_id").alias("unnamed"), "owner", "text_hash")
    duplicate_keys = materialize(
        with_component_min(rows, links, rank, "best")
        .groupBy("owner", "text_hash")
        .agg(
            F.count("*").alias("rows"), F.bool_or(rank == F.col("best")).alias("stays")
        )
        .filter("rows > 1 OR NOT stays")
    )
    candidates, unaffected = split_by_bloom_filter(texts, duplicate_keys, "owner")
    retained = candidates.join(
        duplicate_keys.filter("NOT stays"), ["owner", "text_hash"], "anti"
    )
    return unaffected.unionByName(
        retained.dropDuplicates(["owner", "text_hash"])
    ).select("row.*")
