"""Mixing sources to target weights, in shards that are each a fair sample of the mix.

Each source's documents are put in a seeded random order, repeated as far as its target needs, and
cut into blocks of equally many words. A binary tree over the shards then splits the sources' exact
block quotas: each node gives its left half a multivariate hypergeometric draw, which is how a
global shuffle of all blocks would fall, without making one. A shard draws its blocks through a
permutation, so no two shards get the same block, and shuffles its documents locally.

Everything is SQL, and all planning works on narrow rows. Randomness comes from hashes of the seed
and the data alone, so reruns and retried tasks agree. The sources are meant to be the parts of a
recipe, thousands at most: one task weighs them, and a node of the tree has a number for each.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.expressions import let, quote_identifier
from ledgerwatch.operators.joins import lookup
from ledgerwatch.sources.scratch import materialize

# The most copies of one row that are numbered in one place.
COPY_BATCH_SIZE = 10_000
# A prime above any quota, so that multiplying by it permutes a source's blocks.
STRIDE = 2**31 - 1
LEVELS_PER_STAGE = 8
# Beyond this many shards, a partition holds several, one after another.
MAX_PARTITIONS = 100_000


@dataclass(frozen=True)
class Mixture:
    """What a mix should hold, in words.

    Attributes:
        weights: by source, where a missing source gets nothing; or a sequence that is dealt over
            and over to the sources in code point order, null last.
        share: the size of the mix as a multiple of the corpus.
        max_epochs: how often a document may be used. What a source cannot give within this limit
            is shared among the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 1
    block_words: int = 1 << 14
    shard_blocks: int = 256
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.share < 0:
            raise ValueError(
                "weights are needed, and neither they nor the share may be negative"
            )
        if min(self.max_epochs, self.block_words, self.shard_blocks) < 1:
            raise ValueError("epochs, blocks and shards must not be empty")

    def weight(self) -> Column:
        """The weight of a ``source`` that is the ``number``-th in order."""
        if not isinstance(self.weights, Mapping):
            return F.lit(list(map(float, self.weights)))[
                F.col("number") % len(self.weights)
            ]
        own = (
            F.when(F.col("source").eqNullSafe(name), w)
            for name, w in self.weights.items()
        )
        return F.coalesce(*own, F.lit(0.0))


def _row_key(docs: DataFrame) -> Column:
    """Equal for rows that are equal in every column."""
    others = F.struct(
        *(quote_identifier(name) for name in docs.columns if name != "text")
    )
    return F.unhex(F.md5(F.concat(F.to_json(others), F.xxhash64("text"))))


def _compute_doc_sizes(docs: DataFrame, seed: int) -> DataFrame:
    """A narrow row for each document, with its ``lot``: its place in the random order."""
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    distinct = docs.groupBy(
        _row_key(docs).alias("key"), "doc_id", "source", size.cast("long").alias("size")
    ).agg(F.count("*").alias("copies"))
    last = f"least(first + {COPY_BATCH_SIZE}, copies) - 1"
    return (
        distinct.selectExpr(
            "*", f"explode(sequence(0L, copies - 1, {COPY_BATCH_SIZE})) AS first"
        )
        .repartition("key", "first")
        .selectExpr("*", f"explode(sequence(first, {last})) AS copy")
        .withColumn("lot", F.xxhash64(F.lit(seed), "key", "copy"))
        .drop("copies", "first", "copy")
    )


def _compute_source_targets(rows: DataFrame, mixture: Mixture) -> DataFrame:
    """One row per source, with its ``target`` in words and its ``quota`` of blocks."""
    sources = (
        rows.groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            F.ceil(F.sqrt(F.count("*"))).alias("stretches"),
        )
        .withColumn(
            "number",
            F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1,
        )
        .withColumn("weight", mixture.weight())
        .withColumn(
            "cap", F.signum("weight") * F.col("source_size") * mixture.max_epochs
        )
    )
    # Sources reach their caps in this order. The true level of words per weight is the highest of
    # those at which the sources before one are full and the others share the rest.
    order = Window.orderBy(F.try_divide("cap", "weight"), "number")
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.sum("cap").over(order) - F.col("cap")
    sharing = (
        F.sum("weight").over(everything) - F.sum("weight").over(order) + F.col("weight")
    )
    level = F.try_divide(
        F.sum("source_size").over(everything) * mixture.share - full, sharing
    )
    return (
        sources.withColumn("level", level)
        .withColumn(
            "target", F.least("cap", F.max("level").over(everything) * F.col("weight"))
        )
        .withColumn("quota", F.ceil(F.col("target") / mixture.block_words))
        .drop("weight", "cap", "level")
    )


def _with_offsets(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the target's columns and ``offset``: the source's words before the document.

    A source of n documents is summed in about √n stretches, so no window sees more than √n rows.
    """
    own = targets.withColumnRenamed("source", "named")
    rows = rows.join(own, F.col("source").eqNullSafe(F.col("named")))
    rows = rows.withColumn("stretch", F.pmod("lot", "stretches"))
    before = F.sum("words").over(
        Window.partitionBy("number").orderBy("stretch")
    ) - F.col("words")
    stretches = materialize(
        rows.groupBy("number", "stretch")
        .agg(F.sum("size").alias("words"))
        .select("number", "stretch", before.alias("start"))
    )
    within = Window.partitionBy("number", "stretch").orderBy("lot", "key")
    offset = F.col("start") + F.sum("size").over(within) - F.col("size")
    return rows.join(stretches, ["number", "stretch"]).withColumn("offset", offset)


def _hypergeometric(seed: str) -> str:
    """How many of ``wanted`` blocks, drawn from a ``pool``, are among ``own`` marked ones.

    One pass over the outcomes within eight deviations picks one in proportion to its chance.
    """
    uniform = f"shiftrightunsigned(xxhash64({seed}, hits), 11) / {2**53}D"
    ratio = "double(own - hits) * (wanted - hits) / (hits + 1) / (pool - own - wanted + hits + 1)"
    return let(
        f"""aggregate(
            sequence(greatest(0, wanted + own - pool, floor(mean - reach)),
                     least(own, wanted, ceil(mean + reach))),
            named_struct('chance', 1D, 'total', 0D, 'pick', 0L),
            (walk, hits) -> named_struct(
                'chance', walk.chance * {ratio},
                'total', walk.total + walk.chance,
                'pick', IF({uniform} * (walk.total + walk.chance) < walk.chance, hits, walk.pick)),
            walk -> walk.pick)""",
        population="greatest(pool, 1D)",
        mean="own / population * wanted",
        reach="8 * sqrt(mean * (1 - own / population) * (1 - wanted / population)) + 8",
    )


def split_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Give each ``block`` of each source ``number`` a ``shard``, from the sources' ``quota``.

    Sources are numbered from 0 without gaps. The shards' sizes differ by one block at most. A node
    of the tree is one row, with a number for each source.
    """
    listed = F.sort_array(F.collect_list(F.struct("number", "quota")))["quota"]
    nodes = quotas.agg(
        listed.alias("quotas"), F.sum("quota").alias("blocks")
    ).selectExpr(
        "*",
        "0L AS low",
        f"{shards}L AS high",
        "transform(quotas, quota -> 0L) AS firsts",
    )
    draw = let(
        "struct(pool - own AS pool, wanted - got AS wanted, array_append(urn.got, got) AS got)",
        pool="urn.pool",
        wanted="urn.wanted",
        got=_hypergeometric(f"{seed}, low, high, size(urn.got)"),
    )
    left = f"""aggregate(
        quotas,
        named_struct(
            'pool', blocks * high DIV {shards} - blocks * low DIV {shards},
            'wanted', blocks * middle DIV {shards} - blocks * low DIV {shards},
            'got', CAST(array() AS array<long>)),
        (urn, own) -> {draw},
        urn -> urn.got)"""
    halves = """inline(array(
        struct(low, middle AS high, firsts, drawn AS quotas),
        struct(middle AS low, high,
               zip_with(firsts, drawn, (first, got) -> first + got) AS firsts,
               zip_with(quotas, drawn, (quota, got) -> quota - got) AS quotas)))"""
    for level in range(1, (shards - 1).bit_length() + 1):
        nodes = nodes.selectExpr("*", "(low + high) DIV 2 AS middle")
        nodes = nodes.selectExpr("*", f"{left} AS drawn").selectExpr("blocks", halves)
        nodes = nodes.filter("low < high")
        nodes = (
            nodes
            if level % LEVELS_PER_STAGE
            else materialize(nodes.repartition(256, "low"))
        )
    shares = nodes.selectExpr(
        "low", "posexplode(arrays_zip(firsts, quotas)) AS (number, own)"
    )
    return (
        shares.filter("own.quotas > 0")
        .join(quotas.select("number", "quota"), "number")
        .selectExpr(
            "*", "explode(sequence(own.firsts, own.firsts + own.quotas - 1)) AS slot"
        )
        .selectExpr("number", f"slot * {STRIDE} % quota AS block", "int(low) AS shard")
    )


def _build_plan(docs: DataFrame, mixture: Mixture) -> tuple[DataFrame, int]:
    rows = materialize(_compute_doc_sizes(docs, mixture.seed))
    targets = materialize(_compute_source_targets(rows, mixture))
    shards = math.ceil(
        (targets.agg(F.sum("quota")).first()[0] or 1) / mixture.shard_blocks
    )
    blocks = materialize(split_quotas(targets, shards, mixture.seed))

    starts = f"""filter(
        transform(sequence(0, {mixture.max_epochs - 1}), epoch -> offset + epoch * source_size),
        begin -> size > 0 AND begin + size / 2 < target)"""
    # An unused document gets a block that does not exist, and not one null key for all of them.
    block = f"nvl(begin DIV {mixture.block_words}, -1 - offset DIV {mixture.block_words} - stretch)"
    draws = (
        _with_offsets(rows, targets)
        .selectExpr("*", f"posexplode_outer({starts}) AS (epoch, begin)")
        .withColumn("block", F.expr(block))
        .join(blocks, ["number", "block"], "left")
    )
    named = [
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "key",
        "lot",
        "epoch",
        "shard",
    ]
    return draws.select(*named), shards


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """One row for each use of a document, with its ``epoch`` and ``shard``; both null if unused.

    The rows also hold ``doc_id``, ``source``, ``size`` in words, ``source_size`` and ``target``;
    ``key`` and ``lot`` tell the input rows apart. A source misses its target by at most half of one
    document. Null is a source like any other, a null id changes nothing, and each of several equal
    rows counts by itself. A null or wordless text is never used, and a long one is never cut. An
    empty table gives an empty plan.
    """
    return _build_plan(docs, mixture)[0]


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """The rows that :func:`plan_mix` uses, with all columns: one shuffled shard per partition."""
    plan, shards = _build_plan(docs, mixture)
    uses = plan.filter("shard IS NOT NULL").select(
        "key", F.struct("shard", F.xxhash64("lot", "epoch").alias("place")).alias("use")
    )
    rows = docs.select(_row_key(docs).alias("key"), F.struct("*").alias("row"))
    return (
        lookup(materialize(uses), rows.dropDuplicates(["key"]), "key", "inner")
        .repartitionById(min(shards, MAX_PARTITIONS), F.col("use.shard"))
        .sortWithinPartitions("use.shard", "use.place")
        .select("row.*")
    )
