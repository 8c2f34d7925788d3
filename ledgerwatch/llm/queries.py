"""Run each operator with standard parameters on a directory of tables and report per-row results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.batches import sanitize_text
from ledgerwatch.llm.byte_bpe import encode_and_decode
from ledgerwatch.llm.chat_windows import format_conversations, digest_windows
from ledgerwatch.llm.embedding_duplicates import find_near_duplicate_vectors
from ledgerwatch.llm.jaccard_join import find_jaccard_components
from ledgerwatch.llm.mixing import Mixture, plan_mix
from ledgerwatch.llm.pair_merging import resolve_tokenizer_path
from ledgerwatch.llm.parity_sketches import Similarity
from ledgerwatch.llm.personal_data import default_detector, find_personal_data
from ledgerwatch.llm.quality import QualityModel, fit_quality, score_quality
from ledgerwatch.llm.span_generators import BASE_GENERATORS, KINDS
from ledgerwatch.llm.token_counts import count_tokens
from ledgerwatch.llm.top_k import ForestIndex, quantize
from ledgerwatch.llm.url_filters import ALLOW, BLOCK, classify_urls, create_url_rules

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
TOKEN_LIMIT = 2048
MIXTURE = Mixture(weights=(5, 2, 1), share=1.5, max_epochs=2)
URL_RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(
        docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        F.octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    return encode_and_decode(
        docs, resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir)
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    return find_jaccard_components(
        read_table(spark, data_dir, "documents"), Similarity(4, 0.85)
    )


def chat_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Hash each conversation's turns and loss text, as reconstructed from its training windows."""
    return digest_windows(
        format_conversations(turns, resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, by a direct rule match or as an alias."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), create_url_rules(spark, URL_RULES)
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for each id divisible by 100."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return ForestIndex.build(vectors).search(vectors.filter("vec_id % 100 = 0"), k=10)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts and digest, plus a list of all its PII spans."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span.kind == kind)

    def serialize_spans(kinds: Sequence[str]) -> Column:
        spans = F.concat(*map(filter_spans, kinds))
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    base_kinds = [generator.kind for generator in BASE_GENERATORS]
    docs = read_table(spark, data_dir, "documents")
    return find_personal_data(docs, default_detector(spark)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(base_kinds), 256).alias("base_sha256"),
        serialize_spans(KINDS).alias("spans"),
    )


def is_holdout() -> Column:
    """Return a predicate selecting the third of document ids held out for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_holdout())
    return fit_quality(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", is_holdout().alias("held_out"), "score", predicted)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and cluster at a cosine threshold of 0.95."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def mixture_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the mixture samples from each document, and the assigned shards."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), MIXTURE)
    shards = F.array_join(
        F.sort_array(F.collect_list("shard")).cast("array<string>"), ","
    )
    return (
        plan.groupBy("key", "lot", "doc_id", "size", "source_size", "target")
        .agg((F.count("shard") * F.col("size")).alias("taken"), shards.alias("shards"))
        .drop("key", "lot")
    )
