"""Five-stage pipeline that turns raw documents into shuffled shards of token ids.

Each stage takes the Spark session, the previous stage's output, and the table directory. All
stages but the last return the ``documents`` schema and pass extra columns through. See the
underlying operator's docstring for how a stage handles nulls, empty or long texts, ties and
duplicate rows. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.byte_bpe import encode_and_decode
from ledgerwatch.llm.jaccard_join import drop_near_duplicates
from ledgerwatch.llm.mixing import mix_sources
from ledgerwatch.llm.pair_merging import resolve_tokenizer_path
from ledgerwatch.llm.parity_sketches import Similarity
from ledgerwatch.llm.personal_data import default_detector, redact
from ledgerwatch.llm.quality import filter_by_quality
from ledgerwatch.llm.queries import BYTE_RANKS, MIXTURE, train_quality_model, read_table
from ledgerwatch.sources.scratch import materialize, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the nearest-neighbour quality check, are null or have no words."""
    return filter_by_quality(docs, train_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per group of exact or near duplicates. Identical rows are kept once."""
    return drop_near_duplicates(docs, Similarity(width=5, threshold=0.8))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null text stays null."""
    redacted = redact(docs, default_detector(spark))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source (including null) towards its target, using a document at most twice."""
    return mix_sources(docs, MIXTURE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids (none for null text) and the decoded text's SHA-256."""
    passthrough_cols = ("doc_id", "lang", "source")
    tokenized = encode_and_decode(
        docs, resolve_tokenizer_path(BYTE_RANKS), passthrough_cols
    )
    digest = F.sha2("decoded", 256).alias("decoded_sha256")
    return tokenized.select(*passthrough_cols, "n_tokens", "token_ids", digest)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact_personal_data),
    ("mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope():
            docs = materialize(stage(spark, docs, sf_dir), lasting=True)
    return docs
