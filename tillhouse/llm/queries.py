"""Corpus queries, each taking a SparkSession and a directory of `<table>.parquet` files.

The directory contains `documents`, `embeddings`, `labels` and `benchmark`, and is never modified.
Tokenizer files are read from `tokenizer_dir`, or from the TOKENIZER_DIR environment variable's
directory by default.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    lit,
    log2,
    octet_length,
    sha2,
    size,
    transform,
)

from tillhouse.llm.bpe.codec import Codec, compile_codec
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.frames import text_or_empty
from tillhouse.llm.line_dedup import dedup_lines
from tillhouse.llm.near_dedup import SimilarityConfig, find_near_duplicates
from tillhouse.llm.neighbours import build_index, find_nearest_neighbours
from tillhouse.llm.quality import QualityModel, fit_quality_model
from tillhouse.llm.secret_scan import PATTERN_ONLY_EVIDENCE, scan_secrets
from tillhouse.llm.sharding import write_shards
from tillhouse.llm.token_counts import TokenizerFile, count_tokens
from tillhouse.llm.workers import configure_text_session
from tillhouse.operators.rows import repartition_small_input
from tillhouse.sources.scratch import create_scoped_scratch

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
CONTEXT_TOKENS = 2048
NUM_SHARDS = 40
ROW_OVERHEAD_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return configure_text_session(spark).read.parquet(
        f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each vector whose id is divisible by 20, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def train_quality_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> QualityModel:
    """Train a classifier on the quality labels, holding out one of five folds."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )
    length_bucket = floor(log2(coalesce("n_chars", length(text_or_empty()))))
    return fit_quality_model(documents, labels.filter(~_in_fold(0, 5)), [length_bucket])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    documents = _read_documents(spark, data_dir)
    scored_df = train_quality_model(spark, documents, data_dir).score(documents)
    return _select_predictions(scored_df, _in_fold(0, 5), QUALITY_THRESHOLD)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document, starting from an empty cache."""
    tokenizer = TokenizerFile.read(_tokenizer_path("word_bpe_49k.json", tokenizer_dir))
    cache_path = create_scoped_scratch(spark).new_path()
    counts = count_tokens(_read_documents(spark, data_dir), tokenizer, cache_path)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def build_byte_codec(documents: DataFrame, tokenizer_dir: str | None = None) -> Codec:
    """Build the byte-level BPE codec with a lexicon of the documents' frequent words."""
    return compile_codec(documents, _tokenizer_path("byte_bpe_50k.json", tokenizer_dir))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    documents = _read_documents(spark, data_dir)
    codec = build_byte_codec(documents, tokenizer_dir)
    return codec.round_trip(documents).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items match."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus from each document."""
    return dedup_lines(_read_documents(spark, data_dir)).select(
        "doc_id", "text", "n_lines", "n_removed"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.8 on word bigrams."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with pattern-only counts and a digest."""

    def count_findings(kind: str) -> Column:
        findings = F.filter("secrets", lambda secret: secret.kind == kind)
        return size(findings).cast("long").alias(f"n_{kind}")

    def format_spans(secrets: Column | str) -> Column:
        spans = transform(
            secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(spans, ",")

    pattern_only = F.filter(
        "secrets", lambda secret: secret.evidence == PATTERN_ONLY_EVIDENCE
    )
    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_findings, ("assign", "access", "hex")),
        sha2(format_spans(pattern_only), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def mixture_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 40 equal-sized shards stratified by source, and read them back."""
    documents = read_table(spark, data_dir, "documents")
    path = create_scoped_scratch(spark).new_path()
    write_shards(documents, path, NUM_SHARDS)
    input_schema = documents.select("doc_id", "text", "source").schema
    sharded_df = spark.read.schema(
        input_schema.add("slot", "long").add("shard", "integer")
    ).parquet(path)
    return sharded_df.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "documents"))


def _tokenizer_path(name: str, tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


def _in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership by the CRC-32 of `doc_id` as a string. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)
