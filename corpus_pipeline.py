"""Corpus pipeline: quality filtering, line and document dedup, decontamination and BPE encoding.

Each stage takes the session, the previous stage's output and the input directory, which contains
the `labels` and `benchmark` tables. All stages except the last preserve the input columns,
regardless of their names. Any column may be null, long texts are never truncated, and empty input
produces empty output. Deduplication keeps the smallest id and collapses identical rows into one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tillhouse.llm.decontamination import drop_contaminated, find_contamination
from tillhouse.llm.frames import text_or_empty
from tillhouse.llm.line_dedup import dedup_lines
from tillhouse.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tillhouse.llm.queries import (
    QUALITY_THRESHOLD,
    build_byte_codec,
    train_quality_model,
    read_table,
)
from tillhouse.llm.workers import configure_text_session
from tillhouse.operators.rows import repartition_small_input
from tillhouse.sources.scratch import (
    ScratchFolder,
    create_scoped_scratch,
    scratch_owner,
)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below the threshold.

    Null text is scored as an empty string. If no documents are labelled, all are kept.
    """
    prefixed_df = _prefix_extra_columns(docs)
    scored_df = train_quality_model(spark, prefixed_df, sf_dir).score(prefixed_df)
    return (
        scored_df.filter(col("score") >= QUALITY_THRESHOLD)
        .drop("score")
        .toDF(*docs.columns)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that become blank as a result.

    `n_chars` is recomputed for modified documents. Null and blank texts pass through unchanged.
    """
    configure_text_session(spark)
    is_modified = col("n_removed") > 0
    n_chars = when(is_modified, length("text")).otherwise(col("n_chars"))
    return (
        dedup_lines(_prefix_extra_columns(docs))
        .filter(~is_modified | col("text").rlike(r"\S"))
        .withColumn("n_chars", n_chars)
        .drop("n_lines", "n_removed")
        .toDF(*docs.columns)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each connected component of near-duplicates.

    Documents match at a Jaccard similarity of at least 0.8 on five-word shingles. Documents with
    no words or a null id never match and are kept.
    """
    configure_text_session(spark)
    return drop_near_duplicates(docs, find_near_duplicates(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are at least 5% benchmark text and leave the rest unchanged."""
    return drop_contaminated(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `token_ids` and whether they decode back to the original text.

    Null text produces no tokens.
    """
    configure_text_session(spark)
    encoded_df = build_byte_codec(docs).round_trip(docs)
    return encoded_df.select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == text_or_empty()).alias("round_trip"),
    )


STAGES = [
    ("quality", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet.

    Outputs are written to the shared checkpoint directory, and only the final one is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_scratch = create_scoped_scratch(spark)
    with ScratchFolder(spark) as intermediate_scratch:
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            with scratch_owner():
                scratch = (
                    output_scratch
                    if stage_number == len(STAGES)
                    else intermediate_scratch
                )
                docs = scratch.save(stage(spark, repartition_small_input(docs), sf_dir))
    return docs


def _prefix_extra_columns(docs: DataFrame) -> DataFrame:
    """Rename pass-through columns to `extra_<index>` so that operators cannot overwrite them."""
    core_columns = ("doc_id", "text", "n_chars")
    names = [
        name if name in core_columns else f"extra_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return docs.toDF(*names)
