"""Test corpora and helpers. All texts are synthetic."""

import os
import random
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])

# Column names that operators use internally, added to inputs to test for name collisions.
INTERNAL_COLUMN_NAMES = (
    "about bits bucket cell chunk content copy count digest document draw features first fraction "
    "hashes hit_words kept label line metadata place rank row size start tokens weight window words"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate seeded random text with a Zipf-like word frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join("aeioubdklm"[int(digit)] for digit in str(7 * n)) for n in word_ids
    )


def make_distinct_words(prefix: str, count: int, first: int = 0) -> str:
    return " ".join(f"{prefix}{i}" for i in range(first, first + count))


# Exceeds the size of a single batch slice.
VERY_LONG_TEXT = generate_text(99, 500_000)

# Null, empty, blank and very long texts, a duplicate row, a duplicate id and null ids.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\n "),
    (9004, VERY_LONG_TEXT),
    (9005, "twice the same row"),
    (9005, "twice the same row"),
    (9006, "one of an id's texts"),
    (9006, "ÉTÉ 🌿 中文\x00 and its other"),
    (None, "without any id"),
    (None, None),
]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a (`doc_id`, `text`) DataFrame with `INTERNAL_COLUMN_NAMES` as extra columns."""
    ids, texts = zip(*rows) if rows else ([], [])
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).withColumns(
        dict.fromkeys(INTERNAL_COLUMN_NAMES, lit("extra"))
    )


def make_labels_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    ids, labels = zip(*rows) if rows else ([], [])
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "label": pa.array(labels, pa.int32())}
    )
    return spark.createDataFrame(table)


def preserves_extra_columns(df: DataFrame) -> bool:
    return set(df.select(*INTERNAL_COLUMN_NAMES).first()) == {"extra"}


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, matching the order of `tests.helpers.values`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
