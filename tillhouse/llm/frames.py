"""Small DataFrame helpers shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    struct,
    translate,
    xxhash64,
)

# At this row count, a table with a few fixed-width columns takes about 30 MB as a hash table.
MAX_BROADCAST_ROWS = 400_000

# For steps that end by writing a table, as their shuffle files are never read again.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def document_key() -> Column:
    """Return a non-null join key that distinguishes rows with the same id by their text hash."""
    return struct(col("doc_id"), xxhash64(text_or_empty()).alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a materialized, fixed-width table with at most `max_rows` rows."""
    return broadcast(df) if df.count() <= max_rows else df


def bounded_sample(
    df: DataFrame, key: Column, sample_size: int, total_rows: int
) -> DataFrame:
    """Sample up to `sample_size` of the `total_rows` rows, taking the smallest key hashes.

    Rows are pre-filtered by hash, so only about twice `sample_size` rows reach a single task.
    """
    unit_hash = pmod(xxhash64(key), lit(2**53)) / 2**53
    return (
        df.filter(unit_hash < (2 * sample_size + 50) / max(total_rows, 1))
        .orderBy(unit_hash, key)
        .limit(sample_size)
    )
