"""Benchmark contamination detection and removal, using only built-in DataFrame functions.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. An
n-gram (the `window` column) is `width` consecutive words of a benchmark item, or all the words of a
shorter item.

The benchmark n-grams are hashed into a single-hash Bloom filter, which is broadcast. Document
n-grams are tested against it without a shuffle, and only those that pass are compared exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    flatten,
    greatest,
    isnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.functions.binding import let
from tillhouse.llm.frames import (
    ascii_lower,
    document_key,
    unique_column_name,
    text_or_empty,
)
from tillhouse.operators.rows import join_aggregate
from tillhouse.sources.scratch import ScratchFolder, saved

# The ASCII characters other than letters and digits.
SEPARATOR_CHARS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

# The Bloom filter has 2 ** 21 cells of 64 bits, and only non-zero cells are sent. This bounds the
# broadcast size: a larger benchmark only lets more false positives through to the exact comparison.
CELL_BITS = 21


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, width: int = 13, min_percent: int = 5
) -> DataFrame:
    """Check documents against `benchmark` (`item_id`, `text`), returning one finding per row.

    A word is a hit if it is part of a matching n-gram. The output columns are `doc_id`, `n_words`,
    `n_hit`, `hit_words` (zero-based positions), `item_ids` (as sorted strings), `contaminated` (at
    least one hit, and at least `min_percent` percent of the words) and `document`, the join key
    used by `drop_contaminated` and `remove_passages`.

    A null text has no words. An item with a null id produces hits but is not listed, and duplicate
    items count once. Rows with a null or duplicate `doc_id` are each evaluated on their own text.
    """
    with ScratchFolder(documents.sparkSession) as scratch:
        ngrams = scratch.save(_build_benchmark_ngrams(benchmark, width))
        scanned = scratch.save(_scan_for_ngrams(documents, ngrams))
        spans = collect_set(struct("start", F.size("window").alias("size")))
        positions = transform(
            spans, lambda span: sequence(span.start, span.start + span.size - 1)
        )
        hits = (
            scanned.join(ngrams, "window")
            .groupBy("document")
            .agg(
                sort_array(array_distinct(flatten(positions))).alias("hit_words"),
                sort_array(collect_set("item_id")).alias("item_ids"),
            )
        )
        hit_words = coalesce("hit_words", array())
        n_hit = F.size(hit_words).cast("long")
        return saved(
            join_aggregate(
                scanned.filter("start IS NULL"), hits, ["document"], "left"
            ).select(
                "document.doc_id",
                "n_words",
                n_hit.alias("n_hit"),
                hit_words.alias("hit_words"),
                coalesce("item_ids", array()).alias("item_ids"),
                ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
                    "contaminated"
                ),
                "document",
            )
        )


def drop_contaminated(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Drop the documents flagged as contaminated in `findings`, leaving the rest unchanged."""
    key_col = unique_column_name(documents, "document")
    contaminated = saved(
        findings.filter("contaminated").select("document").distinct()
    ).toDF(key_col)
    return documents.join(contaminated, document_key() == col(key_col), "anti")


def remove_passages(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Remove the matched words and their trailing separators from each text, keeping all rows."""
    key_col = unique_column_name(documents, "document")
    hits_col = unique_column_name(documents, "hit_words")
    hits = saved(
        findings.filter("n_hit > 0").select("document", "hit_words").distinct()
    )
    leading_separators = regexp_extract("text", f"^[{SEPARATOR_CHARS}]*", 0)
    raw_words = regexp_extract_all(
        "text", lit(f"[^{SEPARATOR_CHARS}]+[{SEPARATOR_CHARS}]*"), 0
    )

    def concat_unmatched(words: Column) -> Column:
        positions = array_except(sequence(lit(0), F.size(words) - 1), hits_col)
        return array_join(transform(positions, lambda position: words[position]), "")

    cleaned_text = concat(leading_separators, let(raw_words, concat_unmatched))
    return (
        documents.join(
            hits.toDF(key_col, hits_col), document_key() == col(key_col), "left"
        )
        .withColumn("text", when(isnull(hits_col), col("text")).otherwise(cleaned_text))
        .drop(key_col, hits_col)
    )


def _extract_words() -> Column:
    return regexp_extract_all(
        ascii_lower(text_or_empty()), lit(f"[^{SEPARATOR_CHARS}]+"), 0
    )


def _build_benchmark_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("string"), _extract_words().alias("words")
    )
    starts = sequence(lit(1), greatest(F.size("words") - width + 1, lit(1)))
    ngram = explode(transform(starts, lambda start: F.slice("words", start, width)))
    return (
        items.filter("size(words) > 0")
        .select("item_id", ngram.alias("window"))
        .distinct()
    )


def _scan_for_ngrams(documents: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Return a null-`start` row per document, plus a row per n-gram that passes the filter."""
    bloom_filter = (
        _with_bit_position(ngrams, xxhash64(_hash_words("window")))
        .groupBy("cell")
        .agg(bit_or("bit").alias("bits"))
    )
    ngram_sizes = [
        size for (size,) in ngrams.select(F.size("window")).distinct().collect()
    ]
    size = col("size")
    start = col("start")
    n_words = F.size("words")
    starts = when(size <= n_words, sequence(lit(0), n_words - size))
    exploded = (
        documents.select(
            document_key().alias("document"), _extract_words().alias("words")
        )
        .withColumn("hashes", _hash_words("words"))
        .withColumn("size", explode(lit([None, *ngram_sizes]).cast("array<int>")))
        .withColumn("start", explode_outer(starts))
    )
    is_candidate = start.isNotNull() & (col("bits").bitwiseAND(col("bit")) != 0)
    return (
        _with_bit_position(exploded, xxhash64(F.slice("hashes", start + 1, size)))
        .join(broadcast(bloom_filter), "cell", "left")
        .filter(size.isNull() | is_candidate)
        .select(
            "document",
            n_words.cast("long").alias("n_words"),
            "start",
            F.slice("words", start + 1, size).alias("window"),
        )
    )


def _hash_words(words: str) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _with_bit_position(rows: DataFrame, fingerprint: Column) -> DataFrame:
    """Add the fingerprint's Bloom filter `cell` index and its `bit` mask within that cell."""
    bit_index = col("fingerprint").bitwiseAND(63).cast("int")
    return rows.withColumn("fingerprint", fingerprint).withColumns(
        {
            "cell": shiftrightunsigned("fingerprint", 64 - CELL_BITS),
            "bit": call_function("shiftleft", lit(1).cast("long"), bit_index),
        }
    )
