"""Exact near-duplicate line removal, using only DataFrame functions.

This is a set-similarity self-join based on Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008). Each line's tokens are sorted by ascending frequency, so two similar
lines must share a token in their prefixes. Lines are joined on that token within a size band. The
candidate pairs are then pruned by a length filter, a positional filter and a bitmap filter (Sandes
et al., "Bitmap Filter", 2017). The filters have no false negatives, and the remaining pairs are
verified against the actual tokens.

One earlier match is enough to mark a line as a duplicate, so a cluster of similar lines is not
expanded into all its pairs. Each line is first compared with its best candidate among the earliest
lines, and only the few unresolved lines are then compared with all their candidates.
"""

from fractions import Fraction
from functools import partial, reduce
from math import inf
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_intersect,
    array_join,
    array_size,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    flatten,
    floor,
    greatest,
    ifnull,
    inline,
    isnull,
    lit,
    log,
    log2,
    lower,
    ltrim,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillhouse.functions.binding import let, with_struct_fields
from tillhouse.llm.frames import (
    SHUFFLE_CLEANUP_CONF,
    broadcast_if_small,
    document_key,
    unique_column_name,
    text_or_empty,
)
from tillhouse.operators.rows import union_by_name
from tillhouse.session import configured
from tillhouse.sources.scratch import ScratchFolder, saved

# Unresolved lines are probed against each token's earliest entries, initially MAX_PROBE_ENTRIES of
# them. Probing can repeat while a token has more than HOT_TOKEN_THRESHOLD unresolved entries.
HOT_TOKEN_THRESHOLD = 128
MAX_PROBE_ENTRIES = 4

# A line's bitmap has 64 bins. Above this token count, a second bitmap splits each bin in two.
SHORT_LINE_THRESHOLD = 64

# Width of the token hash used by the filters, leaving an int's high bits for the token frequency.
# Colliding tokens are still counted separately, so collisions add candidates but never drop any.
HASH_BITS = 25

# A counting task shuffles nearly all counters regardless of input size, so each reads several files.
FILES_PER_COUNT = 8

# Whitespace characters, other than a space, that can occur within a line.
INLINE_WHITESPACE = "\t\v\f\r"

DEDUP_SPARK_CONF = SHUFFLE_CLEANUP_CONF | {
    # Token frequencies are looked up in an array returned by an uncorrelated subquery.
    "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions": "true",
    # The JVM's built-in lowercasing is twice as fast as ICU's.
    "spark.sql.icu.caseMappings.enabled": "false",
    # The intermediate tables are mostly hashes, which do not benefit from dictionary encoding.
    "parquet.enable.dictionary": "false",
    "parquet.compression.codec.zstd.level": "1",
    "spark.sql.parquet.compression.codec": "zstd",
    # The legacy format writes arrays much faster because it does not wrap each element in a group.
    "spark.sql.parquet.writeLegacyFormat": "true",
    # Rows buffered for a single token spill to disk above this threshold.
    "spark.sql.sortMergeJoinExec.buffer.in.memory.threshold": "1000000",
}
# Size the first-level fast hash map of each task's hash aggregate to hold all the counters.
TOKEN_COUNT_SPARK_CONF = {"spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19"}


def dedup_lines(
    documents: DataFrame, threshold: float = 0.8, counters: int = 2**18
) -> DataFrame:
    """Remove near-duplicate lines from `text` and add `n_lines` and `n_removed`, keeping all rows.

    Text is split into lines on line feeds, and into lowercased tokens on ASCII whitespace. A line
    is removed if the Jaccard similarity between its token set and that of any earlier line, removed
    or not, is at least `threshold`. Lines are ordered by `doc_id` (nulls last), then by position.

    Blank lines are always kept. A null text stays null and has zero lines. Texts that share an id
    are ordered by their hash. Rows with the same id and text are treated as one document and get
    the same result. Token frequencies are estimated in a hash table of size `counters`, ideally a
    power of two. The size determines how well rare tokens are distinguished from common ones, so it
    affects performance but never the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    spark = documents.sparkSession
    min_similarity = Fraction(max(threshold, 1e-6)).limit_denominator(10**6)
    texts = documents.select(
        document_key().alias("document"), text_or_empty().alias("text")
    )
    with ScratchFolder(spark) as scratch, configured(spark, DEDUP_SPARK_CONF):
        lines = scratch.save(_get_distinct_lines(texts))
        with configured(spark, TOKEN_COUNT_SPARK_CONF):
            frequencies = scratch.save(_estimate_token_frequencies(lines, counters))
        entries = _build_prefix_index(lines, frequencies, counters, min_similarity)
        duplicates = _find_duplicate_lines(
            entries, lines, texts, min_similarity, scratch
        )
        retained_lines = saved(
            lines.join(broadcast_if_small(duplicates), "line", "anti")
            .select("place.document.*", "place.line_no")
            # A document's lines are spread across partitions, so partial aggregation would not help.
            .repartition("text_hash", "doc_id")
            .groupBy("text_hash", "doc_id")
            .agg(collect_list("line_no").alias("kept"))
            .select(struct("doc_id", "text_hash").alias("document"), "kept")
        )
    return _rebuild_documents(documents, retained_lines)


def _tokenize_line(line_col: str) -> Column:
    """Return a line's distinct tokens, skipping the regex if spaces are its only whitespace."""
    has_other_whitespace = reduce(
        or_, (col(line_col).contains(char) for char in INLINE_WHITESPACE)
    )
    normalized = when(
        has_other_whitespace, regexp_replace(line_col, r"\s", " ")
    ).otherwise(col(line_col))
    return array_except(split(lower(normalized), " "), lit([""]))


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per line, with its `text` and its sort key, `place`."""
    lines = texts.select(
        "document", posexplode(split("text", "\n")).alias("line_no", "text")
    )
    sort_key = struct(isnull("document.doc_id").alias("unnamed"), "document", "line_no")
    return lines.select(sort_key.alias("place"), "text")


def _hashed(word: Column) -> Column:
    return shiftrightunsigned(F.hash(word), 32 - HASH_BITS)


def _get_distinct_lines(texts: DataFrame) -> DataFrame:
    """Return each distinct non-blank line's id, first `place`, token hashes and bitmaps."""

    def build_signature(tokens: Column) -> Column:
        low_bits = _parity_bitmap(tokens, below=2 ** (HASH_BITS - 1))
        return struct(
            tokens.alias("tokens"),
            _parity_bitmap(tokens).alias("all_bits"),
            when(F.size(tokens) > SHORT_LINE_THRESHOLD, low_bits).alias("low_bits"),
        )

    lines = _explode_lines(texts).filter(~_is_blank(col("text")))
    # This is a sort-based aggregation, so leading with the hash avoids most string comparisons.
    grouped = lines.withColumn("hash", F.hash("text")).groupBy("hash", "text")
    first_occurrences = grouped.agg(F.min("place").alias("place"))
    signatures = with_struct_fields(
        first_occurrences,
        let(transform(_tokenize_line("text"), _hashed), build_signature),
    )
    return signatures.drop("hash", "text").withColumn(
        "line", monotonically_increasing_id()
    )


def _estimate_token_frequencies(lines: DataFrame, counters: int) -> DataFrame:
    """Return one row with each counter's log-scaled token count, stored in an int's high bits."""
    spark = lines.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        len(lines.inputFiles()) // FILES_PER_COUNT,
    )
    tokens = lines.coalesce(n_partitions).select(explode("tokens").alias("token"))
    counter_ids = tokens.select(col("token").bitwiseAND(counters - 1).alias("id"))
    signed_log_count = F.least(floor(3 * log2("count")), lit(127)).cast("int") - 64
    level = shiftleft(signed_log_count, HASH_BITS).alias("level")
    pages = (
        counter_ids.union(spark.range(counters))
        .groupBy("id")
        .count()
        .groupBy(shiftright("id", 12).alias("page"))
        .agg(sort_array(collect_list(struct("id", level)))["level"].alias("levels"))
    )
    sorted_pages = sort_array(collect_list(struct("page", "levels")))
    return pages.select(flatten(sorted_pages["levels"]).alias("levels"))


def _build_prefix_index(
    lines: DataFrame, frequencies: DataFrame, counters: int, least: Fraction
) -> DataFrame:
    """Return one row per prefix `token`, with its `position` and the line's size and bitmaps.

    The token's high bits encode a size band, and two lines are joined in the band of the larger
    one. A line that could match a line in the next band is indexed there too, using the shorter
    prefix that is sufficient for the smaller line of a pair.
    """
    numerator = least.numerator
    denominator = least.denominator
    base = float(max(2, least**-2))
    levels = frequencies.scalar()
    size = col("size")
    band = col("band")

    def to_sort_key(token: Column) -> Column:
        # The negative index locates the token's counter from the end of the array.
        level = element_at(levels, token.bitwiseOR(-counters))
        # Arrays with non-nullable elements sort much faster.
        return coalesce(level.bitwiseOR(token), lit(0))

    def get_band(n_tokens: Column) -> Column:
        return floor(log(base, n_tokens)).cast("int")

    # A projection uses codegen around its lambdas, whereas a generator would be fully interpreted.
    signatures = lines.select(
        "line",
        coalesce(F.size("tokens"), lit(0)).cast("long").alias("size"),
        coalesce("all_bits", lit(0)).alias("all_bits"),
        "low_bits",
        sort_array(transform("tokens", to_sort_key)).alias("rarest_first"),
    )
    bands = sequence(get_band(size), get_band(size * denominator / numerator))
    cross_band_overlap = (
        (size + floor(F.pow(base, band))) * numerator / (denominator + numerator)
    )
    min_overlap = ceil(
        when(band == get_band(size), size * numerator / denominator).otherwise(
            cross_band_overlap
        )
    )
    prefix = F.slice(
        "rarest_first", 1, greatest(size - min_overlap + 1, lit(0)).cast("int")
    )
    join_key = (
        col("token").bitwiseAND(2**HASH_BITS - 1).bitwiseOR(shiftleft(band, HASH_BITS))
    )
    return (
        signatures.withColumn("band", explode(bands))
        .select("*", posexplode(prefix).alias("position", "token"))
        .withColumn("token", join_key)
        .drop("rarest_first", "band")
    )


def _parity_bitmap(tokens: Column, below: int | None = None) -> Column:
    """Build a 64-bit bitmap of each bin's token count parity, counting only tokens < `below` if set."""

    def toggle_bit(bitmap: Column, token: Column) -> Column:
        # The shift uses only the token's lowest six bits.
        toggled = bitmap.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("long"), token)
        )
        return (
            toggled if below is None else when(token < below, toggled).otherwise(bitmap)
        )

    return aggregate(tokens, lit(0).cast("long"), toggle_bit)


def _is_candidate_pair(least: Fraction) -> Column:
    """Build the join condition for entries `a` and `b`, assuming this is their first common token.

    At threshold t, sets of sizes m and n match if they share at least (m + n) t / (1 + t) tokens
    or, equivalently, differ in at most (m + n) (1 - t) / (1 + t).
    """
    numerator = least.numerator
    denominator = least.denominator
    m, n = col("a.size"), col("b.size")
    max_overlap = F.least(m - col("a.position"), n - col("b.position"))
    length_filter = denominator * F.least(m, n) >= numerator * greatest(m, n)
    position_filter = (denominator + numerator) * max_overlap >= numerator * (m + n)
    bitmap_filter = (denominator + numerator) * _hamming_distance() <= (
        denominator - numerator
    ) * (m + n)
    return (
        (col("a.token") == col("b.token"))
        & bitmap_filter
        & length_filter
        & position_filter
    )


def _hamming_distance() -> Column:
    """Count the bins where lines `a` and `b` differ, a lower bound on their differing tokens."""
    all_bits = col("a.all_bits").bitwiseXOR(col("b.all_bits"))
    low_bits = col("a.low_bits").bitwiseXOR(col("b.low_bits"))
    split_bin_distance = bit_count(low_bits) + bit_count(all_bits.bitwiseXOR(low_bits))
    return coalesce(split_bin_distance, bit_count(all_bits)).cast("long")


def _filter_candidate_entries(entries: DataFrame, least: Fraction) -> DataFrame:
    """Keep the few entries with a candidate in another line. The semi-join stops at the first."""
    has_candidate = _is_candidate_pair(least) & (col("a.line") != col("b.line"))
    return entries.alias("a").join(entries.alias("b"), has_candidate, "semi")


def _find_duplicate_lines(
    entries: DataFrame,
    lines: DataFrame,
    texts: DataFrame,
    least: Fraction,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return the ids of the distinct lines that match an earlier line."""
    candidates = scratch.save(_filter_candidate_entries(entries, least))
    first_positions = scratch.save(
        candidates.groupBy("line").agg(F.min("position").alias("first"))
    )
    locations = scratch.save(
        lines.select("line", "place").join(broadcast_if_small(first_positions), "line")
    )
    locations = broadcast_if_small(locations)
    candidate_docs = texts.join(locations.select("place.document"), "document", "semi")
    line_texts = (
        _explode_lines(candidate_docs).join(locations, "place").select("line", "text")
    )
    find_matches = partial(
        _matching, texts=scratch.save(line_texts.distinct()), least=least
    )
    unresolved = candidates = candidates.join(locations, "line")

    # Near-duplicates usually match on their rarest shared token, so the first pass uses only that.
    matches = []
    probes = candidates.filter("position = first")
    probe_limit = MAX_PROBE_ENTRIES
    hot_count = inf
    while True:
        earliest = _get_earliest_entries(probes, probe_limit)
        matches.append(
            scratch.save(find_matches(probes, earliest, likeliest_only=True))
        )
        unresolved = scratch.save(
            unresolved.join(broadcast_if_small(matches[-1]), "line", "anti")
        )
        prev_hot_count = hot_count
        hot_count = _count_hot_token_entries(unresolved)
        if not hot_count or 10 * hot_count > 9 * prev_hot_count:
            return union_by_name(
                [*matches, scratch.save(find_matches(unresolved, candidates))]
            )
        probes, probe_limit = unresolved, 2 * probe_limit


def _count_hot_token_entries(entries: DataFrame) -> int:
    """Count the entries whose token has more than `HOT_TOKEN_THRESHOLD` entries."""
    hot_tokens = (
        entries.groupBy("token").count().filter(col("count") > HOT_TOKEN_THRESHOLD)
    )
    return hot_tokens.agg(F.sum("count")).first()[0] or 0


def _get_earliest_entries(entries: DataFrame, limit: int) -> DataFrame:
    """Return each token's first `limit` entries. Spark also applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy("token").orderBy("place"))
    earliest = (
        entries.withColumn("rank", rank).filter(col("rank") <= limit).drop("rank")
    )
    # The generator forces a new shuffle, which lets Spark split the skewed join on a hot token.
    return earliest.select(inline(array(struct("*"))))


def _matching(
    later: DataFrame,
    earlier: DataFrame,
    texts: DataFrame,
    least: Fraction,
    likeliest_only: bool = False,
) -> DataFrame:
    """Return the ids of lines in `later` with a verified match to a preceding line in `earlier`."""
    join_condition = _is_candidate_pair(least) & (col("b.place") < col("a.place"))
    pairs = earlier.alias("b").join(later.alias("a"), join_condition)
    if likeliest_only:
        pairs = pairs.groupBy("a.line").agg(min_by("b.line", _hamming_distance()))
    else:
        pairs = pairs.select("a.line", "b.line").distinct()

    def is_similar(sets: Column) -> Column:
        overlap = F.size(array_intersect(sets[0], sets[1])).cast("long")
        total_size = F.size(sets[0]).cast("long") + F.size(sets[1])
        return (
            least.denominator + least.numerator
        ) * overlap >= least.numerator * total_size

    token_sets = array(_tokenize_line("text"), _tokenize_line("other_text"))
    return (
        pairs.toDF("line", "other")
        .join(texts, "line")
        .join(texts.toDF("other", "other_text"), "other")
        .filter(let(token_sets, is_similar))
        .select("line")
        .distinct()
    )


def _rebuild_documents(documents: DataFrame, retained_lines: DataFrame) -> DataFrame:
    """Rebuild each document from its blank lines and the line numbers in `retained_lines`."""
    key_col = unique_column_name(documents, "document")
    line_numbers_col = unique_column_name(documents, "kept")

    def rebuild_text(lines: Column) -> Column:
        blank_indices = transform(
            lines, lambda line, index: when(_is_blank(line), index)
        )
        retained_indices = concat(
            array_compact(blank_indices), coalesce(line_numbers_col, array())
        )
        return let(
            transform(sort_array(retained_indices), lambda index: lines[index]),
            lambda output_lines: struct(
                array_join(output_lines, "\n").alias("text"),
                array_size(lines).cast("long").alias("n_lines"),
                (array_size(lines) - array_size(output_lines))
                .cast("long")
                .alias("n_removed"),
            ),
        )

    # Precompute the join key. In the join condition, it would rehash the text per sort comparison.
    keyed_docs = documents.withColumn(key_col, document_key())
    result = col(key_col)
    return (
        keyed_docs.join(retained_lines.toDF(key_col, line_numbers_col), key_col, "left")
        # The generator stops Spark from rebuilding the text for each downstream filter.
        .withColumn(
            key_col, explode(transform(array(split("text", "\n")), rebuild_text))
        )
        .withColumn("text", result.text)
        .withColumns(
            {name: ifnull(result[name], lit(0)) for name in ("n_lines", "n_removed")}
        )
        .drop(key_col, line_numbers_col)
    )


def _is_blank(line: Column) -> Column:
    return ltrim(line, lit(f" {INLINE_WHITESPACE}")) == ""
