"""Near-duplicate document clustering with MinHash, LSH banding and exact verification.

Documents whose signatures match in a band share a bucket. Buckets are not expanded into all their
pairs. Each member is first compared with the bucket's leader (its smallest id), which merges nearly
all duplicates into connected components. Members still in different components are then grouped
into tiles of bounded size, and each tile emits only the edges needed to connect its similar
documents. The resulting components are the same as if all pairs in every bucket were compared.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bit_count,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
)

from tillhouse.llm import sketches
from tillhouse.llm.frames import (
    SHUFFLE_CLEANUP_CONF,
    broadcast_if_small,
    unique_column_name,
    text_or_empty,
)
from tillhouse.llm.workers import matrix_to_list_array, make_sliced_udf, to_struct_array
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.rows import first_per_key, join_aggregate
from tillhouse.session import configured
from tillhouse.sources.scratch import create_scoped_scratch, saved, scratch_owner

# Maximum probability that the full-signature prefilter rejects a true match.
PREFILTER_FALSE_NEGATIVE_RATE = 1e-7

# A tile compares two blocks, each of about this many shingles and at most this many documents.
SHINGLES_PER_BLOCK = 2**19
BLOCK_DOCUMENTS = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings for near-duplicate detection.

    Two documents match when the Jaccard similarity of their sets of `shingle_words`-word shingles
    is at least `threshold`. A pair exactly at the threshold shares no bucket with probability about
    (1 - threshold ** bins_per_band) ** bands, which is one in two million with the defaults.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 48
    bins_per_band: int = 6

    @property
    def bins(self) -> int:
        """The length of a MinHash signature."""
        return self.bands * self.bins_per_band

    def describe(self, texts: pa.Array) -> pa.Array:
        """Compute each text's shingle count, LSH bucket keys and 1-bit MinHash signature."""
        hashes, sizes = sketches.hash_shingles(texts, self.shingle_words)
        signatures = sketches.compute_minhash_signatures(hashes, sizes, self.bins)
        buckets = sketches.compute_band_keys(signatures, self.bands)
        bits = sketches.pack_lowest_bits(signatures)
        return to_struct_array(
            n_shingles=sizes,
            buckets=matrix_to_list_array(buckets),
            bits=matrix_to_list_array(bits),
        )

    def holds(self, texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        """Return whether each pair matches, using exact Jaccard similarity of the shingle sets."""
        get_shingles = lru_cache(maxsize=4)(
            partial(sketches.shingle_set, width=self.shingle_words)
        )
        overlaps, total_sizes = np.zeros((2, len(texts)), np.int64)
        for row, pair in enumerate(zip(texts.to_pylist(), other_texts.to_pylist())):
            left, right = map(get_shingles, pair)
            overlaps[row], total_sizes[row] = len(left & right), len(left) + len(right)
        return pa.array(self.is_reached(overlaps, total_sizes))

    def is_reached(self, overlaps: np.ndarray, total_sizes: np.ndarray) -> np.ndarray:
        """Return whether pairs meet the threshold, given their intersection and summed set sizes."""
        min_similarity = Fraction(self.threshold).limit_denominator(10**6)
        return (overlaps > 0) & (
            min_similarity.denominator * overlaps
            >= min_similarity.numerator * (total_sizes - overlaps)
        )

    def is_plausible(self, bits: Column, other_bits: Column) -> Column:
        """Return whether the signatures' Hamming distance is within a match's Chernoff bound."""
        expected = self.bins * max((1 - self.threshold) / 2, 1e-9)

        def log_tail_bound(distance: int) -> float:
            n_equal = self.bins - distance
            return distance * log(expected / distance) + n_equal * log(
                (self.bins - expected) / n_equal
            )

        distances = range(ceil(expected), self.bins)
        max_distance = next(
            (
                n
                for n in distances
                if log_tail_bound(n) < log(PREFILTER_FALSE_NEGATIVE_RATE)
            ),
            self.bins,
        )
        indices = range(ceil(self.bins / 64))
        return (
            sum(bit_count(bits[i].bitwiseXOR(other_bits[i])) for i in indices)
            <= max_distance
        )


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    Text is split into words on ASCII whitespace, and only A to Z are lowercased. `component_id` is
    the smallest id in the connected component, and the document with that id is the one kept.

    A null or blank text has no shingles and matches nothing. A row with a null id also matches
    nothing and is kept. Rows that share an id are treated as one document, with the matches of all
    its texts.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    signature_schema = "n_shingles bigint, buckets array<bigint>, bits array<bigint>"
    signatures = texts.withColumn(
        "about", make_sliced_udf(spark, similarity.describe, signature_schema)("text")
    )
    digest = unhex(sha2("text", 256)).alias("digest")
    result_scratch = create_scoped_scratch(spark)
    with scratch_owner(), configured(spark, SHUFFLE_CLEANUP_CONF):
        rows = saved(signatures.select("doc_id", digest, "about.*"))
        eligible_docs = rows.filter("doc_id IS NOT NULL AND n_shingles > 0")
        unique_docs = saved(first_per_key(eligible_docs, ["digest"], ["doc_id"]))
        exact_match_edges = eligible_docs.select(
            "digest", col("doc_id").alias("child")
        ).join(unique_docs.select("digest", col("doc_id").alias("parent")), "digest")
        members = saved(_get_bucket_members(unique_docs))
        bits = unique_docs.select("doc_id", "n_shingles", "bits")

        edges = _verified(
            _get_leader_candidate_pairs(members, bits, similarity), texts, similarity
        )
        components = find_connected_components(
            exact_match_edges.drop("digest").union(edges)
        )
        edges = _find_cross_component_edges(
            _find_unresolved_members(members, components, bits, similarity),
            texts,
            similarity,
        )
        if not edges.isEmpty():
            components = find_connected_components(components.union(edges))

        labeled_docs = _with_component_id(
            rows.select("doc_id", "n_shingles"), components
        )
        return result_scratch.save(
            labeled_docs.withColumn("kept", equal_null("doc_id", "component_id"))
        )


def drop_near_duplicates(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the documents that `find_near_duplicates` marks as kept, deduplicated by id and text."""
    duplicate_ids = groups.filter("NOT kept").select("doc_id")
    same_id = documents["doc_id"] == duplicate_ids["doc_id"]
    retained_docs = documents.join(broadcast_if_small(duplicate_ids), same_id, "anti")
    if groups.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return retained_docs
    digest_col = unique_column_name(documents, "digest")
    hashed_docs = retained_docs.withColumn(digest_col, sha2(text_or_empty(), 256))
    return hashed_docs.dropDuplicates(["doc_id", digest_col]).drop(digest_col)


def _get_bucket_members(unique_docs: DataFrame) -> DataFrame:
    """Return `bucket`, `leader` and `doc_id` for every bucket member other than the leader."""
    entries = unique_docs.select("doc_id", explode("buckets").alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), count("*").alias("n")
    )
    leaders = saved(bucket_stats.filter("n > 1").drop("n"))
    return entries.join(broadcast_if_small(leaders), "bucket").filter(
        "doc_id != leader"
    )


def _get_leader_candidate_pairs(
    members: DataFrame, bits: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (member, bucket leader) pairs that pass the signature prefilter."""
    pairs = members.select("doc_id", "leader").distinct().join(bits, "doc_id")
    return (
        pairs.join(
            bits.select("doc_id", "bits").toDF("leader", "leader_bits"), "leader"
        )
        .filter(similarity.is_plausible(col("bits"), col("leader_bits")))
        .select(col("doc_id").alias("child"), col("leader").alias("parent"))
    )


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs that pass exact verification, comparing only the texts they reference."""
    pairs = saved(pairs)
    if pairs.isEmpty():
        return pairs
    candidate_ids = pairs.select(explode(array("child", "parent")).alias("doc_id"))
    texts = saved(
        texts.join(broadcast_if_small(candidate_ids), "doc_id", "semi").distinct()
    )
    is_match_udf = make_sliced_udf(pairs.sparkSession, similarity.holds, "boolean")
    return saved(
        pairs.join(texts.toDF("child", "text"), "child")
        .join(texts.toDF("parent", "other"), "parent")
        .filter(is_match_udf("text", "other"))
        .select("child", "parent")
    )


def _find_unresolved_members(
    members: DataFrame,
    components: DataFrame,
    bits: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Find members with a candidate in another component, adding the bucket's `largest` component."""
    labeled_members = _with_component_id(members.drop("leader"), components)
    mixed_buckets = (
        labeled_members.groupBy("bucket", "component_id")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "component_id")).alias("largest"),
            count("*").alias("n"),
        )
        .filter("n > 1")
    )
    entries = saved(
        join_aggregate(labeled_members, mixed_buckets.drop("n"), ["bucket"]).join(
            bits, "doc_id"
        )
    )
    is_cross_component = expr(
        "a.bucket = b.bucket AND a.component_id != b.component_id"
    )
    is_candidate = is_cross_component & similarity.is_plausible(
        col("a.bits"), col("b.bits")
    )

    # Members of the largest component do not need to be compared with each other.
    outside_largest = col("component_id") != col("largest.component_id")
    other_members = entries.filter(outside_largest)
    largest_members = entries.filter(~outside_largest)
    unresolved_other = other_members.alias("a").join(
        entries.alias("b"), is_candidate, "semi"
    )
    unresolved_largest = largest_members.alias("a").join(
        other_members.alias("b"), is_candidate, "semi"
    )
    return saved(unresolved_other.union(unresolved_largest).drop("bits"))


def _find_cross_component_edges(
    unresolved: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough edges to merge all components whose unresolved members match within a bucket."""
    if unresolved.isEmpty():
        return unresolved.select("doc_id", "component_id").toDF("child", "parent")

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, similarity)

    bucket_groups = saved(_group_overlapping_buckets(unresolved))
    texts = texts.join(
        broadcast_if_small(bucket_groups.select("doc_id")), "doc_id", "semi"
    ).distinct()
    tiles = (
        _assign_tiles(bucket_groups)
        .join(texts, "doc_id")
        .withColumn("tile", explode("tiles"))
    )
    grouped = tiles.drop("tiles").groupBy("circle", "tile")
    return saved(grouped.applyInArrow(find_tile_edges, "child bigint, parent bigint"))


def _group_overlapping_buckets(unresolved: DataFrame) -> DataFrame:
    """Group overlapping buckets so that a pair is compared once rather than once per band.

    Each bucket is assigned as a whole to one group. The group key, `circle`, is the id of the
    largest component that shares a bucket with any of its members.
    """
    largest_per_doc = unresolved.groupBy("doc_id").agg(F.max("largest").alias("met"))
    group_key = F.max("met")["component_id"].alias("circle")
    group_per_bucket = (
        join_aggregate(unresolved, largest_per_doc, ["doc_id"])
        .groupBy("bucket")
        .agg(group_key)
    )
    assigned_members = join_aggregate(unresolved, group_per_bucket, ["bucket"])
    return assigned_members.select(
        "circle", "doc_id", "component_id", "n_shingles"
    ).distinct()


def _assign_tiles(bucket_groups: DataFrame) -> DataFrame:
    """Add each document's `tiles` for a blocked pairwise comparison.

    Each block of documents outside the group's main component is paired with every block of the group.
    """
    outside_main = col("component_id") != col("circle")
    block_fraction = greatest(
        col("n_shingles") / SHINGLES_PER_BLOCK, lit(1 / BLOCK_DOCUMENTS)
    )
    grid_sizes = bucket_groups.groupBy("circle").agg(
        F.ceil(F.sum(when(outside_main, block_fraction))).alias("rows"),
        F.ceil(F.sum(block_fraction)).alias("columns"),
    )
    rows, columns = col("rows"), col("columns")
    row = pmod(F.hash("doc_id"), rows)
    column = pmod(F.hash("doc_id"), columns)
    column_tiles = sequence(column, rows * columns - 1, columns)
    row_tiles = when(outside_main, sequence(row * columns, (row + 1) * columns - 1))
    tiles = array_union(column_tiles, coalesce(row_tiles, array())).alias("tiles")
    docs_with_grid = join_aggregate(bucket_groups, grid_sizes, ["circle"])
    return docs_with_grid.select("circle", "doc_id", "component_id", tiles)


def _find_spanning_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return one verified edge for each merge of two components in the tile."""
    texts = tile["text"].combine_chunks()
    ids = tile["doc_id"].to_numpy().astype(np.int64)
    labels = tile["component_id"].to_numpy().copy()
    probe_indices = np.flatnonzero(labels != tile["circle"].to_numpy())
    hashes, sizes = sketches.hash_shingles(texts, similarity.shingle_words)
    overlaps = sketches.count_intersections(hashes, sizes, probe_indices)
    candidate_matrix = similarity.is_reached(
        overlaps, sizes[probe_indices, None] + sizes
    )

    edges = []
    for src, is_candidate in zip(probe_indices, candidate_matrix):
        for dst in np.flatnonzero(is_candidate & (labels != labels[src])):
            if labels[dst] != labels[src]:
                if similarity.holds(texts.take([src]), texts.take([dst]))[0].as_py():
                    edges.append((src, dst))
                    labels[labels == labels[dst]] = labels[src]
    children, parents = ids[np.array(edges, np.int64).reshape(-1, 2).T]
    return pa.table({"child": children, "parent": parents})


def _with_component_id(rows: DataFrame, components: DataFrame) -> DataFrame:
    component_ids = broadcast_if_small(components.toDF("doc_id", "component_id"))
    joined = rows.join(component_ids, "doc_id", "left")
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))
