"""Approximate nearest neighbour search by inner product, using learned partitions.

Each vector is assigned to its most probable partition. A query probes its top-ranked partitions
and scores every vector in them exactly. The probe count is tuned on a sample of the queries: the
search uses the fewest probes that reach the target recall against brute-force results.

Input tables have the columns `vec_id` and `embedding`. A row is dropped if its id is null, or if
its vector is null, empty or all zeros, or has a null or non-finite component. Rows are deduplicated
by id, keeping the greatest vector. Shorter vectors are zero-padded. Other columns are ignored.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    xxhash64,
)

from tillhouse.llm.frames import bounded_sample
from tillhouse.llm.router import PartitionRouter
from tillhouse.llm.workers import to_list_array, sizes_to_offsets, make_sliced_udf
from tillhouse.sources.scratch import ScratchFolder, saved

# A task handles about BLOCK_ROWS vectors and BLOCK_ROWS queries at a time, regardless of partition
# size or query skew, and scores the queries in batches of QUERY_BATCH_SIZE.
BLOCK_ROWS = 4096
QUERY_BATCH_SIZE = 256

MIN_SAMPLES_PER_PARTITION = 16
SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double, probe int"


@dataclass(frozen=True)
class VectorIndex:
    """Indexed `rows` (`vec_id`, `embedding`, `part`) with their router and partition sizes."""

    rows: DataFrame
    router: PartitionRouter
    sizes: list[int]

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Return each query's `k` nearest neighbours within its top `probes` partitions.

        The query's own id is excluded. More partitions are probed if those hold too few vectors.
        The output columns are `query_id`, `rank` (1-based; ties go to the smaller id), `vec_id`,
        `score` (the inner product, summed left to right in double precision) and `probe` (the
        1-based number of the probe that found the neighbour).
        """
        return self._nearest(saved(filter_valid_vectors(queries)), k, probes)

    def recall_by_probes(
        self, queries: DataFrame, k: int, sample_size: int = 500
    ) -> list[float]:
        """Measure recall against brute force for 1, 2, ... probes on a sample of the queries."""
        with ScratchFolder(queries.sparkSession) as scratch:
            valid_df = scratch.save(filter_valid_vectors(queries))
            sample_df = bounded_sample(
                valid_df, col("vec_id"), sample_size, valid_df.count()
            )
            exact_df = self._nearest(scratch.save(sample_df), k, len(self.sizes))
            hits_by_probe = dict(exact_df.groupBy("probe").count().collect())
        cumulative_hits = np.cumsum(
            [hits_by_probe.get(probe + 1, 0) for probe in range(len(self.sizes))]
        )
        return (
            (cumulative_hits / cumulative_hits[-1]).tolist()
            if hits_by_probe
            else [1.0] * len(self.sizes)
        )

    def _nearest(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        router, sizes = self.router, np.array(self.sizes)
        width = len(router.weights) - 1

        def route(vectors: pa.Array) -> pa.Array:
            ranking = router.ranking(_to_matrix(vectors, width))
            preceding_rows = np.cumsum(sizes[ranking], axis=1) - sizes[ranking]
            probe_mask = (np.arange(len(sizes)) < probes) | (preceding_rows <= k)
            return to_list_array(
                ranking[probe_mask], sizes_to_offsets(probe_mask.sum(axis=1))
            )

        def rerank(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
            return _search_block(query_table, vector_table, k, width)

        num_blocks = lit([max(ceil(size / BLOCK_ROWS), 1) for size in self.sizes])[
            col("part")
        ]
        num_batches = lit(max(ceil(queries.count() / BLOCK_ROWS), 1))
        probed_partitions = make_sliced_udf(queries.sparkSession, route, "array<int>")(
            "embedding"
        )
        query_df = (
            queries.select("*", posexplode(probed_partitions).alias("visit", "part"))
            .withColumn("block", explode(sequence(lit(0), num_blocks - 1)))
            .withColumn("batch", pmod(F.hash("vec_id"), num_batches))
        )
        vector_df = self.rows.withColumn(
            "block", pmod(F.hash("vec_id"), num_blocks)
        ).withColumn("batch", explode(sequence(lit(0), num_batches - 1)))
        group_keys = ["part", "block", "batch"]
        candidates = (
            query_df.groupBy(group_keys)
            .cogroup(vector_df.groupBy(group_keys))
            .applyInArrow(rerank, SEARCH_RESULT_SCHEMA)
        )
        score_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(score_window).alias("rank")
        return candidates.select("query_id", rank, "vec_id", "score", "probe").filter(
            col("rank") <= k
        )


def build_index(
    vectors: DataFrame, partitions: int = 64, sample_size: int = 10_000, seed: int = 0
) -> VectorIndex:
    """Index all vectors into up to `partitions` partitions, trained on up to `sample_size` rows."""
    spark = vectors.sparkSession
    with ScratchFolder(spark) as scratch:
        valid_df = scratch.save(filter_valid_vectors(vectors))
        num_vectors, width = valid_df.agg(
            count("*"), F.max(F.size("embedding"))
        ).first()
        width = width or 1
        # Seed the sampling key so the training sample is independent of the recall sample.
        sample_key = xxhash64(lit(seed), "vec_id")
        sample_table = bounded_sample(
            valid_df, sample_key, sample_size, num_vectors
        ).toArrow()
        sample = (
            _to_matrix(sample_table["embedding"].combine_chunks(), width)
            if num_vectors
            else np.ones((1, 1))
        )
        num_partitions = max(
            min(partitions, len(sample) // MIN_SAMPLES_PER_PARTITION), 1
        )
        router = PartitionRouter.fit(sample, num_partitions, seed)

        def assign_partition(embeddings: pa.Array) -> pa.Array:
            return pa.array(router.ranking(_to_matrix(embeddings, width))[:, 0])

        indexed_df = saved(
            valid_df.withColumn(
                "part", make_sliced_udf(spark, assign_partition, "int")("embedding")
            )
        )
    sizes = dict(indexed_df.groupBy("part").count().collect())
    return VectorIndex(
        indexed_df,
        router,
        [sizes.get(partition, 0) for partition in range(num_partitions)],
    )


def find_nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int, target_recall: float = 0.95
) -> DataFrame:
    """Search the index with the fewest `probes` whose `measured_recall` reaches `target_recall`."""
    recall_curve = index.recall_by_probes(queries, k)
    probes = min(
        int(np.searchsorted(recall_curve, target_recall)) + 1, len(recall_curve)
    )
    metrics = {"probes": lit(probes), "measured_recall": lit(recall_curve[probes - 1])}
    return index.search(queries, k, probes).withColumns(metrics)


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop rows with a null id or an invalid vector, and deduplicate by id."""
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    by_id = vectors.filter(is_valid).groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.max("embedding").alias("embedding"))


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncating or zero-padding each row to `width`."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _search_block(
    query_table: pa.Table, vector_table: pa.Table, k: int, width: int
) -> pa.Table:
    """Return each query's top `k` within a block of vectors, as `SEARCH_RESULT_SCHEMA` rows."""
    vector_table = vector_table.sort_by("vec_id")
    query_ids = query_table["vec_id"].to_numpy()
    vector_ids = vector_table["vec_id"].to_numpy()
    queries = _to_matrix(query_table["embedding"].combine_chunks(), width)
    vectors = _to_matrix(vector_table["embedding"].combine_chunks(), width)
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for start in range(0, len(queries) if len(vector_ids) else 0, QUERY_BATCH_SIZE):
        batch = slice(start, start + QUERY_BATCH_SIZE)
        query_idx, vector_idx, scores = _select_top_k(
            queries[batch], vectors, query_ids[batch, None] != vector_ids, k
        )
        results.append((start + query_idx, vector_idx, scores))
    query_idx, vector_idx, scores = map(np.concatenate, zip(*results))
    columns = [
        query_ids[query_idx],
        vector_ids[vector_idx],
        scores,
        query_table["visit"].to_numpy()[query_idx] + 1,
    ]
    return pa.table(columns, names=["query_id", "vec_id", "score", "probe"])


def _select_top_k(
    queries: np.ndarray, vectors: np.ndarray, candidate_mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, vector indices and scores for each query's top `k`.

    Ties go to the lower vector index. Matrix multiplication rounds differently from cell to cell,
    so it is only used to shortlist candidates, with a tolerance for that error. The candidates are
    then rescored with a fixed summation order.
    """
    width = vectors.shape[1]
    kth = -min(k, len(vectors))
    approx_scores = np.where(candidate_mask, queries @ vectors.T, -np.inf)
    tolerance = 1e-15 * width**2 * np.abs(queries).max(axis=1) * np.abs(vectors).max()
    threshold = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
    query_idx, vector_idx = np.nonzero(
        candidate_mask & ~(approx_scores < threshold[:, None])
    )
    scores = np.zeros(len(query_idx))
    for query_component, vector_component in zip(queries.T.copy(), vectors.T.copy()):
        scores += query_component[query_idx] * vector_component[vector_idx]
    order = np.lexsort((-scores, query_idx))
    top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    return query_idx[top_k], vector_idx[top_k], scores[top_k]
