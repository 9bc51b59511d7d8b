"""Tests for learned partitioning and nearest-neighbour search, checked against brute force."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from tests.helpers import values
from tillhouse.llm import neighbours, router
from tillhouse.llm.neighbours import build_index, find_nearest_neighbours

RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def make_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    conflicting_columns = dict.fromkeys(
        ["part", "block", "score", "rank", "query_id"], lit("extra")
    )
    return spark.createDataFrame(table).withColumns(conflicting_columns)


def make_clustered_vectors(count, num_clusters=8, width=12):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(num_clusters, width))
    vectors = centroids[np.arange(count) % num_clusters] + 0.3 * rng.normal(
        size=(count, width)
    )
    return vectors.astype(np.float32)


def test_graph_partitioning_is_balanced_and_cuts_fewer_edges_than_initial_bisection():
    points = np.random.default_rng(2).normal(size=(1200, 8))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    graph = router.build_knn_graph(points)
    initial = router._bisect_recursively(points, 12)
    refined = router.partition_graph(points, graph, 12, seed=0)

    assert 90 <= np.bincount(refined).min() and np.bincount(refined).max() <= 111
    assert (refined[graph] == refined[:, None]).mean() > (
        initial[graph] == initial[:, None]
    ).mean() + 0.1


def test_clustered_data_reaches_high_recall_with_few_probes(spark):
    vectors_df = make_vectors_df(
        spark, list(enumerate(make_clustered_vectors(800).tolist()))
    )
    index = build_index(vectors_df, partitions=8, sample_size=400)
    result_df = find_nearest_neighbours(
        index, vectors_df.filter("vec_id % 21 = 0"), k=10
    )

    [(probes, recall)] = set(values(result_df, "probes", "measured_recall"))
    assert sum(index.sizes) == 800 and probes <= 2 and recall >= 0.95


def test_exhaustive_search_matches_brute_force_with_ties_and_split_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 16)
    matrix = np.round(4 * make_clustered_vectors(240)).astype(float)
    matrix[::3] = matrix[0]
    vectors_df = make_vectors_df(spark, list(enumerate(matrix.tolist())))
    result_df = build_index(vectors_df, partitions=4).search(
        vectors_df.filter("vec_id < 40"), k=5, probes=4
    )

    def brute_force_top_k(query_id):
        ranked = sorted(
            (-score, vec_id) for vec_id, score in enumerate(matrix @ matrix[query_id])
        )
        candidates = [
            (vec_id, -score) for score, vec_id in ranked if vec_id != query_id
        ]
        return [(query_id, rank, *hit) for rank, hit in enumerate(candidates[:5], 1)]

    assert values(result_df, *RESULT_COLUMNS) == [
        row for query_id in range(40) for row in brute_force_top_k(query_id)
    ]


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [float("nan"), 1],
        [float("-inf"), 1],
    ]
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [2]),
        (2, [1, 9]),
        (3, [-1, 5]),
        (None, [1, 1]),
    ]
    vectors_df = make_vectors_df(spark, rows + list(enumerate(invalid_vectors, 10)))
    result_df = find_nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id != 2"), k=20
    )
    assert values(result_df, *RESULT_COLUMNS) == [
        (1, 1, 2, 2),
        (1, 2, 3, -1),
        (3, 1, 1, -1),
        (3, 2, 2, -2),
    ]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = make_vectors_df(spark, [])
    assert values(find_nearest_neighbours(build_index(empty_df), empty_df, k=3)) == []
