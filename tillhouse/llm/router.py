"""Learn a partitioning of vector space from a sample (Dong et al., "Neural LSH", 2020).

The sample's k-NN graph is split into balanced partitions with a small edge cut. A softmax
classifier is then trained to predict which partitions contain a vector's neighbours, which extends
the partitioning to all vectors.
"""

from dataclasses import dataclass
from math import ceil, floor
from typing import Self

import numpy as np

GRAPH_NEIGHBOURS = 12
MAX_IMBALANCE = 0.1
LABEL_PROPAGATION_PASSES = 30
TRAINING_STEPS = 150


@dataclass(frozen=True)
class PartitionRouter:
    """A linear softmax classifier on L2-normalised vectors. The last row of weights is the bias."""

    weights: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_partitions: int, seed: int = 0) -> Self:
        """Fit on at least `num_partitions` non-zero vectors, minimising cross-entropy with Adam."""
        features = _prepare_features(sample)
        graph = build_knn_graph(features[:, :-1])
        labels = partition_graph(features[:, :-1], graph, num_partitions, seed)
        targets = (
            _count_partition_votes(
                np.arange(len(graph))[:, None], labels[graph], num_partitions
            )
            / graph.shape[1]
        )
        weights, first_moment, second_moment = np.zeros(
            (3, features.shape[1], num_partitions), np.float32
        )
        for step in range(1, TRAINING_STEPS + 1):
            logits = features @ weights
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            gradient = features.T @ (
                exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
            )
            first_moment = 0.9 * first_moment + 0.1 * gradient
            second_moment = 0.99 * second_moment + 0.01 * gradient**2
            weights -= (
                0.3 * first_moment / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
        return cls(weights)

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        logits = _prepare_features(vectors) @ self.weights.astype(np.float64)
        return np.argsort(-logits, axis=1, kind="stable").astype(np.int32)


def build_knn_graph(unit_vectors: np.ndarray) -> np.ndarray:
    """Return the row indices of each unit vector's nearest neighbours, including itself."""
    degree = min(GRAPH_NEIGHBOURS + 1, len(unit_vectors))
    blocks = np.array_split(unit_vectors, ceil(len(unit_vectors) / 256))
    neighbours = (
        np.argpartition(block @ unit_vectors.T, -degree)[:, -degree:]
        for block in blocks
    )
    return np.concatenate([indices.copy() for indices in neighbours])


def partition_graph(
    unit_vectors: np.ndarray, graph: np.ndarray, num_partitions: int, seed: int
) -> np.ndarray:
    """Assign each node to a partition using size-constrained label propagation.

    Nodes move to the partition that holds most of their edges, in descending order of gain. Only a
    random half may move in each pass, which keeps neighbours from oscillating between partitions.
    """
    rng = np.random.default_rng(seed)
    nodes = np.arange(len(graph))
    src = np.repeat(nodes, graph.shape[1])
    dst = graph.ravel()
    src, dst = src[src != dst], dst[src != dst]
    src, dst = np.concatenate([src, dst]), np.concatenate([dst, src])
    min_size = max(floor((1 - MAX_IMBALANCE) * len(nodes) / num_partitions), 1)
    max_size = ceil((1 + MAX_IMBALANCE) * len(nodes) / num_partitions)

    labels = _bisect_recursively(unit_vectors, num_partitions)
    sizes = np.bincount(labels, minlength=num_partitions).tolist()
    for _ in range(LABEL_PROPAGATION_PASSES if num_partitions > 1 else 0):
        edge_counts = _count_partition_votes(src, labels[dst], num_partitions)
        best_labels = (edge_counts + rng.random(edge_counts.shape, np.float32)).argmax(
            axis=1
        )
        gain = edge_counts[nodes, best_labels] - edge_counts[nodes, labels]
        candidates = np.flatnonzero(
            (best_labels != labels) & (rng.random(len(nodes)) < 0.5)
        )
        for node in candidates[np.argsort(-gain[candidates], kind="stable")].tolist():
            old, new = labels[node], best_labels[node]
            if sizes[old] > min_size and sizes[new] < max_size:
                labels[node], sizes[old], sizes[new] = (
                    new,
                    sizes[old] - 1,
                    sizes[new] + 1,
                )
    return labels


def _bisect_recursively(unit_vectors: np.ndarray, num_partitions: int) -> np.ndarray:
    """Build balanced initial partitions by recursive bisection on the first principal component."""
    labels = np.zeros(len(unit_vectors), np.int64)
    if num_partitions > 1:
        centred = unit_vectors - unit_vectors.mean(axis=0)
        order = np.argsort(
            np.linalg.svd(centred, full_matrices=False).U[:, 0], kind="stable"
        )
        left, right = np.split(
            order, [len(order) * (num_partitions // 2) // num_partitions]
        )
        labels[left] = _bisect_recursively(unit_vectors[left], num_partitions // 2)
        labels[right] = num_partitions // 2 + _bisect_recursively(
            unit_vectors[right], num_partitions - num_partitions // 2
        )
    return labels


def _count_partition_votes(
    nodes: np.ndarray, neighbour_labels: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Count each node's neighbours per partition, returning one row per node."""
    counts = np.bincount(
        (nodes * num_partitions + neighbour_labels).ravel(),
        minlength=(nodes.max() + 1) * num_partitions,
    )
    return counts.reshape(-1, num_partitions).astype(np.float32)


def _prepare_features(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise the vectors and append a bias column. Max-abs scaling first avoids overflow."""
    scaled = vectors / np.maximum(np.abs(vectors).max(axis=1, keepdims=True), 1e-300)
    unit_vectors = scaled / np.maximum(
        np.linalg.norm(scaled, axis=1, keepdims=True), 1e-30
    )
    return np.column_stack([unit_vectors, np.ones(len(vectors))]).astype(np.float32)
