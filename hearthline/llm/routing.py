"""Learn a partitioning of a vector space from a bounded sample.

Based on Dong, Indyk, Razenshteyn and Wagner, "Learning Space Partitions for Nearest Neighbor Search" (ICLR 2020):
split the sample's k-NN graph into balanced partitions with a small edge cut, then train a classifier to extend
them to the whole space. For large partition counts, the same procedure is applied recursively.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from hearthline.llm.batches import lengths_to_offsets

_GRAPH_ROWS_PER_STEP = 512
_DIFFUSION_STEPS = 30
_REFINEMENT_STEPS = 6
_FIT_STEPS = 40
_LEARNING_RATE = 0.5
_L2_PENALTY = 1e-5


@dataclass(frozen=True)
class Router:
    """A softmax classifier that predicts which partitions are likely to contain a vector's neighbors.

    Without `children`, each class is a leaf partition. Otherwise each class is subdivided by its own child router.
    """

    center: np.ndarray
    weights: np.ndarray
    biases: np.ndarray
    children: tuple[Router, ...] = ()

    @property
    def partitions(self) -> int:
        return sum(child.partitions for child in self.children) or len(self.biases)

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a partition by following the most probable branch at every level."""
        branches = self._logits(vectors).argmax(axis=1)
        partition_ids, offset = branches.copy(), 0
        for branch, child in enumerate(self.children):
            partition_ids[branches == branch] = offset + child.homes(
                vectors[branches == branch]
            )
            offset += child.partitions
        return partition_ids

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, sorted by descending probability."""
        return np.argsort(-self._log_probabilities(vectors), axis=1, kind="stable")

    def _logits(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.center) @ self.weights + self.biases

    def _log_probabilities(self, vectors: np.ndarray) -> np.ndarray:
        logits = self._logits(vectors)
        log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
        leaf_log_probs = [
            log_probs[:, [branch]] + child._log_probabilities(vectors)
            for branch, child in enumerate(self.children)
        ]
        return np.hstack(leaf_log_probs) if leaf_log_probs else log_probs


def fit_router(sample: np.ndarray, depth: int, num_neighbors: int) -> Router:
    """Fit a router with `2 ** depth` partitions. The sample must contain at least that many vectors.

    Each vector's soft label averages its own partition with those of its `num_neighbors` nearest neighbors, so the
    classifier learns which partitions to probe, not just which one contains the vector.
    """
    if not depth:
        return Router(
            np.zeros(sample.shape[1]), np.zeros((sample.shape[1], 1)), np.zeros(1)
        )
    center = np.median(sample, axis=0)
    norms = np.linalg.norm(sample - center, axis=1, keepdims=True)
    scale = np.median(norms) or 1.0
    # Clip the norms of extreme outliers so that they cannot overflow or dominate the fit.
    inputs = ((sample - center) / np.maximum(scale, norms / 10)).astype(np.float32)
    neighbors = build_knn_graph(inputs, min(num_neighbors, len(sample) - 1))
    partition_ids = partition_graph(neighbors, depth)
    labels = np.zeros((len(sample), 2**depth), np.float32)
    neighborhood_partitions = np.column_stack([partition_ids, partition_ids[neighbors]])
    np.add.at(
        labels,
        (np.arange(len(sample))[:, None], neighborhood_partitions),
        1 / neighborhood_partitions.shape[1],
    )
    weights = _fit_softmax_regression(
        np.column_stack([inputs, np.ones(len(inputs), np.float32)]), labels
    ).astype(float)
    return Router(center, weights[:-1] / scale, weights[-1])


def build_knn_graph(sample: np.ndarray, num_neighbors: int) -> np.ndarray:
    """Return the row indices of each vector's nearest neighbors, excluding the vector itself."""
    half_squared_norms = (sample**2).sum(axis=1) / 2
    neighbors = np.empty((len(sample), num_neighbors), np.int64)
    for start in range(0, len(sample), _GRAPH_ROWS_PER_STEP):
        rows = slice(start, start + _GRAPH_ROWS_PER_STEP)
        distance_scores = half_squared_norms - sample[rows] @ sample.T
        np.fill_diagonal(distance_scores[:, rows], np.inf)
        neighbors[rows] = np.argpartition(distance_scores, num_neighbors - 1, axis=1)[
            :, :num_neighbors
        ]
    return neighbors


def partition_graph(neighbors: np.ndarray, depth: int) -> np.ndarray:
    """Assign the nodes of a graph to `2 ** depth` partitions whose sizes differ by at most one.

    Each of `depth` rounds bisects all partitions at once. Random values are diffused along a partition's edges until
    only the slowest-decaying mode remains, then split at the median. Diffusing the side assignments refines the cut.
    """
    num_nodes = len(neighbors)
    sources = np.repeat(np.arange(num_nodes), neighbors.shape[1])
    edges = np.concatenate(
        [[sources, neighbors.ravel()], [neighbors.ravel(), sources]], axis=1
    )
    partition_ids = np.zeros(num_nodes, np.int64)
    rng = np.random.default_rng(0)
    for _ in range(depth):
        edges = edges[:, partition_ids[edges[0]] == partition_ids[edges[1]]]
        is_upper_half = _upper_half_mask(
            _diffuse_values(rng.standard_normal(num_nodes), edges, _DIFFUSION_STEPS),
            partition_ids,
        )
        for _ in range(_REFINEMENT_STEPS):
            is_upper_half = _upper_half_mask(
                _diffuse_values(is_upper_half.astype(float), edges, 3), partition_ids
            )
        partition_ids = 2 * partition_ids + is_upper_half
    return partition_ids


def _diffuse_values(
    values: np.ndarray, edges: np.ndarray, num_steps: int
) -> np.ndarray:
    """Average each node's value with its neighbors' values for `num_steps` iterations."""
    sources, targets = np.ascontiguousarray(edges)
    neighborhood_sizes = 1 + np.bincount(sources, minlength=len(values))
    for _ in range(num_steps):
        values = (
            values + np.bincount(sources, values[targets], len(values))
        ) / neighborhood_sizes
    return values


def _upper_half_mask(values: np.ndarray, partition_ids: np.ndarray) -> np.ndarray:
    partition_sizes = np.bincount(partition_ids)
    ranks = np.empty(len(values), np.int64)
    ranks[np.lexsort((values, partition_ids))] = np.arange(len(values))
    return (
        ranks
        >= (lengths_to_offsets(partition_sizes)[:-1] + partition_sizes // 2)[
            partition_ids
        ]
    )


def _fit_softmax_regression(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Minimize the cross-entropy with Adam."""
    weights = first_moment = second_moment = np.zeros(
        (inputs.shape[1], labels.shape[1]), np.float32
    )
    for step in range(1, _FIT_STEPS + 1):
        logits = inputs @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        gradient = (
            inputs.T
            @ (exp_logits / exp_logits.sum(axis=1, keepdims=True) - labels)
            / len(inputs)
            + _L2_PENALTY * weights
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        learning_rate = _LEARNING_RATE * min(1, 2 - 2 * (step - 1) / _FIT_STEPS)
        weights = weights - learning_rate * first_moment / (1 - 0.9**step) / (
            np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4
        )
    return weights
