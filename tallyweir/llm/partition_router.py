"""Learned space partitioning from a bounded sample (Dong et al., "Learning space partitions for nearest neighbor
search", 2020): the sample's k-NN graph is split into balanced partitions, and a classifier is trained to predict them.
A second level of classifiers subdivides large partitions."""

from typing import NamedTuple

import numpy as np

from tallyweir.llm.arrays import offsets, places
from tallyweir.llm.vectors import cluster_centres, smallest_k_indices, squared_distances

GRAPH_DEGREE = 10
MAX_IMBALANCE = 1.1
REFINEMENT_ROUNDS = 8
MIN_PART_ROWS = 16
EPOCHS, LEARNING_RATE, MOMENTUM = 80, 0.05, 0.9
ROW_BATCH_SIZE = 256


class Router(NamedTuple):
    """A softmax classifier that maps vectors to partitions."""

    weights: np.ndarray
    bias: np.ndarray

    def logits(self, points: np.ndarray) -> np.ndarray:
        """Return the unnormalised score of each partition for each point."""
        return points @ self.weights + self.bias

    def log_chances(self, points: np.ndarray) -> np.ndarray:
        """Return the log-probability of each partition for each point."""
        logits = self.logits(points)
        return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


class RouterTree(NamedTuple):
    """A two-level router that selects a region, then a partition in it. Partitions are numbered region by region."""

    top: Router
    below: list[Router]

    @classmethod
    def over(cls, top: Router, subrouters: dict[int, Router]) -> "RouterTree":
        """Build a tree in which each region without a subrouter is a single partition."""
        default_router = Router(np.zeros((len(top.weights), 1)), np.zeros(1))
        return cls(
            top,
            [subrouters.get(region, default_router) for region in range(len(top.bias))],
        )

    @property
    def dimensions(self) -> int:
        return len(self.top.weights)

    @property
    def bounds(self) -> np.ndarray:
        """The first partition index of each region, followed by the total partition count."""
        return offsets(np.array([len(router.bias) for router in self.below]))

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return each point's home partition: the most probable partition in its most probable region."""
        regions = self.top.logits(points).argmax(axis=1)
        partitions = self.bounds[regions]
        for region in np.unique(regions):
            partitions[regions == region] += (
                self.below[region].logits(points[regions == region]).argmax(axis=1)
            )
        return partitions

    def ranking(self, points: np.ndarray) -> np.ndarray:
        """Rank all partitions per point: home first, as it holds any duplicates, then by descending probability."""
        top_scores = self.top.log_chances(points)
        log_probs = np.hstack(
            [
                top_scores[:, [i]] + router.log_chances(points)
                for i, router in enumerate(self.below)
            ]
        )
        log_probs[np.arange(len(points)), self.home(points)] = np.inf
        return np.argsort(-log_probs, kind="stable")


def neighbour_graph(points: np.ndarray) -> np.ndarray:
    """Return the indices of each point's nearest neighbours, including the point itself."""
    batches = (
        points[start : start + ROW_BATCH_SIZE]
        for start in range(0, len(points), ROW_BATCH_SIZE)
    )
    return np.vstack(
        [
            smallest_k_indices(squared_distances(rows, points), GRAPH_DEGREE + 1).copy()
            for rows in batches
        ]
    )


def _assign_evenly(affinity: np.ndarray) -> np.ndarray:
    """Assign each node to its highest-affinity partition with spare capacity, prioritising nodes by affinity."""
    num_nodes, num_parts = affinity.shape
    capacity = np.full(num_parts, int(np.ceil(MAX_IMBALANCE * num_nodes / num_parts)))
    assignments = np.full(num_nodes, -1)
    while len(unassigned := np.flatnonzero(assignments < 0)):
        preferred = np.where(capacity > 0, affinity[unassigned], -np.inf).argmax(axis=1)
        order = np.lexsort((-affinity[unassigned, preferred], preferred))
        unassigned = unassigned[order]
        preferred = preferred[order]
        is_accepted = places(np.bincount(preferred)) < capacity[preferred]
        assignments[unassigned[is_accepted]] = preferred[is_accepted]
        capacity -= np.bincount(preferred[is_accepted], minlength=num_parts)
    return assignments


def _count_edges_by_part(
    graph: np.ndarray, assignments: np.ndarray, num_parts: int
) -> np.ndarray:
    """Count the edges, in either direction, between each node and each partition."""
    sources = np.repeat(np.arange(len(graph)), graph.shape[1])
    targets = graph.ravel()
    bins = np.concatenate(
        [
            sources * num_parts + assignments[targets],
            targets * num_parts + assignments[sources],
        ]
    )
    return np.bincount(bins, minlength=len(graph) * num_parts).reshape(-1, num_parts)


def balanced_partition(
    points: np.ndarray, graph: np.ndarray, num_parts: int
) -> np.ndarray:
    """Assign nodes to partitions with a small edge cut, capping sizes at ``MAX_IMBALANCE`` times the mean.

    Clustering gives the initial assignment, and capacity-constrained label propagation then reduces the cut.
    """
    assignments = _assign_evenly(
        -squared_distances(points, cluster_centres(points, num_parts))
    )
    for _ in range(REFINEMENT_ROUNDS):
        assignments = _assign_evenly(
            _count_edges_by_part(graph, assignments, num_parts)
        )
    return assignments


def _fit_softmax(inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit weights that minimise cross-entropy, using normalised gradient descent with momentum."""
    weights = np.zeros((inputs.shape[1], targets.shape[1]), np.float32)
    velocity = np.zeros_like(weights)
    for epoch in range(EPOCHS):
        logits = inputs @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        gradient = inputs.T @ (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
        )
        velocity = MOMENTUM * velocity + (1 - MOMENTUM) * gradient / (
            np.sqrt((gradient**2).mean()) + 1e-12
        )
        weights -= LEARNING_RATE * (1 - epoch / EPOCHS) * velocity
    return weights


def fit_router(points: np.ndarray, max_partitions: int) -> Router:
    """Fit a router with at most ``max_partitions`` partitions, using neighbours' partitions as soft labels."""
    num_parts = max(1, min(max_partitions, len(points) // MIN_PART_ROWS))
    mean = points.mean(axis=0)
    scale = (points - mean).std() or 1.0
    scaled = ((points - mean) / scale).astype(np.float32)
    graph = neighbour_graph(scaled)
    votes = _count_edges_by_part(
        graph, balanced_partition(scaled, graph, num_parts), num_parts
    ).astype(np.float32)
    inputs = np.column_stack([scaled, np.ones(len(points), np.float32)])
    weights = _fit_softmax(inputs, votes / votes.sum(axis=1, keepdims=True)).astype(
        np.float64
    )
    return Router(weights[:-1] / scale, weights[-1] - mean @ weights[:-1] / scale)
