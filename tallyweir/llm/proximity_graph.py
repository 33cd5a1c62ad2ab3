"""Construction and range search of a flat proximity graph over the unit vectors of one cell.

Follows Subramanya et al., "DiskANN" (2019): each vector is assigned to its two nearest cluster shards, robust pruning
is applied to each shard's adjacency lists, and the lists are merged across shards.
"""

from typing import NamedTuple

import numpy as np

from tallyweir.llm.arrays import run_starts
from tallyweir.llm.vectors import cluster_centres, smallest_k_indices, squared_distances

SHARD_SIZE = 768
SHARDS_PER_VECTOR = 2
NEAR_CANDIDATES, RANDOM_CANDIDATES = 24, 8
DEGREE = 12
# A candidate is pruned if it is closer to a selected neighbour than to the source node by this factor.
ALPHA = 1.2
MAX_GATHER_ELEMENTS = 2**20


class Graph(NamedTuple):
    """Unit vectors, their bit-packed adjacency matrix, and the shard medoids used as search entry points."""

    points: np.ndarray
    neighbours: np.ndarray
    medoids: np.ndarray


def robust_prune(
    distances: np.ndarray, candidates: np.ndarray, degree: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from each node to at most ``degree`` candidates, nearest first, pruning redundant ones."""
    nodes = np.arange(len(candidates))
    candidate_dists = np.where(
        candidates == nodes[:, None],
        np.inf,
        np.take_along_axis(distances, candidates, axis=1),
    )
    sources, targets = [], []
    for _ in range(degree):
        nearest = candidate_dists.argmin(axis=1)
        has_candidate = np.isfinite(candidate_dists[nodes, nearest])
        selected = candidates[nodes, nearest]
        sources.append(nodes[has_candidate])
        targets.append(selected[has_candidate])
        is_occluded = (
            ALPHA**2 * distances[selected[:, None], candidates] <= candidate_dists
        )
        candidate_dists[is_occluded | (candidates == selected[:, None])] = np.inf
    return np.concatenate(sources), np.concatenate(targets)


def build_graph(points: np.ndarray) -> Graph:
    """Build an undirected proximity graph over one or more unit vectors, in single precision."""
    points = points.astype(np.float32)
    rng = np.random.default_rng(0)
    num_shards = -(-len(points) * SHARDS_PER_VECTOR // SHARD_SIZE)
    centre_distances = squared_distances(points, cluster_centres(points, num_shards))
    assignments = smallest_k_indices(centre_distances, SHARDS_PER_VECTOR)
    adjacency = np.zeros((len(points), len(points)), bool)
    medoids = []
    for shard in np.unique(assignments):
        members = np.flatnonzero((assignments == shard).any(axis=1))
        medoids.append(members[centre_distances[members, shard].argmin()])
        distances = squared_distances(points[members], points[members]).clip(min=0)
        # Reserve edges for random candidates; otherwise a dense cluster would be disconnected from the rest.
        random_candidates = rng.integers(
            len(members), size=(len(members), RANDOM_CANDIDATES)
        )
        for candidates, degree in (
            (smallest_k_indices(distances, NEAR_CANDIDATES), DEGREE - 2),
            (random_candidates, 2),
        ):
            sources, targets = robust_prune(distances, candidates, degree)
            adjacency[members[sources], members[targets]] = adjacency[
                members[targets], members[sources]
            ] = True
    return Graph(points, np.packbits(adjacency, axis=1), np.array(medoids))


def range_search(
    graph: Graph, queries: np.ndarray, threshold: float, beam_width: int
) -> np.ndarray:
    """Return a query-by-node mask of greedy search matches with cosine similarity of at least ``threshold``.

    Queries must be unit vectors. Each search runs until its best ``beam_width`` nodes have all been expanded. Nodes
    within range are always expanded and don't count against the beam, so the search list grows with the result.
    """
    queries = queries.astype(np.float32)
    num_nodes = len(graph.points)
    cosines = np.full((len(queries), num_nodes), -np.inf, np.float32)
    is_expanded = np.zeros(cosines.shape, bool)
    is_frontier = np.zeros(cosines.shape, bool)
    is_frontier[:, graph.medoids] = True
    batch_size = max(1, MAX_GATHER_ELEMENTS // queries.shape[1])
    while is_frontier.any():
        frontier = np.flatnonzero(is_frontier)
        for start in range(0, len(frontier), batch_size):
            query, node = np.divmod(frontier[start : start + batch_size], num_nodes)
            cosines[query, node] = np.einsum(
                "ij,ij->i", queries[query], graph.points[node]
            )
        is_visited = cosines > -np.inf
        cutoff = np.sort(np.where(cosines >= threshold, -np.inf, cosines), axis=1)[
            :, [max(0, num_nodes - beam_width)]
        ]
        query, node = np.nonzero(is_visited & (cosines >= cutoff) & ~is_expanded)
        is_expanded[query, node] = True
        starts = run_starts(query)
        is_frontier = np.zeros(cosines.shape, bool)
        neighbour_bits = np.bitwise_or.reduceat(graph.neighbours[node], starts)
        is_frontier[query[starts]] = np.unpackbits(
            neighbour_bits, axis=1, count=num_nodes
        )
        is_frontier &= ~is_visited
    return cosines >= threshold
