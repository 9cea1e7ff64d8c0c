"""A robust-pruned proximity graph over the unit vectors of one shard.

Based on Subramanya et al., "DiskANN" (2019), with batched inserts and queries. Some intermediate arrays have shape
(num_queries, num_nodes), so the caller must bound both dimensions.
"""

from dataclasses import dataclass

import numpy as np

_KMEANS_STEPS = 8
_NODES_PER_MEDOID = 128
_INSERT_BATCH_SIZE = 128
_UNVISITED = -np.inf


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances with shape (num_points, num_centroids)."""
    return np.maximum(
        (points**2).sum(axis=1)[:, None]
        + (centroids**2).sum(axis=1)
        - 2 * points @ centroids.T,
        0,
    )


def fit_centroids(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit k-means centroids. The first points are used as seeds, so the input should be shuffled."""
    centroids = points[:num_clusters].copy()
    for _ in range(_KMEANS_STEPS):
        members = (
            squared_distances(points, centroids).argmin(axis=1)
            == np.arange(len(centroids))[:, None]
        )
        nonempty = members.any(axis=1)
        centroids[nonempty] = (
            members[nonempty].astype(points.dtype)
            @ points
            / members[nonempty].sum(axis=1)[:, None]
        )
    return centroids


def find_medoids(vectors: np.ndarray) -> np.ndarray:
    """Return the node nearest to each k-means centroid.

    Using multiple entry points keeps a search from getting stuck in one dense cluster.
    """
    centroids = fit_centroids(vectors, len(vectors) // _NODES_PER_MEDOID + 1)
    return np.unique(squared_distances(vectors, centroids).argmin(axis=0))


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidate_mask: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours per node. ``candidate_mask`` and the result have one boolean row per node.

    Each step selects the nearest candidate and prunes those ``alpha`` times closer to it than to the node. A first
    pass without this slack ensures that long-range edges are added before nearby candidates fill the list.
    """
    candidates = _to_padded_indices(candidate_mask, nodes)
    offsets = vectors[candidates] - vectors[nodes, None]
    node_dist = (offsets**2).sum(axis=2)
    pairwise_dist = (
        node_dist[:, :, None]
        + node_dist[:, None, :]
        - 2 * offsets @ offsets.transpose(0, 2, 1)
    )
    is_available = candidates != nodes[:, None]
    selected_dist = np.full(node_dist.shape, np.inf, node_dist.dtype)
    selected = np.zeros_like(candidate_mask)
    capacity = np.full(len(nodes), degree)
    for slack in (1.0, alpha**2):
        while (
            is_eligible := is_available
            & (slack * selected_dist > node_dist)
            & (capacity > 0)[:, None]
        ).any():
            rows = np.flatnonzero(is_eligible.any(axis=1))
            nearest = np.where(is_eligible, node_dist, np.inf).argmin(axis=1)[rows]
            selected[rows, candidates[rows, nearest]] = True
            is_available[rows, nearest] = False
            capacity[rows] -= 1
            selected_dist[rows] = np.minimum(
                selected_dist[rows], pairwise_dist[rows, nearest]
            )
    return selected


@dataclass(frozen=True)
class FlatGraph:
    """A directed graph over float32 unit vectors, with a boolean adjacency matrix and search entry points."""

    vectors: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int, beam: int, alpha: float
    ) -> "FlatGraph":
        """Build the graph by searching for each node, pruning the expanded set and adding bidirectional edges."""
        graph = cls(
            vectors, np.zeros((len(vectors), len(vectors)), bool), find_medoids(vectors)
        )
        edges, num_inserted = graph.edges, 0
        while num_inserted < len(vectors):
            nodes = np.arange(
                num_inserted,
                min(
                    num_inserted + min(num_inserted + 1, _INSERT_BATCH_SIZE),
                    len(vectors),
                ),
            )
            _, expanded = graph.greedy_search(vectors[nodes], beam)
            selected = robust_prune(vectors, nodes, expanded, degree, alpha)
            edges[nodes] |= selected
            edges[:, nodes] |= selected.T
            high_degree_nodes = np.flatnonzero(
                np.count_nonzero(edges, axis=1) > 2 * degree
            )
            for start in range(0, len(high_degree_nodes), _INSERT_BATCH_SIZE):
                batch = high_degree_nodes[start : start + _INSERT_BATCH_SIZE]
                edges[batch] = robust_prune(vectors, batch, edges[batch], degree, alpha)
            num_inserted += len(nodes)
        return graph

    def greedy_search(
        self, queries: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search for each query until its ``beam`` nearest visited nodes are all expanded.

        Returns the cosine similarities (``-inf`` for unvisited nodes) and a mask of the expanded nodes.
        """
        neighbours = _to_padded_indices(self.edges, np.arange(len(self.vectors)))
        cosines = np.full((len(queries), len(self.vectors)), _UNVISITED, np.float32)
        cosines[:, self.entries] = queries @ self.vectors[self.entries].T
        frontier = cosines.copy()
        beam_scores = np.full((len(queries), beam), _UNVISITED, np.float32)
        all_rows = np.arange(len(queries))
        while True:
            nodes = frontier.argmax(axis=1)
            worst_slots = beam_scores.argmin(axis=1)
            active = np.flatnonzero(
                frontier[all_rows, nodes] > beam_scores[all_rows, worst_slots]
            )
            if not len(active):
                return cosines, cosines > frontier
            nodes = nodes[active]
            beam_scores[active, worst_slots[active]] = frontier[active, nodes]
            frontier[active, nodes] = _UNVISITED
            rows, columns = np.nonzero(
                cosines[active[:, None], neighbours[nodes]] == _UNVISITED
            )
            query_idx = active[rows]
            node_idx = neighbours[nodes[rows], columns]
            new_cosines = np.einsum(
                "ij,ij->i",
                queries.take(query_idx, axis=0),
                self.vectors.take(node_idx, axis=0),
            )
            cosines[query_idx, node_idx] = frontier[query_idx, node_idx] = new_cosines

    def range_search(
        self, queries: np.ndarray, min_cosine: float, beam: int
    ) -> np.ndarray:
        """Return a per-query mask of the nodes found with similarity >= ``min_cosine``, with no result limit.

        After the greedy search, every node in range is expanded along its incoming and outgoing edges until no
        new matches are found.
        """
        cosines, _ = self.greedy_search(queries, beam)
        adjacency = (self.edges | self.edges.T).astype(np.float32)
        active = np.arange(len(queries))
        frontier = cosines >= min_cosine
        while (has_frontier := frontier.any(axis=1)).any():
            active = active[has_frontier]
            is_new = (frontier[has_frontier].astype(np.float32) @ adjacency > 0) & (
                cosines[active] == _UNVISITED
            )
            new_nodes = np.flatnonzero(is_new.any(axis=0))
            block = np.ix_(active, new_nodes)
            cosines[block] = np.where(
                is_new[:, new_nodes],
                queries[active] @ self.vectors[new_nodes].T,
                cosines[block],
            )
            frontier = is_new & (cosines[active] >= min_cosine)
        return cosines >= min_cosine


def _to_padded_indices(mask: np.ndarray, padding: np.ndarray) -> np.ndarray:
    """Return each row's nonzero column indices, padded to equal length with that row's ``padding`` value."""
    rows, columns = np.divmod(np.flatnonzero(mask), mask.shape[1])
    positions = np.arange(len(rows)) - np.searchsorted(rows, rows)
    indices = np.repeat(padding[:, None], positions.max(initial=0) + 1, axis=1)
    indices[rows, positions] = columns
    return indices
