"""A breadth-first reference implementation of connected components, used to verify the distributed results."""

import numpy as np


def min_component_ids(adjacency: np.ndarray, ids: list[int | None]) -> list[int | None]:
    """Return the smallest ID in each node's connected component, given a symmetric adjacency matrix."""
    min_id_by_node = {}
    for start in range(len(ids)):
        if start not in min_id_by_node:
            visited = np.arange(len(ids)) == start
            while (
                expanded := visited | adjacency[visited].any(axis=0)
            ).sum() > visited.sum():
                visited = expanded
            members = np.flatnonzero(visited).tolist()
            min_id = min(
                (ids[member] for member in members if ids[member] is not None),
                default=None,
            )
            min_id_by_node |= dict.fromkeys(members, min_id)
    return [min_id_by_node[node] for node in range(len(ids))]
