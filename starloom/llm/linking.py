"""Reduce the edges found by one task to a spanning forest with the same connected components."""

import numpy as np
import pyarrow as pa

EDGE_SCHEMA = "a long, b long"


def build_spanning_edges(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Link each component's minimum node to its other nodes. ``left`` and ``right`` are indices into ``nodes``.

    For a clique, the task therefore emits one row per non-root member instead of one per pair.
    """
    nodes, node_idx = np.unique(nodes, return_inverse=True)
    roots = find_component_roots(len(nodes), node_idx[left], node_idx[right])
    non_root_idx = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"a": nodes[roots[non_root_idx]], "b": nodes[non_root_idx]})


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node index in each node's connected component, given edges between ``left`` and ``right``."""
    roots = np.arange(n_nodes)
    while (needs_merge := left != right).any():
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        left, right = roots[left], roots[right]
    return roots
