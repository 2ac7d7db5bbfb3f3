"""Burkhard-Keller trees over 64-bit fingerprints, built and searched one level at a time."""

from typing import NamedTuple

import numpy as np

from corate.llm.batches import concat_ranges

_NUM_DISTANCES = 65


class BkTree(NamedTuple):
    """A BK-tree in breadth-first order. ``edges[i]`` leads to node i + 1 and is encoded as parent * 65 + distance."""

    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> "BkTree":
        """Build a tree from the distinct values of a non-empty array."""
        pending = np.unique(fingerprints)
        nodes = pending[:1]
        edges = np.empty(0, np.int64)
        pending = pending[1:]
        parents = np.zeros(len(pending), np.int64)
        while len(pending):
            edge_keys = parents * _NUM_DISTANCES + _hamming_distance(
                pending, nodes[parents]
            )
            new_edges, children, edge_indices = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            parents = np.delete(edge_indices + len(nodes), children)
            nodes = np.append(nodes, pending[children])
            edges = np.append(edges, new_edges)
            pending = np.delete(pending, children)
        return cls(nodes, edges)

    def search(self, queries: np.ndarray, radius: int) -> np.ndarray:
        """Return all (query, node) pairs within Hamming distance ``radius``, as an array with two rows.

        By the triangle inequality, a match can only lie below an edge whose distance is within the radius of the
        query's distance to the parent.
        """
        node_ids = np.zeros(len(queries), np.int64)
        matches = [np.empty((2, 0), np.int64)]
        while len(queries):
            distance = _hamming_distance(queries, self.nodes[node_ids])
            is_match = distance <= radius
            matches.append([queries[is_match], self.nodes[node_ids[is_match]]])
            starts = np.searchsorted(
                self.edges, node_ids * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            )
            stops = np.searchsorted(
                self.edges,
                node_ids * _NUM_DISTANCES
                + np.minimum(distance + radius + 1, _NUM_DISTANCES),
            )
            queries = np.repeat(queries, stops - starts)
            node_ids = concat_ranges(starts, stops - starts) + 1
        return np.hstack(matches)


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)
