"""A Burkhard-Keller tree over 64-bit fingerprints, built and searched breadth-first."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from starmart.llm.arrays import offsets, concat_ranges

NUM_DISTANCES = 65


class BKTree(NamedTuple):
    """An array-backed BK-tree. Node 0 is the root, and ``edges[n]`` leads to node ``n + 1``.

    Edges are encoded as ``parent * NUM_DISTANCES + distance`` and sorted in ascending order. Every
    node in an edge's subtree is at exactly that Hamming distance from the parent.
    """

    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> BKTree:
        """Build a tree from the distinct values in a non-empty array of unsigned fingerprints."""
        nodes, pending = np.split(np.unique(fingerprints), [1])
        edges = np.empty(0, np.int64)
        parent_idx = np.zeros(len(pending), np.int64)
        while len(pending):
            candidate_edges = parent_idx * NUM_DISTANCES + np.bitwise_count(
                pending ^ nodes[parent_idx]
            )
            new_edges, inserted_idx, child_idx = np.unique(
                candidate_edges, return_index=True, return_inverse=True
            )
            parent_idx = np.delete(len(nodes) + child_idx, inserted_idx)
            nodes = np.append(nodes, pending[inserted_idx])
            edges = np.append(edges, new_edges)
            pending = np.delete(pending, inserted_idx)
        return cls(nodes, edges)

    def search(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of query-node pairs within ``radius``, one tree level at a time.

        For a query at distance d from a node, the triangle inequality prunes all edges outside
        the range d - radius to d + radius.
        """
        edge_offsets = offsets(
            np.bincount(self.edges, minlength=len(self.nodes) * NUM_DISTANCES)
        )
        query_idx = np.arange(len(queries))
        node_idx = np.zeros(len(queries), np.int64)
        while len(query_idx):
            distances = np.bitwise_count(
                queries[query_idx] ^ self.nodes[node_idx]
            ).astype(np.int16)
            matches = np.flatnonzero(distances <= radius)
            yield query_idx[matches], node_idx[matches]

            node_idx *= NUM_DISTANCES
            edge_starts = edge_offsets[node_idx + np.maximum(distances - radius, 0)]
            edge_counts = (
                edge_offsets[
                    node_idx + np.minimum(distances + radius + 1, NUM_DISTANCES)
                ]
                - edge_starts
            )
            query_idx = np.repeat(query_idx, edge_counts)
            node_idx = concat_ranges(edge_starts + 1, edge_counts)
