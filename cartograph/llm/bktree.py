"""A forest of BK-trees over 64-bit fingerprints, built and searched level by level with numpy.

Each child hangs under its parent by their Hamming distance. By the triangle
inequality a search for fingerprints within r bits of a query at distance d
from a node only follows the edges from d - r to d + r.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# (query, node) pairs looked at together; bounds memory, not the search.
FRONTIER = 500_000
_EDGES = 65  # distances 0 to 64


class Forest:
    """One BK-tree per group; the fingerprints of a group must differ."""

    def __init__(self, group: np.ndarray, fingerprint: np.ndarray):
        self.fingerprint = fingerprint
        self.groups, roots = np.unique(group, return_index=True)
        self.roots = roots
        node = roots[np.searchsorted(self.groups, group)]
        waiting = np.flatnonzero(node != np.arange(len(group)))
        node, edges, children = node[waiting], [], []
        while len(waiting):
            edge = node * _EDGES + np.bitwise_count(fingerprint[waiting] ^ fingerprint[node])
            taken, first, which = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(taken)
            children.append(waiting[first])
            node = waiting[first][which]
            left = node != waiting
            waiting, node = waiting[left], node[left]
        edges, children = (np.concatenate([np.zeros(0, np.int64), *parts]) for parts in (edges, children))
        order = np.argsort(edges)
        self.edges, self.children = edges[order], children[order]

    def within(self, group: np.ndarray, fingerprint: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query, member) index pairs of equal group at most `radius` bits apart."""
        at = np.minimum(np.searchsorted(self.groups, group), len(self.groups) - 1)
        queries = np.flatnonzero(self.groups[at] == group)
        pending = [(queries, self.roots[at[queries]])]
        while pending:
            query, node = pending.pop()
            if len(query) > FRONTIER:
                pending += [(query[i : i + FRONTIER], node[i : i + FRONTIER]) for i in range(0, len(query), FRONTIER)]
                continue
            distance = np.bitwise_count(fingerprint[query] ^ self.fingerprint[node]).astype(np.int64)
            near = distance <= radius
            yield query[near], node[near]
            low = np.searchsorted(self.edges, node * _EDGES + np.maximum(distance - radius, 0))
            count = np.searchsorted(self.edges, node * _EDGES + np.minimum(distance + radius, 64), side="right") - low
            if total := int(count.sum()):
                edge = np.repeat(low - np.cumsum(count) + count, count) + np.arange(total)
                pending.append((np.repeat(query, count), self.children[edge]))
