"""Hierarchical Voronoi index for finding a point's cell and nearby cells without a full scan."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from adstrata.functions import arrays

# Tolerance for rounding error in a bisecting plane's position, relative to the squared norms used to compute it.
_ROUNDING_TOLERANCE = 1e-11


class PivotTree(NamedTuple):
    """A Voronoi tree. Node 0 covers the whole space, and children partition their parent by nearest pivot.

    ``parents`` is sorted, so siblings are contiguous. ``sizes`` holds the estimated point count of each node. The
    leaf nodes are the *cells*.
    """

    pivots: np.ndarray
    parents: np.ndarray
    sizes: np.ndarray

    @classmethod
    def root(cls, size: float) -> PivotTree:
        """Create a tree with a single cell."""
        return cls(np.zeros((1, 1)), np.array([-1]), np.array([size], float))

    def grown(
        self, pivots: np.ndarray, parents: np.ndarray, sizes: np.ndarray
    ) -> PivotTree:
        """Return a tree with one more level. ``parents`` must be sorted and refer to nodes in the last level."""
        existing_pivots = np.broadcast_to(
            self.pivots, (len(self.parents), pivots.shape[1])
        )
        return PivotTree(
            np.vstack([existing_pivots, pivots]),
            np.append(self.parents, parents),
            np.append(self.sizes, sizes),
        )

    def is_cell(self) -> np.ndarray:
        """Return a boolean mask of the leaf nodes."""
        return np.bincount(self.parents[1:], minlength=len(self.parents)) == 0

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Find each vector's cell by descending to the nearest child pivot at each level."""
        nodes = np.zeros(len(vectors), int)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if children := self._children(node):
                nodes[rows] = nearest = children.start + arrays.nearest_rows(
                    vectors[rows], self.pivots[children]
                )
                internal_nodes = self.parents[
                    slice(
                        *np.searchsorted(self.parents, [children.start, children.stop])
                    )
                ]
                stack += [
                    (child, rows[nearest == child])
                    for child in np.intersect1d(nearest, internal_nodes)
                ]
        return nodes

    def cells_within(
        self, vectors: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(cell, vector rows, bounds)`` for each cell that may overlap a search radius.

        Each bound is a lower bound on the distance to any point in the node. A node lies within its parent and beyond
        the plane bisecting its pivot and the sibling pivot nearest to the vector, so out-of-range subtrees are
        pruned. Nearer nodes are visited first, and the caller may reduce ``radii`` in place during iteration.
        """
        stack = [(0, np.arange(len(vectors)), np.zeros(len(vectors)))]
        while stack:
            node, rows, bounds = stack.pop()
            if not (in_radius := bounds <= radii[rows]).any():
                continue
            rows, bounds = rows[in_radius], bounds[in_radius]
            if children := self._children(node):
                child_bounds = np.maximum(
                    _bisector_distances(vectors[rows], self.pivots[children]), bounds
                )
                candidates = np.flatnonzero((child_bounds <= radii[rows]).any(axis=1))
                stack += [
                    (children[i], rows, child_bounds[i])
                    for i in candidates[
                        np.argsort(-child_bounds[candidates].sum(axis=1))
                    ]
                ]
            else:
                yield node, rows, bounds

    def gaps_to_nth(self, vectors: np.ndarray, radii: np.ndarray, n: int) -> np.ndarray:
        """Return the lower bound on each vector's distance to its ``n``-th nearest cell, capped at its radius."""
        search_radii = radii.copy()
        smallest_bounds = np.repeat(radii[:, None], n, axis=1)
        for _, rows, bounds in self.cells_within(vectors, search_radii):
            smallest_bounds[rows, smallest_bounds[rows].argmax(axis=1)] = bounds
            search_radii[rows] = smallest_bounds[rows].max(axis=1)
        return search_radii

    def _children(self, node: int) -> range:
        return range(*np.searchsorted(self.parents, [node, node + 1]))


def _bisector_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return a (pivot, vector) matrix of distances to the bisector of each pivot and the vector's nearest pivot."""
    norms = arrays.squared_norms(pivots)
    scores = norms[:, None] / 2 - pivots @ vectors.T
    nearest, inverse = np.unique(scores.argmin(axis=0), return_inverse=True)
    pivot_distances = np.linalg.norm(pivots[:, None] - pivots[nearest], axis=2)
    scores -= scores.min(axis=0) + _ROUNDING_TOLERANCE * (
        arrays.squared_norms(vectors) + norms.max()
    )
    return scores / np.where(pivot_distances > 0, pivot_distances, 1)[:, inverse]
