"""Dense balls: regions with many points, small enough that every pair of members is within the search radius."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from adstrata.functions import arrays
from adstrata.functions.pivot_tree import PivotTree

# Maximum number of pivots tried as centres, sampled at even intervals of cumulative cell size. A ball with fewer
# points than one interval may be missed, which affects performance but not results.
MAX_CANDIDATES = 1_024

_NO_DENSE_BALL = -1
# A ball's radius is half the search radius less this fraction, so rounding cannot put two members out of range.
_MARGIN = 1e-9


class DenseBalls(NamedTuple):
    """Balls of equal ``radius`` around ``centres``. ``of_nodes`` maps each tree node to its candidate ball."""

    centres: np.ndarray
    radius: float
    of_nodes: np.ndarray

    @classmethod
    def find(cls, tree: PivotTree, width: float, least_points: float) -> DenseBalls:
        """Find dense balls with a diameter of at most ``width``, densest first.

        The pivots within half a ball's radius must represent at least ``least_points`` points. Only the tree's
        pivots and estimated sizes are used, so the points are not scanned.
        """
        radius = width / 2 * (1 - _MARGIN)
        unassigned_sizes = tree.sizes * tree.is_cell()
        node_to_ball = np.full(len(unassigned_sizes), _NO_DENSE_BALL, np.int32)
        centres = []
        if radius > 0 and len(unassigned_sizes) > 1:
            sample_offsets = (
                (np.arange(MAX_CANDIDATES) + 0.5)
                * unassigned_sizes.sum()
                / MAX_CANDIDATES
            )
            candidates = np.unique(
                np.searchsorted(unassigned_sizes.cumsum(), sample_offsets)
            )
            chunks = arrays.squared_distance_chunks(
                tree.pivots[candidates], tree.pivots
            )
            counts = np.concatenate(
                [
                    (sq_distances <= (radius / 2) ** 2) @ unassigned_sizes
                    for _, sq_distances in chunks
                ]
            )
            for node in candidates[np.argsort(-counts, kind="stable")][
                : (counts >= least_points).sum()
            ]:
                if not unassigned_sizes[node]:
                    continue
                distances = np.linalg.norm(tree.pivots - tree.pivots[node], axis=1)
                if unassigned_sizes[distances <= radius / 2].sum() >= least_points:
                    in_ball = (distances <= radius) & (unassigned_sizes > 0)
                    node_to_ball[in_ball], unassigned_sizes[in_ball] = len(centres), 0
                    centres.append(node)
        return cls(tree.pivots[centres], radius, node_to_ball)

    def sizes(self, tree: PivotTree) -> np.ndarray:
        """Estimate the maximum number of points in each ball."""
        has_ball = self.of_nodes != _NO_DENSE_BALL
        return np.bincount(
            self.of_nodes[has_ball], tree.sizes[has_ball], len(self.centres)
        )

    def places(self, vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Assign each vector to its cell's ball if inside it, else to its cell. Ball IDs follow the tree's node IDs."""
        balls = self.of_nodes[cells]
        assignments = cells.copy()
        rows = np.flatnonzero(balls != _NO_DENSE_BALL)
        rows = rows[
            np.linalg.norm(vectors[rows] - self.centres[balls[rows]], axis=1)
            <= self.radius
        ]
        assignments[rows] = len(self.of_nodes) + balls[rows]
        return assignments

    def reached(
        self, vectors: np.ndarray, radii: np.ndarray, after: int
    ) -> list[tuple[int, np.ndarray]]:
        """Return ``(ball ID, vector rows)`` for each ball with an ID above ``after`` that overlaps a search radius."""
        matches = []
        for ball in range(max(0, after + 1 - len(self.of_nodes)), len(self.centres)):
            rows = np.flatnonzero(
                np.linalg.norm(vectors - self.centres[ball], axis=1)
                <= radii + self.radius
            )
            if len(rows):
                matches.append((len(self.of_nodes) + ball, rows))
        return matches
