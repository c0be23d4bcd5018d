"""Second level of the spatial search: within one task, prune the parts of a block outside the search radius.

Queries and points are both partitioned into small clusters called patches. Projecting a patch's points onto the
line between two patch centres and taking the minimum gives a lower bound on the distance to that patch. In high
dimensions this is much tighter than a bounding ball.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from adstrata.functions import arrays

PATCH_POINTS = 160
# Minimum number of points on the other side per patch, to justify the patch's fixed overhead.
PARTNERS_PER_PATCH = 16
# Patch count multiplier for counting, since smaller patches are more often fully inside or outside a radius.
COUNTING_FINENESS = 2

_LLOYD_STEPS = 2


def _partition_points(
    points: np.ndarray, other_size: int, granularity: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster points into patches, returning the patch centres and each point's patch label."""
    num_patches = min(
        granularity * len(points) // PATCH_POINTS, other_size // PARTNERS_PER_PATCH
    )
    if num_patches < 2:
        return points.mean(axis=0, keepdims=True), np.zeros(len(points), int)
    centres = arrays.run_lloyd(
        points,
        np.ones(len(points)),
        points[:: len(points) // num_patches],
        _LLOYD_STEPS,
    )
    non_empty, labels = np.unique(
        arrays.nearest_rows(points, centres), return_inverse=True
    )
    return centres[non_empty], labels


def _group_indices(labels: np.ndarray) -> list[np.ndarray]:
    return np.split(labels.argsort(kind="stable"), np.bincount(labels).cumsum()[:-1])


class PatchIndex:
    """Matches queries to patches of points. Each match is a pair of sorted, non-empty arrays of row indices."""

    def __init__(self, queries: np.ndarray, points: np.ndarray, granularity: int = 1):
        self.seekers, self.points = queries, points
        self.centres, self.owners = _partition_points(points, len(queries), granularity)
        self.members = _group_indices(self.owners)

    def closest(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Match each query to the patch with the nearest centre."""
        return self.paired(
            arrays.nearest_rows(self.seekers, self.centres)
            == np.arange(len(self.centres))[:, None]
        )

    def within(
        self, radii: np.ndarray | float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Match each query to every patch that may contain a point within its radius."""
        return self.paired(self.reached(radii))

    def reached(self, radii: np.ndarray | float) -> np.ndarray:
        """Return a (patch, query) mask of the patches that may contain a point within each query's radius."""
        query_centres, query_labels = _partition_points(self.seekers, len(self.points))
        projections = (self.points * self.centres[self.owners]).sum(
            axis=1, keepdims=True
        ) - self.points @ query_centres.T
        min_projections = np.array(
            [projections[members].min(axis=0) for members in self.members]
        )
        centre_distances = (
            np.linalg.norm(self.centres[:, None] - query_centres, axis=2)
            + np.finfo(float).tiny
        )
        tolerance = 1e-12 * max(
            arrays.squared_norms(side).max() for side in (self.seekers, self.points)
        )
        mask = np.empty((len(self.seekers), len(self.centres)), bool)
        for group, rows in enumerate(_group_indices(query_labels)):
            margins = (
                radii[rows, None] if np.ndim(radii) else radii
            ) * centre_distances[:, group] + tolerance
            mask[rows] = (
                self.seekers[rows] @ (self.centres - query_centres[group]).T
                >= min_projections[:, group] - margins
            )
        return np.ascontiguousarray(mask.T)

    def covered(self, radius: float) -> np.ndarray:
        """Return a (patch, query) mask of the patches whose bounding ball is fully within each query's radius."""
        patch_radii = np.zeros(len(self.centres))
        mask = np.zeros((len(self.centres), len(self.seekers)), bool)
        np.maximum.at(
            patch_radii,
            self.owners,
            np.linalg.norm(self.points - self.centres[self.owners], axis=1),
        )
        slack = radius * (1 - 1e-12) - patch_radii
        if len(candidates := np.flatnonzero(slack > 0)):
            thresholds = slack[candidates] ** 2 - arrays.rounding_error_bound(
                self.centres[candidates], self.seekers
            )
            for rows, sq_distances in arrays.squared_distance_chunks(
                self.centres[candidates], self.seekers
            ):
                mask[candidates[rows]] = sq_distances <= thresholds[rows, None]
        return mask

    def paired(self, mask: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(query rows, point rows)`` for each patch with at least one query set in the mask."""
        return (
            (np.flatnonzero(row), members)
            for row, members in zip(mask, self.members)
            if row.any()
        )


class WeightedPoints(NamedTuple):
    """Points with integer weights giving the number of rows each one represents."""

    vectors: np.ndarray
    weights: np.ndarray


class NeighbourCounts(NamedTuple):
    """Weighted neighbour counts for each query and each point, and the number of pairs tested."""

    of_seekers: np.ndarray
    of_points: np.ndarray
    tested: int


def count_within_radius(
    queries: WeightedPoints, points: WeightedPoints, radius: float
) -> NeighbourCounts:
    """Sum the weights of the neighbours within a radius, for both queries and points.

    A patch fully within a query's radius contributes its total weight; only patches that may cross the boundary
    are tested point by point. In a self-join (both sides are the same object), each pair of patches is compared
    only once, and a point's total, including itself, is the sum of its two counts.
    """
    index = PatchIndex(queries.vectors, points.vectors, COUNTING_FINENESS)
    patch_ids = np.arange(len(index.centres))[:, None]
    query_patch = (
        index.owners
        if queries is points
        else np.full(len(queries.weights), len(patch_ids))
    )
    covered = index.covered(radius) & (query_patch >= patch_ids)
    query_counts = np.zeros_like(queries.weights)
    covering_rows = np.flatnonzero(covered.any(axis=0))
    query_counts[covering_rows] = (
        np.bincount(index.owners, points.weights) @ covered[:, covering_rows]
    )
    point_counts = (
        (covered[:, covering_rows] & (query_patch[covering_rows] > patch_ids))
        @ queries.weights[covering_rows]
    )[index.owners]
    if not (unresolved := ~covered & (query_patch >= patch_ids)).any():
        return NeighbourCounts(query_counts, point_counts, 0)
    matcher = arrays.RadiusMatcher(queries.vectors, points.vectors, radius)
    num_tested = 0
    for query_rows, members in index.paired(unresolved & index.reached(radius)):
        for rows, in_radius in matcher.chunks(query_rows, members):
            cross_patch = query_patch[rows] != index.owners[members[0]]
            query_counts[rows] += arrays.weighted_counts(
                in_radius, points.weights[members]
            )
            point_counts[members] += arrays.weighted_counts(
                in_radius[cross_patch].T, queries.weights[rows[cross_patch]]
            )
            num_tested += in_radius.size
    return NeighbourCounts(query_counts, point_counts, num_tested)
