"""Micro-clusters: small groups of nearby points whose summary statistics bound the mean distance to their members.

The squared distance from a point to a member is linear in the member's coordinates and squared norm. Their
covariance therefore gives its exact mean and variance, and the micro-cluster's centre and radius give its range.
Among all distributions with these statistics, the two-point distributions with mass at one endpoint of the range
minimize and maximize the mean square root (Gauss-Radau quadrature; Golub and Meurant, 1994).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adstrata.functions import arrays
from adstrata.operators import cells
from adstrata.operators.cells import CellSettings

MICRO_CLUSTERS = 1_024
MAX_MEMBERS = 65_536

# Widen the bounds by this fraction of the lengths involved, which is well above any rounding error.
_TOLERANCE = 1e-5
_CHUNK_PAIRS = 1 << 15


class MicroClusters(NamedTuple):
    """Summary statistics per micro-cluster: its centroid and its members' mean squared and maximum distance from it.

    ``wobble`` holds the coefficients of a polynomial giving the variance of a point's squared distances to the members.
    """

    vec: np.ndarray
    variance: np.ndarray
    radius: np.ndarray
    wobble: np.ndarray

    @classmethod
    def of_members(cls, vectors: np.ndarray, weights: np.ndarray) -> MicroClusters:
        """Build a single micro-cluster from weighted vectors."""
        probs = weights / weights.sum()
        centre = probs @ vectors
        offsets = vectors - centre
        sq_dists = arrays.squared_norms(offsets)
        terms = np.column_stack(
            [-2 * offsets, sq_dists - probs @ sq_dists + 2 * offsets @ centre]
        )
        row_idx, col_idx = np.triu_indices(terms.shape[1])
        variance_coeffs = (terms.T * probs @ terms)[row_idx, col_idx] * np.where(
            row_idx == col_idx, 1, 2
        )
        return cls(
            centre[None],
            np.array([probs @ sq_dists]),
            np.sqrt([sq_dists.max()]),
            variance_coeffs[None],
        )

    @classmethod
    def of_rows(cls, batch: pa.RecordBatch) -> MicroClusters:
        """Load micro-clusters from a batch of `build_micro_clusters` output."""
        vectors = arrays.to_matrix(batch["vec"])
        variance_coeffs = arrays.to_matrix(batch["wobble"])
        return cls(
            vectors,
            batch["variance"].to_numpy(),
            batch["radius"].to_numpy(),
            variance_coeffs,
        )

    def mean_distance_bounds(
        self, points: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield, in chunks, lower and upper bounds on each point's mean distance to each micro-cluster's members."""
        row_idx, col_idx = np.triu_indices(points.shape[1] + 1)
        chunk_size = max(arrays.MIN_CHUNK_ROWS, _CHUNK_PAIRS // len(self.vec))
        centre_sq_norms = arrays.squared_norms(self.vec)
        radii = self.radius * (1 + _TOLERANCE)
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(points), chunk_size)
        ):
            point_sq_norms = arrays.squared_norms(points[chunk])[:, None]
            augmented = np.column_stack([points[chunk], np.ones(len(point_sq_norms))])
            variances = (
                augmented[:, row_idx] * augmented[:, col_idx] @ self.wobble.T
            ).clip(0)
            sq_dists = (
                point_sq_norms + centre_sq_norms - 2 * points[chunk] @ self.vec.T
            ).clip(0)
            distances = np.sqrt(sq_dists)
            means = sq_dists + self.variance
            margin = _TOLERANCE * np.sqrt(point_sq_norms)
            lower = _two_point_mean_sqrt((distances - radii).clip(0), means, variances)
            upper = _two_point_mean_sqrt(distances + radii, means, variances)
            yield chunk, (lower * (1 - _TOLERANCE) - margin).clip(0), upper * (
                1 + _TOLERANCE
            ) + margin


def _two_point_mean_sqrt(
    endpoints: np.ndarray, means: np.ndarray, variances: np.ndarray
) -> np.ndarray:
    """Return E[sqrt(X)] for a two-point distribution with the given mean and variance and mass at ``endpoints**2``."""
    deltas = means - np.square(endpoints)
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        corrections = deltas / (
            endpoints + np.sqrt((means + variances / deltas).clip(0))
        )
    return endpoints + np.where(deltas == 0, 0, corrections)


def build_micro_clusters(
    df: DataFrame,
    counts: Mapping[str, float],
    labellings: Sequence[str],
    num_cells: int,
) -> DataFrame:
    """Split each cohort into about ``num_cells`` cells, then by label, and return one summary row per micro-cluster.

    ``df`` has ``cohort``, ``id``, ``weight``, ``vec`` and the label columns. The result has the same columns, with
    each micro-cluster's smallest id and total weight, plus the other fields of `MicroClusters`. A group of more than
    about `MAX_MEMBERS` rows is split into several micro-clusters.
    """
    keys = ["cohort", "id", *labellings]

    def summarize_group(members: pa.Table) -> pa.Table:
        members = members.sort_by("id")
        weights = members["weight"].to_numpy().astype(float)
        summary = members.select(keys)[:1]
        micro_cluster = MicroClusters.of_members(
            arrays.to_matrix(members["vec"]), weights
        )
        for name, values in {
            "weight": weights.sum(keepdims=True),
            **micro_cluster._asdict(),
        }.items():
            summary = summary.append_column(
                name, arrays.to_vector_column(values) if values.ndim > 1 else [values]
            )
        return summary

    stats_ddl = "weight double, vec array<double>, variance double, radius double, wobble array<double>"
    assigned_df = cells.with_home_blocks(
        df,
        counts,
        CellSettings(cell_points=1, max_cells=num_cells, block_points=MAX_MEMBERS),
    )
    return assigned_df.groupBy("home", *labellings).applyInArrow(
        summarize_group, f"{df.select(keys).schema.toDDL()}, {stats_ddl}"
    )
