"""Numpy helpers for tasks that work on one bounded block of points at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Distances are computed in chunks of about this many pairs, so each chunk fits in the CPU cache.
CHUNK_PAIRS = 1 << 17
MIN_CHUNK_ROWS = 16


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to a read-only matrix."""
    flat = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)


def to_vector_column(rows: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column of vectors."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, rows.ravel())


def split_batch_by(
    batch: pa.RecordBatch, key_col: str
) -> Iterator[tuple[Any, pa.RecordBatch]]:
    """Yield ``(key, sub-batch)`` for each distinct key, in order of first appearance."""
    keys = pc.unique(batch[key_col])
    for key in keys:
        yield key.as_py(), (
            batch if len(keys) == 1 else batch.filter(pc.equal(batch[key_col], key))
        )


def runs(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[tuple[Any, Iterator[pa.RecordBatch]]]:
    """Yield each key with an iterator over its sub-batches. The input must be sorted by ``key_col``."""
    keyed_batches = (
        keyed_batch
        for batch in batches
        for keyed_batch in split_batch_by(batch, key_col)
    )
    for key, group in groupby(keyed_batches, itemgetter(0)):
        yield key, map(itemgetter(1), group)


def squared_norms(rows: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.square(rows).sum(axis=1)


def _relative_error_bound(points: np.ndarray, dtype: type) -> float:
    """Bound the rounding error of a squared distance, relative to the sum of the two squared norms."""
    return (points.shape[1] + 6) * float(np.finfo(dtype).eps)


def rounding_error_bound(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Bound how much `squared_distance_chunks` can underestimate, for each left row."""
    return (
        4
        * _relative_error_bound(left, np.float64)
        * (squared_norms(left) + squared_norms(right).max())
    )


def _augment_matrices(
    left: np.ndarray, right: np.ndarray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Build two augmented matrices whose product is a lower bound on the pairwise squared distances."""
    scale = 1 - _relative_error_bound(left, dtype)
    augmented_left = np.column_stack(
        [left, squared_norms(left) * scale, np.ones(len(left))]
    ).astype(dtype)
    return augmented_left, np.vstack(
        [-2 * right.T, np.ones(len(right)), squared_norms(right) * scale]
    ).astype(dtype)


def squared_distance_chunks(
    left: np.ndarray, right: np.ndarray, dtype: type = np.float64
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield squared distances from each chunk of left rows to all right rows, using one matrix product per chunk.

    The product is fast but inexact, and is deliberately biased low: it never exceeds the true value, and
    is never positive for identical points. Callers that compare distances use it to select candidates, then
    recompute those distances directly. The output buffer is reused, so each chunk is overwritten by the next.
    """
    augmented_left, augmented_right = _augment_matrices(left, right, dtype)
    chunk_size = max(MIN_CHUNK_ROWS, CHUNK_PAIRS // len(right))
    buffer = np.empty((min(chunk_size, len(left)), len(right)), dtype)
    for start in range(0, len(left), chunk_size):
        rows = slice(start, min(start + chunk_size, len(left)))
        yield rows, np.matmul(
            augmented_left[rows], augmented_right, out=buffer[: rows.stop - start]
        )


def lower_bound_chunks(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Run `squared_distance_chunks` in float32 (twice as fast), centring the inputs to keep the bounds tight."""
    origin = _estimate_origin(right)
    return squared_distance_chunks(left - origin, right - origin, np.float32)


def _estimate_origin(points: np.ndarray) -> np.ndarray:
    return np.median(points[:64], axis=0)


class RadiusMatcher:
    """Exact radius matching between two point sets. Pairs that are borderline in float32 are recomputed directly."""

    def __init__(self, left: np.ndarray, right: np.ndarray, radius: float):
        self.left = left
        self.right = right
        self.radius = radius
        origin = _estimate_origin(right)
        self.wide_left, self.wide_right = _augment_matrices(
            left - origin, right - origin, np.float32
        )
        max_match_norm = np.sqrt(squared_norms(left - origin)) + radius
        self.possibly = np.float32(radius**2 * (1 + 1e-6))
        self.certainly = (
            radius**2 - 5 * _relative_error_bound(left, np.float32) * max_match_norm**2
        ).astype(np.float32)

    def chunks(
        self, left_rows: np.ndarray, right_rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of ``left_rows``, each with a boolean mask of the ``right_rows`` within the radius."""
        augmented_right = self.wide_right[:, right_rows]
        chunk_size = max(MIN_CHUNK_ROWS, CHUNK_PAIRS // len(right_rows))
        for rows in (
            left_rows[start : start + chunk_size]
            for start in range(0, len(left_rows), chunk_size)
        ):
            bounds = self.wide_left.take(rows, axis=0) @ augmented_right
            in_radius = bounds <= self.possibly
            i, j = np.divmod(
                np.flatnonzero(in_radius & (bounds > self.certainly[rows, None])),
                len(right_rows),
            )
            in_radius[i, j] = (
                np.sqrt(squared_norms(self.left[rows[i]] - self.right[right_rows[j]]))
                <= self.radius
            )
            yield rows, in_radius


def weighted_counts(mask: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute ``mask @ weights`` for a boolean matrix, optimised for the case where most weights are 1."""
    weighted_cols = np.flatnonzero(weights > 1)
    count_dtype = np.min_scalar_type(len(weights))
    return mask.view(np.uint8).sum(axis=1, dtype=count_dtype) + mask[
        :, weighted_cols
    ] @ (weights[weighted_cols] - 1)


def nearest_rows(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centre for each point."""
    half_norms = squared_norms(centres) / 2
    chunk_size = max(MIN_CHUNK_ROWS, CHUNK_PAIRS // len(centres))
    chunks = (
        points[start : start + chunk_size]
        for start in range(0, len(points), chunk_size)
    )
    return np.concatenate(
        [(half_norms - chunk @ centres.T).argmin(axis=1) for chunk in chunks]
    )


def group_sums(values: np.ndarray, groups: np.ndarray, num_groups: int) -> np.ndarray:
    """Sum the rows of a matrix by group index."""
    num_cols = values.shape[1]
    flat_indices = (groups[:, None] * num_cols + np.arange(num_cols)).ravel()
    return np.bincount(flat_indices, values.ravel(), num_groups * num_cols).reshape(
        num_groups, num_cols
    )


def run_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray, max_iter: int
) -> np.ndarray:
    """Run weighted Lloyd's algorithm until convergence or ``max_iter`` iterations, and return the centres.

    An empty cluster is reseeded with the point that is farthest from its assigned centre.
    """
    k = len(centres)
    moments = np.column_stack([points * weights[:, None], weights])
    labels = nearest_rows(points, centres)
    sums = group_sums(moments, labels, k)
    for _ in range(max_iter):
        is_empty = np.bincount(labels, minlength=k) == 0
        centres = np.divide(
            sums[:, :-1], sums[:, -1:], out=centres.copy(), where=~is_empty[:, None]
        )
        if is_empty.any():
            centres[is_empty.argmax()] = points[
                squared_norms(points - centres[labels]).argmax()
            ]
        prev_labels = labels
        labels = nearest_rows(points, centres)
        changed = np.flatnonzero(prev_labels != labels)
        if not len(changed):
            break
        sums += group_sums(moments[changed], labels[changed], k) - group_sums(
            moments[changed], prev_labels[changed], k
        )
    return centres


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge components along edges (union-find). Each node's label is the smallest node in its component."""
    labels = labels.copy()
    while len(left):
        roots = labels[left], labels[right]
        unmerged = roots[0] != roots[1]
        left = np.maximum(*roots)[unmerged]
        right = np.minimum(*roots)[unmerged]
        np.minimum.at(labels, left, right)
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
    return labels
