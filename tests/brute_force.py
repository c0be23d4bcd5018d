"""Brute-force reference implementations of the geometric operators, and small test datasets."""

import numpy as np

from adstrata.operators.points import DEFAULT_COHORT, Points
from adstrata.runtime import create_local_df

TOLERANCE = 1e-9


def names(count: int) -> list[str]:
    """Return zero-padded ids that sort in row order."""
    return [f"p{index:05d}" for index in range(count)]


def matrix_to_df(spark, matrix, cohort=DEFAULT_COHORT, **labels):
    """Convert a matrix to a DataFrame with deterministically permuted rows and optional label columns."""
    columns = [
        [cohort] * len(matrix),
        names(len(matrix)),
        matrix.tolist(),
        *map(list, labels.values()),
    ]
    schema = ", ".join(
        [
            "cohort string, id string, vec array<double>",
            *(f"{name} int" for name in labels),
        ]
    )
    return create_local_df(
        spark, sorted(zip(*columns), key=lambda row: row[1][::-1]), schema
    )


def matrix_to_points(spark, matrix) -> Points:
    return Points.of(matrix_to_df(spark, matrix))


def blobs(count=300, width=4, seed=1) -> np.ndarray:
    """Generate five clusters of varying density, a few outliers, and one point duplicated in a third of the rows."""
    rng = np.random.default_rng(seed)
    labels = rng.integers(5, size=count)
    points = (
        rng.normal(0, 4, (5, width))[labels]
        + rng.normal(0, 1, (count, width)) * (0.3 + labels / 4)[:, None]
    )
    points[:4] *= 15
    return rng.permutation(
        np.vstack([points, np.repeat(points[[9]], count // 2, axis=0), points[10:14]])
    )


def lattice(seed=2) -> np.ndarray:
    """Generate integer grid points with duplicates, so that nearly all distances are tied."""
    return np.random.default_rng(seed).integers(0, 7, (220, 3)).astype(float)


def chain(count=60) -> np.ndarray:
    """Generate collinear points with increasing gaps, giving only one mutual nearest-neighbour pair at a time."""
    positions = np.cumsum(1.03 ** np.arange(count))
    return np.random.default_rng(3).permutation(
        np.column_stack([positions, np.zeros(count)])
    )


SHAPES = {"blobs": blobs, "lattice": lattice, "chain": chain}


def distances(matrix: np.ndarray) -> np.ndarray:
    return np.array([np.sqrt(((matrix - row) ** 2).sum(axis=1)) for row in matrix])


def k_distances(matrix: np.ndarray, k: int = 5) -> np.ndarray:
    return np.sort(distances(matrix), axis=1)[:, k - 1]


def dbscan(matrix: np.ndarray, eps: float, min_points: int = 5):
    """Return each point's neighbour count, kind (core, border or noise) and cluster label (a row index)."""
    adjacency = distances(matrix) <= eps + TOLERANCE
    core_mask = adjacency.sum(axis=1) >= min_points
    core_labels = {}
    for start in np.flatnonzero(core_mask):
        frontier = [] if start in core_labels else [start]
        while frontier:
            core_labels.update(dict.fromkeys(frontier, start))
            frontier = [
                j
                for j in np.flatnonzero(adjacency[frontier].any(axis=0) & core_mask)
                if j not in core_labels
            ]
    labels = [
        min((core_labels[j] for j in np.flatnonzero(row & core_mask)), default=None)
        for row in adjacency
    ]
    kinds = [
        "core" if is_core else "noise" if label is None else "border"
        for is_core, label in zip(core_mask, labels)
    ]
    return adjacency.sum(axis=1), kinds, labels


def greedy_ward(matrix: np.ndarray) -> list[tuple[int, int, float, int]]:
    """Return the Ward merges in order, as (left row index, right row index, height, merged size)."""
    centroids = matrix.copy()
    sizes = np.ones(len(matrix))
    merges = []
    heights = np.where(np.tri(len(matrix), dtype=bool), np.inf, distances(matrix))
    active = np.ones(len(matrix), bool)
    while active.sum() > 1:
        left, right = divmod(
            int(np.argmax(heights <= heights.min() + 1e-12)), len(matrix)
        )
        total = sizes[left] + sizes[right]
        merges.append((left, right, heights[left, right], int(total)))
        centroids[left] += (centroids[right] - centroids[left]) * sizes[right] / total
        sizes[left], active[right] = total, False
        new_heights = np.sqrt(
            2
            * sizes
            * total
            / (sizes + total)
            * ((centroids - centroids[left]) ** 2).sum(axis=1)
        )
        new_heights[~active] = np.inf
        heights[left, left + 1 :], heights[:left, left] = (
            new_heights[left + 1 :],
            new_heights[:left],
        )
        heights[right, :] = heights[:, right] = np.inf
    return merges


def ward_labels(merges, k: int) -> np.ndarray:
    """Cut the dendrogram into k clusters, labelled by descending size and then by first row."""
    labels = np.arange(len(merges) + 1)
    for left, right, *_ in merges[: max(0, len(labels) - k)]:
        labels[labels == right] = left
    return relabel_by_size(labels)


def relabel_by_size(labels: np.ndarray) -> np.ndarray:
    order = sorted(
        set(labels),
        key=lambda label: (-(labels == label).sum(), np.argmax(labels == label)),
    )
    return np.array([order.index(label) for label in labels])


def compute_centroids(matrix: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [matrix[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )


def inertia(matrix: np.ndarray, labels: np.ndarray) -> float:
    return ((matrix - compute_centroids(matrix, labels)[labels]) ** 2).sum()


def assign_nearest_centroid(matrix: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((matrix[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)


def assert_kmeans_invariants(matrix: np.ndarray, labels: np.ndarray, k: int) -> None:
    """Assert that clusters are non-empty and ordered by size, duplicates share a label, and 99% of labels converged."""
    assert set(labels) == set(range(k))
    assert (relabel_by_size(labels) == labels).all()
    assert len(np.unique(np.column_stack([matrix, labels]), axis=0)) == len(
        np.unique(matrix, axis=0)
    )
    assert (
        assign_nearest_centroid(matrix, compute_centroids(matrix, labels)) == labels
    ).mean() >= 0.99


def silhouettes(matrix: np.ndarray, labels: np.ndarray, power: int = 1) -> np.ndarray:
    scores = []
    for row, own_label in zip(distances(matrix) ** power, labels):
        n_other_members = (labels == own_label).sum() - 1
        intra = row[labels == own_label].sum() / max(n_other_members, 1)
        inter = min(row[labels == label].mean() for label in set(labels) - {own_label})
        scores.append(
            (inter - intra) / max(intra, inter)
            if n_other_members and intra + inter
            else 0.0
        )
    return np.array(scores)


def standardize_features(features: np.ndarray, fit_rows=slice(None)) -> np.ndarray:
    """Log-transform the first three model features, then standardise all of them using statistics from ``fit_rows``."""
    transformed = np.column_stack([np.log1p(np.abs(features[:, :3])), features[:, 3:]])
    stddevs = transformed[fit_rows].std(axis=0)
    return (transformed - transformed[fit_rows].mean(axis=0)) / np.where(
        stddevs < 1e-12, 1, stddevs
    )


def forest_importance(
    matrix: np.ndarray, labels: np.ndarray, n_trees: int, max_depth: int
) -> np.ndarray:
    """Return the mean Gini importance from a random forest that evaluates every split threshold."""
    rng = np.random.default_rng(0)
    one_hot = (labels[:, None] == np.unique(labels)).astype(float)

    def weighted_purity(counts):
        return (counts**2).sum(axis=-1) / counts.sum(axis=-1)

    def grow_tree(rows, remaining_depth, gains):
        total, splits = one_hot[rows].sum(axis=0), []
        if not remaining_depth or total.max() == len(rows):
            return gains
        for feature in rng.choice(matrix.shape[1], rng.integers(4, 6), replace=False):
            ordered = rows[np.argsort(matrix[rows, feature])]
            left = one_hot[ordered].cumsum(axis=0)[:-1]
            gain = (
                weighted_purity(left)
                + weighted_purity(total - left)
                - weighted_purity(total)
            ) * (np.diff(matrix[ordered, feature]) > 1e-7)
            splits.append((gain.max(), feature, np.split(ordered, [gain.argmax() + 1])))
        gain, feature, children = max(splits, key=lambda split: split[0])
        if gain > 1e-12:
            gains[feature] += gain
            for child_rows in children:
                grow_tree(child_rows, remaining_depth - 1, gains)
        return gains

    bootstrap_samples = rng.integers(len(matrix), size=(n_trees, len(matrix)))
    tree_gains = [
        grow_tree(rows, max_depth, np.zeros(matrix.shape[1]))
        for rows in bootstrap_samples
    ]
    return np.mean([gains / gains.sum() for gains in tree_gains if gains.any()], axis=0)


def principal_axes(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the top two principal components (largest loading positive) and their explained variance ratios."""
    _, singular_values, axes = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    signs = np.sign([axis[np.abs(axis).argmax()] for axis in axes[:2]])
    return (
        axes[:2] * signs[:, None],
        singular_values[:2] ** 2 / (singular_values**2).sum(),
    )
