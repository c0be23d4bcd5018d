"""Tests that dense balls of near-duplicate points preserve counts and clusters without shuffling every point."""

import numpy as np
import pyarrow as pa
import pytest

from adstrata.functions.crowds import DenseBalls
from adstrata.functions.pivot_tree import PivotTree
from adstrata.operators import cells, neighbours
from adstrata.operators.cells import CellSettings
from adstrata.operators.density import DensityModel, DensitySettings
from adstrata.operators.points import DEFAULT_COHORT, Points
from tests import brute_force as brute

SMALL_BLOCKS = CellSettings(cell_points=6, block_points=30, fan_out=6)


def make_dense_clusters(seed):
    """Generate three dense clusters with overlapping noise and duplicates. Two are partly connected at radius 1."""
    rng = np.random.default_rng(seed)
    dense_points = np.repeat(
        [[0, 0, 0], [1, 0, 0], [9, 9, 9]], [300, 200, 150], axis=0
    ) + rng.normal(0, 0.03, (650, 3))
    noise = rng.normal(0, 1, (250, 3)) * rng.choice([0.3, 2], (250, 1))
    return rng.permutation(np.vstack([dense_points, noise, dense_points[::9]]))


def test_dense_ball_requires_min_points_and_excludes_points_outside_radius():
    pivots = np.array([[0.0], [0.1], [0.2], [5.0], [9.0]])
    sizes = np.array([10, 30, 10, 20, 10])
    tree = PivotTree.root(80).grown(pivots, np.zeros(5, int), sizes)
    dense_balls = DenseBalls.find(tree, width=1, least_points=40)
    vectors = np.array([[-0.49], [0.49], [0.5], [-2.0], [5.0]])
    assert dense_balls.sizes(tree).tolist() == [50]
    assert dense_balls.places(vectors, tree.cells_of(vectors)).tolist() == [
        6,
        6,
        3,
        1,
        4,
    ]
    for width, min_points in ((0, 1), (0.1, 40), (1, 51)):
        assert len(DenseBalls.find(tree, width, min_points).centres) == 0


def test_counts_and_clusters_match_brute_force_per_cohort(spark):
    cohort_matrices = {
        "A": make_dense_clusters(1),
        "B": make_dense_clusters(2),
        "C": make_dense_clusters(3),
    }
    eps = {"A": 1.0, "B": 0.4, "C": 100.0}
    a_df, b_df, c_df = (
        brute.matrix_to_df(spark, matrix, cohort)
        for cohort, matrix in cohort_matrices.items()
    )
    points = Points.of(a_df.union(b_df).union(c_df))
    counts_pdf = (
        points.spread(neighbours.radius_counts(points, eps, SMALL_BLOCKS))
        .toPandas()
        .sort_values("id")
    )
    clusters_pdf = (
        DensityModel(points, DensitySettings(cells=SMALL_BLOCKS))
        .clusters(eps)
        .toPandas()
        .sort_values("id")
    )
    for cohort, matrix in cohort_matrices.items():
        (counts, kinds, labels), ids = brute.dbscan(matrix, eps[cohort]), brute.names(
            len(matrix)
        )
        actual_pdf = clusters_pdf[clusters_pdf.cohort == cohort]
        assert (
            counts_pdf[counts_pdf.cohort == cohort].neighbours.tolist()
            == counts.tolist()
        )
        assert actual_pdf.point_kind.tolist() == kinds
        assert actual_pdf.cluster_label.tolist() == [
            None if label is None else ids[label] for label in labels
        ]


@pytest.mark.parametrize("size", [2_000, 4_000])
def test_dense_ball_blocks_exchange_one_representative_row_each(spark, size):
    points = brute.matrix_to_points(
        spark, np.random.default_rng(4).normal(0, 0.01, (size, 5))
    )

    def count_remote_points(local_points, query_points):
        yield pa.record_batch(
            {"visitors": [0 if query_points is local_points else len(query_points)]}
        )

    remote_counts_df = cells.search(
        points.frame,
        points.counts,
        CellSettings(cell_points=100),
        prepare=lambda block: {"radius": np.ones(len(block))},
        meet=count_remote_points,
        schema="visitors bigint",
        common=cells.CommonRadius({DEFAULT_COHORT: 1.0}, envoy=lambda block: block[:1]),
    )
    assert 0 < remote_counts_df.groupBy().sum().first()[0] <= (size / 300 + 2) ** 2
