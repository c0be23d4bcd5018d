"""Test that the pivot tree has small cells, logarithmic lookup cost and valid lower bounds on distances."""

import numpy as np
import pytest

from adstrata.functions import arrays
from adstrata.operators import pivots
from adstrata.operators.points import DEFAULT_COHORT
from tests import brute_force as brute

MATRIX = np.random.default_rng(0).normal(size=(20_000, 3)) ** 3
CELLS, FAN_OUT = 500, 8


def build_tree(spark, matrix, num_cells):
    point_counts = {DEFAULT_COHORT: len(matrix)}
    target_cell_counts = {DEFAULT_COHORT: num_cells}
    return pivots.build_pivot_trees(
        brute.matrix_to_df(spark, matrix),
        point_counts,
        target_cell_counts,
        FAN_OUT,
        seed=0,
    )[DEFAULT_COHORT]


@pytest.fixture(scope="module")
def tree(spark):
    return build_tree(spark, MATRIX, CELLS)


def compute_gaps(tree, vectors, radii):
    lower_bounds = np.full((len(vectors), len(tree.parents)), np.inf)
    for cell, row_idx, cell_bounds in tree.cells_within(vectors, radii):
        lower_bounds[row_idx, cell] = cell_bounds
    return lower_bounds


def test_cell_size_and_fan_out_are_bounded(tree):
    sizes = np.bincount(tree.cells_of(MATRIX), minlength=len(tree.parents))
    assert np.bincount(tree.parents[1:]).max() <= FAN_OUT
    assert tree.is_cell().sum() == pytest.approx(CELLS, rel=0.15)
    assert (
        sizes[tree.is_cell()].sum() == len(MATRIX)
        and sizes.max() < 5 * len(MATRIX) / CELLS
    )


def test_cell_lookup_cost_is_logarithmic(tree, monkeypatch):
    comparison_counts = []
    nearest_rows = arrays.nearest_rows
    monkeypatch.setattr(
        arrays,
        "nearest_rows",
        lambda a, b: comparison_counts.append(len(a) * len(b)) or nearest_rows(a, b),
    )
    tree.cells_of(MATRIX)
    balanced_tree_cost = FAN_OUT * np.log(CELLS) / np.log(FAN_OUT)
    assert sum(comparison_counts) / len(MATRIX) < 1.25 * balanced_tree_cost


def test_cell_lower_bounds_never_exceed_point_distances(tree):
    queries = MATRIX[:150]
    cells = tree.cells_of(MATRIX)
    lower_bounds = compute_gaps(tree, queries, np.full(150, np.inf))
    distances = np.linalg.norm(queries[:, None] - MATRIX, axis=2)
    assert (lower_bounds[:, cells] <= distances).all()
    radii = np.sort(distances)[:, 4]
    in_radius = np.isfinite(compute_gaps(tree, queries, radii))
    assert (in_radius == (lower_bounds <= radii[:, None])).all() and in_radius.sum(
        axis=1
    ).mean() < 8
    np.testing.assert_allclose(
        tree.gaps_to_nth(queries, radii, 3),
        np.minimum(np.sort(lower_bounds)[:, 2], radii),
        atol=1e-12,
    )


def test_splitting_stops_on_duplicate_points_or_max_cells(spark, monkeypatch):
    assert build_tree(spark, np.ones((300, 2)), 100).is_cell().sum() == 1
    monkeypatch.setattr(pivots, "MAX_CELLS", 6)
    assert build_tree(spark, MATRIX[:300], 100).is_cell().sum() == 6
