"""Test task-local radius search and counting: the patch index prunes most pairs without false negatives."""

import numpy as np
import pytest

from adstrata.functions.patches import PatchIndex, WeightedPoints, count_within_radius
from tests import brute_force as brute


def weighted(matrix):
    return WeightedPoints(
        matrix, np.random.default_rng(0).choice([1, 1, 1, 2, 1000], len(matrix))
    )


def test_patch_index_prunes_most_pairs_without_false_negatives(tiny_patches):
    matrix = brute.blobs(600, width=20)
    comparison_counts = np.zeros((len(matrix), len(matrix)), int)
    in_radius = brute.distances(matrix) <= 3.0
    for query_idx, candidate_idx in PatchIndex(matrix, matrix).within(3.0):
        comparison_counts[np.ix_(query_idx, candidate_idx)] += 1
    assert (comparison_counts[in_radius] == 1).all()
    assert comparison_counts[~in_radius].mean() < 0.1


@pytest.mark.parametrize("radius", [0, 1, 3, 8, 1000])
@pytest.mark.parametrize("shape", brute.SHAPES)
@pytest.mark.parametrize("patch_points", [6, 60])
def test_radius_counts_match_brute_force(
    tiny_patches, monkeypatch, patch_points, shape, radius
):
    monkeypatch.setattr("adstrata.functions.patches.PATCH_POINTS", patch_points)
    matrix, weights = points = weighted(brute.SHAPES[shape]())
    in_radius = brute.distances(matrix) <= radius + brute.TOLERANCE
    self_counts = count_within_radius(points, points, radius + brute.TOLERANCE)
    assert (self_counts.of_seekers + self_counts.of_points == in_radius @ weights).all()
    queries = WeightedPoints(matrix[:25], weights[:25])
    candidates = WeightedPoints(matrix[25:], weights[25:])
    cross_counts = count_within_radius(queries, candidates, radius + brute.TOLERANCE)
    assert (cross_counts.of_seekers == in_radius[:25, 25:] @ candidates.weights).all()
    assert (cross_counts.of_points == in_radius[25:, :25] @ queries.weights).all()


def test_near_duplicates_are_counted_in_bulk():
    rng = np.random.default_rng(1)
    clusters = rng.normal(0, 3, (40, 20)).repeat(100, axis=0) + rng.normal(
        0, 0.3, (4000, 20)
    )
    matrix = rng.permutation(np.vstack([rng.normal(0, 0.02, (2000, 20)), clusters]))
    points = WeightedPoints(matrix, np.ones(len(matrix), np.int64))
    query_counts, candidate_counts, num_comparisons = count_within_radius(
        points, points, 2.0
    )
    expected = [
        (np.linalg.norm(matrix - row, axis=1) <= 2.0).sum() for row in matrix[:600]
    ]
    assert (query_counts + candidate_counts)[:600].tolist() == expected
    assert num_comparisons < 2000**2 / 2 / 4
