"""Tests for distributed Ward clustering against a greedy reference implementation."""

from itertools import combinations

import numpy as np
import pytest

from adstrata.operators.cells import CellSettings
from adstrata.operators.segmentation import dendrogram
from adstrata.operators.ward import Hierarchy
from tests import brute_force as brute

pytestmark = pytest.mark.usefixtures("tiny_patches")

LAYOUTS = {
    "one block": CellSettings(),
    "many cells": CellSettings(cell_points=24),
    "crowded cells": CellSettings(cell_points=16, max_cells=2),
}


def cut_labels(hierarchy, ks):
    return np.array(
        [
            row.clusters
            for row in sorted(hierarchy.cut(ks).select("id", "clusters").collect())
        ]
    ).T


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("shape", brute.SHAPES)
def test_hierarchy_matches_greedy_reference(spark, shape, layout):
    matrix = brute.SHAPES[shape]()
    ids = brute.names(len(matrix))
    expected = brute.greedy_ward(matrix)
    hierarchy = Hierarchy.build(brute.matrix_to_points(spark, matrix), LAYOUTS[layout])
    merges_by_right_id = {row.right_id: row for row in hierarchy.all_merges().collect()}
    assert len(merges_by_right_id) == len(matrix) - 1
    for left, right, height, size in expected:
        merge = merges_by_right_id[ids[right]]
        assert (merge.left_id, merge.left_size + merge.right_size) == (ids[left], size)
        assert merge.height == pytest.approx(height, rel=1e-9, abs=0)
    ks = [1, 2, 5, 9]
    assert cut_labels(hierarchy, ks).tolist() == [
        brute.ward_labels(expected, k).tolist() for k in ks
    ]


def test_duplicates_are_split_when_k_exceeds_distinct_point_count(spark):
    matrix = np.array([[0.0], [5.0], [0.0], [5.0], [0.0], [0.0]])
    hierarchy = Hierarchy.build(brute.matrix_to_points(spark, matrix))
    expected = [
        brute.ward_labels(brute.greedy_ward(matrix), k).tolist() for k in (3, 4, 8)
    ]
    assert cut_labels(hierarchy, [3, 4, 8]).tolist() == expected


@pytest.mark.parametrize("count", [0, 1])
def test_empty_or_single_point_input_has_no_merges(spark, count):
    hierarchy = Hierarchy.build(brute.matrix_to_points(spark, np.ones((count, 2))))
    assert hierarchy.all_merges().count() == 0
    assert [row.clusters for row in hierarchy.cut([5]).collect()] == [[0]] * count


def test_dendrogram_top_merges_and_cut_height(spark):
    matrix = brute.blobs(80)
    expected_heights = sorted(
        (merge[2] for merge in brute.greedy_ward(matrix)), reverse=True
    )
    merges = Hierarchy.build(brute.matrix_to_points(spark, matrix)).last_merges(39)
    ranks, heights, left_sizes, right_sizes, cut_heights = zip(*dendrogram(merges, 5))
    assert list(ranks) == list(range(1, 40))
    assert list(heights) == pytest.approx(expected_heights[:39])
    assert left_sizes[0] + right_sizes[0] == len(matrix)
    assert cut_heights[0] == pytest.approx(
        (expected_heights[3] + expected_heights[4]) / 2
    )
    assert dendrogram(merges[:4], 5)[0][-1] is None


def test_approximate_hierarchy_is_nested_with_inertia_close_to_exact(spark):
    matrix = brute.blobs(600)
    ks = [4, 5, 6, 7, 8]
    exact_merges = brute.greedy_ward(matrix)
    labellings = cut_labels(
        Hierarchy.approximate(brute.matrix_to_points(spark, matrix), leaves=150), ks
    )
    for k, labels in zip(ks, labellings):
        assert (brute.relabel_by_size(labels) == labels).all() and labels.max() == k - 1
        assert brute.inertia(matrix, labels) <= 1.15 * brute.inertia(
            matrix, brute.ward_labels(exact_merges, k)
        )
    for coarse, fine in zip(labellings, labellings[1:]):
        candidates = [
            brute.relabel_by_size(np.where(fine == b, a, fine))
            for a, b in combinations(set(fine), 2)
        ]
        assert (
            coarse == min(candidates, key=lambda labels: brute.inertia(matrix, labels))
        ).all()
