"""Compare neighbour search and DBSCAN with brute force, using cells so small that most neighbours are in other cells."""

import numpy as np
import pytest

from adstrata.operators import density, neighbours
from adstrata.operators.cells import CellSettings
from adstrata.operators.density import (
    ELBOW,
    DensityModel,
    DensitySettings,
    RadiusTrial,
    choose_radius,
)
from adstrata.operators.points import DEFAULT_COHORT, Points
from tests import brute_force as brute

pytestmark = pytest.mark.usefixtures("tiny_patches")

SMALL_CELLS = CellSettings(cell_points=12)
OVERFULL_CELLS = CellSettings(cell_points=4, max_cells=3)
NESTED_CELLS = CellSettings(cell_points=5, fan_out=4)


@pytest.fixture(scope="module", params=brute.SHAPES)
def shape(request, spark):
    matrix = brute.SHAPES[request.param]()
    return matrix, DensityModel(
        brute.matrix_to_points(spark, matrix), DensitySettings(cells=SMALL_CELLS)
    )


def column(df, name):
    return [row[name] for row in sorted(df.select("id", name).collect())]


@pytest.mark.parametrize(
    "settings",
    [SMALL_CELLS, OVERFULL_CELLS, NESTED_CELLS],
    ids=["small", "crowded", "nested"],
)
def test_nearest_neighbours_break_ties_by_id(shape, settings):
    matrix, model = shape
    ids = brute.names(len(matrix))
    all_distances = brute.distances(matrix)
    actual = sorted(
        neighbours.nearest_neighbours(model.points, settings=settings).collect()
    )
    expected = [
        (i, j)
        for i, row in enumerate(all_distances)
        for j in sorted(range(len(row)), key=lambda j: (j != i, round(row[j], 9), j))[
            :5
        ]
    ]
    assert [(row.id, row.neighbour_id) for row in actual] == [
        (ids[i], ids[j]) for i, j in expected
    ]
    assert [row.distance for row in actual] == pytest.approx(
        [all_distances[pair] for pair in expected]
    )


def test_returns_all_pairs_when_fewer_than_k_points(spark):
    points = brute.matrix_to_points(spark, np.array([[0.0], [0.0], [3.0]]))
    assert neighbours.nearest_neighbours(points).count() == 9
    assert DensityModel(points).choices() == {}
    assert DensityModel(points).curve().count() == 0


def test_k_distance_curve_and_elbow(shape):
    matrix, model = shape
    expected = np.sort(brute.k_distances(matrix))[::-1]
    chord_deviations = np.linspace(expected[0], expected[-1], len(expected)) - expected
    curve = sorted(model.curve().collect())
    assert [row.curve_position for row in curve] == list(range(len(matrix)))
    assert [row.k_distance for row in curve] == pytest.approx(expected)
    assert [row.curve_position for row in curve if row.is_elbow] == [
        np.argmax(chord_deviations >= chord_deviations.max() - 1e-9)
    ]


def test_radius_trials_match_brute_force(shape):
    matrix, model = shape
    trials = model.trials()[DEFAULT_COHORT]
    assert set(trials) == {ELBOW, *DensitySettings().levels}
    for level, trial in trials.items():
        _, point_kinds, _ = brute.dbscan(matrix, trial.eps)
        assert (trial.core_count, trial.noise_count) == (
            point_kinds.count("core"),
            point_kinds.count("noise"),
        )
        assert level is ELBOW or trial.eps == pytest.approx(
            np.percentile(brute.k_distances(matrix), level)
        )


@pytest.mark.parametrize("level", [45, 90])
def test_neighbour_counts_outlier_flags_and_clusters_match_brute_force(shape, level):
    matrix, model = shape
    eps = {
        DEFAULT_COHORT: float(
            np.percentile(brute.k_distances(matrix), level, method="nearest")
        )
    }
    counts, point_kinds, labels = brute.dbscan(matrix, eps[DEFAULT_COHORT])
    counts_df = model.points.spread(
        neighbours.radius_counts(model.points, eps, SMALL_CELLS)
    )
    assert column(counts_df, "neighbours") == counts.tolist()
    assert column(model.flags(eps), "is_outlier") == [
        kind == "noise" for kind in point_kinds
    ]
    ids = brute.names(len(matrix))
    clusters = sorted(
        model.clusters(eps).select("id", "point_kind", "cluster_label").collect()
    )
    assert clusters == list(
        zip(
            ids,
            point_kinds,
            (None if label is None else ids[label] for label in labels),
        )
    )


def test_cohorts_are_searched_independently(spark):
    matrix_by_cohort = {
        "A": brute.blobs(60, 3, seed=4),
        "B": brute.lattice(),
        "tiny": brute.lattice()[:4],
    }
    a_df, b_df, tiny_df = (
        brute.matrix_to_df(spark, matrix, cohort)
        for cohort, matrix in matrix_by_cohort.items()
    )
    curve_df = DensityModel(
        Points.of(a_df.union(b_df).union(tiny_df)),
        DensitySettings(cells=CellSettings(50)),
    ).curve()
    actual = (
        curve_df.toPandas()
        .sort_values("k_distance")
        .groupby("cohort")
        .k_distance.apply(list)
    )
    assert set(actual.index) == {"A", "B"}
    for cohort, k_distances in actual.items():
        assert k_distances == pytest.approx(
            np.sort(brute.k_distances(matrix_by_cohort[cohort]))
        )


@pytest.mark.parametrize(
    ("width", "cells"),
    [
        (10, CellSettings(100)),
        (20, CellSettings(10)),
        (10, CellSettings(40, fan_out=8)),
    ],
)
def test_approximate_neighbours_have_high_recall(spark, width, cells):
    matrix = np.random.default_rng(5).normal(size=(2000, width))
    points = brute.matrix_to_points(spark, matrix)
    settings = neighbours.calibrate_for_recall(points, cells)
    actual = (
        neighbours.nearest_neighbours(points, settings=settings)
        .toPandas()
        .sort_values(["id", "neighbour_rank"])
    )
    distances = actual.distance.to_numpy().reshape(-1, 5)[:, 1:]
    assert 0.9 <= (distances <= brute.k_distances(matrix)[:, None] + 1e-9).mean() < 1


def test_estimated_radius_is_within_tolerance_and_outlier_flags_are_exact(spark):
    matrix = brute.blobs(2000)
    settings = DensitySettings(cells=CellSettings(cell_points=100))
    flags_df = density.estimate_outlier_flags(
        brute.matrix_to_points(spark, matrix), 95, settings, sample_rows=2000
    )
    eps = flags_df.first().eps
    assert (brute.k_distances(matrix) < eps).mean() == pytest.approx(0.95, abs=0.01)
    assert column(flags_df, "is_outlier") == [
        kind == "noise" for kind in brute.dbscan(matrix, eps)[1]
    ]


@pytest.mark.parametrize(
    ("elbow_share", "acceptable_levels", "expected"),
    [
        (0.1, [5], ("elbow", None)),
        (0.0, [10, 1, 3], ("percentile", 3)),
        (0.0, [15, 95], ("percentile", 15)),
        (0.5, [15, 75, 90], ("percentile", 90)),
        (0.0, [95], ("fallback", 5)),
        (0.5, [15], ("fallback", 5)),
    ],
)
def test_radius_selection_order(elbow_share, acceptable_levels, expected):
    trials = {
        level: RadiusTrial(level, 0, 0, 0.0, level in acceptable_levels)
        for level in DensitySettings().levels
    }
    trials[ELBOW] = RadiusTrial(1.0, 0, 0, elbow_share, elbow_share == 0.1)
    assert choose_radius(trials, DensitySettings())[:2] == expected
