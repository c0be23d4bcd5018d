"""Tests that K-Means invariants hold whether or not the coreset contains every point."""

from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as trial_settings
from hypothesis import strategies as st

from adstrata.operators import kmeans, silhouette
from adstrata.operators.cells import CellSettings
from adstrata.operators.kmeans import KMeansSettings, KMeansRun, fit_kmeans, seed_starts
from adstrata.operators.points import DEFAULT_COHORT, Points
from adstrata.operators.segmentation import (
    SelectionSettings,
    choose_ks,
    min_scaled_margin,
    score_candidates,
    winners,
)
from adstrata.operators.silhouette import Bounds, BoundsRefiner, Silhouettes
from tests import brute_force as brute


@pytest.mark.parametrize("coreset_points", [80, 8192])
def test_fits_converge_with_inertia_comparable_to_ward(spark, coreset_points):
    matrix = brute.blobs(500)
    merges = brute.greedy_ward(matrix)
    settings = KMeansSettings(coreset_points=coreset_points)
    fits = fit_kmeans(
        brute.matrix_to_points(spark, matrix),
        {DEFAULT_COHORT: [3, 5, 12]},
        10,
        settings,
    )
    for (_, k), fit in fits.items():
        labels = brute.assign_nearest_centroid(matrix, fit.centres)
        brute.assert_kmeans_invariants(matrix, brute.relabel_by_size(labels), k)
        assert fit.sizes == np.bincount(labels).tolist()
        assert fit.inertia == pytest.approx(brute.inertia(matrix, labels))
        assert fit.inertia <= 1.1 * brute.inertia(matrix, brute.ward_labels(merges, k))


def test_returns_converged_run_with_lowest_inertia(spark):
    matrix = np.random.default_rng(3).normal(size=(400, 3))
    points = brute.matrix_to_points(spark, matrix)
    settings = KMeansSettings(coreset_points=25)
    ks = {DEFAULT_COHORT: [6]}
    converged_labels = []
    for initial_run in seed_starts(points, ks, 12, settings):
        labels, previous_labels = (
            brute.assign_nearest_centroid(matrix, initial_run.centres),
            None,
        )
        while not np.array_equal(labels, previous_labels):
            labels, previous_labels = (
                brute.assign_nearest_centroid(
                    matrix, brute.compute_centroids(matrix, labels)
                ),
                labels,
            )
        converged_labels.append(labels)
    best_labels = min(
        converged_labels, key=lambda labels: brute.inertia(matrix, labels)
    )
    assert (
        len({round(brute.inertia(matrix, labels), 6) for labels in converged_labels})
        > 5
    )
    assert (
        brute.assign_nearest_centroid(
            matrix, fit_kmeans(points, ks, 12, settings)[DEFAULT_COHORT, 6].centres
        )
        == best_labels
    ).all()


def test_empty_cluster_is_reseeded_at_farthest_point(spark, monkeypatch):
    initial_run = KMeansRun((DEFAULT_COHORT, 3), np.array([[0.0], [5.0], [-100.0]]))
    monkeypatch.setattr(kmeans, "seed_starts", lambda *_: [initial_run])
    points = brute.matrix_to_points(
        spark, np.array([[0.0], [1.0], [5.0], [6.0], [20.0]])
    )
    assert fit_kmeans(points, {DEFAULT_COHORT: [3]}, 1)[
        DEFAULT_COHORT, 3
    ].centres.tolist() == [[0.5], [5.5], [20.0]]


def test_result_is_independent_of_partitioning_and_other_cohorts(spark):
    cohort_df = brute.matrix_to_df(spark, brute.blobs(200), "A")
    other_df = brute.matrix_to_df(spark, brute.blobs(90, seed=8), "B")
    settings = KMeansSettings(coreset_points=100)
    isolated_fits = fit_kmeans(
        Points.of(cohort_df.coalesce(1)), {"A": [6]}, 5, settings
    )
    combined_fits = fit_kmeans(
        Points.of(other_df.union(cohort_df).repartition(7)),
        {"B": [4, 5], "A": [6]},
        5,
        settings,
    )
    np.testing.assert_allclose(
        isolated_fits["A", 6].centres, combined_fits["A", 6].centres, atol=1e-10
    )


def test_small_cohort_avoids_distributed_pass_per_iteration(spark, monkeypatch):
    matrix = np.random.default_rng(3).normal(size=(400, 3))
    monkeypatch.delattr(kmeans, "_cluster_sums")
    fits = fit_kmeans(
        brute.matrix_to_points(spark, matrix),
        {DEFAULT_COHORT: [6]},
        4,
        KMeansSettings(coreset_points=25),
    )
    centroids = fits[DEFAULT_COHORT, 6].centres
    np.testing.assert_allclose(
        brute.compute_centroids(
            matrix, brute.assign_nearest_centroid(matrix, centroids)
        ),
        centroids,
        atol=1e-10,
    )


@pytest.mark.parametrize(
    ("block_points", "max_passes", "partial_sums"), [(0, 300, 10_000), (100, 2, 0)]
)
def test_distributed_fit_matches_single_task_fit(
    spark, monkeypatch, block_points, max_passes, partial_sums
):
    rng = np.random.default_rng(5)
    cohorts = {
        "slow": rng.normal(size=(120, 3)).repeat(rng.integers(1, 4, 120), axis=0),
        "quick": np.repeat(np.eye(3) * 50, 100, axis=0) + rng.normal(size=(300, 3)),
        "tiny": np.eye(3)[:2],
    }
    slow_df, quick_df, tiny_df = (
        brute.matrix_to_df(spark, matrix, name) for name, matrix in cohorts.items()
    )
    points = Points.of(slow_df.union(quick_df).union(tiny_df))
    ks = {"slow": [3, 5], "quick": [3], "tiny": [4]}
    settings = KMeansSettings(coreset_points=25, max_passes=max_passes)
    single_task_fits = fit_kmeans(points, ks, 3, settings)
    monkeypatch.setattr(kmeans, "PACK_POINTS", 32)
    monkeypatch.setattr(kmeans, "MAX_PARTIAL_SUMS", partial_sums)
    distributed_fits = fit_kmeans(
        points, ks, 3, replace(settings, block_points=block_points)
    )
    assert list(distributed_fits) == list(single_task_fits)
    for (cohort, k), fit in distributed_fits.items():
        labels = brute.assign_nearest_centroid(cohorts[cohort], fit.centres)
        np.testing.assert_allclose(
            fit.centres, single_task_fits[cohort, k].centres, atol=1e-10
        )
        assert (
            fit.sizes
            == single_task_fits[cohort, k].sizes
            == np.bincount(labels).tolist()
        )
        assert fit.inertia == pytest.approx(
            brute.inertia(cohorts[cohort], labels), rel=1e-11
        )


@pytest.mark.parametrize("block_points", [0, 100])
def test_ties_resolve_to_first_centroid_and_duplicate_is_reseeded(
    spark, monkeypatch, block_points
):
    initial_run = KMeansRun((DEFAULT_COHORT, 3), np.array([[0.0], [5.0], [5.0]]))
    monkeypatch.setattr(kmeans, "seed_starts", lambda *_: [initial_run])
    monkeypatch.setattr(kmeans, "PACK_POINTS", 2)
    points = brute.matrix_to_points(
        spark, np.array([[0.0], [1.0], [5.0], [6.0], [20.0]])
    )
    fits = fit_kmeans(
        points, {DEFAULT_COHORT: [3]}, 1, KMeansSettings(block_points=block_points)
    )
    assert fits[DEFAULT_COHORT, 3].centres.tolist() == [[0.5], [5.5], [20.0]]


def test_fewer_distinct_points_than_k(spark):
    matrix = np.repeat([[0.0, 1.0], [2.0, 0.1]], [7, 3], axis=0)
    fit = fit_kmeans(brute.matrix_to_points(spark, matrix), {DEFAULT_COHORT: [5]}, 3)[
        DEFAULT_COHORT, 5
    ]
    assert sorted(fit.sizes) == [3, 7]
    assert fit.inertia == pytest.approx(0)


def make_six_clusters(cluster_size):
    return np.repeat(np.eye(6) * 10, cluster_size, axis=0) + np.random.default_rng(
        6
    ).normal(0, 0.3, (6 * cluster_size, 6))


def test_selection_finds_six_equal_clusters_without_all_pairwise_distances(
    spark, monkeypatch
):
    points = brute.matrix_to_points(spark, make_six_clusters(130))
    settings = SelectionSettings(micro_clusters=(12,), points_per_micro_cluster=64)
    candidates = score_candidates(points)[DEFAULT_COHORT]
    assert [(c.k, c.cluster_sizes) for c in candidates if c.chosen] == [(6, [130] * 6)]
    monkeypatch.delattr(Silhouettes, "exact_scores")
    monkeypatch.delattr(BoundsRefiner, "close")
    assert (
        choose_ks(points, settings)
        == choose_ks(points, settings, exact=False)
        == {DEFAULT_COHORT: 6}
    )


def test_near_tie_in_large_cohort_is_resolved_exactly(spark, monkeypatch):
    sizes = [1400, 1300, 1200, 700, 400]
    rng = np.random.default_rng(7)
    near_tie_matrix = np.repeat(np.eye(6)[:5] * 9, sizes, axis=0) + rng.normal(
        0, 1, (sum(sizes), 6)
    )
    points = Points.of(
        brute.matrix_to_df(spark, near_tie_matrix, "close").union(
            brute.matrix_to_df(spark, make_six_clusters(800), "clear")
        )
    )
    settings = SelectionSettings(
        ks=(2, 5, 6), trial_starts=2, balance_weight=0, micro_clusters=(2, 18)
    )
    _, candidate_k5, candidate_k6 = score_candidates(
        points, replace(settings, k_reward_weight=0)
    )["close"]
    break_even_weight = (candidate_k5.score - candidate_k6.score) / (
        candidate_k6.k_reward - candidate_k5.k_reward
    )
    original_close = BoundsRefiner.close
    refinement_calls = []
    monkeypatch.delattr(Silhouettes, "exact_scores")
    monkeypatch.setattr(
        BoundsRefiner,
        "close",
        lambda refiner, *args: refinement_calls.append(args)
        or original_close(refiner, *args),
    )
    for delta, k, fractions in ((-1e-7, 5, ()), (1e-7, 6, (0.3,))):
        perturbed_settings = replace(
            settings,
            k_reward_weight=break_even_weight + delta,
            closing_shares=fractions,
        )
        assert choose_ks(points, perturbed_settings) == {"close": k, "clear": 6}
    assert refinement_calls == [(["close"], 1), (["close"], 0.3), (["close"], 1)]


def test_tight_bounds_select_best_k_without_exact_scoring(spark, monkeypatch):
    points = brute.matrix_to_points(spark, make_six_clusters(5_500))
    monkeypatch.delattr(Silhouettes, "exact_scores")
    monkeypatch.delattr(BoundsRefiner, "close")
    assert choose_ks(points, SelectionSettings(trial_starts=2)) == {DEFAULT_COHORT: 6}


def test_near_tie_is_resolved_exactly_when_tight_bounds_are_inconclusive(spark):
    sizes = [700, 650, 600, 350, 200]
    matrix = np.repeat(np.eye(6)[:5] * 9, sizes, axis=0) + np.random.default_rng(
        7
    ).normal(0, 1, (sum(sizes), 6))
    points = brute.matrix_to_points(spark, matrix)
    settings = SelectionSettings(
        ks=(2, 5, 6), trial_starts=2, balance_weight=0, tight_points=(1, 10_000)
    )
    _, candidate_k5, candidate_k6 = score_candidates(
        points, replace(settings, k_reward_weight=0)
    )[DEFAULT_COHORT]
    break_even_weight = (candidate_k5.score - candidate_k6.score) / (
        candidate_k6.k_reward - candidate_k5.k_reward
    )
    for delta, k in ((-1e-7, 5), (1e-7, 6)):
        assert choose_ks(
            points, replace(settings, k_reward_weight=break_even_weight + delta)
        ) == {DEFAULT_COHORT: k}


@pytest.mark.parametrize("tolerance", [0.05, 0.002])
def test_tight_bounds_enclose_every_exact_score(spark, tolerance):
    matrix = brute.blobs(600)
    labels = {
        "by_place": brute.assign_nearest_centroid(matrix, matrix[:4]).tolist(),
        "by_turn": np.arange(len(matrix)) % 3,
    }
    scorer = Silhouettes.of(
        brute.matrix_to_df(spark, matrix, **labels), list(labels), matrix.shape[1]
    )
    bounds_df = scorer.tight_scores(tolerance, CellSettings(cell_points=40))
    scores_df = bounds_df.join(scorer.exact_scores(), ["id", "labelling"]).select(
        "lower", "silhouette", "upper"
    )
    lower, exact, upper = np.array(scores_df.collect()).T
    assert len(exact) == 2 * len(matrix)
    assert (lower - 1e-12 <= exact).all() and (exact <= upper + 1e-12).all()
    assert 0 < (upper - lower).max() <= 4 * tolerance


def test_tight_bounds_compute_distances_only_for_nearby_pairs(monkeypatch):
    matrix = make_six_clusters(100)
    original_distance_totals = silhouette._distance_totals
    pair_counts = []

    def spy_distance_totals(vectors, other_vectors, weights):
        pair_counts.append(len(vectors) * len(other_vectors))
        return original_distance_totals(vectors, other_vectors, weights)

    monkeypatch.setattr(silhouette, "_distance_totals", spy_distance_totals)
    silhouette._tight_distance_bounds(
        matrix, [(cluster, np.ones(100)) for cluster in np.split(matrix, 6)], 0.01
    )
    assert 0 < sum(pair_counts) <= len(matrix) ** 2 / 6


@trial_settings(database=None, deadline=None, max_examples=1000)
@given(
    st.lists(
        st.lists(st.integers(-5, 5), min_size=3, max_size=3).map(sorted),
        min_size=2,
        max_size=5,
    )
)
def test_min_scaled_margin_is_lower_bound_on_actual_margin(triples):
    lower_bounds, values, upper_bounds = np.array(triples).T / 5
    margin = (values[0] - values[1]) / (np.ptp(values) + 1e-9)
    leader, challenger, *others = map(Bounds, lower_bounds, upper_bounds)
    assert min_scaled_margin(leader, challenger, others) <= margin + 1e-12
    leader, challenger, *others = map(Bounds, values, values)
    assert min_scaled_margin(leader, challenger, others) == pytest.approx(margin)


def test_selection_skips_cohort_with_too_few_distinct_points(spark):
    assert (
        score_candidates(brute.matrix_to_points(spark, np.repeat(np.eye(8), 3, axis=0)))
        == {}
    )
