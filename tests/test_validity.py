"""Tests for silhouette scores, separation indices and label agreement, including edge cases."""

from functools import reduce
from itertools import combinations, permutations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from adstrata.operators import silhouette, validity
from adstrata.operators.agreement import (
    MAX_MATCHED_LABELS,
    LabelOverlaps,
    PairCounts,
    contingency_table,
)
from adstrata.operators.blocks import BlockStore
from adstrata.operators.centroids import nearest_segment
from adstrata.operators.micro_clusters import MicroClusters
from adstrata.operators.points import DEFAULT_COHORT
from adstrata.operators.silhouette import BoundsRefiner, Silhouettes
from adstrata.runtime import materialize, create_local_df
from adstrata.sources import files
from tests import brute_force as brute

LABEL_PAIRS = st.lists(
    st.tuples(st.sampled_from([-3, 0, 1, 8]), st.integers(0, 4)),
    min_size=1,
    max_size=25,
)


def collect_silhouette_scores(df, labelling):
    return [
        row.silhouette
        for row in sorted(df.collect(), key=lambda row: row.id)
        if row.labelling == labelling
    ]


@pytest.mark.parametrize(("count", "block_rows"), [(200, 40), (1300, 65_536)])
def test_exact_and_squared_scores_match_brute_force(spark, count, block_rows):
    matrix = brute.blobs(count)
    clustered = brute.assign_nearest_centroid(matrix, matrix[[0, 3, 5, 8]] + 0.01)
    noisy = np.append(99, np.random.default_rng(0).integers(-1, 2, len(matrix) - 1))
    scorer = Silhouettes.of(
        brute.matrix_to_df(spark, matrix, tidy=clustered, noisy=noisy),
        ["tidy", "noisy"],
        4,
    )
    exact = scorer.exact_scores(block_rows)
    squared = scorer.squared_scores()
    for name, labels in {"tidy": clustered, "noisy": noisy}.items():
        assert collect_silhouette_scores(exact, name) == pytest.approx(
            brute.silhouettes(matrix, labels), abs=1e-10
        )
        assert collect_silhouette_scores(squared, name) == pytest.approx(
            brute.silhouettes(matrix, labels, 2), abs=1e-10
        )


@pytest.mark.parametrize("arrow_reaches", [True, False])
def test_blocks_are_scored_per_cohort_and_arrow_access_avoids_shuffle(
    spark, monkeypatch, capsys, arrow_reaches
):
    monkeypatch.setattr("adstrata.operators.blocks.MIN_SLICE_ROWS", 10)
    monkeypatch.setattr(files, "arrow_reaches", lambda _: arrow_reaches)
    cohorts = {
        "A": brute.blobs(150, 3),
        "B": brute.lattice(),
        "tiny": brute.lattice()[:3],
    }
    a_df, b_df, tiny_df = (
        brute.matrix_to_df(spark, m, cohort, s=np.arange(len(m)) % 2)
        for cohort, m in cohorts.items()
    )
    scores_df = Silhouettes.of(a_df.union(b_df).union(tiny_df), ["s"], 3).exact_scores(
        block_rows=100
    )
    scores_df.explain()
    assert capsys.readouterr().out.count("Exchange") == (0 if arrow_reaches else 1)
    actual = (
        scores_df.toPandas().sort_values("id").groupby("cohort").silhouette.apply(list)
    )
    for cohort, matrix in cohorts.items():
        assert actual[cohort] == pytest.approx(
            brute.silhouettes(matrix, np.arange(len(matrix)) % 2), abs=1e-10
        )


def test_distant_segments_are_pruned(spark, monkeypatch):
    labels = np.repeat(np.arange(6), 50)
    matrix = 10 * 2.0 ** labels[:, None] + np.random.default_rng(0).normal(
        size=(len(labels), 3)
    )
    original_distance_totals = silhouette._distance_totals
    pair_counts = []

    def spy_distance_totals(vectors, others, weights):
        pair_counts.append(len(vectors) * len(others))
        return original_distance_totals(vectors, others, weights)

    def sweep_on_driver(left_blocks, _spark, right_blocks, process_blocks, _schema):
        return pa.Table.from_batches(
            process_blocks(left_blocks.read(0), iter([right_blocks.read(0)]))
        )

    monkeypatch.setattr(silhouette, "_distance_totals", spy_distance_totals)
    monkeypatch.setattr(BlockStore, "sweep", sweep_on_driver)
    actual = (
        Silhouettes.of(brute.matrix_to_df(spark, matrix, s=labels), ["s"], 3)
        .exact_scores()
        .sort_by("id")
    )
    assert actual["silhouette"].to_pylist() == pytest.approx(
        brute.silhouettes(matrix, labels), abs=1e-10
    )
    assert sum(pair_counts) == len(matrix) * 2 * 50


def test_segment_pruning_preserves_edge_case_scores(spark, monkeypatch):
    blobs = brute.blobs(200, 3)
    lattice = brute.lattice()
    clustered = brute.assign_nearest_centroid(
        blobs, np.unique(blobs, axis=0)[[10, 60, 110, 150]] + 0.01
    ).tolist()
    line = np.repeat(np.arange(4.0), 9).reshape(12, 3)
    cohorts = {
        "lone and unlabelled rows": (blobs, [99, None, None, *clustered[3:]]),
        "overlapping": (lattice, np.arange(len(lattice)) % 5 - 2),
        "tied": (line, np.arange(12) // 3),
        "all equal": (np.zeros((6, 3)), np.arange(6) % 3),
        "one segment": (line, [7] * 12),
        "not a number": (np.vstack([line[:-1], [np.nan, 3, 3]]), np.arange(12) // 3),
    }
    cohort_dfs = (
        brute.matrix_to_df(spark, matrix, cohort, s=labels)
        for cohort, (matrix, labels) in cohorts.items()
    )
    df = reduce(DataFrame.union, cohort_dfs).withColumn(
        "weight", expr("1L + pmod(hash(id), 3)")
    )
    duplicate_df = df.where("cohort = 'overlapping' AND s = 0")
    df = materialize(
        df.union(duplicate_df)
        .union(duplicate_df.withColumn("id", lit(None).cast("string")))
        .coalesce(2)
    )
    sizes = {cohort: {} for cohort in cohorts}
    for cohort, segment_id, size in (
        df.dropna(subset="s").groupBy("cohort", "s").sum("weight").collect()
    ):
        sizes[cohort]["s", segment_id] = size

    def compute_scores():
        scores = (
            Silhouettes(df, ["s"], sizes, 3).exact_scores(block_rows=100).toPandas()
        )
        return scores.sort_values(
            ["cohort", "id", "weight", "own_distance"], ignore_index=True
        )

    scores_with_pruning = compute_scores()
    monkeypatch.setattr(silhouette, "MAX_OUTLINE_PARTS", 0)
    pd.testing.assert_frame_equal(
        scores_with_pruning, compute_scores(), rtol=0, atol=1e-12
    )


def test_arrow_uri_conversion_and_path_accessibility(tmp_path):
    assert files.to_arrow_uri("s3a://bucket/a:b") == "s3://bucket/a:b"
    assert files.arrow_reaches(tmp_path.as_uri())
    assert not files.arrow_reaches(
        f"{tmp_path.as_uri()}/absent"
    ) and not files.arrow_reaches("unknown://host/folder")


COORDINATES = st.sampled_from(
    [0.0, 1e-9, 0.1, 1.0, 1.0 + 1e-8, -3.0, 40.0]
) | st.floats(-5, 5)
VECTORS = st.lists(
    st.tuples(COORDINATES, COORDINATES, COORDINATES), min_size=1, max_size=8
).map(np.array)


@settings(database=None, deadline=None, max_examples=1000)
@given(
    VECTORS, VECTORS, st.lists(st.sampled_from([1, 2, 10**6]), min_size=8, max_size=8)
)
def test_micro_cluster_bounds_contain_mean_distance_to_members(
    members, others, weights
):
    weights = np.array(weights[: len(members)], float)
    points = np.vstack([members, others])
    ((_, lower, upper),) = MicroClusters.of_members(
        members, weights
    ).mean_distance_bounds(points)
    mean_distances = (
        np.linalg.norm(points[:, None] - members, axis=2) @ weights / weights.sum()
    )
    assert (lower[:, 0] - 1e-12 <= mean_distances).all() and (
        mean_distances <= upper[:, 0] + 1e-12
    ).all()


@pytest.mark.parametrize("shape", ["blobs", "lattice"])
def test_bounds_contain_exact_scores_and_tighten_with_more_groups(spark, shape):
    matrix, widths = brute.SHAPES[shape](), []
    clustered = brute.assign_nearest_centroid(
        matrix, np.unique(matrix, axis=0)[[10, 60, 110, 150]] + 0.01
    )
    noisy = np.append(99, np.random.default_rng(0).integers(-1, 2, len(matrix) - 1))
    scorer = Silhouettes.of(
        brute.matrix_to_df(spark, matrix, tidy=clustered, noisy=noisy),
        ["tidy", "noisy"],
        matrix.shape[1],
    )
    for num_groups in (1, 40):
        bounds = (
            scorer.bounded_scores(num_groups)
            .toPandas()
            .sort_values(["labelling", "id"])
        )
        exact = np.concatenate(
            [brute.silhouettes(matrix, labels) for labels in (noisy, clustered)]
        )
        assert ((bounds.lower <= exact) & (exact <= bounds.upper)).all()
        widths.append((bounds.upper - bounds.lower).mean())
    assert widths[1] < min(0.02, widths[0] / 5)


def test_refinement_tightens_widest_bounds_first_and_converges_to_exact_scores(spark):
    matrix = brute.blobs(400)
    labels = brute.assign_nearest_centroid(
        matrix, np.unique(matrix, axis=0)[[10, 60, 210, 350]] + 0.01
    )
    a_df, b_df = (
        brute.matrix_to_df(spark, matrix, cohort, s=labels) for cohort in "AB"
    )
    refiner = BoundsRefiner(Silhouettes.of(a_df.union(b_df), ["s"], 4), groups=3)
    exact = brute.silhouettes(matrix, labels)
    widths = [np.ptp(refiner.means()["A", "s"])]
    for fraction in (0.25, 1, 1):
        refiner.close(["A"], fraction)
        bounds = refiner.scores.toPandas().sort_values("id")
        means = refiner.means()
        assert list(means) == [("A", "s")]
        assert ((bounds.lower - 1e-10 <= exact) & (exact <= bounds.upper + 1e-10)).all()
        widths.append(np.ptp(means["A", "s"]))
    assert 0 < widths[1] < 0.6 * widths[0] and widths[2:] == [0, 0]


def test_small_sample_estimate_is_within_tolerance(spark):
    matrix = brute.blobs(2000)
    labels = brute.assign_nearest_centroid(
        matrix, np.unique(matrix, axis=0)[[300, 900, 1200, 1700]]
    )
    mean, error = Silhouettes.of(
        brute.matrix_to_df(spark, matrix, s=labels), ["s"], 4
    ).estimates(400)[DEFAULT_COHORT, "s"]
    assert (
        0 < abs(mean - brute.silhouettes(matrix, labels).mean()) <= min(4 * error, 0.02)
    )


def test_cohorts_are_estimated_in_batches(spark, monkeypatch):
    monkeypatch.setattr("adstrata.operators.silhouette.MAX_SAMPLED_ROWS", 1)
    cohorts = {"A": brute.lattice(), "B": brute.lattice(seed=3)}
    labels = np.arange(220) % 3
    a_df, b_df = (
        brute.matrix_to_df(spark, matrix, cohort, s=labels)
        for cohort, matrix in cohorts.items()
    )
    expected = {
        (cohort, "s"): brute.silhouettes(matrix, labels).mean()
        for cohort, matrix in cohorts.items()
    }
    assert Silhouettes.of(
        a_df.union(b_df), ["s"], 3
    ).estimated_means() == pytest.approx(expected)


def test_degenerate_labellings(spark):
    matrix = np.repeat([[0.1, 0.7], [3.3, 0.2]], 3, axis=0)
    labels = {
        "one": [0] * 6,
        "all": range(6),
        "pure": [0, 0, 0, 1, 1, 1],
        "twins": [0, 0, 1, 2, 2, 2],
    }
    df = brute.matrix_to_df(
        spark, matrix, **{f"by_{name}": values for name, values in labels.items()}
    )
    labellings = validity.measure_labellings(df, df.columns[3:], 2)
    means = validity.silhouettes(df, labellings, 2)
    indices = validity.score_separation(df, labellings)
    assert means == {"by_one": None, "by_all": None, "by_pure": 1.0, "by_twins": 0.5}
    assert [metrics.calinski_harabasz for metrics in indices.values()] == [
        None,
        None,
        1.0,
        1.0,
    ]
    assert indices["by_twins"].davies_bouldin == pytest.approx(0)
    assert collect_silhouette_scores(
        Silhouettes.of(df, ["by_twins"], 2).squared_scores(), "by_twins"
    ) == [0, 0, 0, 1, 1, 1]
    assert (
        collect_silhouette_scores(
            Silhouettes.of(df, ["by_one"], 2).exact_scores(), "by_one"
        )
        == [None] * 6
    )


def test_nearest_segment_breaks_ties_by_lowest_id(spark):
    df = brute.matrix_to_df(spark, np.array([[0.0], [0.9]])).union(
        brute.matrix_to_df(spark, np.zeros((1, 1)), "other")
    )
    assigned_df = df.select(
        "cohort", "id", nearest_segment({DEFAULT_COHORT: {7: [1.0], -2: [-1.0]}})
    )
    assert [row[2] for row in sorted(assigned_df.collect())] == [-2, 7, None]


@pytest.mark.parametrize(
    ("sizes", "balance", "degenerate"),
    [
        ([5, 5], 1.0, False),
        ([5, 4], 0.25, True),
        ([970, 30], 1.0, False),
        ([971, 29], 0.25, False),
        ([991, 9], 0.25, True),
    ],
)
def test_balance_and_degeneracy(sizes, balance, degenerate):
    assert (validity.balance_score(sizes), validity.is_degenerate(sizes)) == (
        balance,
        degenerate,
    )


def build_overlaps(pairs):
    return LabelOverlaps({pair: pairs.count(pair) for pair in pairs})


@settings(database=None, deadline=None, max_examples=300)
@given(LABEL_PAIRS)
def test_label_matching_maximizes_overlap_with_lexicographic_tie_break(pairs):
    left_labels, right_labels = (sorted(set(side)) for side in zip(*pairs))
    unmatched_label = max(left_labels) + 1
    matchings = permutations(
        left_labels + [unmatched_label] * (len(right_labels) - len(left_labels)),
        len(right_labels),
    )
    best = min(
        matchings,
        key=lambda matching: (
            -sum(map(pairs.count, zip(matching, right_labels))),
            matching,
        ),
    )
    assert build_overlaps(pairs).partners == {
        b: a for a, b in zip(best, right_labels) if a != unmatched_label
    }


@settings(database=None, deadline=None, max_examples=15)
@given(LABEL_PAIRS)
def test_adjusted_rand_matches_brute_force_pair_counts(spark, pairs):
    same_cluster = np.array(
        [(x[0] == y[0], x[1] == y[1]) for x, y in combinations(pairs, 2)]
    ).reshape(-1, 2)
    (a, b), both = same_cluster.sum(axis=0), same_cluster.all(axis=1).sum()
    chance = a * b / max(1, len(same_cluster))
    counts = PairCounts.of(create_local_df(spark, pairs, "a int, b int"), "a", "b")
    assert counts == (len(pairs), a, b, both)
    assert counts.adjusted_rand() == pytest.approx(
        1 if a == b == both else (both - chance) / ((a + b) / 2 - chance)
    )


def test_adjusted_rand_handles_counts_exceeding_int64():
    scale = 10**11
    marginal_pairs = 2 * comb(10 * scale, 2)
    joint_pairs = 2 * (comb(9 * scale, 2) + comb(scale, 2))
    counts = PairCounts(20 * scale, marginal_pairs, marginal_pairs, joint_pairs)
    assert (counts.adjusted_rand(), counts.verdict()) == (
        pytest.approx(0.64),
        "MODERATE",
    )
    assert (
        LabelOverlaps(
            {(0, 0): 9 * scale, (0, 1): scale, (1, 0): scale, (1, 1): 9 * scale}
        ).agreement()
        == 0.9
    )
    assert (PairCounts(0, 0, 0, 0).adjusted_rand(), LabelOverlaps({}).agreement()) == (
        1.0,
        None,
    )


def test_agreement_with_high_cardinality_labels(spark):
    labels_df = spark.range(6000).selectExpr(
        "int(id % 600) AS a", "int((7 * id + int(id >= 4800)) % 600) AS b"
    )
    histogram_df = (
        contingency_table(labels_df, "a", "b")
        .groupBy(col("count").alias("rows"))
        .count()
    )
    assert dict(histogram_df.collect()) == {8: 600, 2: 600, 0: 600 * 598}
    assert PairCounts.of(labels_df, "a", "b") == (6000, 600 * 45, 600 * 45, 600 * 29)
    assert LabelOverlaps.count(labels_df, "a", "b").partners == {
        7 * a % 600: a for a in range(600)
    }
    with pytest.raises(ValueError, match="labels to match"):
        LabelOverlaps(
            {(label, label): 1 for label in range(MAX_MATCHED_LABELS + 1)}
        ).agreement()


def test_label_matching_with_asymmetric_cardinality():
    counts = {(label, label % 2): 1 for label in range(50_000)} | {
        (40_000, 0): 5,
        (40_000, 1): 6,
        (7, 0): 3,
    }
    assert LabelOverlaps(counts).partners == {0: 7, 1: 40_000}
    assert LabelOverlaps({(b, a): n for (a, b), n in counts.items()}).partners == {
        7: 0,
        40_000: 1,
    }
