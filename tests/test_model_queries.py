"""Compare queries that cannot be expressed in SQL with brute-force implementations on the sample tables."""

import os
from collections import Counter

import numpy as np
import pytest

from adstrata.operators import outliers as outlier_rules
from adstrata.operators.archetypes import BRIEF_TEMPLATES, Archetype, Trait
from adstrata.operators.features import geo_concentration
from adstrata.operators.outliers import Check, Percentile, Rule
from adstrata.queries import (
    clustering,
    features_sql,
    inspection,
    outliers,
    outliers_sql,
    segments,
)
from adstrata.runtime import create_local_df
from adstrata.schema import MODEL_FEATURES, Region
from tests import brute_force as brute
from tests.comparing import run_sql


def read(data_dir, sql):
    return run_sql(data_dir, sql).to_pandas()


def to_feature_matrix(pdf):
    return pdf[list(MODEL_FEATURES)].to_numpy(float)


def to_pandas_by_advertiser(df):
    return df.toPandas().sort_values("advertiser_id", ignore_index=True)


@pytest.fixture(scope="module")
def features(small_tables):
    join_sql = f"({features_sql.ADVERTISER_FEATURES}) LEFT JOIN advertiser_labels USING (advertiser_id)"
    return read(small_tables, f"SELECT * FROM {join_sql} ORDER BY advertiser_id")


@pytest.fixture(scope="module")
def matrix(features):
    return brute.standardize_features(to_feature_matrix(features))


@pytest.fixture(scope="module")
def merges(matrix):
    return brute.greedy_ward(matrix)


@pytest.fixture(scope="module")
def labelled(features):
    return features.dropna(subset="segment_a")


def test_pca_axes_and_projections(spark, small_tables, features, matrix):
    axes, variance_ratios = brute.principal_axes(matrix)
    actual = outliers.principal_axes(spark, small_tables).toPandas()
    np.testing.assert_allclose(actual.loading, axes.ravel(), atol=1e-9)
    np.testing.assert_allclose(actual.explained_share, np.repeat(variance_ratios, 20))
    scatter = to_pandas_by_advertiser(outliers.outlier_scatter(spark, small_tables))
    np.testing.assert_allclose(scatter[["pc1", "pc2"]], matrix @ axes.T, atol=1e-8)
    fit_mask = features.segment_a.notna().to_numpy()
    scaled = brute.standardize_features(to_feature_matrix(features), fit_mask)
    scatter = to_pandas_by_advertiser(segments.segment_scatter(spark, small_tables))
    np.testing.assert_allclose(
        scatter[["pc1", "pc2"]],
        scaled @ brute.principal_axes(scaled[fit_mask])[0].T,
        atol=1e-8,
    )


def test_density_clusters(spark, small_tables, features, matrix):
    _, point_kinds, labels = brute.dbscan(
        matrix, read(small_tables, outliers_sql.EPS_CHOICE).eps[0]
    )
    actual = to_pandas_by_advertiser(outliers.density_clusters(spark, small_tables))
    assert actual.point_kind.tolist() == point_kinds
    assert actual.cluster_label.tolist() == [
        features.advertiser_id.get(label) for label in labels
    ]


def test_kmeans_fixed_k(spark, small_tables, matrix, merges):
    actual = to_pandas_by_advertiser(clustering.kmeans_fixed_k(spark, small_tables))
    labels = actual.kmeans_cluster.to_numpy()
    brute.assert_kmeans_invariants(matrix, labels, 5)
    assert (actual.centre_distance**2).sum() == pytest.approx(
        brute.inertia(matrix, labels)
    )
    assert brute.inertia(matrix, labels) <= 1.1 * brute.inertia(
        matrix, brute.ward_labels(merges, 5)
    )


def test_ward_merge_tree(spark, small_tables, features, merges):
    ids = features.advertiser_id
    actual = {
        row.right_id: row
        for row in clustering.ward_merge_tree(spark, small_tables).collect()
    }
    assert actual == {
        ids[b]: (ids[a], ids[b], pytest.approx(height), size)
        for a, b, height, size in merges
    }


def test_ward_dendrogram_top(spark, small_tables, merges):
    actual = clustering.ward_dendrogram_top(spark, small_tables).toPandas()
    _, _, heights, sizes = zip(*merges[:-40:-1])
    assert actual.height.tolist() == pytest.approx(heights)
    assert tuple(actual.left_size + actual.right_size) == sizes
    assert actual.cut_height.tolist() == pytest.approx(
        [(heights[3] + heights[4]) / 2] * 39
    )


@pytest.fixture(scope="module")
def larger(small_tables):
    """Return the path and features of the next scale factor, where approximate queries are no longer exact."""
    data_dir = os.path.join(os.path.dirname(small_tables), "sf0.1")
    join_sql = f"({features_sql.ADVERTISER_FEATURES}) LEFT JOIN advertiser_labels USING (advertiser_id)"
    return data_dir, read(data_dir, f"SELECT * FROM {join_sql} ORDER BY advertiser_id")


def test_approximate_neighbours_and_outliers(spark, larger):
    data_dir, features_pdf = larger
    distances = brute.distances(
        brute.standardize_features(to_feature_matrix(features_pdf))
    )
    k_distances = np.partition(distances, 4, axis=1)[:, 4]
    actual = (
        outliers.nearest_neighbours_approx(spark, data_dir)
        .where("neighbour_rank > 1")
        .toPandas()
    )
    query_idx, neighbour_idx = (
        features_pdf.advertiser_id.searchsorted(actual[name])
        for name in ("advertiser_id", "neighbour_id")
    )
    assert actual.distance.tolist() == pytest.approx(
        distances[query_idx, neighbour_idx], abs=1e-9
    )
    assert (actual.distance <= k_distances[query_idx] + 1e-9).sum() >= 0.9 * 4 * len(
        features_pdf
    )

    flags = to_pandas_by_advertiser(outliers.outlier_flags_approx(spark, data_dir))
    radius = flags.eps[0] + 1e-9
    assert (k_distances <= radius).mean() == pytest.approx(0.95, abs=0.01)
    assert (
        flags.is_outlier == ~(distances[:, k_distances <= radius] <= radius).any(axis=1)
    ).all()


def test_approximate_ward_inertia_is_close_to_exact(spark, larger):
    data_dir, features_pdf = larger
    # Each merge adds half of its squared height to the within-cluster sum of squares.
    heights = np.sort(clustering.ward_merge_tree(spark, data_dir).toPandas().height)
    for k, assignments in to_pandas_by_advertiser(
        clustering.ward_segments_approx(spark, data_dir)
    ).groupby("k"):
        labels = assignments.hier_cluster.to_numpy()
        assert (brute.relabel_by_size(labels) == labels).all() and labels.max() == k - 1
        assert (
            brute.inertia(
                brute.standardize_features(to_feature_matrix(features_pdf)), labels
            )
            <= 1.15 * (heights[: 1 - k] ** 2).sum() / 2
        )


def test_approximate_silhouette_is_close_to_exact(spark, small_tables, labelled):
    for label_col, n, k, estimate in segments.silhouette_approx(
        spark, small_tables
    ).collect():
        exact = brute.silhouettes(
            brute.standardize_features(to_feature_matrix(labelled)),
            labelled[label_col].to_numpy(),
        ).mean()
        assert (n, k, estimate) == (
            len(labelled),
            labelled[label_col].nunique(),
            pytest.approx(exact, abs=0.002),
        )


def test_segment_heatmap(spark, small_tables, labelled):
    actual = segments.segment_heatmap(spark, small_tables).toPandas()
    means = labelled.groupby("segment_a")[list(MODEL_FEATURES)].mean()
    expected = [
        means[cell.feature][cell.segment] / labelled[cell.feature].mean()
        for cell in actual.itertuples()
    ]
    assert actual.ratio.tolist() == pytest.approx(expected)
    ranking = (
        segments.forest_global_importance(spark, small_tables)
        .where("labelling = 'segment_a'")
        .toPandas()[:10]
    )
    column_counts = Counter(zip(actual.importance_rank, actual.feature))
    assert column_counts == dict.fromkeys(enumerate(ranking.feature, 1), len(means))


@pytest.mark.parametrize("spend", ["1e200", "1e-200", "1.7e308", "5e-324", "3"])
def test_geo_concentration_handles_extreme_spend_values(spark, spend):
    schema = (
        "advertiser_id string, country_subdivision_primary string, spend_usd string"
    )
    spend_df = create_local_df(
        spark, [("a", "CA", spend), ("a", "TX", spend), ("a", "OH", "0")], schema
    )
    assert geo_concentration(spend_df).first().geo_hhi == pytest.approx(0.5)


def test_states_are_segmented_independently(spark, small_tables):
    actual = clustering.segmentation_by_state(spark, small_tables).toPandas()
    expected = read(small_tables, features_sql.FEATURES_BY_STATE)
    assert len(actual) == len(expected)
    for _, state_pdf in (
        expected.merge(actual).sort_values("advertiser_id").groupby("state_code")
    ):
        is_inlier = (state_pdf.is_outlier == 0).to_numpy()
        if len(np.unique(to_feature_matrix(state_pdf)[is_inlier], axis=0)) < 9:
            assert state_pdf.k.isna().all() and state_pdf.kmeans_cluster.isna().all()
            continue
        scaled = brute.standardize_features(to_feature_matrix(state_pdf), is_inlier)
        labels = state_pdf.kmeans_cluster.to_numpy(int)
        (k,) = state_pdf.k.unique()
        brute.assert_kmeans_invariants(scaled[is_inlier], labels[is_inlier], int(k))
        centroids = brute.compute_centroids(scaled[is_inlier], labels[is_inlier])
        assert (
            labels[~is_inlier]
            == brute.assign_nearest_centroid(scaled[~is_inlier], centroids)
        ).all()


def test_global_feature_importance_is_close_to_exact_forest(
    spark, small_tables, labelled
):
    actual = segments.forest_global_importance(spark, small_tables).toPandas()
    for label_col, ranking in actual.groupby("labelling"):
        exact = brute.forest_importance(
            brute.standardize_features(to_feature_matrix(labelled)),
            labelled[label_col].to_numpy(),
            400,
            6,
        )
        assert ranking.importance.sum() == pytest.approx(1)
        assert ranking.sort_values("importance_rank").importance.is_monotonic_decreasing
        assert ranking.set_index("feature").importance[
            list(MODEL_FEATURES)
        ].tolist() == pytest.approx(exact, abs=0.04)


def test_segment_feature_importance_is_close_to_exact_forest(
    spark, small_tables, labelled
):
    actual = segments.forest_segment_top_features(spark, small_tables).toPandas()
    archetype_features = {
        row.segment: row.top_features
        for row in segments.segment_archetype_names(spark, small_tables).collect()
    }
    for segment, top_features in actual.groupby("segment"):
        in_segment = labelled.segment_a.to_numpy() == segment
        exact = brute.forest_importance(
            brute.standardize_features(to_feature_matrix(labelled)), in_segment, 300, 4
        )
        feature_idx = [
            MODEL_FEATURES.index(feature) for feature in top_features.feature
        ]
        assert top_features.importance.tolist() == pytest.approx(
            exact[feature_idx], abs=0.15
        )
        assert len(set(feature_idx) & set(np.argsort(-exact)[:6])) >= 3
        assert archetype_features[segment] == top_features.feature.tolist()


def test_sketches_stay_within_error_bounds(spark, small_tables, features):
    for feature, level, threshold, count in outliers.outlier_thresholds_approx(
        spark, small_tables
    ).collect():
        quantile = float(level[1:]) / 100
        assert count == len(features)
        assert (features[feature] < threshold - 1e-12).sum() <= (
            quantile + 0.001
        ) * count + 1
        assert (features[feature] > threshold + 1e-12).sum() <= (
            1 - quantile + 0.001
        ) * count + 1
    ads = read(small_tables, "SELECT * FROM creative_stats")
    for column, null_count, distinct_count, median in inspection.column_profile_approx(
        spark, small_tables
    ).collect():
        assert null_count == ads[column].isna().sum()
        assert distinct_count == pytest.approx(ads[column].nunique(), rel=0.05, abs=2)
        if column.startswith("spend_range"):
            assert (
                max((ads[column] < median).sum(), (ads[column] > median).sum())
                <= 0.51 * ads[column].count()
            )


def test_archetype_text_formatting():
    ratio_levels = [
        (1.0, "AVERAGE"),
        (2.0, "HIGH"),
        (0.495, "LOW"),
        (1.37499, "HIGH"),
        (9.0, "HIGH"),
    ]
    traits = [
        Trait(name, name * 2, 0, 0, *ratio_level, 0)
        for name, ratio_level in zip("abcde", ratio_levels)
    ]
    assert Archetype.of(3, traits)[:3] == (
        "High bb · Low cc",
        "Advertisers characterized by high bb (2.0x avg), low cc (0.49x avg), high dd (1.37x avg).",
        [
            "• bb: high (2.0x average, 100% above average)",
            "• cc: low (0.49x average, 50% below average)",
            "• dd: high (1.37x average, 38% above average)",
        ],
    )
    assert Archetype.of(3, traits[:2], BRIEF_TEMPLATES).key_metrics == [
        "• bb: high (2.0x average)"
    ]
    assert Archetype.of(3, traits[:1])[:3] == (
        "Cluster 3",
        "No strongly dominant features identified.",
        [],
    )


def test_custom_rules_and_missing_features(spark):
    df = spark.range(10).selectExpr("id AS size")
    rules = [
        Rule("never tested", [Check("absent", 0)]),
        Rule("large for {state}", [Check("size", Percentile(80))]),
        Rule(
            "three",
            [Check("size", 2), Check("size", 4, lambda value, bound: value < bound)],
        ),
    ]
    hits_df = df.withColumn(
        "hits", outlier_rules.rule_hits(df, rules, Region("TX", "Texas"))
    )
    actual = sorted(hits_df.selectExpr("size", "inline(hits)").collect())
    assert actual == [(3, 3, "three"), (8, 2, "large for TX"), (9, 2, "large for TX")]
