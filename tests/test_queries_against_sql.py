"""Compare every query that can be expressed in SQL with its reference SQL run on DuckDB."""

import pytest

from adstrata.queries import (
    features,
    features_sql,
    inspection,
    inspection_sql,
    outliers,
    outliers_sql,
    segments,
    segments_sql,
    updates,
    updates_sql,
)
from tests.comparing import assert_same_rows, run_sql

SQL_BY_QUERY = {
    inspection.inspect_loaded_tables: inspection_sql.TABLE_OVERVIEW,
    inspection.column_type_report: inspection_sql.COLUMN_TYPES,
    inspection.numeric_column_profile: inspection_sql.NUMERIC_COLUMN_PROFILE,
    inspection.text_column_profile: inspection_sql.TEXT_COLUMN_PROFILE,
    inspection.us_state_coverage: inspection_sql.US_STATE_COVERAGE,
    inspection.unmatched_advertiser_ids: inspection_sql.UNMATCHED_ADVERTISER_IDS,
    inspection.creative_value_counts: inspection_sql.CREATIVE_VALUE_COUNTS,
    inspection.region_advertisers: inspection_sql.REGION_ADVERTISERS,
    inspection.region_top_spenders: inspection_sql.REGION_TOP_SPENDERS,
    inspection.region_spend_buckets: inspection_sql.REGION_SPEND_BUCKETS,
    inspection.region_ad_type_mix: inspection_sql.REGION_AD_TYPE_MIX,
    inspection.region_null_counts: inspection_sql.REGION_NULL_COUNTS,
    inspection.region_parse_quality: inspection_sql.REGION_PARSE_QUALITY,
    features.impression_midpoints: features_sql.IMPRESSION_MIDPOINTS,
    features.creative_cost_metrics: features_sql.CREATIVE_COST_METRICS,
    features.creative_audience_targeting: features_sql.CREATIVE_AUDIENCE_TARGETING,
    features.creative_geo_targeting: features_sql.CREATIVE_GEO_TARGETING,
    features.creative_rollup: features_sql.CREATIVE_ROLLUP,
    features.weekly_cadence: features_sql.WEEKLY_CADENCE,
    features.geo_concentration: features_sql.GEO_CONCENTRATION,
    features.build_advertiser_features: features_sql.ADVERTISER_FEATURES,
    features.features_by_state: features_sql.FEATURES_BY_STATE,
    features.scaler_parameters: features_sql.SCALER_PARAMETERS,
    features.scaled_features: features_sql.SCALED_FEATURES,
    features.labelled_scaled_features: features_sql.LABELLED_SCALED_FEATURES,
    features.median_imputed_features: features_sql.MEDIAN_IMPUTED_FEATURES,
    outliers.nearest_neighbours: outliers_sql.NEAREST_NEIGHBOURS,
    outliers.k_distance_curve: outliers_sql.K_DISTANCE_CURVE,
    outliers.eps_noise_scan: outliers_sql.EPS_NOISE_SCAN,
    outliers.eps_choice: outliers_sql.EPS_CHOICE,
    outliers.radius_neighbour_counts: outliers_sql.RADIUS_NEIGHBOUR_COUNTS,
    outliers.flag_outlier_advertisers: outliers_sql.OUTLIER_FLAGS,
    outliers.advertiser_neighbourhoods: outliers_sql.ADVERTISER_NEIGHBOURHOODS,
    outliers.outliers_by_state: outliers_sql.OUTLIERS_BY_STATE,
    outliers.outlier_thresholds: outliers_sql.OUTLIER_THRESHOLDS,
    outliers.outlier_rule_hits: outliers_sql.OUTLIER_RULE_HITS,
    outliers.outlier_reason_counts: outliers_sql.OUTLIER_REASON_COUNTS,
    outliers.outlier_spend_list: outliers_sql.OUTLIER_SPEND_LIST,
    segments.segment_centroids: segments_sql.SEGMENT_CENTROIDS,
    segments.nearest_centroid_assignment: segments_sql.NEAREST_CENTROID_ASSIGNMENT,
    segments.segment_feature_profile: segments_sql.SEGMENT_FEATURE_PROFILE,
    segments.segment_top_spenders: segments_sql.SEGMENT_TOP_SPENDERS,
    segments.segment_sizes: segments_sql.SEGMENT_SIZES,
    segments.silhouette_by_advertiser: segments_sql.SILHOUETTE_BY_ADVERTISER,
    segments.squared_silhouette: segments_sql.SQUARED_SILHOUETTE,
    segments.segment_separation: segments_sql.SEGMENT_SEPARATION,
    segments.segment_contingency: segments_sql.SEGMENT_CONTINGENCY,
    segments.adjusted_rand_agreement: segments_sql.ADJUSTED_RAND_AGREEMENT,
    segments.segment_alignment: segments_sql.SEGMENT_ALIGNMENT,
    segments.validate_segmentations: segments_sql.SEGMENTATION_VALIDITY,
    updates.segment_label_writeback: updates_sql.SEGMENT_LABEL_WRITEBACK,
    updates.upsert_creative_updates: updates_sql.UPDATED_ADS,
    updates.refresh_features_after_updates: updates_sql.REFRESHED_FEATURES,
    updates.rescore_after_updates: updates_sql.SEGMENT_MOVEMENTS,
    updates.stream_creative_rollup: features_sql.CREATIVE_ROLLUP,
    updates.stream_weekly_cadence: features_sql.WEEKLY_CADENCE,
    updates.stream_region_weekly_spend: updates_sql.REGION_WEEKLY_SPEND,
    updates.stream_creative_upserts: updates_sql.LATEST_AD_VERSIONS,
    updates.creative_change_feed: updates_sql.AD_CHANGES,
}


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(request, query, tables, query_result):
    expected = run_sql(request.getfixturevalue(tables), SQL_BY_QUERY[query])
    assert expected.num_rows > 0
    assert_same_rows(query_result, expected)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
@pytest.mark.parametrize("query", [segments.silhouette_bounds])
def test_silhouette_bounds_contain_reference_sql_mean(
    request, query, tables, query_result
):
    exact = run_sql(
        request.getfixturevalue(tables), segments_sql.SEGMENTATION_VALIDITY
    ).to_pydict()
    means = dict(zip(exact["labelling"], exact["silhouette"]))
    assert sorted(query_result["labelling"].to_pylist()) == sorted(means) != []
    for labelling, lower, upper in zip(*query_result.to_pydict().values()):
        assert lower <= means[labelling] <= upper < lower + 0.01
