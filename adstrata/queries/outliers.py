"""Queries for nearest neighbours, DBSCAN radius (eps) selection, outlier flags and outlier reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from adstrata.operators import density, neighbours, outliers, projection
from adstrata.operators.density import DensityModel
from adstrata.operators.features import build_features
from adstrata.operators.points import Points
from adstrata.operators.scaling import Scaler
from adstrata.plans import phases, states
from adstrata.plans.settings import FEATURE_TABLE, NEIGHBOURHOODS_TABLE
from adstrata.queries.inputs import (
    build_advertiser_points,
    read_feature_inputs,
    compute_feature_table,
    create_run_with_features,
    create_run_with_outliers,
    create_scratch_store,
)
from adstrata.runtime import run_in_parallel, create_local_df
from adstrata.schema import ADVERTISER, STATE
from adstrata.sources.store import TableStore

_NEIGHBOUR_COLUMNS = (
    f"id AS {ADVERTISER}",
    "neighbour_rank",
    "neighbour_id",
    "distance",
)


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return each advertiser's five nearest neighbours, including itself."""
    return neighbours.nearest_neighbours(
        build_advertiser_points(spark, folder)
    ).selectExpr(*_NEIGHBOUR_COLUMNS)


def nearest_neighbours_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find approximate nearest neighbours, probing only the closest cells to bound the work per advertiser."""
    points = build_advertiser_points(spark, folder)
    neighbours_df = neighbours.nearest_neighbours(
        points, settings=neighbours.calibrate_for_recall(points)
    )
    return neighbours_df.selectExpr(*_NEIGHBOUR_COLUMNS)


def k_distance_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the descending k-distance curve (k = 5) with its elbow marked."""
    return DensityModel(build_advertiser_points(spark, folder)).curve().drop("cohort")


def eps_noise_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of advertisers classified as noise at each percentile-based eps candidate."""
    trials = DensityModel(build_advertiser_points(spark, folder)).trials()
    rows = [
        (level, *trial)
        for by_level in trials.values()
        for level, trial in by_level.items()
        if level != density.ELBOW
    ]
    schema = (
        "percentile_level int, eps double, core_count bigint, noise_count bigint, noise_share double,"
        " acceptable boolean"
    )
    return create_local_df(spark, sorted(rows), schema)


def eps_choice(spark: SparkSession, folder: str) -> DataFrame:
    """Return the automatically selected eps and the method used to select it."""
    rows = [
        (trial.eps, chosen_by, level, trial.noise_count, trial.noise_share)
        for chosen_by, level, trial in DensityModel(
            build_advertiser_points(spark, folder)
        )
        .choices()
        .values()
    ]
    schema = "eps double, chosen_by string, percentile_level int, noise_count bigint, noise_share double"
    return create_local_df(spark, rows, schema)


def radius_neighbour_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each advertiser's neighbours within the selected eps and flag core points."""
    model = DensityModel(build_advertiser_points(spark, folder))
    counts = neighbours.radius_counts(model.points, model.radii())
    is_core_sql = f"neighbours >= {model.settings.min_points} AS is_core"
    return model.points.spread(counts).selectExpr(ADVERTISER, "neighbours", is_core_sql)


def density_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Run DBSCAN at the selected eps and return each advertiser's point type (core, border or noise) and cluster."""
    model = DensityModel(build_advertiser_points(spark, folder))
    return model.clusters(model.radii()).select(
        ADVERTISER, "point_kind", "cluster_label"
    )


def flag_outlier_advertisers(spark: SparkSession, folder: str) -> DataFrame:
    """Run the outlier phase and return each advertiser's stored flag and reasons, with the eps used."""
    run_store = create_run_with_features(spark, folder)
    eps = lit(phases.run_outlier_phase(run_store)["eps"]).cast("double")
    return run_store.read(FEATURE_TABLE).select(
        ADVERTISER, "is_outlier", "outlier_reasons", eps.alias("eps")
    )


def advertiser_neighbourhoods(spark: SparkSession, folder: str) -> DataFrame:
    """Run the outlier phase and return each advertiser's stored neighbourhood radii.

    ``k_distance`` is the smallest eps at which the advertiser is a core point, and ``reach`` is the
    smallest eps at which it is not an outlier.
    """
    return create_run_with_outliers(spark, folder).read(NEIGHBOURHOODS_TABLE)


def outlier_flags_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Flag density outliers, using a sample-based estimate of the 95th percentile k-distance as eps."""
    return density.estimate_outlier_flags(
        build_advertiser_points(spark, folder)
    ).select(ADVERTISER, "is_outlier", "eps")


def outliers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Flag outliers in every state, using per-state scaling, eps and thresholds."""
    run_store = create_scratch_store(spark, "states")
    states.build_state_features(TableStore(spark, folder), run_store)
    return states.flag_state_outliers(run_store).select(
        STATE, ADVERTISER, "is_outlier", "outlier_reasons", "eps"
    )


def outlier_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact thresholds used to assign outlier reasons."""
    return outliers.threshold_report(compute_feature_table(spark, folder))


def outlier_thresholds_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the outlier reason thresholds from quantile sketches."""
    return outliers.estimated_threshold_report(
        build_features(read_feature_inputs(spark, folder))
    )


def outlier_rule_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per advertiser and matching reason rule, whether or not the advertiser is an outlier."""
    features_df = compute_feature_table(spark, folder)
    return features_df.select(ADVERTISER, inline(outliers.rule_hits(features_df)))


def outlier_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count flagged advertisers by outlier reason."""
    return outliers.reason_counts(
        outliers.flag_outliers(compute_feature_table(spark, folder)).flagged
    )


def outlier_spend_list(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all outliers by descending total spend. The outlier phase also exports this list as CSV."""
    return outliers.spend_list(
        create_run_with_outliers(spark, folder).read(FEATURE_TABLE)
    )


def principal_axes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loadings and explained variance ratios of the first two principal components."""
    features_df = compute_feature_table(spark, folder)
    scaler = Scaler.fit(features_df)
    rows = [
        (component, feature, loading, axis.share)
        for component, axis in enumerate(
            projection.principal_axes(scaler.vectorize(features_df), scaler), 1
        )
        for feature, loading in zip(scaler.features, axis.loadings)
    ]
    return create_local_df(
        spark,
        rows,
        "component int, feature string, loading double, explained_share double",
    )


def outlier_scatter(spark: SparkSession, folder: str) -> DataFrame:
    """Project all advertisers onto the first two principal components and flag outliers."""
    features_df = compute_feature_table(spark, folder)
    scaler = Scaler.fit(features_df)
    scaled_df = scaler.vectorize(features_df)

    def flag_outliers() -> DataFrame:
        model = DensityModel(Points.of(scaled_df))
        return model.flags(model.radii())

    flagged_df, axes = run_in_parallel(
        spark, flag_outliers, lambda: projection.principal_axes(scaled_df, scaler)
    )
    return projection.project(flagged_df, axes).select(
        ADVERTISER, "pc1", "pc2", "is_outlier"
    )
