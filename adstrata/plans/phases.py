"""Pipeline phases. Each can run independently: it reads the stored feature table and overwrites its own columns.

Every phase returns a small JSON-serializable report.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_distinct

from adstrata.functions.vectors import map_lookup
from adstrata.operators import (
    archetypes,
    dashboard,
    outliers,
    profiling,
    segmentation,
    validity,
)
from adstrata.operators.agreement import LabelOverlaps, PairCounts
from adstrata.operators.centroids import centres_of
from adstrata.operators.features import FeatureInputs, build_features
from adstrata.operators.points import DEFAULT_COHORT
from adstrata.operators.scaling import Scaler
from adstrata.operators.segmentation import IS_CLEAN, InlierSpace, Segmentation
from adstrata.plans.models import SegmentModel
from adstrata.plans.settings import (
    DASHBOARD_CSV,
    FEATURE_TABLE,
    FEATURES_CSV,
    KMEANS_SUMMARY,
    NEIGHBOURHOODS_TABLE,
    OUTLIERS_CSV,
    VALIDATION_METRICS,
    WARD_SUMMARY,
    RunSettings,
)
from adstrata.plans.summaries import SegmentationSummary
from adstrata.plans.workspace import Workspace
from adstrata.runtime import run_in_parallel
from adstrata.schema import ADVERTISER
from adstrata.sources import files
from adstrata.sources.store import TableStore

log = logging.getLogger(__name__)

Report = dict[str, Any]

METHOD_COLUMNS = {"kmeans": "kmeans_cluster", "hierarchical": "hier_cluster"}


def store_features(
    tables: TableStore,
    run: TableStore,
    settings: RunSettings = RunSettings(),
    quality: Observation | None = None,
) -> DataFrame:
    """Rebuild and overwrite the run's feature table, without reports or exports."""
    return run.replace(
        FEATURE_TABLE,
        build_features(FeatureInputs.read(tables), settings.region, quality),
    )


def run_feature_phase(
    tables: TableStore, run: TableStore, settings: RunSettings = RunSettings()
) -> Report:
    """Build, store and export the region's feature table, and report input data quality.

    Input metrics are collected through an Observation, so rows from retried tasks may be double-counted. Use the
    inspection operators for exact counts.
    """
    quality = Observation()
    features_df = store_features(tables, run, settings, quality)

    def check_input_quality() -> Report:
        advertiser_count, region_spender_count = features_df.selectExpr(
            "count(*)", "count_if(pct_spend_ca != 0)"
        ).first()
        # Spark prunes empty branches from the plan, along with their observations.
        ad_metrics = quality.get if advertiser_count else {}
        if unreadable_count := ad_metrics.get("impressions_unreadable"):
            log.warning(
                "%d ads have unreadable impressions, such as %r",
                unreadable_count,
                ad_metrics["unreadable_examples"],
            )
        if not region_spender_count:
            log.warning(
                "pct_spend_ca is 0 for every advertiser; check how the geographic spend names states"
            )
        return {
            "advertisers": advertiser_count,
            "with_region_spend": region_spender_count,
            "region_ads": ad_metrics,
        }

    report, null_counts, _ = run_in_parallel(
        run.spark,
        check_input_quality,
        lambda: dict(profiling.null_counts(features_df).collect()),
        lambda: files.write_csv(features_df, run.path(FEATURES_CSV)),
    )
    log.info(
        "nulls among the region's ads: %s; left in features: %s",
        report["region_ads"].get("nulls"),
        null_counts,
    )
    return {**report, "nulls_left": null_counts}


def run_outlier_phase(run: TableStore, settings: RunSettings = RunSettings()) -> Report:
    """Write ``is_outlier`` and ``outlier_reasons`` to the feature table, and export the list of outliers.

    Each advertiser's neighbour search results are also stored, so that the k-distance plot and the outliers at
    a different radius can be computed without repeating the search.
    """
    result = outliers.flag_outliers(
        run.read(FEATURE_TABLE), settings.density, settings.rules, settings.region
    )
    neighbourhoods_df = result.density.neighbourhoods().select(
        ADVERTISER, "k_distance", "reach"
    )
    run_in_parallel(
        run.spark,
        lambda: _store_flags(run, result),
        lambda: run.replace(NEIGHBOURHOODS_TABLE, neighbourhoods_df),
    )
    if not result.choices:
        log.warning("too few advertisers to judge; none is flagged")
        return {"eps": None, "outliers": 0}
    chosen_by, percentile, trial = result.choices[DEFAULT_COHORT]
    log.info(
        "eps %.4f, chosen by %s, flags %d outliers",
        trial.eps,
        chosen_by,
        trial.noise_count,
    )
    return {
        "eps": trial.eps,
        "outliers": trial.noise_count,
        "chosen_by": chosen_by,
        "percentile_level": percentile,
    }


def _store_flags(run: TableStore, result: outliers.Outliers) -> None:
    flagged_df = result.flagged.drop("eps").fillna(
        {"is_outlier": 0, "outlier_reasons": ""}
    )
    outliers_df = run.replace(FEATURE_TABLE, flagged_df).where("is_outlier = 1")
    if "total_spend" in outliers_df.columns:
        outliers_df = outliers_df.orderBy(*outliers.by_descending_spend())
    export_columns = [
        name for name in outliers.SPEND_LIST_COLUMNS if name in outliers_df.columns
    ]
    files.write_csv(outliers_df.select(*export_columns), run.path(OUTLIERS_CSV))


def _read_flagged_features(run: TableStore) -> DataFrame:
    features_df = run.read(FEATURE_TABLE)
    if "is_outlier" not in features_df.columns:
        log.warning(
            "the feature table has no outlier flags; all advertisers count as non-outliers"
        )
    return dashboard.with_default_flags(features_df)


def _store_segments(
    run: TableStore, prefix: str, result: Segmentation, summary: SegmentationSummary
) -> None:
    assignments_df = result.rows.select(
        "advertiser_id",
        col("segment").alias(f"{prefix}_cluster"),
        col("segment").alias(f"{prefix}_nearest_centroid"),
        map_lookup(summary.names, "segment", "string").alias(f"{prefix}_archetype"),
    )
    run.merge_columns(FEATURE_TABLE, assignments_df, "advertiser_id")


def workspace_of(
    run: TableStore, settings: RunSettings, with_ward: bool = False
) -> Workspace:
    """Build the clustering workspace, which can be shared between the K-Means and Ward phases."""
    return Workspace(InlierSpace.of(_read_flagged_features(run)), settings, with_ward)


def kmeans_phase(
    run: TableStore,
    settings: RunSettings = RunSettings(),
    workspace: Workspace | None = None,
) -> Report:
    """Select k, run K-Means and name the segments; save the assignments, the model and a summary document."""
    workspace = workspace or workspace_of(run, settings)
    (result, silhouette), candidates = workspace.kmeans()
    summary, scaler = run_in_parallel(
        run.spark,
        lambda: SegmentationSummary.of(
            result,
            workspace.space.scaler.features,
            archetypes.FULL_TEMPLATES,
            settings,
            silhouette,
        ),
        lambda: workspace.space.scaler.with_medians(result.clean),
    )
    _store_segments(run, "kmeans", result, summary)
    SegmentModel(scaler, centres_of(result.segments), summary.names).save(run)
    selection = settings.selection
    metadata = {
        "method": "K-Means",
        "k_selection": selection.describe(),
        "k_min_floor": min(selection.ks),
    }
    files.write_json(
        run.spark,
        run.path(KMEANS_SUMMARY),
        summary.document(metadata, count_outliers=True),
    )
    return {
        "quality": summary.quality,
        "candidates": [candidate._asdict() for candidate in candidates],
    }


def _resolve_ward_k(features_df: DataFrame, settings: RunSettings) -> int:
    if settings.ward_k is not None:
        return settings.ward_k
    if "kmeans_cluster" not in features_df.columns:
        return segmentation.DEFAULT_WARD_K
    return (
        features_df.agg(count_distinct("kmeans_cluster")).first()[0]
        or segmentation.DEFAULT_WARD_K
    )


def run_ward_phase(
    run: TableStore,
    settings: RunSettings = RunSettings(),
    workspace: Workspace | None = None,
) -> Report:
    """Build, name and store Ward segments using the configured k, falling back to the K-Means k and then to 5."""
    workspace, k = workspace or workspace_of(run, settings), _resolve_ward_k(
        run.read(FEATURE_TABLE), settings
    )
    result, silhouette = workspace.ward(k)
    summary, last_merges = run_in_parallel(
        run.spark,
        lambda: SegmentationSummary.of(
            result,
            workspace.space.scaler.features,
            archetypes.BRIEF_TEMPLATES,
            settings,
            silhouette,
        ),
        lambda: workspace.hierarchy.last_merges(segmentation.DENDROGRAM_GROUPS - 1),
    )
    if summary.quality.get("degenerate"):
        log.warning(
            "degenerate split: the smallest Ward cluster has %d members",
            min(summary.clean_sizes.values()),
        )
    _store_segments(run, "hier", result, summary)
    files.write_json(
        run.spark,
        run.path(WARD_SUMMARY),
        summary.document({"method": "Agglomerative (Ward)"}),
    )
    return {
        "quality": summary.quality,
        "dendrogram": segmentation.dendrogram(last_merges, k),
    }


def validate(
    run: TableStore,
    settings: RunSettings = RunSettings(),
    methods: Mapping[str, str] = METHOD_COLUMNS,
    known_quality: Mapping[str, Report] | None = None,
) -> Report:
    """Score the stored segmentations on their labelled non-outliers, and measure their agreement.

    ``methods`` maps up to two methods to their label columns; missing columns are skipped. Scoring is the
    expensive step, so methods with metrics in ``known_quality`` are not rescored.
    """
    features_df = dashboard.with_default_flags(run.read(FEATURE_TABLE))
    label_columns = {
        method: column
        for method, column in methods.items()
        if column in features_df.columns
    }
    inliers_df = features_df.where(IS_CLEAN).dropna(
        how="all", subset=list(label_columns.values())
    )
    metrics = {**{method: {} for method in methods}, **(known_quality or {})}
    if unscored := {
        column: method
        for method, column in label_columns.items()
        if not metrics[method]
    }:
        for column, quality in _score_segmentations(
            inliers_df, list(unscored), settings.exact
        ).items():
            metrics[unscored[column]] = quality
    scored_columns = [
        column for method, column in label_columns.items() if metrics[method]
    ]
    pair_counts = overlaps = None
    if len(scored_columns) == 2:
        pair_counts, overlaps = run_in_parallel(
            run.spark,
            lambda: PairCounts.of(inliers_df, *scored_columns),
            lambda: LabelOverlaps.count(inliers_df, *scored_columns),
        )
    metrics["ari"] = pair_counts and pair_counts.adjusted_rand()
    metrics["verdict"] = pair_counts and pair_counts.verdict()
    metrics["pct_agreement"] = overlaps and overlaps.agreement()
    files.write_json(run.spark, run.path(VALIDATION_METRICS), metrics)
    return metrics


def _score_segmentations(
    features: DataFrame, columns: Sequence[str], exact: bool
) -> dict[str, Report]:
    scaler = Scaler.fit(features)
    vectors_df = scaler.vectorize(features)
    labellings = validity.measure_labellings(vectors_df, columns, scaler.width)
    silhouettes, separation = run_in_parallel(
        vectors_df.sparkSession,
        lambda: validity.silhouettes(vectors_df, labellings, scaler.width, exact),
        lambda: validity.score_separation(vectors_df, labellings),
    )
    return {
        name: {"silhouette": silhouettes[name], **separation[name]._asdict()}
        for name in labellings
    }


def export_dashboard(run: TableStore) -> DataFrame:
    """Write the agreement and display columns to the feature table, and export the dashboard table."""
    features_df = dashboard.with_display_columns(
        dashboard.with_agreement(_read_flagged_features(run))
    )
    dashboard_df = dashboard.dashboard_view(run.replace(FEATURE_TABLE, features_df))
    files.write_csv(dashboard_df, run.path(DASHBOARD_CSV))
    return dashboard_df
