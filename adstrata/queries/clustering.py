"""Clustering queries: K-Means, Ward and the full pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, map_from_arrays

from adstrata.operators import segmentation
from adstrata.operators.centroids import centre_distance, centres_of
from adstrata.operators.dashboard import with_default_flags
from adstrata.operators.points import DEFAULT_COHORT
from adstrata.operators.segmentation import InlierSpace, SelectionSettings
from adstrata.operators.ward import Hierarchy
from adstrata.plans import phases, states
from adstrata.plans.figures import Figures
from adstrata.plans.run import Run
from adstrata.plans.settings import (
    FEATURE_TABLE,
    KMEANS_SUMMARY,
    WARD_SUMMARY,
    RunSettings,
)
from adstrata.plans.summaries import build_summary_table
from adstrata.queries.inputs import (
    build_advertiser_points,
    compute_feature_table,
    create_run_with_outliers,
    create_scratch_store,
)
from adstrata.runtime import new_scratch_path, create_local_df
from adstrata.schema import ADVERTISER
from adstrata.sources.files import read_json
from adstrata.sources.store import TableStore

FIXED_K = 5


def _read_stored_segments(run: TableStore, prefix: str) -> DataFrame:
    segment_columns = (
        f"{prefix}_{suffix}" for suffix in ("cluster", "nearest_centroid", "archetype")
    )
    return run.read(FEATURE_TABLE).select(ADVERTISER, "is_outlier", *segment_columns)


def kmeans_fixed_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return each advertiser's K-Means segment at k=5 and its distance to the segment centroid."""
    space = InlierSpace.of(with_default_flags(compute_feature_table(spark, folder)))
    segmented_df, _, segments = segmentation.kmeans_segments(
        space, dict.fromkeys(space.points.sizes, FIXED_K)
    )
    distance = centre_distance(centres_of(segments), "segment")
    return segmented_df.select(
        ADVERTISER,
        col("segment").alias("kmeans_cluster"),
        distance.alias("centre_distance"),
    )


def kmeans_k_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Score each candidate k on the non-outliers, and flag the selected one."""
    space = InlierSpace.of(create_run_with_outliers(spark, folder).read(FEATURE_TABLE))
    candidates = segmentation.score_candidates(space.points).get(DEFAULT_COHORT, [])
    return create_local_df(spark, candidates, segmentation.CANDIDATE_SCHEMA)


def kmeans_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Run the K-Means phase, and return each advertiser's stored segment and archetype name."""
    run = create_run_with_outliers(spark, folder)
    phases.kmeans_phase(run)
    return _read_stored_segments(run, "kmeans")


def kmeans_summary_document(spark: SparkSession, folder: str) -> DataFrame:
    """Run the K-Means phase, and return its summary document as one row per cluster."""
    run = create_run_with_outliers(spark, folder)
    phases.kmeans_phase(run)
    return build_summary_table(spark, read_json(spark, run.path(KMEANS_SUMMARY)))


def segmentation_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return K-Means segments for every state, with a separate scaler and k per state."""
    run = create_scratch_store(spark, "states")
    states.build_state_features(TableStore(spark, folder), run)
    states.flag_state_outliers(run)
    return states.segment_states(run)


def ward_merge_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Return every merge in the exact Ward hierarchy of all advertisers."""
    merges_df = Hierarchy.build(build_advertiser_points(spark, folder)).all_merges()
    return merges_df.selectExpr(
        "left_id", "right_id", "height", "left_size + right_size AS merged_size"
    )


def ward_dendrogram_top(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dendrogram truncated to the last 40 clusters, with the cut height for five segments."""
    merges = Hierarchy.build(build_advertiser_points(spark, folder)).last_merges(
        segmentation.DENDROGRAM_GROUPS - 1
    )
    rows = segmentation.dendrogram(merges, segmentation.DEFAULT_WARD_K)
    return create_local_df(spark, rows, segmentation.DENDROGRAM_SCHEMA)


def ward_segments_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute nested approximate Ward segmentations for each candidate k in linear time."""
    ks = SelectionSettings().ks
    assignments_df = Hierarchy.approximate(build_advertiser_points(spark, folder)).cut(
        ks
    )
    return assignments_df.select(
        ADVERTISER,
        explode(map_from_arrays(lit(list(ks)), "clusters")).alias("k", "hier_cluster"),
    )


def ward_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Run the Ward phase, and return each advertiser's stored segment and archetype name."""
    run = create_run_with_outliers(spark, folder)
    phases.run_ward_phase(run)
    return _read_stored_segments(run, "hier")


def ward_summary_document(spark: SparkSession, folder: str) -> DataFrame:
    """Run the Ward phase, and return its summary document as one row per cluster."""
    run = create_run_with_outliers(spark, folder)
    phases.run_ward_phase(run)
    return build_summary_table(spark, read_json(spark, run.path(WARD_SUMMARY))).drop(
        "size_with_outliers"
    )


def _run_all_phases(
    spark: SparkSession, folder: str, settings: RunSettings = RunSettings()
) -> Run:
    return Run(spark, folder, new_scratch_path(spark, "run"), settings).start()


def full_run_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Run all five phases, and return the dashboard table."""
    return _run_all_phases(spark, folder).dashboard()


def full_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Run all five phases, and return the outlier count, k, silhouettes and agreement in one row."""
    return _run_all_phases(spark, folder).summary()


def full_run_summary_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate `full_run_summary` for large datasets, using estimated silhouettes and Ward on micro-clusters."""
    return _run_all_phases(spark, folder, RunSettings(exact=False)).summary()


def full_run_heatmaps(spark: SparkSession, folder: str) -> DataFrame:
    """Run all five phases, and return the profile heatmap data for each method's segments."""
    return Figures(_run_all_phases(spark, folder)).cluster_heatmap()


def full_run_scatter(spark: SparkSession, folder: str) -> DataFrame:
    """Run all five phases, and return the scatter plot data for each method's segments."""
    return Figures(_run_all_phases(spark, folder)).cluster_scatter()


def export_run_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Run all five phases, store the data for all figures, and return the segment plot labels."""
    return Figures(_run_all_phases(spark, folder)).store_all()["cluster_labels"]


def resume_stopped_run(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a run after the outlier phase, resume it, rerun validation, and return the stored results."""
    output_folder = new_scratch_path(spark, "run")
    Run(spark, folder, output_folder).start(stop_after="outliers")
    resumed_run = Run(spark, folder, output_folder).resume()
    resumed_run.run_phase("validation")
    return resumed_run.dashboard().select(
        ADVERTISER,
        "is_outlier",
        "outlier_reasons",
        "kmeans_cluster",
        "kmeans_archetype",
        "hier_cluster",
        "hier_archetype",
        "methods_agree",
        "display_cluster",
        "display_archetype",
    )
