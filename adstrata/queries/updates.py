"""Queries that modify stored tables: label merges, ad upserts and streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adstrata.operators.updates import segment_transitions
from adstrata.plans import phases, refresh
from adstrata.plans.models import SegmentModel
from adstrata.plans.settings import FEATURE_TABLE
from adstrata.queries.inputs import (
    LABELLINGS,
    create_run_with_features,
    create_run_with_outliers,
    create_scratch_store,
    table,
)
from adstrata.runtime import run_in_parallel
from adstrata.schema import ADVERTISER
from adstrata.sources.store import Feed, TableStore
from adstrata.streaming import changes, ingest, measures, upserts
from adstrata.streaming.feeds import read_feed


def segment_label_writeback(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each labelling in turn into the stored feature table as ``segment`` and return the table."""
    run_store = create_run_with_features(spark, folder)
    labels_df = table(spark, folder, "advertiser_labels")
    for labelling in LABELLINGS:
        run_store.merge_columns(
            FEATURE_TABLE,
            labels_df.selectExpr(ADVERTISER, f"{labelling} AS segment"),
            ADVERTISER,
        )
    return run_store.read(FEATURE_TABLE)


def upsert_creative_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the ad updates into the ad table and return the stored result."""
    input_store = TableStore(spark, folder)
    merged_df = refresh.apply_ad_updates(
        input_store,
        input_store.input("creative_updates"),
        create_scratch_store(spark, "tables"),
    )
    return merged_df.drop("reported_at")


def refresh_features_after_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute features for advertisers affected by the ad updates and return the stored feature table."""
    input_store = TableStore(spark, folder)
    run_store = create_run_with_features(spark, folder)
    return refresh.refresh_stored_features(
        input_store, run_store, input_store.input("creative_updates")
    )


def rescore_after_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the segment transitions caused by the ad updates, using a saved model fitted on pre-update features."""
    input_store = TableStore(spark, folder)
    run_store = create_run_with_features(spark, folder)
    before_df = run_store.read(FEATURE_TABLE)
    labelled_df = before_df.join(input_store.input("advertiser_labels"), ADVERTISER)
    _, after_df = run_in_parallel(
        spark,
        lambda: SegmentModel.fit(labelled_df, LABELLINGS[0]).save(run_store),
        lambda: refresh.refresh_stored_features(
            input_store, run_store, input_store.input("creative_updates")
        ),
    )
    model = SegmentModel.load(run_store)
    return segment_transitions(
        *(model.score(df).select(ADVERTISER, "segment") for df in (before_df, after_df))
    )


def score_with_run_model(spark: SparkSession, folder: str) -> DataFrame:
    """Assign advertisers to named K-Means segments after the ad updates, using a run's pre-update model."""
    input_store = TableStore(spark, folder)
    run_store = create_run_with_outliers(spark, folder)
    latest_store = create_scratch_store(spark, "latest")
    latest_store.replace(FEATURE_TABLE, run_store.read(FEATURE_TABLE))
    _, refreshed_df = run_in_parallel(
        spark,
        lambda: phases.kmeans_phase(run_store),
        lambda: refresh.refresh_stored_features(
            input_store, latest_store, input_store.input("creative_updates")
        ),
    )
    before_df = run_store.read(FEATURE_TABLE).selectExpr(
        ADVERTISER, "is_outlier", "kmeans_cluster AS segment"
    )
    return segment_transitions(
        before_df, SegmentModel.load(run_store).score(refreshed_df)
    ).selectExpr(
        ADVERTISER,
        "is_outlier AS run_outlier",
        "segment_before AS run_cluster",
        "segment_after AS scored_cluster",
        "archetype AS scored_archetype",
        "centre_distance",
        "movement",
    )


def _read_input_feed(spark: SparkSession, folder: str, name: str) -> Feed:
    return read_feed(TableStore(spark, folder), name)


def stream_export_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the export files as a stream and return a per-file ingestion report."""
    store = create_scratch_store(spark, "stream")
    ingest.ingest_export(
        _read_input_feed(spark, folder, "export_files"), store
    ).awaitTermination()
    return ingest.build_ingest_report(store)


def stream_creative_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate per-advertiser metrics for the region's ads from a stream of ads."""
    store = create_scratch_store(spark, "stream")
    measures.track_creative_rollup(
        _read_input_feed(spark, folder, "creative_stats"), store
    ).awaitTermination()
    return store.read(measures.CREATIVE_ROLLUP)


def stream_weekly_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally compute each advertiser's burstiness and peak-week share from the weekly spend stream."""
    store = create_scratch_store(spark, "stream")
    measures.track_weekly_cadence(
        _read_input_feed(spark, folder, "weekly_spend"), store
    ).awaitTermination()
    return store.read(measures.WEEKLY_CADENCE)


def stream_region_weekly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate weekly spend for the region's advertisers, updating the totals as late data arrives."""
    store = create_scratch_store(spark, "stream")
    ads_df = table(spark, folder, "creative_stats")
    measures.track_region_weekly_spend(
        _read_input_feed(spark, folder, "weekly_spend"), ads_df, store
    ).awaitTermination()
    return store.read(measures.REGION_WEEKLY_SPEND)


def stream_creative_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a stream of ad updates and return the latest version of each updated ad."""
    store = create_scratch_store(spark, "stream")
    upserts.track_latest_ads(
        _read_input_feed(spark, folder, "creative_updates"), store
    ).awaitTermination()
    return store.read(upserts.LATEST_ADS)


def creative_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ad change feed for a load, an update and a reload, maintaining the creative rollup from it."""
    input_store = TableStore(spark, folder)
    store = create_scratch_store(spark, "tables")

    def load_ads() -> None:
        store.replace(refresh.AD_TABLE, input_store.input(refresh.AD_TABLE))

    def apply_updates() -> None:
        refresh.apply_ad_updates(store, input_store.input("creative_updates"))

    for write_version in (load_ads, apply_updates, load_ads):
        write_version()
        changes.publish_changes(store, refresh.AD_TABLE, store).awaitTermination()
        changes.track_rollup_from_changes(store, store).awaitTermination()
    return store.read(changes.change_feed_name(refresh.AD_TABLE))
