"""Queries for ad-level metrics, the advertiser feature table and scaled features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from adstrata.functions.ads import AGE_GROUPS, impressions_midpoint
from adstrata.operators import creatives, features, scaling
from adstrata.operators.scaling import Scaler
from adstrata.plans import models, phases, states
from adstrata.plans.settings import FEATURE_TABLE
from adstrata.queries.inputs import (
    LabelledSpace,
    read_feature_inputs,
    compute_feature_table,
    create_scratch_store,
    table,
)
from adstrata.runtime import materialize, create_local_df
from adstrata.schema import ADVERTISER, CALIFORNIA, LOG_TRANSFORMED_FEATURES
from adstrata.sources.store import TableStore


def impression_midpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ad count and numeric midpoint for each distinct impressions string."""
    counts = (
        table(spark, folder, "creative_stats")
        .groupBy("impressions")
        .agg(count("*").alias("ads"))
    )
    return counts.withColumn("midpoint", impressions_midpoint(col("impressions")))


def creative_cost_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ad's duration, estimated spend and impressions, and cost per impression."""
    return creatives.with_cost_metrics(table(spark, folder, "creative_stats")).select(
        "ad_id",
        ADVERTISER,
        "duration_days",
        "spend_midpoint_usd",
        "impressions_midpoint",
        "cost_per_impression",
    )


def creative_audience_targeting(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ad's age-group shares and its age and gender targeting flags."""
    age_share_columns = (f"pct_target_{group}" for group in AGE_GROUPS)
    return creatives.with_audience_targeting(
        table(spark, folder, "creative_stats")
    ).select(
        "ad_id",
        "age_targeted",
        *age_share_columns,
        "gender_targeted",
        "female_only",
        "male_only",
    )


def creative_geo_targeting(spark: SparkSession, folder: str) -> DataFrame:
    """Count each ad's geographic targets and the distinct California districts it targets."""
    geo_df = creatives.with_geo_targeting(
        table(spark, folder, "creative_stats"), lit(CALIFORNIA.code)
    )
    return geo_df.select("ad_id", "geo_targets", "ca_districts")


def creative_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each advertiser's ads in the region into 18 spend, format and targeting metrics."""
    return features.creative_rollup(table(spark, folder, "creative_stats"))


def weekly_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly spend activity, variability and peak metrics for each advertiser."""
    return features.weekly_cadence(table(spark, folder, "weekly_spend"))


def geo_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return each advertiser's state count, share of spend in the region and spend concentration (HHI)."""
    return features.geo_concentration(table(spark, folder, "advertiser_geo_spend"))


def build_advertiser_features(spark: SparkSession, folder: str) -> DataFrame:
    """Run the feature phase and return the stored feature table."""
    run_store = create_scratch_store(spark, "run")
    phases.run_feature_phase(TableStore(spark, folder), run_store)
    return run_store.read(FEATURE_TABLE)


def features_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table for all states in a single job."""
    return states.build_state_features(
        TableStore(spark, folder), create_scratch_store(spark, "states")
    )


def scaler_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and reload the scaler, then return each model feature's median, mean and standard deviation."""
    model_store = create_scratch_store(spark, "model")
    models.save_scaler(
        model_store, Scaler.fit(compute_feature_table(spark, folder), reusable=True)
    )
    scaler = models.load_scaler(model_store)
    rows = [
        (
            name,
            i + 1,
            name in LOG_TRANSFORMED_FEATURES,
            scaler.medians[cohort][i],
            stats.means[i],
            stats.deviations[i],
        )
        for cohort, stats in scaler.moments.items()
        for i, name in enumerate(scaler.features)
    ]
    schema = "feature string, feature_no int, logged boolean, median_value double, mean_value double, std_value double"
    return create_local_df(spark, rows, schema)


def scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the standardized model features for each advertiser."""
    unscaled_df = compute_feature_table(spark, folder)
    scaler = Scaler.fit(unscaled_df)
    return scaler.vectorize(unscaled_df).selectExpr(ADVERTISER, *scaler.unpack())


def labelled_scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Scale all advertisers' model features with a scaler fitted on labelled advertisers only."""
    space = LabelledSpace.read(spark, folder)
    return space.rows.selectExpr(ADVERTISER, "labelled", *space.scaler.unpack())


def median_imputed_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weekly and geographic model features, imputing nulls with medians instead of zeros."""
    nullable_columns = (
        "spend_consistency",
        "pct_spend_in_peak_week",
        "pct_spend_ca",
        "geo_hhi",
    )
    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in nullable_columns)
    features_df = features.build_features_with_nulls(read_feature_inputs(spark, folder))
    unimputed_df = materialize(
        features_df.selectExpr(
            ADVERTISER, *nullable_columns, f"{null_count_sql} AS imputed_count"
        )
    )
    return scaling.impute(
        unimputed_df,
        nullable_columns,
        scaling.feature_medians(unimputed_df, nullable_columns),
    )
