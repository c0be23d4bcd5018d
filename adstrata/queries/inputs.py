"""Input readers and setup helpers shared by the queries."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from adstrata.operators import validity
from adstrata.operators.creatives import region_ads
from adstrata.operators.features import FeatureInputs, build_features
from adstrata.operators.points import Points
from adstrata.operators.scaling import Scaler
from adstrata.plans import phases
from adstrata.runtime import new_scratch_path, materialize
from adstrata.schema import ADVERTISER
from adstrata.sources.store import TableStore

LABELLINGS = ("segment_a", "segment_b")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table by name."""
    return TableStore(spark, folder).input(name)


def read_region_ads(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ads that target the default region."""
    return region_ads(table(spark, folder, "creative_stats"))


def create_scratch_store(spark: SparkSession, purpose: str) -> TableStore:
    """Create an empty table store in the shared scratch directory."""
    return TableStore(spark, new_scratch_path(spark, purpose))


def read_feature_inputs(spark: SparkSession, folder: str) -> FeatureInputs:
    """Read the four source tables used to build features."""
    return FeatureInputs.read(TableStore(spark, folder))


def compute_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build and materialize the feature table so that later passes do not recompute it."""
    return materialize(build_features(read_feature_inputs(spark, folder)))


def create_run_with_features(spark: SparkSession, folder: str) -> TableStore:
    """Create a run store and write the feature table to it."""
    run_store = create_scratch_store(spark, "run")
    phases.store_features(TableStore(spark, folder), run_store)
    return run_store


def create_run_with_outliers(spark: SparkSession, folder: str) -> TableStore:
    """Create a run store containing the feature table with outlier flags."""
    run_store = create_run_with_features(spark, folder)
    phases.run_outlier_phase(run_store)
    return run_store


def build_advertiser_points(spark: SparkSession, folder: str) -> Points:
    """Build points from the scaled feature vectors of all advertisers."""
    features_df = compute_feature_table(spark, folder)
    return Points.of(Scaler.fit(features_df).vectorize(features_df))


def build_labelled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table and left-join both label columns, which are null for unlabelled advertisers."""
    labels_df = table(spark, folder, "advertiser_labels")
    return build_features(read_feature_inputs(spark, folder)).join(
        labels_df, ADVERTISER, "left"
    )


class LabelledSpace(NamedTuple):
    """Scaled feature vectors for all advertisers, with the scaler fitted on labelled advertisers only."""

    scaler: Scaler
    rows: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> LabelledSpace:
        features_df = materialize(
            build_labelled_features(spark, folder).selectExpr(
                "*", "isnotnull(segment_a) labelled"
            )
        )
        scaler = Scaler.fit(features_df, on="labelled")
        return cls(scaler, scaler.vectorize(features_df))

    @property
    def labelled(self) -> DataFrame:
        return self.rows.where("labelled")

    @property
    def width(self) -> int:
        return self.scaler.width

    def segments(self, *label_columns: str) -> validity.Labellings:
        return validity.measure_labellings(self.rows, label_columns, self.width)
