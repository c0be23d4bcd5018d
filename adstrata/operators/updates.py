"""Upsert ad updates and refresh the affected features and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, isnotnull, row_number

from adstrata.operators.features import FeatureInputs, build_features
from adstrata.operators.joins import KeySet
from adstrata.schema import ADVERTISER, CALIFORNIA, Region

AD_ID = "ad_id"


def latest_versions(updates: DataFrame) -> DataFrame:
    """Return the latest version of each ad by ``reported_at``, breaking ties by highest ``update_id``.

    Spark keeps one row per ad in each task before the shuffle, so an ad with many versions does not cause skew.
    """
    window = Window.partitionBy(AD_ID).orderBy(desc("reported_at"), desc("update_id"))
    ranked_df = updates.where(isnotnull(AD_ID)).withColumn(
        "age", row_number().over(window)
    )
    return ranked_df.where("age = 1").drop("age")


class AdMerge:
    """Upserts a set of updates into ads. Rows from earlier updates are ranked alongside the incoming versions."""

    def __init__(self, updates: DataFrame):
        self.updates = updates
        self.updated = KeySet.of(updates, AD_ID)

    def merged(self, ads: DataFrame) -> DataFrame:
        """Return the ads after the upsert; ``update_id`` and ``reported_at`` are null on original rows."""
        return self.updated.drop(ads).unionByName(
            self.winners(self.updated.keep(ads)), allowMissingColumns=True
        )

    def touched_advertisers(self, ads: DataFrame) -> KeySet:
        """Return the advertisers that gain or lose an ad row."""
        matched_df = self.updated.keep(ads)
        return KeySet.of(
            self.winners(matched_df).unionByName(matched_df, allowMissingColumns=True),
            ADVERTISER,
        )

    def winners(self, matched_df: DataFrame) -> DataFrame:
        """Return the latest version of each updated ad, to replace its existing rows."""
        versions = matched_df.unionByName(self.updates, allowMissingColumns=True)
        return latest_versions(versions.where("update_id IS NOT NULL"))


def rebuild_features(
    inputs: FeatureInputs, advertisers: KeySet, region: Region = CALIFORNIA
) -> DataFrame:
    """Recompute features for the given advertisers only."""
    if advertisers.is_small:
        return build_features(FeatureInputs(*map(advertisers.keep, inputs)), region)
    # Filtering first would shuffle raw rows by advertiser, which costs more than it saves and has hot keys.
    return advertisers.keep(build_features(inputs, region))


def segment_transitions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two sets of segment assignments, labelling each advertiser 'new', 'gone', 'same' or 'moved'."""
    movement_expr = """CASE WHEN segment_before IS NULL THEN 'new' WHEN segment_after IS NULL THEN 'gone'
                       WHEN segment_before = segment_after THEN 'same' ELSE 'moved' END"""
    return (
        before.withColumnRenamed("segment", "segment_before")
        .join(after.withColumnRenamed("segment", "segment_after"), ADVERTISER, "full")
        .withColumn("movement", expr(movement_expr))
    )
