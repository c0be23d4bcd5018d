"""Segmentation summaries: quality metrics, and each cluster's name, sizes and top spenders."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from adstrata.operators import archetypes, validity
from adstrata.operators.archetypes import Archetype, TextTemplates
from adstrata.operators.points import DEFAULT_COHORT
from adstrata.operators.segmentation import IS_CLEAN, Segmentation
from adstrata.plans.settings import RunSettings
from adstrata.runtime import run_in_parallel, create_local_df

METADATA = "_metadata"

# Decimal places used in the summary documents.
QUALITY_DECIMALS = {"silhouette": 4, "calinski_harabasz": 1, "davies_bouldin": 4}
METRIC_DECIMALS = 4
RATIO_DECIMALS = 2

_TABLE_SCHEMA = (
    "cluster_id int, k int, n_clean bigint, n_outliers bigint, silhouette double, calinski_harabasz double,"
    " davies_bouldin double, size_clean bigint, size_with_outliers bigint, archetype_name string,"
    " archetype_description string, key_metrics array<string>, top_features array<string>,"
    " top_spenders array<struct<advertiser_name:string,total_spend:double>>"
)


class SegmentationSummary(NamedTuple):
    """Quality metrics and cluster profiles for one region's segmentation."""

    features: Sequence[str]
    quality: dict[str, Any]
    archetypes: dict[int, Archetype]
    clean_sizes: dict[int, int]
    outliers: dict[int | None, int]
    top_spenders: dict[int, list[dict[str, Any]]]

    @classmethod
    def of(
        cls,
        result: Segmentation,
        features: Sequence[str],
        templates: TextTemplates,
        settings: RunSettings,
        silhouette: float | None = None,
    ) -> SegmentationSummary:
        """Score and name the segments in parallel, reusing ``silhouette`` if provided."""
        inliers_df = result.clean
        segments = result.segments.get(DEFAULT_COHORT, {})
        labellings = {"segment": segments} if segments else {}
        unscored = labellings if silhouette is None else {}
        cluster_archetypes, silhouettes, separation, outlier_counts, top_spenders = (
            run_in_parallel(
                inliers_df.sparkSession,
                lambda: archetypes.name_segments(
                    inliers_df,
                    "segment",
                    labellings,
                    features,
                    templates,
                    settings.region,
                    settings.forest,
                ),
                lambda: validity.silhouettes(
                    inliers_df, unscored, len(features), settings.exact
                ),
                lambda: validity.score_separation(inliers_df, labellings),
                lambda: dict(
                    result.rows.where(f"NOT {IS_CLEAN}")
                    .groupBy("segment")
                    .count()
                    .collect()
                ),
                lambda: _collect_top_spenders(inliers_df),
            )
        )
        sizes = {cluster_id: segment.size for cluster_id, segment in segments.items()}
        silhouette = silhouettes.get("segment", silhouette)
        quality = (
            {"silhouette": silhouette, **separation["segment"]._asdict()}
            if segments
            else {}
        )
        return cls(
            features, quality, cluster_archetypes, sizes, outlier_counts, top_spenders
        )

    @property
    def names(self) -> dict[int, str]:
        """Archetype names keyed by cluster ID."""
        return {
            cluster_id: archetype.name
            for cluster_id, archetype in self.archetypes.items()
        }

    def document(
        self, base_metadata: Mapping[str, Any], count_outliers: bool = False
    ) -> dict[str, Any]:
        """Build the nested summary: metadata, starting with ``base_metadata``, and one entry per cluster."""
        quality = self.quality
        metadata = {
            **base_metadata,
            "k": len(self.clean_sizes),
            **{
                name: quality.get(name) and round(quality[name], n)
                for name, n in QUALITY_DECIMALS.items()
            },
            "n_clean": sum(self.clean_sizes.values()),
            "n_outliers": sum(self.outliers.values()),
            "features_used": list(self.features),
        }
        return {
            METADATA: metadata,
            **{
                str(cluster_id): self._entry(cluster_id, count_outliers)
                for cluster_id in self.clean_sizes
            },
        }

    def _entry(self, cluster_id: int, count_outliers: bool) -> dict[str, Any]:
        archetype = self.archetypes[cluster_id]
        sizes = {"size_clean": self.clean_sizes[cluster_id]}
        if count_outliers:
            sizes["size_with_outliers"] = self.clean_sizes[
                cluster_id
            ] + self.outliers.get(cluster_id, 0)
        return {
            "cluster_id": cluster_id,
            "archetype_name": archetype.name,
            "archetype_description": archetype.description,
            "key_metrics_display": archetype.key_metrics,
            **sizes,
            "top_rf_features": [_serialize_trait(trait) for trait in archetype.traits],
            "top_spenders": self.top_spenders.get(cluster_id, []),
        }


def _collect_top_spenders(inliers_df: DataFrame) -> dict[int, list[dict[str, Any]]]:
    spenders_by_segment = {}
    if {"advertiser_name", "total_spend"} <= set(inliers_df.columns):
        for row in sorted(archetypes.top_spenders(inliers_df, "segment").collect()):
            spender = {
                "advertiser_name": row.advertiser_name,
                "total_spend": row.total_spend,
            }
            spenders_by_segment.setdefault(row.segment, []).append(spender)
    return spenders_by_segment


def _serialize_trait(trait: archetypes.Trait) -> dict[str, Any]:
    metrics = {
        "importance": trait.importance,
        "cluster_mean": trait.segment_mean,
        "overall_mean": trait.overall_mean,
    }
    return {
        "feature": trait.feature,
        "readable": trait.readable,
        **{
            name: value and round(value, METRIC_DECIMALS)
            for name, value in metrics.items()
        },
        "ratio": round(trait.ratio, RATIO_DECIMALS),
    }


def build_summary_table(spark: SparkSession, document: dict[str, Any]) -> DataFrame:
    """Flatten a summary document into one row per cluster."""
    metadata_values = [
        document[METADATA][name]
        for name in ("k", "n_clean", "n_outliers", *QUALITY_DECIMALS)
    ]
    cluster_fields = (
        "size_clean",
        "size_with_outliers",
        "archetype_name",
        "archetype_description",
        "key_metrics_display",
    )
    rows = [
        (
            entry["cluster_id"],
            *metadata_values,
            *map(entry.get, cluster_fields),
            [trait["feature"] for trait in entry["top_rf_features"]],
            entry["top_spenders"],
        )
        for key, entry in document.items()
        if key != METADATA
    ]
    return create_local_df(spark, rows, _TABLE_SCHEMA)
