"""Segment summaries: feature profiles relative to the average advertiser, generated names and top spenders."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    row_number,
    try_divide,
    when,
)

from adstrata.functions.vectors import map_lookup
from adstrata.operators import forest
from adstrata.operators.outliers import by_descending_spend
from adstrata.operators.validity import Labellings
from adstrata.runtime import run_in_parallel
from adstrata.schema import ADVERTISER, CALIFORNIA, Region, readable_name

# Thresholds on the ratio of segment mean to overall mean for classifying a feature as high or low.
HIGH_RATIO = 1.15
LOW_RATIO = 0.85

TOP_FEATURES = 5
HEATMAP_FEATURES = 10
TRAITS_IN_NAME = 2
TRAITS_IN_TEXT = 3


class TextTemplates(NamedTuple):
    """Dashboard text templates. Trait templates are filled from `Trait.words`."""

    name: str = "{Level} {readable}"
    name_separator: str = " · "
    description: str = "Advertisers characterized by {}."
    description_trait: str = "{level} {readable} ({ratio}x avg)"
    key_metric: str = (
        "• {readable}: {level} ({ratio}x average, {percent}% {side} average)"
    )
    plain_name: str = "Cluster {}"
    plain_description: str = "No strongly dominant features identified."


FULL_TEMPLATES = TextTemplates()
BRIEF_TEMPLATES = TextTemplates(
    key_metric="• {readable}: {level} ({ratio}x average)",
    plain_description="No dominant features.",
)


class Trait(NamedTuple):
    """A distinguishing feature of a segment."""

    feature: str
    readable: str
    segment_mean: float
    overall_mean: float
    ratio: float
    direction: str
    importance: float

    def words(self) -> dict[str, object]:
        return {
            "readable": self.readable,
            "level": self.direction.lower(),
            "Level": self.direction.title(),
            "ratio": round(self.ratio, 2),
            "percent": round(round(abs(self.ratio - 1) * 100, 1)),
            "side": "above" if self.ratio > 1 else "below",
        }


class Archetype(NamedTuple):
    """A segment's text summary and its underlying traits, in descending order of importance."""

    name: str
    description: str
    key_metrics: list[str]
    traits: Sequence[Trait]

    @classmethod
    def of(
        cls,
        segment: int,
        traits: Sequence[Trait],
        templates: TextTemplates = FULL_TEMPLATES,
    ) -> Archetype:
        dominant_traits = [
            trait.words() for trait in traits if trait.direction != "AVERAGE"
        ]

        def format_traits(template: str, limit: int) -> list[str]:
            return [template.format_map(fields) for fields in dominant_traits[:limit]]

        name = templates.name_separator.join(
            format_traits(templates.name, TRAITS_IN_NAME)
        )
        trait_summary = ", ".join(
            format_traits(templates.description_trait, TRAITS_IN_TEXT)
        )
        return cls(
            name or templates.plain_name.format(segment),
            (
                templates.description.format(trait_summary)
                if trait_summary
                else templates.plain_description
            ),
            format_traits(templates.key_metric, TRAITS_IN_TEXT),
            traits,
        )

    @property
    def top_features(self) -> list[str]:
        return [trait.feature for trait in self.traits]


def feature_profile(
    df: DataFrame, label_col: str, features: Sequence[str], region: Region = CALIFORNIA
) -> DataFrame:
    """Compare the per-segment mean of each unscaled feature with its mean over all labelled rows."""
    feature_window = Window.partitionBy("feature")
    ratio = col("ratio")
    direction = (
        when(ratio > HIGH_RATIO, "HIGH")
        .when(ratio < LOW_RATIO, "LOW")
        .otherwise("AVERAGE")
    )
    return (
        df.where(isnotnull(label_col))
        .unpivot(col(label_col).alias("segment"), list(features), "feature", "value")
        .groupBy("segment", "feature")
        .agg(expr("sum(double(value)) AS total"), count("value").alias("size"))
        .select(
            "segment",
            "feature",
            map_lookup(
                {name: readable_name(name, region) for name in features},
                "feature",
                "string",
            ).alias("readable"),
            try_divide("total", "size").alias("segment_mean"),
            try_divide(
                F.sum("total").over(feature_window), F.sum("size").over(feature_window)
            ).alias("overall_mean"),
        )
        .selectExpr("*", "coalesce(try_divide(segment_mean, overall_mean), 1) AS ratio")
        .withColumn("direction", direction)
    )


def name_segments(
    df: DataFrame,
    label_col: str,
    labellings: Labellings,
    features: Sequence[str],
    templates: TextTemplates = FULL_TEMPLATES,
    region: Region = CALIFORNIA,
    settings: forest.ForestSettings = forest.SEGMENT_FOREST,
) -> dict[int, Archetype]:
    """Name each segment in ``label_col`` after its most distinguishing features."""
    if label_col not in labellings:
        return {}
    rankings, profile = run_in_parallel(
        df.sparkSession,
        lambda: forest.segment_importance(
            df, {label_col: labellings[label_col]}, features, settings
        ),
        lambda: feature_profile(df, label_col, features, region).collect(),
    )
    feature_stats = {(segment, feature): stats for segment, feature, *stats in profile}
    return {
        segment: Archetype.of(
            segment,
            [
                Trait(name, *feature_stats[segment, name], importance)
                for name, importance in ranking[:TOP_FEATURES]
            ],
            templates,
        )
        for (_, segment), ranking in rankings.items()
    }


def heatmap(
    df: DataFrame,
    label_col: str,
    ranking: forest.Ranking,
    features: Sequence[str],
    limit: int = HEATMAP_FEATURES,
) -> DataFrame:
    """Return the ratio of each segment's mean to the overall mean for the most important features."""
    ranks = {feature: rank for rank, (feature, _) in enumerate(ranking[:limit], 1)}
    ranked = feature_profile(df, label_col, features).withColumn(
        "importance_rank", map_lookup(ranks, "feature", "int")
    )
    return ranked.where("importance_rank IS NOT NULL").select(
        "segment", "importance_rank", "feature", "ratio"
    )


def top_spenders(df: DataFrame, label_col: str, limit: int = 5) -> DataFrame:
    """Return each segment's top spenders. Spark applies the limit before the shuffle, which avoids skew."""
    spend_rank = row_number().over(
        Window.partitionBy(label_col).orderBy(*by_descending_spend())
    )
    return (
        df.where(isnotnull(label_col))
        .select(
            col(label_col).alias("segment"),
            spend_rank.alias("spend_rank"),
            ADVERTISER,
            "advertiser_name",
            "total_spend",
        )
        .where(col("spend_rank") <= limit)
    )
