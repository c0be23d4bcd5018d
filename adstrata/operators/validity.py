"""Cluster validity metrics for one region's segmentation: balance, Calinski-Harabasz, Davies-Bouldin and silhouette."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, count, expr, when

from adstrata.functions.arrays import squared_norms
from adstrata.operators.centroids import (
    Segment,
    centre_distance,
    centres_of,
    measure_segments,
    stack_labels,
)
from adstrata.operators.micro_clusters import MICRO_CLUSTERS
from adstrata.operators.points import DEFAULT_COHORT
from adstrata.operators.silhouette import Bounds, Silhouettes

# A segment is small below 3% of the rows and degenerate below 1%. With fewer than five rows it is both.
MIN_MEMBERS = 5
SMALL_PERCENT = 3
DEGENERATE_PERCENT = 1

COINCIDENT_CENTRE_TOLERANCE = 1e-12

# The segments of one region, keyed by labelling and segment number.
Labellings = Mapping[str, Mapping[int, Segment]]


def _min_segment_size(sizes: Sequence[int], percent: int) -> int:
    return max(MIN_MEMBERS, sum(sizes) * percent // 100)


def balance_score(sizes: Sequence[int]) -> float:
    """Return the fraction of segments that meet the minimum size, halved if any segment is below it."""
    min_size = _min_segment_size(sizes, SMALL_PERCENT)
    fraction = sum(size >= min_size for size in sizes) / len(sizes)
    return fraction if fraction == 1 else fraction / 2


def is_degenerate(sizes: Sequence[int]) -> bool:
    """Return whether the smallest segment has too few rows to be meaningful."""
    return min(sizes) < _min_segment_size(sizes, DEGENERATE_PERCENT)


def segment_sizes(labels: DataFrame, labellings: Sequence[str]) -> DataFrame:
    """Return each segment's row count and percentage, with its labelling's `balance_score` and `is_degenerate`."""
    counts_df = (
        stack_labels(labels, labellings)
        .groupBy("labelling", "segment")
        .agg(count("*").alias("members"))
    )
    window = Window.partitionBy("labelling")
    is_small_segment, is_degenerate_segment = (
        expr(f"members < greatest({MIN_MEMBERS}, total * {percent} DIV 100)")
        for percent in (SMALL_PERCENT, DEGENERATE_PERCENT)
    )
    fraction = avg((~is_small_segment).cast("int")).over(window)
    return counts_df.withColumn("total", F.sum("members").over(window)).select(
        *counts_df.columns,
        expr("100D * members / total AS pct_of_total"),
        when(fraction == 1, fraction).otherwise(fraction / 2).alias("balance"),
        bool_or(is_degenerate_segment).over(window).alias("degenerate"),
    )


def measure_labellings(
    rows: DataFrame, labellings: Sequence[str], width: int
) -> Labellings:
    """Compute segment statistics for each label column that has at least one labelled row."""
    stats = measure_segments(rows, labellings, width) if labellings else {}
    return {name: cohorts[DEFAULT_COHORT] for name, cohorts in stats.items() if cohorts}


def _is_scorable(segments: Mapping[int, Segment]) -> bool:
    return 2 <= len(segments) < sum(segment.size for segment in segments.values())


def silhouettes(
    rows: DataFrame, labellings: Labellings, width: int, exact: bool = True
) -> dict[str, float | None]:
    """Return each labelling's mean Euclidean silhouette; ``None`` unless 2 <= k < n."""
    scorer = _build_silhouettes(rows, labellings, width)
    means = scorer.means(exact) if scorer else {}
    return {name: means.get((DEFAULT_COHORT, name)) for name in labellings}


def silhouette_bounds(
    rows: DataFrame, labellings: Labellings, width: int, groups: int = MICRO_CLUSTERS
) -> dict[str, Bounds]:
    """Compute guaranteed bounds on `silhouettes` in linear time, using about ``groups`` micro-clusters."""
    scorer = _build_silhouettes(rows, labellings, width)
    bounds = scorer.bounds(groups) if scorer else {}
    return {
        name: bounds.get((DEFAULT_COHORT, name), Bounds(None, None))
        for name in labellings
    }


def _build_silhouettes(
    rows: DataFrame, labellings: Labellings, width: int
) -> Silhouettes | None:
    scorable = {
        name: segments
        for name, segments in labellings.items()
        if _is_scorable(segments)
    }
    sizes = {
        (name, n): segment.size
        for name, segments in scorable.items()
        for n, segment in segments.items()
    }
    return (
        Silhouettes(rows, list(scorable), {DEFAULT_COHORT: sizes}, width)
        if sizes
        else None
    )


class Separation(NamedTuple):
    """A labelling's sums of squares and centroid-based indices; the indices are ``None`` unless 2 <= k < n."""

    n: int
    k: int
    within_ss: float
    between_ss: float
    calinski_harabasz: float | None
    davies_bouldin: float | None
    degenerate: bool


def score_separation(rows: DataFrame, labellings: Labellings) -> dict[str, Separation]:
    """Compute each labelling's separation metrics from its centroids, with one extra pass for segment dispersion."""
    if not labellings:
        return {}
    # Centroids are looked up by cohort, so use the labelling name as the cohort key.
    stacked_df = stack_labels(rows, list(labellings), "vec").withColumnRenamed(
        "labelling", "cohort"
    )
    dispersion_df = stacked_df.groupBy("cohort", "segment").agg(
        avg(centre_distance(centres_of(labellings), "segment"))
    )
    dispersions = {
        (name, segment_id): value for name, segment_id, value in dispersion_df.collect()
    }
    return {
        name: _compute_separation(
            segments,
            np.array([dispersions[name, segment_id] for segment_id in segments]),
        )
        for name, segments in labellings.items()
    }


def _compute_separation(
    segments: Mapping[int, Segment], dispersions: np.ndarray
) -> Separation:
    sizes = [segment.size for segment in segments.values()]
    centroids = np.array([segment.centre for segment in segments.values()])
    n, k = sum(sizes), len(sizes)
    within_ss = sum(segment.scatter for segment in segments.values())
    between_ss = float(
        sizes @ squared_norms(centroids - np.average(centroids, axis=0, weights=sizes))
    )
    if not _is_scorable(segments):
        return Separation(n, k, within_ss, between_ss, None, None, is_degenerate(sizes))
    variance_ratio = between_ss * (n - k) / (within_ss * (k - 1)) if within_ss else 1.0
    similarities = []
    for centroid, dispersion in zip(centroids, dispersions):
        dists = np.sqrt(squared_norms(centroids - centroid))
        similarities.append(
            (
                (dispersion + dispersions)
                / np.where(dists > COINCIDENT_CENTRE_TOLERANCE, dists, np.inf)
            ).max()
        )
    return Separation(
        n,
        k,
        within_ss,
        between_ss,
        variance_ratio,
        float(np.mean(similarities)),
        is_degenerate(sizes),
    )
