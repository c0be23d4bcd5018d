"""Segment an outlier-flagged feature table: fit models on inliers, then assign outliers to the nearest segment."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr, when

from adstrata.operators.centroids import (
    Segment,
    centres_of,
    nearest_segment,
    number_segments,
)
from adstrata.operators.kmeans import KMeansSettings, Clustering, fit_kmeans
from adstrata.operators.points import Points
from adstrata.operators.scaling import Scaler
from adstrata.operators.silhouette import Bounds, BoundsRefiner, MeanScores, Silhouettes
from adstrata.operators.validity import balance_score
from adstrata.operators.ward import Hierarchy
from adstrata.runtime import materialize

IS_CLEAN = "is_outlier = 0"
_IS_NOT_CLEAN = "is_outlier IS DISTINCT FROM 0"
DEFAULT_WARD_K = 5
DENDROGRAM_GROUPS = 40

# Added to the min-max denominator so that identical values all scale to 0.
_RANGE_EPSILON = 1e-9
# Score differences must exceed this margin to rule out rounding error.
_MIN_SCORE_MARGIN = 1e-9


@dataclass(frozen=True)
class SelectionSettings:
    """Settings for selecting k: candidate values, initialisation counts and non-negative score weights.

    ``micro_clusters`` lists the increasing micro-cluster counts that `choose_ks` uses to bound silhouettes. Each
    level requires a cohort to have at least ``points_per_micro_cluster`` points per micro-cluster, so it costs at
    most about a third as much as exact scoring. After the finest level, each fraction of the unresolved rows in
    ``closing_shares`` is scored exactly in turn, followed by the remainder. Cohorts with a point count in the
    ``tight_points`` range try tight bounds first. These four settings affect performance only, never the result.
    """

    ks: tuple[int, ...] = (4, 5, 6, 7, 8)
    trial_starts: int = 10
    final_starts: int = 30
    silhouette_weight: float = 0.5
    balance_weight: float = 0.3
    k_reward_weight: float = 0.2
    kmeans: KMeansSettings = KMeansSettings()
    micro_clusters: tuple[int, ...] = (1_024, 8_192, 65_536)
    points_per_micro_cluster: int = 256
    closing_shares: tuple[float, ...] = (0.05, 0.1, 0.2, 0.3, 0.5)
    tight_points: tuple[int, int] = (32_768, 4_194_304)

    def describe(self) -> str:
        return (
            f"Composite score ({self.silhouette_weight:.0%} silhouette + {self.balance_weight:.0%} balance"
            f" + {self.k_reward_weight:.0%} k-reward)"
        )


class Candidate(NamedTuple):
    """Evaluation metrics for one value of k."""

    k: int
    cluster_sizes: list[int]
    inertia: float
    silhouette: float
    balance: float
    k_reward: float
    score: float
    chosen: bool


CANDIDATE_SCHEMA = (
    "k int, cluster_sizes array<bigint>, inertia double, silhouette double, balance double,"
    " k_reward double, score double, chosen boolean"
)


class InlierSpace(NamedTuple):
    """A scaler fitted on inliers, all rows scaled with it, and the deduplicated inlier points."""

    scaler: Scaler
    rows: DataFrame
    points: Points

    @classmethod
    def of(cls, flagged_df: DataFrame) -> InlierSpace:
        scaler = Scaler.fit(flagged_df, on=IS_CLEAN)
        scaled_df = scaler.vectorize(flagged_df)
        return cls(scaler, scaled_df, Points.of(scaled_df.where(IS_CLEAN)))


class Segmentation(NamedTuple):
    """All scaled rows with their ``segment`` label, the inlier subset, and the segments computed from the inliers."""

    rows: DataFrame
    clean: DataFrame
    segments: dict[str, dict[int, Segment]]


def _finalise_segmentation(space: InlierSpace, labelled_df: DataFrame) -> Segmentation:
    """Number the segments and assign each outlier to the nearest centroid without updating the centroids."""
    numbered_df, segments = number_segments(
        materialize(labelled_df), "segment", space.scaler.width
    )
    inliers = numbered_df.where(IS_CLEAN)
    outliers = numbered_df.where(_IS_NOT_CLEAN).withColumn(
        "segment", nearest_segment(centres_of(segments))
    )
    return Segmentation(inliers.unionByName(outliers), inliers, segments)


def _min_max_scale(values: Sequence[float]) -> np.ndarray:
    return (np.array(values) - min(values)) / (
        max(values) - min(values) + _RANGE_EPSILON
    )


def _build_candidates(
    clusterings: Sequence[Clustering],
    silhouettes: Sequence[float],
    settings: SelectionSettings,
) -> list[Candidate]:
    balances = [balance_score(clustering.sizes) for clustering in clusterings]
    rewards = _min_max_scale([math.log(k) for k in settings.ks])
    scores = (
        settings.silhouette_weight * _min_max_scale(silhouettes)
        + settings.balance_weight * _min_max_scale(balances)
        + settings.k_reward_weight * rewards
    )
    best_k = min(zip(-scores, settings.ks))[1]
    results = zip(
        settings.ks,
        clusterings,
        silhouettes,
        balances,
        rewards.tolist(),
        scores.tolist(),
    )
    return [
        Candidate(
            k,
            sorted(clustering.sizes, reverse=True),
            clustering.inertia,
            *metrics,
            k == best_k,
        )
        for k, clustering, *metrics in results
    ]


def min_scaled_margin(
    candidate: Bounds, alternative: Bounds, others: Sequence[Bounds]
) -> float:
    """Return the worst-case difference between two min-max scaled silhouettes, given bounds on all silhouettes.

    The difference is divided by the range of all silhouettes. The worst case uses the widest range for a
    non-negative difference and the narrowest range for a negative one.
    """
    pair = (candidate.lower, alternative.upper)
    margin = candidate.lower - alternative.upper
    lowers = [*pair, *(other.lower for other in others)]
    uppers = [*pair, *(other.upper for other in others)]
    return margin / (
        (max(uppers) - min(lowers) if margin >= 0 else max(lowers) - min(uppers))
        + _RANGE_EPSILON
    )


@dataclass(frozen=True)
class KMeansSweep:
    """K-Means fits at every candidate k, for each cohort that has more distinct points than the largest k."""

    points: Points
    settings: SelectionSettings
    fits: dict[tuple[str, int], Clustering]

    @classmethod
    def fit(cls, points: Points, settings: SelectionSettings) -> KMeansSweep:
        points = points.only(
            cohort
            for cohort, count in points.counts.items()
            if count > max(settings.ks)
        )
        ks = dict.fromkeys(points.sizes, settings.ks)
        return cls(
            points,
            settings,
            fit_kmeans(points, ks, settings.trial_starts, settings.kmeans),
        )

    def only(self, cohorts: Iterable[str]) -> KMeansSweep:
        """Return a copy of the sweep restricted to the given cohorts."""
        return replace(self, points=self.points.only(cohorts))

    def silhouettes(self, **segmentations: Segmentation) -> Silhouettes:
        """Build a silhouette evaluator that shares distances across all fits and any extra named segmentations."""
        cohorts = list(self.points.sizes)
        df = self.points.frame
        sizes = {cohort: {} for cohort in cohorts}
        for name, segmentation in segmentations.items():
            df = df.join(
                segmentation.clean.selectExpr("cohort", "id", f"segment AS {name}"),
                ["cohort", "id"],
            )
            for cohort in cohorts:
                sizes[cohort] |= {
                    (name, label): segment.size
                    for label, segment in segmentation.segments[cohort].items()
                }
        label_cols = {}
        for k in self.settings.ks:
            centres = {
                cohort: dict(enumerate(self.fits[cohort, k].centres))
                for cohort in cohorts
            }
            label_cols[f"k{k}"] = nearest_segment(centres)
            for cohort in cohorts:
                sizes[cohort] |= {
                    (f"k{k}", label): size
                    for label, size in enumerate(self.fits[cohort, k].sizes)
                }
        return Silhouettes(
            df.withColumns(label_cols),
            [*segmentations, *label_cols],
            sizes,
            self.points.width,
        )

    def candidates(self, mean_silhouettes: MeanScores) -> dict[str, list[Candidate]]:
        """Score every candidate k in each cohort from the mean silhouettes."""
        return {
            cohort: self._weighed(
                cohort, [mean_silhouettes[cohort, f"k{k}"] for k in self.settings.ks]
            )
            for cohort in self.points.sizes
        }

    def certain_winners(
        self, bounds: Mapping[tuple[str, str], Bounds]
    ) -> dict[str, int]:
        """Return the best k for each cohort where the mean silhouette bounds are sufficient to determine it."""
        ks, best_ks = self.settings.ks, {}
        for cohort in self.points.sizes:
            k_bounds = {k: bounds[cohort, f"k{k}"] for k in ks}
            base_scores = {
                candidate.k: candidate.score
                for candidate in self._weighed(cohort, [0.0] * len(ks))
            }
            best_ks |= {
                cohort: k
                for k in ks
                if all(
                    self._beats(k, alt_k, k_bounds, base_scores)
                    for alt_k in ks
                    if alt_k != k
                )
            }
        return best_ks

    def _beats(
        self,
        k: int,
        alt_k: int,
        k_bounds: Mapping[int, Bounds],
        base_scores: Mapping[int, float],
    ) -> bool:
        """Return whether ``k`` is guaranteed to outscore ``alt_k``. ``base_scores`` excludes the silhouette term."""
        margin = min_scaled_margin(
            k_bounds[k],
            k_bounds[alt_k],
            [k_bounds[other] for other in k_bounds if other not in (k, alt_k)],
        )
        return (
            self.settings.silhouette_weight * margin
            + base_scores[k]
            - base_scores[alt_k]
            > _MIN_SCORE_MARGIN
        )

    def _weighed(self, cohort: str, silhouettes: Sequence[float]) -> list[Candidate]:
        return _build_candidates(
            [self.fits[cohort, k] for k in self.settings.ks], silhouettes, self.settings
        )


def _chosen_k(candidates: Sequence[Candidate]) -> int:
    return next(candidate.k for candidate in candidates if candidate.chosen)


def winners(candidates_by_cohort: Mapping[str, Sequence[Candidate]]) -> dict[str, int]:
    """Return the chosen k for each cohort."""
    return {
        cohort: _chosen_k(candidates)
        for cohort, candidates in candidates_by_cohort.items()
    }


def score_candidates(
    points: Points, settings: SelectionSettings = SelectionSettings()
) -> dict[str, list[Candidate]]:
    """Compute the exact score of every k for each cohort that has more distinct points than the largest k."""
    sweep = KMeansSweep.fit(points, settings)
    return sweep.candidates(sweep.silhouettes().exact_means())


def choose_ks(
    points: Points, settings: SelectionSettings, exact: bool = True
) -> dict[str, int]:
    """Select each cohort's best k, matching `score_candidates` if ``exact`` and estimating silhouettes otherwise.

    Exact selection does not always require exact scores. Large cohorts first use silhouette bounds, which take
    linear time. If the finest cost-effective bounds are inconclusive, progressively more rows are scored exactly,
    widest bounds first, until the best k is determined.

    Up to a few million points, it is cheaper to start with tight bounds, which only compute distances for nearby
    pairs. These resolve all but the closest ties.
    """
    pending, best_ks = KMeansSweep.fit(points, settings), {}
    counts, (min_points, max_points) = pending.points.counts, settings.tight_points
    if exact and (
        medium_cohorts := [
            cohort for cohort in counts if min_points <= counts[cohort] < max_points
        ]
    ):
        sweep = pending.only(medium_cohorts)
        best_ks |= sweep.certain_winners(sweep.silhouettes().tight_bounds())
        pending = pending.only(cohort for cohort in counts if cohort not in best_ks)
    for resolution, next_resolution in (
        pairwise([*settings.micro_clusters, math.inf]) if exact else ()
    ):
        counts = pending.points.counts
        if large_cohorts := [
            cohort
            for cohort in counts
            if counts[cohort] >= settings.points_per_micro_cluster * resolution
        ]:
            must_resolve = [
                cohort
                for cohort in large_cohorts
                if counts[cohort] < settings.points_per_micro_cluster * next_resolution
            ]
            best_ks |= _choose_ks_from_bounds(
                pending.only(large_cohorts), resolution, must_resolve
            )
            pending = pending.only(cohort for cohort in counts if cohort not in best_ks)
    return best_ks | winners(pending.candidates(pending.silhouettes().means(exact)))


def _choose_ks_from_bounds(
    sweep: KMeansSweep, num_micro_clusters: int, must_resolve: Sequence[str]
) -> dict[str, int]:
    """Select k where micro-cluster bounds are conclusive, refining ``must_resolve`` cohorts until each has a k."""
    refiner = BoundsRefiner(sweep.silhouettes(), num_micro_clusters)
    best_ks = sweep.certain_winners(refiner.means())
    for fraction in sweep.settings.closing_shares:
        if unresolved := [cohort for cohort in must_resolve if cohort not in best_ks]:
            refiner.close(unresolved, fraction)
            best_ks |= sweep.only(unresolved).certain_winners(refiner.means())
    if unresolved := [cohort for cohort in must_resolve if cohort not in best_ks]:
        refiner.close(unresolved, 1)
        best_ks |= winners(
            sweep.only(unresolved).candidates(
                {key: mean.lower for key, mean in refiner.means().items()}
            )
        )
    return best_ks


def kmeans_segments(
    space: InlierSpace,
    ks: dict[str, int],
    settings: SelectionSettings = SelectionSettings(),
) -> Segmentation:
    """Segment each cohort using K-Means with its given k. Cohorts without a k get a null segment."""
    fits = fit_kmeans(
        space.points,
        {cohort: [k] for cohort, k in ks.items()},
        settings.final_starts,
        settings.kmeans,
    )
    centres = {
        cohort: dict(enumerate(clustering.centres))
        for (cohort, _), clustering in fits.items()
    }
    return _finalise_segmentation(
        space,
        space.rows.withColumn(
            "segment", when(expr(IS_CLEAN), nearest_segment(centres))
        ),
    )


def ward_segments(
    space: InlierSpace, hierarchy: Hierarchy, k: int = DEFAULT_WARD_K
) -> Segmentation:
    """Segment a single region by cutting the Ward hierarchy of its inliers into k clusters."""
    inliers = hierarchy.cut([k]).selectExpr(
        "* EXCEPT (clusters)", "clusters[0] AS segment"
    )
    return _finalise_segmentation(
        space,
        inliers.unionByName(space.rows.where(_IS_NOT_CLEAN), allowMissingColumns=True),
    )


DENDROGRAM_SCHEMA = "merge_rank int, height double, left_size bigint, right_size bigint, cut_height double"


def dendrogram(last_merges: Sequence[Row], k: int) -> list[tuple]:
    """Return the rows of a truncated dendrogram. The cut height for k is the midpoint of the two adjacent merges."""
    cut_height = (
        (last_merges[k - 2].height + last_merges[k - 1].height) / 2
        if 2 <= k <= len(last_merges)
        else None
    )
    return [
        (rank, merge.height, merge.left_size, merge.right_size, cut_height)
        for rank, merge in enumerate(last_merges, 1)
    ]
