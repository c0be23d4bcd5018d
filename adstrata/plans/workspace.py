"""Intermediate results shared by the K-Means and Ward phases of a run."""

from __future__ import annotations

from functools import cache, cached_property, partial
from typing import NamedTuple

from adstrata.operators import segmentation
from adstrata.operators.points import DEFAULT_COHORT
from adstrata.operators.segmentation import (
    Candidate,
    InlierSpace,
    Segmentation,
    KMeansSweep,
)
from adstrata.operators.silhouette import MeanScores
from adstrata.operators.ward import Hierarchy
from adstrata.plans.settings import RunSettings
from adstrata.runtime import run_in_parallel


class ScoredSegmentation(NamedTuple):
    """A segmentation and its mean silhouette score, if available."""

    segmentation: Segmentation
    silhouette: float | None


class Workspace:
    """The scaled advertiser features, Ward hierarchy and silhouette scores of a run.

    Exact silhouettes require a pass over all advertiser pairs, but one pass can score any number of labellings. So
    k is first selected from approximate scores, both methods are fitted at that k, and a single pass scores them
    together with all candidates. A second pass runs only if the exact scores select a different k.
    """

    def __init__(
        self, space: InlierSpace, settings: RunSettings, with_ward: bool = False
    ):
        """Set ``with_ward`` if the Ward phase will reuse this workspace after the K-Means phase."""
        self.space = space
        self.settings = settings
        self.with_ward = with_ward
        self._ward_at = cache(
            lambda k: segmentation.ward_segments(space, self.hierarchy, k)
        )
        self._ward_silhouettes: dict[int, float | None] = {}

    @cached_property
    def hierarchy(self) -> Hierarchy:
        """The Ward hierarchy of the non-outliers."""
        points = self.space.points
        settings = self.settings
        return (
            Hierarchy.build(points, settings.density.cells)
            if settings.exact
            else Hierarchy.approximate(points)
        )

    def kmeans(self) -> tuple[ScoredSegmentation, list[Candidate]]:
        """Return the K-Means result at the best k and the scored candidates (empty if too few advertisers)."""
        (sweep, estimated_ks), _ = run_in_parallel(
            self.space.rows.sparkSession,
            self._guess_k,
            lambda: self.with_ward and self.hierarchy,
        )
        result, scores = self._finish_at(estimated_ks, sweep)
        candidates = sweep.candidates(scores)
        if (best_ks := segmentation.winners(candidates)) != estimated_ks:
            result, scores = self._finish_at(best_ks, sweep)
        return ScoredSegmentation(
            result, scores.get((DEFAULT_COHORT, "kmeans"))
        ), candidates.get(DEFAULT_COHORT, [])

    def ward(self, k: int) -> ScoredSegmentation:
        """Return the Ward segmentation with ``k`` clusters."""
        return ScoredSegmentation(self._ward_at(k), self._ward_silhouettes.get(k))

    def _guess_k(self) -> tuple[KMeansSweep, dict[str, int]]:
        sweep = KMeansSweep.fit(self.space.points, self.settings.selection)
        return sweep, segmentation.winners(
            sweep.candidates(sweep.silhouettes().estimated_means())
        )

    def _finish_at(
        self, k_by_cohort: dict[str, int], sweep: KMeansSweep
    ) -> tuple[Segmentation, MeanScores]:
        methods = {
            "kmeans": partial(
                segmentation.kmeans_segments,
                self.space,
                k_by_cohort,
                self.settings.selection,
            )
        }
        ward_k = self.settings.ward_k or k_by_cohort.get(DEFAULT_COHORT, 0)
        if self.with_ward and 2 <= ward_k < sweep.points.total:
            methods["ward"] = partial(self._ward_at, ward_k)
        segmentations = dict(
            zip(
                methods,
                run_in_parallel(self.space.rows.sparkSession, *methods.values()),
            )
        )
        scores = sweep.silhouettes(**segmentations).means(self.settings.exact)
        self._ward_silhouettes[ward_k] = scores.get((DEFAULT_COHORT, "ward"))
        return segmentations["kmeans"], scores
