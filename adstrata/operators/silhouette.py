"""Silhouette scores: exact Euclidean, closed-form squared Euclidean, and linear-time Euclidean bounds or estimates.

Each variant computes a row's sum of distances to every segment and passes it to a shared scorer. Distances
are reused across labellings, so scoring five costs little more than scoring one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property, partial
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    least,
    lit,
    percentile_approx,
    sqrt,
    zeroifnull,
)

from adstrata.functions import arrays
from adstrata.functions.vectors import elementwise, map_lookup, stable_uniform
from adstrata.operators.blocks import BLOCK_ROWS, BlockStore
from adstrata.operators.cells import CellSettings, with_home_blocks
from adstrata.operators.centroids import MAX_SEGMENTS, stack_labels
from adstrata.operators.joins import prepare_lookup
from adstrata.operators.micro_clusters import (
    MAX_MEMBERS,
    MICRO_CLUSTERS,
    MicroClusters,
    build_micro_clusters,
)
from adstrata.runtime import (
    collect_bounded,
    run_in_parallel,
    get_task_slots,
    write_aside,
)

STRIP_ROWS = 512
GROUPS_PER_BLOCK = 256
TIGHT_CELLS = CellSettings(
    cell_points=256, max_cells=MICRO_CLUSTERS, block_points=BLOCK_ROWS // 4
)
TIGHT_TOLERANCE = 0.01
SAMPLE_ROWS = 4_096
# Samples are sent to every task, so cohorts are estimated in batches of about this many sampled rows.
MAX_SAMPLED_ROWS = 250_000
# Segment summaries are also sent to every task, so they are only computed if they cannot exceed this many parts.
MAX_OUTLINE_PARTS = 10_000
# Relative margin required to prune a segment, well above floating-point rounding error.
_PRUNING_MARGIN = 1e-5

# A segment key is a (labelling, segment number) pair. SegmentSizes holds row counts by cohort and segment key.
SegmentKey = tuple[str, int]
SegmentSizes = Mapping[str, Mapping[SegmentKey, int]]
MeanScores = dict[tuple[str, str], float | None]

_BASE_SCORE_SCHEMA = (
    "cohort string, id string, weight double, labelling string, segment int"
)
_SCORES_SCHEMA = f"{_BASE_SCORE_SCHEMA}, own_distance double, other_distance double, silhouette double"
_SCORE_BOUNDS_SCHEMA = f"{_BASE_SCORE_SCHEMA}, lower double, upper double"


class Estimate(NamedTuple):
    """An estimated mean and its standard error."""

    mean: float | None
    error: float


class Bounds(NamedTuple):
    """Lower and upper bounds on a mean; ``None`` if the mean is undefined."""

    lower: float | None
    upper: float | None


class _PartSummary(NamedTuple):
    """Total weight, centroid and mean squared norm of a subset of one segment's rows."""

    weight: float
    centre: list[float]
    energy: float


# Part summaries covering each segment's rows, by cohort and in segment key order.
_SegmentSummaries = Mapping[str, Sequence[Sequence[_PartSummary]]]


class Silhouettes:
    """Scores rows with ``cohort``, ``id``, ``vec``, one integer column per labelling and an optional ``weight``."""

    def __init__(
        self,
        rows: DataFrame,
        labellings: Sequence[str],
        sizes: SegmentSizes,
        width: int,
    ):
        weight = "weight" if "weight" in rows.columns else "1L AS weight"
        self.described = ["cohort", "id", "weight", *labellings]
        self.rows = rows.where(col("cohort").isin(list(sizes))).selectExpr(
            "cohort", "id", weight, *labellings, "vec"
        )
        self.labellings = list(labellings)
        self.sizes = sizes
        self.width = width
        self.counts = {
            cohort: sum(segments.values()) / len(labellings)
            for cohort, segments in sizes.items()
        }

    @classmethod
    def of(cls, rows: DataFrame, labellings: Sequence[str], width: int) -> Silhouettes:
        """Create an instance from unweighted rows, computing their segment sizes."""
        counts_df = (
            stack_labels(rows, labellings, "cohort")
            .groupBy("cohort", "labelling", "segment")
            .count()
        )
        sizes = {}
        for cohort, name, segment_id, size in sorted(
            collect_bounded(counts_df, MAX_SEGMENTS, "segments")
        ):
            sizes.setdefault(cohort, {})[name, segment_id] = size
        return cls(rows, labellings, sizes, width)

    def exact_scores(self, block_rows: int = BLOCK_ROWS) -> DataFrame:
        """Compute each row's Euclidean ``own_distance``, ``other_distance`` and ``silhouette`` per labelling.

        Pairwise distances take quadratic time; use `bounds` or `estimates` for very large inputs. Each vector is
        shuffled once, into its stored block. Each task scores its own rows by streaming over all blocks, so the
        distance sums need no shuffle.

        With a single labelling, segments that provably are not a row's nearest other segment are pruned. Multiple
        labellings have different nearest segments, so they share all distances instead.
        """
        blocks = BlockStore.store(self.rows, self.counts, self.labellings, block_rows)
        segment_counts = [len(segments) for segments in self.sizes.values()]
        can_prune = len(self.labellings) == 1 and any(
            count > 2 for count in segment_counts
        )
        if can_prune and sum(segment_counts) * self.width <= MAX_OUTLINE_PARTS:
            score_fn = partial(_score_with_pruning, self.sizes, self._outlines())
        else:
            score_fn = partial(_score_exactly, self.sizes)
        return blocks.sweep(self.rows.sparkSession, blocks, score_fn, _SCORES_SCHEMA)

    def bounded_scores(self, groups: int = MICRO_CLUSTERS) -> DataFrame:
        """Compute guaranteed ``lower`` and ``upper`` bounds on each row's Euclidean silhouette per labelling.

        Uses only the summaries of about ``groups`` micro-clusters per cohort; more of them give tighter bounds.
        """
        spark = self.rows.sparkSession

        def store_summaries() -> BlockStore:
            expected = {
                cohort: min(count, groups + count / MAX_MEMBERS)
                for cohort, count in self.counts.items()
            }
            summaries = build_micro_clusters(
                self.rows, self.counts, self.labellings, groups
            )
            return BlockStore.store(summaries, expected, ["id"], GROUPS_PER_BLOCK)

        rows, summaries = run_in_parallel(
            spark, lambda: BlockStore.store(self.rows, self.counts), store_summaries
        )
        return rows.sweep(
            spark,
            summaries,
            partial(_score_coarse_bounds, self.sizes),
            _SCORE_BOUNDS_SCHEMA,
        )

    def tight_scores(
        self, tolerance: float = TIGHT_TOLERANCE, cells: CellSettings = TIGHT_CELLS
    ) -> DataFrame:
        """Compute bounds like `bounded_scores`, with each mean distance accurate to a relative ``tolerance``.

        Exact distances to a micro-cluster's members are computed only when the bounds from its summary exceed the
        tolerance, which mostly happens for the few micro-clusters near the row.
        """
        assigned_df = with_home_blocks(self.rows, self.counts, cells)
        blocks = BlockStore.store(
            assigned_df, self.counts, ["home", *self.labellings], key="home"
        )
        score_fn = partial(_score_tight_bounds, self.sizes, tolerance)
        return blocks.sweep(
            self.rows.sparkSession, blocks, score_fn, _SCORE_BOUNDS_SCHEMA
        )

    def squared_scores(self) -> DataFrame:
        """Compute each row's exact squared Euclidean silhouette in two linear passes."""
        return self._scores(self._moment_sums(self.rows, root=False))

    def exact_means(self) -> MeanScores:
        """Return the mean Euclidean silhouette by cohort and labelling."""
        return _mean_scores(self.exact_scores()) if self.sizes else {}

    def bounds(self, groups: int = MICRO_CLUSTERS) -> dict[tuple[str, str], Bounds]:
        """Average `bounded_scores` by cohort and labelling to get guaranteed bounds on the exact mean."""
        return _mean_bounds(self.bounded_scores(groups)) if self.sizes else {}

    def tight_bounds(self) -> dict[tuple[str, str], Bounds]:
        """Return bounds like `bounds`, computed from `tight_scores`."""
        return _mean_bounds(self.tight_scores()) if self.sizes else {}

    def estimates(
        self, sample_rows: int = SAMPLE_ROWS, seed: int = 7
    ) -> dict[tuple[str, str], Estimate]:
        """Estimate the mean Euclidean silhouette by cohort and labelling in linear time, to within a few thousandths.

        Every row gets a proxy score from its root mean squared distances. About ``sample_rows`` rows per cohort
        are also scored exactly, against all rows, to correct the proxy's bias (a difference estimator).
        """
        results = {}
        for batch in batched(
            self.sizes.items(), max(1, MAX_SAMPLED_ROWS // sample_rows)
        ):
            results |= Silhouettes(
                self.rows, self.labellings, dict(batch), self.width
            )._estimates(sample_rows, seed)
        return results

    def _estimates(
        self, sample_rows: int, seed: int
    ) -> dict[tuple[str, str], Estimate]:
        sample_prob = least(
            lit(1.0),
            col("weight") * sample_rows / map_lookup(self.counts, "cohort", "double"),
        )
        sample = self.rows.where(stable_uniform("id", seed) < sample_prob).toArrow()
        sums = self._spread_over_cores().mapInArrow(
            partial(_sample_sums, self.sizes, sample), self._sums_schema()
        )
        join_keys = ["cohort", "labelling", "id"]
        exact_df = self._scores(self._added_up(sums)).selectExpr(
            *join_keys, "silhouette AS exact"
        )
        proxy_df = self._scores(self._moment_sums(self.rows, root=True))
        correction = zeroifnull(
            col("weight") / sample_prob * (col("exact") - col("silhouette"))
        )
        stats_df = (
            proxy_df.join(
                prepare_lookup(exact_df, len(sample) * len(self.labellings)),
                join_keys,
                "left",
            )
            .groupBy("cohort", "labelling")
            .agg(
                F.sum(col("weight") * col("silhouette") + correction) / F.sum("weight"),
                sqrt(F.sum((1 - sample_prob) * correction**2)) / F.sum("weight"),
            )
        )
        return {
            (cohort, name): Estimate(_clip_score(mean), error)
            for cohort, name, mean, error in stats_df.collect()
        }

    def estimated_means(self, sample_rows: int = SAMPLE_ROWS) -> MeanScores:
        """Return the means from `estimates`, without their standard errors."""
        return {
            key: estimate.mean for key, estimate in self.estimates(sample_rows).items()
        }

    def means(self, exact: bool = True) -> MeanScores:
        """Return `exact_means` if ``exact`` is set, otherwise `estimated_means`."""
        return self.exact_means() if exact else self.estimated_means()

    def _spread_over_cores(self) -> DataFrame:
        task_slots = get_task_slots(self.rows)
        return self.rows.repartition(
            max(task_slots, int(sum(self.counts.values()) // BLOCK_ROWS)), "id"
        )

    def _sums_schema(self) -> str:
        return f"{self.rows.drop('vec').schema.toDDL()}, sums array<double>"

    def _added_up(self, parts: DataFrame) -> DataFrame:
        max_segments = max(map(len, self.sizes.values()), default=1)
        return parts.groupBy(*self.described).agg(
            elementwise("sum(get(sums, {i}))", max_segments).alias("sums")
        )

    def _moments(self) -> list[Column]:
        """Return aggregate expressions for a group's centroid and mean squared norm."""
        squared_norm = " + ".join(f"vec[{i}] * vec[{i}]" for i in range(self.width))
        return [
            elementwise("sum(weight * vec[{i}]) / sum(weight)", self.width),
            expr(f"sum(weight * ({squared_norm})) / sum(weight)"),
        ]

    def _outlines(self) -> _SegmentSummaries:
        """Summarise each segment, split by argmax feature. Any split gives valid bounds; this one needs no fitting."""
        parts_df = (
            stack_labels(self.rows, self.labellings, "cohort", "weight", "vec")
            .groupBy(
                "cohort",
                "labelling",
                "segment",
                expr("array_position(vec, array_max(vec))"),
            )
            .agg(F.sum("weight"), *self._moments())
        )
        summaries = defaultdict(list)
        for cohort, name, segment_id, _, *stats in collect_bounded(
            parts_df, MAX_OUTLINE_PARTS, "parts of segments"
        ):
            summaries[cohort, name, segment_id].append(_PartSummary(*stats))
        return {
            cohort: [summaries[cohort, *key] for key in keys]
            for cohort, keys in self.sizes.items()
        }

    def _moment_sums(self, rows: DataFrame, root: bool) -> DataFrame:
        """Compute sums of squared distances (RMS distances if ``root``) from each segment's first two moments."""
        moments = (
            stack_labels(rows, self.labellings, "cohort", "weight", "vec")
            .groupBy("cohort", "labelling", "segment")
            .agg(*self._moments())
        )
        by_segment = {
            tuple(row[:3]): [*row[3], row[4]]
            for row in collect_bounded(moments, MAX_SEGMENTS, "segments")
        }
        by_cohort = {
            cohort: np.array([by_segment[cohort, *key] for key in keys])
            for cohort, keys in self.sizes.items()
        }
        return rows.mapInArrow(
            partial(_closed_form_sums, self.sizes, by_cohort, root), self._sums_schema()
        )

    def _scores(self, sums_df: DataFrame) -> DataFrame:
        """Compute scores from ``sums``, a row's total distance to each segment in its cohort."""
        return sums_df.mapInArrow(partial(_score_rows, self.sizes), _SCORES_SCHEMA)


class BoundsRefiner:
    """Tightens per-row silhouette bounds by computing exact scores for the rows with the widest bounds.

    No row is scored twice, so full refinement costs about as much as `Silhouettes.exact_scores`.
    """

    def __init__(self, silhouettes: Silhouettes, groups: int = MICRO_CLUSTERS):
        self.silhouettes = silhouettes
        self.scores = write_aside(silhouettes.bounded_scores(groups))

    def means(self) -> dict[tuple[str, str], Bounds]:
        """Return the current bounds on the mean by cohort and labelling."""
        return _mean_bounds(self.scores)

    def close(self, cohorts: Sequence[str], fraction: float) -> None:
        """Score about ``fraction`` of the given cohorts' unresolved rows exactly (all if 1), and drop other cohorts."""
        scorer = self.silhouettes
        join_keys = ["cohort", "id"]
        scores = self.scores.where(col("cohort").isin(list(cohorts)))
        gaps_df = (
            scores.groupBy(*join_keys)
            .agg(expr("sum(weight * (upper - lower)) AS doubt"))
            .where("doubt > 0")
        )
        stats = (
            gaps_df.groupBy("cohort")
            .agg(F.count("*"), percentile_approx("doubt", 1.0 - fraction))
            .collect()
        )
        if fraction < 1 and stats:
            gaps_df = gaps_df.where(
                col("doubt")
                >= map_lookup(
                    {name: cutoff for name, _, cutoff in stats}, "cohort", "double"
                )
            )
        selected_keys = write_aside(gaps_df.select(*join_keys))
        if stats:
            counts = {name: fraction * count for name, count, _ in stats}
            blocks = BlockStore.store(
                scorer.rows.join(selected_keys, join_keys, "left_semi"), counts
            )
            exact_df = blocks.sweep(
                scores.sparkSession,
                self._all_rows,
                partial(_score_exactly, scorer.sizes),
                _SCORES_SCHEMA,
            )
            refined_df = exact_df.withColumns(
                dict.fromkeys(Bounds._fields, col("silhouette"))
            ).select(scores.columns)
            scores = write_aside(
                scores.join(selected_keys, join_keys, "left_anti").unionByName(
                    refined_df
                )
            )
        self.scores = scores

    @cached_property
    def _all_rows(self) -> BlockStore:
        return BlockStore.store(
            self.silhouettes.rows, self.silhouettes.counts, self.silhouettes.labellings
        )


def _clip_score(mean: float | None) -> float | None:
    return mean and max(-1.0, min(1.0, mean))


def _weighted_mean(column: str) -> Column:
    return expr(f"sum(weight * {column}) / sum(weight)")


def _mean_scores(scores: DataFrame) -> MeanScores:
    means = scores.groupBy("cohort", "labelling").agg(_weighted_mean("silhouette"))
    return {(cohort, name): _clip_score(mean) for cohort, name, mean in means.collect()}


def _mean_bounds(scores: DataFrame) -> dict[tuple[str, str], Bounds]:
    means = scores.groupBy("cohort", "labelling").agg(
        *map(_weighted_mean, Bounds._fields)
    )
    return {
        (cohort, name): Bounds(*map(_clip_score, bounds))
        for cohort, name, *bounds in means.collect()
    }


def _score_rows(
    sizes: SegmentSizes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for cohort, rows in arrays.split_batch_by(batch, "cohort"):
            for labelling in dict.fromkeys(name for name, _ in sizes[cohort]):
                if len(labelled := rows.filter(rows[labelling].is_valid())):
                    yield _score_labelling(labelled, labelling, sizes[cohort])


def _score_labelling(
    rows: pa.RecordBatch, labelling: str, sizes: Mapping[SegmentKey, int]
) -> pa.RecordBatch:
    """Score one labelling: null if there is no other segment, 0 for a singleton or if both distances are 0."""
    segments = [
        (i, segment_id, sizes[name, segment_id])
        for i, (name, segment_id) in enumerate(sizes)
        if name == labelling
    ]
    indices, segment_ids, counts = np.array(segments).T
    sums = arrays.to_matrix(rows["sums"])[:, indices]
    is_own = rows[labelling].to_numpy()[:, None] == segment_ids
    peer_counts = is_own @ counts - 1
    own_dist = sums[is_own] / peer_counts.clip(1)
    other_dist = np.where(is_own, np.inf, sums / counts).min(axis=1)
    is_only_segment = np.isinf(other_dist)
    is_defined = (peer_counts > 0) & ~is_only_segment & (own_dist + other_dist > 0)
    score = np.divide(
        other_dist - own_dist,
        np.maximum(own_dist, other_dist),
        out=np.zeros(len(rows)),
        where=is_defined,
    )
    return pa.record_batch(
        {
            "cohort": rows["cohort"],
            "id": rows["id"],
            "weight": rows["weight"].cast("double"),
            "labelling": pa.repeat(labelling, len(rows)),
            "segment": rows[labelling].cast("int32"),
            "own_distance": pa.array(own_dist, mask=peer_counts == 0),
            "other_distance": pa.array(other_dist, mask=is_only_segment),
            "silhouette": pa.array(score, mask=is_only_segment),
        }
    )


def _memberships(
    rows: pa.RecordBatch, segment_keys: Sequence[SegmentKey]
) -> np.ndarray:
    """Return a boolean membership matrix of shape (rows, segments)."""
    labels = {
        name: rows[name].to_numpy(zero_copy_only=False) for name in dict(segment_keys)
    }
    return np.column_stack(
        [labels[name] == segment_id for name, segment_id in segment_keys]
    )


def _distance_sums(
    vectors: np.ndarray, others: pa.RecordBatch, segment_keys: Sequence[SegmentKey]
) -> np.ndarray:
    """Sum each vector's weighted distances to ``others`` by segment.

    ``others`` is sorted by label and processed in chunks with identical labels, so each distance is summed only
    once regardless of the number of labellings.
    """
    other_vectors = arrays.to_matrix(others["vec"])
    weights = others["weight"].to_numpy().astype(float)
    is_member = _memberships(others, segment_keys)
    sums = np.zeros((len(segment_keys), len(vectors)))
    boundaries = np.flatnonzero((is_member[1:] != is_member[:-1]).any(axis=1)) + 1
    for start, stop in pairwise(
        np.union1d(boundaries, [*range(0, len(others), STRIP_ROWS), len(others)])
    ):
        sums[is_member[start]] += _distance_totals(
            vectors, other_vectors[start:stop], weights[start:stop]
        )
    return sums.T


def _distance_totals(
    vectors: np.ndarray, others: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    zeros = np.zeros(len(others))
    totals = np.empty(len(vectors))
    for rows, squared_dists in arrays.squared_distance_chunks(vectors, others):
        totals[rows] = (
            np.sqrt(
                np.maximum(squared_dists, zeros, out=squared_dists), out=squared_dists
            )
            @ weights
        )
    return totals


def _with_sums(rows: pa.RecordBatch, sums: np.ndarray) -> pa.RecordBatch:
    return rows.drop_columns("vec").append_column("sums", arrays.to_vector_column(sums))


def _score_exactly(
    sizes: SegmentSizes, rows: pa.RecordBatch, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vectors = arrays.to_matrix(rows["vec"])
    segment_keys = list(sizes[rows["cohort"][0].as_py()])
    return _score_rows(
        sizes,
        [
            _with_sums(
                rows,
                sum(_distance_sums(vectors, block, segment_keys) for block in blocks),
            )
        ],
    )


def _score_with_pruning(
    sizes: SegmentSizes,
    outlines: _SegmentSummaries,
    rows: pa.RecordBatch,
    blocks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Like `_score_exactly`, for blocks sorted by their only labelling. Pruned segments get an infinite distance."""
    cohort = rows["cohort"][0].as_py()
    vectors = arrays.to_matrix(rows["vec"])
    segment_keys = list(sizes[cohort])
    is_pruned = _prunable_segments(
        vectors,
        _memberships(rows, segment_keys),
        outlines[cohort],
        list(sizes[cohort].values()),
    )
    sums = np.where(is_pruned, np.inf, 0.0)
    for block in blocks:
        for i, is_member in enumerate(_memberships(block, segment_keys).T):
            candidates = np.flatnonzero(~is_pruned[:, i])
            members = block.slice(is_member.argmax(), is_member.sum())
            if len(candidates) and len(members):
                sums[candidates, i] += _distance_sums(
                    vectors[candidates], members, [segment_keys[i]]
                )[:, 0]
    return _score_rows(sizes, [_with_sums(rows, sums)])


def _prunable_segments(
    vectors: np.ndarray,
    is_own: np.ndarray,
    summaries: Sequence[Sequence[_PartSummary]],
    sizes: Sequence[int],
) -> np.ndarray:
    """Return a mask of the segments that cannot be a vector's nearest other segment. Its own is never pruned.

    The mean distance to a part's rows is at least the distance to their centroid, and at most the root mean
    squared distance (both by Jensen's inequality). A NaN bound prunes nothing.
    """
    squared_norms = arrays.squared_norms(vectors)
    lower, upper = np.zeros((2, *is_own.shape))
    for i, parts in enumerate(summaries):
        for weight, centroid, mean_squared_norm in parts:
            common_term = squared_norms - 2 * (vectors @ centroid)
            lower[:, i] += weight * np.sqrt(
                (common_term + np.dot(centroid, centroid)).clip(0)
            )
            upper[:, i] += weight * np.sqrt((common_term + mean_squared_norm).clip(0))
    min_upper = np.where(is_own, np.inf, upper / sizes).min(axis=1)
    threshold = min_upper + _PRUNING_MARGIN * (min_upper + np.sqrt(squared_norms))
    return ~is_own & (lower / sizes > threshold[:, None])


def _score_coarse_bounds(
    sizes: SegmentSizes, rows: pa.RecordBatch, summaries: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vectors = arrays.to_matrix(rows["vec"])
    segment_keys = list(sizes[rows["cohort"][0].as_py()])
    lower_sums, upper_sums = np.zeros((2, len(rows), len(segment_keys)))
    for groups in summaries:
        weights = (
            _memberships(groups, segment_keys) * groups["weight"].to_numpy()[:, None]
        )
        for chunk, lower, upper in MicroClusters.of_rows(groups).mean_distance_bounds(
            vectors
        ):
            lower_sums[chunk] += lower @ weights
            upper_sums[chunk] += upper @ weights
    return _score_from_distance_bounds(sizes, rows, lower_sums, upper_sums)


def _score_tight_bounds(
    sizes: SegmentSizes,
    tolerance: float,
    rows: pa.RecordBatch,
    blocks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute score bounds, treating consecutive block rows with the same ``home`` and labels as a micro-cluster."""
    vectors = arrays.to_matrix(rows["vec"])
    segment_keys = list(sizes[rows["cohort"][0].as_py()])
    sums = np.zeros((2, len(rows), len(segment_keys)))
    for block in blocks:
        block_vectors, weights = arrays.to_matrix(block["vec"]), block[
            "weight"
        ].to_numpy().astype(float)
        is_member, home_ids = (
            _memberships(block, segment_keys),
            block["home"].to_numpy(),
        )
        boundaries = (
            np.flatnonzero(
                (is_member[1:] != is_member[:-1]).any(axis=1)
                | (home_ids[1:] != home_ids[:-1])
            )
            + 1
        )
        for runs in batched(pairwise([0, *boundaries, len(block)]), GROUPS_PER_BLOCK):
            groups = [
                (block_vectors[start:stop], weights[start:stop]) for start, stop in runs
            ]
            segment_weights = np.array(
                [is_member[start] * weights[start:stop].sum() for start, stop in runs]
            )
            sums += _tight_distance_bounds(vectors, groups, tolerance) @ segment_weights
    return _score_from_distance_bounds(sizes, rows, *sums)


def _tight_distance_bounds(
    vectors: np.ndarray,
    groups: Sequence[tuple[np.ndarray, np.ndarray]],
    tolerance: float,
) -> np.ndarray:
    """Return lower and upper bounds on the mean distance from each vector to each group of weighted members."""
    summaries = MicroClusters(
        *map(
            np.concatenate, zip(*(MicroClusters.of_members(*group) for group in groups))
        )
    )
    bounds = np.empty((2, len(vectors), len(groups)))
    exceeds_tolerance = np.empty((len(groups), len(vectors)), bool)
    for chunk, lower, upper in summaries.mean_distance_bounds(vectors):
        bounds[0, chunk], bounds[1, chunk], exceeds_tolerance[:, chunk] = (
            lower,
            upper,
            (lower < (1 - tolerance) * upper).T,
        )
    for i, (members, weights) in enumerate(groups):
        if len(to_refine := np.flatnonzero(exceeds_tolerance[i])):
            bounds[:, to_refine, i] = (
                _distance_totals(vectors[to_refine], members, weights) / weights.sum()
            )
    return bounds


def _score_from_distance_bounds(
    sizes: SegmentSizes,
    rows: pa.RecordBatch,
    lower_sums: np.ndarray,
    upper_sums: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Bound each score: lowest with the maximum own-segment distance and minimum other distances, and vice versa."""
    is_own = _memberships(rows, list(sizes[rows["cohort"][0].as_py()]))
    extremes = (
        np.where(is_own, upper_sums, lower_sums),
        np.where(is_own, lower_sums, upper_sums),
    )
    for lower, upper in zip(
        *(_score_rows(sizes, [_with_sums(rows, sums)]) for sums in extremes)
    ):
        base_batch = lower.drop_columns(
            ["own_distance", "other_distance", "silhouette"]
        )
        yield base_batch.append_column("lower", lower["silhouette"]).append_column(
            "upper", upper["silhouette"]
        )


def _sample_sums(
    sizes: SegmentSizes, sample: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the distances from each sampled row to the rows of one partition."""
    samples = dict(
        part
        for batch in sample.combine_chunks().to_batches()
        for part in arrays.split_batch_by(batch, "cohort")
    )
    sums = {}
    for batch in batches:
        for cohort, rows in arrays.split_batch_by(batch, "cohort"):
            vectors, segment_keys = arrays.to_matrix(samples[cohort]["vec"]), list(
                sizes[cohort]
            )
            sorted_rows = rows.sort_by(
                [(name, "ascending") for name in dict(segment_keys)]
            )
            sums[cohort] = sums.get(cohort, 0) + _distance_sums(
                vectors, sorted_rows, segment_keys
            )
    for cohort, total in sums.items():
        yield _with_sums(samples[cohort], total)


def _closed_form_sums(
    sizes: SegmentSizes,
    moments: Mapping[str, np.ndarray],
    root: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute distance sums using: mean squared distance = squared distance to the centroid + segment variance."""
    for batch in batches:
        for cohort, rows in arrays.split_batch_by(batch, "cohort"):
            vectors, centroids, mean_squared_norms = (
                arrays.to_matrix(rows["vec"]),
                moments[cohort][:, :-1],
                moments[cohort][:, -1],
            )
            means = np.column_stack(
                [arrays.squared_norms(vectors - centroid) for centroid in centroids]
            )
            means += mean_squared_norms - arrays.squared_norms(centroids)
            means[means < 1e-13 * mean_squared_norms] = 0
            yield _with_sums(
                rows, (np.sqrt(means) if root else means) * list(sizes[cohort].values())
            )
