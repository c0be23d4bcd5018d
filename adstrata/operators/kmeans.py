"""Multi-start K-Means that fits several values of k and many cohorts in shared passes over the data.

MLlib would need one job sequence per cohort, k and initialization: 80 for a single region. Here a bounded coreset
is used only to initialize each run's centres. Lloyd's algorithm then iterates over all points until no assignment
changes. Each pass advances all unconverged runs and shuffles only per-cluster sums.

The slowest run takes a hundred passes or more. To keep that cheap, points are packed into matrices once, passes
skip most converged cohorts, and a small cohort runs all its iterations in a single task.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from adstrata.functions import arrays
from adstrata.functions.vectors import elementwise, map_lookup
from adstrata.operators.points import Points
from adstrata.runtime import materialize, get_task_slots

log = logging.getLogger(__name__)

EXTRA_CENTRES = 3
PACK_POINTS = 1_024
POINTS_PER_TASK = 262_144
LANES_PER_TASK = 4
# Collect up to this many partial sums per pass directly to the driver; above that, aggregate with a shuffle first.
MAX_PARTIAL_SUMS = 20_000

_SHIFT_TOLERANCE = 1e-22
_INERTIA_TOLERANCE = 1e-10
# A squared error below this fraction of the squared norms it is derived from suffers catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-3
_PACKS_SCHEMA = "cohort string, pack binary"
_SUMS_SCHEMA = "start bigint, cluster bigint, sums array<double>, worst array<double>"


@dataclass(frozen=True)
class KMeansSettings:
    """The random seed, the coreset size used for initialization, and the maximum number of passes per run.

    A cohort of at most ``block_points`` points is fitted in a single task. This affects performance, not results.
    """

    seed: int = 42
    coreset_points: int = 8_192
    max_passes: int = 300
    block_points: int = 131_072


class Clustering(NamedTuple):
    """A K-Means result. Rows are assigned to their nearest centre; ``inertia`` is measured from the cluster means."""

    centres: np.ndarray
    sizes: list[int]
    inertia: float


class KMeansRun(NamedTuple):
    """The state of one run for a cohort and k: its latest clustering and its next centres (None once converged)."""

    goal: tuple[str, int]
    centres: np.ndarray | None
    partition: Clustering | None = None


def fit_kmeans(
    points: Points,
    ks: Mapping[str, Sequence[int]],
    starts: int,
    settings: KMeansSettings = KMeansSettings(),
) -> dict[tuple[str, int], Clustering]:
    """Return the lowest-inertia clustering out of ``starts`` runs, for each cohort and each of its ``ks``.

    A cohort with fewer than k distinct points gets one cluster per point.
    """
    points = points.only(ks)
    runs = (
        _run_to_convergence(points, seed_starts(points, ks, starts, settings), settings)
        if ks
        else []
    )
    if any(run.centres is not None for run in runs):
        log.warning(
            "some K-Means starts have not settled in %d passes", settings.max_passes
        )

    # Treat inertias that differ only by rounding error as tied, and keep the earliest run.
    best = {}
    for key, _, clustering in runs:
        if (
            key not in best
            or clustering.inertia * (1 + _INERTIA_TOLERANCE) < best[key].inertia
        ):
            best[key] = clustering
    return best


def _lloyd_step(
    start: KMeansRun, sums: np.ndarray, farthest_point: np.ndarray
) -> KMeansRun:
    """Run one Lloyd iteration. An empty cluster is relocated to the point farthest from its assigned centre."""
    sizes, sq_errors = sums[:, -2:].T
    non_empty, means = sizes > 0, start.centres.copy()
    means[non_empty] = sums[non_empty, :-2] / sizes[non_empty, None]
    inertia = max(
        0.0,
        float(sq_errors.sum() - sizes @ arrays.squared_norms(means - start.centres)),
    )
    if not non_empty.all() and inertia > _SHIFT_TOLERANCE:
        means[non_empty.argmin()] = farthest_point
    has_moved = arrays.squared_norms(means - start.centres).max() > _SHIFT_TOLERANCE
    clustering = Clustering(
        start.centres[non_empty], [round(size) for size in sizes[non_empty]], inertia
    )
    return KMeansRun(start.goal, means if has_moved else None, clustering)


def _kmeans_plus_plus(
    vectors: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Pick centres with greedy k-means++: sample candidates by squared distance and keep the lowest-inertia one."""
    sq_norms = arrays.squared_norms(vectors)
    min_sq_dists = np.inf
    sampling_weights = weights
    centre_indices = []
    while len(centre_indices) < k and sampling_weights.any():
        cdf = sampling_weights.cumsum()
        candidates = cdf.searchsorted(
            rng.random(2 + int(np.log(k)) if centre_indices else 1) * cdf[-1], "right"
        )
        sq_dists = np.minimum(
            sq_norms + sq_norms[candidates, None] - 2 * vectors[candidates] @ vectors.T,
            min_sq_dists,
        )
        best = (sq_dists @ weights).astype(np.float32).argmin()
        centre_indices.append(candidates[best])
        min_sq_dists = np.where(sq_dists[best] > 1e-13 * sq_norms, sq_dists[best], 0)
        sampling_weights = weights * min_sq_dists
    return vectors[centre_indices]


def _merge_extra_centres(
    vectors: np.ndarray, weights: np.ndarray, centres: np.ndarray, k: int
) -> np.ndarray:
    """Reduce the centres to k by repeatedly merging the pair of clusters that increases inertia the least."""
    moments = np.column_stack([vectors, np.ones(len(vectors))]) * weights[:, None]
    sums = arrays.group_sums(
        moments, arrays.nearest_rows(vectors, centres), len(centres)
    )
    sums = sums[sums[:, -1] > 0]
    while len(sums) > k:
        means = sums[:, :-1] / sums[:, -1:]
        inverse_sizes = 1 / sums[:, -1]
        merge_costs = np.square(means[:, None] - means).sum(axis=2) / np.add.outer(
            inverse_sizes, inverse_sizes
        )
        np.fill_diagonal(merge_costs, np.inf)
        target, source = np.unravel_index(
            merge_costs.round(9).argmin(), merge_costs.shape
        )
        sums[target] += sums[source]
        sums = np.delete(sums, source, axis=0)
    return sums[:, :-1] / sums[:, -1:]


def _init_centres(
    vectors: np.ndarray,
    weights: np.ndarray,
    k: int,
    init_idx: int,
    settings: KMeansSettings,
) -> np.ndarray:
    """Compute a run's initial centres. Odd-numbered runs oversample centres to avoid k-means++ local optima."""
    rng = np.random.default_rng([settings.seed, k, init_idx])
    seeds = _kmeans_plus_plus(
        vectors, weights, k * EXTRA_CENTRES if init_idx % 2 else k, rng
    )
    return arrays.run_lloyd(
        vectors,
        weights,
        _merge_extra_centres(vectors, weights, seeds, k),
        settings.max_passes,
    )


def seed_starts(
    points: Points,
    ks: Mapping[str, Sequence[int]],
    starts: int,
    settings: KMeansSettings,
) -> list[KMeansRun]:
    """Initialize each run from its cohort's coreset, deduplicating runs with the same initial centres."""
    task_slots = get_task_slots(points.frame)
    num_shards = min(
        starts, task_slots, math.ceil(LANES_PER_TASK * task_slots / len(ks))
    )

    def init_shard(shard: pa.Table) -> pa.Table:
        cohort = shard["cohort"][0].as_py()
        offset = shard["lane"][0].as_py() % num_shards
        shard = shard.sort_by("id")
        vectors = arrays.to_matrix(shard["vec"])
        weights = shard["weight"].to_numpy()
        records = [
            (
                cohort,
                k,
                init_idx,
                _init_centres(vectors, weights, k, init_idx, settings).ravel(),
            )
            for k, init_idx in list(product(ks[cohort], range(starts)))[
                offset::num_shards
            ]
        ]
        return pa.table(list(zip(*records)), ["cohort", "k", "number", "centres"])

    shards_by_cohort = {
        cohort: list(range(i * num_shards, (i + 1) * num_shards))
        for i, cohort in enumerate(ks)
    }
    centres_df = (
        points.coreset(settings.coreset_points, settings.seed)
        .withColumn(
            "lane", explode(map_lookup(shards_by_cohort, "cohort", "array<int>"))
        )
        .repartitionById(min(task_slots, num_shards * len(ks)), "lane")
        .groupBy("lane")
        .applyInArrow(
            init_shard, "cohort string, k bigint, number bigint, centres array<double>"
        )
    )
    unique_runs = {}
    for row in sorted(centres_df.collect()):
        centres = np.reshape(row.centres, (-1, points.width))
        dedup_key = (row.cohort, row.k, *np.sort(centres.round(8), axis=0).ravel())
        unique_runs.setdefault(dedup_key, KMeansRun((row.cohort, row.k), centres))
    return list(unique_runs.values())


def _run_to_convergence(
    points: Points, starts: Sequence[KMeansRun], settings: KMeansSettings
) -> list[KMeansRun]:
    """Iterate each run over all points in its cohort until it converges or reaches ``max_passes``."""
    small_cohorts = [
        cohort
        for cohort, count in points.counts.items()
        if count <= settings.block_points
    ]
    large_cohorts, results = [
        cohort for cohort in points.counts if cohort not in small_cohorts
    ], {}
    for cohorts, converge in (
        (small_cohorts, _converge_in_tasks),
        (large_cohorts, _converge_in_passes),
    ):
        if runs := {
            run_id: run for run_id, run in enumerate(starts) if run.goal[0] in cohorts
        }:
            results |= converge(points.only(cohorts), runs, settings.max_passes)
    return [results[run_id] for run_id in range(len(starts))]


def _active_centres(
    starts: Mapping[int, KMeansRun],
) -> dict[str, dict[int, np.ndarray]]:
    """Return the centres of unconverged runs, keyed by cohort and run ID."""
    by_cohort = defaultdict(dict)
    for run_id, ((cohort, _), centres, _) in starts.items():
        if centres is not None:
            by_cohort[cohort][run_id] = centres
    return dict(by_cohort)


def _converge_in_tasks(
    points: Points, starts: Mapping[int, KMeansRun], max_passes: int
) -> dict[int, KMeansRun]:
    """Fit each cohort in a single task, which returns the centres and sums of each run's final iteration."""
    cohorts, width = list(points.counts), points.width

    def fit_cohort(packs: pa.Table) -> pa.Table:
        cohort = packs["cohort"][0].as_py()
        rows = _unpack_points(packs["pack"], width)
        last_stats = {}
        runs = {run_id: run for run_id, run in starts.items() if run.goal[0] == cohort}
        centres = {}
        for _ in range(max_passes):
            if not (running := _active_centres(runs).get(cohort)):
                break
            for run_id, sums, farthest in _compute_cluster_stats(rows, running):
                centres[run_id], last_stats[run_id] = running[run_id], (sums, farthest)
                runs[run_id] = _lloyd_step(runs[run_id], sums, np.array(farthest[1:]))
        centre_column = arrays.to_vector_column(np.concatenate(list(centres.values())))
        return pa.Table.from_batches(
            [_sums_batch(last_stats).append_column("centre", centre_column)]
        )

    size_ranks = {
        cohort: rank
        for rank, cohort in enumerate(
            sorted(cohorts, key=points.counts.get, reverse=True)
        )
    }
    final_stats_df = (
        _pack_points(points)
        .withColumn("rank", map_lookup(size_ranks, "cohort", "int"))
        .repartitionById(min(len(cohorts), _task_count(points)), "rank")
        .groupBy("rank")
        .applyInArrow(fit_cohort, f"{_SUMS_SCHEMA}, centre array<double>")
    )
    return {
        run_id: _lloyd_step(
            starts[run_id]._replace(centres=centres), sums, farthest[0, 1:]
        )
        for run_id, sums, farthest, centres in _collect_by_run(final_stats_df)
    }


def _converge_in_passes(
    points: Points, starts: Mapping[int, KMeansRun], max_passes: int
) -> dict[int, KMeansRun]:
    """Run one iteration per pass, pruning converged cohorts once they make up half of the materialized points."""
    starts = dict(starts)
    packs_df = _pack_points(points)
    materialized_count = np.inf
    for iteration in range(1, max_passes + 1):
        if not (running := _active_centres(starts)):
            break
        log.debug(
            "K-Means pass %d advances %d starts",
            iteration,
            sum(map(len, running.values())),
        )
        if 2 * (active_points := points.only(running)).total <= materialized_count:
            materialized_count = active_points.total
            num_tasks = _task_count(active_points)
            packs_df = materialize(
                packs_df.where(col("cohort").isin(list(running))).repartition(num_tasks)
            )
        for run_id, sums, farthest_point in _cluster_sums(
            packs_df, running, points.width, num_tasks
        ):
            starts[run_id] = _lloyd_step(starts[run_id], sums, farthest_point)
    return starts


def _task_count(points: Points) -> int:
    return max(
        1,
        min(get_task_slots(points.frame), points.total // PACK_POINTS),
        points.total // POINTS_PER_TASK,
    )


def _pack_points(points: Points) -> DataFrame:
    """Pack points into (``cohort``, ``pack``) rows; a pack is a binary matrix of vectors, squared norms and weights."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cohort, rows in (
            group
            for batch in batches
            for group in arrays.split_batch_by(batch, "cohort")
        ):
            vectors = arrays.to_matrix(rows["vec"])
            matrix = np.column_stack(
                [vectors, arrays.squared_norms(vectors), rows["weight"].to_numpy()]
            )
            packs = [
                matrix[offset : offset + PACK_POINTS].tobytes()
                for offset in range(0, len(matrix), PACK_POINTS)
            ]
            yield pa.record_batch({"cohort": [cohort] * len(packs), "pack": packs})

    return (
        points.frame.select("cohort", "weight", "vec")
        .sortWithinPartitions("cohort")
        .mapInArrow(pack_batches, _PACKS_SCHEMA)
    )


def _unpack_points(packs: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(packs.to_pylist())).reshape(-1, width + 2)


def _cluster_sums(
    packs_df: DataFrame, running: Mapping, width: int, num_tasks: int
) -> list[tuple]:
    """Compute each run's per-cluster vector sum, size and squared error, and its farthest point, in one pass."""
    cluster_counts = {
        run_id: len(centres)
        for runs in running.values()
        for run_id, centres in runs.items()
    }
    sums_df = packs_df.mapInArrow(partial(_partial_sums, running, width), _SUMS_SCHEMA)
    if num_tasks * sum(cluster_counts.values()) > MAX_PARTIAL_SUMS:
        agg_exprs = elementwise("sum(sums[{i}])", width + 2).alias("sums"), F.max(
            "worst"
        ).alias("worst")
        sums_df = sums_df.groupBy("start", "cluster").agg(*agg_exprs)
    return [
        (
            run_id,
            sums.reshape(cluster_counts[run_id], -1, width + 2).sum(axis=1),
            np.array(max(farthest.tolist())[1:]),
        )
        for run_id, sums, farthest in _collect_by_run(sums_df)
    ]


def _collect_by_run(clusters_df: DataFrame) -> Iterable[tuple]:
    """Collect (``start``, ``cluster``, vectors...) rows into one tuple per run: its ID and a matrix per vector column."""
    table = clusters_df.toArrow().sort_by(
        [("start", "ascending"), ("cluster", "ascending")]
    )
    run_ids, offsets = np.unique(table["start"].to_numpy(), return_index=True)
    return zip(
        run_ids.tolist(),
        *(
            np.split(arrays.to_matrix(column), offsets[1:])
            for column in table.columns[2:]
        ),
    )


def _partial_sums(
    running: Mapping, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = {}
    for cohort, packs in (
        group for batch in batches for group in arrays.split_batch_by(batch, "cohort")
    ):
        for run_id, sums, farthest in _compute_cluster_stats(
            _unpack_points(packs["pack"], width), running.get(cohort, {})
        ):
            acc_sums, acc_farthest = totals.get(run_id, (0.0, ()))
            totals[run_id] = acc_sums + sums, max(acc_farthest, farthest)
    if totals:
        yield _sums_batch(totals)


def _sums_batch(stats_by_run: Mapping[int, tuple[np.ndarray, tuple]]) -> pa.RecordBatch:
    sums, farthest = zip(*stats_by_run.values())
    cluster_counts = [len(run_sums) for run_sums in sums]
    return pa.record_batch(
        {
            "start": np.repeat(list(stats_by_run), cluster_counts),
            "cluster": np.concatenate([np.arange(count) for count in cluster_counts]),
            "sums": arrays.to_vector_column(np.concatenate(sums)),
            "worst": arrays.to_vector_column(
                np.repeat(farthest, cluster_counts, axis=0)
            ),
        }
    )


def _compute_cluster_stats(
    rows: np.ndarray, starts: Mapping[int, np.ndarray]
) -> Iterator[tuple[int, np.ndarray, tuple]]:
    """Yield each run's ID, per-cluster sums and farthest point (squared error and vector) for the unpacked rows.

    Squared errors are derived from the sums. Per-row distances are computed only when that would lose precision,
    or when a cluster gets none of these rows, since the farthest point is only needed to relocate empty clusters.
    """
    vectors = rows[:, :-2]
    weights = rows[:, -1]
    runs_by_k = defaultdict(dict)
    for run_id, centres in starts.items():
        runs_by_k[len(centres)][run_id] = centres
    for runs in runs_by_k.values():
        for (run_id, centres), moments in zip(
            runs.items(), _moments(rows, np.stack(list(runs.values()), axis=1))
        ):
            vector_sums = moments[:, :-2]
            sq_norm_sums = moments[:, -2]
            sizes = moments[:, -1]
            sq_errors = sq_norm_sums + (
                (sizes[:, None] * centres - 2 * vector_sums) * centres
            ).sum(axis=1)
            farthest = (0.0, *vectors[0])
            if (
                not sizes.all()
                or sq_errors.sum() < _CANCELLATION_THRESHOLD * sq_norm_sums.sum()
            ):
                labels = arrays.nearest_rows(vectors, centres)
                sq_dists = arrays.squared_norms(vectors - centres[labels])
                sq_errors = np.bincount(labels, weights * sq_dists, len(centres))
                farthest = (sq_dists.max(), *vectors[sq_dists.argmax()])
            yield run_id, np.column_stack([vector_sums, sizes, sq_errors]), farthest


def _moments(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute the weighted sums of vectors and squared norms, and the total weight, per run and cluster.

    ``centres`` is indexed by cluster and run. All runs share two matrix products: one finds each row's nearest
    centres, breaking ties by lowest index, and the other sums the rows.
    """
    k, num_runs, width = centres.shape
    stacked = centres.reshape(-1, width)
    half_sq_norms = arrays.squared_norms(stacked)[:, None] / 2
    sums = np.zeros((len(stacked), width + 2))
    chunk_size = min(
        PACK_POINTS, max(arrays.MIN_CHUNK_ROWS, arrays.CHUNK_PAIRS // len(stacked))
    )
    buffer = np.empty(len(stacked) * chunk_size)
    for chunk in (
        rows[offset : offset + chunk_size] for offset in range(0, len(rows), chunk_size)
    ):
        scores = np.matmul(
            stacked,
            chunk[:, :width].T,
            out=buffer[: len(stacked) * len(chunk)].reshape(len(stacked), -1),
        )
        by_cluster = np.subtract(half_sq_norms, scores, out=scores).reshape(k, -1)
        is_nearest = by_cluster == by_cluster.min(axis=0)
        if np.count_nonzero(is_nearest) > is_nearest.shape[1]:
            is_nearest &= is_nearest.cumsum(axis=0) == 1
        by_cluster[:], weighted = is_nearest, chunk * chunk[:, -1:]
        weighted[:, -1] = chunk[:, -1]
        sums += scores @ weighted
    return sums.reshape(k, num_runs, -1).swapaxes(0, 1)
