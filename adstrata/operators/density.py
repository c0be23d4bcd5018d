"""Density-based outlier detection and clustering (DBSCAN) with automatic radius selection.

A non-core point has fewer than ``min_points`` rows within the radius, so all of them are among its nearest
neighbours. The neighbour graph is therefore enough to compute each point's reachability distance (``reach``),
the smallest radius at which it is no longer noise, and a single search covers every candidate radius.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, every, expr, least, lit, when

from adstrata.functions import arrays
from adstrata.functions.numeric import to_indicator
from adstrata.functions.patches import PatchIndex
from adstrata.functions.vectors import map_lookup, stable_uniform
from adstrata.operators import cells
from adstrata.operators.cells import CellSettings
from adstrata.operators.components import connected_components
from adstrata.operators.joins import prepare_lookup
from adstrata.operators.neighbours import NEIGHBOURS, neighbour_graph
from adstrata.operators.points import TOLERANCE, Points
from adstrata.operators.ranking import percentiles, value_distribution
from adstrata.runtime import materialize, get_task_slots

ELBOW = None
RADIUS_SAMPLE_ROWS = 20_000
CURVE_PIECE_ROWS = 10_000


@dataclass(frozen=True)
class DensitySettings:
    """DBSCAN settings: the core point threshold, acceptable noise range and candidate radius percentiles."""

    min_points: int = NEIGHBOURS
    min_noise_share: float = 0.01
    max_noise_share: float = 0.20
    first_levels: tuple[int, ...] = (5, 4, 3, 2, 1, 6, 7, 8, 10)
    levels_if_too_quiet: tuple[int, ...] = (15,)
    levels_if_too_noisy: tuple[int, ...] = (95, 90, 85, 80, 75)
    fallback_level: int = 5
    cells: CellSettings = CellSettings()

    @property
    def levels(self) -> list[int]:
        candidates = (
            *self.first_levels,
            *self.levels_if_too_quiet,
            *self.levels_if_too_noisy,
        )
        return sorted({*candidates, self.fallback_level})


class RadiusTrial(NamedTuple):
    """Core and noise statistics for one candidate radius."""

    eps: float
    core_count: int
    noise_count: int
    noise_share: float
    acceptable: bool


class RadiusChoice(NamedTuple):
    """The selected radius and its selection method: 'elbow', 'percentile' or 'fallback'."""

    chosen_by: str
    level: int | None
    trial: RadiusTrial


def choose_radius(
    trials: Mapping[int | None, RadiusTrial], settings: DensitySettings
) -> RadiusChoice:
    """Select the elbow if its noise share is acceptable, else the first acceptable percentile, else the fallback."""
    elbow = trials[ELBOW]
    if elbow.acceptable:
        return RadiusChoice("elbow", None, elbow)
    below_min_noise = elbow.noise_share < settings.min_noise_share
    extra_levels = (
        settings.levels_if_too_quiet
        if below_min_noise
        else settings.levels_if_too_noisy
    )
    for level in settings.first_levels + extra_levels:
        if trials[level].acceptable:
            return RadiusChoice("percentile", level, trials[level])
    return RadiusChoice(
        "fallback", settings.fallback_level, trials[settings.fallback_level]
    )


def _drop_small_cohorts(points: Points, settings: DensitySettings) -> Points:
    return points.only(
        cohort
        for cohort, size in points.sizes.items()
        if size.rows >= settings.min_points
    )


def _k_distances(graph_df: DataFrame) -> DataFrame:
    return graph_df.where("id = neighbour").selectExpr(
        "cohort", "id", "weight", "k_distance AS value"
    )


def _reachability_distances(
    points: Points, graph_df: DataFrame, edges_df: DataFrame
) -> DataFrame:
    """Compute the minimum radius at which each point in ``edges_df`` has a core neighbour.

    A neighbour missing from the graph was skipped because it is known to be core, so only its distance is used.
    """
    neighbours_df = _k_distances(graph_df).selectExpr(
        "cohort", "id AS neighbour", "value AS neighbour_k_distance"
    )
    return (
        edges_df.join(
            prepare_lookup(neighbours_df, points.total), ["neighbour", "cohort"], "left"
        )
        .groupBy("cohort", "id", "weight", "k_distance")
        .agg(expr("min(greatest(distance, neighbour_k_distance)) AS reach"))
    )


class KDistances:
    """Per-cohort k-distances, backed by materialized rows of ``cohort``, ``value`` and ``weight`` (a row count)."""

    def __init__(self, values_df: DataFrame):
        self.values = values_df

    @cached_property
    def distribution(self) -> DataFrame:
        """The distinct k-distances in ascending order, weighted by row count."""
        return value_distribution(self.values, ["cohort"], "weight")

    def elbows(self) -> DataFrame:
        """Find each descending k-distance curve's elbow: the first point furthest below the chord between its ends."""
        endpoints_df = self.values.groupBy("cohort").agg(
            expr("max(value) top"), expr("min(value) bottom")
        )
        # The broadcast tables have one row per cohort. A run of equal values is furthest below the chord at its
        # first position, so only that position needs to be evaluated.
        run_start_sql = "(total - position - weight)"
        chord_gap_sql = (
            f"top + (bottom - top) * {run_start_sql} / greatest(total - 1, 1) - value"
        )
        argmax_sql = f"max(struct(rint(({chord_gap_sql}) / {TOLERANCE}), value AS elbow_value, {run_start_sql} AS elbow_position))"
        elbows_df = (
            self.distribution.join(broadcast(endpoints_df), "cohort")
            .groupBy("cohort")
            .agg(expr(f"{argmax_sql} AS at"))
        )
        return elbows_df.select("cohort", "at.elbow_value", "at.elbow_position")

    def curve(self) -> DataFrame:
        """Return each row's k-distance and position on the descending curve, with the elbow flagged."""
        # Explode runs in chunks so that a large group of duplicates is spread across many tasks.
        chunks_df = self.distribution.selectExpr(
            "*", f"explode(sequence(0L, weight - 1, {CURVE_PIECE_ROWS})) AS skip"
        )
        offsets_sql = f"explode(sequence(skip, least(weight, skip + {CURVE_PIECE_ROWS}) - 1)) AS place"
        return (
            chunks_df.repartition("position", "skip")
            .selectExpr("*", offsets_sql)
            .selectExpr(
                "cohort",
                "total - position - weight + place AS curve_position",
                "value AS k_distance",
            )
            .join(broadcast(self.elbows()), "cohort")
            .selectExpr(
                "cohort",
                "curve_position",
                "k_distance",
                "curve_position = elbow_position AS is_elbow",
            )
        )


class DensityModel:
    """DBSCAN model backed by a materialized nearest-neighbour graph.

    Cohorts with fewer than ``min_points`` rows cannot be evaluated and are excluded.
    """

    def __init__(self, points: Points, settings: DensitySettings = DensitySettings()):
        self.points = _drop_small_cohorts(points, settings)
        self.settings = settings
        self.graph = materialize(
            neighbour_graph(self.points, settings.min_points, settings.cells)
        )
        self.k_distances = KDistances(_k_distances(self.graph))

    def curve(self) -> DataFrame:
        """Return the k-distance curve; see `KDistances.curve`."""
        return self.k_distances.curve()

    def neighbourhoods(self) -> DataFrame:
        """Return each row with the minimum radii at which it is core (``k_distance``) and not noise (``reach``)."""
        reachability_df = _reachability_distances(
            self.points, self.graph, self.graph
        ).drop("weight")
        return self.points.spread(reachability_df).drop("point")

    def trials(self) -> dict[str, dict[int | None, RadiusTrial]]:
        """Evaluate each cohort at its `ELBOW` radius and at every candidate percentile."""
        percentiles_df = percentiles(
            self.k_distances.distribution, ["cohort"], self.settings.levels
        )
        radii_df = percentiles_df.selectExpr(
            "cohort", "int(percent) AS level", "value AS eps"
        ).unionByName(
            self.k_distances.elbows().selectExpr(
                "cohort", "int(NULL) AS level", "elbow_value AS eps"
            )
        )
        counts_df = (
            _reachability_distances(self.points, self.graph, self.graph)
            .join(broadcast(radii_df), "cohort")
            .groupBy("cohort", "level", "eps")
            .agg(
                expr(f"sum(if(k_distance <= eps + {TOLERANCE}, weight, 0))"),
                expr(f"sum(if(reach > eps + {TOLERANCE}, weight, 0))"),
            )
        )
        trials = {}
        for cohort, level, eps, core_count, noise_count in counts_df.collect():
            noise_share = noise_count / self.points.sizes[cohort].rows
            acceptable = (
                self.settings.min_noise_share
                <= noise_share
                <= self.settings.max_noise_share
            )
            trials.setdefault(cohort, {})[level] = RadiusTrial(
                eps, core_count, noise_count, noise_share, acceptable
            )
        return trials

    def choices(self) -> dict[str, RadiusChoice]:
        """Return each cohort's automatically selected radius and its selection method."""
        return {
            cohort: choose_radius(trials, self.settings)
            for cohort, trials in self.trials().items()
        }

    def radii(self) -> dict[str, float]:
        """Return each cohort's automatically selected radius."""
        return {cohort: choice.trial.eps for cohort, choice in self.choices().items()}

    def flags(self, eps: Mapping[str, float]) -> DataFrame:
        """Return each row with its cohort's ``eps``, and ``is_outlier`` set to 1 if no core point lies within it."""
        return _flag_noise(self.points, self.graph, eps)

    def clusters(self, eps: Mapping[str, float]) -> DataFrame:
        """Return each row with its ``point_kind`` and ``cluster_label``, the smallest core id in its cluster.

        Core points are first merged into local components within each block, so only edges between those
        components are shuffled, regardless of density. A block in a dense region is a single component, so its
        first point is enough to connect it to the region's other blocks.
        """
        threshold = map_lookup(eps, "cohort", "double") + TOLERANCE
        core_ids_df = (
            _k_distances(self.graph)
            .where(col("value") <= threshold)
            .select("cohort", "id")
        )
        edges_df = cells.search(
            self.points.frame.join(core_ids_df, ["cohort", "id"], "left_semi"),
            self.points.counts,
            self.settings.cells.coarsened(
                self.points.total, get_task_slots(self.graph)
            ),
            prepare=partial(_assign_local_leaders, dict(eps)),
            prepared_columns="radius double, leader string",
            meet=_emit_leader_edges,
            schema="cohort string, id string, source string, target string",
            common=cells.CommonRadius(dict(eps), envoy=lambda block: block[:1]),
        )
        edges_df = materialize(edges_df)
        roots_df = connected_components(edges_df.where("id IS NULL")).withColumnRenamed(
            "id", "source"
        )
        core_labels_df = (
            edges_df.where("id IS NOT NULL")
            .join(roots_df, ["source", "cohort"], "left")
            .selectExpr(
                "cohort", "id AS neighbour", "coalesce(parent, source) AS label"
            )
        )
        labelled_df = (
            self.graph.where(expr("id = neighbour") | (col("k_distance") > threshold))
            .where(col("distance") <= threshold)
            .join(core_labels_df, ["neighbour", "cohort"], "left")
            .groupBy("cohort", "id")
            .agg(
                F.min("label").alias("cluster_label"),
                every(col("k_distance") <= threshold).alias("is_core"),
            )
        )
        point_kind_sql = "CASE WHEN is_core THEN 'core' WHEN cluster_label IS NULL THEN 'noise' ELSE 'border' END"
        return self.points.spread(
            labelled_df.withColumn("point_kind", expr(point_kind_sql))
        )


def _flag_noise(
    points: Points, graph_df: DataFrame, eps: Mapping[str, float]
) -> DataFrame:
    radius = map_lookup(eps, "cohort", "double")
    threshold = radius + TOLERANCE
    non_core_df = _reachability_distances(
        points, graph_df, graph_df.where(col("k_distance") > threshold)
    )
    flagged_df = points.spread(
        non_core_df.where(col("reach") > threshold).selectExpr(
            "cohort", "id", "true AS noise"
        ),
        "left",
    )
    return flagged_df.withColumns(
        {"is_outlier": to_indicator(col("noise")), "eps": radius}
    ).drop("noise", "point")


def _merge_connected_groups(
    vectors: tuple[np.ndarray, np.ndarray],
    group_ids: tuple[np.ndarray, np.ndarray],
    radius: float,
) -> np.ndarray:
    """Merge groups connected by a left and a right point within ``radius``; map each to its smallest merged id.

    A point is not compared with a patch whose members are all already in its component.
    """
    labels = np.arange(max(ids.max() for ids in group_ids) + 1, dtype=np.int32)
    matcher = arrays.RadiusMatcher(*vectors, radius)
    for candidates, members in PatchIndex(*vectors).within(radius):
        right_labels = labels[group_ids[1][members]]
        candidates = candidates[
            (labels[group_ids[0][candidates]] != right_labels[0])
            | (right_labels != right_labels[0]).any()
        ]
        for indices, within_radius in matcher.chunks(candidates, members):
            left_labels = labels[group_ids[0][indices]]
            left, right = np.nonzero(
                within_radius & (left_labels[:, None] != labels[right_labels])
            )
            labels = arrays.merge_labels(labels, left_labels[left], right_labels[right])
    return labels


def _assign_local_leaders(
    eps: Mapping[str, float], block: pa.RecordBatch
) -> dict[str, np.ndarray | pa.Array]:
    """Assign each core point a ``leader``: the smallest id in its connected component within the block."""
    radius = eps[block["cohort"][0].as_py()] + TOLERANCE
    vectors = arrays.to_matrix(block["vec"])
    indices = np.arange(len(block))
    leader_indices = _merge_connected_groups(
        (vectors, vectors), (indices, indices), radius
    )
    return {
        "radius": np.full(len(vectors), radius),
        "leader": block["id"].take(leader_indices),
    }


def _emit_leader_edges(
    residents: pa.RecordBatch, visitors: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Emit each point's leader for a block's self-join, or a spanning forest of connected leaders for a probe batch."""
    if visitors is residents:
        ids = residents["id"]
        sources = residents["leader"]
        targets = residents["leader"]
    else:
        leaders = pa.concat_arrays(
            [visitors["leader"], residents["leader"]]
        ).dictionary_encode()
        vectors = arrays.to_matrix(visitors["vec"]), arrays.to_matrix(residents["vec"])
        labels = _merge_connected_groups(
            vectors,
            np.split(leaders.indices.to_numpy(), [len(visitors)]),
            visitors["radius"][0].as_py(),
        )
        merged_indices = np.flatnonzero(labels != np.arange(len(labels)))
        sources = leaders.dictionary.take(merged_indices)
        targets = leaders.dictionary.take(labels[merged_indices])
        ids = pa.nulls(len(sources), sources.type)
    cohorts = pa.repeat(residents["cohort"][0], len(ids))
    yield pa.record_batch(
        {"cohort": cohorts, "id": ids, "source": sources, "target": targets}
    )


def estimate_outlier_flags(
    points: Points,
    percentile: float = 95,
    settings: DensitySettings = DensitySettings(),
    sample_rows: int = RADIUS_SAMPLE_ROWS,
) -> DataFrame:
    """Flag noise at an estimated k-distance percentile, without a full neighbour search for every point.

    The radius is estimated from the exact k-distances of a sample, with a rank error of about 0.15% at the
    default sample size. The flags are exact for that radius. Only points that are not already core within
    their own block, roughly 10%, probe other blocks.
    """
    points = _drop_small_cohorts(points, settings)
    sample_rates = {
        cohort: sample_rows / size.rows for cohort, size in points.sizes.items()
    }
    inclusion_prob = least(
        lit(1.0), col("weight") * map_lookup(sample_rates, "cohort", "double")
    )
    skip_threshold = when(
        stable_uniform("id", settings.cells.seed + 1) < inclusion_prob, -1.0
    ).otherwise(np.inf)
    sample_df = _k_distances(
        neighbour_graph(points, settings.min_points, settings.cells, skip_threshold)
    )
    # Ranks are integers, so scale the sampling weights by 1000 before rounding.
    reweighted_df = sample_df.withColumn(
        "weight", F.round(1000 * col("weight") / inclusion_prob).cast("bigint")
    )
    percentiles_df = percentiles(
        value_distribution(reweighted_df, ["cohort"], "weight"),
        ["cohort"],
        [percentile],
    )
    eps = {row.cohort: row.value for row in percentiles_df.collect()}
    candidate_graph_df = neighbour_graph(
        points, settings.min_points, settings.cells, map_lookup(eps, "cohort", "double")
    )
    return _flag_noise(points, materialize(candidate_graph_df), eps)
