"""Nearest-neighbour search and radius counts, built on the spatial self-join in `cells`."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lag, lit, row_number

from adstrata.functions import arrays
from adstrata.functions.patches import WeightedPoints, count_within_radius
from adstrata.functions.vectors import stable_uniform
from adstrata.operators import cells
from adstrata.operators.cells import CellSettings
from adstrata.operators.joins import prepare_lookup
from adstrata.operators.points import TOLERANCE, Points
from adstrata.runtime import get_task_slots

NEIGHBOURS = 5
CALIBRATION_POINTS = 1_000

_EDGES_SCHEMA = "cohort string, id string, weight bigint, neighbour string, neighbour_weight bigint, distance double"


def neighbour_graph(
    points: Points,
    count: int = NEIGHBOURS,
    settings: CellSettings = CellSettings(),
    skip_within: Column | None = None,
) -> DataFrame:
    """Return edges from each point to the points representing its ``count`` nearest rows.

    Self-edges and ties are included. Each edge carries the point's ``k_distance``, the distance to the
    farthest of those rows, which is null if the cohort has fewer than ``count`` rows. A point whose own
    block has ``count`` rows within ``skip_within`` is not searched further and gets no edges.
    """
    points_df = points.frame.withColumn(
        "skip_within", lit(-1.0) if skip_within is None else skip_within
    )
    candidates_df = cells.search(
        points_df,
        points.counts,
        settings,
        prepare=partial(_local_search_radius, count),
        meet=partial(_nearest_in_block, count),
        schema=_EDGES_SCHEMA,
    )
    distance_window = Window.partitionBy("id", "cohort").orderBy("distance")
    unbounded_window = distance_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        candidates_df.withColumn(
            "rows_so_far", F.sum("neighbour_weight").over(distance_window)
        )
        .withColumn(
            "k_distance",
            expr(f"min(if(rows_so_far >= {count}, distance, NULL))").over(
                unbounded_window
            ),
        )
        .where(f"k_distance IS NULL OR distance <= k_distance + {TOLERANCE}")
        .drop("rows_so_far")
    )


def _local_search_radius(count: int, block: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Compute an upper bound on each point's k-distance from the nearest rows in its own block."""
    vectors = arrays.to_matrix(block["vec"])
    sq_distances = np.full(len(vectors), np.inf)
    if len(vectors) >= count:
        for row_slice, chunk in arrays.squared_distance_chunks(vectors, vectors):
            chunk.partition(count - 1, axis=1)
            sq_distances[row_slice] = chunk[:, count - 1]
    sq_distances[block["weight"].to_numpy() >= count] = 0
    radius = (
        np.sqrt(sq_distances.clip(0) + arrays.rounding_error_bound(vectors, vectors))
        + TOLERANCE
    )
    return {"radius": np.where(radius <= block["skip_within"].to_numpy(), -1.0, radius)}


def _nearest_in_block(
    count: int, residents: pa.RecordBatch, visitors: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield each query point's ``count`` nearest candidates within its search radius, including ties.

    ``visitors`` holds the query points and ``residents`` holds the block's candidate points.
    """
    visitors = visitors.filter(visitors["radius"].to_numpy() >= 0)
    if not len(visitors):
        return
    candidates = arrays.to_matrix(residents["vec"])
    queries = arrays.to_matrix(visitors["vec"])
    error_bound = arrays.rounding_error_bound(queries, candidates)
    sq_radii = visitors["radius"].to_numpy() ** 2 + error_bound
    pair_chunks = []
    for row_slice, chunk in arrays.squared_distance_chunks(queries, candidates):
        pairs = np.flatnonzero(chunk <= sq_radii[row_slice, None])
        over_k = np.flatnonzero(np.bincount(pairs // len(candidates)) > count)
        if len(over_k):
            kth_sq_dist = np.partition(chunk[over_k], count - 1, axis=1)[
                :, count - 1
            ].clip(0)
            sq_radii[row_slice][over_k] = (
                np.sqrt(kth_sq_dist + 2 * error_bound[row_slice][over_k]) + TOLERANCE
            ) ** 2
            pairs = pairs[
                chunk.ravel()[pairs] <= sq_radii[row_slice][pairs // len(candidates)]
            ]
        pair_chunks.append(pairs + row_slice.start * len(candidates))
    query_idx, candidate_idx = np.divmod(np.concatenate(pair_chunks), len(candidates))
    yield pa.record_batch(
        {
            **{
                name: visitors[name].take(query_idx)
                for name in ("cohort", "id", "weight")
            },
            "neighbour": residents["id"].take(candidate_idx),
            "neighbour_weight": residents["weight"].take(candidate_idx),
            "distance": np.sqrt(
                arrays.squared_norms(queries[query_idx] - candidates[candidate_idx])
            ),
        }
    )


def nearest_neighbours(
    points: Points, count: int = NEIGHBOURS, settings: CellSettings = CellSettings()
) -> DataFrame:
    """Return each row's ``count`` nearest rows: itself first, then by distance, with ties broken by id."""
    # Only the lowest ids in a duplicate group can appear in the result; Spark applies this limit map-side.
    top_duplicates_df = (
        points.members(only_copies=True)
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("point", "cohort").orderBy("id")),
        )
        .where(col("place") <= count)
        .selectExpr("cohort", "point AS neighbour", "id AS neighbour_id")
    )
    distance_window = Window.partitionBy("id", "cohort").orderBy("distance")
    nearest_df = (
        neighbour_graph(points, count, settings)
        .join(
            prepare_lookup(top_duplicates_df, count * points.copy_groups),
            ["neighbour", "cohort"],
            "left",
        )
        .withColumn("neighbour_id", coalesce("neighbour_id", "neighbour"))
        .withColumn("step", col("distance") - lag("distance").over(distance_window))
        .withColumn("tier", count_if(col("step") > TOLERANCE).over(distance_window))
        .groupBy("id", "cohort")
        .agg(
            expr(
                f"slice(sort_array(collect_list(struct(tier, neighbour_id, distance))), 1, {count}) AS nearest"
            )
        )
    )
    # Duplicates share one neighbour list. Rank each row first in it, replacing the last entry if the row is absent.
    self_index_expr = f"coalesce(nullif(array_position(nearest.neighbour_id, id), 0), {count}) - 1 AS own"
    return (
        points.members()
        .join(
            prepare_lookup(
                nearest_df.withColumnRenamed("id", "point"), count * points.total
            ),
            ["point", "cohort"],
        )
        .selectExpr("cohort", "id", "nearest", self_index_expr)
        .selectExpr("cohort", "id", "own", "posexplode(nearest) AS (place, found)")
        .selectExpr(
            "cohort",
            "id",
            "CASE WHEN place = own THEN 1 WHEN place < own THEN place + 2 ELSE place + 1 END AS neighbour_rank",
            "if(place = own, id, found.neighbour_id) AS neighbour_id",
            "if(place = own, 0, found.distance) AS distance",
        )
    )


def calibrate_for_recall(
    points: Points,
    settings: CellSettings = CellSettings(),
    recall: float = 0.95,
    count: int = NEIGHBOURS,
) -> CellSettings:
    """Return settings that probe only as many of each point's nearest cells as the target recall requires.

    The probe count is estimated on a sample of about `CALIBRATION_POINTS` points, whose exact neighbours
    are found by brute force over all points.
    """
    vectors_df = points.frame.select("cohort", "id", "vec")
    is_sampled = (
        stable_uniform("id", settings.seed + 1) * points.total < CALIBRATION_POINTS
    )
    sample_batches = (
        vectors_df.where(is_sampled).toArrow().combine_chunks().to_batches()
    )
    samples = dict(
        group
        for batch in sample_batches
        for group in arrays.split_batch_by(batch, "cohort")
    )

    def find_nearest_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cohort, rows in (
            group
            for batch in batches
            for group in arrays.split_batch_by(batch, "cohort")
        ):
            if cohort not in samples:
                continue
            k = min(count, len(rows))
            queries = arrays.to_matrix(samples[cohort]["vec"])
            for row_slice, sq_distances in arrays.squared_distance_chunks(
                queries, arrays.to_matrix(rows["vec"])
            ):
                top_k = sq_distances.argpartition(k - 1, axis=1)[:, :k]
                query_rows = samples[cohort].take(
                    np.arange(row_slice.start, row_slice.stop).repeat(k)
                )
                matches = query_rows.append_column(
                    "partner", rows["vec"].take(top_k.ravel())
                )
                yield matches.append_column(
                    "square",
                    pa.array(np.take_along_axis(sq_distances, top_k, axis=1).ravel()),
                )

    knn_df = vectors_df.mapInArrow(
        find_nearest_per_batch,
        f"{vectors_df.schema.toDDL()}, partner array<double>, square double",
    )
    rank = row_number().over(
        Window.partitionBy("cohort", "id").orderBy("square", "partner")
    )
    pairs = (
        knn_df.withColumn("place", rank).where(col("place").between(2, count)).toArrow()
    )
    probe_counts = cells.required_probes(points.frame, points.counts, settings, pairs)
    return replace(
        settings,
        max_visits=int(np.quantile(probe_counts or [0], recall, method="higher")),
    )


def radius_counts(
    points: Points, eps: Mapping[str, float], settings: CellSettings = CellSettings()
) -> DataFrame:
    """Return the exact number of rows within the cohort's ``eps`` of each point, including its own rows.

    Tasks emit one count per probe instead of individual pairs. A dense group that fits within ``eps`` is
    counted without distance checks, and its blocks exchange only their total weights.
    """

    def prepare_block(block: pa.RecordBatch) -> dict[str, np.ndarray]:
        radius = eps[block["cohort"][0].as_py()] + TOLERANCE
        return {
            "radius": np.full(len(block), radius),
            "is_point": np.ones(len(block), bool),
        }

    def summarize_block(block: pa.RecordBatch) -> pa.RecordBatch:
        summary = {"weight": int(block["weight"].to_numpy().sum()), "is_point": False}
        return pa.RecordBatch.from_pylist(
            [block[:1].to_pylist()[0] | summary], block.schema
        )

    def count_neighbours(
        residents: pa.RecordBatch, visitors: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        candidates = _to_weighted(residents)
        radius = visitors["radius"][0].as_py()
        counts = count_within_radius(
            candidates if visitors is residents else _to_weighted(visitors),
            candidates,
            radius,
        )
        for batch, batch_counts in (
            (visitors, counts.of_seekers),
            (residents, counts.of_points),
        ):
            emit_mask = (batch_counts > 0) & batch["is_point"].to_numpy(
                zero_copy_only=False
            )
            yield batch.select(["cohort", "id"]).append_column(
                "found", pa.array(batch_counts)
            ).filter(emit_mask)

    points = points.only(eps)
    partial_counts_df = cells.search(
        points.frame,
        points.counts,
        settings.coarsened(points.total, get_task_slots(points.frame)),
        prepare=prepare_block,
        prepared_columns="radius double, is_point boolean",
        meet=count_neighbours,
        schema="cohort string, id string, found bigint",
        common=cells.CommonRadius(eps, summarize_block),
    )
    return partial_counts_df.groupBy("cohort", "id").agg(
        F.sum("found").alias("neighbours")
    )


def _to_weighted(batch: pa.RecordBatch) -> WeightedPoints:
    return WeightedPoints(arrays.to_matrix(batch["vec"]), batch["weight"].to_numpy())
