"""Exact, distributed Ward hierarchical clustering.

Ward linkage is *reducible*: merging two mutual nearest neighbours never brings the result closer to a
third cluster than the nearer of the two was. Mutual nearest neighbours can therefore be merged in any
order and still produce the same tree as the greedy algorithm (Murtagh, 1983).

Each round partitions the clusters into blocks and uses the spatial self-join to compute, for every cluster,
a lower bound on its merge height (Ward distance) to any cluster *outside* its block. Each block then merges
locally for as long as those bounds guarantee correctness, and mutual nearest neighbours that span two
blocks are merged afterwards. A round typically leaves a third to a half of the clusters.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    first,
    greatest,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from adstrata.functions import arrays
from adstrata.functions.patches import PatchIndex
from adstrata.functions.vectors import elementwise, map_lookup
from adstrata.operators import cells
from adstrata.operators.cells import CellSettings
from adstrata.operators.components import resolve_roots, connected_components_by_group
from adstrata.operators.joins import prepare_lookup
from adstrata.operators.points import TOLERANCE, Points
from adstrata.operators.ranking import with_positions
from adstrata.runtime import (
    materialize,
    create_local_df,
    store_with_observed_metric,
    get_task_slots,
)

log = logging.getLogger(__name__)

# Heights are compared to 11 decimal places; ties go to the pair with the smaller ids.
LEVELS_PER_UNIT = 1e11
# Search outside the block up to this multiple of the nearest-neighbour height, so the bound also covers later merges.
LOOK_AHEAD = 2.0
MIN_CELLS = 3
MICRO_CLUSTERS = 2_048

_NEIGHBOUR_CANDIDATES_SCHEMA = "home int, cohort string, id string, weight bigint, vec array<double>, outside double, rival string"
# After a round, a cluster is either still active and has a ``vec``, or was merged into ``left_id`` at ``height``.
_OUTCOME_SCHEMA = (
    "home int, cohort string, id string, weight bigint, vec array<double>, rival string,"
    " left_id string, left_size bigint, height double"
)
_MERGE_SCHEMA = "cohort string, left_id string, right_id string, height double, left_size bigint, right_size bigint, site string"


def _quantize_heights(heights: np.ndarray) -> np.ndarray:
    return np.rint(heights * LEVELS_PER_UNIT)


class _BlockClusters(NamedTuple):
    """Centroids and sizes for a set of clusters within one block."""

    means: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch) -> _BlockClusters:
        return cls(
            arrays.to_matrix(batch["vec"]).copy(),
            batch["weight"].to_numpy().astype(float),
        )

    def at(self, index: np.ndarray | slice) -> _BlockClusters:
        return _BlockClusters(self.means[index], self.sizes[index])

    def heights_to(self, others: _BlockClusters) -> np.ndarray:
        return np.sqrt(
            arrays.squared_norms(self.means - others.means)
            / (0.5 / self.sizes + 0.5 / others.sizes)
        )

    def distance_at(self, heights: np.ndarray) -> np.ndarray:
        """Convert merge heights to the maximum Euclidean distance, which occurs for a singleton neighbour."""
        return heights * np.sqrt(0.5 / self.sizes + 0.5)

    def nearest(
        self,
        others: _BlockClusters,
        own: np.ndarray | None = None,
        limits: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and merge height of each cluster's nearest neighbour in ``others``.

        A cluster's ``own`` index is excluded, and ties go to the lowest index. If given, ``limits`` caps the
        search height; a result above its limit only means that no neighbour lies below the limit.
        """
        patch_index = PatchIndex(self.means, others.means)
        best_idx = np.zeros(len(self.sizes), int)
        heights = np.full(len(self.sizes), np.inf)
        own = np.full(len(best_idx), -1) if own is None else own

        def update_nearest(pairings: Iterator[tuple[np.ndarray, np.ndarray]]) -> None:
            for rows, members in pairings:
                local_idx, local_heights = self.at(rows)._nearest_of(
                    others.at(members), own[rows], members
                )
                new = _quantize_heights(local_heights)
                old = _quantize_heights(heights[rows])
                is_better = (new < old) | (
                    (new == old) & (members[local_idx] < best_idx[rows])
                )
                best_idx[rows[is_better]], heights[rows[is_better]] = (
                    members[local_idx[is_better]],
                    local_heights[is_better],
                )

        if limits is None:
            update_nearest(patch_index.closest())
        if limits is not None or len(patch_index.members) > 1:
            update_nearest(
                patch_index.within(
                    self.distance_at(
                        (heights if limits is None else limits) + TOLERANCE
                    )
                )
            )
        return best_idx, heights

    def _nearest_of(
        self, others: _BlockClusters, own: np.ndarray, other_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find nearest neighbours in a small subset whose sorted ``other_indices`` may include a cluster's ``own``.

        Single-precision lower bounds select the best candidate. Exact heights for all close candidates are
        computed only if the second-lowest bound is within tolerance of the best candidate's exact height.
        """
        own_positions = np.searchsorted(other_indices, own).clip(
            max=len(other_indices) - 1
        )
        contains_self = other_indices[own_positions] == own
        best_idx = np.empty(len(self.sizes), int)
        heights = np.empty(len(self.sizes))
        self_factors, other_factors = (
            (0.5 / side.sizes).astype(np.float32) for side in (self, others)
        )
        for rows, bounds in arrays.lower_bound_chunks(self.means, others.means):
            offsets = np.arange(len(bounds))
            bounds /= np.add.outer(self_factors[rows], other_factors)
            bounds[contains_self[rows], own_positions[rows][contains_self[rows]]] = (
                np.inf
            )
            best_idx[rows] = bounds.argmin(axis=1)
            heights[rows] = self.at(rows).heights_to(others.at(best_idx[rows]))
            limits = (heights[rows] * (1 + 1e-6) + TOLERANCE) ** 2
            bounds[offsets, best_idx[rows]] = np.inf
            for offset in np.flatnonzero(bounds.min(axis=1) <= limits):
                row = rows.start + offset
                candidates = np.sort(
                    np.append(
                        np.flatnonzero(bounds[offset] <= limits[offset]), best_idx[row]
                    )
                )
                exact_heights = self.at(row).heights_to(others.at(candidates))
                min_idx = _quantize_heights(exact_heights).argmin()
                best_idx[row], heights[row] = (
                    candidates[min_idx],
                    exact_heights[min_idx],
                )
        return best_idx, np.where(other_indices[best_idx] == own, np.inf, heights)


def _compute_search_bounds(block: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Compute each cluster's maximum search height and the equivalent radius for a singleton neighbour."""
    clusters = _BlockClusters.of(block)
    max_heights = (
        LOOK_AHEAD * clusters.nearest(clusters, own=np.arange(len(block)))[1]
        + TOLERANCE
    )
    return {"radius": clusters.distance_at(max_heights), "horizon": max_heights}


def _find_merge_candidates(
    residents: pa.RecordBatch, visitors: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield merge candidates for the query clusters (``visitors``) among a block's clusters (``residents``).

    In its own block, a cluster emits its vector and maximum search height (``horizon``). In any other block,
    it emits its nearest neighbour there, provided the merge height is within that maximum.
    """
    vectors = visitors["vec"]
    external_bounds = visitors["horizon"]
    neighbour_ids = pa.nulls(len(visitors), pa.string())
    if visitors is not residents:
        nearest, external_bounds = _BlockClusters.of(visitors).nearest(
            _BlockClusters.of(residents), limits=external_bounds.to_numpy()
        )
        vectors = pa.nulls(len(visitors), vectors.type)
        neighbour_ids = residents["id"].take(nearest)
    columns = {name: visitors[name] for name in ("home", "cohort", "id", "weight")}
    candidates = pa.record_batch(
        {**columns, "vec": vectors, "outside": external_bounds, "rival": neighbour_ids}
    )
    yield candidates.filter(
        np.asarray(external_bounds) <= visitors["horizon"].to_numpy()
    )


def _merge_block(block: pa.Table) -> pa.Table:
    """Merge a block's mutual nearest neighbours while the ``outside`` bounds rule out a closer external cluster."""
    block = block.sort_by("id")
    means, sizes = clusters = _BlockClusters.of(block)
    external_bounds = block["outside"].to_numpy().copy()
    # Break ties by id: a local neighbour is preferred if it sorts before the external neighbour.
    has_external = block["rival"].is_valid().to_numpy(zero_copy_only=False)
    external_positions = np.searchsorted(
        block["id"].to_numpy(), block["rival"].fill_null("").to_numpy()
    )
    nearest = np.zeros(len(block), int)
    heights = np.zeros(len(block))
    merged_into = np.full(len(block), -1)
    left_sizes = np.zeros(len(block), np.int64)
    active = stale = np.arange(len(block))
    while True:
        local_idx, heights[stale] = clusters.at(stale).nearest(
            clusters.at(active), own=np.searchsorted(active, stale)
        )
        nearest[stale] = active[local_idx]
        levels = _quantize_heights(heights)
        limits = _quantize_heights(external_bounds)
        can_merge = (levels < limits) | (
            (levels == limits) & has_external & (nearest < external_positions)
        )
        neighbours = nearest[active]
        left = active[
            (active < neighbours)
            & (nearest[neighbours] == active)
            & can_merge[active]
            & can_merge[neighbours]
        ]
        if not len(left):
            break
        right = nearest[left]
        size_a, size_b = sizes[left], sizes[right]
        external_bounds[left] = _merged_lower_bound(
            size_a, size_b, external_bounds[left], external_bounds[right], heights[left]
        )
        means[left] += (means[right] - means[left]) * (size_b / (size_a + size_b))[
            :, None
        ]
        merged_into[right], left_sizes[right], sizes[left], has_external[left] = (
            left,
            size_a,
            size_a + size_b,
            False,
        )
        active = active[merged_into[active] < 0]
        stale = active[np.isin(nearest[active], [left, right])]
    is_active = merged_into < 0
    return pa.table(
        {
            **{name: block[name] for name in ("home", "cohort", "id")},
            "weight": sizes.astype(np.int64),
            "vec": arrays.to_vector_column(means),
            "rival": block["rival"].take(
                pa.array(
                    np.arange(len(block)), mask=~(is_active & has_external & ~can_merge)
                )
            ),
            "left_id": block["id"].take(pa.array(merged_into, mask=is_active)),
            "left_size": left_sizes,
            "height": np.where(is_active, external_bounds, heights),
        }
    )


def _merged_lower_bound(
    size_a: np.ndarray,
    size_b: np.ndarray,
    bound_a: np.ndarray,
    bound_b: np.ndarray,
    height: np.ndarray,
) -> np.ndarray:
    """Compute the Lance-Williams lower bound on the height from a merged cluster to any external cluster.

    The formula is monotonic in the external cluster's unknown size, so its extremes are at size 1 and infinity.
    """
    singleton_bound_sq = (
        (size_a + 1) * bound_a**2 + (size_b + 1) * bound_b**2 - height**2
    ) / (size_a + size_b + 1)
    asymptotic_bound_sq = bound_a**2 + bound_b**2 - height**2
    return (
        np.sqrt(np.minimum(singleton_bound_sq, asymptotic_bound_sq).clip(0)) - TOLERANCE
    ).clip(0)


def _merge_across_blocks(outcomes: DataFrame) -> DataFrame:
    """Merge mutual nearest neighbours from different blocks. Each window partition has one or two rows."""
    pair_window = Window.partitionBy(
        least("id", "rival"), greatest("id", "rival")
    ).orderBy("id")
    cluster = struct("id", "weight", "vec")
    right_fraction = "right.weight / (weight + right.weight)"
    return outcomes.withColumns(
        {
            "left": lag(cluster).over(pair_window),
            "right": lead(cluster).over(pair_window),
        }
    ).selectExpr(
        "home",
        "cohort",
        "id",
        "weight + coalesce(right.weight, 0) AS weight",
        f"coalesce(zip_with(vec, right.vec, (x, y) -> x + (y - x) * ({right_fraction})), vec) AS vec",
        "coalesce(left.id, left_id) AS left_id",
        "coalesce(left.weight, left_size) AS left_size",
        "height",
    )


def _merge_final_block(clusters_df: DataFrame) -> DataFrame:
    """Merge the remaining clusters as a single block with no external neighbours."""
    single_block_df = clusters_df.selectExpr(
        "*", "0 AS home", "double('inf') AS outside", "string(NULL) AS rival"
    )
    return (
        single_block_df.groupBy("cohort")
        .applyInArrow(_merge_block, _OUTCOME_SCHEMA)
        .drop("rival")
    )


def _run_merge_round(
    clusters_df: DataFrame, cohort_counts: dict[str, int], settings: CellSettings
) -> DataFrame:
    """Run one round of within-block and cross-block merges, returning one outcome row per input cluster."""
    candidates_df = cells.search(
        clusters_df,
        cohort_counts,
        settings,
        prepare=_compute_search_bounds,
        prepared_columns="radius double, horizon double",
        meet=_find_merge_candidates,
        schema=_NEIGHBOUR_CANDIDATES_SCHEMA,
    )
    cluster_count = sum(cohort_counts.values())
    min_bound_expr = (
        f"min(struct(rint(outside * {LEVELS_PER_UNIT}), rival, outside)) AS lowest"
    )
    return (
        candidates_df.repartitionById(
            cells.task_count(
                clusters_df, settings.cell_count(cluster_count), cluster_count
            ),
            "home",
        )
        .groupBy("home", "id", "cohort", "weight")
        .agg(first("vec", ignorenulls=True).alias("vec"), expr(min_bound_expr))
        .select(
            "home", "cohort", "id", "weight", "vec", "lowest.outside", "lowest.rival"
        )
        .groupBy("home")
        .applyInArrow(_merge_block, _OUTCOME_SCHEMA)
        .transform(_merge_across_blocks)
    )


def _merge_all(points: Points, settings: CellSettings) -> DataFrame:
    """Run merge rounds until one cluster remains, and return all merges."""
    if len(points.sizes) > 1:
        raise ValueError("a hierarchy is built for one cohort at a time")
    clusters_df = points.frame.select("cohort", "id", "weight", "vec")
    merge_dfs = [create_local_df(clusters_df.sparkSession, [], _MERGE_SCHEMA)]
    cluster_count = points.total
    final_block_limit = settings.cell_points
    parallel_cells = get_task_slots(clusters_df)
    while cluster_count > 1:
        round_number = len(merge_dfs)
        log.debug("Ward sweep %d starts from %d clusters", round_number, cluster_count)
        if cluster_count <= final_block_limit:
            round_df = _merge_final_block(clusters_df)
        else:
            round_settings = replace(
                settings, seed=settings.seed + round_number
            ).coarsened(cluster_count, parallel_cells)
            round_df = _run_merge_round(
                clusters_df, dict.fromkeys(points.sizes, cluster_count), round_settings
            )
        pruned_df = round_df.withColumn("vec", expr("if(left_id IS NULL, vec, NULL)"))
        outcomes_df, active_count = store_with_observed_metric(
            pruned_df, "count_if(left_id IS NULL)"
        )
        if active_count == cluster_count:
            raise ValueError(
                "no two clusters can be merged; the points are not all finite"
            )
        merge_exprs = (
            "cohort",
            "left_id",
            "id",
            "height",
            "left_size",
            "weight",
            f"concat('{round_number}/', home)",
        )
        merge_dfs.append(
            outcomes_df.where("left_id IS NOT NULL").selectExpr(*merge_exprs)
        )
        clusters_df = outcomes_df.where("left_id IS NULL").select(*clusters_df.columns)
        cluster_count = active_count
        # After the first round, merges are mostly blocked by cell boundaries, so use larger cells.
        final_block_limit = cells.CELLS_PER_BLOCK * settings.cell_points
        parallel_cells = MIN_CELLS
    return reduce(DataFrame.union, merge_dfs)


@dataclass(frozen=True)
class Hierarchy:
    """The Ward tree for one cohort. Each cluster is identified by its smallest member id.

    ``members`` maps every row to its leaf (``point``), and ``merges`` combines the leaves into one cluster.
    A merge's ``site`` identifies the round and block that produced it. ``shared_leaves`` is the number of
    leaves with more than one row.
    """

    members: DataFrame
    merges: DataFrame
    shared_leaves: int

    @classmethod
    def build(
        cls, points: Points, settings: CellSettings = CellSettings()
    ) -> Hierarchy:
        """Build the exact tree, with one leaf per distinct point."""
        return cls(points.members(), _merge_all(points, settings), points.copy_groups)

    @classmethod
    def approximate(
        cls, points: Points, leaves: int = MICRO_CLUSTERS, seed: int = 42
    ) -> Hierarchy:
        """Build an approximate tree in linear time, using micro-clusters as leaves.

        Each point is assigned to its nearest seed from a bounded sample. The resulting micro-clusters are
        then merged using their actual sizes and centroids.
        """
        if not points.total:
            return cls.build(points)
        seed_vectors = arrays.to_matrix(
            points.coreset(leaves, seed).toArrow().sort_by("id")["vec"]
        )

        def assign_nearest_seed(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                nearest = arrays.nearest_rows(
                    arrays.to_matrix(batch["vec"]), seed_vectors
                )
                yield batch.append_column("seed", pa.array(nearest))

        assigned_df = materialize(
            points.frame.mapInArrow(
                assign_nearest_seed, f"{points.frame.schema.toDDL()}, seed bigint"
            )
        )
        micro_clusters = Points.weighted(
            assigned_df.groupBy("cohort", "seed").agg(
                F.min("id").alias("id"),
                F.sum("weight").alias("weight"),
                elementwise("sum(weight * vec[{i}]) / sum(weight)", points.width).alias(
                    "vec"
                ),
            )
        )
        point_leaves_df = assigned_df.join(
            prepare_lookup(
                micro_clusters.frame.selectExpr("seed", "id AS leaf"),
                micro_clusters.total,
            ),
            "seed",
        )
        members_df = points.spread(point_leaves_df.select("cohort", "id", "leaf")).drop(
            "point"
        )
        return cls(
            members_df.withColumnRenamed("leaf", "point"),
            _merge_all(micro_clusters, CellSettings()),
            micro_clusters.copy_groups,
        )

    def all_merges(self) -> DataFrame:
        """Return the merges for all rows. Duplicates of a point merge into it first, in id order, at height 0."""
        duplicates_df = self.members.where("id != point").select(
            "cohort", "point", "id"
        )
        ranked_df = with_positions(duplicates_df, ["point", "id"])
        first_positions_df = prepare_lookup(
            ranked_df.groupBy("point").agg(F.min("position").alias("first")),
            self.shared_leaves,
        )
        duplicate_merges_df = ranked_df.join(first_positions_df, "point").selectExpr(
            "cohort", "point", "id", "0D", "position - first + 1", "1L", "NULL"
        )
        return self.merges.union(duplicate_merges_df)

    def last_merges(self, count: int) -> list[Row]:
        """Return the last ``count`` merges by descending height, including merges of duplicates only if needed."""
        sort_keys = (
            expr(f"rint(height * {LEVELS_PER_UNIT})").desc(),
            desc("left_id"),
            desc("right_id"),
        )
        top_merges = self.merges.orderBy(*sort_keys).limit(count).collect()
        return (
            top_merges
            if len(top_merges) == count
            else self.all_merges().orderBy(*sort_keys).limit(count).collect()
        )

    def cut(self, k_values: Sequence[int]) -> DataFrame:
        """Cut the tree at each k and return every row with its labels in a ``clusters`` array.

        Labels are assigned by descending cluster size, then by cluster id.
        """
        cut_merges = self.last_merges(max(k_values) - 1)
        split_ids = [merge.right_id for merge in cut_merges]
        retained_merges_df = self.merges.where(~col("right_id").isin(split_ids))
        links_df = connected_components_by_group(
            retained_merges_df.selectExpr(
                "site", "cohort", "left_id AS source", "right_id AS target"
            ),
            "site",
        )
        roots_df = resolve_roots(links_df).withColumnRenamed("id", "point")
        root_id = when(col("id").isin(split_ids), col("id")).otherwise(
            coalesce("parent", "point")
        )
        labels = (
            map_lookup(
                _assign_cluster_labels(cut_merges, k_values), root_id, "array<int>"
            )
            if cut_merges
            else lit([0] * len(k_values))
        )
        joined_df = self.members.join(roots_df, ["point", "cohort"], "left")
        return joined_df.withColumn("clusters", labels).drop("parent", "point")


def _assign_cluster_labels(
    cut_merges: Sequence[Row], k_values: Sequence[int]
) -> dict[str, list[int]]:
    """Map each cluster in the finest cut to the label of its containing cluster at each k."""
    cluster_ids = {
        cluster_id
        for merge in cut_merges
        for cluster_id in (merge.left_id, merge.right_id)
    }
    labels = {cluster_id: [] for cluster_id in cluster_ids}
    for k in k_values:
        root_by_id = {cluster_id: cluster_id for cluster_id in cluster_ids}
        for merge in cut_merges[k - 1 :]:
            root_by_id[merge.right_id] = root_by_id[merge.left_id]
        sizes = {cut_merges[0].left_id: 0}
        for merge in cut_merges[: k - 1]:
            sizes.update(
                {merge.left_id: merge.left_size, merge.right_id: merge.right_size}
            )
        ranked_ids = sorted(
            sizes, key=lambda cluster_id: (-sizes[cluster_id], cluster_id)
        )
        for cluster_id in cluster_ids:
            labels[cluster_id].append(ranked_ids.index(root_by_id[cluster_id]))
    return labels
