"""Exact spatial self-join that avoids a cross join.

Each cohort is partitioned into the cells of a pivot tree. Oversized cells are hash-partitioned into
several blocks, which keeps blocks small even on skewed data. A search then takes two shuffles:

1. Points are shuffled to their home block, where each point's remaining search radius is computed.
2. Each point probes only the blocks whose cell intersects that radius. The tree gives a lower bound on
   the distance to every point in a cell, so no match is missed.

A task holds one block's own rows (the build side) and one Arrow batch of probe rows at a time.

In a dense region, where many points lie within one radius of each other, every point would probe every block.
A search with a `CommonRadius` gives such a region dedicated blocks, which exchange only one representative row each.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftright

from adstrata.functions import arrays
from adstrata.functions.crowds import DenseBalls
from adstrata.functions.pivot_tree import PivotTree
from adstrata.functions.vectors import map_lookup
from adstrata.operators.pivots import MAX_CELLS, build_pivot_trees
from adstrata.runtime import get_task_slots

CELLS_PER_BLOCK = 3
ROWS_PER_TASK = 16_384
MAX_CELL_GROWTH = 4
CELLS_PER_DENSE_REGION = 2

_TOLERANCE = 1e-6

PrepareFn = Callable[[pa.RecordBatch], Mapping[str, np.ndarray | pa.Array]]
BlockJoinFn = Callable[[pa.RecordBatch, pa.RecordBatch], Iterable[pa.RecordBatch]]


@dataclass(frozen=True)
class CellSettings:
    """Spatial partitioning settings. Only ``max_visits`` affects results: it makes a search approximate.

    A tree node has at most ``fan_out`` children. A cell is split into blocks of at most roughly ``block_points``
    points, which defaults to `CELLS_PER_BLOCK` times ``cell_points``.
    """

    cell_points: int = 2_048
    max_cells: int = MAX_CELLS
    seed: int = 0
    max_visits: int | None = None
    fan_out: int = 256
    block_points: int | None = None

    def cell_count(self, points: int) -> int:
        return min(self.max_cells, max(1, round(points / self.cell_points)))

    def coarsened(self, points: int, cells: int) -> CellSettings:
        """Return settings with larger cells for wide searches, provided the points still fill ``cells`` cells."""
        max_cell_points = MAX_CELL_GROWTH * self.cell_points
        return replace(
            self,
            cell_points=min(max(points // cells, self.cell_points), max_cell_points),
        )


class CommonRadius(NamedTuple):
    """A search radius shared by all points of a cohort, so that each pair only needs to be compared once.

    The radius is at least the cohort's entry in ``widths``. Points are not replicated between the blocks of a dense
    region. Instead, each block probes the others with one representative row, which ``envoy`` builds from the
    prepared block.
    """

    widths: Mapping[str, float]
    envoy: Callable[[pa.RecordBatch], pa.RecordBatch]


class _CohortLayout(NamedTuple):
    """Block layout of one cohort. Regions are tree nodes, then dense regions; ``bounds`` has each one's first block."""

    tree: PivotTree
    crowds: DenseBalls
    bounds: np.ndarray

    def blocks(self, place: int) -> range:
        return range(self.bounds[place], self.bounds[place + 1])


_Layout = dict[str, _CohortLayout]


def search(
    points: DataFrame,
    counts: Mapping[str, int],
    settings: CellSettings,
    *,
    prepare: PrepareFn,
    prepared_columns: str = "radius double",
    meet: BlockJoinFn,
    schema: str,
    common: CommonRadius | None = None,
) -> DataFrame:
    """Join each point with all points within its search radius.

    ``points`` has ``cohort``, ``id`` and ``vec``, and ``counts`` gives each cohort's row count. ``prepare``
    receives each block, sorted by id, and returns the ``prepared_columns``; a point with a negative ``radius``
    probes no other block. ``meet(build_batch, probe_batch)`` yields batches of ``schema``. It is called once
    to join a block with itself, and then for each batch of probe rows from other blocks. Rows carry their
    home block id in ``home``. With a ``common`` radius, two points in different blocks are compared
    only once.
    """
    layout = _build_layout(points, counts, settings, common)
    assigned_df = _placed(points, layout, settings)
    num_tasks = task_count(points, _block_count(layout), sum(counts.values()))
    route_fn = partial(_route_to_blocks, layout, prepare, settings.max_visits, common)
    return (
        assigned_df.repartitionById(num_tasks, "home")
        .sortWithinPartitions("home", "id")
        .mapInArrow(
            route_fn, f"{assigned_df.schema.toDDL()}, {prepared_columns}, stop int"
        )
        .repartitionById(num_tasks, shiftright("stop", 1))
        .sortWithinPartitions("stop")
        .mapInArrow(partial(_join_blocks, meet), schema)
    )


def with_home_blocks(
    points: DataFrame, counts: Mapping[str, int], settings: CellSettings
) -> DataFrame:
    """Add each point's block id as ``home``."""
    return _placed(points, _build_layout(points, counts, settings), settings)


def required_probes(
    points: DataFrame,
    counts: Mapping[str, int],
    settings: CellSettings,
    pairs: pa.Table,
) -> list[int]:
    """Return the minimum ``max_visits`` that `search` needs to find each pair (``cohort``, ``vec``, ``partner``)."""
    layout = _build_layout(points, counts, settings)
    probe_counts = []
    for cohort, cohort_pairs in (
        group
        for batch in pairs.to_batches()
        for group in arrays.split_batch_by(batch, "cohort")
    ):
        tree = layout[cohort].tree
        vectors = arrays.to_matrix(cohort_pairs["vec"])
        partners = arrays.to_matrix(cohort_pairs["partner"])
        target_cells = tree.cells_of(partners)
        target_distances = np.zeros(len(cohort_pairs))
        closer_counts = np.zeros(len(cohort_pairs), int)
        candidate_cells = list(
            tree.cells_within(vectors, np.linalg.norm(vectors - partners, axis=1))
        )
        for cell, indices, distances in candidate_cells:
            target_distances[indices] += distances * (target_cells[indices] == cell)
        for _, indices, distances in candidate_cells:
            closer_counts[indices] += distances < target_distances[indices]
        probe_counts += closer_counts.tolist()
    return probe_counts


def task_count(points: DataFrame, blocks: int, rows: int) -> int:
    """Return the task count for a stage over blocks. Set explicitly because AQE sizes by bytes, not compute cost."""
    tasks_by_rows = math.ceil(rows / ROWS_PER_TASK)
    return max(1, min(blocks, max(get_task_slots(points), tasks_by_rows)))


def _build_layout(
    points: DataFrame,
    counts: Mapping[str, int],
    settings: CellSettings,
    common: CommonRadius | None = None,
) -> _Layout:
    """Build each cohort's pivot tree, and use its samples to find dense regions and allocate blocks."""
    cell_counts = {
        cohort: settings.cell_count(count) for cohort, count in counts.items()
    }
    block_points = settings.block_points or CELLS_PER_BLOCK * settings.cell_points
    layout = {}
    for cohort, tree in build_pivot_trees(
        points, counts, cell_counts, settings.fan_out, settings.seed
    ).items():
        dense_regions = DenseBalls.find(
            tree,
            common.widths[cohort] if common else 0,
            CELLS_PER_DENSE_REGION * settings.cell_points,
        )
        blocks_per_cell = np.ceil(tree.sizes / block_points).clip(1) * tree.is_cell()
        block_counts = np.concatenate(
            [
                [_block_count(layout)],
                blocks_per_cell,
                np.ceil(dense_regions.sizes(tree) / block_points),
            ]
        )
        layout[cohort] = _CohortLayout(
            tree, dense_regions, block_counts.cumsum().astype(np.int32)
        )
    return layout


def _block_count(layout: _Layout) -> int:
    return int(next(reversed(layout.values())).bounds[-1]) if layout else 0


def _placed(points: DataFrame, layout: _Layout, settings: CellSettings) -> DataFrame:
    if _block_count(layout) == len(layout):
        block_by_cohort = {
            cohort: int(cohort_layout.bounds[0])
            for cohort, cohort_layout in layout.items()
        }
        return points.withColumn("home", map_lookup(block_by_cohort, "cohort", "int"))
    hashed_df = points.withColumn("home", F.hash("id", lit(settings.seed)))
    return hashed_df.mapInArrow(partial(_assign_home_blocks, layout), hashed_df.schema)


def _assign_home_blocks(
    layout: _Layout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map the hash in ``home`` to one of the blocks of the point's cell or dense region."""
    for batch in batches:
        for cohort, rows in arrays.split_batch_by(batch, "cohort"):
            (tree, dense_regions, bounds), vectors = layout[cohort], arrays.to_matrix(
                rows["vec"]
            )
            region_ids = dense_regions.places(vectors, tree.cells_of(vectors))
            block_ids = bounds[region_ids] + rows["home"].to_numpy() % (
                bounds[region_ids + 1] - bounds[region_ids]
            )
            yield rows.drop_columns("home").append_column(
                "home", pa.array(block_ids, pa.int32())
            )


def _with_routing_key(
    rows: pa.RecordBatch, block: int | np.ndarray, visiting: bool
) -> pa.RecordBatch:
    """Add a key that routes rows to ``block`` (scalar or per row) and sorts build rows just before probe rows."""
    return rows.append_column(
        "stop", pa.array(np.full(len(rows), 2 * block + visiting, np.int32))
    )


def _route_to_blocks(
    layout: _Layout,
    prepare: PrepareFn,
    max_visits: int | None,
    common: CommonRadius | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Prepare each block, emit its rows as the build side, and replicate them to the other blocks they probe."""
    for home_block, chunks in arrays.runs(batches, "home"):
        block = pa.concat_batches(list(chunks))
        for name, values in prepare(block).items():
            block = block.append_column(name, pa.array(values))
        yield _with_routing_key(block, home_block, visiting=False)
        cohort_layout = layout[block["cohort"][0].as_py()]
        vectors = arrays.to_matrix(block["vec"])
        radii = block["radius"].to_numpy()
        region_id = np.searchsorted(cohort_layout.bounds, home_block, "right") - 1
        # A dense region is probed by the cells and by earlier dense regions, so it never needs to probe them.
        for dense_region, indices in cohort_layout.crowds.reached(
            vectors, radii + _TOLERANCE, after=region_id
        ):
            probe_batch = block.take(indices)
            yield from (
                _with_routing_key(probe_batch, target, visiting=True)
                for target in cohort_layout.blocks(dense_region)
            )
        if region_id >= len(cohort_layout.tree.sizes):
            sibling_blocks = np.setdiff1d(cohort_layout.blocks(region_id), [home_block])
            yield _with_routing_key(
                common.envoy(block).take(np.zeros_like(sibling_blocks)),
                sibling_blocks,
                visiting=True,
            )
            continue
        if max_visits is not None and max_visits < len(cohort_layout.bounds):
            radii = cohort_layout.tree.gaps_to_nth(vectors, radii, max_visits + 1)
        for cell, indices, _ in cohort_layout.tree.cells_within(
            vectors, radii + _TOLERANCE
        ):
            probe_batch = block.take(indices)
            for target in cohort_layout.blocks(cell):
                # Alternate the probe direction across block pairs to balance the load.
                if target != home_block and not (
                    common and (target < home_block) == (target + home_block) % 2
                ):
                    yield _with_routing_key(probe_batch, target, visiting=True)


def _join_blocks(
    meet: BlockJoinFn, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer each block's build rows and stream probe batches against them. Probes of an empty block are skipped."""
    current_block, build_batch = None, None
    for routing_key, chunks in arrays.runs(batches, "stop"):
        if routing_key % 2 == 0:
            current_block = routing_key // 2
            build_batch = pa.concat_batches(list(chunks))
            yield from meet(build_batch, build_batch)
        elif routing_key // 2 == current_block:
            for probe_batch in chunks:
                yield from meet(build_batch, probe_batch)
