"""Build each cohort's pivot tree from samples, one level per pass.

All nodes in a level are split in parallel, each by a task that reads only that node's small sample. As a result,
neither the per-task sample size nor the per-point routing cost grows with the cell count, except through tree depth.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from adstrata.functions import arrays
from adstrata.functions.pivot_tree import PivotTree
from adstrata.functions.vectors import map_lookup, stable_uniform

# Approximate cap on cells across all cohorts, since the trees are sent to every task: 90 MB at 20 features.
MAX_CELLS = 1 << 19
MAX_DEPTH = 12
SAMPLE_PER_CHILD = 32
MIN_SAMPLE_SIZE = 1_024
PIVOT_STEPS = 8

_CHILDREN_SCHEMA = "cohort string, parent bigint, place bigint, pivot array<double>, size double, cells bigint"


class _TreeLevel(NamedTuple):
    """A partially built tree with each node's target cell count, child count and sampling fraction."""

    tree: PivotTree
    cells: np.ndarray
    children: np.ndarray
    shares: np.ndarray

    @classmethod
    def plan(cls, tree: PivotTree, cells: np.ndarray, fan_out: int) -> _TreeLevel:
        """Plan the next level from ``cells``, the target cell counts of the most recently added nodes.

        Each node's branching factor is chosen to be uniform across its remaining levels.
        """
        cells = np.pad(
            cells.clip(1), (len(tree.sizes) - len(cells), 0), constant_values=1
        )
        levels = np.ceil(np.log(cells) / np.log(fan_out)).clip(1)
        child_counts = np.rint(cells ** (1 / levels)).astype(int)
        needs_split = cells > 1
        sample_sizes = np.maximum(
            MIN_SAMPLE_SIZE / needs_split.sum(), SAMPLE_PER_CHILD * child_counts
        )
        return cls(
            tree,
            cells,
            child_counts,
            needs_split * np.minimum(1.0, sample_sizes / tree.sizes),
        )


def build_pivot_trees(
    points: DataFrame,
    counts: Mapping[str, int],
    cells: Mapping[str, int],
    fan_out: int,
    seed: int,
) -> dict[str, PivotTree]:
    """Build a pivot tree per cohort, given its point count (``counts``) and approximate cell count (``cells``).

    ``points`` must have ``cohort``, ``id`` and ``vec`` columns. Each node has at most ``fan_out`` children.
    """
    scale_factor = min(1.0, MAX_CELLS / max(1, sum(cells.values())))
    trees = {cohort: PivotTree.root(count) for cohort, count in counts.items()}
    frontier = {
        cohort: np.array([int(cells[cohort] * scale_factor)]) for cohort in counts
    }
    base_df = points.select(
        "cohort", "vec", stable_uniform("id", seed).alias("draw"), expr("0L AS node")
    )
    for depth in range(MAX_DEPTH):
        levels = {
            name: _TreeLevel.plan(trees[name], targets, fan_out)
            for name, targets in frontier.items()
            if targets.max() > 1
        }
        if not levels:
            break
        max_fraction = map_lookup(
            {cohort: level.shares.max() for cohort, level in levels.items()},
            "cohort",
            "double",
        )
        sample_df = base_df.where(col("draw") < max_fraction)
        if depth:
            sample_df = sample_df.mapInArrow(
                partial(_sample_nodes, levels), sample_df.schema
            )
        frontier = {}
        for cohort, nodes in _split_nodes(sample_df, levels):
            trees[cohort] = trees[cohort].grown(
                arrays.to_matrix(nodes["pivot"]), nodes["parent"], nodes["size"]
            )
            frontier[cohort] = nodes["cells"].to_numpy()
    return trees


def _sample_nodes(
    levels: Mapping[str, _TreeLevel], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for cohort, rows in arrays.split_batch_by(batch.drop_columns("node"), "cohort"):
            nodes = levels[cohort].tree.cells_of(arrays.to_matrix(rows["vec"]))
            is_sampled = rows["draw"].to_numpy() < levels[cohort].shares[nodes]
            yield rows.append_column("node", pa.array(nodes)).filter(is_sampled)


def _split_nodes(
    sample_df: DataFrame, levels: Mapping[str, _TreeLevel]
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split the sampled nodes and yield each cohort's new child nodes, ordered by parent."""

    def split_node(node_sample: pa.Table) -> pa.Table:
        cohort = node_sample["cohort"][0].as_py()
        node = node_sample["node"][0].as_py()
        cells, children, fraction = (by_node[node] for by_node in levels[cohort][1:])
        vectors = arrays.to_matrix(node_sample.sort_by("draw")["vec"])
        pivots = arrays.run_lloyd(
            vectors, np.ones(len(vectors)), vectors[:children], PIVOT_STEPS
        )
        labels, counts = np.unique(
            arrays.nearest_rows(vectors, pivots), return_counts=True
        )
        # If a split fails to separate the points, do not split them again.
        child_cells = np.rint(cells * counts / len(vectors)).astype(np.int64) * (
            children < cells and len(labels) > 1
        )
        columns = [
            [cohort] * len(labels),
            [node] * len(labels),
            labels,
            arrays.to_vector_column(pivots[labels]),
            counts / fraction,
        ]
        return pa.table(
            [*columns, child_cells],
            ["cohort", "parent", "place", "pivot", "size", "cells"],
        )

    child_nodes = (
        sample_df.groupBy("cohort", "node")
        .applyInArrow(split_node, _CHILDREN_SCHEMA)
        .toArrow()
    )
    for batch in (
        child_nodes.sort_by([("parent", "ascending"), ("place", "ascending")])
        .combine_chunks()
        .to_batches()
    ):
        yield from arrays.split_batch_by(batch, "cohort")
