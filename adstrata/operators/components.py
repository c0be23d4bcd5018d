"""Join-based connected components that converge in a logarithmic number of passes, even on long chains."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from adstrata.functions.arrays import merge_labels
from adstrata.runtime import store_with_observed_metric, write_aside

HOPS_PER_PASS = 3
EDGES_PER_TASK = 100_000


def _store_and_count(df: DataFrame, condition: str) -> tuple[DataFrame, int]:
    return store_with_observed_metric(df, f"count_if({condition})", write_aside)


def _replace_with_parents(
    df: DataFrame, node_col: str, links_df: DataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` with its parent, if any, and record in ``linked`` whether it had one."""
    parents_df = links_df.selectExpr(
        "cohort", f"id AS {node_col}", "parent AS successor"
    )
    joined_df = df.join(parents_df, [node_col, "cohort"], "left")
    updates = {
        node_col: coalesce("successor", node_col),
        "linked": isnotnull("successor"),
    }
    return joined_df.withColumns(updates).drop("successor")


def resolve_roots(links_df: DataFrame) -> DataFrame:
    """Replace each ``parent`` in a forest (``cohort``, ``id``, ``parent``) with its root, using pointer jumping.

    Roots have no row. Each pass multiplies the number of hops that a link spans. Resolved links are excluded
    from later passes, so the few roots do not repeatedly become hot join keys.
    """
    links_df, unresolved_count = _store_and_count(
        links_df.withColumn("linked", lit(True)), "linked"
    )
    while unresolved_count:
        active_df = links_df.where("linked")
        for _ in range(HOPS_PER_PASS):
            active_df = _replace_with_parents(active_df, "parent", links_df)
        links_df, unresolved_count = _store_and_count(
            active_df.unionByName(links_df.where("NOT linked")), "linked"
        )
    return links_df.select("cohort", "id", "parent")


def connected_components_by_group(edges_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute `connected_components` separately for each group of edges. Each group must fit in memory."""

    def find_components(group: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [group["source"].to_numpy(), group["target"].to_numpy()]
        )
        node_ids, node_indices = np.unique(endpoints, return_inverse=True)
        parents = node_ids[
            merge_labels(np.arange(len(node_ids)), *np.split(node_indices, 2))
        ]
        links = pa.table(
            {
                "cohort": pa.repeat(group["cohort"][0], len(node_ids)),
                "id": node_ids,
                "parent": parents,
            }
        )
        return links.filter(parents != node_ids)

    node_type = edges_df.schema["source"].dataType.simpleString()
    return edges_df.groupBy("cohort", *group_cols).applyInArrow(
        find_components, f"cohort string, id {node_type}, parent {node_type}"
    )


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each node of a graph (``cohort``, ``source``, ``target``) to the smallest node in its component.

    Each node is linked to its smallest lower-id neighbour and the resulting trees are contracted, until the
    remaining edges fit in one task. The smallest node of a component has no output row.
    """
    root_dfs = []
    while True:
        oriented_df = edges_df.where("source != target").selectExpr(
            "cohort",
            "greatest(source, target) AS source",
            "least(source, target) AS target",
        )
        edges_df, edge_count = _store_and_count(oriented_df.distinct(), "true")
        if edge_count <= edges_per_task:
            break
        parents_df = edges_df.groupBy("cohort", col("source").alias("id")).agg(
            F.min("target").alias("parent")
        )
        root_dfs.append(resolve_roots(parents_df))
        edges_df = _replace_with_parents(
            _replace_with_parents(edges_df, "source", root_dfs[-1]),
            "target",
            root_dfs[-1],
        )
    links_df = reduce(
        DataFrame.unionByName, root_dfs, connected_components_by_group(edges_df)
    )
    return resolve_roots(links_df) if root_dfs else links_df
