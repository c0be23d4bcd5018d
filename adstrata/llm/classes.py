"""Group near duplicates into classes from verified links, without materialising the links.

A search first deduplicates exact copies into one *item*: a row with a unique ``item`` id, the content ``digest``,
the smallest source id (``first_id``) and the number of ``copies``. It then compares items in bounded-size tiles.
Each tile emits one *link summary* per linked item, regardless of how many links the item has in that tile.

A hot group of near duplicates would need a tile for every pair of its blocks. Members that are guaranteed to link
with each other form a *clique*, whose links are counted directly without comparing its blocks with each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from adstrata.functions.arrays import merge_labels
from adstrata.llm.frames import left_join_results
from adstrata.operators.components import connected_components
from adstrata.operators.joins import prepare_unsized_lookup
from adstrata.runtime import write_aside

LINK_SUMMARY_SCHEMA = "item bigint, links bigint, parent bigint"


def deduplicate_items(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate rows that differ only by id. Item ids are stable only after the result is materialised."""
    grouped = df.groupBy(*(name for name in df.columns if name != id_column))
    deduplicated = grouped.agg(
        F.min(id_column).alias("first_id"), count("*").alias("copies")
    )
    return deduplicated.withColumn("item", monotonically_increasing_id())


def summarise_links(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Return each linked item's link count in a tile, weighted by copies, and its component's representative."""
    copies = tile["copies"].to_numpy()
    items = tile["item"].to_numpy()
    num_rows = tile.num_rows
    link_counts = np.bincount(left, copies[right], num_rows) + np.bincount(
        right, copies[left], num_rows
    )
    parents = items[merge_labels(np.arange(num_rows), left, right)]
    has_links = link_counts > 0
    return pa.table(
        {
            "item": items[has_links],
            "links": link_counts[has_links].astype(np.int64),
            "parent": parents[has_links],
        }
    )


def summarise_clique_links(members: DataFrame, *clique_keys: str) -> DataFrame:
    """Return link summaries for the links within each clique, identified by the ``clique_keys`` columns."""
    totals = members.groupBy(*clique_keys).agg(
        F.sum("copies").alias("total"), F.min("item").alias("parent")
    )
    return members.join(prepare_unsized_lookup(totals), list(clique_keys)).selectExpr(
        "item", "total - copies AS links", "parent"
    )


def assign_block(num_blocks_expr: str) -> Column:
    """Hash an item to a block id. Items that are ``in_clique`` get one of ``clique_blocks`` negative ids."""
    return expr(
        f"if(in_clique, -1 - pmod(xxhash64(item), clique_blocks), pmod(xxhash64(item), {num_blocks_expr}))"
    )


def explode_partner_blocks(num_blocks_expr: str) -> Column:
    """Emit one row per opposite-side block that an item must be compared with, numbered as in `assign_block`."""
    first_block = "if(in_clique, 0L, -clique_blocks)"
    return explode(
        expr(
            f"if({first_block} < {num_blocks_expr}, sequence({first_block}, {num_blocks_expr} - 1), NULL)"
        )
    )


def with_duplicate_classes(
    df: DataFrame,
    id_column: str,
    digest: Column,
    items: DataFrame,
    link_summaries: DataFrame,
) -> DataFrame:
    """Add ``n_links``, ``class_id`` and ``kept`` to the source rows of ``items``.

    ``n_links`` counts the other rows linked to a row, including its exact duplicates. ``class_id`` is the smallest
    id in the connected component (nulls last), and ``kept`` flags the row with that id. If rows with different
    content share that id, only one content is kept; rows with the same id and content get the same flag.
    """
    link_summaries = write_aside(link_summaries)
    components = connected_components(
        link_summaries.selectExpr("'' AS cohort", "item AS source", "parent AS target")
    )
    links_and_roots = link_summaries.select("item", "links").unionByName(
        components.selectExpr("id AS item", "parent AS root"), allowMissingColumns=True
    )
    item_totals = links_and_roots.groupBy("item").agg(
        F.sum("links").alias("links"), F.min("root").alias("root")
    )
    linked_items = write_aside(
        items.join(item_totals, "item", "left")
        .selectExpr(
            "digest",
            "first_id",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(root, item) AS root",
        )
        .where("n_links > 0")
    )
    representatives = linked_items.groupBy("root").agg(
        expr("min(struct(first_id IS NULL AS unknown, first_id, digest)) AS head")
    )
    class_assignments = linked_items.join(
        prepare_unsized_lookup(representatives), "root"
    ).selectExpr(
        "digest", "n_links", "head.first_id AS class_id", "digest = head.digest AS kept"
    )
    is_singleton = isnull("n_links")
    row_id = col(id_column)
    return left_join_results(
        df, prepare_unsized_lookup(class_assignments), digest=digest
    ).withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "class_id": when(is_singleton, row_id).otherwise(col("class_id")),
            "kept": is_singleton | (col("kept") & row_id.eqNullSafe(col("class_id"))),
        }
    )
