"""Jaccard similarity self-join on word shingles, using a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each text gets one path of MinHash labels per tree. The sorted paths form a prefix trie in which similar texts share
long prefixes. The search starts at the leaves and shortens the matched prefix until it reaches the target recall,
verifying every candidate pair on the full shingle sets. A text exits early, with full recall, once it has been
compared with all of its possible matches, and the tries are rebuilt without it.

To distribute the search, the tries are partitioned at the shortest prefix it can need. Similar texts share several
of the resulting subtrees, so each text can skip its largest few, where boilerplate makes unrelated texts collide.
Subtrees with mostly the same texts are grouped into a *family*, so that a text is shuffled about once rather than
once per tree, and large families are split into tiles (block pairs). In families skewed by a shared template, texts
get an extra label (see `adstrata.llm.branches`) and are compared only within the resulting small branches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_set,
    concat_ws,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    row_number,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from adstrata.functions.arrays import to_matrix
from adstrata.llm import classes
from adstrata.llm.batches import TextBatch, map_texts, chunk_by_size, concat_ranges
from adstrata.llm.branches import (
    assign_branch_labels,
    first_match_mask,
    explode_branches,
)
from adstrata.llm.frames import (
    WORD_PATTERN,
    left_join_results,
    unused_column_name,
    text_or_empty,
)
from adstrata.llm.shelves import PartitionedStore, can_access_shared_folder
from adstrata.llm.shingles import LABEL_DTYPE, ShingleSets, min_hash_labels
from adstrata.operators.joins import prepare_unsized_lookup
from adstrata.runtime import write_aside

BLOCK_TEXTS = 1024
BLOCK_BYTES = 3 << 20

_BRANCH_KEYS = ("family", "place", "branch")
_TILE_KEYS = (*_BRANCH_KEYS, "low_block", "high_block")
_PARTNER_RULE_COLUMNS = (
    "in_clique",
    "apart",
    "clique_blocks",
    "blocks",
    "apart_blocks",
)
_SEARCH_COLUMNS = (
    "block",
    "item",
    "copies",
    "clique",
    "here",
    "anywhere",
    "labels",
    "signature",
    "text",
)
# Assigning branches or storing blocks moves each text twice, so it only pays off if tiling would copy it more often.
_LARGE_FAMILY_BLOCKS = 4
_CONSENSUS_SAMPLE_SIZE = 15
_STEP_VALUES = 1 << 18
_LARGE_TABLE_BYTES = 1 << 18


@dataclass(frozen=True)
class ForestSettings:
    """Similarity criteria and LSH forest parameters.

    A pair exactly at the ``threshold`` is found with probability at least ``recall``, and more similar pairs with
    higher probability, even though each text skips its ``spare_trees`` largest subtrees.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99999
    trees: int = 64
    spare_trees: int = 5
    depth: int = 7
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.shingle_words < 1
            or not 1 <= self.trees <= 64
        ):
            raise ValueError(
                "a forest needs a threshold in (0, 1], shingles of a word or more and 1 to 64 trees"
            )
        if self.recall_at(1) < self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall} at {self.threshold}"
            )

    def recall_at(self, prefix_len: int) -> float:
        """Return the probability that a pair at the threshold shares such a prefix in over ``spare_trees`` trees."""
        p_match = self.threshold**prefix_len
        tail_counts = range(self.spare_trees + 1)
        return 1 - sum(
            math.comb(self.trees, n) * p_match**n * (1 - p_match) ** (self.trees - n)
            for n in tail_counts
        )

    @cached_property
    def shortest_prefix(self) -> int:
        """The prefix length at which every search has reached the target recall."""
        return max(
            prefix_len
            for prefix_len in range(1, self.depth + 1)
            if self.recall_at(prefix_len) >= self.recall
        )


class _BlockAssignments(NamedTuple):
    """Member rows with their ``block``, and whether any is flagged ``is_busy`` (in a group with high block fan-out)."""

    rows: DataFrame
    any_busy: bool


def find_near_duplicates(
    docs: DataFrame,
    settings: ForestSettings = ForestSettings(),
    block_size: int = BLOCK_TEXTS,
) -> DataFrame:
    """Link documents with similar word shingle sets, adding ``n_links``, ``class_id`` and ``kept``.

    Words are split on ASCII whitespace and compared exactly. A text shorter than a shingle counts as one shingle,
    and a text with no words has no links. Every row counts as a document, so duplicate rows link to each other.
    See `with_duplicate_classes` for the output columns, tie-breaking and null ids.

    Exact duplicates need no pairwise comparison, nor do members of a hot group that are close to its consensus.
    Members with so much unique text that they can barely reach the threshold are compared in small branches. All
    other members are compared with their whole group, in ``block_size`` by ``block_size`` tiles read from stored
    blocks. Long texts are not chunked, and processing one takes about 20 times its size in memory.
    """
    nonblank_docs = docs.select("doc_id", "text").where(col("text").rlike(WORD_PATTERN))
    signature = map_texts(
        nonblank_docs,
        lambda texts: _compute_signatures(TextBatch.of(texts), settings),
        "binary",
    )
    doc_signatures = nonblank_docs.select(
        "doc_id", _digest().alias("digest"), signature.alias("signature")
    )
    items = write_aside(classes.deduplicate_items(doc_signatures, "doc_id"))

    item_families = write_aside(_assign_families(items, settings).join(items, "item"))
    item_lookup = prepare_unsized_lookup(
        item_families.selectExpr("first_id AS doc_id", "digest", "item").distinct()
    )
    texts = left_join_results(
        nonblank_docs, item_lookup, doc_id=col("doc_id"), digest=_digest()
    ).where("item IS NOT NULL")
    members = write_aside(
        item_families.drop("digest", "first_id").join(
            texts.select("item", text_or_empty().alias("text")).dropDuplicates(
                ["item"]
            ),
            "item",
        )
    )
    return classes.with_duplicate_classes(
        docs,
        "doc_id",
        _digest(),
        items,
        _compute_link_summaries(members, settings, block_size),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Keep exactly one row per duplicate class from `find_near_duplicates`, preserving the input columns."""
    row_col = unused_column_name(docs)
    canonical_docs = find_near_duplicates(
        docs.select("doc_id", "text", struct("*").alias(row_col)), settings
    ).where("kept")
    linked_docs = canonical_docs.where("n_links > 0").select(
        row_col, "doc_id", _digest().alias("digest")
    )
    linked_docs = linked_docs.dropDuplicates(["doc_id", "digest"])
    return (
        canonical_docs.where("n_links = 0")
        .select(f"{row_col}.*")
        .union(linked_docs.select(f"{row_col}.*"))
    )


def _digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _assign_families(items: DataFrame, settings: ForestSettings) -> DataFrame:
    """Assign items to families, with bitmasks of the trees used in that family (``here``) and in any (``anywhere``).

    All items rank subtrees in the same order, so two items that share more than ``spare_trees`` subtrees both keep
    the smallest. Any grouping into families would be correct. A subtree's family is the minimum item that shares a
    subtree with any of its items, which groups near-duplicates without computing a transitive closure.
    """
    path_bytes = settings.depth * LABEL_DTYPE.itemsize
    prefix_bytes = settings.shortest_prefix * LABEL_DTYPE.itemsize
    leaves = items.selectExpr(
        "item", "signature", f"explode(sequence(0, {settings.trees - 1})) AS tree"
    ).selectExpr(
        "item",
        "tree",
        f"xxhash64(tree, substring(signature, tree * {path_bytes} + 1, {prefix_bytes})) AS subtree",
    )
    subtrees = leaves.groupBy("subtree").agg(
        F.min("item").alias("smallest"), count("*").alias("size")
    )
    item_window = Window.partitionBy("item")
    selected_leaves = write_aside(
        leaves.join(write_aside(subtrees.where("size > 1")), "subtree")
        .withColumn(
            "crowding", row_number().over(item_window.orderBy(desc("size"), "tree"))
        )
        .where(col("crowding") > settings.spare_trees)
        .select(
            "item",
            "tree",
            "subtree",
            F.min("smallest").over(item_window).alias("smallest"),
        )
    )
    families = selected_leaves.groupBy("subtree").agg(
        F.min("smallest").alias("family"), count("*").alias("size")
    )
    return (
        selected_leaves.join(
            prepare_unsized_lookup(families.where("size > 1")), "subtree"
        )
        .groupBy("item", "family")
        .agg(expr("bit_or(shiftleft(1L, tree)) AS here"))
        .withColumn("anywhere", bit_or("here").over(item_window))
    )


def _compute_signatures(texts: TextBatch, settings: ForestSettings) -> pa.Array:
    """Compute each text's MinHash signature: its paths, concatenated in tree order."""
    labels = min_hash_labels(
        texts, settings.shingle_words, settings.trees * settings.depth, settings.seed
    )
    return pa.array([row.tobytes() for row in labels], pa.binary())


def _compute_link_summaries(
    members: DataFrame, settings: ForestSettings, block_size: int
) -> DataFrame:
    """Count the links within cliques and search tiles for the remaining links."""
    load = expr(
        f"least(1, greatest(1 / {block_size}, octet_length(text) / {BLOCK_BYTES}))"
    )
    members = members.withColumn("load", load)
    n_blocks = expr("ceil(sum(load)) AS blocks")
    large_families = prepare_unsized_lookup(
        members.groupBy("family").agg(n_blocks).where("blocks > 1")
    )
    cliques = write_aside(
        _find_cliques(members.join(large_families, "family"), settings)
    )

    members = members.join(cliques.drop("copies"), "item", "left").withColumn(
        "in_clique", expr("clique <=> family")
    )
    non_clique = members.join(large_families, "family", "left_semi").where(
        "NOT in_clique"
    )
    hot_families = prepare_unsized_lookup(
        non_clique.groupBy("family")
        .agg(n_blocks)
        .where(f"blocks >= {_LARGE_FAMILY_BLOCKS}")
    )
    tile_summaries = _search_tiles(
        _split_into_blocks(
            _assign_branches(members, hot_families, settings), large_families
        ),
        settings,
    )
    return tile_summaries.unionByName(classes.summarise_clique_links(cliques, "clique"))


def _assign_branches(
    members: DataFrame, hot_families: DataFrame, settings: ForestSettings
) -> DataFrame:
    """Assign each member to its family's root group, and to one branch per label from `assign_branch_labels`.

    Members flagged ``apart`` are not compared with each other. In the root group these are the members compared in
    branches instead; in a branch they are the members with negative slack.
    """
    root_rows = members.selectExpr(
        "*", "-1 AS place", "0L AS branch", "CAST(NULL AS array<bigint>) AS labels"
    )
    if hot_families.isEmpty():
        return root_rows.withColumn("apart", lit(False))
    hot_members = members.where("NOT in_clique").join(hot_families, "family")
    branch_labels = prepare_unsized_lookup(
        assign_branch_labels(hot_members, settings.shingle_words, settings.threshold)
    )
    root_rows = root_rows.join(
        branch_labels.selectExpr("family", "item", "true AS apart"),
        ["family", "item"],
        "left",
    )
    branch_rows = explode_branches(
        hot_members.join(branch_labels, ["family", "item"])
    ).withColumn("apart", col("slack") < 0)
    return root_rows.fillna({"apart": False}).union(
        branch_rows.select(root_rows.columns)
    )


def _split_into_blocks(
    members: DataFrame, large_families: DataFrame
) -> _BlockAssignments:
    """Partition each root group and branch into blocks of bounded size.

    Clique blocks are numbered first and ``apart`` blocks last, so each block's partners form a contiguous range.
    """
    conditions = {
        "clique_blocks": "in_clique",
        "blocks": "NOT in_clique AND NOT apart",
        "apart_blocks": "apart",
    }
    count_exprs = (
        expr(f"ceil(sum(if({condition}, load, 0))) AS {name}")
        for name, condition in conditions.items()
    )
    total_blocks = f"({' + '.join(conditions)})"
    mean_fanout = expr(
        f"{total_blocks} - (pow(clique_blocks, 2) + pow(apart_blocks, 2)) / {total_blocks}"
    )
    block_counts = (
        members.join(large_families, "family", "left_semi")
        .groupBy(*_BRANCH_KEYS)
        .agg(*count_exprs)
    )
    block_counts = prepare_unsized_lookup(
        block_counts.withColumn("is_busy", mean_fanout > _LARGE_FAMILY_BLOCKS)
    )
    apart_block = expr("blocks + pmod(xxhash64(item), apart_blocks)")
    rows = (
        members.join(block_counts, list(_BRANCH_KEYS), "left")
        .fillna({"clique_blocks": 0, "blocks": 1, "apart_blocks": 0, "is_busy": False})
        .withColumn(
            "block",
            when(col("apart"), apart_block).otherwise(classes.assign_block("blocks")),
        )
    )
    return _BlockAssignments(rows, any_busy=not block_counts.where("is_busy").isEmpty())


def _search_tiles(blocks: _BlockAssignments, settings: ForestSettings) -> DataFrame:
    """Search all tiles. High fan-out blocks are stored once, not replicated, if tasks can access the shared folder."""

    def search(tile: pa.Table) -> pa.Table:
        link_summaries = _search_tile(tile, settings)
        _release_arrow_memory(tile)
        return link_summaries

    def search_via_shuffle(df: DataFrame) -> DataFrame:
        tiles = _replicate_to_tiles(df).select(*_TILE_KEYS, *_SEARCH_COLUMNS)
        return tiles.groupBy(*_TILE_KEYS).applyInArrow(
            search, classes.LINK_SUMMARY_SCHEMA
        )

    if not (blocks.any_busy and can_access_shared_folder(blocks.rows.sparkSession)):
        return search_via_shuffle(blocks.rows)
    block_store = PartitionedStore.store(
        blocks.rows.where("is_busy").withColumn(
            "shelf", concat_ws("_", *_BRANCH_KEYS, "block")
        )
    )
    stored_blocks = block_store.rows.select(
        *_BRANCH_KEYS, "shelf", "block", *_PARTNER_RULE_COLUMNS
    ).distinct()
    tiles = (
        _replicate_to_tiles(stored_blocks)
        .groupBy(*_TILE_KEYS)
        .agg(collect_set("shelf").alias("shelves"))
        .drop(*_BRANCH_KEYS)
    )
    return search_via_shuffle(blocks.rows.where("NOT is_busy")).union(
        block_store.search(tiles, search, classes.LINK_SUMMARY_SCHEMA)
    )


def _release_arrow_memory(table: pa.Table) -> None:
    """Release unused Arrow memory after a large table. Workers are reused and would otherwise hold it across jobs."""
    if table.get_total_buffer_size() >= _LARGE_TABLE_BYTES:
        pa.default_memory_pool().release_unused()


def _replicate_to_tiles(df: DataFrame) -> DataFrame:
    """Replicate each row to one tile for each block that its own block must be compared with."""
    paired = df.withColumn(
        "partner",
        classes.explode_partner_blocks("(blocks + if(apart, 0, apart_blocks))"),
    )
    return paired.withColumns(
        {
            "low_block": least("block", "partner"),
            "high_block": greatest("block", "partner"),
        }
    )


def _find_cliques(members: DataFrame, settings: ForestSettings) -> DataFrame:
    """Find the items close to a large family's consensus, setting each item's ``clique`` to its minimum such family.

    The same small sample is replicated to every block of a family, so that all blocks compute the same consensus.
    """

    def filter_near_consensus(block: pa.Table) -> pa.Table:
        shingle_sets = ShingleSets(TextBatch.of(block["text"]), settings.shingle_words)
        is_sample = block["votes"].to_numpy()
        clique_members = block.filter(
            shingle_sets.near_consensus(is_sample, settings.threshold) & ~is_sample
        )
        _release_arrow_memory(block)
        return clique_members.select(["item", "copies", "family"])

    rank = row_number().over(Window.partitionBy("family").orderBy(xxhash64("item")))
    sample = (
        members.where(octet_length("text") <= BLOCK_BYTES)
        .withColumn("turn", rank)
        .where(f"turn <= {_CONSENSUS_SAMPLE_SIZE}")
    )
    columns = ("family", "item", "copies", "text")
    return (
        members.selectExpr(
            *columns, "false AS votes", "pmod(xxhash64(item), blocks) AS block"
        )
        .union(sample.selectExpr(*columns, "true", "explode(sequence(0L, blocks - 1))"))
        .groupBy("family", "block")
        .applyInArrow(
            filter_near_consensus, "item bigint, copies bigint, family bigint"
        )
        .groupBy("item", "copies")
        .agg(F.min("family").alias("clique"))
    )


def _search_tile(tile: pa.Table, settings: ForestSettings) -> pa.Table:
    """Traverse the tile's tries bottom-up, verifying the new candidate pairs at each prefix length."""
    n_rows = tile.num_rows
    blocks = tile["block"].to_numpy()
    # A diagonal tile compares one block with itself; other tiles only compare rows from different blocks.
    sides = (
        np.arange(n_rows) if tile["low_block"][0] == tile["high_block"][0] else blocks
    )
    cliques = tile["clique"].fill_null(-1).to_numpy()
    pending = (sides[:, None] < sides) & ((cliques[:, None] != cliques) | (cliques < 0))
    if (label_idx := tile["place"][0].as_py()) >= 0:
        pending &= first_match_mask(to_matrix(tile["labels"]), label_idx)
    tries = _PrefixTries(
        TextBatch.of(tile["signature"])
        .data.view(LABEL_DTYPE)
        .reshape(n_rows, settings.trees, settings.depth)
    )
    shingle_sets = ShingleSets(TextBatch.of(tile["text"]), settings.shingle_words)
    linked = np.zeros_like(pending)
    for left, right in _iter_prefix_candidates(
        tries, pending & shingle_sets.may_link(settings.threshold), settings
    ):
        linked[left, right] = shingle_sets.jaccard(left, right) >= settings.threshold

    # A pair can occur in several families. Count its link only in the family with the first subtree both texts use.
    left, right = np.nonzero(linked)
    family_trees, used_trees = (tile[name].to_numpy() for name in ("here", "anywhere"))
    common_trees = (
        tries.shared_trees(left, right, settings.shortest_prefix)
        & used_trees[left]
        & used_trees[right]
    )
    owns_link = (common_trees & -common_trees & family_trees[left]) != 0
    return classes.summarise_links(tile, left[owns_link], right[owns_link])


def _iter_prefix_candidates(
    tries: _PrefixTries, pending: np.ndarray, settings: ForestSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pending pairs that match at each prefix length, longest first, until all texts reach the recall."""
    text_idx = np.arange(tries.size)
    for prefix_len in range(settings.depth, 0, -1):
        if not (active := pending.any(axis=0) | pending.any(axis=1)).any():
            return
        if 2 * active.sum() <= len(text_idx):
            text_idx = text_idx[active]
            tries = _PrefixTries(tries.paths[active])
            pending = pending[np.ix_(active, active)]
        matched = tries.parting_at(prefix_len) & pending
        left, right = np.nonzero(matched)
        yield text_idx[left], text_idx[right]
        if settings.recall_at(prefix_len) >= settings.recall:
            return
        pending = pending & ~matched


class _PrefixTries:
    """One prefix trie per tree, represented as sorted paths and their longest common prefix (LCP) array."""

    def __init__(self, paths: np.ndarray):
        self.paths, self.size = paths, len(paths)
        self.order = np.lexsort(paths.transpose(2, 1, 0)[::-1])
        sorted_paths = np.take_along_axis(
            paths.transpose(1, 0, 2), self.order[:, :, None], axis=1
        )
        self.common = np.zeros(self.order.shape, np.int64)
        self.common[:, 1:] = np.logical_and.accumulate(
            sorted_paths[:, 1:] == sorted_paths[:, :-1], axis=2
        ).sum(axis=2)

    def _subtree_starts(self, prefix_len: int) -> np.ndarray:
        return np.maximum.accumulate(
            np.where(self.common.ravel() < prefix_len, np.arange(self.order.size), 0)
        )

    def parting_at(self, prefix_len: int) -> np.ndarray:
        """Return a mask of the text pairs whose common prefix has exactly ``prefix_len`` labels in some tree."""
        text_idx = self.order.ravel()
        starts = self._subtree_starts(prefix_len)
        pair_counts = self._subtree_starts(prefix_len + 1) - starts
        matched = np.zeros((self.size, self.size), bool)
        for chunk in chunk_by_size(pair_counts, _STEP_VALUES):
            counts = pair_counts[chunk]
            matched[
                np.repeat(text_idx[chunk], counts),
                text_idx[concat_ranges(starts[chunk], counts)],
            ] = True
        return matched | matched.T

    def shared_trees(
        self, left: np.ndarray, right: np.ndarray, prefix_len: int
    ) -> np.ndarray:
        """Return a bitmask of the trees in which each pair shares a prefix of length ``prefix_len``."""
        subtrees = np.empty(self.order.shape, np.int32)
        np.put_along_axis(
            subtrees,
            self.order,
            self._subtree_starts(prefix_len).reshape(self.order.shape),
            axis=1,
        )
        subtrees = np.ascontiguousarray(subtrees.T)
        bitmasks = np.zeros((len(left), 8), np.uint8)
        for chunk in chunk_by_size(np.full(len(left), len(self.order)), _STEP_VALUES):
            packed = np.packbits(
                subtrees[left[chunk]] == subtrees[right[chunk]],
                axis=1,
                bitorder="little",
            )
            bitmasks[chunk, : packed.shape[1]] = packed
        return bitmasks.view("<i8").ravel()
