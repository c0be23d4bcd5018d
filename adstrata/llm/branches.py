"""Partition large families of texts that share a template into small branches without missing a matching pair.

Two sets of sizes s and s' reach Jaccard similarity t if and only if they differ in at most
``(s + s') * (1 - t) / (1 + t)`` shingles, so each text contributes its share of that budget. A shingle unique to one
text in the family counts as a difference in all of its pairs. The text's share minus those shingles is its *slack*.

Templated pages have little or no slack. Two texts with negative slack cannot match. Two with little must have nearly
the same shared shingles: if these are partitioned into more slices than the sum of the two slacks, at least one slice
is identical (the pigeonhole filter of Arasu, Ganti and Kaushik, 2006). The hash of a slice is therefore an additional
blocking key, or *label*, and such texts only need to be compared when they share one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from adstrata.llm.batches import TextBatch, list_column, mix64
from adstrata.llm.shingles import ShingleSets, slack
from adstrata.operators.joins import prepare_unsized_lookup
from adstrata.runtime import write_aside

LABEL_COUNTS = (0, 1, 2, 3, 4, 6, 8)

_FINEST_SLICES = math.lcm(*LABEL_COUNTS[1:])
_PROFILE_SCHEMA = "family bigint, item bigint, slack double, slices array<bigint>"


def assign_branch_labels(
    family_texts: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return the texts that are cheaper to compare within branches, each with its ``slack`` and ``labels``.

    The input has ``family``, ``item``, ``text`` and the family's number of ``blocks``. Two returned texts of a
    family can match only if their slacks sum to at least 0 and they have the same label at the same index. More
    labels allow more slack but are less selective, so each family uses the value in `LABEL_COUNTS` with the
    largest measured saving. Texts with too much slack for that label count are filtered out.
    """
    assigned = family_texts.selectExpr(
        "family", "pmod(xxhash64(item), blocks) AS block", "item", "text"
    )
    # Pre-aggregate shingles within each block, so a template shingle costs one row per block rather than per text.
    vocabulary = assigned.groupBy("family", "block").applyInArrow(
        lambda block: _build_shingle_vocabulary(block, width),
        "family bigint, block bigint, shingle bigint, holders bigint",
    )
    singleton_shingles = (
        vocabulary.groupBy("family", "shingle")
        .agg(F.sum("holders").alias("holders"), F.min("block").alias("block"))
        .where("holders = 1")
        .select("family", "block", "shingle")
    )
    profiles = (
        assigned.groupBy("family", "block")
        .cogroup(write_aside(singleton_shingles).groupBy("family", "block"))
        .applyInArrow(
            lambda block, singletons: _build_profiles(
                block, singletons, width, threshold
            ),
            _PROFILE_SCHEMA,
        )
    )
    block_sizes = family_texts.groupBy("family", "blocks").agg(
        expr("count(*) / blocks AS block_texts")
    )
    labels_expr = "transform(array_repeat(0, cuts), (_, cut) -> xxhash64(filter(slices, (s, place) -> place % cuts = cut)))"
    candidates = (
        write_aside(profiles.join(prepare_unsized_lookup(block_sizes), "family"))
        .withColumn("cuts", explode(lit(list(LABEL_COUNTS))))
        .where("2 * slack < cuts")
        .withColumn("labels", expr(labels_expr))
    )
    selected = candidates.join(
        prepare_unsized_lookup(_select_best_cuts(candidates)), ["family", "cuts"]
    )
    return selected.select("family", "item", "slack", "labels")


def explode_branches(labelled: DataFrame) -> DataFrame:
    """Return one row per label, with its ``place`` and ``branch``. Labels hash into branches of about half a block."""
    exploded = labelled.selectExpr("*", "posexplode(labels) AS (place, label)")
    return exploded.withColumn("branch", expr("pmod(label, 2 * blocks)")).drop("label")


def first_match_mask(labels: np.ndarray, label_index: int) -> np.ndarray:
    """Return a mask of the row pairs whose first matching label is at ``label_index``."""
    mask = labels[:, label_index, None] == labels[:, label_index]
    for earlier_labels in labels.T[:label_index]:
        mask &= earlier_labels[:, None] != earlier_labels
    return mask


def _select_best_cuts(candidates: DataFrame) -> DataFrame:
    """Select each family's ``cuts`` to maximise the family-level comparisons saved minus those added in branches."""
    group_cols = ("family", "cuts")
    savings = candidates.groupBy(*group_cols).agg(expr("pow(count(*), 2) AS gain"))
    costs = (
        explode_branches(candidates)
        .groupBy(*group_cols, "place", "branch")
        .agg(
            expr(
                "pow(count_if(slack < 0), 2) - count(*) * (count(*) + max(block_texts)) AS gain"
            )
        )
    )
    gains = (
        savings.union(costs.select(savings.columns))
        .groupBy(*group_cols)
        .agg(F.sum("gain").alias("gain"))
    )
    return gains.groupBy("family").agg(
        expr("max_by(cuts, struct(gain, -cuts)) AS cuts")
    )


def _build_shingle_vocabulary(block: pa.Table, width: int) -> pa.Table:
    shingle_sets = ShingleSets(TextBatch.of(block["text"]), width)
    keys = {
        name: np.full(len(shingle_sets.hashes), block[name][0].as_py())
        for name in ("family", "block")
    }
    return pa.table(
        {
            **keys,
            "shingle": shingle_sets.hashes.view(np.int64),
            "holders": np.bincount(shingle_sets.shingles),
        }
    )


def _build_profiles(
    block: pa.Table, singletons: pa.Table, width: int, threshold: float
) -> pa.Table:
    """Compute each text's slack and a hash of each finest-grained slice of its shared shingles."""
    shingle_sets = ShingleSets(TextBatch.of(block["text"]), width)
    is_shared = ~np.isin(
        shingle_sets.hashes.view(np.int64), singletons["shingle"].to_numpy()
    )[shingle_sets.shingles]
    text_indices = shingle_sets.holders[is_shared]
    hashes = mix64(shingle_sets.hashes)[shingle_sets.shingles[is_shared]]
    slice_hashes = np.zeros((block.num_rows, _FINEST_SLICES), np.uint64)
    np.add.at(slice_hashes, (text_indices, hashes % _FINEST_SLICES), hashes)
    return pa.table(
        {
            "family": block["family"],
            "item": block["item"],
            "slack": slack(
                shingle_sets.sizes,
                np.bincount(text_indices, minlength=block.num_rows),
                threshold,
            ),
            "slices": list_column(
                np.arange(block.num_rows + 1) * _FINEST_SLICES,
                slice_hashes.view(np.int64).ravel(),
            ),
        }
    )
