"""Exact substring deduplication across documents, using run-length Burrows-Wheeler indexes.

A corpus is too large to index in one task, so `find_shared_fragments` first drops provably unique text and groups
the rest so that identical windows are co-located. Each task then indexes the earlier documents in its groups,
queries the index with the later ones, and marks the positions whose matching statistic reaches the window width.

A group too large for one task is split by salting. Windows with no match in their subgroup are searched again,
using the whole window as the anchor. Each subgroup deduplicates its windows, so oversized groups shrink quickly.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    expr,
    length,
    lit,
    pmod,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from adstrata.llm.anchors import (
    FRAGMENT_SCHEMA,
    RoutingSettings,
    assign_blocks,
    find_candidate_runs,
    find_shared_fragments,
)
from adstrata.llm.batches import (
    TextBatch,
    changes,
    limit_arrow_batch_size,
    concat_ranges,
)
from adstrata.llm.frames import left_join_results, text_or_empty
from adstrata.llm.run_index import RunIndex
from adstrata.operators.joins import prepare_unsized_lookup
from adstrata.runtime import store_with_observed_metric, get_task_slots, write_aside

BLOCK_BYTES = 4 << 20

_MIN_ANCHOR_BYTES = 8
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs in a document with a smaller doc_id.

    Adds ``removed_spans``, the maximal removed ranges as UTF-8 byte offsets [``start``, ``end``), and
    ``kept_bytes``, the remaining content. A span may split a multi-byte character, so ``kept_bytes`` is binary.

    Matches are evaluated on the original input, may overlap, and never cross document boundaries. Repeats within a
    document, or between rows with the same doc_id, are not removed. Rows with a null doc_id are excluded from
    matching. Each search task holds about ``block_bytes`` of text, regardless of text length or doc_id skew.
    """
    if min_bytes < _MIN_ANCHOR_BYTES or block_bytes < 64 * min_bytes:
        raise ValueError(
            f"passages need at least {_MIN_ANCHOR_BYTES} bytes, and blocks 64 times their length"
        )
    limit_arrow_batch_size(docs)
    content = text_or_empty().cast("binary")
    text_hash = xxhash64("text")
    fragments = docs.select(
        col("doc_id").cast("bigint"),
        text_hash.alias("variant"),
        expr("0L AS start"),
        content.alias("data"),
    ).where(f"doc_id IS NOT NULL AND length(data) >= {min_bytes}")
    spans = _merged(_find_repeated_spans(fragments, min_bytes, block_bytes))
    docs_with_spans = left_join_results(
        docs, spans, doc_id=col("doc_id"), variant=text_hash
    )
    docs_with_spans = docs_with_spans.withColumn(
        "removed_spans", coalesce("removed_spans", array())
    )
    return docs_with_spans.withColumn(
        "kept_bytes", _remove_spans(content, col("removed_spans"))
    )


def _find_repeated_spans(
    fragments: DataFrame, width: int, block_bytes: int
) -> DataFrame:
    """Return possibly overlapping spans (doc_id, variant, start, end) that cover exactly the repeated windows."""
    span_dfs = []
    anchor_bytes = max(_MIN_ANCHOR_BYTES, width * 16 // 25)
    while True:
        block_fragments, num_blocks = assign_blocks(fragments, width, block_bytes)
        routing = RoutingSettings(
            width, anchor_bytes, block_bytes // 64, num_blocks, seed=len(span_dfs)
        )
        shared_fragments, total_bytes = _materialise_fragments(
            find_shared_fragments(block_fragments, routing)
        )
        shards = _assign_shards(
            shared_fragments, total_bytes, block_bytes // 2, routing.seed
        ).groupBy("shard")
        results, total_bytes = _materialise_fragments(
            shards.applyInArrow(
                lambda shard: _match_shard(shard, width),
                f"{FRAGMENT_SCHEMA}, end bigint",
            )
        )
        span_dfs.append(results.where("data IS NULL").drop("data"))
        if not total_bytes:
            return reduce(DataFrame.unionByName, span_dfs)
        fragments = results.where("data IS NOT NULL").drop("end")
        anchor_bytes = width


def _materialise_fragments(fragments: DataFrame) -> tuple[DataFrame, int]:
    """Materialise fragments and count their bytes. Upstream shuffle files are deleted eagerly to save disk space."""
    conf = fragments.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, True)
    try:
        return store_with_observed_metric(fragments, "sum(length(data))", write_aside)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)


def _assign_shards(
    fragments: DataFrame, total_bytes: int, shard_bytes: int, seed: int
) -> DataFrame:
    """Shard fragments by ``owner``. A group larger than half a shard is salted into several ``parts``."""
    num_shards = max(math.ceil(total_bytes / shard_bytes), get_task_slots(fragments))
    salt_counts = fragments.groupBy("owner").agg(
        expr(f"ceil(2 * sum(length(data)) / {shard_bytes}) AS parts")
    )
    salted = fragments.join(
        prepare_unsized_lookup(salt_counts.where("parts > 1")), "owner", "left"
    ).fillna({"parts": 1})
    salt = pmod(xxhash64("doc_id", "variant", "start", lit(seed)), "parts")
    sharded = salted.withColumn(
        "shard", pmod(xxhash64("owner", salt), lit(num_shards)).cast("int")
    )
    # Matching is CPU-heavy on little data, so AQE must not coalesce these partitions based on their size.
    shuffle_partitions = int(
        fragments.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return sharded.repartitionById(
        min(num_shards, max(shuffle_partitions, get_task_slots(fragments))), "shard"
    )


def _match_shard(shard: pa.Table, width: int) -> pa.Table:
    """Return the shard's repeated spans (null ``data``) and its salted groups' unmatched fragments (with ``data``)."""
    texts = TextBatch.of(shard["data"])
    is_repeated = _mark_repeated_windows(texts, shard["doc_id"].to_numpy(), width)
    is_salted = shard["parts"].to_numpy() > 1
    salted_window_mask = np.zeros_like(is_repeated)
    salted_window_mask[
        concat_ranges(
            texts.offsets[:-1][is_salted], texts.lengths[is_salted] - width + 1
        )
    ] = True

    def build_span_table(mask: np.ndarray, with_data: bool) -> pa.Table:
        runs = texts.runs(mask)
        row_indices = runs.owners
        lengths = runs.lengths + width - 1
        starts = (
            shard["start"].to_numpy()[row_indices]
            + runs.starts
            - texts.offsets[row_indices]
        )
        data = (
            texts.excerpts(runs.starts, lengths).column()
            if with_data
            else pa.nulls(len(row_indices), pa.binary())
        )
        key_columns = {
            name: shard[name].take(row_indices) for name in ("doc_id", "variant")
        }
        return pa.table(
            {**key_columns, "start": starts, "data": data, "end": starts + lengths}
        )

    return pa.concat_tables(
        [
            build_span_table(is_repeated, with_data=False),
            build_span_table(salted_window_mask & ~is_repeated, with_data=True),
        ]
    )


def _mark_repeated_windows(
    texts: TextBatch, doc_ids: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the windows that also occur in an earlier document among these fragments.

    Each group's documents are first matched against an index of its earliest document, which handles exact copies.
    The remaining content is compared pairwise, as in a merge sort: the earlier side of each pair is indexed, the
    later side is matched against it and its matching windows are dropped, and the two are merged for the next round.
    """
    runs, groups = find_candidate_runs(texts, doc_ids, width)
    order = np.lexsort([doc_ids[runs.owners], groups])
    starts = runs.starts[order]
    lengths = runs.lengths[order]
    is_group_start = changes(groups[order])
    doc_ranks = np.cumsum(is_group_start | changes(doc_ids[runs.owners[order]]))
    group_offsets = np.maximum.accumulate(doc_ranks * is_group_start)
    doc_ranks -= group_offsets

    candidates = texts.excerpts(starts, lengths + width - 1)
    window_starts = concat_ranges(candidates.offsets[:-1], lengths)
    is_unmatched = np.zeros(len(candidates.data), bool)
    is_unmatched[window_starts] = True
    is_unmatched[
        _find_matching_windows(
            candidates, is_unmatched, group_offsets, doc_ranks > 0, width
        )
    ] = False
    is_active = np.repeat(doc_ranks > 0, candidates.lengths)
    doc_ranks = np.maximum(doc_ranks - 1, 0)
    while doc_ranks.any():
        is_unmatched[
            _find_matching_windows(
                candidates,
                is_unmatched & is_active,
                group_offsets + doc_ranks // 2,
                doc_ranks % 2 == 1,
                width,
            )
        ] = False
        doc_ranks //= 2

    is_repeated = np.zeros(len(texts.data), bool)
    is_repeated[concat_ranges(starts, lengths)] = ~is_unmatched[window_starts]
    return is_repeated


def _find_matching_windows(
    texts: TextBatch,
    window_mask: np.ndarray,
    pair_ids: np.ndarray,
    is_later: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return the start offsets of selected windows in each pair's later texts that also occur in its earlier texts."""
    runs = texts.runs(window_mask)
    pair_ids = pair_ids[runs.owners]
    is_later = is_later[runs.owners]
    lengths = runs.lengths + width - 1
    complete_pairs = np.intersect1d(pair_ids[is_later], pair_ids[~is_later])
    if not len(complete_pairs):
        return complete_pairs
    in_complete_pair = np.isin(pair_ids, complete_pairs)
    collection_ids = np.searchsorted(complete_pairs, pair_ids)
    earlier = in_complete_pair & ~is_later
    later = in_complete_pair & is_later
    index = RunIndex(
        texts.excerpts(runs.starts[earlier], lengths[earlier]), collection_ids[earlier]
    )
    patterns = texts.excerpts(runs.starts[later], lengths[later])
    match_lengths = index.matching_statistics(patterns, collection_ids[later], width)
    return concat_ranges(runs.starts[later], lengths[later])[match_lengths == width]


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one ``removed_spans`` array per text."""
    preceding_rows = (
        Window.partitionBy("doc_id", "variant")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_span = "reach IS NULL OR start > reach"
    return (
        spans.withColumn("reach", F.max("end").over(preceding_rows))
        .groupBy("doc_id", "variant")
        .agg(
            expr(
                f"sort_array(collect_list(start) FILTER (WHERE {starts_new_span})) AS start"
            ),
            expr(
                f"sort_array(array_append(collect_list(reach) FILTER (WHERE {starts_new_span}), max(`end`))) AS `end`"
            ),
        )
        .select("doc_id", "variant", arrays_zip("start", "end").alias("removed_spans"))
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return the bytes outside all spans. ``content`` is wrapped in a one-element array so it is evaluated once."""

    def concat_uncovered_bytes(data: Column) -> Column:
        starts = array_prepend(spans["end"], lit(0).cast("bigint"))
        ends = array_append(spans["start"], length(data).cast("bigint"))
        parts = zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )
        return array_join(parts, "").cast("binary")

    return transform(array(content), concat_uncovered_bytes)[0]
