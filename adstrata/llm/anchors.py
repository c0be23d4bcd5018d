"""Routing for exact passage matching: co-locate identical text windows without shuffling every window.

A window's *anchor* is the minimum hash of its fixed-length substrings, so identical windows have the same anchor
and adjacent windows usually share one (winnowing: Schleimer, Wilkerson and Aiken, 2003). If an anchor occurs in only
one document, its windows are unique to that document. Every other anchor is assigned an *owner*, the first piece of
text that contains it. A copied passage thus gets a single owner and is shuffled as one fragment instead of per window.

Anchors are deduplicated within each block of documents and shuffled as packed records, about one per ten bytes of
text. Even the most frequent anchor therefore costs only one record per block.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length, lit, pmod, xxhash64

from adstrata.functions.arrays import merge_labels
from adstrata.llm.batches import (
    Spans,
    TextBatch,
    chain,
    changes,
    uint64_windows,
    counts_to_parent_indices,
    concat_ranges,
    sliding_reduce,
    mix64,
)
from adstrata.operators.joins import prepare_unsized_lookup
from adstrata.operators.ranking import with_positions
from adstrata.runtime import store_with_observed_metric, get_task_slots, write_aside

# A fragment is an excerpt at byte offset ``start``; ``variant`` distinguishes different texts with the same doc_id.
FRAGMENT_SCHEMA = "doc_id bigint, variant bigint, start bigint, data binary"

_PACKED_RECORDS_SCHEMA = "block bigint, bucket bigint, records binary"
_OCCURRENCES_SCHEMA = f"{_PACKED_RECORDS_SCHEMA}, first_doc_id bigint"
_OCCURRENCE_DTYPE = np.dtype([("anchor", "<u4"), ("piece", "<u2"), ("shared", "?")])
_ANCHOR_OWNER_DTYPE = np.dtype([("anchor", "<u4"), ("owner", "<i8")])
_HASH_CHUNK_SIZE = 1 << 15


@dataclass(frozen=True)
class RoutingSettings:
    """Window and anchor widths in bytes, windows per piece, number of anchor buckets, and hash seed."""

    window: int
    anchor: int
    piece: int
    buckets: int
    seed: int


def assign_blocks(
    fragments: DataFrame, width: int, block_bytes: int
) -> tuple[DataFrame, int]:
    """Assign each fragment a ``block``, and also return the number of blocks of about ``block_bytes`` needed.

    A doc_id either fits in one block or, if it is oversized, gets several dedicated blocks. In that case its
    fragments are deduplicated, and long ones are split into overlapping chunks so that every window is in one chunk.
    """
    doc_sizes = fragments.groupBy("doc_id").agg(F.sum(length("data")).alias("size"))
    oversized_docs, total_bytes = store_with_observed_metric(
        doc_sizes,
        "sum(size)",
        lambda df: write_aside(df.where(f"size > {block_bytes}")),
    )
    num_blocks = max(math.ceil(total_bytes / block_bytes), get_task_slots(fragments))
    assigned = fragments.withColumn("block", pmod(xxhash64("doc_id"), lit(num_blocks)))
    if oversized_docs.isEmpty():
        return assigned, num_blocks

    part_counts = oversized_docs.selectExpr(
        "doc_id", f"ceil(size / {block_bytes}) AS parts"
    )
    block_offsets = prepare_unsized_lookup(
        with_positions(part_counts, ["doc_id"], weight="parts")
    )
    stride = block_bytes // 8
    chunks = (
        fragments.join(block_offsets, "doc_id")
        .distinct()
        .withColumn(
            "skipped", expr(f"explode(sequence(0, length(data) - {width}, {stride}))")
        )
        .withColumn("data", expr(f"substring(data, skipped + 1, {stride + width - 1})"))
        .withColumn("start", expr("start + skipped"))
        .withColumn(
            "block",
            expr(f"{num_blocks} + position + pmod(xxhash64(variant, start), parts)"),
        )
    )
    return (
        assigned.join(block_offsets, "doc_id", "left_anti").union(
            chunks.select(assigned.columns)
        ),
        num_blocks,
    )


def find_shared_fragments(fragments: DataFrame, routing: RoutingSettings) -> DataFrame:
    """Return the sub-fragments that may also occur in another document, each with its ``owner``.

    Every window shared by two documents is in a sub-fragment, and identical windows get the same owner.
    Input fragments must be at least one window long and have a ``block`` from `assign_blocks`.
    """
    blocks = fragments.groupBy("block")
    occurrences = blocks.applyInArrow(
        lambda block: _emit_anchor_occurrences(block, routing), _OCCURRENCES_SCHEMA
    )
    anchor_owners = occurrences.groupBy("bucket").applyInArrow(
        _resolve_anchor_owners, _PACKED_RECORDS_SCHEMA
    )
    return blocks.cogroup(anchor_owners.groupBy("block")).applyInArrow(
        lambda block, parcels: _extract_shared_fragments(block, parcels, routing),
        f"{FRAGMENT_SCHEMA}, owner bigint",
    )


def find_candidate_runs(
    texts: TextBatch, doc_ids: np.ndarray, width: int
) -> tuple[Spans, np.ndarray]:
    """Route within a single task: return the runs of windows that may occur in another document, and their groups.

    A shared anchor also selects the unique windows that overlap it, and one owner can cover unrelated
    passages. Here whole windows are used as anchors, so identical windows still end up in the same group.
    """
    starts = concat_ranges(texts.offsets[:-1], texts.lengths - width + 1)
    hashes = mix64(
        sliding_reduce(mix64(uint64_windows(texts.data)), width, chain, span=8)[starts]
    ).view(np.int64)
    position_bits = len(texts.data).bit_length()
    sorted_keys = np.sort(hashes >> position_bits << position_bits | starts)
    duplicate_indices = np.flatnonzero(~changes(sorted_keys >> position_bits))
    pairs = (
        sorted_keys[np.stack([duplicate_indices - 1, duplicate_indices])]
        & (1 << position_bits) - 1
    )

    is_candidate = np.zeros(len(texts.data), bool)
    is_candidate[pairs] = True
    runs = texts.runs(is_candidate)
    run_ids = np.zeros(len(texts.data), np.int32)
    run_ids[is_candidate] = counts_to_parent_indices(runs.lengths)
    groups = merge_labels(np.arange(len(runs.starts), dtype=np.int32), *run_ids[pairs])
    run_doc_ids = doc_ids[runs.owners]
    is_shared = np.isin(groups, groups[run_doc_ids != run_doc_ids[groups]])
    return runs.where(is_shared), groups[is_shared]


class _AnchorRuns(NamedTuple):
    """Runs of windows with the same anchor; ``keys`` packs the bucket (high bits) and the anchor (low 32 bits)."""

    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    pieces: np.ndarray
    rows: np.ndarray


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block so that piece numbering is deterministic when a task is rerun."""
    return block.sort_by(
        [(name, "ascending") for name in ("doc_id", "variant", "start", "data")]
    )


def _find_anchor_runs(texts: TextBatch, routing: RoutingSettings) -> _AnchorRuns:
    window_counts = texts.lengths - routing.window + 1
    piece_counts = -(-window_counts // routing.piece)
    rows = counts_to_parent_indices(piece_counts)
    piece_starts = texts.offsets[rows] + routing.piece * concat_ranges(0, piece_counts)
    piece_ends = np.minimum(
        piece_starts + routing.piece, texts.offsets[rows] + window_counts[rows]
    )
    is_boundary = np.zeros(len(texts.data), bool)
    is_boundary[piece_starts] = is_boundary[piece_ends] = True

    words = uint64_windows(texts.data)
    num_positions = piece_ends[-1]
    starts = []
    anchors = []
    for chunk_start in range(0, num_positions, _HASH_CHUNK_SIZE):
        chunk_end = min(chunk_start + _HASH_CHUNK_SIZE, num_positions)
        hashes = sliding_reduce(
            mix64(words[chunk_start : chunk_end + routing.window - 8] + routing.seed),
            routing.anchor,
            chain,
            span=8,
        )
        min_hashes = sliding_reduce(
            hashes, routing.window - routing.anchor + 1, np.minimum
        )
        run_starts = np.flatnonzero(
            changes(min_hashes) | is_boundary[chunk_start:chunk_end]
        )
        starts.append(chunk_start + run_starts)
        anchors.append(mix64(min_hashes[run_starts]))
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)

    keys = ((anchors >> 32) % routing.buckets << 32 | anchors & 0xFFFFFFFF).view(
        np.int64
    )
    pieces = np.searchsorted(piece_starts, starts, "right") - 1
    is_valid = starts < piece_ends[pieces]
    return _AnchorRuns(
        starts[is_valid],
        np.append(starts[1:], num_positions)[is_valid],
        keys[is_valid],
        pieces[is_valid],
        rows[pieces[is_valid]],
    )


def _pack_records(
    partition_keys: np.ndarray, dtype: np.dtype, *fields: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Pack records into one binary value per partition key. The records must be sorted by that key."""
    records = np.rec.fromarrays(fields, dtype=dtype)
    group_starts = np.flatnonzero(changes(partition_keys))
    packed = TextBatch(
        np.frombuffer(records.tobytes(), np.uint8),
        np.append(group_starts, len(records)) * dtype.itemsize,
    )
    return partition_keys[group_starts], packed.column()


def _unpack_records(
    parcels: pa.Table, dtype: np.dtype, *columns: str
) -> tuple[np.ndarray, ...]:
    """Return the unpacked records, followed by the given columns with their values repeated per record."""
    packed = TextBatch.of(parcels["records"])
    counts = packed.lengths // dtype.itemsize
    return packed.data.view(dtype), *(
        np.repeat(parcels[column].to_numpy(), counts) for column in columns
    )


def _emit_anchor_occurrences(block: pa.Table, routing: RoutingSettings) -> pa.Table:
    """Emit the block's distinct anchors by bucket, each with its first piece and whether multiple documents have it."""
    block = _sort_block(block)
    runs = _find_anchor_runs(TextBatch.of(block["data"]), routing)
    key_order = runs.keys.argsort()
    group_starts = np.flatnonzero(changes(runs.keys[key_order]))
    first_runs = np.minimum.reduceat(key_order, group_starts)
    last_runs = np.maximum.reduceat(key_order, group_starts)
    keys = runs.keys[first_runs]
    doc_ids = block["doc_id"].to_numpy()[runs.rows]
    is_shared = doc_ids[first_runs] != doc_ids[last_runs]
    buckets, records = _pack_records(
        keys >> 32, _OCCURRENCE_DTYPE, keys, runs.pieces[first_runs], is_shared
    )
    block_id, first_doc_id = (
        pa.repeat(block[name][0], len(buckets)) for name in ("block", "doc_id")
    )
    return pa.table(
        {
            "block": block_id,
            "bucket": buckets,
            "records": records,
            "first_doc_id": first_doc_id,
        }
    )


def _resolve_anchor_owners(parcels: pa.Table) -> pa.Table:
    """Return each block's shared anchors in this bucket, with their owners.

    Blocks with the same ``first_doc_id`` contain only that document, so an anchor found only in them is not shared.
    """
    occurrences, block_ids, first_doc_ids = _unpack_records(
        parcels, _OCCURRENCE_DTYPE, "block", "first_doc_id"
    )
    anchor_order = occurrences["anchor"].argsort()
    occurrences = occurrences.take(anchor_order)
    block_ids = block_ids[anchor_order]
    first_doc_ids = first_doc_ids[anchor_order]
    group_starts = np.flatnonzero(changes(occurrences["anchor"]))
    counts = np.diff(group_starts, append=len(occurrences))
    owners = np.repeat(
        np.minimum.reduceat(block_ids << 16 | occurrences["piece"], group_starts),
        counts,
    )
    has_multiple_docs = np.minimum.reduceat(
        first_doc_ids, group_starts
    ) < np.maximum.reduceat(first_doc_ids, group_starts)
    shared_indices = np.flatnonzero(
        np.repeat(has_multiple_docs, counts) | occurrences["shared"]
    )
    shared_indices = shared_indices[block_ids[shared_indices].argsort()]
    block_ids, records = _pack_records(
        block_ids[shared_indices],
        _ANCHOR_OWNER_DTYPE,
        occurrences["anchor"][shared_indices],
        owners[shared_indices],
    )
    return pa.table(
        {
            "block": block_ids,
            "bucket": pa.repeat(parcels["bucket"][0], len(block_ids)),
            "records": records,
        }
    )


def _extract_shared_fragments(
    block: pa.Table, parcels: pa.Table, routing: RoutingSettings
) -> pa.Table:
    """Extract the windows with shared anchors, merging adjacent windows that have the same owner."""
    if not parcels.num_rows:
        return block.slice(0, 0).rename_columns({"block": "owner"})
    block = _sort_block(block)
    texts = TextBatch.of(block["data"])
    runs = _find_anchor_runs(texts, routing)
    anchor_owners, buckets = _unpack_records(parcels, _ANCHOR_OWNER_DTYPE, "bucket")
    keys = buckets << 32 | anchor_owners["anchor"]
    key_order = keys.argsort()
    match_indices = key_order[np.searchsorted(keys[key_order], runs.keys, "right") - 1]
    owners = np.where(
        keys[match_indices] == runs.keys, anchor_owners["owner"][match_indices], -1
    )

    first_runs = np.flatnonzero(changes(owners) | changes(runs.pieces))
    last_runs = np.append(first_runs[1:], len(owners)) - 1
    first_runs, last_runs = (
        first_runs[owners[first_runs] >= 0],
        last_runs[owners[first_runs] >= 0],
    )
    rows = runs.rows[first_runs]
    starts = runs.starts[first_runs]
    return pa.table(
        {
            "doc_id": block["doc_id"].take(rows),
            "variant": block["variant"].take(rows),
            "start": block["start"].to_numpy()[rows] + starts - texts.offsets[rows],
            "data": texts.excerpts(
                starts, runs.ends[last_runs] - starts + routing.window - 1
            ).column(),
            "owner": owners[first_runs],
        }
    )
