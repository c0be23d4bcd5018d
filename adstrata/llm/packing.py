"""Pack documents into fixed-length training sequences, splitting only those that exceed the capacity.

At most two pieces longer than a third of the capacity fit in a sequence, so these are paired first by greedy
matching. The smaller pieces are then packed using best-fit decreasing. Both steps need only the piece count per
length, so the plan is computed once for the whole corpus from a histogram with at most ``capacity`` entries. Each
piece then looks up its placement by its rank among pieces of the same length.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    pmod,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from adstrata.functions.vectors import nested_literal
from adstrata.llm.batches import (
    TextBatch,
    list_column,
    map_texts,
    counts_to_offsets,
    concat_ranges,
    struct_column,
)
from adstrata.llm.frames import left_join_results, unused_column_name
from adstrata.llm.tokens import ENCODED_BYTES, TOKEN_ID_DTYPE, Encoder
from adstrata.operators.joins import prepare_lookup, prepare_unsized_lookup
from adstrata.runtime import create_local_df, write_aside

SEQUENCE_CAPACITY = 1024


class Placement(NamedTuple):
    """An assignment of equal-length pieces with ranks in [``first_rank``, ``end_rank``) to consecutive sequences.

    Starting at ``first_sequence``, each sequence holds ``per_sequence`` contiguous pieces beginning at ``offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    offset: int


def split_into_pieces(
    docs: DataFrame, encoder: Encoder, end_id: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split the token ids into pieces, one row per piece.

    Columns: doc_id, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``, ``ids``
    (little-endian uint32) and their checksum ``ids_crc32``. A document longer than the capacity is split into
    full-length pieces, with the remainder in the first piece. Null or empty text yields one piece of length 1.
    Duplicate rows each produce their own pieces. Other input columns are dropped.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def encode_and_split(texts: pa.Array) -> pa.Array:
        ids, offsets = broadcast_encoder.value.encode(TextBatch.of(texts))
        ids = np.insert(ids, offsets[1:], end_id)
        sizes = np.diff(offsets) + 1
        piece_counts = -(-sizes // capacity)
        starts = np.maximum(
            np.repeat(sizes - piece_counts * capacity, piece_counts)
            + capacity * concat_ranges(0, piece_counts),
            0,
        )
        bounds = np.append(
            np.repeat(counts_to_offsets(sizes)[:-1], piece_counts) + starts, len(ids)
        )
        packed_ids = TextBatch(
            ids.view(np.uint8), bounds * TOKEN_ID_DTYPE.itemsize
        ).column()
        return list_column(
            counts_to_offsets(piece_counts),
            struct_column(start=starts, length=np.diff(bounds), ids=packed_ids),
        )

    pieces = map_texts(
        docs,
        encode_and_split,
        "array<struct<start: bigint, length: bigint, ids: binary>>",
        ENCODED_BYTES,
    )
    # A non-outer explode would make the optimizer add a filter on the array size, encoding each text twice.
    exploded = docs.select("doc_id", posexplode_outer(pieces).alias("piece", "content"))
    return exploded.select("doc_id", "piece", "content.*").withColumn(
        "ids_crc32", crc32("ids")
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of `split_into_pieces`. The ``ids`` column is optional.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. Equal-length pieces are
    assigned by hash, so the result is deterministic regardless of partitioning.
    """
    pieces = write_aside(pieces)
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces do not have 1 to {capacity} tokens"
        )
    placements = plan_sequences(length_counts, capacity)

    placement_name = unused_column_name(pieces)
    plan = create_local_df(
        pieces.sparkSession,
        placements,
        ", ".join(f"{field} bigint" for field in Placement._fields),
    )
    plan = prepare_lookup(
        plan.select(struct("*").alias(placement_name)), len(placements)
    )
    rank_name = f"{placement_name}_rank"
    rank = col(rank_name)
    placement = col(placement_name)
    join_condition = (
        (col("length") == placement["length"])
        & (rank >= placement["first_rank"])
        & (rank < placement["end_rank"])
    )
    relative_rank = rank - placement["first_rank"]
    return (
        _with_ranks(pieces, rank_name, length_counts, capacity)
        .join(plan, join_condition)
        .drop("sequence_id", "offset")
        .withColumn(
            "sequence_id",
            placement["first_sequence"]
            + call_function("div", relative_rank, placement["per_sequence"]),
        )
        .withColumn(
            "offset",
            placement["offset"]
            + relative_rank % placement["per_sequence"] * col("length"),
        )
        .drop(rank_name, placement_name)
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' doc_ids and offsets.

    ``ids`` uses the same binary encoding as in `split_into_pieces`.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def plan_sequences(length_counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements from a histogram of piece lengths. Sequences with the same layout are handled as one range."""
    plan = _PackingPlan(capacity)
    remaining = dict(length_counts)
    large_lengths = sorted(length for length in length_counts if 3 * length > capacity)
    while large_lengths:
        longest = large_lengths[-1]
        candidates = large_lengths if remaining[longest] > 1 else large_lengths[:-1]
        fitting_lengths = candidates[: bisect_right(candidates, capacity - longest)]
        pair = [longest, *fitting_lengths[-1:]]
        num_sequences = min(remaining[length] // pair.count(length) for length in pair)
        plan.open(num_sequences, pair)
        for length in pair:
            remaining[length] -= num_sequences
        for length in {length for length in pair if not remaining[length]}:
            large_lengths.remove(length)
    for length in sorted(
        (length for length in length_counts if 3 * length <= capacity), reverse=True
    ):
        plan.best_fit(length, length_counts[length])
    return plan.placements


class _PackingPlan:
    """Bin-packing state: the placements so far, and sequence ranges indexed by remaining capacity."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.placements: list[Placement] = []
        self._sequences = 0
        self._placed: dict[int, int] = defaultdict(int)
        self._gaps: list[list[range]] = [[] for _ in range(capacity + 1)]

    def open(self, count: int, lengths: list[int]) -> None:
        """Open ``count`` new sequences, each holding pieces of the given lengths."""
        sequences = range(self._sequences, self._sequences + count)
        gap = self.capacity
        self._sequences += count
        for length in lengths:
            gap = self._fill(sequences, gap, length, 1)
        self._gaps[gap].append(sequences)

    def best_fit(self, length: int, count: int) -> None:
        """Place each piece in the smallest gap that fits it. That gap remains the best fit until no more pieces fit."""
        gap = length
        while count:
            gap = next(
                (size for size in range(gap, self.capacity) if self._gaps[size]),
                self.capacity,
            )
            per_sequence = min(gap // length, count)
            if not self._gaps[gap]:
                self.open(count // per_sequence, [])
            sequences = self._gaps[gap].pop()
            filled = sequences[: count // per_sequence]
            untouched = sequences[count // per_sequence :]
            if untouched:
                self._gaps[gap].append(untouched)
            self._gaps[self._fill(filled, gap, length, per_sequence)].append(filled)
            count -= per_sequence * len(filled)

    def _fill(self, sequences: range, gap: int, length: int, per_sequence: int) -> int:
        first_rank = self._placed[length]
        end_rank = self._placed[length] + per_sequence * len(sequences)
        self.placements.append(
            Placement(
                length,
                first_rank,
                end_rank,
                sequences.start,
                per_sequence,
                self.capacity - gap,
            )
        )
        self._placed[length] = end_rank
        return gap - per_sequence * length


def _with_ranks(
    pieces: DataFrame, rank_name: str, length_counts: Mapping[int, int], capacity: int
) -> DataFrame:
    """Add a column with each piece's zero-based rank among pieces of the same length.

    The n pieces of each length are hashed into O(sqrt(n)) buckets, and each bucket's ranks are offset by the total
    count of the preceding buckets. This keeps window partitions small even for the most frequent length.
    """
    num_buckets = nested_literal(
        [
            math.isqrt(length_counts.get(length, 0)) // 4 + 1
            for length in range(capacity + 1)
        ],
        "array<bigint>",
    )
    key_columns = ("doc_id", "piece", "ids_crc32")
    bucket = pmod(xxhash64(*key_columns), num_buckets[col("length")])
    bucket_sizes = pieces.groupBy("length", bucket.alias("lane")).count()
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    bucket_offsets = prepare_unsized_lookup(
        bucket_sizes.select("length", "lane", preceding_count.alias(rank_name))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", rank_name).orderBy(
            xxhash64(*key_columns), *key_columns
        )
    )
    return left_join_results(
        pieces, bucket_offsets, length=col("length"), lane=bucket
    ).withColumn(rank_name, col(rank_name) + rank_in_bucket - 1)
