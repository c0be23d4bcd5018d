"""Find all word pairs at edit distance 1 with a variable-length gram (VGRAM) index (Li, Wang and Yang, 2007).

Frequent grams have long posting lists, so they are extended until they are rare. Each word is decomposed into such
grams, each of which depends on a known span of the word. This bounds the number of grams that a single edit can
affect, so a candidate that is missing more of the word's grams can be pruned.

A word's posting lists are merged in two steps. First, the two shortest lists that no single edit can both affect
are probed, which gives no false negatives. Then, instead of reading the other lists, the gram bitmap stored in each
posting is used to count the missing grams.

Words are compared in *length bands*: words of one length with each other, and with words one character longer. A
band's grams are at most half as long as its words, so some gram survives any edit and no word needs a full scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    levenshtein,
    lit,
    octet_length,
    sequence,
    when,
)

from adstrata.functions.arrays import split_batch_by
from adstrata.llm.batches import chain, limit_arrow_batch_size, mix64
from adstrata.runtime import write_aside

# Sentinel that pads both ends of every word; it is outside the Unicode range.
_BOUNDARY_CODE_POINT = 0x110000
# Spark's levenshtein takes quadratic time, so longer words are compared by binary search for their common prefix.
_SHORT_WORD_LENGTH = 64
_ENTRY_SCHEMA = "word string, n bigint, bitmap bigint, affected int, list bigint, blocks int, seeks boolean"


@dataclass(frozen=True)
class GramSettings:
    """Index tuning parameters, which affect performance but never the result.

    A gram is extended if it occurs more than ``frequent`` times in its band. The dictionary keeps the top
    ``max_dictionary`` of those by count, and posting lists longer than ``block_words`` are split across tasks.
    """

    shortest: int = 2
    longest: int = 8
    frequent: int = 32
    max_dictionary: int = 500_000
    block_words: int = 4_096

    def longest_in(self, band: int) -> int:
        """Return the maximum gram length for a band, identified by the padded length of its shorter words."""
        return min(self.longest, band // 2)


class GramDictionary(NamedTuple):
    """Sorted hashes and occurrence counts of the frequent grams. Infrequent grams are pruned."""

    hashes: np.ndarray
    counts: np.ndarray
    settings: GramSettings

    @classmethod
    def of(
        cls, vocabulary: DataFrame, settings: GramSettings = GramSettings()
    ) -> GramDictionary:
        """Build the dictionary by counting the grams in the ``word`` column."""
        frequent_grams = (
            vocabulary.select("word")
            .mapInArrow(partial(_count_grams, settings), "hash bigint, count bigint")
            .groupBy("hash")
            .agg(F.sum("count").alias("count"))
            .where(col("count") > settings.frequent)
        )
        top_grams = (
            frequent_grams.orderBy(desc("count"), "hash")
            .limit(settings.max_dictionary)
            .toArrow()
            .sort_by("hash")
        )
        # Append a zero-count sentinel so that searchsorted always returns a valid index.
        hashes = top_grams["hash"].to_numpy()
        counts = top_grams["count"].to_numpy()
        return cls(
            np.append(hashes, np.iinfo(np.int64).max), np.append(counts, 0), settings
        )

    def occurrences(self, hashes: np.ndarray) -> np.ndarray:
        """Return the occurrence count of each gram, or 0 if it was pruned."""
        indices = np.searchsorted(self.hashes, hashes.view(np.int64))
        return self.counts[indices] * (self.hashes[indices] == hashes.view(np.int64))

    def decompose(self, code_points: np.ndarray, band: int) -> Grams:
        """Decompose equal-length words into the shortest infrequent gram at each position."""
        max_length = self.settings.longest_in(band)
        positions = np.arange(code_points.shape[1])
        hashes = np.zeros_like(code_points)
        ends = np.zeros(code_points.shape, np.int64)
        active = np.ones(code_points.shape, bool)
        for size, gram_hashes in _grams_by_size(code_points, band, max_length):
            active = active[:, : gram_hashes.shape[1]]
            word_idx, starts = np.nonzero(active)
            hashes[word_idx, starts], ends[word_idx, starts] = (
                gram_hashes[active],
                starts + size,
            )
            if self.settings.shortest <= size < max_length:
                active[word_idx, starts] = self.occurrences(gram_hashes[active]) > 0
        # A gram is dropped if the previous gram covers it, so it also depends on the preceding character.
        keep_mask = np.diff(ends, axis=1, prepend=0) > 0
        return Grams(
            hashes,
            keep_mask,
            np.maximum(positions - 1, ends - max_length).clip(0),
            ends,
        )


class Grams(NamedTuple):
    """Gram hashes, the ``kept`` mask and the span that each gram depends on, indexed by word and position."""

    hashes: np.ndarray
    kept: np.ndarray
    depends_from: np.ndarray
    ends: np.ndarray

    def most_affected(self) -> np.ndarray:
        """Return the maximum number of grams that a single edit can change or drop in each word."""
        deltas = np.zeros((len(self.kept), self.kept.shape[1] + 1), np.int32)
        word_idx = np.nonzero(self.kept)[0]
        np.add.at(deltas, (word_idx, self.depends_from[self.kept]), 1)
        np.add.at(deltas, (word_idx, self.ends[self.kept]), -1)
        return deltas.cumsum(axis=1, dtype=np.int32).max(axis=1)

    def bitmaps(self) -> np.ndarray:
        """Return a 64-bit bitmap per word, in which each of its grams sets one bit."""
        return np.bitwise_or.reduce(
            self.kept.astype(np.uint64) << (mix64(self.hashes) >> 58), axis=1
        ).view(np.int64)

    def cheapest_two(self, costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of each word's lowest-cost pair of grams with disjoint dependency spans."""
        min_cost_by_end = np.full((len(costs), costs.shape[1] + 1), np.inf)
        np.minimum.at(
            min_cost_by_end, (np.arange(len(costs))[:, None], self.ends), costs
        )
        min_left_cost = np.take_along_axis(
            np.minimum.accumulate(min_cost_by_end, axis=1), self.depends_from, axis=1
        )
        right = (min_left_cost + costs).argmin(axis=1, keepdims=True)
        is_disjoint = self.ends <= np.take_along_axis(self.depends_from, right, axis=1)
        return np.where(is_disjoint, costs, np.inf).argmin(axis=1), right[:, 0]


def find_one_edit_pairs(
    vocabulary: DataFrame, settings: GramSettings = GramSettings()
) -> DataFrame:
    """Return the distinct word pairs that differ by one inserted, deleted or substituted code point.

    ``vocabulary`` must be a materialised table of distinct, non-null ``word`` values with a count ``n``. The output
    columns are ``word``, ``n``, ``other`` and ``other_n``.
    """
    verified = find_candidate_pairs(vocabulary, settings).where(
        _one_edit_apart(col("word"), col("other"))
    )
    return verified.distinct()


def find_candidate_pairs(
    vocabulary: DataFrame, settings: GramSettings = GramSettings()
) -> DataFrame:
    """Merge posting lists into candidate pairs. Each appears at most twice, and ``word`` is never the shorter word."""
    limit_arrow_batch_size(vocabulary)
    dictionary = GramDictionary.of(vocabulary, settings)
    entries = write_aside(
        vocabulary.select("word", "n").mapInArrow(
            partial(_build_index, dictionary), _ENTRY_SCHEMA
        )
    )
    block_expr = "pmod(hash(word), blocks)"
    all_blocks_expr = "explode(sequence(0, blocks - 1))"
    probes = entries.where("seeks").selectExpr(
        "*", f"{block_expr} AS row", f"{all_blocks_expr} AS column"
    )
    postings = entries.where("NOT seeks").selectExpr(
        "list",
        f"{all_blocks_expr} AS row",
        f"{block_expr} AS column",
        "word AS other",
        *(f"{name} AS other_{name}" for name in ("n", "bitmap", "affected")),
    )
    return (
        probes.join(postings.hint("merge"), ["list", "row", "column"])
        .where(
            "bit_count(bitmap & ~other_bitmap) <= affected AND bit_count(other_bitmap & ~bitmap) <= other_affected"
        )
        .where("word < other OR length(word) > length(other)")
        .select("word", "n", "other", "other_n")
    )


def _one_edit_apart(word: Column, other: Column) -> Column:
    """Check for edit distance 1. The words must differ, and ``other`` must be the same length or one shorter."""

    def extend_prefix(prefix_len: Column, exponent: Column) -> Column:
        next_len = prefix_len + F.pow(lit(2), exponent).cast("int")
        return when(
            F.left(word, next_len) == F.left(other, next_len), next_len
        ).otherwise(prefix_len)

    def suffix_matches(prefix_len: Column) -> Column:
        suffix_len = F.length(word) - prefix_len - 1
        return F.right(word, suffix_len) == F.right(other, suffix_len)

    long_word_match = aggregate(
        sequence(lit(30), lit(0)), lit(0), extend_prefix, suffix_matches
    )
    return when(
        octet_length(word) <= _SHORT_WORD_LENGTH, levenshtein(word, other, 1) == 1
    ).otherwise(long_word_match)


def _group_by_length(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield the rows for each word length and their code point matrix, padded with boundary sentinels."""
    for length, rows in split_batch_by(
        batch.append_column("length", pc.utf8_length(batch["word"])), "length"
    ):
        code_points = np.frombuffer(
            "".join(rows["word"].to_pylist()).encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        padded = np.pad(
            code_points.reshape(len(rows), length),
            ((0, 0), (1, 1)),
            constant_values=_BOUNDARY_CODE_POINT,
        )
        yield rows.drop_columns("length"), padded


def _grams_by_size(
    code_points: np.ndarray, band: int, max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the gram hashes for each size from 1 to ``max_length``. Hashes are seeded by band."""
    hashes = mix64(np.full_like(code_points, band))
    for size in range(1, max_length + 1):
        hashes = chain(
            hashes[:, : code_points.shape[1] - size + 1], code_points[:, size - 1 :]
        )
        yield size, hashes


def _length_bands(code_points: np.ndarray) -> range:
    """Return the words' own band and, unless they are empty, the band of words one character shorter."""
    return range(code_points.shape[1], max(code_points.shape[1] - 2, 1), -1)


def _count_grams(
    settings: GramSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        grams = [
            hashes.ravel()
            for _, code_points in _group_by_length(batch)
            for band in _length_bands(code_points)
            for _, hashes in _grams_by_size(
                code_points, band, settings.longest_in(band)
            )
        ]
        yield pa.record_batch(
            [*np.unique(np.concatenate(grams).view(np.int64), return_counts=True)],
            ["hash", "count"],
        )


def _build_index(
    dictionary: GramDictionary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, code_points in _group_by_length(batch):
            for band in _length_bands(code_points):
                yield from _build_index_entries(dictionary, rows, code_points, band)


def _build_index_entries(
    dictionary: GramDictionary, rows: pa.RecordBatch, code_points: np.ndarray, band: int
) -> Iterator[pa.RecordBatch]:
    """Yield two probe entries per word for a band, plus the word's postings if the band is its own.

    An edit after the left gram preserves that gram's offset from the start, and any other edit preserves the right
    gram's offset from the end. Posting lists are therefore keyed by gram and position. The middle of a very long
    word is not indexed, because its two ends are sufficient.
    """
    grams = dictionary.decompose(code_points, band)
    settings = dictionary.settings
    width = code_points.shape[1]
    word_columns = {
        "word": rows["word"],
        "n": rows["n"],
        "bitmap": grams.bitmaps(),
        "affected": grams.most_affected(),
    }
    boundary_distance = np.minimum(np.arange(width), np.arange(width)[::-1])
    indexable = grams.kept & (boundary_distance < 2 * settings.longest)
    counts = dictionary.occurrences(grams.hashes)

    def make_entries(
        word_idx: np.ndarray, positions: np.ndarray, shift: int, is_probe: bool
    ) -> pa.RecordBatch:
        keys = chain(
            grams.hashes[word_idx, positions], (positions - shift).astype(np.uint64)
        ).view(np.int64)
        n_blocks = (counts[word_idx, positions] // settings.block_words + 1).astype(
            np.int32
        )
        columns = {name: values.take(word_idx) for name, values in word_columns.items()}
        return pa.record_batch(
            {
                **columns,
                "list": keys,
                "blocks": n_blocks,
                "seeks": np.full(len(word_idx), is_probe),
            }
        )

    left, right = grams.cheapest_two(np.where(indexable, counts, np.inf))
    yield make_entries(np.arange(len(rows)), left, 0, is_probe=True)
    yield make_entries(np.arange(len(rows)), right, width - band, is_probe=True)
    if band == width:
        yield make_entries(*np.nonzero(indexable), 0, is_probe=False)
