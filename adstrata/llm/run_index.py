"""A run-length compressed Burrows-Wheeler transform (BWT) index for matching statistics over one task's texts.

The index stores one entry per run of equal bytes in the BWT, with the suffix array sampled at both ends of
the run (Gagie, Navarro and Prezza, 2020). Patterns are streamed from right to left. When the next byte does not
extend the current match, the search jumps to the nearest run of that byte above or below, and a longest common
extension query at the sampled text position gives the remaining match length (Boucher et al., 2021).
"""

from __future__ import annotations

import numpy as np

from adstrata.llm.batches import (
    TextBatch,
    changes,
    uint64_windows,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
)

# Sentinel bytes that never occur in valid UTF-8.
_END_OF_TEXT, _END_OF_COLLECTION = 0xFF, 0xFE
_ROW_BITS = 32
# Patterns are split into about this many lanes, which advance in lockstep by one byte per vectorized step.
_LANES = 4096


def build_suffix_array(symbols: np.ndarray, collection_ids: np.ndarray) -> np.ndarray:
    """Sort suffixes by collection and then by content, using prefix doubling to resolve ties.

    Each collection must end with a sentinel symbol that occurs nowhere else in it.
    """
    depth = (63 - int(collection_ids[-1]).bit_length()) // 8
    keys = (uint64_windows(symbols)[:-1].copy().byteswap() >> 64 - 8 * depth).view(
        np.int64
    ) | collection_ids << 8 * depth
    suffix_array = np.empty_like(keys)
    ranks = np.empty_like(keys)
    rows = suffixes = np.arange(len(keys))
    while len(rows):
        sort_order = keys.argsort()
        suffix_array[rows] = suffixes = suffixes[sort_order]
        is_group_start = changes(keys[sort_order])
        ranks[suffixes] = np.maximum.accumulate(rows * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = ranks[suffixes] << _ROW_BITS | ranks[suffixes + depth]
        depth = 2 * depth
    return suffix_array


class RunIndex:
    """An index over several collections of UTF-8 excerpts. Each pattern is matched within one collection.

    ``collection_ids`` gives each text's collection, in ascending order. A *letter* is a byte combined with its
    collection ID, so the collections have disjoint alphabets while sharing one set of arrays.
    """

    def __init__(self, texts: TextBatch, collection_ids: np.ndarray):
        is_last = np.append(changes(collection_ids)[1:], True)
        symbols = np.insert(
            texts.data,
            texts.offsets[1:],
            np.where(is_last, _END_OF_COLLECTION, _END_OF_TEXT),
        )
        collection_ids = np.repeat(collection_ids, texts.lengths + 1)
        suffix_array = build_suffix_array(symbols, collection_ids)
        bwt = collection_ids << 8 | symbols[suffix_array - 1]

        run_starts = np.flatnonzero(changes(bwt))
        keys = bwt[run_starts] << _ROW_BITS | run_starts
        sort_order = keys.argsort()
        self._keys = keys[sort_order]
        self._lengths = np.diff(run_starts, append=len(bwt))[sort_order]
        self._targets = counts_to_offsets(self._lengths)
        self._head_samples = suffix_array[run_starts[sort_order]]
        self._tail_samples = suffix_array[run_starts[sort_order] + self._lengths - 1]
        self._first_suffix = suffix_array[0]
        self._octets = uint64_windows(symbols)

    @property
    def runs(self) -> int:
        """The number of runs in the BWT."""
        return len(self._keys)

    def matching_statistics(
        self, patterns: TextBatch, collection_ids: np.ndarray, limit: int
    ) -> np.ndarray:
        """Return the longest match length in any one indexed text from each pattern byte, capped at ``limit``.

        Long patterns are split into lanes, each of which first reads ``limit - 1`` bytes of overlap past its end.
        """
        stride = max(2 * limit, len(patterns.data) // _LANES)
        lane_counts = -(-patterns.lengths // stride)
        pattern_idx = counts_to_parent_indices(lane_counts)
        starts = patterns.offsets[pattern_idx] + stride * concat_ranges(0, lane_counts)
        ends = np.minimum(
            starts + stride + limit - 1, patterns.offsets[pattern_idx + 1]
        )
        longest_first = np.argsort(starts - ends, kind="stable")
        letter_bases, ends, steps = (
            collection_ids[pattern_idx[longest_first]] << 8,
            ends[longest_first],
            ends - starts,
        )

        statistics = np.zeros(len(patterns.data), np.min_scalar_type(limit))
        state = (
            np.zeros_like(ends),
            np.full_like(ends, self._first_suffix),
            np.zeros_like(ends),
        )
        for step, n_active in enumerate(
            len(steps) - np.cumsum(np.bincount(steps))[:-1], start=1
        ):
            positions = ends[:n_active] - step
            letters = letter_bases[:n_active] | patterns.data[positions]
            rows, suffixes, match_lengths = self._extend(
                letters, *(values[:n_active] for values in state)
            )
            state = rows, suffixes, np.minimum(match_lengths, limit)
            statistics[positions] = np.maximum(statistics[positions], state[2])
        return statistics

    def _extend(
        self,
        letters: np.ndarray,
        rows: np.ndarray,
        suffixes: np.ndarray,
        match_lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Extend each match, given as its BWT row, suffix position and length, one letter to the left."""
        search_keys = letters << _ROW_BITS | rows
        above = np.searchsorted(self._keys, search_keys, "right") - 1
        run_offsets = search_keys - self._keys[above]
        result = self._targets[above] + run_offsets, suffixes - 1, match_lengths + 1

        misses = np.flatnonzero(
            (run_offsets < 0) | (run_offsets >= self._lengths[above])
        )
        if len(misses):
            above, below = np.maximum(above[misses], 0), np.minimum(
                above[misses] + 1, self.runs - 1
            )
            candidate_runs = np.concatenate([above, below])
            lane_idx = np.concatenate([misses, misses])
            samples = np.concatenate(
                [self._tail_samples[above], self._head_samples[below]]
            )
            targets = np.concatenate(
                [self._targets[above + 1] - 1, self._targets[below]]
            )
            lengths = (
                self._common_length(
                    suffixes[lane_idx], samples, match_lengths[lane_idx]
                )
                + 1
            )
            lengths[self._keys[candidate_runs] >> _ROW_BITS != letters[lane_idx]] = 0
            best = np.arange(len(misses)) + len(misses) * (
                lengths[len(misses) :] > lengths[: len(misses)]
            )
            has_match = lengths[best] > 0
            result[0][misses] = np.where(has_match, targets[best], 0)
            result[1][misses] = np.where(
                has_match, samples[best] - 1, self._first_suffix
            )
            result[2][misses] = lengths[best]
        return result

    def _common_length(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the longest common extension in bytes for each pair of text positions, capped at ``limits``."""
        lengths = np.zeros_like(limits)
        pending = np.arange(len(limits))
        offset = 0
        while len(pending):
            diff_bits = (
                self._octets[left[pending] + offset]
                ^ self._octets[right[pending] + offset]
            )
            lengths[pending] += np.bitwise_count(~diff_bits & diff_bits - 1) // 8
            offset += 8
            pending = pending[(diff_bits == 0) & (limits[pending] > offset)]
        return np.minimum(lengths, limits)
