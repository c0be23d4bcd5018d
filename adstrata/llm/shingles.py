"""Word shingling for a batch of texts: shingle hashes, MinHash signatures and exact set comparisons."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from adstrata.llm.batches import (
    TextBatch,
    changes,
    ngram_hashes,
    counts_to_offsets,
    counts_to_parent_indices,
    chunk_by_size,
)

LABEL_DTYPE = np.dtype("<u2")

_WORDS_PER_CHUNK = 1 << 18


def shingle_hashes(texts: TextBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit shingle hashes, including duplicates, and the shingle count per text (at least one)."""
    words = texts.words()
    pad_counts = np.maximum(width - words.counts, 0)
    padded = np.insert(texts.hashes(words), np.repeat(words.offsets[1:], pad_counts), 0)
    return ngram_hashes(padded, words.counts + pad_counts, width)


def min_hash_labels(
    texts: TextBatch, width: int, n_permutations: int, seed: int
) -> np.ndarray:
    """Return a MinHash signature per text: its minimum shingle hash under each permutation, XOR-folded to 16 bits."""
    hashes, counts = shingle_hashes(texts, width)
    hashes, starts = hashes.astype(np.uint32), counts_to_offsets(counts)[:-1]
    multipliers = (
        np.random.default_rng(seed).integers(
            1 << 32, size=n_permutations, dtype=np.uint32
        )
        | 1
    )
    min_hashes = np.column_stack(
        [np.minimum.reduceat(hashes * multiplier, starts) for multiplier in multipliers]
    )
    return (min_hashes ^ min_hashes >> 16).astype(LABEL_DTYPE)


def slack(sizes: np.ndarray, shared_counts: np.ndarray, threshold: float) -> np.ndarray:
    """Return each text's slack for candidate pruning, slightly overestimated.

    Two texts can reach the threshold only if their shared shingles differ by at most the sum of their slacks.
    """
    return sizes * (1 - threshold) / (1 + threshold) - (sizes - shared_counts) + 1e-6


class ShingleSets:
    """The shingle sets of a batch of texts, stored as distinct (shingle ID, text index) pairs."""

    def __init__(self, texts: TextBatch, width: int):
        hashes, counts = shingle_hashes(texts, width)
        self.hashes, shingle_ids = np.unique(hashes, return_inverse=True)
        entries = np.sort(shingle_ids * len(counts) + counts_to_parent_indices(counts))
        self.shingles, self.holders = np.divmod(entries[changes(entries)], len(counts))
        self.sizes = np.bincount(self.holders)

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the Jaccard similarity of each given pair of texts."""
        overlap = np.empty(len(left), np.int64)
        for chunk in chunk_by_size(
            np.full(len(left), self._masks.shape[1]), _WORDS_PER_CHUNK
        ):
            overlap[chunk] = np.bitwise_count(
                self._masks[left[chunk]] & self._masks[right[chunk]]
            ).sum(axis=1)
        return overlap / (self.sizes[left] + self.sizes[right] - overlap)

    def may_link(self, threshold: float) -> np.ndarray:
        """Return a mask of the pairs that can still reach the threshold, given the shingles unique to each text."""
        shared_counts = np.bincount(
            self.holders, (np.bincount(self.shingles) > 1)[self.shingles]
        )
        slacks = slack(self.sizes, shared_counts, threshold)
        within_bound = (shared_counts + slacks)[:, None] >= shared_counts - slacks
        return within_bound & within_bound.T

    def near_consensus(self, voters: np.ndarray, threshold: float) -> np.ndarray:
        """Return a mask of the texts close enough to the consensus set that any two of them reach the threshold.

        The consensus set is the c shingles present in a majority of the texts selected by ``voters``.
        Two texts that lack m and m' of these shingles and add p and p' others have a similarity of at least
        ``(c - m - m') / (c + p + p')``, so each may use up half of the slack.
        """
        consensus = 2 * np.bincount(self.shingles, voters[self.holders]) > voters.sum()
        overlap = np.bincount(self.holders, consensus[self.shingles])
        used_slack = consensus.sum() - overlap + threshold * (self.sizes - overlap)
        return used_slack + 1e-6 < (1 - threshold) * consensus.sum() / 2

    @cached_property
    def _masks(self) -> np.ndarray:
        """One bitset per text, over the shingles that occur in at least two texts."""
        is_shared = np.bincount(self.shingles) > 1
        entry_is_shared = is_shared[self.shingles]
        bits = (np.cumsum(is_shared) - 1)[self.shingles[entry_is_shared]].astype(
            np.uint64
        )
        masks = np.zeros((len(self.sizes), is_shared.sum() // 64 + 1), np.uint64)
        np.bitwise_or.at(
            masks, (self.holders[entry_is_shared], bits // 64), 1 << bits % 64
        )
        return masks
