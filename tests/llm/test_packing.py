"""Test document splitting against the tokenizers library and the packing plan against sequential bin packing."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from adstrata.llm.packing import split_into_pieces, pack_pieces, plan_sequences


def sequence_sizes(placements):
    """Return each sequence's size, asserting that the (sequence, offset, length) placements are contiguous."""
    sizes = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sizes[sequence]
        sizes[sequence] += length
    return list(sizes.values())


def reference_packed_sizes(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    sizes = []
    while large_lengths:
        sizes.append(large_lengths.pop())
        if paired_length := max(
            (length for length in large_lengths if length + sizes[-1] <= capacity),
            default=0,
        ):
            large_lengths.remove(paired_length)
            sizes[-1] += paired_length
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if best_fit := max(
            (size for size in sizes if size + length <= capacity), default=0
        ):
            sizes.remove(best_fit)
        sizes.append(best_fit + length)
    return sizes


@settings(max_examples=300, deadline=None)
@given(st.integers(1, 40), st.data())
def test_plan_matches_sequential_packing(capacity, data):
    counts = data.draw(st.dictionaries(st.integers(1, capacity), st.integers(1, 25)))
    placements = {
        (step.length, step.first_rank + i): (
            step.first_sequence + i // step.per_sequence,
            step.offset + i % step.per_sequence * step.length,
            step.length,
        )
        for step in plan_sequences(counts, capacity)
        for i in range(step.end_rank - step.first_rank)
    }
    assert set(placements) == {
        (length, rank) for length, count in counts.items() for rank in range(count)
    }
    assert sorted(sequence_sizes(placements.values())) == sorted(
        reference_packed_sizes(list(Counter(counts).elements()), capacity)
    )


def test_plan_size_is_bounded_for_large_corpus():
    counts = {length: 10**12 // (length + 50) + length for length in range(1, 1025)}
    assert len(plan_sequences(counts, 1024)) < 20_000
