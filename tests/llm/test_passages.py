"""Test passage deduplication and the run-length index against naive substring search."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from adstrata.llm.batches import TextBatch
from adstrata.llm.run_index import RunIndex


def reference_deduplicate_passages(ids, texts, width=50):
    """Yield each row's id, size in bytes, removed spans and retained bytes."""
    contents = [(text or "").encode() for text in texts]
    min_doc_ids = {}
    for doc_id, content in sorted(
        (row for row in zip(ids, contents) if row[0] is not None), reverse=True
    ):
        min_doc_ids.update(
            (content[start : start + width], doc_id)
            for start in range(len(content) - width + 1)
        )
    for doc_id, content in zip(ids, contents):
        removal_mask = bytearray(len(content))
        for start in range(len(content) - width + 1 if doc_id is not None else 0):
            if min_doc_ids[content[start : start + width]] < doc_id:
                removal_mask[start : start + width] = b"\x01" * width
        spans = tuple(match.span() for match in re.finditer(b"\x01+", removal_mask))
        yield doc_id, len(content), spans, bytes(
            byte for byte, removed in zip(content, removal_mask) if not removed
        )


def make_texts(strings):
    return TextBatch.of(pa.array(strings, pa.string()))


STRINGS = st.lists(
    st.text("ab", min_size=1, max_size=60) | st.text("abc\0", min_size=1),
    min_size=1,
    max_size=4,
)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.tuples(STRINGS, STRINGS), min_size=1, max_size=3), st.integers(1, 30)
)
def test_matching_statistics_equal_substring_search(collections, limit):
    def flatten_with_group_ids(groups):
        return make_texts(sum(groups, [])), np.repeat(
            np.arange(len(groups)), list(map(len, groups))
        )

    indexed, streamed = map(flatten_with_group_ids, zip(*collections))
    assert RunIndex(*indexed).matching_statistics(*streamed, limit).tolist() == [
        max(
            len(substr)
            for size in range(limit + 1)
            if (substr := pattern[start : start + size]) in "|".join(texts)
        )
        for texts, patterns in collections
        for pattern in patterns
        for start in range(len(pattern))
    ]
