"""NumPy views of an Arrow batch of texts, for vectorised tasks that must not loop over bytes or words in Python."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from adstrata.llm.frames import text_or_empty

BATCH_BYTES = 4 << 20
SLICE_BYTES = 1 << 19

_WORDS64_PER_CHUNK = 1 << 16
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Odd multipliers with well-distributed bits: the golden ratio constant and the two SplitMix64 mixing constants.
_GOLDEN, _FIRST_STIR, _SECOND_STIR = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to the parent list index of each flattened element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each segment of ``values`` delimited by ``offsets``."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return sums


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into slices whose total size, excluding each slice's last item, is below ``limit``."""
    starts = np.flatnonzero(changes(counts_to_offsets(sizes)[:-1] // limit)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ values >> 30) * _FIRST_STIR
    values = (values ^ values >> 27) * _SECOND_STIR
    return values ^ values >> 31


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise; the result depends on argument order."""
    combined = first * _GOLDEN
    combined += second
    combined ^= combined >> 29
    return combined


def sliding_reduce(
    values: np.ndarray, width: int, combine: Callable, span: int = 1
) -> np.ndarray:
    """Reduce sliding windows of ``width`` positions by doubling; each input value covers ``span`` positions."""
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def ngram_hashes(
    hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the n-grams of length ``width`` within each list, and the n-gram count per list."""
    ngram_counts = np.maximum(counts - width + 1, 0)
    return (
        sliding_reduce(hashes, width, chain)[
            concat_ranges(counts_to_offsets(counts)[:-1], ngram_counts)
        ],
        ngram_counts,
    )


class Spans(NamedTuple):
    """Ordered byte ranges in a batch; text ``i`` has the spans from ``offsets[i]`` to ``offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        return counts_to_parent_indices(self.counts)

    def where(self, mask: np.ndarray) -> Spans:
        return Spans(
            self.starts[mask], self.ends[mask], counts_to_offsets(mask)[self.offsets]
        )


class TextBatch(NamedTuple):
    """Byte strings concatenated in one buffer; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBatch:
        """Create a view of a string or binary column, which must not contain nulls."""
        array = column.cast(pa.large_binary())
        array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def column(self) -> pa.Array:
        """Return the texts as an Arrow binary column."""
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(self.offsets)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> TextBatch:
        """Copy byte ranges, which may overlap, into a new batch with one text per range."""
        views = pa.LargeListViewArray.from_arrays(starts, lengths, pa.array(self.data))
        return TextBatch(views.flatten().to_numpy(), counts_to_offsets(lengths))

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes where ``mask`` is true, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[:-1] & mask[1:]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        last_indices = np.flatnonzero(mask & ~continues_run[1:])
        return Spans(starts, last_indices + 1, np.searchsorted(starts, self.offsets))

    def between(self, first: str, last: str) -> np.ndarray:
        """Return a mask of the bytes in an inclusive range of ASCII characters."""
        return self.data - np.uint8(ord(first)) <= ord(last) - ord(first)

    def words(self) -> Spans:
        """Return the spans of words delimited by ASCII whitespace."""
        return self.runs((self.data != ord(" ")) & ~self.between("\t", "\r"))

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes. Spans must be non-empty.

        The hash is a sum over the span's 64-bit words, so it can be computed in chunks of bounded size.
        """
        offsets = counts_to_offsets((spans.lengths + 7) // 8)
        windows = uint64_windows(self.data)
        hashes = np.zeros(len(spans.starts), np.uint64)
        for chunk_start in range(0, offsets[-1], _WORDS64_PER_CHUNK):
            chunk_end = min(chunk_start + _WORDS64_PER_CHUNK, offsets[-1])
            span_slice = slice(
                np.searchsorted(offsets, chunk_start, "right") - 1,
                np.searchsorted(offsets, chunk_end),
            )
            bounds = offsets[span_slice.start : span_slice.stop + 1].clip(
                chunk_start, chunk_end
            )
            positions = np.repeat(
                spans.starts[span_slice] - 8 * offsets[span_slice], np.diff(bounds)
            ) + 8 * np.arange(chunk_start, chunk_end)
            remaining = np.repeat(spans.ends[span_slice], np.diff(bounds)) - positions
            words64 = windows[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            hashes[span_slice] += np.add.reduceat(
                mix64(words64 + remaining.view(np.uint64) * _GOLDEN),
                bounds[:-1] - chunk_start,
            )
        return hashes


def struct_column(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct column from arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_column(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list column from offsets and flattened values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def limit_arrow_batch_size(df: DataFrame) -> None:
    """Cap the Arrow batch size for the DataFrame's session, unless a size is already configured."""
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def map_texts(
    docs: DataFrame,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Return an Arrow UDF column that applies ``function`` to whole texts of ``docs``, about ``slice_bytes`` at a time."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(texts[chunk])
                for chunk in chunk_by_size(TextBatch.of(texts).lengths, slice_bytes)
            ]
        )

    limit_arrow_batch_size(docs)
    return arrow_udf(apply_in_chunks, result_type)(text_or_empty())
