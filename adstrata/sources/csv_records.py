"""Parallel CSV record parsing that applies the same rules to whole-file texts and to file splits.

A quote opens a quoted field only at the start of the field; anywhere else it is a literal. A quoted field may span any
number of lines if its closing quote is followed by a comma or the end of a line. Otherwise the line with the opening
quote becomes a single-line record flagged ``unclosed``, and parsing resumes on the next line.

A task that reads a chunk of lines (identified by the ``stretch`` column) from the middle of a file cannot know whether
it starts inside a quoted field. It therefore parses the chunk speculatively from both quote states, and emits a
summary row recording whether each parse ends inside a field. A prefix scan over these summaries, one row per chunk,
then selects the correct parse (following Ge et al., 2019). Only the lines of records that cross a chunk boundary are
shuffled, each record under its own key.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    isnotnull,
    lag,
    last,
    make_valid_utf8,
    regexp_replace,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from adstrata.functions.arrays import split_batch_by
from adstrata.functions.text import list_length
from adstrata.operators.joins import prepare_unsized_lookup
from adstrata.runtime import materialize, store_with_observed_metric

_QUOTED_CONTENT_PATTERN = '(?:[^"]|"")*'
_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}")?(?:[^",][^,]*)?'
# A line can open a quoted field without closing it. A line that starts inside quotes can stay quoted or close them.
_OPENS_QUOTE_PATTERN = f'(?:{_FIELD_PATTERN},)*"{_QUOTED_CONTENT_PATTERN}'
_STAYS_QUOTED_PATTERN = f'{_QUOTED_CONTENT_PATTERN}(?:",{_OPENS_QUOTE_PATTERN})?'
_CLOSES_QUOTE_PATTERN = f'{_QUOTED_CONTENT_PATTERN}"(?:\r|(?:,{_FIELD_PATTERN})*)'
_QUOTED_FIELD_PATTERN = '"(?<![^,]")(?:[^"]++|"")*+"'

# Sentinel for the first line of a record that began before the current chunk.
_STARTS_IN_EARLIER_CHUNK = -1
_RECORD_COLUMNS = (
    "file",
    "source_name",
    "place",
    "may_be_first",
    "record",
    "unclosed",
    "field_count",
)
_SEGMENT_SCHEMA = "place bigint, may_be_first boolean, record binary, has_return boolean, unclosed boolean"
_QUOTE_STATE_SCHEMA = (
    "stretch bigint, if_outside bigint, if_inside bigint, closes boolean"
)


def parse_file_records(texts: DataFrame, only_first: bool = False) -> DataFrame:
    """Parse whole files (``file``, ``source_name``, ``text``) into materialized, evenly partitioned records.

    Output columns are ``file``, ``source_name``, ``record``, ``unclosed``, ``field_count`` and ``place``, a position
    that increases within the file. Every file also has a row with a null record. ``may_be_first`` flags a few
    candidates for each file's first record, always including the actual one; ``only_first`` keeps only those.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            files = enumerate(pc.split_pattern(batch["text"], "\n"))
            yield pa.concat_batches(
                _prepend_file_columns(batch[row:], _LineChunk(lines.values).records())
                for row, lines in files
            )

    binary_texts = texts.selectExpr(
        "file", "source_name", "binary(coalesce(text, '')) AS text"
    )
    records = _drop_blank_records(
        binary_texts.mapInArrow(
            parse_batches, _schema_with_file_columns(texts, _SEGMENT_SCHEMA)
        )
    )
    selected = (
        records.where("may_be_first") if only_first else records.hint("rebalance")
    )
    return materialize(_decode_records(selected).select(*_RECORD_COLUMNS))


def parse_split_records(lines: DataFrame, only_first: bool = False) -> DataFrame:
    """Parse records like `parse_file_records`, from text source rows: a ``line`` and its ``split``'s byte offset."""
    binary_lines = lines.selectExpr(
        "file", "source_name", "split", "binary(line) AS line"
    )
    parsed = _decode_records(
        binary_lines.mapInArrow(
            _parse_chunks,
            _schema_with_file_columns(
                lines, f"{_SEGMENT_SCHEMA}, {_QUOTE_STATE_SCHEMA}"
            ),
        )
    )
    stored, unresolved_count = store_with_observed_metric(
        parsed.where("may_be_first") if only_first else parsed, "count(if_outside)"
    )
    if not unresolved_count:
        return _drop_blank_records(stored).select(*_RECORD_COLUMNS)

    first_line = f"""CASE WHEN place >= left_open THEN left_open WHEN carried_in IS NULL THEN if_outside
                          WHEN if_inside = {_STARTS_IN_EARLIER_CHUNK} THEN carried_in ELSE if_inside END"""
    open_boundaries = prepare_unsized_lookup(
        _find_open_quote_boundaries(stored.where("record IS NULL"))
    )

    def add_first_line(segments: DataFrame) -> DataFrame:
        joined = segments.join(open_boundaries, ["file", "stretch"], "left")
        return joined.withColumn(
            "first_line", when(isnotnull("record"), expr(first_line))
        )

    complete_records = _drop_blank_records(
        add_first_line(stored).where("first_line IS NULL")
    ).select(*_RECORD_COLUMNS)
    fragments = add_first_line(parsed if only_first else stored).where(
        "first_line IS NOT NULL"
    )
    return complete_records.unionByName(materialize(_reassemble_records(fragments)))


def _find_open_quote_boundaries(chunk_summaries: DataFrame) -> DataFrame:
    """Return the chunks that start or end inside a quoted field, with the first line of that field's record.

    That line is ``carried_in`` at the chunk's start, and ``left_open`` at its end if the field later closes properly.
    Each chunk either sets the quote state unconditionally, preserves it, or toggles it. The state after a chunk is
    therefore the last state that was set, combined with the parity of the toggles since then.
    """
    running_window = Window.partitionBy("file").orderBy("stretch")
    lookahead_window = (
        Window.partitionBy("file")
        .orderBy(desc("stretch"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flips = count_if(expr("if_outside IS NOT NULL AND if_inside IS NULL")).over(
        running_window
    )
    base_state = expr(
        "if(isnull(if_outside) = isnull(if_inside), int(if_outside IS NOT NULL) - flips, NULL)"
    )
    ends_inside = (
        zeroifnull(last(base_state, ignorenulls=True).over(running_window))
        + col("flips")
    ) % 2 == 1
    opened = when(lag("ends_inside").over(running_window), col("if_inside")).otherwise(
        col("if_outside")
    )
    return (
        chunk_summaries.withColumn("flips", flips)
        .withColumn("ends_inside", ends_inside)
        .withColumn("opened", opened)
        .withColumn(
            "open_record",
            when(col("ends_inside"), F.max("opened").over(running_window)),
        )
        .withColumn("carried_in", lag("open_record").over(running_window))
        .withColumn(
            "left_open",
            when(
                last("closes", ignorenulls=True).over(lookahead_window),
                col("open_record"),
            ),
        )
        .where("carried_in IS NOT NULL OR left_open IS NOT NULL")
        .select("file", "stretch", "carried_in", "left_open")
    )


def _reassemble_records(fragments: DataFrame) -> DataFrame:
    """Concatenate the segments that share a ``first_line`` into one record."""
    with_ending = expr(r"if(has_return, concat(record, '\r'), record) AS text")
    text = array_join(
        sort_array(collect_list(struct("place", with_ending)))["text"], "\n"
    )
    records = fragments.groupBy("file", "source_name", "first_line").agg(
        regexp_replace(text, r"\r\z", "").alias("record")
    )
    annotated = records.selectExpr(
        "*", "first_line AS place", "true AS may_be_first", "false AS unclosed"
    )
    return _decode_records(annotated).select(*_RECORD_COLUMNS)


def _schema_with_file_columns(df: DataFrame, columns: str) -> str:
    return f"file {df.schema['file'].dataType.simpleString()}, source_name string, {columns}"


def _drop_blank_records(records: DataFrame) -> DataFrame:
    return records.where("record IS NULL OR octet_length(record) > 0")


def _decode_records(records: DataFrame) -> DataFrame:
    decoded = records.withColumn(
        "record", make_valid_utf8(col("record").cast("string"))
    )
    return decoded.withColumn(
        "field_count", list_length(regexp_replace("record", _QUOTED_FIELD_PATTERN, ""))
    )


def _prepend_file_columns(
    source_batch: pa.RecordBatch, rows: pa.RecordBatch
) -> pa.RecordBatch:
    """Prepend ``file`` and ``source_name`` columns, filled from the first row of ``source_batch``."""
    file_columns = {
        name: pa.repeat(source_batch[name][0], len(rows))
        for name in ("file", "source_name")
    }
    return pa.record_batch(file_columns | dict(zip(rows.column_names, rows.columns)))


def _parse_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse each batch of each split as one chunk.

    Every line takes at least one byte, so positions never overlap with those of the next split.
    """
    lines_read = Counter()
    for file, file_rows in (
        group for batch in batches for group in split_batch_by(batch, "file")
    ):
        for split, rows in split_batch_by(file_rows, "split"):
            # A line that starts exactly at a split boundary belongs to the previous split.
            place = split + (split > 0) + lines_read[file, split]
            lines_read[file, split] += len(rows)
            yield _prepend_file_columns(
                rows, _LineChunk(rows["line"], place).segments()
            )


def _fullmatch_mask(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, f"^(?:{pattern})$").to_numpy(
        zero_copy_only=False
    )


class _ParseState(NamedTuple):
    """A mask of record starts, assuming no later chunk closes a field, and the first line of any open record."""

    starts: np.ndarray
    left_open: int | None


class _LineChunk:
    """Consecutive lines of a file, starting at position ``place``."""

    def __init__(self, lines: pa.Array, place: int = 0):
        self.lines = lines
        self.place = place
        self.opens = _fullmatch_mask(lines, _OPENS_QUOTE_PATTERN)
        # For each line that may open a quoted field, find the field's last line and whether it closes properly.
        self.openers = (
            np.flatnonzero(np.append(place > 0, self.opens)) + _STARTS_IN_EARLIER_CHUNK
        )
        self.stops = self.closes = self.openers
        if len(self.openers):
            stops = np.append(
                np.flatnonzero(~_fullmatch_mask(lines, _STAYS_QUOTED_PATTERN)),
                len(lines),
            )
            self.stops = stops[np.searchsorted(stops, self.openers, "right")]
            self.closes = _fullmatch_mask(
                lines.take(self.stops.clip(max=len(lines) - 1)), _CLOSES_QUOTE_PATTERN
            )

    def read(self, from_inside: bool) -> _ParseState:
        starts = np.ones(len(self.lines), bool)
        for opener, stop, closes in zip(
            self.openers.tolist(), self.stops.tolist(), self.closes.tolist()
        ):
            if from_inside if opener == _STARTS_IN_EARLIER_CHUNK else starts[opener]:
                if stop == len(starts):
                    return _ParseState(starts, opener)
                starts[opener + 1 : stop + 1] = not closes
        return _ParseState(starts, None)

    def records(self) -> pa.RecordBatch:
        """Return the records of a chunk that covers a whole file."""
        return self._joined(np.flatnonzero(self.read(from_inside=False).starts))

    def segments(self) -> pa.RecordBatch:
        """Return the runs of lines that neither speculative parse splits, followed by the chunk's summary row.

        ``if_outside`` and ``if_inside`` hold the first line of a segment's record, or null if the segment is a
        complete record. In the summary row they hold the first line of the record left open, and ``closes`` says
        whether a field open at the chunk's start closes properly, or is null if it does not end in this chunk.
        """
        parses = {
            "if_outside": self.read(from_inside=False),
            "if_inside": self.read(from_inside=True),
        }
        start_indices = np.union1d(
            [0],
            np.flatnonzero(parses["if_outside"].starts | parses["if_inside"].starts),
        )
        rows = self._joined(start_indices).append_column(
            "stretch", pa.repeat(self.place, len(start_indices) + 1)
        )
        for name, (starts, left_open) in parses.items():
            starts_record = starts[start_indices]
            first_lines = np.append(
                np.maximum.accumulate(
                    np.where(starts_record, start_indices, _STARTS_IN_EARLIER_CHUNK)
                ),
                left_open or 0,
            )
            is_null = np.append(
                starts_record & np.append(starts_record[1:], True), left_open is None
            )
            positions = np.where(
                first_lines == _STARTS_IN_EARLIER_CHUNK,
                _STARTS_IN_EARLIER_CHUNK,
                self.place + first_lines,
            )
            rows = rows.append_column(name, pa.array(positions, mask=is_null))
        closes = (
            bool(self.closes[0])
            if self.place and self.stops[0] < len(self.lines)
            else None
        )
        return rows.append_column(
            "closes", pa.repeat(pa.scalar(closes, pa.bool_()), len(rows))
        )

    def _joined(self, start_indices: np.ndarray) -> pa.RecordBatch:
        """Concatenate the lines from each start index up to the next, and append a row with a null record."""
        offsets = np.append(start_indices, [len(self.lines)] * 2)
        is_last = np.arange(len(start_indices) + 1) == len(start_indices)
        line_groups = pa.ListArray.from_arrays(
            offsets.astype(np.int32), self.lines, mask=pa.array(is_last)
        )
        texts = pc.binary_join(line_groups, b"\n")
        has_return = pc.ends_with(texts, "\r")
        records = pc.if_else(has_return, pc.binary_slice(texts, 0, -1), texts)
        first_non_empty = pc.index(pc.not_equal(records, b""), True).as_py()
        return pa.record_batch(
            {
                "place": self.place + offsets[:-1],
                "may_be_first": is_last | (np.arange(len(records)) == first_non_empty),
                "record": records,
                "has_return": has_return,
                "unclosed": np.append(self.opens[start_indices], False)
                & (np.diff(offsets) == 1),
            }
        )
