"""Quality filtering: text statistics, two fixed rules, and a decision list learned from labelled documents."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, when

from adstrata.llm.batches import (
    Spans,
    TextBatch,
    changes,
    map_texts,
    ngram_hashes,
    counts_to_parent_indices,
    concat_ranges,
    sliding_reduce,
    struct_column,
    segment_sums,
)
from adstrata.llm.decision_list import TRAINING_ROWS, DecisionList, learn_decision_list
from adstrata.llm.frames import with_struct_fields

SYMBOLS = b"#*$%&|<>"
PUNCTUATION = b"!\"'(),-./:;?[]{}"
REPEAT_WINDOW = 8
SHORT_WORD_BYTES = 3

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_short_words",
    "n_capitals",
    "n_digits",
    "n_punctuation",
)
# Ratio features available to the rules, as (numerator, denominator) columns.
RATIOS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}
FEATURES = (*RATIOS, "n_words")


def with_statistics(
    docs: DataFrame, min_words: int = 20, max_repeat_percent: int = 30
) -> DataFrame:
    """Add each text's `COUNT_COLUMNS` and `RATIOS`, and a ``base_failed`` flag for texts too short or too repetitive.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Lines are split on line feeds
    and blank lines are ignored; ``n_dup_lines`` counts lines that duplicate an earlier one. ``n_repeat_words``
    counts the words covered by 8-grams that occur more than once in the text, including the first occurrence.
    Only ASCII capitals and digits are counted. A text with no words gets all zeros and fails. Long texts are not
    chunked, so memory use is about 10 times the text size, or about 20 times if every word is a single letter.
    """
    counts_schema = f"struct<{', '.join(f'{name}: bigint' for name in COUNT_COLUMNS)}>"
    docs_with_counts = with_struct_fields(
        docs,
        map_texts(
            docs, lambda texts: _compute_counts(TextBatch.of(texts)), counts_schema
        ),
    )
    ratios = {
        name: col(numerator) / greatest(denominator, lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    fails_base = (col("n_words") < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )
    return docs_with_counts.withColumns({**ratios, "base_failed": fails_base})


def learn_quality_rules(
    statistics: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS
) -> DecisionList:
    """Learn rules that reject documents rated 0 in ``labels`` (doc_id, quality), among those passing the fixed rules.

    At most ``training_rows`` labelled documents are used. Label rows containing nulls are dropped, duplicate labels
    count once, and a document with conflicting labels counts towards both classes.
    """
    binary_labels = (
        labels.select("doc_id", (col("quality").cast("int") != 0).alias("is_good"))
        .dropna()
        .distinct()
    )
    labelled = (
        statistics.where(~col("base_failed"))
        .select("doc_id", *FEATURES)
        .join(binary_labels, "doc_id")
    )
    return learn_decision_list(
        labelled, FEATURES, col("is_good"), training_rows=training_rows
    )


def with_quality_decisions(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``kept`` and ``rule`` (the learned rule that rejects the document) to the output of `with_statistics`."""
    passes_base = ~col("base_failed")
    return statistics.withColumns(
        {
            "kept": passes_base & rules.verdict(),
            "rule": when(passes_base, rules.reason()),
        }
    )


def _compute_counts(texts: TextBatch) -> pa.Array:
    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), texts.offsets))

    def matches_any(characters: bytes) -> np.ndarray:
        return reduce(
            np.logical_or, (texts.data == character for character in characters)
        )

    line_counts, distinct_line_counts = _count_lines(texts)
    words = texts.words()
    counts = {
        "n_words": words.counts,
        "word_chars": segment_sums(words.lengths, words.offsets)
        - count_per_text(texts.data & 0xC0 == 0x80),
        "n_symbols": count_per_text(matches_any(SYMBOLS)),
        "n_dup_lines": line_counts - distinct_line_counts,
        "n_lines": line_counts,
        "n_short_words": segment_sums(words.lengths <= SHORT_WORD_BYTES, words.offsets),
        "n_capitals": count_per_text(texts.between("A", "Z")),
        "n_digits": count_per_text(texts.between("0", "9")),
        "n_punctuation": count_per_text(matches_any(PUNCTUATION)),
    }
    hashes = _salted_hashes(texts, words)
    offsets = words.offsets
    # Free memory for the sorts below; the word spans use twice as much as the hashes.
    del words
    counts["n_distinct_words"] = _count_distinct(hashes, counts["n_words"])
    counts["n_repeat_words"] = segment_sums(
        _mark_repeated_words(hashes, offsets), offsets
    )
    return struct_column(**{name: counts[name] for name in COUNT_COLUMNS})


def _count_lines(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = texts.runs(texts.data != ord("\n"))
    lines = lines.where(
        ~np.logical_and.reduceat(
            (texts.data == ord(" ")) | texts.between("\t", "\r"), lines.starts
        )
    )
    return lines.counts, _count_distinct(_salted_hashes(texts, lines), lines.counts)


def _salted_hashes(texts: TextBatch, spans: Spans) -> np.ndarray:
    """Hash spans, salted by text index so that they match only within a text and one sort covers the whole batch."""
    return texts.hashes(spans) + spans.owners.view(np.uint64)


def _count_distinct(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    order = hashes.argsort()
    distinct_indices = order[changes(hashes[order])]
    return np.bincount(
        counts_to_parent_indices(counts)[distinct_indices], minlength=len(counts)
    )


def _mark_repeated_windows(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the n-grams that occur more than once in their text, and the n-gram count per text."""
    ngrams, counts = ngram_hashes(hashes, np.diff(offsets), REPEAT_WINDOW)
    order = ngrams.argsort()
    equals_previous = ~changes(ngrams[order])
    is_repeated = np.empty(len(ngrams), bool)
    is_repeated[order] = equals_previous | np.roll(equals_previous, -1)
    return is_repeated, counts


def _mark_repeated_words(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_repeated, counts = _mark_repeated_windows(hashes, offsets)
    is_repeat_start = np.zeros(REPEAT_WINDOW - 1 + len(hashes), bool)
    is_repeat_start[concat_ranges(REPEAT_WINDOW - 1 + offsets[:-1], counts)] = (
        is_repeated
    )
    return sliding_reduce(is_repeat_start, REPEAT_WINDOW, np.logical_or)
