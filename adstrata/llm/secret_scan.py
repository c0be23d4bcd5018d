"""Find and redact secrets by matching known patterns and by testing long tokens for randomness.

A token is reported if it passes the tests in `randomness`. Thresholds are calibrated on the whole corpus,
separately for each encoding and length, because short words pass by chance far more often than long ones.
"""

from __future__ import annotations

import io
import re
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, every, explode_outer, lit, when

from adstrata.llm.batches import (
    TextBatch,
    list_column,
    map_texts,
    counts_to_parent_indices,
    struct_column,
)
from adstrata.llm.randomness import ENCODINGS, score_tokens


class SecretPattern(NamedTuple):
    """A detection rule for one kind of secret.

    ``regex`` must be valid in both Python and RE2. Matches whose ``group`` is shorter than ``min_length`` are dropped.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", r"[0-9a-f]{16,}"),
)
RANDOM_KIND = "random"

_SPANS_TYPE = "array<struct<start: bigint, end: bigint, kind: string>>"
_TOKENS_TYPE = "array<struct<start: long, end: long, encoding: string, hash: long, grade: long, length_class: long>>"
_STRATUM_KEYS = ("encoding", "length_class")
# P-values are binned into grades, four per power of ten. Ordinary text almost never scores below the first
# doubtful grade (p > 0.1), and tokens at or above the first failing grade (p <= 0.001) are never reported.
_GRADES_PER_DECADE = 4
_FIRST_DOUBTFUL_GRADE = 4
_FIRST_FAILING_GRADE = 12


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = PATTERNS,
    min_length: int = 16,
    max_fdr: float = 0.05,
) -> DataFrame:
    """Add a ``secrets`` column of code point spans (``start``, ``end`` exclusive, ``kind``), by start and then kind.

    Each pattern yields its leftmost, non-overlapping, full matches, with ASCII-only case folding. The kind
    ``random``, which sorts last, marks runs of at least ``min_length`` key characters that look random. ``max_fdr``
    is the target false discovery rate: roughly this fraction of them is ordinary text. Spans of different kinds
    may overlap. Null texts and texts without secrets get an empty list. Long texts are scanned whole, which takes
    about 20 times their size in memory if they consist entirely of keys.
    """
    scan = _build_scanner(docs, patterns, min_length, max_fdr)
    return docs.withColumn("secrets", map_texts(docs, scan, _SPANS_TYPE))


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[REDACTED]",
    patterns: Sequence[SecretPattern] = PATTERNS,
    min_length: int = 16,
    max_fdr: float = 0.05,
) -> DataFrame:
    """Replace each range of ``text`` covered by `find_secrets` spans with ``placeholder``. Other text is unchanged."""
    scan = _build_scanner(docs, patterns, min_length, max_fdr)

    def redact_batch(texts: pa.Array) -> pa.Array:
        results = zip(texts, scan(texts))
        return pa.array(
            [
                _redact_spans(text.as_py(), spans, placeholder) if spans else None
                for text, spans in results
            ],
            "str",
        )

    return docs.withColumn(
        "text", coalesce(map_texts(docs, redact_batch, "string"), "text")
    )


def compute_grade_thresholds(
    tokens: DataFrame, max_fdr: float
) -> dict[tuple[str, int], int]:
    """Return the maximum ``grade`` to report for each (``encoding``, ``length_class``) stratum.

    Random tokens have uniform p-values, so the clearly random ones give an estimate of how many a stratum contains
    (Storey, 2002) and how many to expect at or below each grade. Any excess counts as false discoveries. Each
    stratum uses the highest grade whose false discovery rate is within ``max_fdr``. Tokens are deduplicated by
    ``hash`` so that one heavily duplicated text cannot skew the threshold for the others. A pseudocount of one
    allows a single borderline token, which may be an isolated key, to be reported, unless failing tokens show
    that the stratum also contains ordinary text.
    """
    histogram = (
        tokens.select(*_STRATUM_KEYS, "grade", "hash")
        .distinct()
        .groupBy(*_STRATUM_KEYS, "grade")
        .count()
    )

    def grade_cdf(grade: Column) -> Column:
        return 1 - F.pow(10, -(grade + 1) / _GRADES_PER_DECADE)

    stratum = Window.partitionBy(*_STRATUM_KEYS)
    is_confident = col("grade") < _FIRST_DOUBTFUL_GRADE
    n_confident = F.sum(when(is_confident, col("count")).otherwise(0)).over(stratum)
    is_eligible = col("grade") < _FIRST_FAILING_GRADE
    pseudocount = every(is_eligible).over(stratum).cast("int")
    expected = (
        (n_confident + pseudocount)
        / grade_cdf(lit(_FIRST_DOUBTFUL_GRADE - 1))
        * grade_cdf(col("grade"))
    )
    with_fdr = histogram.withColumn(
        "false_share", 1 - expected / F.sum("count").over(stratum.orderBy("grade"))
    )
    thresholds = (
        with_fdr.where(is_eligible & (col("false_share") <= max_fdr))
        .groupBy(*_STRATUM_KEYS)
        .max("grade")
    )
    return {
        (encoding, length_class): grade
        for encoding, length_class, grade in thresholds.collect()
    }


def _build_scanner(
    docs: DataFrame, patterns: Sequence[SecretPattern], min_length: int, max_fdr: float
) -> Callable[[pa.Array], pa.Array]:
    """Calibrate grade thresholds on the corpus and return a function that finds secret spans in a batch of texts."""
    if min_length < 2 or not 0 <= max_fdr < 1:
        raise ValueError(
            "tokens need two characters or more, and the share of false discoveries lies in [0, 1)"
        )
    candidates = map_texts(
        docs, lambda texts: _grade_tokens(texts, min_length), _TOKENS_TYPE
    )
    # A plain explode would make the optimizer add a filter on the array size, scoring each text twice.
    tokens = (
        docs.select(explode_outer(candidates).alias("token"))
        .where("token IS NOT NULL")
        .select("token.*")
    )
    thresholds = compute_grade_thresholds(tokens, max_fdr)
    kinds = [*(pattern.kind for pattern in patterns), RANDOM_KIND]

    def scan(texts: pa.Array) -> pa.Array:
        by_kind = [
            *(_find_pattern_matches(texts, pattern) for pattern in patterns),
            _filter_tokens_by_grade(texts, min_length, thresholds),
        ]
        kind_idx = counts_to_parent_indices([len(spans) for spans in by_kind])
        rows, starts, ends = np.concatenate(by_kind).T
        order = np.lexsort((starts, rows))
        spans = struct_column(
            start=starts[order],
            end=ends[order],
            kind=pa.array(kinds).take(kind_idx[order]),
        )
        return list_column(
            np.searchsorted(rows, np.arange(len(texts) + 1), sorter=order), spans
        )

    return scan


def _grade_tokens(texts: pa.Array, min_length: int) -> pa.Array:
    """Return each text's graded tokens, keeping only one failing token per stratum in the batch.

    Lengths are binned on a log scale, with two classes per doubling.
    """
    rows, scores = score_tokens(TextBatch.of(texts), min_length)
    grades = (
        -_GRADES_PER_DECADE * np.log10(np.maximum(scores["p_value"], 1e-99))
    ).astype(np.int64)
    length_classes = (2 * np.log2(np.subtract(scores["end"], scores["start"]))).astype(
        np.int64
    )
    graded = (
        scores.drop_columns("p_value")
        .append_column("grade", grades)
        .append_column("length_class", length_classes)
    )
    keep = grades < _FIRST_FAILING_GRADE
    encodings = scores["encoding"].dictionary_encode().indices.to_numpy()
    failing = np.flatnonzero(~keep)
    keep[
        failing[
            np.unique(
                length_classes[failing] * len(ENCODINGS) + encodings[failing],
                return_index=True,
            )[1]
        ]
    ] = True
    offsets = np.searchsorted(rows[keep], np.arange(len(texts) + 1))
    return list_column(offsets, graded.filter(keep).to_struct_array())


def _filter_tokens_by_grade(
    texts: pa.Array, min_length: int, thresholds: Mapping[tuple[str, int], int]
) -> np.ndarray:
    """Return the text index, start and end of each token whose grade is within its stratum's threshold."""
    token_lists = _grade_tokens(texts, min_length)
    field = token_lists.values.field
    passes = np.zeros(len(token_lists.values), bool)
    length_classes = field("length_class").to_numpy()
    grades = field("grade").to_numpy()
    for (encoding, length_class), max_grade in thresholds.items():
        in_stratum = np.asarray(pc.equal(field("encoding"), encoding)) & (
            length_classes == length_class
        )
        passes |= in_stratum & (grades <= max_grade)
    return np.column_stack(
        [pc.list_parent_indices(token_lists), field("start"), field("end")]
    )[passes]


def _find_pattern_matches(texts: pa.Array, pattern: SecretPattern) -> np.ndarray:
    """Return the text index, start and end of each match. Arrow prefilters the texts so Python searches only a few."""
    spans = (
        (row, *match.span())
        for row in np.flatnonzero(pc.match_substring_regex(texts, pattern.regex))
        for match in re.finditer(pattern.regex, texts[row].as_py(), re.ASCII)
        if len(match[pattern.group]) >= pattern.min_length
    )
    return np.fromiter(spans, np.dtype((np.int64, 3)))


def _redact_spans(text: str, spans: pa.ListScalar, placeholder: str) -> str:
    redacted, covered_end = io.StringIO(newline=""), 0
    for start, end in zip(
        spans.values.field("start").to_numpy(), spans.values.field("end").to_numpy()
    ):
        if start > covered_end or not covered_end:
            redacted.write(text[covered_end:start] + placeholder)
        covered_end = max(covered_end, end)
    return redacted.getvalue() + text[covered_end:]
