"""Language identification with a byte-level convolutional network trained on the corpus's own labels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    sequence,
    substring,
    transform,
)

from adstrata.functions.arrays import group_sums
from adstrata.llm.batches import (
    TextBatch,
    map_texts,
    counts_to_parent_indices,
    concat_ranges,
    struct_column,
)
from adstrata.llm.byte_network import PADDING, ByteNetwork, train_network
from adstrata.llm.frames import (
    stratified_sample,
    uniform_draw,
    text_or_empty,
    with_struct_fields,
)

UNDETERMINED = "und"
TRAINING_DOCUMENTS = 8_000
WINDOWS_PER_DOCUMENT = 8
WINDOW_BYTES = 128

_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A network and its language labels in class order. ``network`` is ``None`` if there are no languages."""

    languages: tuple[str, ...]
    network: ByteNetwork | None


def train_language_model(
    labelled_docs: DataFrame,
    training_documents: int = TRAINING_DOCUMENTS,
    widths: Sequence[int] = (2, 3, 4),
    filters_per_width: int = 16,
    steps: int = 500,
    seed: int = 0,
    windows_per_document: int | None = WINDOWS_PER_DOCUMENT,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, ignoring rows with a null language or no letters.

    The network is fitted on at most ``training_documents`` distinct texts, stratified evenly by language. Texts are
    deduplicated, so duplicates cannot skew the sample or exclude a language. Each text contributes up to
    ``windows_per_document`` evenly spaced windows. With ``None`` the windows cover the full text, so the sample is
    bounded in document count but not in bytes. Increase the filters and steps when training on dozens of languages.
    """
    valid_docs = labelled_docs.where(
        isnotnull("lang") & col("text").rlike(_LETTER_PATTERN)
    )
    binary_docs = valid_docs.select(
        "lang", text_or_empty().cast("binary").alias("content")
    )
    n_bytes = length("content").cast("bigint")
    n_windows = least(ceil(n_bytes / WINDOW_BYTES), lit(windows_per_document))
    stride = greatest(n_bytes - WINDOW_BYTES, lit(0)) / greatest(n_windows - 1, lit(1))
    excerpts = transform(
        sequence(lit(0), n_windows - 1),
        lambda i: substring("content", floor(i * stride) + 1, WINDOW_BYTES),
    )
    examples = binary_docs.select(
        "lang",
        excerpts.alias("excerpts"),
        uniform_draw(seed, "lang", "content").alias("draw"),
    )
    sample = stratified_sample(examples, training_documents, "lang").combine_chunks()
    if not sample.num_rows:
        return LanguageModel((), None)

    languages, class_ids = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows, _ = _extract_windows(
        TextBatch.of(pc.list_flatten(sample["excerpts"])), WINDOW_BYTES
    )
    class_ids = class_ids[pc.list_parent_indices(sample["excerpts"]).to_numpy()]
    return LanguageModel(
        tuple(languages),
        train_network(windows, class_ids, widths, filters_per_width, steps, seed),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, using only the text.

    The full text is split into windows that overlap by a filter's width, and their probabilities are averaged,
    weighted by letter count. Ties go to the language that sorts first. Texts that are null or have no letters get
    ``und`` with score 0, as do all texts if the model had no training data.
    """
    return with_struct_fields(docs, _prediction_column(docs, model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, predicted as one of ``languages`` (default: any) with at least ``min_score``.

    A model that had no training data cannot distinguish languages, so it only drops texts with no letters.
    """
    if model.network is None:
        return docs.where(col("text").rlike(_LETTER_PATTERN))
    prediction = _prediction_column(docs, model)
    is_allowed = prediction["lang_pred"].isin(
        *(model.languages if languages is None else languages)
    )
    return docs.where(
        is_allowed & (prediction["score"] >= min_score) & (prediction["score"] > 0)
    )


def _prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    return map_texts(
        docs,
        lambda texts: _predict(texts, model),
        "struct<lang_pred: string, score: double>",
    )


def _extract_windows(texts: TextBatch, stride: int) -> tuple[np.ndarray, np.ndarray]:
    """Return padded, ASCII-lowercased windows taken every ``stride`` bytes, and each window's text index."""
    window_counts = -(-texts.lengths // stride)
    text_idx = counts_to_parent_indices(window_counts)
    starts = texts.offsets[text_idx] + stride * concat_ranges(0, window_counts)
    lowercased = texts.data | texts.between("A", "Z") * np.uint8(0x20)
    windows = sliding_window_view(np.pad(lowercased, (0, WINDOW_BYTES)), WINDOW_BYTES)[
        starts
    ]
    windows[
        np.arange(WINDOW_BYTES) >= (texts.offsets[text_idx + 1] - starts)[:, None]
    ] = PADDING
    return windows, text_idx


def _predict(texts: pa.Array, model: LanguageModel) -> pa.Array:
    labels = pa.array([*model.languages, UNDETERMINED])
    class_ids = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    valid_idx = np.flatnonzero(pc.match_substring_regex(texts, _LETTER_PATTERN))
    if model.network is not None and len(valid_idx):
        windows, text_idx = _extract_windows(
            TextBatch.of(texts.take(valid_idx)),
            WINDOW_BYTES - len(model.network.filters) + 1,
        )
        letter_counts = (
            (windows - np.uint8(ord("a")) < 26)
            | ((windows >= 0x80) & (windows != PADDING))
        ).sum(axis=1)
        votes = group_sums(
            model.network.probabilities(windows) * letter_counts[:, None],
            text_idx,
            len(valid_idx),
        )
        class_ids[valid_idx], scores[valid_idx] = votes.argmax(axis=1), votes.max(
            axis=1
        ) / votes.sum(axis=1)
    return struct_column(lang_pred=labels.take(class_ids), score=scores)
