"""Statistical tests for whether a token could have been drawn at random from its encoding's alphabet."""

from __future__ import annotations

import math
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa

from adstrata.llm.batches import TextBatch, counts_to_parent_indices, chunk_by_size

# Encodings used for secret keys, narrowest first, as (alphabet, whether a token must contain a digit).
# A single-case token with no digits is far more likely to be a long word than a key.
ENCODINGS = {
    "decimal": (digits, False),
    "hex": (digits + "abcdef", False),
    "upper_hex": (digits + "ABCDEF", False),
    "base32": ("234567" + ascii_uppercase, True),
    "base36": (digits + ascii_lowercase, True),
    "upper_base36": (digits + ascii_uppercase, True),
    "base62": (digits + ascii_uppercase + ascii_lowercase, False),
    "base64": ("+/" + digits + ascii_uppercase + ascii_lowercase, False),
    "base64url": ("-_" + digits + ascii_uppercase + ascii_lowercase, False),
    "mixed": ("+/-_" + digits + ascii_uppercase + ascii_lowercase, False),
}

# Short tokens have too few characters for a per-symbol test, so uniformity is also tested on these classes:
# punctuation, digits, and the letters that are common or rare in words, split by upper and lower case.
_CHARACTER_CLASSES = (
    "+/-_",
    digits,
    "ADEHILNORSTU",
    "BCFGJKMPQVWXYZ",
    "adehilnorstu",
    "bcfgjkmpqvwxyz",
)
_SYMBOLS = "".join(_CHARACTER_CLASSES)
_BYTE_TO_SYMBOL = np.array([_SYMBOLS.find(chr(byte)) for byte in range(256)], np.int8)
_CHARACTER_CLASS_MASK = np.array(
    [[symbol in chars for chars in _CHARACTER_CLASSES] for symbol in _SYMBOLS], float
)
_SYMBOL_VALUES = np.array(
    [
        [alphabet.find(symbol) for symbol in _SYMBOLS]
        for alphabet, _ in ENCODINGS.values()
    ]
)
_NEEDS_DIGIT = np.array([needs_digit for _, needs_digit in ENCODINGS.values()])
# The two chi-squared tests are one-tailed; the runs and serial correlation tests are two-tailed.
_TAILS = 6
# The tests use over 100 bytes of memory per character, so input is processed in chunks of about this size.
_CHARACTERS_AT_ONCE = 1 << 17


def score_tokens(
    texts: TextBatch, min_length: int
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return the text index, code point offsets, inferred encoding, hash and p-value of each run of key characters.

    The p-value is roughly uniform for random tokens, and close to zero for words, names, paths and counters.
    """
    runs = texts.runs(_BYTE_TO_SYMBOL.take(texts.data) >= 0)
    tokens = runs.where(runs.lengths >= min_length)
    lengths = tokens.lengths
    encodings = np.empty(len(lengths), np.int8)
    p_values = np.empty(len(lengths))
    for chunk in chunk_by_size(lengths, _CHARACTERS_AT_ONCE):
        encodings[chunk], p_values[chunk] = _run_randomness_tests(
            texts.excerpts(tokens.starts[chunk], lengths[chunk])
        )

    continuations = np.flatnonzero(texts.data & 0xC0 == 0x80)
    text_starts = texts.offsets[tokens.owners]
    n_continuations = np.searchsorted(continuations, tokens.starts) - np.searchsorted(
        continuations, text_starts
    )
    starts = tokens.starts - text_starts - n_continuations
    names = pa.array(list(ENCODINGS)).take(encodings)
    hashes = texts.hashes(tokens).view(np.int64)
    scores = {
        "start": starts,
        "end": starts + lengths,
        "encoding": names,
        "hash": hashes,
        "p_value": p_values,
    }
    return tokens.owners, pa.record_batch(scores)


def _iter_symbol_chunks(
    tokens: TextBatch, overlap: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each character's token index and symbol index, in chunks that stay bounded even for a huge token."""
    for start in range(0, len(tokens.data), _CHARACTERS_AT_ONCE):
        stop = start + _CHARACTERS_AT_ONCE + overlap
        yield counts_to_parent_indices(
            np.diff(tokens.offsets.clip(start, stop))
        ), _BYTE_TO_SYMBOL[tokens.data[start:stop]]


def _run_randomness_tests(tokens: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's inferred encoding and smallest p-value, corrected for multiple testing."""
    lengths = tokens.lengths
    n_tokens = len(tokens.lengths)
    counts = np.zeros((n_tokens, len(_SYMBOLS)))
    for token_idx, symbols in _iter_symbol_chunks(tokens, overlap=0):
        counts += np.bincount(
            token_idx * len(_SYMBOLS) + symbols, minlength=counts.size
        ).reshape(counts.shape)
    class_counts = counts @ _CHARACTER_CLASS_MASK
    has_digit = class_counts[:, [_CHARACTER_CLASSES.index(digits)]] > 0
    encodings = (
        (counts @ (_SYMBOL_VALUES < 0).T == 0) & (has_digit | ~_NEEDS_DIGIT)
    ).argmax(axis=1)

    in_alphabet = _SYMBOL_VALUES[encodings] >= 0
    alphabet_sizes = in_alphabet.sum(axis=1)
    expected = in_alphabet * (lengths / alphabet_sizes)[:, None]
    means = (alphabet_sizes - 1) / 2
    std_devs = np.sqrt((alphabet_sizes**2 - 1) / 12)
    lag_sums = np.zeros((2, n_tokens))
    for token_idx, symbols in _iter_symbol_chunks(tokens, overlap=1):
        values = (
            _SYMBOL_VALUES[encodings[token_idx], symbols] - means[token_idx]
        ) / std_devs[token_idx]
        products = values[:-1] * values[1:] * (token_idx[:-1] == token_idx[1:])
        lag_sums += [
            np.bincount(token_idx[1:], terms, n_tokens)
            for terms in (np.sign(products), products)
        ]

    symbol_uniformity_z = _chi_squared_score(counts, expected)
    class_uniformity_z = _chi_squared_score(
        class_counts, expected @ _CHARACTER_CLASS_MASK
    )
    runs_test_z, serial_correlation_z = np.abs(lag_sums) / np.sqrt(lengths - 1)
    max_z = np.max(
        [symbol_uniformity_z, class_uniformity_z, runs_test_z, serial_correlation_z],
        axis=0,
    )
    tail_probs = np.fromiter(map(math.erfc, (max_z / math.sqrt(2)).tolist()), float) / 2
    return encodings, -np.expm1(_TAILS * np.log1p(-tail_probs))


def _chi_squared_score(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return each row's Pearson chi-squared statistic as a z-score, using the Wilson-Hilferty transformation."""
    in_support = expected > 0
    statistic = (
        np.square(observed - expected) / np.where(in_support, expected, 1)
    ).sum(axis=1)
    dof = np.maximum(in_support.sum(axis=1) - 1, 1)
    variance = 2 / (9 * dof)
    return (np.cbrt(statistic / dof) - 1 + variance) / np.sqrt(variance)
