"""Test secret scanning against reference regexes and injected tokens. All credentials are fake."""

import hashlib
import math
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from adstrata.llm import randomness
from adstrata.llm.batches import TextBatch
from adstrata.llm.randomness import ENCODINGS, score_tokens
from adstrata.llm.secret_scan import find_secrets

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_KINDS = ["assign", "access", "hex", "random"]
IDENTIFIER_PARTS = "get set user name file path abstract factory builder request handler index value stream http client".split()


def reference_secret_spans(text):
    text = text or ""
    spans = [
        (*m.span(), "assign")
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.ASCII | re.IGNORECASE)
        if len(m[2]) >= 12
    ]
    spans += [
        (*m.span(), "access")
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        (*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return sorted(spans, key=lambda span: (span[0], SECRET_KINDS.index(span[2])))


def random_tokens(encoding, length, count):
    rng = random.Random(f"{encoding}{length}")
    return [
        "".join(rng.choices(ENCODINGS[encoding][0], k=length)) for _ in range(count)
    ]


def compute_token_scores(tokens):
    return score_tokens(TextBatch.of(pa.array(tokens)), 16)[1].to_pylist()


@pytest.mark.parametrize(
    "encoding", ["decimal", "hex", "upper_hex", "base32", "base36", "base62", "base64"]
)
@pytest.mark.parametrize("length", [20, 64, 500])
def test_random_token_p_values_are_approximately_uniform(encoding, length):
    scores = compute_token_scores(random_tokens(encoding, length, 1000))
    p_values = np.array([score["p_value"] for score in scores])
    assert np.mean(p_values > 0.001) > 0.97
    assert 0.82 < np.mean(p_values > 0.1) < 0.97
    assert length < 500 or {score["encoding"] for score in scores} == {encoding}


def reference_p_value(token, alphabet):
    def chi_squared_z_score(groups):
        expected = [len(token) * len(group) / len(alphabet) for group in groups]
        statistic = sum(
            (sum(map(token.count, group)) - n) ** 2 / n
            for group, n in zip(groups, expected)
        )
        dof = max(len(groups) - 1, 1)
        return (math.cbrt(statistic / dof) - 1 + 2 / (9 * dof)) / math.sqrt(
            2 / (9 * dof)
        )

    char_classes = [
        group
        for char_class in randomness._CHARACTER_CLASSES
        if (group := set(char_class) & set(alphabet))
    ]
    indices = range(len(alphabet))
    values = [
        (alphabet.index(character) - np.mean(indices)) / np.std(indices)
        for character in token
    ]
    products = [left * right for left, right in zip(values, values[1:])]
    autocorrelation_scores = [
        abs(sum(terms)) / math.sqrt(len(products))
        for terms in (np.sign(products), products)
    ]
    max_z_score = max(
        chi_squared_z_score(alphabet),
        chi_squared_z_score(char_classes),
        *autocorrelation_scores,
    )
    return 1 - (1 - math.erfc(max_z_score / math.sqrt(2)) / 2) ** 6


@pytest.mark.parametrize("characters_at_once", [7, 100, 1 << 17])
def test_p_values_match_reference_for_any_chunk_size(monkeypatch, characters_at_once):
    monkeypatch.setattr(randomness, "_CHARACTERS_AT_ONCE", characters_at_once)
    tokens = [
        token
        for name in ENCODINGS
        for length in (16, 45, 300)
        for token in random_tokens(name, length, 2)
    ]
    for token, score in zip(tokens, compute_token_scores(tokens), strict=True):
        assert score["p_value"] == pytest.approx(
            reference_p_value(token, ENCODINGS[score["encoding"]][0])
        )


def test_patterned_tokens_fail_randomness_tests():
    skewed = "0a000b00c0000d000e0000f0"
    ascending = "0123456789abcdef" * 2
    alternating = "0f1e2d3c4b5a6978" * 2
    for score in compute_token_scores(
        [
            skewed,
            ascending,
            alternating,
            "a" * 40,
            "internationalization",
            "x" * 100_000,
        ]
    ):
        assert score["p_value"] < 0.001
