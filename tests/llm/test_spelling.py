"""Test spelling variants against a pure-Python reference. All words and misspellings are synthetic."""

import random
import re
from collections import Counter
from itertools import product
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest

from adstrata.llm import gram_index, spelling
from adstrata.llm.gram_index import GramSettings
from adstrata.runtime import create_local_df, write_aside

ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def extract_words(text):
    return [
        word.translate(ASCII_LOWERCASE_TABLE)
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def generate_single_edits(word, alphabet):
    splits = [(word[:pos], word[pos:]) for pos in range(len(word) + 1)]
    return {
        left + char + right[skip:]
        for left, right in splits
        for char in ["", *alphabet]
        for skip in (0, 1)
    } - {word}


def reference_variants(counts):
    words = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    alphabet = set("".join(words))
    neighbours = {
        word: generate_single_edits(word, alphabet) & words.keys() for word in words
    }
    best = {
        word: min(others, key=lambda other: (-words[other], other))
        for word, others in neighbours.items()
        if others
    }
    corrections = {
        word: form for word, form in best.items() if words[form] >= 5 * words[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    pairs = ((word, corrections.get(word)) for word in words)
    return {
        (
            word,
            form,
            find_root(word),
            words[word],
            len(neighbours[word]),
            words.get(form),
        )
        for word, form in pairs
    }


def make_vocabulary(spark, words):
    return write_aside(
        create_local_df(spark, [(word, 1) for word in words], "word string, n bigint")
    )


@pytest.mark.parametrize(
    "settings",
    [
        GramSettings(),
        GramSettings(1, 3, frequent=1, block_words=16),
        GramSettings(3, 5, frequent=2, max_dictionary=40),
    ],
)
def test_one_edit_pairs_are_independent_of_gram_settings(spark, settings):
    rng, alphabet = random.Random(1), "ab😀"
    words = {
        "".join(letters)
        for length in range(7)
        for letters in product(alphabet, repeat=length)
    }
    for length in (9, 12, 17, 35, 80):
        base = "".join(rng.choices(alphabet, k=length))
        words |= {base, *generate_single_edits(base, alphabet)}
    actual = gram_index.find_one_edit_pairs(
        make_vocabulary(spark, words), settings
    ).collect()
    expected = {
        frozenset((word, other))
        for word in words
        for other in generate_single_edits(word, alphabet) & words
    }
    assert Counter(frozenset((row.word, row.other)) for row in actual) == Counter(
        expected
    )


def test_compares_long_words_without_truncation(spark):
    base = "".join(random.Random(3).choices("abé", k=300_000))
    counts = {
        base: 25,
        base[:150_000] + base[150_001:]: 5,
        base[:100_000] + "xx" + base[100_002:]: 5,
        None: 9,
    }
    occurrences = create_local_df(
        spark, counts.items(), "word string, n int"
    ).selectExpr("word", "explode(sequence(1, n))")
    actual = sorted(
        (row.n, row.n_near, row.root == base)
        for row in spelling.group_variants(occurrences).collect()
    )
    assert actual == [(5, 0, False), (5, 1, True), (25, 1, True)]
