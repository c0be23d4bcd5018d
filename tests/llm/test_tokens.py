"""Test the whole-token fast path against the tokenizers library."""

import os

import pyarrow as pa
import pytest
from hypothesis import settings
from adstrata.llm.tokens import Encoder

EDGE_CASE_FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        " ",
        " ",
        "\x85",
        "\x1c",
        "\x00",
        "'",
        "'s",
        "'re",
        "'l",
        "l",
        "'S",
        "d",
    ),
    *(
        "the",
        "é",
        "é",
        "中",
        "😀",
        "7",
        "²",
        "!",
        "_",
        "<|endoftext|>",
        "<|endof",
        "text|>",
    ),
]


def test_rejects_tokenizers_that_alter_text():
    with pytest.raises(ValueError, match="byte-level"):
        Encoder.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
