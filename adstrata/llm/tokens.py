"""Token counts and ids for a byte-level BPE tokenizer, skipping BPE merges for known single-token strings.

A vocabulary string does not always encode to its own id, because higher-priority merges can split it differently.
Each string is therefore run through the tokenizer's model up front, and those that encode to their own id are
*whole tokens*. Tasks split texts into pre-tokens, look up the whole tokens, and run BPE merges only on the rest.
The results match those of the ``tokenizers`` library.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from adstrata.llm.batches import (
    TextBatch,
    changes,
    map_texts,
    concat_ranges,
    segment_sums,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
# Per-task limits: bytes of text encoded per batch, and number of cached pre-tokens (including whole tokens).
ENCODED_BYTES = 2 << 20
PRE_TOKEN_CACHE_SIZE = 250_000

_MAX_CACHED_PRE_TOKEN_BYTES = 32
# Contraction suffixes that the byte-level split pattern keeps attached to an apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Character classes used by the split pattern, and an example of each except whitespace.
_UNKNOWN, _LETTER, _NUMBER, _OTHER, _WHITE_SPACE = range(5)
_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
# A byte-level vocabulary maps printable Latin-1 bytes to themselves, and the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_BYTE_TO_CODEPOINT = {byte: byte for byte in range(256)} | {
    byte: 256 + rank for rank, byte in enumerate(_NON_PRINTABLE_BYTES)
}


def count_tokens(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text (0 if null or empty). Does not shuffle."""
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    counts = map_texts(
        docs,
        lambda texts: pa.array(broadcast_encoder.value.count(TextBatch.of(texts))),
        "bigint",
        ENCODED_BYTES,
    )
    return docs.withColumn("n_tokens", counts)


class Encoder:
    """A byte-level BPE tokenizer and its verified whole tokens, small enough to broadcast.

    No special tokens are inserted, and there is no truncation or padding. An added token that appears in a text
    is encoded as that token, matching the library's default.
    """

    def __init__(self, tokenizer_json: str):
        """Precompute the whole tokens of a tokenizer serialized in the ``tokenizers`` JSON format."""
        config = json.loads(tokenizer_json)
        _check_supported(config)
        model = Tokenizer.from_str(tokenizer_json).model
        codepoint_to_byte = {code: byte for byte, code in _BYTE_TO_CODEPOINT.items()}
        added_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        whole_token_ids = {
            string.translate(codepoint_to_byte).encode("latin-1"): token_id
            for string, token_id in config["model"]["vocab"].items()
            if [token.id for token in model.tokenize(string)] == [token_id]
        } | added_tokens
        self.whole_tokens = pa.array(list(whole_token_ids), pa.binary())
        self._known = self.whole_tokens, _pack_token_ids(
            np.array(list(whole_token_ids.values())),
            np.arange(len(whole_token_ids) + 1),
        )
        self._added = re.compile(
            b"|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
            or b"(?!)"
        )
        self._definition = tokenizer_json

    @classmethod
    def from_file(cls, path: str) -> Encoder:
        """Load a tokenizer from a local file on the driver; executors do not need the file."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def __getstate__(self) -> dict:
        return {
            name: getattr(self, name)
            for name in ("whole_tokens", "_known", "_added", "_definition")
        }

    def count(self, texts: TextBatch) -> np.ndarray:
        """Return the number of tokens in each text."""
        packed_ids, indices, offsets = self._pre_token_ids(texts)
        return (
            segment_sums(pc.binary_length(packed_ids).to_numpy()[indices], offsets)
            // TOKEN_ID_DTYPE.itemsize
        )

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        packed_ids, indices, offsets = self._pre_token_ids(texts)
        ids = TextBatch.of(packed_ids.take(indices))
        return (
            ids.data.view(TOKEN_ID_DTYPE),
            ids.offsets[offsets] // TOKEN_ID_DTYPE.itemsize,
        )

    def _pre_token_ids(
        self, texts: TextBatch
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return packed ids per distinct pre-token, each occurrence's dictionary index, and per-text offsets."""
        bounds = self._pre_token_bounds(texts)
        pre_tokens = TextBatch(texts.data, bounds).column().dictionary_encode()
        cached_pre_tokens, cached_ids = self._known
        packed_ids = cached_ids.take(
            pc.index_in(pre_tokens.dictionary, cached_pre_tokens)
        )
        cache_misses = pre_tokens.dictionary.filter(packed_ids.is_null())
        merged_ids = self._merged(cache_misses)
        packed_ids = pc.replace_with_mask(packed_ids, packed_ids.is_null(), merged_ids)
        if (free_slots := PRE_TOKEN_CACHE_SIZE - len(cached_pre_tokens)) > 0:
            cacheable = np.flatnonzero(
                pc.binary_length(cache_misses).to_numpy() <= _MAX_CACHED_PRE_TOKEN_BYTES
            )[:free_slots]
            self._known = pa.concat_arrays(
                [cached_pre_tokens, cache_misses.take(cacheable)]
            ), pa.concat_arrays([cached_ids, merged_ids.take(cacheable)])
        return (
            packed_ids,
            pre_tokens.indices.to_numpy(),
            np.searchsorted(bounds, texts.offsets),
        )

    def _merged(self, pre_tokens: pa.Array) -> pa.Array:
        """Run BPE merges on each pre-token and return the packed ids."""
        tokenize = self._tokenizer.model.tokenize
        ids = array("I")
        offsets = array("q", [0])
        for pre_token in pre_tokens.to_numpy(zero_copy_only=False):
            ids.extend(
                [
                    token.id
                    for token in tokenize(
                        pre_token.decode("latin-1").translate(_BYTE_TO_CODEPOINT)
                    )
                ]
            )
            offsets.append(len(ids))
        return _pack_token_ids(np.asarray(ids), np.asarray(offsets))

    def _pre_token_bounds(self, texts: TextBatch) -> np.ndarray:
        """Return pre-token boundaries using a vectorized equivalent of the byte-level split pattern."""
        data = texts.data
        char_classes = self._kinds(texts.data)
        added_spans = self._added_spans(texts)
        is_hard_boundary = np.zeros(len(data) + 3, bool)
        is_hard_boundary[texts.offsets] = is_hard_boundary[added_spans.ravel()] = True
        is_start = (
            np.append(changes(char_classes), True) | is_hard_boundary[: len(data) + 1]
        )

        # The last whitespace character before other text is its own pre-token, but a plain space prefixes that text.
        is_whitespace = char_classes == _WHITE_SPACE
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1 : len(data)]
        )
        is_start[last_whitespace + 1] = data[last_whitespace] != ord(" ")
        while (is_continuation_byte := data[last_whitespace] & 0xC0 == 0x80).any():
            last_whitespace -= is_continuation_byte
        is_start[last_whitespace] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for step, byte in enumerate(suffix, start=1):
                matches = matches[~is_hard_boundary[matches + step]]
                matches = matches[data[matches + step] == byte]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

        is_start[
            concat_ranges(
                added_spans[:, 0] + 1, added_spans[:, 1] - added_spans[:, 0] - 1
            )
        ] = False
        return np.flatnonzero(is_start)

    def _added_spans(self, texts: TextBatch) -> np.ndarray:
        text_bounds = zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())
        content = memoryview(texts.data)
        spans = [
            match.span()
            for start, end in text_bounds
            for match in self._added.finditer(content, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        non_ascii = np.flatnonzero(data >= 0x80)
        codepoints = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        class_cache = self._known_kinds
        required = np.concatenate([np.arange(0x80), codepoints])
        for codepoint in np.unique(
            required[class_cache[required] == _UNKNOWN]
        ).tolist():
            class_cache[codepoint] = self._ask_kind(chr(codepoint))
        char_classes = class_cache[data]
        char_classes[non_ascii] = np.repeat(
            class_cache[codepoints], 2 + (codepoints >= 0x800) + (codepoints >= 0x10000)
        )
        return char_classes

    def _ask_kind(self, character: str) -> int:
        """Classify a character by probing the pre-tokenizer, since Python may use a different Unicode version."""
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        return next(
            (
                char_class
                for char_class, example in _EXAMPLES.items()
                if len(split(example + character)) == 1
            ),
            _WHITE_SPACE,
        )

    @cached_property
    def _known_kinds(self) -> np.ndarray:
        return np.full(0x110000, _UNKNOWN, np.uint8)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)


def _pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list of token ids into one binary value."""
    return (
        TextBatch(
            ids.astype(TOKEN_ID_DTYPE).view(np.uint8), offsets * TOKEN_ID_DTYPE.itemsize
        )
        .column()
        .cast(pa.large_binary())
    )


def _check_supported(config: dict) -> None:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = config.get("normalizer") or pre_tokenizer.get("add_prefix_space")
    has_unsupported_flags = any(
        token[flag]
        for token in config["added_tokens"]
        for flag in ("lstrip", "rstrip", "single_word")
    )
    if (
        not is_byte_level
        or alters_text
        or has_unsupported_flags
        or model.get("type") != "BPE"
        or model.get("dropout")
    ):
        raise ValueError(
            "only plain byte-level BPE tokenizers, which leave the text as it is, are supported"
        )
