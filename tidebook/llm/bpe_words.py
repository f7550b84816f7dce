"""Pre-tokenize batches of text into the words that a byte-level BPE tokenizer merges independently.

Texts are split into segments at whitespace and punctuation, and each distinct segment is processed once. Plain Latin
words take a fast path that needs at most lowercasing. All other segments go through the normaliser and pre-tokenizer
configured in the tokenizer file, because their Unicode tables define what counts as a letter.
"""

import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tidebook.llm.tokenizer import is_plain_byte_level_bpe, find_word_boundaries
from tidebook.llm.words import from_utf8_buffer, to_list_array, to_utf8_buffer

# An added token is represented as a single word prefixed with this byte, which never occurs in UTF-8.
ADDED_TOKEN_MARKER = b"\xff"

_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
]
_UNPRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
# Byte-to-character mapping for the vocabulary: printable bytes map to themselves, the rest to U+0100 onwards.
BYTE_CHARACTERS = [
    chr(byte if byte in _PRINTABLE_BYTES else 256 + _UNPRINTABLE_BYTES.index(byte))
    for byte in range(256)
]
_CHARACTER_TO_BYTE = {
    ord(character): byte for byte, character in enumerate(BYTE_CHARACTERS)
}

_LATIN_WORD = r"([A-Za-z\xC0-\xD6\xD8-\xF6\xF8-\xFF]+|[.,])"
# Pipeline steps of tokenizers that lowercase text and drop whitespace.
_FOLDING_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_FOLDING_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def token_bytes(token: str) -> bytes:
    """Convert a byte-level vocabulary token to its raw bytes."""
    return token.translate(_CHARACTER_TO_BYTE).encode("latin-1")


def gather_and_concat_lists(lists: pa.ListArray, indices: pa.ListArray) -> pa.ListArray:
    """For each row of `indices`, concatenate the entries of `lists` at those indices."""
    gathered = lists.take(indices.values)
    return pa.ListArray.from_arrays(
        gathered.offsets.take(indices.offsets), gathered.values
    )


class PreTokenizer:
    """Applies the steps of a tokenizer config that precede BPE merging."""

    def __init__(self, config: dict):
        steps = {name: config[name] or {} for name in ("normalizer", "pre_tokenizer")}
        pre_tokenizers = steps["pre_tokenizer"].get(
            "pretokenizers", [steps["pre_tokenizer"]]
        )
        if pre_tokenizers[-1].get("type") != "ByteLevel":
            raise ValueError("The tokenizer must work on bytes.")
        added_tokens = config["added_tokens"]
        if any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError(
                "Added tokens must be matched exactly as they are written."
            )
        added_strings = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._added = re.compile(
            f"({'|'.join(map(re.escape, added_strings)) or '(?!)'})"
        )
        self._folds = (
            steps["normalizer"].get("normalizers") == _FOLDING_NORMALISERS
            and pre_tokenizers == _FOLDING_PRE_TOKENIZERS
            and not set("".join(added_strings)) & set(" \n.,")
        )
        self._cuts_at_words = self._folds or is_plain_byte_level_bpe(config)
        config_without_merges = {
            **config,
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(config_without_merges))
        self._normaliser = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

    def split(self, texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
        """Split non-null texts into words. Return the distinct words as bytes and each text's indices into them."""
        data, text_offsets = to_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._cuts_at_words:
            is_boundary[find_word_boundaries(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = from_utf8_buffer(data, boundaries).dictionary_encode()
        segment_words = self._words_of(segments.dictionary)
        words = segment_words.values.dictionary_encode()
        text_segments = to_list_array(
            segments.indices, np.diff(np.searchsorted(boundaries, text_offsets))
        )
        return words.dictionary, gather_and_concat_lists(
            pa.ListArray.from_arrays(segment_words.offsets, words.indices),
            text_segments,
        )

    def _words_of(self, segments: pa.Array) -> pa.ListArray:
        pattern = rf"^[ \n]?{_LATIN_WORD}$" if self._folds else f"^ ?{_LATIN_WORD}$"
        is_plain = (
            pc.match_substring_regex(segments, pattern).to_numpy(zero_copy_only=False)
            & self._cuts_at_words
        )
        plain_words = segments.filter(is_plain)
        if self._folds:
            plain_words = pc.utf8_lower(pc.ascii_ltrim_whitespace(plain_words))
        fallback_words = [
            list(self._split_piece(segment))
            for segment in segments.filter(~is_plain).to_pylist()
        ]
        words = [
            plain_words.cast(pa.large_binary()),
            pa.array(chain.from_iterable(fallback_words), pa.large_binary()),
        ]
        counts = np.concatenate(
            [
                np.ones(len(plain_words), np.int64),
                np.fromiter(map(len, fallback_words), np.int64),
            ]
        )
        original_order = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )
        return to_list_array(pa.concat_arrays(words), counts).take(original_order)

    def _split_piece(self, segment: str) -> Iterator[bytes]:
        for i, part in enumerate(self._added.split(segment)):
            if i % 2:
                yield ADDED_TOKEN_MARKER + part.encode()
            elif normalised := (
                self._normaliser.normalize_str(part)
                if self._normaliser is not None
                else part
            ):
                yield from (
                    token_bytes(word)
                    for word, _ in self._splitter.pre_tokenize_str(normalised)
                    if word
                )
