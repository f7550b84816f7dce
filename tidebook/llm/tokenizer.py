"""Encode texts to token ids with a `tokenizers` JSON file, caching results so each distinct word is encoded once."""

import json
import os
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tidebook.llm.words import (
    counts_to_offsets,
    from_utf8_buffer,
    to_list_array,
    to_utf8_buffer,
)

DEFAULT_FILE_NAME = "byte_bpe_50k.json"
# Larger than the usual chunk size, to amortize the fixed per-chunk cost of the cache lookup.
ENCODING_CHUNK_BYTES = 8 * 1024 * 1024
# An encoder clears its word cache when it exceeds this size.
MAX_CACHE_BYTES = 48 * 1024 * 1024
_WORDS_PER_STRING, _STRINGS_PER_CALL = 64, 500
_SPACED_WORD = r"^ [^\x00-\x20\x{85}\x{180E}\pZ]+$"
# The symbol that represents a space in byte-level vocabularies.
_SPACE_SYMBOL = "\N{LATIN CAPITAL LETTER G WITH DOT ABOVE}"
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


class Vocabulary(NamedTuple):
    """A broadcast tokenizer definition, so executors do not need access to the tokenizer file."""

    shared: Broadcast
    id_type: str
    splits_at_words: bool

    def encoder(self) -> "Encoder":
        """Return this worker process's encoder, cached in the broadcast value for reuse across a job's tasks."""
        state = self.shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(
                state["definition"], self.id_type, self.splits_at_words
            )
        return state["encoder"]


def load_vocabulary(
    spark: SparkSession, path: str | None = None, end_id: int = 0
) -> Vocabulary:
    """Load and broadcast a local tokenizer file, by default the byte-level BPE in `TOKENIZER_DIR`.

    `id_type` is little-endian uint16 if all token ids and `end_id` fit, and uint32 otherwise.
    """
    definition = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE_NAME)
    ).read_text(encoding="utf-8")
    max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    broadcast = spark.sparkContext.broadcast({"definition": definition})
    return Vocabulary(
        broadcast,
        "<u2" if max_id < 2**16 else "<u4",
        is_plain_byte_level_bpe(json.loads(definition)),
    )


def is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether no token can span a boundary from `find_word_boundaries`, as with plain byte-level BPE."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n.,")
            for token in config["added_tokens"]
        )
    )


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return byte offsets where byte-level BPE always starts a new token: at whitespace or punctuation after a word."""
    previous, current = data[:-1], data[1:]
    starts_whitespace = ((current == ord(" ")) | (current == ord("\n"))) & (
        previous > ord(" ")
    )
    after_letter = ((previous | 0x20) >= ord("a")) & ((previous | 0x20) <= ord("z"))
    boundaries = (
        np.flatnonzero(
            starts_whitespace
            | (after_letter & ((current == ord(".")) | (current == ord(","))))
        )
        + 1
    )
    after_wide_space = (data[boundaries - 1] > 127) & np.isin(
        data[boundaries - 2], _WIDE_SPACE_BYTES
    )
    return boundaries[~after_wide_space]


class Encoder:
    """Batch text encoder. The ids match the `tokenizers` output for each full text, without special tokens."""

    def __init__(self, definition: str, id_type: str, splits_at_words: bool):
        self._id_type = id_type
        self._splits_at_words = splits_at_words
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab = self._tokenizer.get_vocab()
        self._begins_word = np.zeros(max(vocab.values()) + 1, bool)
        self._begins_word[
            [
                token_id
                for token, token_id in vocab.items()
                if token.startswith(_SPACE_SYMBOL)
            ]
        ] = True
        # Spark allocates one core per task, so default to single-threaded encoding.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._forget()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of non-null texts, each followed by `end_id`, and the token count per text."""
        data, text_offsets = to_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._splits_at_words:
            is_boundary[find_word_boundaries(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = from_utf8_buffer(data, boundaries).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        id_offsets = ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)]
        return (
            np.insert(ids.values.to_numpy(), id_offsets[1:], end_id),
            np.diff(id_offsets).astype(np.int64) + 1,
        )

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_string())
        self._ids = self._encode_each(self._pieces)

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        if self._pieces.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        piece_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices[piece_indices >= 0]] = np.flatnonzero(
            piece_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_word = pc.match_substring_regex(pieces.take(misses), _SPACED_WORD).to_numpy(
            zero_copy_only=False
        )
        is_word = is_word & self._splits_at_words
        words = pieces.take(misses[is_word])
        non_words = pieces.take(misses[~is_word])
        cache_indices[np.concatenate([misses[is_word], misses[~is_word]])] = len(
            self._pieces
        ) + np.arange(len(misses))
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(words), self._encode_each(non_words)]
        )
        self._pieces = pa.concat_arrays([self._pieces, words, non_words])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode many words per string to reduce tokenizer calls, then split the ids at space-prefixed tokens."""
        data, offsets = to_utf8_buffer(words)
        ids = self._encode_each(
            from_utf8_buffer(data, np.append(offsets[::_WORDS_PER_STRING], offsets[-1]))
        ).values
        word_starts = np.flatnonzero(self._begins_word[ids.to_numpy()])
        return to_list_array(ids, np.diff(word_starts, append=len(ids)))

    def _encode_each(self, pieces: pa.Array) -> pa.ListArray:
        strings = pieces.to_numpy(zero_copy_only=False).tolist()
        counts = []
        ids = [np.empty(0, self._id_type)]
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            batch = strings[start : start + _STRINGS_PER_CALL]
            id_lists = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            counts += map(len, id_lists)
            ids.append(np.fromiter(chain.from_iterable(id_lists), self._id_type))
        return to_list_array(np.concatenate(ids), np.array(counts, np.int64))


def pack_ids(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack flat token ids into a binary array whose i-th value holds `counts[i]` ids."""
    offsets = pa.array(counts_to_offsets(counts) * ids.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, offsets.buffers()[1], pa.py_buffer(ids)]
    )
