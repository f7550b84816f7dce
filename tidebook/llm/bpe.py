"""Encode text to BPE token ids and decode it back, matching the `tokenizers` package exactly. Requires no shuffle.

Each task processes a few megabytes of text at a time and applies vectorised numpy merges to the distinct words.
"""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tidebook.llm.bpe_merges import build_merge_table, merge_words
from tidebook.llm.bpe_words import (
    ADDED_TOKEN_MARKER,
    BYTE_CHARACTERS,
    PreTokenizer,
    gather_and_concat_lists,
    token_bytes,
)
from tidebook.llm.corpus import sanitize_text
from tidebook.llm.tokenizer import pack_ids
from tidebook.llm.words import (
    counts_to_offsets,
    slice_by_text_bytes,
    to_list_array,
    concat_ranges,
    slice_by_size,
    to_utf8_buffer,
)

DEFAULT_FILE_NAME = "word_bpe_49k.json"
# Packed ids are little-endian unsigned 32-bit integers.
PACKED_ID_DTYPE = np.dtype("<u4")

_IDS_PER_CHUNK = 500_000
_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")


class BpeCodec:
    """Byte-level BPE encoder and decoder loaded from a tokenizer file.

    The lookup tables are serialised with the tasks, so executors do not need the file. Defaults to the vocabulary with
    end-of-word suffixes in `TOKENIZER_DIR`. The file's truncation, padding and post-processing are not applied.
    """

    def __init__(self, path: str | None = None):
        config = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE_NAME)
            ).read_bytes()
        )
        model = config["model"]
        decoder = (config["decoder"] or {}).get("type")
        if (
            model["type"] != "BPE"
            or any(map(model.get, _UNSUPPORTED_OPTIONS))
            or decoder not in (None, "ByteLevel")
        ):
            raise ValueError(
                f"Only BPE without {', '.join(_UNSUPPORTED_OPTIONS)} and a byte-level or no decoder is supported."
            )
        vocab = model["vocab"]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._splitter = PreTokenizer(config)
        self._merges = build_merge_table(pairs, vocab)
        self._inner_symbols, self._last_symbols = (
            np.array(
                [vocab[character + suffix] for character in BYTE_CHARACTERS], np.int32
            )
            for suffix in ("", model.get("end_of_word_suffix") or "")
        )
        self._added_words = pa.array(
            [ADDED_TOKEN_MARKER + token.encode() for token in added_tokens],
            pa.large_binary(),
        )
        self._added_ids = np.array(list(added_tokens.values()), np.int32)

        # Without a decoder, vocabulary tokens are emitted verbatim and separated by spaces.
        to_bytes, self._separator = (
            (token_bytes, b"") if decoder else (str.encode, b" ")
        )
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in vocab.items()
            if token not in added_tokens
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in added_tokens.items()
        }
        self._tokens = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )
        self._special_ids = [
            token["id"] for token in config["added_tokens"] if token["special"]
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must be non-null."""
        words, word_indices = self._splitter.split(texts)
        data, offsets = to_utf8_buffer(words.view(pa.large_string()))
        symbols = self._inner_symbols[data]
        counts = np.diff(offsets)
        symbols[offsets[1:] - 1] = self._last_symbols[data[offsets[1:] - 1]]
        added_idx = pc.index_in(words, self._added_words).fill_null(-1).to_numpy()
        symbols[offsets[:-1][added_idx >= 0]], counts[added_idx >= 0] = (
            self._added_ids[added_idx[added_idx >= 0]],
            1,
        )
        tokens = merge_words(
            symbols[concat_ranges(offsets[:-1], counts)], counts, self._merges
        )
        return gather_and_concat_lists(to_list_array(*tokens), word_indices)

    def decode(self, ids: pa.ListArray, skip_special_tokens: bool = False) -> pa.Array:
        """Decode each list of token ids to text. Lists must be non-null; null and out-of-vocabulary ids are skipped."""
        is_emitted = np.append(
            self._tokens.is_valid().to_numpy(zero_copy_only=False), False
        )
        is_emitted[self._special_ids] = not skip_special_tokens
        flat_ids = ids.flatten().fill_null(len(self._tokens)).to_numpy()
        mask = is_emitted[
            np.where(
                flat_ids >= 0,
                np.minimum(flat_ids, len(self._tokens)),
                len(self._tokens),
            )
        ]
        counts = np.diff(
            counts_to_offsets(mask)[counts_to_offsets(ids.value_lengths().to_numpy())]
        )
        texts = pc.binary_join(
            to_list_array(self._tokens.take(flat_ids[mask]), counts), self._separator
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )


def encode_documents(
    docs: DataFrame,
    codec: BpeCodec,
    output_col: str = "token_ids",
    packed: bool = False,
) -> DataFrame:
    """Encode the `text` column into token ids in `output_col`, replacing any existing column of that name.

    The ids are an integer array, or binary if `packed`. Special tokens that appear in the text map to their own ids;
    none are inserted. All rows and other columns are preserved, and duplicate rows get identical ids. Null or empty
    text yields no ids, texts and words are never truncated, and empty input gives an empty result.
    """

    @F.arrow_udf("binary" if packed else "array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_text_bytes(texts):
                ids = codec.encode(texts[row_slice])
                yield (
                    pack_ids(
                        ids.values.to_numpy().astype(PACKED_ID_DTYPE),
                        np.diff(ids.offsets),
                    )
                    if packed
                    else ids
                )

    return docs.withColumn(output_col, encode(sanitize_text()))


def decode_documents(
    df: DataFrame,
    codec: BpeCodec,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
    skip_special_tokens: bool = False,
) -> DataFrame:
    """Decode the array or packed ids in `ids_col` into text in `output_col`, replacing any column of that name.

    All rows and other columns are preserved. A null or empty id list decodes to an empty string, null and unknown ids
    are skipped, and invalid UTF-8 is replaced with U+FFFD. Empty input gives an empty result.
    """
    is_packed = isinstance(df.schema[ids_col].dataType, BinaryType)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            id_lists = _unpack_ids(batch) if is_packed else batch.fill_null([])
            for row_slice in slice_by_size(
                id_lists.value_lengths().to_numpy(), _IDS_PER_CHUNK
            ):
                yield codec.decode(id_lists[row_slice], skip_special_tokens)

    return df.withColumn(output_col, decode(ids_col))


def _unpack_ids(blobs: pa.Array) -> pa.ListArray:
    data, offsets = to_utf8_buffer(
        blobs.fill_null(b"").cast(pa.large_binary()).view(pa.large_string())
    )
    if np.any(offsets % PACKED_ID_DTYPE.itemsize):
        raise ValueError(f"Packed ids take {PACKED_ID_DTYPE.itemsize} bytes each.")
    return to_list_array(
        data.view(PACKED_ID_DTYPE), np.diff(offsets) // PACKED_ID_DTYPE.itemsize
    )
