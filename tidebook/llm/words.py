"""Split batches of texts into words and hash them, inside tasks, without a Python object per word."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A task works on this much text at a time, or on one longer document, which bounds its memory.
CHUNK_BYTES = 2 * 1024 * 1024

# Words are runs of ASCII letters, digits and non-ASCII characters. This lower-cases A-Z and zeroes all other bytes.
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_NGRAM_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """The words of several texts in one flat sequence; text `i` has those from `bounds[i]` to `bounds[i + 1]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray

    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """For each word, its 64-bit hash."""
        return hash_strings(self.vocabulary)[self.codes]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive runs of rows that, laid end to end with these sizes, start within `limit` of each other."""
    firsts = np.flatnonzero(
        np.diff(counts_to_offsets(sizes)[:-1] // limit, prepend=-1)
    ).tolist()
    return map(slice, firsts, [*firsts[1:], len(sizes)])


def slice_by_text_bytes(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive runs of rows whose texts start within `limit` bytes of each other."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def in_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Batches with a `text` column, cut down to about `limit` bytes of it."""
    for batch in batches:
        yield from (batch[rows] for rows in slice_by_text_bytes(batch["text"], limit))
    # The worker outlives its task, and would sit on this memory while the executor runs other stages.
    pa.default_memory_pool().release_unused()


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive runs of the given lengths begin, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The integers of all ranges with the given starts and lengths, in one array."""
    bounds = counts_to_offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts end to end, and the bounds of each text in them."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_utf8_buffer(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The UTF-8 bytes as strings that run from one bound to the next."""
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )


def fold(texts: pa.Array) -> pa.Array:
    """Lower-case all scripts and blank the non-ASCII punctuation and spaces, which `split_words` leaves alone."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pN\pM]", " "
    )


def tokenize(texts: pa.Array) -> TokenizedTexts:
    """The words of non-null texts."""
    data, text_bounds = to_utf8_buffer(texts)
    lowered = np.frombuffer(
        data.tobytes().translate(_BYTE_NORMALIZATION_TABLE), np.uint8
    )
    inside = lowered != 0
    continues = np.zeros(len(data) + 1, bool)
    continues[1:-1] = inside[1:] & inside[:-1]
    continues[text_bounds] = False
    starts = np.flatnonzero(inside & ~continues[:-1])
    ends = np.flatnonzero(inside & ~continues[1:]) + 1
    encoded = from_utf8_buffer(
        lowered[inside], counts_to_offsets(ends - starts)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_bounds),
        starts,
        ends,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string that is the same in every process."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one mixing of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ngrams(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the `length` words that begin at each position."""
    count = max(len(word_hashes) - length + 1, 0)
    combined = word_hashes[:count].copy()
    for shift in range(1, length):
        combined *= _NGRAM_HASH_BASE
        combined += word_hashes[shift : shift + count]
    return splitmix64(combined)


def hash_shingles(words: TokenizedTexts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each text's word n-grams, and how many each has. Fewer words, but not none, make one n-gram."""
    counts = words.counts()
    padded_starts = counts_to_offsets(counts + length - 1)
    padded = np.zeros(padded_starts[-1], np.uint64)
    padded[concat_ranges(padded_starts[:-1], counts)] = words.hashes()
    shingle_counts = np.maximum(counts - length + 1, np.minimum(counts, 1))
    return (
        hash_ngrams(padded, length)[concat_ranges(padded_starts[:-1], shingle_counts)],
        shingle_counts,
    )


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Flat values as lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )
