"""Word-level winnowing (Schleimer, Wilkerson and Aiken, 2003) and extension of fingerprint matches.

A window of n words contains n - k + 1 k-grams, and the one with the minimum hash is its fingerprint. The selection
depends only on the window's words, so two texts that share n consecutive words are guaranteed to share a fingerprint
within them.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tidebook.llm.words import TokenizedTexts, hash_ngrams, to_list_array, concat_ranges


class Fingerprints(NamedTuple):
    """The selected k-grams. `[first, stop)` is the word range covered by all windows that selected each one."""

    hashes: np.ndarray
    positions: np.ndarray
    first: np.ndarray
    stop: np.ndarray


def winnow(
    word_hashes: np.ndarray,
    text_starts: np.ndarray,
    word_counts: np.ndarray,
    window_size: int,
    ngram_size: int,
) -> Fingerprints:
    """Fingerprint every window of `window_size` words in the texts defined by `text_starts` and `word_counts`."""
    ngram_size = min(ngram_size, window_size)
    window_starts = concat_ranges(
        text_starts, np.maximum(word_counts - window_size + 1, 0)
    )
    if not len(window_starts):
        return Fingerprints(*[window_starts] * 4)
    ngram_hashes = hash_ngrams(word_hashes, ngram_size)
    min_positions = (
        window_starts
        + sliding_window_view(ngram_hashes, window_size - ngram_size + 1).argmin(
            axis=1
        )[window_starts]
    )
    run_offsets = np.flatnonzero(np.diff(min_positions, prepend=-1, append=-1))
    positions = min_positions[run_offsets[:-1]]
    # Add the window size so that fingerprints from different window sizes do not collide.
    hashes = (ngram_hashes[positions] + np.uint64(window_size)).view(np.int64)
    return Fingerprints(
        hashes,
        positions,
        window_starts[run_offsets[:-1]],
        window_starts[run_offsets[1:] - 1] + window_size,
    )


def build_item_fingerprints(
    tokens: TokenizedTexts, window_size: int, ngram_size: int
) -> list[tuple[np.ndarray, dict[str, pa.Array | np.ndarray]]]:
    """Fingerprint test items, returning per window size the item indices and the fingerprints with their context."""
    word_hashes = tokens.hashes()
    word_counts = tokens.counts()
    item_indices = tokens.owners()
    window_sizes = np.minimum(word_counts, window_size)
    batches = []
    for size in np.unique(window_sizes[window_sizes > 0]).tolist():
        fingerprints = winnow(
            word_hashes,
            tokens.bounds[:-1][window_sizes == size],
            word_counts[window_sizes == size],
            size,
            ngram_size,
        )
        context_lengths = fingerprints.stop - fingerprints.first
        columns = {
            "fingerprint": fingerprints.hashes,
            "window": np.full(len(context_lengths), size, np.int32),
            "lead": (fingerprints.positions - fingerprints.first).astype(np.int32),
            "context": to_list_array(
                word_hashes[concat_ranges(fingerprints.first, context_lengths)].view(
                    np.int64
                ),
                context_lengths,
            ),
        }
        batches.append((item_indices[fingerprints.positions], columns))
    return batches


def extend(
    word_hashes: np.ndarray,
    hit_positions: np.ndarray,
    context: np.ndarray,
    anchor_offset: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of the longest matching word run around each hit, aligned to `context[anchor_offset]`."""
    indices = hit_positions[:, None] + np.arange(
        -anchor_offset, len(context) - anchor_offset
    )
    is_match = (
        (indices >= 0)
        & (indices < len(word_hashes))
        & (word_hashes[np.clip(indices, 0, len(word_hashes) - 1)] == context)
    )
    left_lengths = np.logical_and.accumulate(
        is_match[:, :anchor_offset][:, ::-1], axis=1
    ).sum(axis=1)
    right_lengths = np.logical_and.accumulate(is_match[:, anchor_offset:], axis=1).sum(
        axis=1
    )
    return hit_positions - left_lengths, hit_positions + right_lengths
