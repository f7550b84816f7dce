"""Vectorised byte-pair merging (Sennrich et al., 2016), applied in rounds to a flat symbol array of many words."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

NO_MERGE = np.iinfo(np.int32).max


class MergeTable(NamedTuple):
    """BPE merge lookup table: sorted pair `keys`, their `ranks`, and the merged symbol for each rank in `products`.

    `reach` is an upper bound on the number of symbols in a token. `is_ordered` is true if every merge ranks after all
    merges that produce its inputs, as is the case for tables produced by training.
    """

    keys: np.ndarray
    ranks: np.ndarray
    products: np.ndarray
    reach: int
    is_ordered: bool

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the rank of each symbol pair by binary search, returning `NO_MERGE` for pairs not in the table."""
        query_keys = _pair_keys(left, right)
        indices = np.searchsorted(self.keys, query_keys)
        return np.where(self.keys[indices] == query_keys, self.ranks[indices], NO_MERGE)


def build_merge_table(
    merges: Sequence[Sequence[str]], vocab: Mapping[str, int]
) -> MergeTable:
    """Build a merge table from token pairs in rank order. Duplicate pairs keep their last occurrence."""
    pairs = list(dict.fromkeys(map(tuple, reversed(merges))))[::-1]
    merge_ids = [
        (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
    ]
    left, right, merged_ids = np.array(merge_ids, np.int32).reshape(-1, 3).T
    keys = _pair_keys(left, right)
    ranks = np.arange(len(pairs), dtype=np.int32)
    producer_rank = np.full(max(vocab.values()) + 1, -1)
    np.maximum.at(producer_rank, merged_ids, ranks)
    is_ordered = bool(
        np.all(ranks > np.maximum(producer_rank[left], producer_rank[right]))
    )
    order = np.argsort(keys)
    # Append a sentinel key larger than all others so that binary search always returns a valid index.
    keys = np.append(keys[order], np.iinfo(np.int64).max)
    ranks = np.append(ranks[order], np.int32(NO_MERGE))
    return MergeTable(keys, ranks, merged_ids, max(map(len, vocab)), is_ordered)


def merge_words(
    symbols: np.ndarray, counts: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges and return the flattened tokens and the token count per word.

    `symbols` holds the concatenated words and `counts` their lengths. Each round merges the lowest-ranked pairs of
    every word, removes finished words from the working set, and looks up ranks only for newly formed pairs.
    """
    symbols = symbols.astype(np.int32)
    word_ids = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    ranks = np.empty_like(symbols)
    is_new = np.ones(len(symbols), bool)
    finished = [(symbols[:0], word_ids[:0])]
    while len(symbols):
        word_ends = np.flatnonzero(np.diff(word_ids, append=-1))
        new_pairs = np.flatnonzero(is_new[:-1] | is_new[1:])
        ranks[new_pairs] = table.ranks_of(symbols[new_pairs], symbols[new_pairs + 1])
        ranks[word_ends] = NO_MERGE
        word_lengths = np.diff(word_ends, prepend=-1)
        word_min_ranks = np.repeat(
            np.minimum.reduceat(ranks, word_ends - word_lengths + 1), word_lengths
        )
        is_active = word_min_ranks != NO_MERGE
        finished.append((symbols[~is_active], word_ids[~is_active]))

        merge_positions = _find_mergeable_pairs(ranks, word_min_ranks, word_ids, table)
        symbols[merge_positions] = table.products[ranks[merge_positions]]
        is_new = np.zeros(len(symbols), bool)
        is_new[merge_positions], is_active[merge_positions + 1] = True, False
        symbols = symbols[is_active]
        word_ids = word_ids[is_active]
        ranks = ranks[is_active]
        is_new = is_new[is_active]
    tokens, word_ids = map(np.concatenate, zip(*finished))
    return tokens[np.argsort(word_ids, kind="stable")], np.bincount(
        word_ids, minlength=len(counts)
    )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _find_mergeable_pairs(
    ranks: np.ndarray,
    word_min_ranks: np.ndarray,
    word_ids: np.ndarray,
    table: MergeTable,
) -> np.ndarray:
    """Return the positions that can merge this round while matching sequential BPE (by rank, then left to right)."""
    is_word_min = ranks == word_min_ranks
    if not table.is_ordered:
        candidates = np.flatnonzero(is_word_min & (ranks != NO_MERGE))
        return candidates[np.diff(word_ids[candidates], prepend=-1) != 0]
    # No token exceeds `reach` symbols, so merges further away cannot consume a symbol of the locally lowest-ranked
    # pair. Such pairs can merge ahead of the rest of their word, which keeps the round count low even for long words.
    candidates = np.flatnonzero(
        (is_word_min | (ranks == _min_nearby_rank(ranks, table.reach)))
        & (ranks != NO_MERGE)
    )
    # Pairs overlap in a run of identical symbols, so merge every other pair, counting from the actual start of the run.
    run_starts = np.maximum.accumulate(
        np.where(np.diff(candidates, prepend=-2) != 1, candidates, 0)
    )
    return candidates[
        ((candidates - run_starts) % 2 == 0)
        & (ranks[run_starts - 1] != ranks[run_starts])
    ]


def _min_nearby_rank(ranks: np.ndarray, block_size: int) -> np.ndarray:
    """Return, for each position, the minimum rank across its own block and the two adjacent blocks."""
    block_mins = np.pad(
        np.minimum.reduceat(ranks, np.arange(0, len(ranks), block_size)),
        1,
        constant_values=NO_MERGE,
    )
    return np.repeat(
        np.minimum.reduce([block_mins[:-2], block_mins[1:-1], block_mins[2:]]),
        block_size,
    )[: len(ranks)]
