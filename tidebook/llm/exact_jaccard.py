"""Compute exact Jaccard similarities between two bounded sets of texts within a single task."""

import numpy as np
import pyarrow as pa

from tidebook.llm.words import hash_shingles, tokenize

# The text-by-n-gram incidence matrix is multiplied in chunks of this many columns.
_MATRIX_COLUMNS = 4096


def jaccard_matrix(
    texts: pa.ChunkedArray, left: np.ndarray, right: np.ndarray, ngram: int
) -> np.ndarray:
    """Return the pairwise Jaccard similarity of the full n-gram sets of the texts indexed by `left` and `right`.

    Texts must already be normalised with `words.fold` and contain at least one word.
    """
    hashes, counts = hash_shingles(tokenize(texts.combine_chunks()), ngram)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    text_indices = np.repeat(np.arange(len(texts)), counts)[order]
    is_new_ngram = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    is_first_in_text = is_new_ngram | (np.diff(text_indices, prepend=-1) != 0)
    is_new_ngram = is_new_ngram[is_first_in_text]
    text_indices = text_indices[is_first_in_text]
    set_sizes = np.bincount(text_indices, minlength=len(texts))

    # Only n-grams shared by multiple texts can contribute to an intersection.
    is_shared = ~(is_new_ngram & np.append(is_new_ngram[1:], True))
    columns = np.cumsum(is_new_ngram[is_shared]) - 1
    text_indices = text_indices[is_shared]
    intersections = np.zeros((len(left), len(right)))
    num_columns = columns.max(initial=-1) + 1
    for start in range(0, num_columns, _MATRIX_COLUMNS):
        entries = slice(*np.searchsorted(columns, [start, start + _MATRIX_COLUMNS]))
        incidence = np.zeros(
            (len(texts), min(_MATRIX_COLUMNS, num_columns - start)), np.float32
        )
        incidence[text_indices[entries], columns[entries] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / (set_sizes[left, None] + set_sizes[right] - intersections)
