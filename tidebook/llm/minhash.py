"""MinHash signatures of word n-gram sets, with LSH banding so that similar texts share a band hash."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidebook.llm.words import (
    counts_to_offsets,
    slice_by_text_bytes,
    fold,
    to_list_array,
    splitmix64,
    hash_shingles,
    tokenize,
)


class Banding(NamedTuple):
    """LSH parameters: a signature has `bands` bands of `rows` MinHash values each."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with the given Jaccard similarity match on at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Return the banding with the most rows per band (fewest false positives) that reaches `recall` at `threshold`."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must be in (0, 1] and the recall in (0, 1).")
    for rows in range(max_hashes, 0, -1):
        if Banding(max_hashes // rows, rows).recall(threshold) >= recall:
            num_bands = (
                1
                if threshold == 1
                else math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))
            )
            return Banding(num_bands, rows)
    raise ValueError(
        f"{max_hashes} hashes cannot give a recall of {recall} at a similarity of {threshold}."
    )


def sketch(text: Column, ngram: int, banding: Banding) -> Column:
    """Return a struct of n-gram count (`size`) and band hashes (`bands`, empty if no words) for a non-null text."""

    @F.arrow_udf("struct<size: long, bands: array<long>>")
    def sketch_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_sketches(texts[chunk], ngram, banding)
                for chunk in slice_by_text_bytes(texts)
            ]
        )

    return sketch_udf(text)


def _compute_sketches(texts: pa.Array, ngram: int, banding: Banding) -> pa.StructArray:
    hashes, counts = hash_shingles(tokenize(fold(texts)), ngram)
    starts = counts_to_offsets(counts)[:-1][counts > 0]
    # The n-gram hashes are already well mixed, so each odd multiplier can stand in for a random permutation.
    multipliers = (
        splitmix64(
            np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64)
        ).astype(np.uint32)
        | 1
    )
    values = hashes.astype(np.uint32) | 1
    bands = np.tile(np.arange(banding.bands, dtype=np.uint64) << 32, (len(starts), 1))
    for band, band_multipliers in enumerate(multipliers.reshape(banding)):
        for multiplier in band_multipliers:
            bands[:, band] = splitmix64(
                bands[:, band] + np.minimum.reduceat(values * multiplier, starts)
            )
    band_lists = to_list_array(
        bands.ravel().view(np.int64), (counts > 0) * banding.bands
    )
    return pa.StructArray.from_arrays([counts, band_lists], ["size", "bands"])
